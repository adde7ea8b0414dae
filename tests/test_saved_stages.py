"""Saved results: complete or not there at all, and rebuilt only where an input has changed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from tradeflow import catalog
from tradeflow.refresh import SavedStages
from tradeflow.sources import saved
from tradeflow.sources.tables import Tables


def test_a_stopped_write_leaves_the_earlier_result(spark, tmp_path):
    result = str(tmp_path / "result")
    assert saved.current(spark, result) is None
    with saved.replacing(spark, result) as path:
        spark.range(3).write.parquet(path)
    earlier = spark.read.parquet(saved.current(spark, result).files)
    with pytest.raises(RuntimeError), saved.replacing(spark, result) as path:
        spark.range(9).write.parquet(path)
        raise RuntimeError("stopped before the end")
    assert spark.read.parquet(saved.current(spark, result).files).count() == 3
    with saved.replacing(spark, result) as path:
        spark.range(5).write.parquet(path)
    assert saved.current(spark, result).version == 2
    assert spark.read.parquet(saved.current(spark, result).files).count() == 5
    assert earlier.count() == 3


def test_row_state_sees_repeated_rows_and_no_order(spark):
    made = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "n int, t string")
    assert saved.row_state(made) == saved.row_state(made.orderBy(F.desc("n")).select("t", "n"))
    assert saved.row_state(made) != saved.row_state(made.distinct())


def test_only_stages_with_changed_inputs_are_rebuilt(spark, sf0001, tmp_path):
    root, landings = str(tmp_path / "stages"), str(tmp_path / "landings")
    tables = Tables(spark, sf0001)
    assert SavedStages(tables, root).refresh() == ["extract", "flows", "report"]
    assert SavedStages(tables, root).refresh() == []
    tables.landings.repartition(3).write.parquet(landings)  # the same rows in other files
    moved = Tables(spark, sf0001, {"landings": landings})
    assert SavedStages(moved, root).refresh() == []
    tables.landings.withColumn("landings", F.col("landings") * 2).write.mode("overwrite").parquet(landings)
    before = SavedStages(moved, root).read("flows")
    total = before.agg(F.sum("consumption_live_t")).first()[0]
    assert SavedStages(moved, root).refresh() == ["flows", "report"]
    assert before.agg(F.sum("consumption_live_t")).first()[0] == total
    assert SavedStages(moved, root).read("flows").agg(F.sum("consumption_live_t")).first()[0] > total


def test_reports_start_from_saved_flows(spark, sf0001):
    expected = rows(catalog.resolved_species_ranking(spark, sf0001))
    with catalog.saved_inputs(spark, sf0001):
        report = catalog.resolved_species_ranking(spark, sf0001)
        assert not [file for file in report.inputFiles() if "consumption.parquet" in file]
    assert [r[:-2] for r in sorted(rows(report))] == [r[:-2] for r in sorted(expected)]
