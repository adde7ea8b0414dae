"""Tables that change between reads, and values that used to get lost on the way."""

from __future__ import annotations

import pytest
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tradeflow.sources.files import read_csv, write_csv
from tradeflow.sources.tables import MissingColumnsError, read_table

SCHEMA = StructType([StructField("species", StringType()), StructField("landings", DoubleType())])


def test_a_rewritten_table_is_read_as_it_is(spark, tmp_path):
    path = str(tmp_path / "landings.parquet")
    spark.createDataFrame([("a", 1.0)], SCHEMA).write.parquet(path)
    assert read_table(spark, path, SCHEMA).columns == ["species", "landings"]
    spark.createDataFrame([("a", 1.0, 2)], "species string, landings double, extra int").write.mode("overwrite").parquet(path)
    assert read_table(spark, path, SCHEMA).columns == ["species", "landings", "extra"]
    spark.createDataFrame([("a",)], "species string").write.mode("overwrite").parquet(path)
    with pytest.raises(MissingColumnsError):
        read_table(spark, path, SCHEMA)


def test_nan_is_read_as_null(spark, tmp_path):
    path = str(tmp_path / "landings.parquet")
    spark.createDataFrame([("a", float("nan")), ("b", 2.0)], SCHEMA).write.parquet(path)
    assert {tuple(row) for row in read_table(spark, path, SCHEMA).collect()} == {("a", None), ("b", 2.0)}


def test_csv_keeps_line_breaks(spark, tmp_path):
    rows = [("one\ntwo", 1.0), ("one\r\ntwo", 2.0), (None, 3.0), ("", None)]
    path = write_csv(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "csv"))
    assert {tuple(row) for row in read_csv(spark, path, SCHEMA).collect()} == set(rows)
