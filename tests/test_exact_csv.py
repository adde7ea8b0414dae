"""CSV files that are split within texts, and texts that look like markers. All texts are made up."""

from __future__ import annotations

import pytest

from tests.conftest import rows
from tradeflow.sources import delimited, read_csv, write_csv

TEXTS = ["plain", "", "NA", None, 'say "hi"', "one\ntwo", '"\n"', "a,b\r\n,c", " padded ", "x" * 300, "\n" * 200, 'q"\n' * 90]


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("chunk", [1, 4 << 20])
def test_texts_torn_by_splits_come_back(spark, tmp_path, monkeypatch, small_splits, chunk):
    monkeypatch.setattr(delimited, "CHUNK", chunk)
    made = [(i, TEXTS[i % len(TEXTS)], TEXTS[i * 5 % len(TEXTS)], i / 7) for i in range(120)]
    df = spark.createDataFrame(made, "n long, a string, b string, x double")
    path = write_csv(df.coalesce(2), str(tmp_path / "torn"))
    back = read_csv(spark, path, df.schema)
    assert back.rdd.getNumPartitions() > 50
    assert sorted(rows(back)) == made


def test_an_empty_table_keeps_its_header(spark, tmp_path):
    df = spark.createDataFrame([], "n long, `a, b` string")
    path = write_csv(df, str(tmp_path / "empty"))
    assert delimited.read(spark, path)[0] == ["n", "a, b"]
    assert rows(read_csv(spark, path, df.schema)) == []


def test_a_record_with_missing_cells_is_an_error(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("a,b\n1,2\n3\n")
    with pytest.raises(Exception, match="columns"):
        rows(delimited.read(spark, str(tmp_path / "bad.csv"))[1])


def test_files_with_a_byte_order_mark_and_windows_line_ends(spark, tmp_path):
    (tmp_path / "other.csv").write_bytes("\ufeffa,b\r\n1,NA\r\n\"NA\",\"\"\r\n".encode())
    names, records = delimited.read(spark, str(tmp_path / "other.csv"))
    assert names == ["a", "b"]
    assert rows(records) == [("1", None), ("NA", "")]
