"""File hand-offs (CSV, partitioned Parquet, profile) and the local regression trend."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest

from tests.conftest import rows
from tradeflow.operators.trend import local_quadratic_trend, loess_fit
from tradeflow.sources import read_csv, read_parquet, table_profile, write_csv, write_parquet
from tradeflow.sources.schemas import CONSUMPTION


def scratch() -> str:
    return tempfile.mkdtemp(prefix="tradeflow-test-")


def test_csv_round_trip_keeps_text_nulls_and_doubles(spark):
    # Made-up text values that stress quoting: commas, quotes, blanks, accents, other scripts.
    data = [
        ("a, b", 'say "hi"', 0.1 + 0.2, 1),
        ("  padded  ", None, 1e-17, None),
        ("Côte d'Ivoire", "鲨鱼; ray", 123456789.123456789, 3),
        ("", "NAN", -0.0, 4),
        ("NA", '"NA"', 2.5, 5),
        ("one\ntwo,\r\n\"three", "\n", 1.0, 6),
    ]
    df = spark.createDataFrame(data, "a string, b string, x double, n int")
    path = write_csv(df, os.path.join(scratch(), "t"))
    back = read_csv(spark, path, df.schema)
    assert sorted(rows(back), key=str) == sorted(rows(df), key=str)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.startswith("part-"))
    assert "NA" in text.split("\n")[2] or ",NA," in text  # NULL is written as a bare NA


def test_csv_rewrite_replaces_earlier_output(spark):
    path = os.path.join(scratch(), "t")
    write_csv(spark.range(5).selectExpr("id"), path)
    write_csv(spark.range(2).selectExpr("id"), path)
    assert read_csv(spark, path, spark.range(1).schema).count() == 2


def test_partitioned_parquet_round_trip(spark, sf0001):
    from tradeflow.sources.tables import read_table

    src = read_table(spark, f"{sf0001}/consumption.parquet", CONSUMPTION)
    path = write_parquet(src, os.path.join(scratch(), "c"), partition_by=("hs_version", "year"))
    assert sorted(d for d in os.listdir(path) if d.startswith("hs_version="))
    back = read_parquet(spark, path, CONSUMPTION)
    assert back.columns == src.columns
    assert sorted(rows(back), key=str) == sorted(rows(src), key=str)


def test_table_profile(spark, sf0001):
    from tradeflow.sources.tables import read_table

    src = read_table(spark, f"{sf0001}/consumption.parquet", CONSUMPTION)
    got = rows(table_profile(src))
    assert got[0] == ("year", 1, "int", src.count())
    assert [r[2] for r in got] == [f.dataType.simpleString() for f in src.schema.fields]


def brute_force_loess(x, y, span=0.75):
    """Direct weighted polynomial fits, one per point, with numpy's own least squares."""
    n = len(x)
    q = int(np.floor(span * n))
    out = []
    for x0 in x:
        d = np.abs(x - x0)
        if q < 1:
            out.append(None)
            continue
        h = np.sort(d)[q - 1]
        if h <= 0:
            out.append(None)
            continue
        w = np.clip(1 - (d / h) ** 3, 0, None) ** 3 * (d < h)
        if len(set(x[w > 0])) < 3:
            out.append(None)
            continue
        coef = np.polyfit(x, y, 2, w=np.sqrt(w))
        out.append(float(np.polyval(coef, x0)))
    return out


@pytest.mark.parametrize("seed", [0, 1, 2, 3])
def test_loess_matches_direct_weighted_fits(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(3, 29))
    x = rng.uniform(0, 5000, n).round(1)
    if seed == 3:
        x[: n // 2] = x[0]  # many tied x values
    y = rng.uniform(0, 100, n)
    got = loess_fit(x, y)
    want = brute_force_loess(x, y)
    for g, w in zip(got, want):
        if w is None:
            assert np.isnan(g)
        else:
            assert g == pytest.approx(w, rel=1e-6, abs=1e-6)


def test_spark_trend_per_group(spark):
    rng = np.random.default_rng(7)
    data = [(c, 2000 + i, float(rng.uniform(1, 100)), float(rng.uniform(0, 100))) for c in ("A", "B") for i in range(12)]
    data += [("C", 2000, 1.0, 5.0)]
    df = spark.createDataFrame(data, "source_country_iso3c string, year int, x double, y double")
    got = rows(local_quadratic_trend(df, "source_country_iso3c", "x", "y"))
    assert len(got) == len(data)
    for c in ("A", "B"):
        pts = sorted((yr, x, y) for s, yr, x, y in data if s == c)
        xs = np.array([p[1] for p in pts])
        ys = np.array([p[2] for p in pts])
        want = brute_force_loess(xs, ys)
        fitted = [f for s, yr, _, _, f in sorted(got) if s == c]
        assert fitted == pytest.approx(want, rel=1e-6, abs=1e-6)
    assert [f for s, *_, f in got if s == "C"] == [None]


def test_reads_csv_exported_with_row_names(spark):
    from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

    from tradeflow.sources import read_csv_table

    folder = scratch()
    # Made-up export in the style of a tool that writes row names and dotted headers.
    with open(os.path.join(folder, "red.csv"), "w", encoding="utf-8") as fh:
        fh.write('"","X","species","EDGE.Scientific.name","value"\n')
        fh.write('"1",1,"Carcharhinus a","Carcharhinus a",1e+05\n')
        fh.write('"2",2,"say ""hi""",NA,NA\n')
    schema = StructType(
        [StructField("X", LongType()), StructField("species", StringType()),
         StructField("edge_scientific_name", StringType()), StructField("value", DoubleType())]
    )
    got = read_csv_table(spark, os.path.join(folder, "red.csv"), schema)
    assert got.columns == ["X", "species", "edge_scientific_name", "value"]
    assert sorted(rows(got)) == [(1, "Carcharhinus a", "Carcharhinus a", 100000.0), (2, 'say "hi"', None, None)]
