"""Export shares, chart tables and risk scores on small hand-built inputs.

The countries, tonnes and statuses in these inputs are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from tradeflow.functions.columns import version_window_predicate
from tradeflow.operators import flow_links, series_by_category, series_faceted, top_n_breakdown
from tradeflow.plans import risk, shares
from tradeflow.plans.extract import extract_flows

EXTRACT_SCHEMA = (
    "year int, source_country_iso3c string, exporter_iso3c string, consumer_iso3c string, "
    "consumption_source string, sciname string, consumption_live_t double"
)


def extract_rows(spark, data):
    return spark.createDataFrame(data, EXTRACT_SCHEMA)


def test_version_windows_keep_one_version_per_year(spark):
    data = [(2003, "HS96"), (2004, "HS96"), (2003, "HS02"), (2004, "HS02"), (2023, "HS17"), (2024, "HS17"),
            (1996, "HS96"), (2013, "HS07")]
    df = spark.createDataFrame(data, "year int, hs_version string")
    kept = sorted(rows(df.where(version_window_predicate())))
    assert kept == [(1996, "HS96"), (2003, "HS96"), (2004, "HS02"), (2023, "HS17")]


def test_overlapping_windows_are_rejected():
    with pytest.raises(ValueError):
        version_window_predicate([("A", 2000, 2005), ("B", 2005, 2010)])


def test_extract_is_exact_and_keeps_repeats(spark):
    cols = ("year int, hs_version string, end_use string, sciname string, consumption_live_t double")
    flows = spark.createDataFrame(
        [(2010, "HS07", "direct human consumption", "s", 1.0), (2010, "HS07", "direct human consumption", "s", 1.0),
         (2010, "HS07", "Direct human consumption", "s", 1.0), (2010, "HS07", "direct human consumption", "S", 1.0),
         (2010, "HS07", "direct human consumption", None, 1.0), (2010, "HS07", "fishmeal", "s", 1.0)],
        cols,
    )
    names = spark.createDataFrame([("s",)], "sciname string")
    out = extract_flows(flows, names)
    assert out.columns == flows.columns
    assert out.count() == 2


def test_export_share_with_zero_total_is_null(spark):
    df = extract_rows(spark, [(2000, "ARG", None, "ARG", "domestic", "s", 0.0),
                              (2000, "ARG", "ARG", "BRA", "foreign step 1", "s", 0.0),
                              (2001, "ARG", None, "ARG", "domestic", "s", 1.0),
                              (2001, "ARG", "ARG", "BRA", "foreign step 1", "s", 2.0),
                              (2001, "ARG", "CHN", "BRA", "foreign step 2", "s", 1.0)])
    got = {(y, c): s for y, _, c, _, s in rows(shares.export_share_by_country(df))}
    assert got[(2000, "foreign")] is None and got[(2000, "domestic")] is None
    assert got[(2001, "foreign")] == pytest.approx(75.0)
    assert got[(2001, "domestic")] == pytest.approx(25.0)


def test_export_summary_averages_over_the_whole_period(spark):
    df = extract_rows(spark, [(2015, "ECU", "ECU", "USA", "foreign step 1", "s", 55.0),
                              (2015, "ECU", None, "ECU", "domestic", "s", 45.0),
                              (2016, "ECU", None, "ECU", "domestic", "s", 10.0),
                              (2015, "PER", None, "PER", "domestic", "s", 10.0)])
    got = rows(shares.export_summary(df))
    assert got == [("ECU", pytest.approx(5.0), pytest.approx(110 / 11), pytest.approx(5.0))]
    assert rows(shares.export_summary_totals(shares.export_summary(df.where("false")))) == [(0.0, 0.0)]


def test_share_ranking_null_share_makes_average_null(spark):
    df = extract_rows(spark, [(2000, "AAA", "AAA", "X", "foreign step 1", "s", 0.0),
                              (2001, "AAA", "AAA", "X", "foreign step 1", "s", 1.0),
                              (2001, "BBB", "BBB", "X", "foreign step 1", "s", 1.0),
                              (2001, "BBB", None, "BBB", "domestic", "s", 1.0)])
    countries = spark.createDataFrame([("AAA", "Alpha"), ("BBB", "Beta")], "iso3c string, country_name string")
    got = {(n, y): (ave, pos) for n, _, y, _, ave, pos in rows(shares.export_share_ranking(df, countries))}
    assert got[("Alpha", 2000)] == (None, 2)
    assert got[("Beta", 2001)] == (pytest.approx(50 / 28), 1)


def test_series_cutoff_boundary_and_zero_fill(spark):
    df = extract_rows(spark, [(2000, "S", None, "A", "domestic", "s", 97.0),
                              (2002, "S", None, "B", "domestic", "s", 3.0),
                              (2002, "S", None, None, "domestic", "s", 0.5)])
    got = {(y, c): v for y, c, v in rows(series_by_category(df, "consumer_iso3c", cutoff=0.03))}
    # B holds 3 / 100.5 < 3%: merged; the NULL consumer is its own category, merged too.
    assert set(got) == {(y, c) for y in (2000, 2001, 2002) for c in ("A", "Other")}
    assert got[(2001, "A")] == 0.0 and got[(2002, "Other")] == pytest.approx(3.5)
    exact = {(y, c) for y, c, _ in rows(series_by_category(df.where("consumer_iso3c is not null"),
                                                            "consumer_iso3c", cutoff=0.03))}
    assert (2002, "B") in exact  # exactly at the cutoff is kept


def test_faceted_series_ranges_years_per_facet(spark):
    df = extract_rows(spark, [(2000, "S", None, "A", "domestic", "s", 5.0),
                              (2003, "S", None, "A", "domestic", "s", 5.0),
                              (2010, "S", "S", "B", "foreign", "s", 1.0),
                              (2011, "S", "S", "B", "foreign", "s", 1.0),
                              (2011, "S", "S", "B", "other", "s", 0.5)])
    got = rows(series_faceted(df, "consumer_iso3c", "consumption_source", 2))
    years = {}
    for facet, year, _, _ in got:
        years.setdefault(facet, set()).add(year)
    assert years == {"domestic": {2000, 2001, 2002, 2003}, "foreign": {2010, 2011}}


def test_top_n_ties_go_to_the_smaller_key_and_null_last(spark):
    df = extract_rows(spark, [(2000, "S", None, "BBB", "domestic", "s", 5.0),
                              (2000, "S", None, "AAA", "domestic", "s", 5.0),
                              (2000, "S", None, None, "domestic", "s", 5.0),
                              (2000, "S", None, "CCC", "domestic", "s", 1.0)])
    got = rows(top_n_breakdown(df, "consumer_iso3c", "consumption_source", n=2))
    assert sorted(got) == [(1, "AAA", "domestic", 5.0, 5.0), (2, "BBB", "domestic", 5.0, 5.0)]


def test_flow_links_keep_stage_totals_and_null_nodes(spark):
    df = spark.createDataFrame(
        [("t1", "P1", "C1", 10.0), ("t1", "P2", None, 5.0), ("t2", "P1", "C1", 0.1)],
        "taxon string, producer string, consumer string, consumption_live_t double",
    )
    got = rows(flow_links(df, [("taxon", "Taxa"), ("producer", "Producer"), ("consumer", "Consumer")], cutoff=0.03))
    for stage in (1, 2):
        assert sum(v for s, *_, v in got if s == stage) == pytest.approx(15.1)
    assert (2, "Producer", "P2", "Consumer", None, 5.0) in got
    assert any(r[2] == "Other" for r in got if r[0] == 1)


def test_status_scores_and_weighted_risk(spark):
    red = spark.createDataFrame([(1, "Aa", "LC"), (2, "Bb", "CR"), (3, "Cc", "DD"), (4, "Dd", None), (5, "Ee", "lc")],
                                "X bigint, species string, status string")
    scores = risk.score_status(red)
    assert rows(scores.select("rl_score")) == [(0.0,), (4.0,), (None,), (None,), (None,)]
    flows = spark.createDataFrame(
        [("ARG", "GBR", "domestic", "aa", 30.0), ("ARG", "GBR", "domestic", "bb", 10.0),
         ("ARG", "GBR", "domestic", "cc", 10.0), ("ARG", "GBR", "domestic", "dd", 99.0)],
        "source_country_iso3c string, consumer_iso3c string, consumption_source string, sciname string, "
        "consumption_live_t double",
    )
    assessed = risk.with_status(flows, scores)
    assert rows(risk.weighted_risk(assessed, "source_country_iso3c", "s", "t")) == [("ARG", None, 50.0)]
    assert rows(risk.weighted_risk(assessed, "source_country_iso3c", "s", "t", unscored="exclude")) == [
        ("ARG", 1.0, 40.0)
    ]


def test_retained_vs_exported_zero_fills(spark):
    from tradeflow.plans.resolved import retained_vs_exported

    df = spark.createDataFrame([("a", "domestic", 2.0), ("b", "foreign step 2", 1.0), ("b", "unknown", 0.5)],
                               "sciname string, consumption_source string, consumption_live_t double")
    assert sorted(rows(retained_vs_exported(df))) == [("a", 2.0, 0.0, 0.0), ("b", 0.0, 1.0, 0.5)]


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from tradeflow import catalog

    def run():
        return sorted(rows(catalog.series_by_category(spark, sf0001)))

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = run()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [r[:2] for r in one] == [r[:2] for r in many]
    assert [r[2] for r in one] == pytest.approx([r[2] for r in many])


def test_series_keep_yearly_totals(spark, sf001):
    from tradeflow import catalog
    from tradeflow.catalog import Inputs

    extract = Inputs(spark, sf001).extract()
    per_year = dict(rows(extract.groupBy("year").agg(F.sum("consumption_live_t"))))
    series = rows(catalog.series_by_category(spark, sf001).groupBy("year").agg(F.sum("value")))
    for year, total in series:
        assert total == pytest.approx(per_year.get(year, 0.0))
