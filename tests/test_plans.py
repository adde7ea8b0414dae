"""Shape of the physical plans: pushed filters, pruned columns, no row-at-a-time Python."""

from __future__ import annotations

from tradeflow import catalog


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_extract_pushes_filters_and_prunes_columns(spark, sf0001):
    df = catalog.mean_annual_flows(spark, sf0001)
    text = formatted(df)
    assert "PushedFilters: [IsNotNull(end_use)" in text
    assert "EqualTo(hs_version,HS96)" in text and "GreaterThanOrEqual(year,2012)" in text
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema: struct<year")][0]
    assert "habitat" not in scan and "consumption_percap_live_kg" not in scan


def test_no_row_at_a_time_python(spark, sf0001):
    for name in ("disaggregated_flows", "export_share_ranking", "flow_links", "status_rankings"):
        text = plan(getattr(catalog, name)(spark, sf0001))
        assert "BatchEvalPython" not in text and "PythonUDF" not in text, name


def test_cascade_reuses_one_producer_partitioning(spark, sf0001):
    """The ledger is shuffled by producer once; the four level windows add no exchange."""
    from tradeflow.catalog import Inputs

    alloc = Inputs(spark, sf0001).allocation()
    alloc.checkpoint = False
    lines = plan(alloc.wide_ledger.select("_r4")).splitlines()
    window_lines = [i for i, line in enumerate(lines) if "Window [" in line]
    assert len(window_lines) == 4
    assert not any("Exchange" in line for line in lines[: window_lines[-1]])
    below = "\n".join(lines[window_lines[-1]:])
    assert "REPARTITION_BY_COL" in below


def test_fact_side_is_never_shuffled_for_joins(spark, sf0001):
    """The name filter and the fan-out to species are broadcast joins: the flows stream
    through them, so a producer holding a large share of rows cannot pile up in one
    shuffle partition of a join."""
    from tradeflow.catalog import Inputs

    alloc = Inputs(spark, sf0001).allocation()
    for df in (Inputs(spark, sf0001).extract(), alloc.split_flows, alloc.unmatched_flows):
        text = plan(df)
        assert "BroadcastHashJoin" in text
        assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text
