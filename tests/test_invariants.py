"""Invariants on the real tables and on generated flows.

Generated flows are random and made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import rows
from tradeflow.catalog import Inputs
from tradeflow.operators import flow_links, series_by_category, top_n_breakdown


@pytest.fixture(scope="module")
def allocation(spark, sf001):
    return Inputs(spark, sf001).allocation()


def test_weights_sum_to_one(allocation):
    sums = allocation.weights.groupBy("level", "source_country_iso3c", "parent").agg(F.sum("prop").alias("s"))
    assert all(math.isclose(s, 1.0, rel_tol=1e-9) for *_, s in rows(sums))


def test_ledger_never_rises(allocation):
    levels = ["species", "genus", "family", "order", "class"]
    ledger = {}
    for level, source, name, tonnes in rows(allocation.landings_ledger):
        ledger[(level, source, name)] = tonnes
    for before, after in zip(levels, levels[1:]):
        for (level, source, name), tonnes in ledger.items():
            if level == after:
                assert tonnes <= ledger[(before, source, name)] + 1e-9
    totals = dict(rows(allocation.audit))
    chain = [totals[f"ledger_{lv}"] for lv in levels]
    assert all(b <= a + 1e-9 for a, b in zip(chain, chain[1:]))


def test_coarse_volume_is_split_or_set_aside(allocation):
    """At every level that names a coarse flow, the flow is either handed out in full
    (uncapped) or set aside as unmatched, so split plus unmatched tonnes equal the coarse
    tonnes counted once per level naming them."""
    taxa = allocation.taxa
    entries = [F.struct(F.lit(c).alias("lv"), F.col(c).alias("n")) for c in ("Genus", "Family", "Order", "Class")]
    per_name = (
        taxa.select(F.inline(F.array(*entries)))
        .where("n is not null")
        .distinct()
        .groupBy("n")
        .agg(F.count(F.lit(1)).alias("levels"))
    )
    levels = dict(rows(per_name))
    species = {r[0] for r in rows(taxa.select("sciname"))}
    expected = sum(
        tonnes * levels.get(name, 0)
        for name, tonnes in rows(allocation.flows.select("sciname", "consumption_live_t"))
        if name not in species
    )
    split = rows(allocation.split_flows.agg(F.sum("consumption_live_t")))[0][0] or 0.0
    unmatched = rows(allocation.unmatched_flows.agg(F.sum("consumption_live_t")))[0][0] or 0.0
    assert expected > 0
    assert split + unmatched == pytest.approx(expected, rel=1e-9)


FLOW = st.tuples(
    st.integers(2000, 2006),
    st.sampled_from(["AAA", "BBB", "CCC", "DDD", None]),
    st.sampled_from(["X", "Y", "Z"]),
    st.floats(0, 100, allow_nan=False).map(lambda v: round(v, 3)),
)


def frame(spark, data):
    return spark.createDataFrame(
        data, "year int, consumer_iso3c string, source_country_iso3c string, consumption_live_t double"
    )


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(FLOW, min_size=1, max_size=25), st.sampled_from([None, 0.05, 0.3]))
def test_series_keep_totals_and_fill_years(spark, data, cutoff):
    df = frame(spark, data)
    got = rows(series_by_category(df, "consumer_iso3c", cutoff=cutoff))
    years = {d[0] for d in data}
    for year in range(min(years), max(years) + 1):
        want = sum(d[3] for d in data if d[0] == year)
        assert sum(v for y, _, v in got if y == year) == pytest.approx(want, abs=1e-6)
    cats = {c for _, c, _ in got}
    assert len(got) == len(cats) * (max(years) - min(years) + 1)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(FLOW, min_size=1, max_size=25), st.integers(1, 4))
def test_ranked_groups_sum_to_their_totals(spark, data, n):
    df = frame(spark, data)
    got = rows(top_n_breakdown(df, "consumer_iso3c", "source_country_iso3c", n=n))
    totals = {}
    for _, group, _, value, total in got:
        totals.setdefault(group, [0.0, total])[0] += value
    assert len(totals) == min(n, len({d[1] for d in data}))
    for value, total in totals.values():
        assert value == pytest.approx(total, abs=1e-6)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(FLOW, min_size=1, max_size=25))
def test_link_stages_keep_the_total(spark, data):
    df = frame(spark, data)
    got = rows(flow_links(df, [("source_country_iso3c", "Producer"), ("consumer_iso3c", "Consumer")], cutoff=0.1))
    assert sum(v for *_, v in got) == pytest.approx(sum(d[3] for d in data), abs=1e-6)
