"""The Spark allocation against a plain step-by-step allocation on generated inputs."""

from __future__ import annotations

from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import rows
from tradeflow.plans.allocation import Allocation

EPS = 1e-9
RANKS = ("genus", "family", "order", "class")

# Made-up checklist: six species under shared genera, families, one order per half.
CHECKLIST = [
    ("s1", "g1", "f1", "o1", "c1"),
    ("s2", "g1", "f1", "o1", "c1"),
    ("s3", "g2", "f1", "o1", "c1"),
    ("s4", "g3", "f2", "o2", "c1"),
    ("s5", "g3", "f2", "o2", "c1"),
    ("s6", "f2", "f3", "o2", "c1"),  # its genus name equals a family name: split twice
]
NAMES = ["s1", "s2", "s3", "s4", "s5", "s6", "g1", "g2", "g3", "f1", "f2", "f3", "o1", "o2", "c1", "zz", "batoidea"]


def step_by_step(flows, landings):
    """Literal allocation: species pass-through, then per level weights on the remaining
    ledger, fan-out of every flow named at that level, uncapped deduction."""
    taxa = {sp: dict(zip(RANKS, ranks)) for sp, *ranks in CHECKLIST}
    ledger = defaultdict(float)
    for country, species, tonnes in landings:
        if tonnes >= 0.1:
            ledger[(country, species)] += tonnes
    out = []
    species_total = defaultdict(float)
    for f in flows:
        if f[1] in taxa:
            out.append(f)
            species_total[(f[0], f[1])] += f[2]
    ledger = {
        k: v - (species_total[k] if k[1] in taxa else 0.0)
        for k, v in ledger.items()
        if v - (species_total[k] if k[1] in taxa else 0.0) > EPS
    }
    for rank in RANKS:
        parent_of = {k: taxa[k[1]][rank] for k in ledger if k[1] in taxa}
        pool = defaultdict(float)
        for k, parent in parent_of.items():
            pool[(k[0], parent)] += ledger[k]
        handed = defaultdict(float)
        level_names = {r[rank] for r in taxa.values()}
        for source, name, tonnes in flows:
            if name not in level_names:
                continue
            for k, parent in parent_of.items():
                if k[0] == source and parent == name:
                    share = tonnes * (ledger[k] / pool[(source, parent)])
                    out.append((source, k[1], share))
                    handed[k] += share
        ledger = {k: v - handed[k] for k, v in ledger.items() if v - handed[k] > EPS}
    latent = sorted((k[0], k[1], v) for k, v in ledger.items())
    return sorted(out), latent


FLOWS = st.lists(
    st.tuples(st.sampled_from(["ARG", "NZL"]), st.sampled_from(NAMES), st.integers(1, 80).map(float)),
    min_size=1,
    max_size=10,
)
LANDINGS = st.lists(
    st.tuples(
        st.sampled_from(["ARG", "NZL", "ZAF"]),
        st.sampled_from(["s1", "s2", "s3", "s4", "s5", "s6", "zz"]),
        st.sampled_from([0.05, 0.1, 1.0, 5.0, 20.0, 49.0]),
    ),
    min_size=1,
    max_size=10,
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(FLOWS, LANDINGS)
def test_closed_form_matches_step_by_step(spark, flows, landings):
    flow_df = spark.createDataFrame(
        [(s, s, "GBR", "foreign step 1", n, t) for s, n, t in flows],
        "source_country_iso3c string, exporter_iso3c string, consumer_iso3c string, "
        "consumption_source string, sciname string, consumption_live_t double",
    )
    taxonomy = spark.createDataFrame(
        [(sp.upper(), g, f, o, "so", c, sp) for sp, g, f, o, c in CHECKLIST],
        "species_binomial string, genus_name string, family_name string, order_name string, "
        "superorder_name string, class_name string, edge_scientific_name string",
    )
    landing_df = spark.createDataFrame(landings, "country string, species string, landings double")
    alloc = Allocation(flow_df, landing_df, taxonomy)

    want_flows, want_latent = step_by_step(flows, landings)
    got = rows(alloc.disaggregated.select("source_country_iso3c", "sciname", "consumption_live_t", "data_source"))
    got_flows = sorted((s, n, t) for s, n, t, d in got if d.startswith("disaggregated"))
    got_latent = sorted((s, n, t) for s, n, t, d in got if d.startswith("added"))
    assert [g[:2] for g in got_flows] == [w[:2] for w in want_flows]
    assert [g[2] for g in got_flows] == pytest.approx([w[2] for w in want_flows], rel=1e-9, abs=1e-9)
    assert [g[:2] for g in got_latent] == [w[:2] for w in want_latent]
    assert [g[2] for g in got_latent] == pytest.approx([w[2] for w in want_latent], rel=1e-9, abs=1e-9)
