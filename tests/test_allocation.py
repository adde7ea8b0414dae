"""The allocation on a hand-worked example, and its rules on single cases.

All countries, species, landings and flows below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows
from tradeflow.plans.allocation import Allocation, mean_annual_flows, normalize_taxonomy, prepare_landings

FLOW_SCHEMA = (
    "source_country_iso3c string, exporter_iso3c string, consumer_iso3c string, "
    "consumption_source string, sciname string, consumption_live_t double"
)
TAXONOMY_SCHEMA = (
    "species_binomial string, genus_name string, family_name string, order_name string, "
    "superorder_name string, class_name string, edge_scientific_name string"
)
LANDINGS_SCHEMA = "country string, species string, landings double"


def taxonomy(spark, entries):
    return spark.createDataFrame(
        [(sp, g, f, o, "Superorder", c, sp) for sp, g, f, o, c in entries], TAXONOMY_SCHEMA
    )


def flow(source, name, tonnes, consumer="GBR"):
    return (source, source, consumer, "foreign step 1", name, float(tonnes))


@pytest.fixture(scope="module")
def worked(spark):
    """Five species under nested parents, one landed species outside the taxonomy."""
    taxa = taxonomy(
        spark,
        [
            ("A1", "Ga", "Fa", "Oa", "Ca"),
            ("A2", "Ga", "Fa", "Oa", "Ca"),
            ("B1", "Gb", "Fa", "Oa", "Ca"),
            ("C1", "Gc", "Fc", "Oa", "Ca"),
            ("D1", "Gd", "Fd", "Od", "Ca"),
        ],
    )
    landings = spark.createDataFrame(
        [("ARG", "a1", 40.0), ("ARG", "A2", 10.0), ("ARG", "b1", 20.0), ("ARG", "c1", 10.0),
         ("ARG", "d1", 50.0), ("ARG", "zz", 5.0), ("NZL", "a1", 0.05)],
        LANDINGS_SCHEMA,
    )
    flows = spark.createDataFrame(
        [flow("ARG", "a1", 10), flow("ARG", "ga", 20), flow("NZL", "ga", 7), flow("ARG", "fa", 20),
         flow("ARG", "oa", 60), flow("ARG", "ca", 10), flow("ARG", "batoidea", 3)],
        FLOW_SCHEMA,
    )
    return Allocation(flows, landings, taxa)


def test_worked_resolved_flows(worked):
    got = rows(worked.disaggregated.select("sciname", "consumption_live_t", "data_source"))
    trade = "disaggregated from trade data"
    expected = [
        ("a1", 10.0, trade),
        ("a1", 15.0, trade), ("a2", 5.0, trade),
        ("a1", 7.5, trade), ("a2", 2.5, trade), ("b1", 10.0, trade),
        ("a1", 15.0, trade), ("a2", 5.0, trade), ("b1", 20.0, trade), ("c1", 20.0, trade),
        ("d1", 10.0, trade),
        ("d1", 40.0, "added from latent landings"), ("zz", 5.0, "added from latent landings"),
    ]
    assert_same_rows(got, expected)
    latent = rows(worked.latent_landings.select("exporter_iso3c", "consumer_iso3c", "consumption_source"))
    assert set(latent) == {(None, "ARG", "domestic")}


def test_worked_ledger_and_audit(worked):
    totals = dict(rows(worked.audit))
    assert totals == pytest.approx(
        {"ledger_species": 125.0, "ledger_genus": 105.0, "ledger_family": 85.0, "ledger_order": 55.0,
         "ledger_class": 45.0, "to_disaggregate": 120.0, "unmatched": 7.0, "unranked": 3.0}
    )
    ledger = {(lv, sp): t for lv, _, sp, t in rows(worked.landings_ledger)}
    assert ledger[("genus", "a1")] == pytest.approx(15.0)
    assert ("order", "a1") not in ledger  # the overdrawn pool is gone
    assert ledger[("class", "d1")] == pytest.approx(40.0)


def test_worked_unmatched_and_weights(worked):
    assert rows(worked.unmatched_flows.select("level", "source_country_iso3c", "sciname")) == [("genus", "NZL", "ga")]
    sums = worked.weights.groupBy("level", "source_country_iso3c", "parent").agg(F.sum("prop").alias("s"))
    for level, source, parent, total in rows(sums):
        assert total == pytest.approx(1.0), (level, source, parent)


def test_exhausted_pool_leaves_no_remnant(spark):
    """49 t split over pools of 1 t and 48 t empties both; no tiny remnant attracts later flows."""
    taxa = taxonomy(spark, [("X1", "G", "F", "O", "C"), ("X2", "G", "F", "O", "C")])
    landings = spark.createDataFrame([("ARG", "x1", 1.0), ("ARG", "x2", 48.0)], LANDINGS_SCHEMA)
    flows = spark.createDataFrame([flow("ARG", "g", 49), flow("ARG", "f", 5)], FLOW_SCHEMA)
    alloc = Allocation(flows, landings, taxa)
    assert rows(alloc.latent_landings) == []
    assert rows(alloc.unmatched_flows.select("level", "sciname")) == [("family", "f")]


def test_name_at_two_ranks_is_split_twice(spark):
    taxa = taxonomy(spark, [("S1", "Dup", "Dup", "O", "C")])
    landings = spark.createDataFrame([("ARG", "s1", 100.0)], LANDINGS_SCHEMA)
    flows = spark.createDataFrame([flow("ARG", "dup", 10)], FLOW_SCHEMA)
    alloc = Allocation(flows, landings, taxa)
    got = rows(alloc.split_flows.select("sciname", "consumption_live_t"))
    assert got == [("s1", 10.0), ("s1", 10.0)]
    assert dict(rows(alloc.audit))["ledger_family"] == pytest.approx(80.0)


def test_folded_orders_and_unranked_names(spark):
    """Flows named after a folded ray order match no rank and are counted as unranked."""
    taxa = taxonomy(spark, [("R1", "Gr", "Fr", "Myliobatiformes", "C")])
    landings = spark.createDataFrame([("ARG", "r1", 10.0)], LANDINGS_SCHEMA)
    flows = spark.createDataFrame([flow("ARG", "myliobatiformes", 4), flow("ARG", "rajiformes", 2)], FLOW_SCHEMA)
    alloc = Allocation(flows, landings, taxa)
    assert rows(alloc.taxa.select("Order")) == [("rajiformes",)]
    audit = dict(rows(alloc.audit))
    assert audit["unranked"] == pytest.approx(4.0)
    assert rows(alloc.split_flows.select("sciname", "consumption_live_t")) == [("r1", 2.0)]


def test_species_flows_without_landings_pass_through(spark):
    taxa = taxonomy(spark, [("S1", "G", "F", "O", "C")])
    landings = spark.createDataFrame([("ARG", "s1", 3.0)], LANDINGS_SCHEMA)
    flows = spark.createDataFrame([flow("NZL", "s1", 5), flow("ARG", "s1", 2)], FLOW_SCHEMA)
    alloc = Allocation(flows, landings, taxa)
    assert sorted(rows(alloc.species_flows.select("source_country_iso3c"))) == [("ARG",), ("NZL",)]
    assert rows(alloc.species_level_ledger.select("landings")) == [(1.0,)]


def test_conflicting_taxonomy_rows_stop_the_job(spark):
    taxa = taxonomy(spark, [("S1", "G", "F", "O", "C"), ("s1", "G2", "F", "O", "C"), ("S2", "G", "F", "O", "C"),
                            ("S2", "G", "F", "O", "C")])
    with pytest.raises(Exception, match="conflicting ranks"):
        normalize_taxonomy(taxa).collect()


def test_equal_rows_after_cleaning_count_once(spark):
    taxa = taxonomy(spark, [("S1", "G", "F", "O", "C"), ("s1", "g", "f", "o", "c")])
    assert rows(normalize_taxonomy(taxa).select("sciname", "Genus")) == [("s1", "g")]


def test_landings_threshold_and_duplicates(spark):
    taxa = normalize_taxonomy(taxonomy(spark, [("S1", "G", "F", "O", "C")]))
    landings = spark.createDataFrame(
        [("ARG", "S1", 0.1), ("ARG", "s1", 2.0), ("ARG", "s2", 0.09), ("ARG", "s3", None), ("BRA", "s1 ", 1.0)],
        LANDINGS_SCHEMA,
    )
    got = sorted(rows(prepare_landings(landings, taxa).select("source_country_iso3c", "sciname", "landings", "Genus")))
    assert got == [("ARG", "s1", pytest.approx(2.1), "g"), ("BRA", "s1 ", 1.0, None)]


def test_mean_flow_threshold(spark):
    extract = spark.createDataFrame(
        [(2015, "A", "B", "C", "foreign step 1", "x", 8.0), (2015, "A", "B", "C", "foreign step 1", "y", 7.0),
         (2011, "A", "B", "C", "foreign step 1", "y", 100.0), (2016, "A", None, "A", "domestic", "x", 4.0),
         (2017, "A", None, "A", "domestic", "x", 4.0)],
        "year int, source_country_iso3c string, exporter_iso3c string, consumer_iso3c string, "
        "consumption_source string, sciname string, consumption_live_t double",
    )
    got = sorted(rows(mean_annual_flows(extract)), key=str)
    assert got == [("A", "B", "C", "foreign step 1", "x", 1.0), ("A", None, "A", "domestic", "x", 1.0)]
