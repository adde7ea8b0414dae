"""Jobs on small tables whose results are worked out by hand. All flows, landings and statuses are made up for the tests."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, rows
from tradeflow import catalog
from tradeflow.sources.schemas import SCHEMAS

TOPE, HOUND, SILKY, RAY = "galeorhinus galeus", "mustelus mustelus", "carcharhinus falciformis", "raja clavata"
EATEN = "direct human consumption"
NAMES = [
    (TOPE, "tope shark", "galeorhinus", "chondrichthyes"), (HOUND, "smooth-hound", "mustelus", "chondrichthyes"),
    (SILKY, "silky shark", "carcharhinus", "chondrichthyes"), (RAY, "thornback skate", "raja", "chondrichthyes"),
    ("dipturus batis", "Blue Skate", "dipturus", "chondrichthyes"), ("raja", None, "raja", "chondrichthyes"),
    ("thunnus alalunga", "albacore", "thunnus", "osteichthyes"), ("elasmobranchii", None, None, None),
]
FLOWS = [
    (2023, "HS17", "ARG", None, "ARG", "domestic", TOPE, TOPE, EATEN, 6.0, 1.0),
    (2023, "HS17", "ARG", "ARG", "GBR", "foreign step 1", TOPE, TOPE, EATEN, 2.0, 0.5),
    (2023, "HS17", "ARG", "CHN", "GBR", "foreign step 2", HOUND, TOPE, EATEN, 2.0, 0.25),
    (2021, "HS17", "NZL", "CHN", "GBR", "foreign step 2", TOPE, RAY, EATEN, 3.0, None),
    (2023, "HS17", "IDN", None, "IDN", "domestic", SILKY, SILKY, EATEN, 5.0, 2.0),
    (2023, "HS17", "IDN", "SGP", "CHN", "foreign step 2", SILKY, None, EATEN, 5.0, 1.5),
    (2022, "HS17", "ESP", "ESP", "FRA", "foreign step 1", "elasmobranchii", RAY, EATEN, 4.0, 0.1),
    (2022, "HS17", "ESP", "ESP", "FRA", "foreign step 1", "elasmobranchii", "dipturus batis", EATEN, 1.0, 0.1),
    # Not in the extract: another version of the year, a bony fish, another use.
    (2023, "HS12", "ARG", None, "ARG", "domestic", TOPE, TOPE, EATEN, 100.0, 9.0),
    (2023, "HS17", "ARG", None, "ARG", "domestic", "thunnus alalunga", TOPE, EATEN, 100.0, 9.0),
    (2023, "HS17", "ARG", None, "ARG", "domestic", TOPE, TOPE, "fishmeal", 100.0, 9.0),
]
#: A mean of 10 t of "raja" eaten at home and of 2 t of tope sold to Britain, against landings of 42 t.
PERIOD = [
    (2014, "HS12", "ARG", None, "ARG", "domestic", "raja", "raja", EATEN, 80.0, 1.0),
    (2014, "HS12", "ARG", "ARG", "GBR", "foreign step 1", TOPE, TOPE, EATEN, 16.0, 1.0),
]


def saved(spark, folder, flows):
    columns = (
        "year hs_version source_country_iso3c exporter_iso3c consumer_iso3c consumption_source sciname"
        " sciname_hs_modified end_use consumption_live_t consumption_percap_live_kg"
    ).split()
    ranks = [("Raja clavata", "Raja", "Rajidae", "Rajiformes"), ("Raja alba", "Raja", "Rajidae", "Rajiformes")]
    ranks += [("Galeorhinus galeus", "Galeorhinus", "Triakidae", "Carcharhiniformes")]
    taxa = "species_binomial genus_name family_name order_name class_name edge_scientific_name".split()
    given = {
        "consumption": (columns, flows),
        "sciname_metadata": (["sciname", "common_name", "Genus", "Superclass"], NAMES),
        "prod": (["iso3c", "sciname", "year", "live_weight_t"], [("ARG", TOPE, 2020, None), ("ARG", "thunnus alalunga", 2020, 1.0), ("ESP", "elasmobranchii", 1990, 2.0)]),
        "taxonomy": (taxa, [(*rank, "Chondrichthyes", rank[0]) for rank in ranks]),
        "landings": (["country", "species", "landings"], [("ARG", "Raja clavata", 30.0), ("ARG", "raja alba", 10.0), ("ARG", "GALEORHINUS GALEUS", 2.0)]),
        "red_list": (["X", "species", "status"], [(1, "Raja clavata", "NT"), (2, "Raja alba", "DD"), (3, "Galeorhinus galeus", "CR")]),
        "countries": (["iso3c", "country_name"], [("ARG", "Argentina")]),
    }
    for name, (names, data) in given.items():
        made = [tuple(dict(zip(names, row, strict=True)).get(field.name) for field in SCHEMAS[name]) for row in data]
        spark.createDataFrame(made, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def recent(spark, tmp_path_factory):
    return saved(spark, tmp_path_factory.mktemp("recent"), FLOWS)


@pytest.fixture(scope="module")
def period(spark, tmp_path_factory):
    return saved(spark, tmp_path_factory.mktemp("period"), PERIOD)


EXPECTED = {
    "shark_taxon_names": [(name,) for name in (TOPE, HOUND, SILKY, RAY, "dipturus batis", "raja", "elasmobranchii")],
    "extract_shark_production_job": [("ARG", TOPE, 2020, None, None, None), ("ESP", "elasmobranchii", 1990, None, None, 2.0)],
    "export_share_by_taxon": [
        (2023, "ARG", "domestic", TOPE, 6.0, 75.0), (2023, "ARG", "foreign", TOPE, 2.0, 25.0), (2023, "ARG", "foreign", HOUND, 2.0, 100.0),
        (2021, "NZL", "foreign", TOPE, 3.0, 100.0), (2023, "IDN", "domestic", SILKY, 5.0, 50.0), (2023, "IDN", "foreign", SILKY, 5.0, 50.0),
        (2022, "ESP", "foreign", "elasmobranchii", 5.0, 100.0),
    ],
    "export_share_panel": [(2023, "ARG", 40.0, 10.0, 4.0), (2021, "NZL", 100.0, 3.0, 3.0), (2023, "IDN", 50.0, 10.0, 5.0), (2022, "ESP", 100.0, 5.0, 5.0)],
    "intermediary_series": [
        (2021, "CHN", 3.0), (2022, "CHN", 0.0), (2023, "CHN", 2.0), (2021, "SGP", 0.0), (2022, "SGP", 0.0), (2023, "SGP", 5.0),
    ],
    "intermediary_ranking": [(1, "SGP", 5.0), (2, "CHN", 2.0)],
    "uk_genus_group_sources": [
        (2021, "ARG", 0.0), (2022, "ARG", 0.0), (2023, "ARG", 4.0), (2021, "NZL", 3.0), (2022, "NZL", 0.0), (2023, "NZL", 0.0),
    ],
    "genus_group_per_capita": [
        (1, "ARG", "domestic", 1.0, 1.0), (2, "GBR", "foreign step 1", 0.5, 0.75), (2, "GBR", "foreign step 2", 0.25, 0.75),
    ],
    "genus_group_flow_links": [
        (1, "Taxa", TOPE, "Producer", "ARG", 4.0), (1, "Taxa", RAY, "Producer", "NZL", 3.0),
        (2, "Producer", "ARG", "Consumer", "GBR", 4.0), (2, "Producer", "NZL", "Consumer", "GBR", 3.0),
    ],
    "silky_per_capita": [(1, "IDN", "domestic", 2.0, 2.0), (2, "CHN", "foreign step 2", 1.5, 1.5)],
    "galeorhinus_destinations": [(2023, "GBR", 2.0), (2021, "GBR", 3.0)],
    "per_capita_ranking": [
        (1, "IDN", "domestic", 2.0, 2.0), (2, "CHN", "foreign step 2", 1.5, 1.5), (3, "ARG", "domestic", 1.0, 1.0),
        (4, "GBR", "foreign step 1", 0.5, 0.75), (4, "GBR", "foreign step 2", 0.25, 0.75),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_recent_flows(spark, recent, job):
    assert_same_rows(rows(getattr(catalog, job)(spark, recent)), EXPECTED[job])


def test_case_study_flows_keep_their_columns(spark, recent):
    def flows(job):
        found = getattr(catalog, job)(spark, recent)
        assert found.columns == SCHEMAS["consumption"].names
        return sorted(rows(found.select("source_country_iso3c", "consumption_source", "consumption_live_t")))

    assert flows("genus_group_flows") == [("ARG", "domestic", 6.0), ("ARG", "foreign step 1", 2.0), ("ARG", "foreign step 2", 2.0), ("NZL", "foreign step 2", 3.0)]
    assert flows("silky_flows") == [("IDN", "domestic", 5.0), ("IDN", "foreign step 2", 5.0)]
    assert flows("skate_flows") == [("ESP", "foreign", 4.0), ("NZL", "foreign", 3.0)]


#: "raja" splits 30 : 10; what isn't eaten by then, 22.5 t and 7.5 t, is latent and eaten at home.
ALLOCATED = {
    "resolved_species_ranking": [(1, RAY, "domestic", 30.0, 30.0), (2, "raja alba", "domestic", 10.0, 10.0), (3, TOPE, "foreign step 1", 2.0, 2.0)],
    "resolved_consumer_ranking": [(1, "ARG", "domestic", 40.0, 40.0), (2, "GBR", "foreign step 1", 2.0, 2.0)],
    "resolved_producer_ranking": [
        ("consumption_source", 1, "ARG", "domestic", 40.0, 42.0), ("consumption_source", 1, "ARG", "foreign step 1", 2.0, 42.0),
        ("data_source", 1, "ARG", "disaggregated from trade data", 12.0, 42.0), ("data_source", 1, "ARG", "added from latent landings", 30.0, 42.0),
    ],
    "resolved_exporter_ranking": [(1, "ARG", "foreign step 1", 2.0, 2.0)],
    "resolved_skate_rankings": [
        ("sciname", 1, RAY, "domestic", 30.0, 30.0), ("sciname", 2, "raja alba", "domestic", 10.0, 10.0), ("consumer", 1, "ARG", "domestic", 40.0, 40.0),
    ],
    "status_rankings": [
        ("consumer", 1, "ARG", "NT", 4, 30.0, 40.0), ("consumer", 1, "ARG", None, None, 10.0, 40.0), ("consumer", 2, "GBR", "CR", 1, 2.0, 2.0),
        ("producer", 1, "ARG", "NT", 4, 30.0, 42.0), ("producer", 1, "ARG", None, None, 10.0, 42.0), ("producer", 1, "ARG", "CR", 1, 2.0, 42.0),
    ],
}


@pytest.mark.parametrize("job", ALLOCATED)
def test_allocated_flows(spark, period, job):
    assert_same_rows(rows(getattr(catalog, job)(spark, period)), ALLOCATED[job])


def test_traded_status_links(spark, period):
    links = catalog.status_flow_links(spark, period).where("variant = 'traded'").drop("variant")
    assert_same_rows(rows(links), [(1, "RL Cat", "CR", "Source", "ARG", 2.0), (2, "Source", "ARG", "Consumer", "GBR", 2.0)])


def test_country_rankings_do_not_need_species(spark, sf0001):
    flows = catalog.Inputs(spark, sf0001).allocation()
    keys = ["source_country_iso3c", "exporter_iso3c", "consumer_iso3c", "consumption_source", "data_source"]
    split, whole = (rows(df.groupBy(keys).agg({"consumption_live_t": "sum"})) for df in (flows.disaggregated, flows.unsplit))
    assert_same_rows(whole, split)
    assert flows.unsplit.count() < flows.disaggregated.count()
