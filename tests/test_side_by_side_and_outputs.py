"""Side-by-side tables keep one row per key, and written outputs are replaced on rerun.

The per-country figures built here are made up for the tests.
"""

from __future__ import annotations

import pytest

from tests.conftest import rows
from tradeflow import catalog
from tradeflow.plans.allocation import reconcile_totals
from tradeflow.plans.risk import risk_comparison
from tradeflow.session import output_dir
from tradeflow.sources import saved


def test_reconcile_merges_keys_from_both_sides(spark):
    flows = spark.createDataFrame(
        [("ARG", 2.0), ("ARG", 3.0), (None, 1.0), ("BRA", 4.0)],
        "source_country_iso3c string, consumption_live_t double",
    )
    ledger = spark.createDataFrame(
        [("ARG", 10.0), (None, 0.5), ("CHL", 7.0)], "source_country_iso3c string, landings double"
    )
    got = {r[0]: r[1:] for r in rows(reconcile_totals(flows, ledger))}
    assert got == {
        "ARG": (5.0, 10.0, 5.0),
        None: (1.0, 0.5, 0.5),
        "BRA": (4.0, None, None),
        "CHL": (None, 7.0, None),
    }


def test_risk_comparison_keeps_one_sided_countries(spark):
    producer = spark.createDataFrame(
        [("ARG", 1.5, 10.0), ("BRA", None, 3.0)],
        "source_country_iso3c string, rl_producer_score double, production_live_t double",
    )
    consumer = spark.createDataFrame(
        [("ARG", 2.0, 4.0), ("GBR", 0.5, 1.0)],
        "source_country_iso3c string, rl_consumer_score double, consumption_live_t double",
    )
    got = {r[0]: r[1:] for r in rows(risk_comparison(producer, consumer))}
    assert got == {
        "ARG": (1.5, 10.0, 2.0, 4.0),
        "BRA": (None, 3.0, None, None),
        "GBR": (None, None, 0.5, 1.0),
    }


def test_a_rerun_replaces_the_output_and_leaves_earlier_files(spark, sf0001):
    first = catalog.export_summary(spark, sf0001)
    second = catalog.export_summary(spark, sf0001)
    folder = output_dir(spark, "export_summary", sf0001)
    assert spark.sparkContext.applicationId not in folder
    assert output_dir(spark, "export_summary", sf0001 + "/") == folder
    assert sorted(rows(first)) == sorted(rows(second)) != []
    files = saved.current(spark, f"{folder}/elasmo_export_shares").files
    assert all(files in file for file in spark.read.text(files).inputFiles())


def test_same_job_over_other_tables_gets_its_own_folder(spark, sf0001, sf001):
    assert output_dir(spark, "export_summary", sf0001) != output_dir(spark, "export_summary", sf001)


@pytest.mark.parametrize("job", ["extract_shark_consumption", "csv_round_trip", "consistent_hs_series"])
def test_written_copies_read_back_whole(spark, sf0001, job):
    from tradeflow.catalog import Inputs

    expected = Inputs(spark, sf0001).extract().count() if job != "consistent_hs_series" else None
    got = getattr(catalog, job)(spark, sf0001).count()
    if expected is not None:
        assert got == expected
    else:
        assert got > 0
