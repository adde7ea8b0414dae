"""Every job that has reference SQL returns the same rows and columns as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck, rows
from tradeflow import catalog, catalog_sql
from tradeflow.plans import allocation_sql, extract_sql, resolved_sql, risk_sql, shares_sql, taxon_names_sql, version_breaks_sql

CASES = {
    "normalize_taxonomy": (catalog.normalize_taxonomy, allocation_sql.NORMALIZE_TAXONOMY),
    "prepare_landings": (catalog.prepare_landings, allocation_sql.PREPARE_LANDINGS),
    "mean_annual_flows": (catalog.mean_annual_flows, allocation_sql.MEAN_ANNUAL_FLOWS),
    "reconcile_totals": (catalog.reconcile_totals, allocation_sql.RECONCILE_TOTALS),
    "species_level_ledger": (catalog.species_level_ledger, allocation_sql.SPECIES_LEVEL_LEDGER),
    "allocation_weights": (catalog.allocation_weights, allocation_sql.ALLOCATION_WEIGHTS),
    "landings_ledger": (catalog.landings_ledger, allocation_sql.LANDINGS_LEDGER),
    "latent_landings": (catalog.latent_landings, allocation_sql.LATENT_LANDINGS),
    "disaggregate_flows": (catalog.disaggregate_flows, allocation_sql.DISAGGREGATE_FLOWS),
    "unmatched_flows": (catalog.unmatched_flows, allocation_sql.UNMATCHED_FLOWS),
    "allocation_audit": (catalog.allocation_audit, allocation_sql.ALLOCATION_AUDIT),
    "series_by_category": (catalog.series_by_category, catalog_sql.SERIES_BY_CATEGORY),
    "series_faceted": (catalog.series_faceted, catalog_sql.SERIES_FACETED),
    "flow_links": (catalog.flow_links, catalog_sql.FLOW_LINKS),
    "top_n_breakdown": (catalog.top_n_breakdown, catalog_sql.TOP_N_BREAKDOWN),
    "per_capita_ranking": (catalog.per_capita_ranking, catalog_sql.PER_CAPITA_RANKING),
    "channel_series": (catalog.channel_series, catalog_sql.CHANNEL_SERIES),
    "intermediary_series": (catalog.intermediary_series, catalog_sql.INTERMEDIARY_SERIES),
    "intermediary_ranking": (catalog.intermediary_ranking, catalog_sql.INTERMEDIARY_RANKING),
    "export_share_by_taxon": (catalog.export_share_by_taxon, shares_sql.EXPORT_SHARE_BY_TAXON),
    "export_share_by_country": (catalog.export_share_by_country, shares_sql.EXPORT_SHARE_BY_COUNTRY),
    "export_share_focus_countries": (catalog.export_share_focus_countries, shares_sql.EXPORT_SHARE_FOCUS_COUNTRIES),
    "export_share_ranking": (catalog.export_share_ranking, shares_sql.EXPORT_SHARE_RANKING),
    "export_summary": (catalog.export_summary, shares_sql.EXPORT_SUMMARY),
    "export_summary_totals": (catalog.export_summary_totals, shares_sql.EXPORT_SUMMARY_TOTALS),
    "export_share_panel": (catalog.export_share_panel, shares_sql.EXPORT_SHARE_PANEL),
    "extract_shark_consumption": (catalog.extract_shark_consumption, extract_sql.EXTRACT_SHARK_CONSUMPTION),
    "extract_shark_production": (catalog.extract_shark_production_job, extract_sql.EXTRACT_SHARK_PRODUCTION),
    "shark_taxon_names": (catalog.shark_taxon_names, extract_sql.SHARK_TAXON_NAMES),
    "consistent_hs_series": (catalog.consistent_hs_series, extract_sql.CONSISTENT_HS_SERIES),
    "table_profile": (catalog.table_profile, catalog_sql.TABLE_PROFILE),
    "csv_round_trip": (catalog.csv_round_trip, extract_sql.CSV_ROUND_TRIP),
    "genus_group_flows": (catalog.genus_group_flows, catalog_sql.GENUS_GROUP_FLOWS),
    "genus_group_series": (catalog.genus_group_series, catalog_sql.GENUS_GROUP_SERIES),
    "uk_genus_group_sources": (catalog.uk_genus_group_sources, catalog_sql.UK_GENUS_GROUP_SOURCES),
    "uk_genus_group_species": (catalog.uk_genus_group_species, catalog_sql.UK_GENUS_GROUP_SPECIES),
    "genus_group_flow_links": (catalog.genus_group_flow_links, catalog_sql.GENUS_GROUP_FLOW_LINKS),
    "genus_group_per_capita": (catalog.genus_group_per_capita, catalog_sql.GENUS_GROUP_PER_CAPITA),
    "silky_flows": (catalog.silky_flows, catalog_sql.SILKY_FLOWS),
    "silky_series": (catalog.silky_series, catalog_sql.SILKY_SERIES),
    "silky_flow_links": (catalog.silky_flow_links, catalog_sql.SILKY_FLOW_LINKS),
    "silky_per_capita": (catalog.silky_per_capita, catalog_sql.SILKY_PER_CAPITA),
    "resolved_species_ranking": (catalog.resolved_species_ranking, resolved_sql.RESOLVED_SPECIES_RANKING),
    "resolved_consumer_ranking": (catalog.resolved_consumer_ranking, resolved_sql.RESOLVED_CONSUMER_RANKING),
    "resolved_producer_ranking": (catalog.resolved_producer_ranking, resolved_sql.RESOLVED_PRODUCER_RANKING),
    "raw_producer_ranking": (catalog.raw_producer_ranking, catalog_sql.RAW_PRODUCER_RANKING),
    "resolved_exporter_ranking": (catalog.resolved_exporter_ranking, resolved_sql.RESOLVED_EXPORTER_RANKING),
    "resolved_skate_rankings": (catalog.resolved_skate_rankings, resolved_sql.RESOLVED_SKATE_RANKINGS),
    "resolved_silky_rankings": (catalog.resolved_silky_rankings, resolved_sql.RESOLVED_SILKY_RANKINGS),
    "resolved_genus_group_rankings": (
        catalog.resolved_genus_group_rankings, resolved_sql.RESOLVED_GENUS_GROUP_RANKINGS),
    "resolved_case_study_links": (catalog.resolved_case_study_links, resolved_sql.RESOLVED_CASE_STUDY_LINKS),
    "retained_vs_exported": (catalog.retained_vs_exported, resolved_sql.RETAINED_VS_EXPORTED),
    "score_status": (catalog.score_status, risk_sql.SCORE_STATUS),
    "status_rankings": (catalog.status_rankings, risk_sql.STATUS_RANKINGS),
    "status_flow_links": (catalog.status_flow_links, risk_sql.STATUS_FLOW_LINKS),
    "galeorhinus_export_share": (catalog.galeorhinus_export_share, shares_sql.GALEORHINUS_EXPORT_SHARE),
    "galeorhinus_destinations": (catalog.galeorhinus_destinations, catalog_sql.GALEORHINUS_DESTINATIONS),
    "galeorhinus_sources_for_australia": (
        catalog.galeorhinus_sources_for_australia, catalog_sql.GALEORHINUS_SOURCES_FOR_AUSTRALIA),
    "galeorhinus_destinations_from_argentina": (
        catalog.galeorhinus_destinations_from_argentina, catalog_sql.GALEORHINUS_DESTINATIONS_FROM_ARGENTINA),
    "skate_flows": (catalog.skate_flows, catalog_sql.SKATE_FLOWS),
    "skate_consumer_series_by_channel": (
        catalog.skate_consumer_series_by_channel, catalog_sql.SKATE_CONSUMER_SERIES_BY_CHANNEL),
    "skate_consumer_series": (catalog.skate_consumer_series, catalog_sql.SKATE_CONSUMER_SERIES),
    "skate_destinations_by_source": (catalog.skate_destinations_by_source, catalog_sql.SKATE_DESTINATIONS_BY_SOURCE),
    "korea_import_sources": (catalog.korea_import_sources, catalog_sql.KOREA_IMPORT_SOURCES),
    "skate_flow_links": (catalog.skate_flow_links, catalog_sql.SKATE_FLOW_LINKS),
    "producer_risk": (catalog.producer_risk, risk_sql.PRODUCER_RISK),
    "consumer_risk": (catalog.consumer_risk, risk_sql.CONSUMER_RISK),
    "risk_comparison": (catalog.risk_comparison, risk_sql.RISK_COMPARISON),
    "threatened_consumption_series": (catalog.threatened_consumption_series, risk_sql.THREATENED_CONSUMPTION_SERIES),
    "species_report": (catalog.species_report, resolved_sql.SPECIES_REPORT),
    "lost_name_matches": (catalog.lost_name_matches, taxon_names_sql.LOST_NAME_MATCHES),
    "version_break_effects": (catalog.version_break_effects, version_breaks_sql.VERSION_BREAK_EFFECTS),
}

# Jobs whose inputs have no conflict-free taxonomy in the odd-row copy.
NEEDS_CLEAN_TAXONOMY = {
    name for name in CASES
    if name in {"normalize_taxonomy", "prepare_landings", "reconcile_totals", "species_level_ledger",
                "allocation_weights", "landings_ledger", "latent_landings", "disaggregate_flows",
                "unmatched_flows", "allocation_audit", "retained_vs_exported", "status_rankings",
                "status_flow_links", "producer_risk", "consumer_risk", "risk_comparison",
                "threatened_consumption_series", "species_report"}
    or name.startswith("resolved_")
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, con, name):
    job, sql = CASES[name]
    df = job(spark, sf001)
    result = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in result.columns]
    assert_same_rows(rows(df), result.fetchall())


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(set(CASES) - NEEDS_CLEAN_TAXONOMY))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_con, name):
    """The copy with NULLs, repeated rows and repeated keys gives the same answers."""
    job, sql = CASES[name]
    assert_same_rows(rows(job(spark, odd_dir)), odd_con.sql(sql).fetchall())


def test_conflicting_taxonomy_stops_allocation(spark, odd_dir):
    """The odd-row copy lists some species with two rank sets: the allocation refuses it."""
    with pytest.raises(Exception, match="conflicting ranks"):
        catalog.disaggregated_flows(spark, odd_dir).collect()


def test_export_share_trend_matches_direct_fits(spark, sf001, con):
    """The trend of each focus country equals direct weighted fits over the SQL panel."""
    import numpy as np

    from tests.test_files_and_trend import brute_force_loess
    from tradeflow.constants import FOCUS_COUNTRIES

    panel = con.sql(shares_sql.EXPORT_SHARE_PANEL).fetchall()
    got = {(s, y): f for s, y, _, _, f in rows(catalog.export_share_trend(spark, sf001))}
    expected = {}
    for country in FOCUS_COUNTRIES:
        pts = sorted((y, x, sh) for y, s, sh, x, _ in panel if s == country and sh is not None)
        if not pts:
            continue
        fits = brute_force_loess(np.array([p[1] for p in pts]), np.array([p[2] for p in pts]))
        expected.update({(country, p[0]): f for p, f in zip(pts, fits)})
    assert set(got) == set(expected)
    for key, want in expected.items():
        if want is None:
            assert got[key] is None, key
        else:
            assert got[key] == pytest.approx(want, rel=1e-6, abs=1e-6), key
