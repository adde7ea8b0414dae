"""Reference SQL (DuckDB dialect) for the analyses of the resolved flows."""

from tradeflow.operators.reference_sql import links_sql, top_n_sql
from tradeflow.plans.allocation_sql import RESOLVED_CTES

RESOLVED_SPECIES_RANKING = top_n_sql(
    "SELECT * FROM resolved", "sciname", "consumption_source", n=15, ctes=RESOLVED_CTES
)
RESOLVED_CONSUMER_RANKING = top_n_sql(
    "SELECT * FROM resolved", "consumer_iso3c", "consumption_source", n=15, ctes=RESOLVED_CTES
)
RESOLVED_PRODUCER_RANKING = top_n_sql(
    "SELECT 'consumption_source' AS fill_by, consumption_source AS f, * FROM resolved UNION ALL "
    "SELECT 'data_source', data_source, * FROM resolved",
    "source_country_iso3c", "f", n=25, by=("fill_by",), ctes=RESOLVED_CTES,
)
RESOLVED_EXPORTER_RANKING = top_n_sql(
    "SELECT * FROM resolved WHERE consumption_source <> 'domestic'",
    "exporter_iso3c", "consumption_source", n=15, ctes=RESOLVED_CTES,
)
RESOLVED_SKATE_RANKINGS = top_n_sql(
    "SELECT 'sciname' AS by, sciname AS g, * FROM skate_rows UNION ALL "
    "SELECT 'consumer', consumer_iso3c, * FROM skate_rows",
    "g", "consumption_source", n=20, by=("by",),
    ctes=RESOLVED_CTES + ", skate_rows AS (SELECT * FROM resolved WHERE sciname IN "
    "(SELECT sciname FROM taxa WHERE ord = 'rajiformes'))",
)
RESOLVED_SILKY_RANKINGS = top_n_sql(
    "SELECT 'sciname' AS by, sciname AS g, * FROM silky_rows UNION ALL "
    "SELECT 'consumer', consumer_iso3c, * FROM silky_rows UNION ALL "
    "SELECT 'producer', source_country_iso3c, * FROM silky_rows",
    "g", "consumption_source", n=20, by=("by",),
    ctes=RESOLVED_CTES + ", silky_rows AS (SELECT * FROM resolved WHERE sciname = 'carcharhinus falciformis')",
)
RETAINED_VS_EXPORTED = f"""WITH {RESOLVED_CTES}
SELECT sciname,
  sum(CASE WHEN consumption_source = 'domestic' THEN consumption_live_t ELSE 0.0 END) AS retained,
  sum(CASE WHEN consumption_source <> 'domestic' AND contains(consumption_source, 'foreign')
           THEN consumption_live_t ELSE 0.0 END) AS exported,
  sum(CASE WHEN consumption_source IS NULL OR (consumption_source <> 'domestic'
           AND NOT contains(consumption_source, 'foreign')) THEN consumption_live_t ELSE 0.0 END) AS unclassified
FROM resolved GROUP BY sciname"""

_GENUS_GROUP_ROWS = (
    ", gg_rows AS (SELECT * FROM resolved WHERE sciname IN (SELECT sciname FROM sciname_metadata "
    "WHERE Genus IN ('galeorhinus', 'squalus', 'scyliorhinus', 'mustelus')))"
)

RESOLVED_GENUS_GROUP_RANKINGS = top_n_sql(
    "SELECT 'sciname' AS by, sciname AS g, * FROM gg_rows UNION ALL "
    "SELECT 'consumer', consumer_iso3c, * FROM gg_rows",
    "g", "consumption_source", n=20, by=("by",), ctes=RESOLVED_CTES + _GENUS_GROUP_ROWS,
)

RESOLVED_CASE_STUDY_LINKS = links_sql(
    "SELECT 'skates' AS variant, * FROM resolved WHERE sciname IN (SELECT sciname FROM taxa WHERE ord = 'rajiformes') "
    "UNION ALL SELECT 'genus_group', * FROM gg_rows "
    "UNION ALL SELECT 'silky', * FROM resolved WHERE sciname = 'carcharhinus falciformis' "
    "AND consumption_source <> 'domestic'",
    (("sciname", "Species"), ("source_country_iso3c", "Producer"), ("consumer_iso3c", "Consumer")),
    cutoff=0.03, by=("variant",), ctes=RESOLVED_CTES + _GENUS_GROUP_ROWS,
)

SPECIES_REPORT = f"WITH {RESOLVED_CTES}" + """
SELECT sciname, sum(consumption_live_t) AS total_t,
  coalesce(sum(consumption_live_t) FILTER (WHERE consumption_source = 'domestic'), 0) AS retained,
  coalesce(sum(consumption_live_t) FILTER (WHERE consumption_source <> 'domestic' AND contains(consumption_source, 'foreign')), 0) AS exported,
  coalesce(sum(consumption_live_t) FILTER (WHERE data_source = 'added from latent landings'), 0) AS latent_t,
  count(DISTINCT source_country_iso3c) AS producers, count(DISTINCT consumer_iso3c) AS consumers,
  (SELECT max(CASE status WHEN 'LC' THEN 0.0 WHEN 'NT' THEN 1.0 WHEN 'VU' THEN 2.0 WHEN 'EN' THEN 3.0 WHEN 'CR' THEN 4.0 END)
   FROM red_list WHERE lower(species) = sciname) AS rl_score
FROM resolved GROUP BY sciname"""
