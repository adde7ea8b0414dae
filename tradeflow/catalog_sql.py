"""Reference SQL (DuckDB dialect) for the chart and case-study jobs of :mod:`tradeflow.catalog`."""

from tradeflow.operators.reference_sql import links_sql, series_sql, top_n_sql, top_values_sql
from tradeflow.plans.extract_sql import EXTRACT_CTE

_FOREIGN = "contains(consumption_source, 'foreign')"
_RECENT_FOREIGN = f"{_FOREIGN} AND year BETWEEN 2017 AND 2023"
_TRADE_STAGES = (("sciname_hs_modified", "Taxa"), ("source_country_iso3c", "Producer"), ("consumer_iso3c", "Consumer"))

# Extract rows of the four small-shark genera, and skate rows with channels collapsed.
_GROUPS_CTE = f"""{EXTRACT_CTE},
genus_group AS (
  SELECT * FROM extract WHERE sciname IN (
    SELECT sciname FROM sciname_metadata
    WHERE Genus IN ('galeorhinus', 'squalus', 'scyliorhinus', 'mustelus'))
),
skates AS (
  SELECT * REPLACE (CASE WHEN {_FOREIGN} THEN 'foreign' ELSE consumption_source END AS consumption_source)
  FROM extract
  WHERE sciname_hs_modified IN (SELECT sciname FROM sciname_metadata WHERE contains(common_name, 'skate'))
),
silky AS (SELECT * FROM extract WHERE sciname = 'carcharhinus falciformis'),
tope AS (SELECT * FROM extract WHERE contains(sciname, 'galeorhinus'))"""


def _per_capita(rows: str) -> str:
    inner = top_n_sql(
        f"SELECT * FROM {rows} WHERE year = 2023", "consumer_iso3c", "consumption_source",
        measure="consumption_percap_live_kg", n=10, ctes=_GROUPS_CTE,
    )
    return f'SELECT rank, "group" AS consumer_iso3c, fill AS consumption_source, value, group_total FROM ({inner}) q'


def _two_dimensions(rows: str, cutoff: float | None) -> str:
    stacked = (
        f"SELECT 'source' AS dimension, year, source_country_iso3c AS cat, consumption_live_t FROM {rows} "
        f"UNION ALL SELECT 'consumer', year, consumer_iso3c, consumption_live_t FROM {rows}"
    )
    return series_sql(stacked, "cat", by=("dimension",), cutoff=cutoff, ctes=_GROUPS_CTE)


SERIES_BY_CATEGORY = series_sql("SELECT * FROM extract", "consumer_iso3c", cutoff=0.03, ctes=EXTRACT_CTE)

_COLLAPSED = (
    "SELECT * REPLACE (CASE WHEN contains(consumption_source, 'foreign') THEN 'foreign' "
    "ELSE consumption_source END AS consumption_source) FROM extract"
)
SERIES_FACETED = series_sql(
    f"SELECT consumption_source AS facet, * FROM ({_COLLAPSED}) c "
    f"WHERE consumption_source IN ({top_values_sql(_COLLAPSED, 'consumption_source', 3)})",
    "consumer_iso3c", by=("facet",), ctes=EXTRACT_CTE,
)

FLOW_LINKS = links_sql(
    f"SELECT * FROM extract WHERE {_RECENT_FOREIGN}", _TRADE_STAGES, cutoff=0.03, ctes=EXTRACT_CTE
)

TOP_N_BREAKDOWN = top_n_sql("SELECT * FROM extract", "consumer_iso3c", "consumption_source", n=10, ctes=EXTRACT_CTE)

PER_CAPITA_RANKING = _per_capita("extract")

CHANNEL_SERIES = series_sql("SELECT * FROM extract", "consumption_source", ctes=EXTRACT_CTE)

INTERMEDIARY_SERIES = series_sql(
    "SELECT * FROM extract WHERE consumption_source = 'foreign step 2'", "exporter_iso3c", ctes=EXTRACT_CTE
)

INTERMEDIARY_RANKING = (
    'SELECT rank, "group" AS exporter_iso3c, group_total AS consumption_live_t FROM ('
    + top_n_sql(
        "SELECT * FROM extract WHERE consumption_source = 'foreign step 2' AND year = 2023",
        "exporter_iso3c", None, n=10, ctes=EXTRACT_CTE,
    )
    + ") q"
)

GENUS_GROUP_FLOWS = f"WITH {_GROUPS_CTE} SELECT * FROM genus_group"
GENUS_GROUP_SERIES = _two_dimensions("genus_group", None)
UK_GENUS_GROUP_SOURCES = series_sql(
    "SELECT * FROM genus_group WHERE consumer_iso3c = 'GBR'", "source_country_iso3c", ctes=_GROUPS_CTE
)
UK_GENUS_GROUP_SPECIES = series_sql(
    f"SELECT * FROM genus_group WHERE consumer_iso3c = 'GBR' AND {_FOREIGN}", "sciname", cutoff=0.03,
    ctes=_GROUPS_CTE,
)
GENUS_GROUP_FLOW_LINKS = links_sql(
    f"SELECT * FROM genus_group WHERE {_RECENT_FOREIGN}", _TRADE_STAGES, cutoff=0.03, ctes=_GROUPS_CTE
)
GENUS_GROUP_PER_CAPITA = _per_capita("genus_group")

SILKY_FLOWS = f"WITH {_GROUPS_CTE} SELECT * FROM silky"
SILKY_SERIES = _two_dimensions("silky", 0.03)
SILKY_FLOW_LINKS = links_sql(
    f"SELECT * FROM silky WHERE {_RECENT_FOREIGN}", _TRADE_STAGES, cutoff=0.03, ctes=_GROUPS_CTE
)
SILKY_PER_CAPITA = _per_capita("silky")

GALEORHINUS_DESTINATIONS = series_sql(
    f"SELECT * FROM tope WHERE {_FOREIGN} AND source_country_iso3c IN ('ARG', 'NZL', 'ZAF')",
    "consumer_iso3c", stacked=False, ctes=_GROUPS_CTE,
)
GALEORHINUS_SOURCES_FOR_AUSTRALIA = series_sql(
    "SELECT * FROM tope WHERE consumer_iso3c = 'AUS'", "source_country_iso3c", cutoff=0.03, ctes=_GROUPS_CTE
)
GALEORHINUS_DESTINATIONS_FROM_ARGENTINA = series_sql(
    "SELECT * FROM tope WHERE source_country_iso3c = 'ARG'", "consumer_iso3c", cutoff=0.01, ctes=_GROUPS_CTE
)

SKATE_FLOWS = f"WITH {_GROUPS_CTE} SELECT * FROM skates"
SKATE_CONSUMER_SERIES_BY_CHANNEL = series_sql(
    "SELECT consumption_source AS facet, * FROM skates WHERE consumption_source IN ("
    + top_values_sql("SELECT * FROM skates", "consumption_source", 3) + ")",
    "consumer_iso3c", by=("facet",), ctes=_GROUPS_CTE,
)
SKATE_CONSUMER_SERIES = series_sql(
    "SELECT 'all' AS variant, * FROM skates UNION ALL "
    "SELECT 'foreign' AS variant, * FROM skates WHERE consumption_source = 'foreign'",
    "consumer_iso3c", by=("variant",), ctes=_GROUPS_CTE,
)
SKATE_DESTINATIONS_BY_SOURCE = series_sql(
    "SELECT * FROM skates WHERE source_country_iso3c IN ('ARG', 'KOR')",
    "consumer_iso3c", by=("source_country_iso3c",), cutoff=0.03, ctes=_GROUPS_CTE,
)
KOREA_IMPORT_SOURCES = series_sql(
    f"SELECT 'all_taxa' AS variant, * FROM extract WHERE consumer_iso3c = 'KOR' AND {_FOREIGN} UNION ALL "
    f"SELECT 'skates' AS variant, * FROM skates WHERE consumer_iso3c = 'KOR' AND {_FOREIGN}",
    "source_country_iso3c", by=("variant",), cutoff=0.03, ctes=_GROUPS_CTE,
)
SKATE_FLOW_LINKS = links_sql(
    "SELECT * FROM skates WHERE consumption_source = 'foreign' AND year BETWEEN 2017 AND 2023 "
    "AND sciname <> 'rajiformes'",
    _TRADE_STAGES, cutoff=0.03, ctes=_GROUPS_CTE,
)

RAW_PRODUCER_RANKING = top_n_sql(
    "SELECT * FROM extract", "source_country_iso3c", "consumption_source", n=25, ctes=EXTRACT_CTE
)

TABLE_PROFILE = """SELECT column_name, CAST(ordinal_position AS INTEGER) AS position,
  CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
                 WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type,
  (SELECT count(*) FROM consumption) AS row_count
FROM information_schema.columns WHERE table_name = 'consumption'"""
