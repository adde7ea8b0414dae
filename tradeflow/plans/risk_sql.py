"""Reference SQL (DuckDB dialect) for the Red List scoring and status analyses."""

from tradeflow.operators.reference_sql import links_sql, top_n_sql
from tradeflow.plans.allocation_sql import ALLOCATION_BASE, RESOLVED_CTES

SCORE_STATUS = """SELECT lower(species) AS species, status,
  CASE status WHEN 'LC' THEN 0.0 WHEN 'NT' THEN 1.0 WHEN 'VU' THEN 2.0 WHEN 'EN' THEN 3.0
              WHEN 'CR' THEN 4.0 END AS rl_score
FROM red_list"""

# Resolved flows with an assessed status; status kept for the five scored categories only.
_STATUS_CTES = RESOLVED_CTES + f""",
scores AS ({SCORE_STATUS}),
status_rows AS (
  SELECT r.*, CASE WHEN s.status IN ('CR', 'EN', 'VU', 'NT', 'LC') THEN s.status END AS status
  FROM resolved r JOIN scores s ON s.species = r.sciname WHERE s.status IS NOT NULL
)"""

_RANKED = top_n_sql(
    "SELECT 'consumer' AS by, consumer_iso3c AS g, * FROM status_rows UNION ALL "
    "SELECT 'producer', source_country_iso3c, * FROM status_rows",
    "g", "status", n=20, by=("by",), ctes=_STATUS_CTES,
)
STATUS_RANKINGS = f"""SELECT "by", rank, "group", fill AS status,
  CAST(CASE fill WHEN 'CR' THEN 1 WHEN 'EN' THEN 2 WHEN 'VU' THEN 3 WHEN 'NT' THEN 4 WHEN 'LC' THEN 5 END AS INTEGER)
    AS status_order, value, group_total
FROM ({_RANKED}) q"""

STATUS_FLOW_LINKS = links_sql(
    "SELECT 'all' AS variant, * FROM status_rows UNION ALL "
    "SELECT 'traded', * FROM status_rows WHERE consumption_source <> 'domestic'",
    (("status", "RL Cat"), ("source_country_iso3c", "Source"), ("consumer_iso3c", "Consumer")),
    cutoff=0.03, by=("variant",), ctes=_STATUS_CTES,
)

# Assessed rows of the four small-shark genera (names from sciname_metadata).
_GENUS_GROUP_STATUS = RESOLVED_CTES + f""",
scores AS ({SCORE_STATUS}),
gg AS (
  SELECT r.*, s.rl_score FROM resolved r JOIN scores s ON s.species = r.sciname
  WHERE s.status IS NOT NULL AND r.sciname IN (
    SELECT sciname FROM sciname_metadata WHERE Genus IN ('galeorhinus', 'squalus', 'scyliorhinus', 'mustelus'))
)"""


def _weighted(key: str, score: str, volume: str) -> str:
    return f"""SELECT {key} AS source_country_iso3c,
  CASE WHEN count(consumption_live_t * rl_score) = count(*) AND sum(consumption_live_t) <> 0
       THEN sum(consumption_live_t * rl_score) / sum(consumption_live_t) END AS {score},
  sum(consumption_live_t) AS {volume}
FROM gg GROUP BY {key}"""


PRODUCER_RISK = f"WITH {_GENUS_GROUP_STATUS} " + _weighted("source_country_iso3c", "rl_producer_score", "production_live_t")
CONSUMER_RISK = f"WITH {_GENUS_GROUP_STATUS} " + _weighted("consumer_iso3c", "rl_consumer_score", "consumption_live_t")
RISK_COMPARISON = f"""WITH {_GENUS_GROUP_STATUS},
p AS ({_weighted("source_country_iso3c", "rl_producer_score", "production_live_t")}),
c AS ({_weighted("consumer_iso3c", "rl_consumer_score", "consumption_live_t")})
SELECT coalesce(p.source_country_iso3c, c.source_country_iso3c) AS source_country_iso3c,
       p.rl_producer_score, p.production_live_t, c.rl_consumer_score, c.consumption_live_t
FROM p FULL OUTER JOIN c ON p.source_country_iso3c IS NOT DISTINCT FROM c.source_country_iso3c"""


def _yearly_levels() -> str:
    """Weights and what is left of every year's ledger, level by level."""
    parts = []
    for i, rank in enumerate(("genus", "family", "ord", "cls"), start=1):
        parts.append(f"""w{i} AS (
  SELECT year, s, {rank} AS parent, sciname, left_t / sum(left_t) OVER (PARTITION BY year, s, {rank}) AS prop
  FROM y{i - 1} WHERE {rank} IS NOT NULL
),
a{i} AS (
  SELECT f.year, f.s, f.c, f.n, w.sciname, f.t * w.prop AS t
  FROM f JOIN w{i} w ON w.year = f.year AND w.s = f.s AND w.parent = f.sciname
),
y{i} AS (
  SELECT * EXCLUDE (gone) REPLACE (left_t - coalesce(gone, 0) AS left_t)
  FROM (SELECT y.*, (SELECT sum(t) FROM a{i} a WHERE a.year = y.year AND a.s = y.s AND a.sciname = y.sciname) AS gone FROM y{i - 1} y)
  WHERE left_t - coalesce(gone, 0) > 1e-9
)""")
    return ",\n".join(parts)


THREATENED_CONSUMPTION_SERIES = f"""WITH {ALLOCATION_BASE},
f AS (
  SELECT row_number() OVER () AS n, year, source_country_iso3c AS s, consumer_iso3c AS c, sciname, consumption_live_t AS t
  FROM extract
),
y0 AS (
  SELECT * EXCLUDE (landings, gone), landings - coalesce(gone, 0) AS left_t FROM (
    SELECT y.year, l.source_country_iso3c AS s, l.* EXCLUDE (source_country_iso3c),
      (SELECT sum(t) FROM f WHERE f.year = y.year AND f.s = l.source_country_iso3c AND f.sciname = l.sciname
       AND f.sciname IN (SELECT sciname FROM taxa)) AS gone
    FROM ledger l, range(1996, 2024) y(year)
  ) WHERE landings - coalesce(gone, 0) > 1e-9
),
{_yearly_levels()},
reached AS (
  SELECT year, s, c, n, sciname, t FROM f WHERE sciname IN (SELECT sciname FROM taxa)
  UNION ALL FROM a1 UNION ALL FROM a2 UNION ALL FROM a3 UNION ALL FROM a4
),
scores AS (
  SELECT lower(species) AS sciname, max(CASE status WHEN 'LC' THEN 0 WHEN 'NT' THEN 1 WHEN 'VU' THEN 2 WHEN 'EN' THEN 3 WHEN 'CR' THEN 4 END) AS score
  FROM red_list GROUP BY 1
),
parts AS (
  SELECT year, s, c, t, CASE WHEN score >= 2 THEN 'threatened' WHEN score < 2 THEN 'other' ELSE 'unassessed' END AS kind
  FROM reached LEFT JOIN scores USING (sciname)
  UNION ALL SELECT year, s, c, t, 'nowhere' FROM f WHERE n NOT IN (SELECT n FROM reached)
)
SELECT year, c AS consumer_iso3c,
  coalesce(sum(t) FILTER (WHERE kind = 'threatened'), 0) AS threatened_t,
  coalesce(sum(t) FILTER (WHERE kind = 'threatened' AND s <> c), 0) AS threatened_imported_t,
  coalesce(sum(t) FILTER (WHERE kind = 'other'), 0) AS not_threatened_t,
  coalesce(sum(t) FILTER (WHERE kind = 'unassessed'), 0) AS unassessed_t,
  coalesce(sum(t) FILTER (WHERE kind = 'nowhere'), 0) AS unallocated_t
FROM parts GROUP BY ALL"""
