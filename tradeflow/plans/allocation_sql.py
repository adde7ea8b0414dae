"""Reference SQL (DuckDB dialect) for the allocation, written level by level with the
fanned-out rows materialised, as the rules state it.  It shares no logic with the
closed form of :mod:`tradeflow.plans.allocation` and serves as its check."""

from tradeflow.plans.extract_sql import EXTRACT_CTE

# Ranks below species and the cleaned taxonomy column holding each.
_LEVELS = (("genus", "genus"), ("family", "family"), ("order", "ord"), ("class", "cls"))

ALLOCATION_BASE = f"""{EXTRACT_CTE},
taxa AS (
  SELECT DISTINCT lower(species_binomial) AS sciname, lower(genus_name) AS genus,
    lower(family_name) AS family,
    CASE WHEN lower(order_name) IN ('myliobatiformes', 'rhinopristiformes', 'torpediniformes')
         THEN 'rajiformes' ELSE lower(order_name) END AS ord,
    lower(superorder_name) AS superorder, lower(class_name) AS cls
  FROM taxonomy
),
flows AS (
  SELECT source_country_iso3c, exporter_iso3c, consumer_iso3c, consumption_source, sciname,
         sum(consumption_live_t) / 8.0 AS consumption_live_t
  FROM extract WHERE year BETWEEN 2012 AND 2019
  GROUP BY source_country_iso3c, exporter_iso3c, consumer_iso3c, consumption_source, sciname
  HAVING sum(consumption_live_t) / 8.0 >= 1.0
),
ledger AS (
  SELECT l.source_country_iso3c, l.sciname, l.landings,
         t.genus, t.family, t.ord, t.superorder, t.cls
  FROM (SELECT country AS source_country_iso3c, lower(species) AS sciname, sum(landings) AS landings
        FROM landings WHERE landings >= 0.1 GROUP BY 1, 2) l
  LEFT JOIN taxa t ON t.sciname = l.sciname
),
sp_flows AS (SELECT * FROM flows WHERE sciname IN (SELECT sciname FROM taxa)),
led0 AS (
  SELECT * FROM (
    SELECT l.source_country_iso3c, l.sciname, l.genus, l.family, l.ord, l.superorder, l.cls,
           l.landings - coalesce(d.t, 0.0) AS landings
    FROM ledger l LEFT JOIN (SELECT source_country_iso3c, sciname, sum(consumption_live_t) AS t
                             FROM sp_flows GROUP BY 1, 2) d
      ON d.source_country_iso3c = l.source_country_iso3c AND d.sciname = l.sciname
  ) x WHERE landings > 1e-9
)"""


def _level_ctes() -> str:
    parts = []
    for i, (level, col) in enumerate(_LEVELS, start=1):
        parts.append(f"""w{i} AS (
  SELECT '{level}' AS level, source_country_iso3c, {col} AS parent, sciname,
         landings / sum(landings) OVER (PARTITION BY source_country_iso3c, {col}) AS prop
  FROM led{i - 1} WHERE {col} IS NOT NULL
),
c{i} AS (SELECT * FROM flows WHERE sciname IN (SELECT {col} FROM taxa WHERE {col} IS NOT NULL)),
a{i} AS (
  SELECT f.source_country_iso3c, f.exporter_iso3c, f.consumer_iso3c, f.consumption_source,
         w.sciname, f.consumption_live_t * w.prop AS consumption_live_t
  FROM c{i} f JOIN w{i} w ON w.source_country_iso3c = f.source_country_iso3c AND w.parent = f.sciname
),
u{i} AS (
  SELECT '{level}' AS level, f.* FROM c{i} f
  WHERE NOT EXISTS (SELECT 1 FROM w{i} w
                    WHERE w.source_country_iso3c = f.source_country_iso3c AND w.parent = f.sciname)
),
led{i} AS (
  SELECT * FROM (
    SELECT l.source_country_iso3c, l.sciname, l.genus, l.family, l.ord, l.superorder, l.cls,
           l.landings - coalesce(d.t, 0.0) AS landings
    FROM led{i - 1} l LEFT JOIN (SELECT source_country_iso3c, sciname, sum(consumption_live_t) AS t
                                 FROM a{i} GROUP BY 1, 2) d
      ON d.source_country_iso3c = l.source_country_iso3c AND d.sciname = l.sciname
  ) x WHERE landings > 1e-9
)""")
    return ",\n".join(parts)


# Every intermediate of the allocation as common table expressions: ledgers led0..led4,
# weights w1..w4, split flows a1..a4 and unmatched flows u1..u4.
# Common table expressions of the whole allocation, ending with ``resolved`` (the resolved
# flows), without the leading WITH so that other queries can extend them.
RESOLVED_CTES = f"{ALLOCATION_BASE},\n{_level_ctes()},\n" + """resolved AS (
  SELECT source_country_iso3c, exporter_iso3c, consumer_iso3c, consumption_source, sciname,
         consumption_live_t, 'disaggregated from trade data' AS data_source FROM sp_flows
  UNION ALL SELECT *, 'disaggregated from trade data' FROM a1
  UNION ALL SELECT *, 'disaggregated from trade data' FROM a2
  UNION ALL SELECT *, 'disaggregated from trade data' FROM a3
  UNION ALL SELECT *, 'disaggregated from trade data' FROM a4
  UNION ALL SELECT source_country_iso3c, CAST(NULL AS VARCHAR), source_country_iso3c, 'domestic', sciname,
                   landings, 'added from latent landings' FROM led4
)
"""

ALLOCATION_CTES = "WITH " + RESOLVED_CTES

NORMALIZE_TAXONOMY = (
    "SELECT sciname, genus AS Genus, family AS Family, ord AS \"Order\", superorder AS Superorder, "
    "cls AS Class FROM (" + f"WITH {ALLOCATION_BASE} SELECT * FROM taxa" + ") t"
)

PREPARE_LANDINGS = f"""WITH {ALLOCATION_BASE}
SELECT source_country_iso3c, sciname, landings, genus AS Genus, family AS Family, ord AS "Order",
       superorder AS Superorder, cls AS Class
FROM ledger"""

MEAN_ANNUAL_FLOWS = f"WITH {ALLOCATION_BASE} SELECT * FROM flows"

RECONCILE_TOTALS = f"""WITH {ALLOCATION_BASE},
tt AS (SELECT source_country_iso3c, sum(consumption_live_t) AS trade_total FROM flows GROUP BY 1),
lt AS (SELECT source_country_iso3c, sum(landings) AS landings_total FROM ledger GROUP BY 1)
SELECT coalesce(tt.source_country_iso3c, lt.source_country_iso3c) AS source_country_iso3c,
       trade_total, landings_total, abs(trade_total - landings_total) AS diff
FROM tt FULL OUTER JOIN lt ON tt.source_country_iso3c IS NOT DISTINCT FROM lt.source_country_iso3c"""

SPECIES_LEVEL_LEDGER = f"""WITH {ALLOCATION_BASE}
SELECT source_country_iso3c, sciname, landings, genus AS Genus, family AS Family, ord AS "Order",
       superorder AS Superorder, cls AS Class
FROM led0"""

ALLOCATION_WEIGHTS = ALLOCATION_CTES + """
SELECT * FROM w1 UNION ALL SELECT * FROM w2 UNION ALL SELECT * FROM w3 UNION ALL SELECT * FROM w4"""

LANDINGS_LEDGER = ALLOCATION_CTES + """
SELECT 'species' AS level, source_country_iso3c, sciname, landings FROM led0
UNION ALL SELECT 'genus', source_country_iso3c, sciname, landings FROM led1
UNION ALL SELECT 'family', source_country_iso3c, sciname, landings FROM led2
UNION ALL SELECT 'order', source_country_iso3c, sciname, landings FROM led3
UNION ALL SELECT 'class', source_country_iso3c, sciname, landings FROM led4"""

LATENT_LANDINGS = ALLOCATION_CTES + """
SELECT * FROM resolved WHERE data_source = 'added from latent landings'"""

DISAGGREGATE_FLOWS = ALLOCATION_CTES + "SELECT * FROM resolved"

UNMATCHED_FLOWS = ALLOCATION_CTES + """
SELECT * FROM u1 UNION ALL SELECT * FROM u2 UNION ALL SELECT * FROM u3 UNION ALL SELECT * FROM u4"""

ALLOCATION_AUDIT = ALLOCATION_CTES + """,
ranked AS (SELECT genus AS n FROM taxa UNION SELECT family FROM taxa UNION SELECT ord FROM taxa
           UNION SELECT cls FROM taxa)
SELECT 'ledger_species' AS metric, coalesce(sum(landings), 0.0) AS tonnes FROM led0
UNION ALL SELECT 'ledger_genus', coalesce(sum(landings), 0.0) FROM led1
UNION ALL SELECT 'ledger_family', coalesce(sum(landings), 0.0) FROM led2
UNION ALL SELECT 'ledger_order', coalesce(sum(landings), 0.0) FROM led3
UNION ALL SELECT 'ledger_class', coalesce(sum(landings), 0.0) FROM led4
UNION ALL SELECT 'to_disaggregate', coalesce(sum(consumption_live_t), 0.0) FROM flows
  WHERE sciname NOT IN (SELECT sciname FROM taxa) AND source_country_iso3c <> 'unknown'
UNION ALL SELECT 'unmatched', coalesce(sum(consumption_live_t), 0.0) FROM (
  SELECT consumption_live_t FROM u1 UNION ALL SELECT consumption_live_t FROM u2
  UNION ALL SELECT consumption_live_t FROM u3 UNION ALL SELECT consumption_live_t FROM u4) u
UNION ALL SELECT 'unranked', coalesce(sum(consumption_live_t), 0.0) FROM flows
  WHERE sciname NOT IN (SELECT sciname FROM taxa)
    AND sciname NOT IN (SELECT n FROM ranked WHERE n IS NOT NULL)"""
