"""Reference SQL (DuckDB dialect) for the export-share queries."""

from tradeflow.plans.extract_sql import EXTRACT_CTE

# Shares per (year, source, collapsed channel) of the year's total, as common table expressions.
_BY_COUNTRY = f"""{EXTRACT_CTE},
agg AS (
  SELECT year, source_country_iso3c,
         CASE WHEN contains(consumption_source, 'foreign') THEN 'foreign' ELSE consumption_source END
           AS consumption_source,
         sum(consumption_live_t) AS consumption_live_t
  FROM extract GROUP BY 1, 2, 3
),
by_country AS (
  SELECT *, sum(consumption_live_t) OVER (PARTITION BY year, source_country_iso3c) AS total,
         CASE WHEN sum(consumption_live_t) OVER (PARTITION BY year, source_country_iso3c) = 0 THEN NULL
              ELSE 100.0 * consumption_live_t / sum(consumption_live_t) OVER (PARTITION BY year, source_country_iso3c)
         END AS share
  FROM agg
)"""

EXPORT_SHARE_BY_COUNTRY = f"""WITH {_BY_COUNTRY}
SELECT year, source_country_iso3c, consumption_source, consumption_live_t, share FROM by_country"""

EXPORT_SHARE_BY_TAXON = f"""WITH {EXTRACT_CTE},
agg AS (
  SELECT year, source_country_iso3c,
         CASE WHEN contains(consumption_source, 'foreign') THEN 'foreign' ELSE consumption_source END
           AS consumption_source,
         sciname, sum(consumption_live_t) AS consumption_live_t
  FROM extract GROUP BY 1, 2, 3, 4
)
SELECT year, source_country_iso3c, consumption_source, sciname, consumption_live_t,
       CASE WHEN sum(consumption_live_t) OVER w = 0 THEN NULL
            ELSE 100.0 * consumption_live_t / sum(consumption_live_t) OVER w END AS share
FROM agg WINDOW w AS (PARTITION BY year, source_country_iso3c, sciname)"""

EXPORT_SHARE_FOCUS_COUNTRIES = f"""WITH {_BY_COUNTRY}
SELECT year, source_country_iso3c, share, consumption_live_t FROM by_country
WHERE consumption_source = 'foreign'
  AND source_country_iso3c IN ('ECU', 'BRA', 'SYC', 'ESP', 'ARG', 'IDN', 'KOR', 'CHN', 'IND', 'TWN')"""

EXPORT_SHARE_RANKING = f"""WITH {_BY_COUNTRY},
named AS (
  SELECT c.country_name, b.source_country_iso3c, b.year, b.share
  FROM by_country b JOIN countries c ON c.iso3c = b.source_country_iso3c
  WHERE b.consumption_source = 'foreign' AND c.country_name IS NOT NULL
),
ave AS (
  SELECT country_name,
         CASE WHEN count(share) = count(*) THEN sum(share) / 28.0 END AS share_ave
  FROM named GROUP BY 1
),
pos AS (
  SELECT country_name, share_ave,
         CAST(row_number() OVER (ORDER BY share_ave ASC NULLS LAST, country_name ASC) AS INTEGER) AS position
  FROM ave
)
SELECT n.country_name, n.source_country_iso3c, n.year, n.share, p.share_ave, p.position
FROM named n JOIN pos p ON p.country_name = n.country_name"""

EXPORT_SUMMARY = f"""WITH {_BY_COUNTRY},
period AS (SELECT * FROM by_country WHERE year BETWEEN 2013 AND 2023)
SELECT source_country_iso3c,
       CASE WHEN count(CASE WHEN consumption_source = 'foreign' THEN share END)
                 = count(CASE WHEN consumption_source = 'foreign' THEN 1 END)
            THEN sum(CASE WHEN consumption_source = 'foreign' THEN share END) END / 11.0 AS export_percent_ave,
       sum(consumption_live_t) / 11.0 AS landings_quantity_t,
       sum(CASE WHEN consumption_source = 'foreign' THEN consumption_live_t END) / 11.0 AS export_quantity_t
FROM period GROUP BY 1
HAVING count(CASE WHEN consumption_source = 'foreign' THEN 1 END) > 0"""

EXPORT_SUMMARY_TOTALS = f"""SELECT coalesce(sum(landings_quantity_t), 0.0) AS landings_quantity_t,
       coalesce(sum(export_quantity_t), 0.0) AS export_quantity_t
FROM ({EXPORT_SUMMARY}) s"""

EXPORT_SHARE_PANEL = f"""WITH {_BY_COUNTRY}
SELECT year, source_country_iso3c, share, total AS landings_quantity_t,
       consumption_live_t AS export_quantity_t
FROM by_country WHERE consumption_source = 'foreign'"""

GALEORHINUS_EXPORT_SHARE = f"""SELECT year, source_country_iso3c, sciname, consumption_live_t, share
FROM ({EXPORT_SHARE_BY_TAXON}) t
WHERE consumption_source = 'foreign' AND contains(sciname, 'galeorhinus')"""
