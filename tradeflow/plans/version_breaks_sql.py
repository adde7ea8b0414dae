"""Reference SQL (DuckDB dialect) for the effects of trade-code version switches, one query per switch and category."""

_PARTS = " UNION ALL ".join(
    f"""SELECT {year} AS switch_year, '{by}' AS by, {column} AS category,
  coalesce(sum(consumption_live_t) FILTER (WHERE hs_version = '{old}' AND year = {year - 1}), 0) AS before_t,
  coalesce(sum(consumption_live_t) FILTER (WHERE hs_version = '{old}' AND year = {year}), 0) AS overlap_t,
  coalesce(sum(consumption_live_t) FILTER (WHERE hs_version = '{new}' AND year = {year}), 0) AS after_t
FROM sharks WHERE (hs_version = '{old}' AND year IN ({year - 1}, {year})) OR (hs_version = '{new}' AND year = {year})
GROUP BY ALL"""
    for year, old, new in ((2004, "HS96", "HS02"), (2010, "HS02", "HS07"), (2013, "HS07", "HS12"), (2021, "HS12", "HS17"))
    for by, column in (("producer", "source_country_iso3c"), ("consumer", "consumer_iso3c"), ("taxon", "sciname"))
)
VERSION_BREAK_EFFECTS = f"""WITH sharks AS (
  SELECT * FROM consumption WHERE end_use = 'direct human consumption' AND sciname IN
    (SELECT sciname FROM sciname_metadata WHERE Superclass = 'chondrichthyes' UNION ALL SELECT 'elasmobranchii')
)
SELECT *, CASE WHEN abs(overlap_t - before_t) <= 1e-9 THEN 0 ELSE overlap_t - before_t END AS real_change_t,
  CASE WHEN abs(after_t - overlap_t) <= 1e-9 THEN 0 ELSE after_t - overlap_t END AS version_effect_t
FROM ({_PARTS})"""
