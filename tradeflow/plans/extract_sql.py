"""Reference SQL (DuckDB dialect) for the extraction, over tables registered under their
own names.  Tests run it beside the Spark plans to check them."""

# The name set: Superclass 'chondrichthyes' plus 'elasmobranchii'.
SHARK_TAXON_NAMES = """
SELECT DISTINCT sciname FROM (
  SELECT sciname FROM sciname_metadata WHERE Superclass = 'chondrichthyes'
  UNION ALL SELECT 'elasmobranchii'
) n
"""

# One HS version per year, bounds inclusive.
VERSION_WINDOW_PREDICATE = """(
     (hs_version = 'HS96' AND year <= 2003)
  OR (hs_version = 'HS02' AND year BETWEEN 2004 AND 2009)
  OR (hs_version = 'HS07' AND year BETWEEN 2010 AND 2012)
  OR (hs_version = 'HS12' AND year BETWEEN 2013 AND 2020)
  OR (hs_version = 'HS17' AND year BETWEEN 2021 AND 2023))"""

# Common table expression ``extract``: the shark flows for direct human consumption.
EXTRACT_CTE = f"""extract AS (
  SELECT * FROM consumption
  WHERE end_use = 'direct human consumption'
    AND {VERSION_WINDOW_PREDICATE}
    AND sciname IN ({SHARK_TAXON_NAMES})
)"""

EXTRACT_SHARK_CONSUMPTION = f"WITH {EXTRACT_CTE} SELECT * FROM extract"

EXTRACT_SHARK_PRODUCTION = f"SELECT * FROM prod WHERE sciname IN ({SHARK_TAXON_NAMES})"

CONSISTENT_HS_SERIES = f"SELECT * FROM consumption WHERE {VERSION_WINDOW_PREDICATE}"

CSV_ROUND_TRIP = EXTRACT_SHARK_CONSUMPTION
