"""Reference SQL (DuckDB dialect) for the names that the species checklist lacks: all pairs are compared."""

from tradeflow.plans.allocation_sql import ALLOCATION_BASE


def _clean(name: str) -> str:
    return f"trim(regexp_replace(lower({name}), '[\\s\\x{{85}}\\p{{Z}}]+', ' ', 'g'))"


LOST_NAME_MATCHES = f"""WITH {ALLOCATION_BASE},
lost AS (
  SELECT 'landings' AS table_name, lower(species) AS name, sum(landings) AS tonnes FROM landings
  WHERE lower(species) NOT IN (SELECT sciname FROM taxa) GROUP BY ALL
  UNION ALL SELECT DISTINCT 'red_list', lower(species), NULL FROM red_list WHERE lower(species) NOT IN (SELECT sciname FROM taxa)
  UNION ALL SELECT 'flows', sciname, sum(consumption_live_t) FROM flows
  WHERE sciname NOT IN (SELECT n FROM (SELECT unnest([sciname, genus, family, ord, cls]) AS n FROM taxa) WHERE n IS NOT NULL) GROUP BY ALL
),
species AS (
  SELECT lower(species_binomial) AS candidate, {_clean("species_binomial")} AS clean, {_clean("edge_scientific_name")} AS synonym FROM taxonomy
),
pairs AS (
  SELECT DISTINCT name, candidate,
    CASE WHEN {_clean("name")} = clean THEN 0 WHEN {_clean("name")} = synonym THEN 1
         WHEN levenshtein({_clean("name")}, clean) <= 2 THEN 2 END AS kind
  FROM lost, species
),
best AS (SELECT * FROM pairs WHERE kind IS NOT NULL QUALIFY kind = min(kind) OVER (PARTITION BY name))
SELECT table_name, name, candidate, coalesce(['space', 'synonym', 'spelling'][kind + 1], 'none') AS kind, tonnes
FROM lost LEFT JOIN best USING (name)"""
