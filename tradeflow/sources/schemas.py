"""Declared schemas of the input tables.

Each table lists the columns the jobs need and the Spark type they are read as.  Readers
check that these columns exist, cast them to the declared type and pass any other column
through unchanged.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Annual flows: producer -> exporter -> consumer, per year, HS version and taxon.
CONSUMPTION = _schema(
    ("year", IntegerType()),
    ("hs_version", StringType()),
    ("source_country_iso3c", StringType()),
    ("exporter_iso3c", StringType()),
    ("consumer_iso3c", StringType()),
    ("consumption_source", StringType()),
    ("sciname", StringType()),
    ("sciname_hs_modified", StringType()),
    ("habitat", StringType()),
    ("method", StringType()),
    ("end_use", StringType()),
    ("consumption_live_t", DoubleType()),
    ("consumption_percap_live_kg", DoubleType()),
)

# Production records by country, taxon, year, habitat and method.
PROD = _schema(
    ("iso3c", StringType()),
    ("sciname", StringType()),
    ("year", IntegerType()),
    ("habitat", StringType()),
    ("method", StringType()),
    ("live_weight_t", DoubleType()),
)

# One row per taxon name the flow tables may carry, with its ranks.
SCINAME_METADATA = _schema(
    ("sciname", StringType()),
    ("common_name", StringType()),
    ("Genus", StringType()),
    ("Family", StringType()),
    ("Order", StringType()),
    ("Class", StringType()),
    ("Superclass", StringType()),
    ("isscaap_group", StringType()),
)

# Shark and ray species checklist with their ranks, in mixed case.
TAXONOMY = _schema(
    ("species_binomial", StringType()),
    ("genus_name", StringType()),
    ("family_name", StringType()),
    ("order_name", StringType()),
    ("superorder_name", StringType()),
    ("class_name", StringType()),
    ("edge_scientific_name", StringType()),
)

# Reported landings per country and species, without a year.
LANDINGS = _schema(
    ("country", StringType()),
    ("species", StringType()),
    ("landings", DoubleType()),
)

# Extinction-risk status per species.
RED_LIST = _schema(
    ("X", LongType()),
    ("species", StringType()),
    ("status", StringType()),
)

# ISO 3166 alpha-3 code to country name.
COUNTRIES = _schema(
    ("iso3c", StringType()),
    ("country_name", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "consumption": CONSUMPTION,
    "prod": PROD,
    "sciname_metadata": SCINAME_METADATA,
    "taxonomy": TAXONOMY,
    "landings": LANDINGS,
    "red_list": RED_LIST,
    "countries": COUNTRIES,
}
