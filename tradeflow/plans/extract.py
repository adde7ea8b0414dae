"""Extraction: the shark and ray name set, and flows cut to one HS version per year.

The version windows and the end-use test are plain column comparisons, so they reach
the Parquet scan as pushed filters; the name set is a small dimension-derived table
joined as a broadcast semi join, so the fact table is never shuffled here.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.constants import (
    DIRECT_HUMAN_CONSUMPTION,
    GENUS_GROUP,
    HS_VERSION_WINDOWS,
    SHARK_EXTRA_NAMES,
    SHARK_SUPERCLASS,
    SILKY_SHARK,
    SKATE_PATTERN,
)
from tradeflow.functions.columns import collapse_channel, version_window_predicate
from tradeflow.functions.joins import broadcast_if_bounded


def shark_taxon_names(
    sciname_metadata: DataFrame,
    superclass: str = SHARK_SUPERCLASS,
    extra: Iterable[str] = SHARK_EXTRA_NAMES,
    *,
    distinct: bool = True,
) -> DataFrame:
    """Names whose ``Superclass`` equals ``superclass`` exactly, plus ``extra``.

    With ``distinct=False`` a name may appear twice, which is all a semi join needs and
    saves a shuffle.
    """
    spark = sciname_metadata.sparkSession
    picked = sciname_metadata.where(F.col("Superclass") == F.lit(superclass)).select("sciname")
    extras = spark.createDataFrame([(name,) for name in extra], "sciname string")
    names = picked.unionByName(extras)
    return names.distinct() if distinct else names


def genus_group_names(sciname_metadata: DataFrame, genera: Iterable[str] = GENUS_GROUP) -> DataFrame:
    """Names (species and the genus names themselves) whose ``Genus`` is one of ``genera``;
    meant for semi joins, so repeated names are not removed."""
    return sciname_metadata.where(F.col("Genus").isin(*list(genera))).select("sciname")


def skate_names(sciname_metadata: DataFrame, pattern: str = SKATE_PATTERN) -> DataFrame:
    """Names whose common name contains ``pattern`` (case-sensitive); meant for semi joins."""
    return sciname_metadata.where(F.col("common_name").contains(pattern)).select("sciname")


def consistent_hs_series(
    consumption: DataFrame, windows: Iterable[tuple[str, int | None, int | None]] = HS_VERSION_WINDOWS
) -> DataFrame:
    """Rows whose (hs_version, year) lies in a version window: one version per year."""
    return consumption.where(version_window_predicate(windows))


def extract_flows(
    consumption: DataFrame,
    names: DataFrame,
    *,
    windows: Iterable[tuple[str, int | None, int | None]] | None = HS_VERSION_WINDOWS,
    end_use: str = DIRECT_HUMAN_CONSUMPTION,
    names_bound: int | None = None,
) -> DataFrame:
    """Flows for ``end_use`` in the version windows whose ``sciname`` is in ``names``.

    All columns are kept and repeated rows stay repeated.  ``names_bound`` is an upper
    bound of the name set's row count that allows it to be broadcast.  Without ``windows``,
    all versions of all years are kept.
    """
    rows = consumption.where(F.col("end_use") == F.lit(end_use))
    if windows is not None:
        rows = rows.where(version_window_predicate(windows))
    return rows.join(broadcast_if_bounded(names, names_bound), "sciname", "left_semi").select(*consumption.columns)


def extract_production(prod: DataFrame, names: DataFrame, *, names_bound: int | None = None) -> DataFrame:
    """Production rows whose ``sciname`` is in ``names``, all columns unchanged."""
    return prod.join(broadcast_if_bounded(names, names_bound), "sciname", "left_semi").select(*prod.columns)


def rows_with_names(
    flows: DataFrame, names: DataFrame, column: str = "sciname", *, names_bound: int | None = None
) -> DataFrame:
    """Flows whose ``column`` is in the one-column name table ``names`` (NULL never is)."""
    keyed = names.select(F.col("sciname").alias("__name"))
    return flows.join(
        broadcast_if_bounded(keyed, names_bound), flows[column] == keyed["__name"], "left_semi"
    ).select(*flows.columns)


def silky_flows(extract: DataFrame, name: str = SILKY_SHARK) -> DataFrame:
    """Extract rows named exactly ``name``; coarser labels are not included."""
    return extract.where(F.col("sciname") == F.lit(name))


def skate_flows(extract: DataFrame, skates: DataFrame, *, names_bound: int | None = None) -> DataFrame:
    """Extract rows whose trade-code taxon ``sciname_hs_modified`` is a skate, with export
    channels collapsed to ``foreign``."""
    rows = rows_with_names(extract, skates, "sciname_hs_modified", names_bound=names_bound)
    return rows.withColumn("consumption_source", collapse_channel())
