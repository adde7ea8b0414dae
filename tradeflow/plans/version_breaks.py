"""What a switch of the trade-code version does to the annual series, told apart from real change."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.constants import HS_VERSION_WINDOWS

CATEGORIES = {"producer": "source_country_iso3c", "consumer": "consumer_iso3c", "taxon": "sciname"}
NOTHING = 1e-9


def switches(windows: Iterable[tuple[str, int | None, int | None]] = HS_VERSION_WINDOWS) -> list[tuple[int, str, str]]:
    """The first year of each version after the first one, with the version before it and its own."""
    ordered = sorted(windows, key=lambda window: window[1] or 0)
    return [(new[1], old[0], new[0]) for old, new in zip(ordered, ordered[1:])]


def version_break_effects(flows: DataFrame, windows: Iterable[tuple[str, int | None, int | None]] = HS_VERSION_WINDOWS) -> DataFrame:
    """Per switch and category: the old version's tonnes in the year before and in the year of
    the switch, and the new version's in that year; then what changed and what the version did.

    ``flows`` hold every version.  A row can belong to several switches; it is tagged with
    all of them in one scan, and only rows of the years in question are read.
    """

    def rows(version: str, year: int) -> Column:
        return (F.col("hs_version") == version) & (F.col("year") == year)

    parts = [
        (year, name, rows(version, at))
        for year, old, new in switches(windows)
        for name, version, at in (("before_t", old, year - 1), ("overlap_t", old, year), ("after_t", new, year))
    ]
    tags = F.array_compact(F.array(*(F.when(c, F.struct(F.lit(y).alias("switch_year"), F.lit(n).alias("part"))) for y, n, c in parts)))
    groups = F.array(*(F.struct(F.lit(by).alias("by"), F.col(column).alias("category")) for by, column in CATEGORIES.items()))
    wanted = flows.where(reduce(lambda a, b: a | b, (condition for *_, condition in parts)))
    summed = wanted.groupBy("hs_version", "year", *CATEGORIES.values()).agg(F.sum("consumption_live_t").alias("t"))
    tagged = summed.select("*", F.inline(tags)).select("switch_year", "part", "t", F.inline(groups))

    def tonnes(name: str) -> Column:
        return F.sum(F.when(F.col("part") == name, F.col("t")).otherwise(0.0)).alias(name)

    def change(new: str, old: str) -> Column:
        return F.when(F.abs(F.col(new) - F.col(old)) > NOTHING, F.col(new) - F.col(old)).otherwise(0.0)

    totals = tagged.groupBy("switch_year", "by", "category").agg(*map(tonnes, ("before_t", "overlap_t", "after_t")))
    return totals.select(
        "*", change("overlap_t", "before_t").alias("real_change_t"), change("after_t", "overlap_t").alias("version_effect_t")
    )
