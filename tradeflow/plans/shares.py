"""Export shares: how much of each producer's catch is consumed abroad, and period summaries.

Shares are computed on the per-(year, source, channel) aggregate, so the window that
takes each year's total runs over aggregated rows, never over raw flows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.constants import (
    EXPORT_SUMMARY_YEARS,
    FOCUS_COUNTRIES,
    FOREIGN,
    SHARE_AVERAGE_YEARS,
    TOPE_PATTERN,
)
from tradeflow.functions.columns import collapse_channel, percent_of, strict_sum
from tradeflow.functions.joins import broadcast_if_bounded
from tradeflow.operators.ranking import ascending_position
from tradeflow.operators.trend import local_quadratic_trend

S = "source_country_iso3c"
T = "consumption_live_t"


def _shares(extract: DataFrame, keys: list[str]) -> DataFrame:
    """Tonnes per (year, source, collapsed channel, *keys) with share of the (year, source,
    *keys) total, and that total as ``_total``."""
    agg = extract.groupBy("year", S, collapse_channel().alias("consumption_source"), *keys).agg(
        F.sum(T).alias(T)
    )
    total = F.sum(T).over(Window.partitionBy("year", S, *keys))
    return agg.select("year", S, "consumption_source", *keys, T, total.alias("_total")).withColumn(
        "share", percent_of(T, "_total")
    )


def export_share_by_taxon(extract: DataFrame) -> DataFrame:
    """Per (year, source, channel, sciname): tonnes and percent of the (year, source, sciname)
    total; channels containing ``foreign`` are collapsed to ``foreign``."""
    return _shares(extract, ["sciname"]).drop("_total")


def export_share_by_country(extract: DataFrame) -> DataFrame:
    """Per (year, source, channel): tonnes and percent of the (year, source) total."""
    return _shares(extract, []).drop("_total")


def export_share_focus_countries(extract: DataFrame, countries: Iterable[str] = FOCUS_COUNTRIES) -> DataFrame:
    """Annual foreign share and foreign tonnes of the chosen producers."""
    rows = extract.where(F.col(S).isin(*list(countries)))
    return (
        export_share_by_country(rows)
        .where(F.col("consumption_source") == F.lit(FOREIGN))
        .select("year", S, "share", T)
    )


def export_share_ranking(
    extract: DataFrame,
    countries: DataFrame,
    *,
    years: tuple[int, int] = SHARE_AVERAGE_YEARS,
    countries_bound: int | None = None,
) -> DataFrame:
    """Each named producer's annual foreign share with its average over ``years`` and its
    ascending position by that average.

    The average is the sum of annual shares over the length of the period, so years
    without exports count as 0; a NULL share makes it NULL.  Producers without a name in
    ``countries`` are dropped.
    """
    span = float(years[1] - years[0] + 1)
    names = broadcast_if_bounded(
        countries.select(F.col("iso3c").alias(S), "country_name").where(F.col("country_name").isNotNull()),
        countries_bound,
    )
    foreign = export_share_by_country(extract).where(F.col("consumption_source") == F.lit(FOREIGN))
    named = foreign.join(names, S, "inner")
    per_country = named.groupBy("country_name").agg((strict_sum("share") / F.lit(span)).alias("share_ave"))
    positions = per_country.join(ascending_position(per_country, "country_name", "share_ave"), "country_name")
    return named.join(broadcast_if_bounded(positions, countries_bound), "country_name").select(
        "country_name", S, "year", "share", "share_ave", "position"
    )


def export_summary(extract: DataFrame, years: tuple[int, int] = EXPORT_SUMMARY_YEARS) -> DataFrame:
    """Per producer with a foreign row in ``years``: mean foreign share and mean annual
    consumed and exported tonnes over the period (absent years count 0)."""
    lo, hi = years
    span = float(hi - lo + 1)
    shares = export_share_by_country(extract.where(F.col("year").between(lo, hi)))
    foreign = F.col("consumption_source") == F.lit(FOREIGN)
    share_f = F.when(foreign, F.col("share"))
    agg = shares.groupBy(S).agg(
        F.count(F.when(foreign, F.lit(1))).alias("_n_foreign"),
        F.when(F.count(share_f) == F.count(F.when(foreign, F.lit(1))), F.sum(share_f)).alias("_share_sum"),
        F.sum(T).alias("_all"),
        F.sum(F.when(foreign, F.col(T))).alias("_exp"),
    )
    return agg.where(F.col("_n_foreign") > 0).select(
        S,
        (F.col("_share_sum") / F.lit(span)).alias("export_percent_ave"),
        (F.col("_all") / F.lit(span)).alias("landings_quantity_t"),
        (F.col("_exp") / F.lit(span)).alias("export_quantity_t"),
    )


def export_summary_totals(summary: DataFrame) -> DataFrame:
    """One row: the summed landed and exported tonnes of an export summary (0 when empty)."""
    return summary.agg(
        F.coalesce(F.sum("landings_quantity_t"), F.lit(0.0)).alias("landings_quantity_t"),
        F.coalesce(F.sum("export_quantity_t"), F.lit(0.0)).alias("export_quantity_t"),
    )


def export_share_panel(extract: DataFrame) -> DataFrame:
    """Per (year, source) with a foreign row: foreign share, all tonnes and foreign tonnes."""
    return (
        _shares(extract, [])
        .where(F.col("consumption_source") == F.lit(FOREIGN))
        .select(
            "year",
            S,
            "share",
            F.col("_total").alias("landings_quantity_t"),
            F.col(T).alias("export_quantity_t"),
        )
    )


def export_share_trend(
    extract: DataFrame, countries: Iterable[str] = FOCUS_COUNTRIES, span: float = 0.75
) -> DataFrame:
    """LOESS trend of export share against consumed tonnes for each chosen producer,
    fitted at every observed year."""
    panel = export_share_panel(extract.where(F.col(S).isin(*list(countries))))
    points = panel.where(F.col("share").isNotNull())
    return local_quadratic_trend(points, S, "landings_quantity_t", "share", carry=("year",), span=span)


def galeorhinus_export_share(extract: DataFrame, pattern: str = TOPE_PATTERN) -> DataFrame:
    """Foreign rows of :func:`export_share_by_taxon` whose name contains ``pattern``."""
    return (
        export_share_by_taxon(extract.where(F.col("sciname").contains(pattern)))
        .where(F.col("consumption_source") == F.lit(FOREIGN))
        .select("year", S, "sciname", T, "share")
    )
