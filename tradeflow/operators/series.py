"""Annual series per category, with minor categories merged: the data behind time-series charts.

The flow rows are aggregated to one row per (group, year, category) first, with partial
aggregation before the shuffle, so everything after the first aggregate works on a table
bounded by years x categories rather than by the number of flows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.constants import OTHER


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def series_by_category(
    rows: DataFrame,
    category: str | Column,
    *,
    by: Sequence[str] = (),
    year: str = "year",
    value: str = "consumption_live_t",
    cutoff: float | None = None,
    stacked: bool = True,
    other_label: str = OTHER,
    top_groups: int | None = None,
) -> DataFrame:
    """Annual total of ``value`` per category, optionally per group of ``by`` columns.

    With ``top_groups=n`` only the ``n`` groups with the largest total are kept (ties to
    the smaller group value, NULL last); everything else is then computed per kept group.

    A category (NULL is one) whose total over all years is strictly below
    ``cutoff`` x the total of its group becomes ``other_label``.  When ``stacked``, every
    category of a group gets a row for every year from the group's first to last year,
    0 where it has no flows; otherwise only (year, category) pairs that occur are returned.

    Returns ``(*by, year, category, value)``.

    The plan is one lineage over a single scan: cells per (group, year, category), then
    one row per category holding its year -> tonnes map (at most one entry per year),
    windows over those category rows for the group total and year range, and the series
    rebuilt from the maps.  No step joins the cells back to themselves.
    """
    by = list(by)
    cells = rows.groupBy(
        *[F.col(b) for b in by],
        F.col(year).alias("year"),
        _as_col(category).cast("string").alias("category"),
    ).agg(F.sum(value).alias("value"))
    if cutoff is None and not stacked and top_groups is None:
        return cells.select(*by, "year", "category", "value")

    def per_category(df: DataFrame) -> DataFrame:
        return df.groupBy(*by, "category").agg(
            F.map_from_entries(F.collect_list(F.struct("year", "value"))).alias("_years"),
            F.sum("value").alias("_ct"),
            F.min("year").alias("_lo"),
            F.max("year").alias("_hi"),
        )

    grp = Window.partitionBy(*by)
    cats = per_category(cells)
    if top_groups is not None:
        # Rank groups on the one-row-per-category table; equal totals go to the smaller value.
        order = [F.desc_nulls_last("_gt"), *[F.asc_nulls_last(b) for b in by]]
        ranked = cats.withColumn("_gt", F.sum("_ct").over(grp)).withColumn(
            "_grank", F.dense_rank().over(Window.orderBy(*order))
        )
        cats = ranked.where(F.col("_grank") <= top_groups).drop("_gt", "_grank")
        if cutoff is None and not stacked:
            return cats.select(*by, "category", F.explode("_years").alias("year", "value")).select(
                *by, "year", "category", "value"
            )
    if cutoff is not None:
        label = F.when(
            F.col("_ct") < F.lit(float(cutoff)) * F.sum("_ct").over(grp), F.lit(other_label)
        ).otherwise(F.col("category"))
        # Label first: a window in the same select as a generator would see exploded rows.
        labelled = cats.select(*by, label.alias("category"), "_years")
        relabelled = labelled.select(*by, "category", F.explode("_years").alias("year", "value"))
        cells = relabelled.groupBy(*by, "year", "category").agg(F.sum("value").alias("value"))
        if not stacked:
            return cells.select(*by, "year", "category", "value")
        cats = per_category(cells)

    ranged = cats.select(
        *by, "category", "_years", F.min("_lo").over(grp).alias("_lo"), F.max("_hi").over(grp).alias("_hi")
    )  # windows over one row per category, before any generator
    filled = ranged.select(*by, "category", "_years", F.explode(F.sequence("_lo", "_hi")).alias("year"))
    return filled.select(
        *by,
        "year",
        "category",
        F.coalesce(F.element_at(F.col("_years"), F.col("year")), F.lit(0.0)).alias("value"),
    )


def series_faceted(
    rows: DataFrame,
    category: str | Column,
    facet: str | Column,
    n: int,
    *,
    year: str = "year",
    value: str = "consumption_live_t",
    cutoff: float | None = None,
    stacked: bool = True,
) -> DataFrame:
    """:func:`series_by_category` within each of the ``n`` largest values of ``facet``.

    Shares, the cutoff and the year range are taken per facet.  Returns
    ``(facet, year, category, value)``.
    """
    tagged = rows.withColumn("facet", _as_col(facet).cast("string"))
    return series_by_category(
        tagged, category, by=["facet"], year=year, value=value, cutoff=cutoff, stacked=stacked, top_groups=n
    )
