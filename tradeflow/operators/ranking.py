"""Top-n rankings split by a second column, and ordinal positions of categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.joins import broadcast_if_bounded, null_safe_join


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_n_breakdown(
    rows: DataFrame,
    group: str | Column,
    fill: str | Column | None = None,
    *,
    measure: str = "consumption_live_t",
    n: int = 10,
    by: Sequence[str] = (),
    by_groups: int | None = None,
) -> DataFrame:
    """The ``n`` largest groups by total ``measure``, each split by ``fill``.

    ``group_total`` is the sum of the measure per group (NULL is a group; NULL measures
    are skipped, so a group with only NULL measures has a NULL total).  Groups are ranked
    by total descending with NULL totals last, ties to the smaller value in binary string
    order and a NULL group last.  With ``by`` columns the ranking is done per group of
    them; if ``by_groups`` says how many there are at most, the kept groups can be broadcast.
    Without ``fill``, ``fill`` is NULL and ``value`` equals ``group_total``.

    Returns ``(*by, rank, group, fill, value, group_total)``.
    """
    by = list(by)
    fill_col = F.lit(None).cast("string") if fill is None else _as_col(fill).cast("string")
    cells = rows.groupBy(
        *by, _as_col(group).cast("string").alias("group"), fill_col.alias("fill")
    ).agg(F.sum(measure).alias("value"))
    groups = cells.groupBy(*by, "group").agg(F.sum("value").alias("group_total"))
    order = [F.desc_nulls_last("group_total"), F.asc_nulls_last("group")]
    if by:
        # Spark plans this as a per-partition group limit before the final window.
        ranked = groups.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
        top = ranked.where(F.col("rank") <= n)
    else:
        # A global top-n: each partition keeps its own n best before a single merge.
        top = groups.orderBy(*order).limit(n)
        top = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    groups_bound = by_groups if by else 1
    top = broadcast_if_bounded(
        top.withColumn("rank", F.col("rank").cast("int")), None if groups_bound is None else n * groups_bound
    )
    if fill is None:
        return top.select(*by, "rank", "group", F.lit(None).cast("string").alias("fill"),
                          F.col("group_total").alias("value"), "group_total")
    joined = null_safe_join(cells, top.select(*by, "group", "rank", "group_total"), [*by, "group"])
    return joined.select(*by, "rank", "group", "fill", "value", "group_total")


def ascending_position(
    rows: DataFrame, key: str, metric: str, *, name: str = "position"
) -> DataFrame:
    """Ordinal position of each distinct ``key`` by ``metric`` ascending, ties to the
    smaller key, NULL metrics last.  ``rows`` must hold one ``metric`` per key.

    Returns ``(key, name)``, one row per key.
    """
    per_key = rows.select(key, metric).distinct()
    w = Window.orderBy(F.asc_nulls_last(metric), F.asc_nulls_last(key))
    return per_key.select(key, F.row_number().over(w).cast("int").alias(name))
