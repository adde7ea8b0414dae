"""Join helpers: broadcast only behind a proven row bound, and NULL-safe key matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row bound at which a side is broadcast explicitly.  Every broadcast in this
# package is of a table derived from a fixed-size dimension (taxonomy, landings, names,
# statuses, countries) or of a top-n result, so the bound is known before the join.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_bounded(df: DataFrame, bound_rows: int | None, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it provably has at most ``max_rows`` rows.

    ``bound_rows`` is an upper bound of its row count (for example the row count of the
    dimension table it derives from).  Without a bound, or above the limit, the join is
    left to the planner: a shuffle join that adaptive execution may still turn into a
    broadcast after measuring the real size, and whose skewed partitions it can split.
    """
    if bound_rows is not None and bound_rows <= max_rows:
        return F.broadcast(df)
    return df


def null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """Join condition matching ``left[a] <=> right[b]`` for each pair, so NULL keys match."""
    cond = None
    for a, b in pairs:
        term = left[a].eqNullSafe(right[b])
        cond = term if cond is None else cond & term
    return cond


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str | tuple[str, str]],
    how: str = "inner",
) -> DataFrame:
    """Join where NULL keys match each other, keeping the left key columns once.

    ``keys`` are column names shared by both sides or ``(left_name, right_name)`` pairs.
    The right side's key columns are renamed before the join and dropped after it, so
    joining two frames derived from the same parent never produces ambiguous columns.
    For ``left_semi`` and ``left_anti`` only the left columns come back.
    """
    pairs = [(k, k) if isinstance(k, str) else k for k in keys]
    renamed = right
    for i, (_, r) in enumerate(pairs):
        renamed = renamed.withColumnRenamed(r, f"__rk{i}")
    cond = None
    for i, (lk, _) in enumerate(pairs):
        term = left[lk].eqNullSafe(renamed[f"__rk{i}"])
        cond = term if cond is None else cond & term
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return out
    return out.drop(*[f"__rk{i}" for i in range(len(pairs))])
