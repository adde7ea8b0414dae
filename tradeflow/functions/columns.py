"""Built-in Spark expressions for the recurring rules of the analyses.

All of these stay inside whole-stage codegen; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeflow.constants import FOREIGN, HS_VERSION_WINDOWS, RED_LIST_ORDER, RED_LIST_SCORES


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_foreign(channel: str | Column = "consumption_source") -> Column:
    """True when the channel names an export: it contains ``foreign`` (case-sensitive)."""
    return _col(channel).contains(FOREIGN)


def collapse_channel(channel: str | Column = "consumption_source") -> Column:
    """``foreign`` for every export channel, the channel unchanged otherwise."""
    c = _col(channel)
    return F.when(c.contains(FOREIGN), F.lit(FOREIGN)).otherwise(c)


def version_window_predicate(
    windows: Iterable[tuple[str, int | None, int | None]] = HS_VERSION_WINDOWS,
    version: str = "hs_version",
    year: str = "year",
) -> Column:
    """OR of ``(version == v AND lo <= year <= hi)``, which picks one HS version per year.

    Windows must not overlap, otherwise a year would be counted under two versions.
    The predicate is a plain disjunction of comparisons, so it reaches the Parquet scan as
    a pushed filter.
    """
    windows = list(windows)
    spans = sorted(
        ((float("-inf") if lo is None else lo, float("inf") if hi is None else hi, v) for v, lo, hi in windows)
    )
    for (_, hi1, v1), (lo2, _, v2) in zip(spans, spans[1:]):
        if lo2 <= hi1:
            raise ValueError(f"HS version windows of {v1} and {v2} overlap")
    terms = []
    for v, lo, hi in windows:
        term = F.col(version) == F.lit(v)
        if lo is not None:
            term = term & (F.col(year) >= F.lit(lo))
        if hi is not None:
            term = term & (F.col(year) <= F.lit(hi))
        terms.append(term)
    return reduce(lambda a, b: a | b, terms)


def strict_sum(c: str | Column) -> Column:
    """Sum that is NULL as soon as one input is NULL (an aggregate expression)."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def percent_of(part: str | Column, total: str | Column) -> Column:
    """``100 * part / total``; NULL when the total is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * _col(part), _col(total))


def status_score(status: str | Column = "status") -> Column:
    """0 for LC up to 4 for CR; NULL for any other value, such as DD, NE or lower case."""
    s = _col(status)
    expr = None
    for code, score in RED_LIST_SCORES:
        expr = (F.when if expr is None else expr.when)(s == F.lit(code), F.lit(score))
    return expr


def status_order(status: str | Column = "status") -> Column:
    """1 for CR up to 5 for LC, NULL for any other value."""
    s = _col(status)
    expr = None
    for i, code in enumerate(RED_LIST_ORDER, start=1):
        expr = (F.when if expr is None else expr.when)(s == F.lit(code), F.lit(i))
    return expr
