"""Names that differ by a few letters, found through an index of shortened names.

Two names within ``distance`` edits have a common form once each has lost up to ``distance``
letters. So every name is listed under all such forms, and only names that meet under one
are compared. The forms are taken from the ends of the names, which tell species of a genus
apart; that bounds their number whatever the length of a name, and misses no pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = 14


def cleaned(name: str | Column) -> Column:
    """Lower case, without outer white space (as Unicode defines it) and with single blanks inside."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def shortened(text: Column, distance: int) -> Column:
    """All forms of ``text`` that lack up to ``distance`` letters."""

    def less_one(form: Column) -> Column:
        cuts = F.transform(F.sequence(F.lit(1), F.length(form)), lambda i: F.concat(form.substr(F.lit(1), i - 1), form.substr(i + 1, F.length(form))))
        return F.when(F.length(form) > 0, cuts).otherwise(F.array().cast("array<string>"))

    forms = last = F.array(text)
    for _ in range(distance):
        last = F.array_distinct(F.flatten(F.transform(last, less_one)))
        forms = F.array_union(forms, last)
    return forms


def similar(left: DataFrame, right: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs of ``left.name`` and ``right.candidate`` with 1 to ``distance`` edits between them, each once."""
    def listed(names: DataFrame, column: str) -> DataFrame:
        known = names.select(column).where(F.col(column).isNotNull()).distinct()
        return known.select(column, F.explode(shortened(F.right(column, F.lit(END)), distance)).alias("form"))

    pairs = listed(left, "name").join(listed(right, "candidate"), "form").select("name", "candidate").distinct()
    return pairs.where(F.levenshtein("name", "candidate", distance).between(1, distance))
