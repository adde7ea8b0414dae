"""Stacking one input several times under a tag, so that one scan feeds several rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack_variants(rows: DataFrame, name: str, variants: list[tuple[str, dict[str, Column]]]) -> DataFrame:
    """Emit each row once per variant, tagged with the variant in column ``name`` and with
    the variant's extra columns (NULL where a variant does not define one).

    The copies are generated inside the scan stage and partially aggregated before any
    shuffle, the way grouping sets are, so an operator run with ``by=[name]`` computes
    every variant in one pass over the input.
    """
    cols = sorted({c for _, extra in variants for c in extra})
    entries = [
        F.struct(F.lit(tag).alias(name), *[extra.get(c, F.lit(None)).cast("string").alias(c) for c in cols])
        for tag, extra in variants
    ]
    return rows.select("*", F.inline(F.array(*entries)))
