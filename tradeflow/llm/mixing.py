"""Mix a corpus to target shares by raking, then sample documents by calibrated probabilities.

Iterative proportional fitting finds one factor per source, language and topic so that the
expected tokens of the sample meet all three marginals at once. A document's probability is
the product of its factors, at most 1; the fitting takes that bound into account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.shared import forget, stored, table

KEEP = 0.5
SWEEPS = 20
TOLERANCE = 1e-3
NONE = "(none)"
MARGINS = ("source", "lang", "topic")


def topic() -> Column:
    """What kind of text a document is, as the corpus names no topics: by its length and its share of symbols."""
    size = F.length("text")
    symbols = size - F.length(F.regexp_replace("text", r"[^\p{L}\p{N}\s.,]", ""))
    return (
        F.when(F.coalesce(size, F.lit(0)) == 0, "empty")
        .when(symbols > 0.1 * size, "symbols")
        .when(size < 600, "short")
        .when(size < 6000, "article")
        .otherwise("long")
    )


def tokens() -> Column:
    """A document's weight: its words, one at least."""
    return F.greatest(F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)), F.lit(1)).cast("long")


def tempered(cells: DataFrame, margins: tuple[str, ...], keep: float, power: float = 0.7) -> dict[str, dict[str, float]]:
    """Target tokens per value of each margin: shares to ``power``, which lifts small values, ``keep`` of all tokens."""
    targets = {}
    for margin in margins:
        sizes = {value: float(size) for value, size in cells.groupBy(margin).agg(F.sum("tokens")).collect()}
        scale = keep * sum(sizes.values()) / max(sum(size**power for size in sizes.values()), 1e-9)
        targets[margin] = {value: min(size, scale * size**power) for value, size in sizes.items()}
    return targets


def probability(factors: dict[str, dict[str, float]]) -> Column:
    """The product of a row's factors, at most 1; 0 for a value that has none."""
    product = F.lit(1.0)
    for margin, values in factors.items():
        known = F.create_map(*(F.lit(x) for pair in values.items() for x in pair))
        product = product * F.coalesce(F.element_at(known, F.col(margin)), F.lit(0.0))
    return F.least(F.lit(1.0), product)


def rake(cells: DataFrame, targets: dict[str, dict[str, float]]) -> dict[str, dict[str, float]]:
    """The factor of each value, so that the expected tokens meet ``targets``.

    ``cells`` has the tokens of each combination of values and stays distributed; the driver
    sees one sum per target, as many as the caller gave. A value without a target gets no factor.
    """
    factors = {margin: dict.fromkeys(values, 1.0) for margin, values in targets.items() if values}
    for _ in range(SWEEPS):
        worst = 0.0
        for margin in factors:
            expected = cells.groupBy(margin).agg(F.sum(F.col("tokens") * probability(factors)).alias("tokens"))
            for value, have in expected.collect():
                if have and value in factors[margin]:
                    change = min(max(targets[margin][value] / have, 1e-3), 1e3)
                    factors[margin][value] = min(factors[margin][value] * change, 1e9)
                    worst = max(worst, abs(change - 1))
        if worst < TOLERANCE:
            break
    return factors


def mix(documents: DataFrame, keep: float = KEEP, seed: int = 7, name: str = "mixing") -> DataFrame:
    """A sample of ``documents`` with about ``keep`` of all words, mixed to tempered shares.

    Adds one column, ``name``: source, lang, topic (null: ``(none)``), tokens and the
    probability of the row, whose inverse weights it back to the corpus. Rows that are equal
    in doc_id and text are kept or left together.
    """
    named = {"source": F.coalesce("source", F.lit(NONE)), "lang": F.coalesce("lang", F.lit(NONE)), "topic": topic()}
    keys = [value.alias(name) for name, value in named.items()]
    cells = stored(documents.select(*keys, tokens().alias("tokens")).groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "cells")
    factors = rake(cells, tempered(cells, MARGINS, keep))
    forget(cells)
    mixing = F.struct(*keys, tokens().alias("tokens"))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    chance = probability({f"{name}.{margin}": values for margin, values in factors.items()})
    rows = documents.withColumn(name, mixing).withColumn(name, F.col(name).withField("probability", chance))
    return rows.where(drawn < F.col(f"{name}.probability"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a mixed sample, each with its values, words and probability."""
    return mix(table(spark, folder, "documents")).select("doc_id", "mixing.*")
