"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a positive.

Scores are inner products of whole numbers and have to be exact, but matrix products are
fastest in 32-bit floats, which hold whole numbers only up to 2**24. So vectors are taken
modulo several primes that are small enough for exact products of the remainders, and the
Chinese remainder theorem puts the signed scores together again.

Every block of anchors meets every block of rows, twice: first for the anchors' best rows of
their own label, then, with those scores known, for the negatives in each score's range. A
block gives at most a few rows per anchor, and windows select among them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.llm.shared import stored

BLOCK_ROWS = 1 << 15
ANCHOR_ROWS = 1 << 10
SLICE = 1 << 12
EXACT = 1 << 24
COLUMNS = 1 << 12
LOWEST = np.iinfo(np.int64).min
PACKED = "ids binary, labels binary, vectors binary, dimensions int"


def primes(columns: int, bound: int) -> list[int]:
    """Primes for exact 32-bit products of ``columns`` remainders, together beyond twice ``bound``."""
    found, product, candidate = [], 1, 2 * math.isqrt(EXACT // max(columns, 1))
    while product <= 2 * bound:
        if candidate < 3:
            raise ValueError("scores are too large for 64 bits")
        if all(candidate % d for d in range(2, math.isqrt(candidate) + 1)):
            found.append(candidate)
            product *= candidate
        candidate -= 1
    return found


def centred(values: np.ndarray, prime: int) -> np.ndarray:
    """``values`` modulo ``prime``, around zero."""
    half = prime // 2
    return (values % prime + half) % prime - half


def greatest(values: np.ndarray) -> int:
    """The greatest absolute value."""
    return max(abs(int(values.max(initial=0))), abs(int(values.min(initial=0))))


class ResidueMatrix:
    """Whole-number rows, ready for exact products with others."""

    def __init__(self, rows: np.ndarray, largest: int) -> None:
        """``largest``: the greatest absolute component of the vectors to multiply with."""
        bound = rows.shape[1] * greatest(rows) * largest
        if bound >= 1 << 61:
            raise ValueError("scores are too large for 64 bits")
        self.borders = range(0, rows.shape[1], COLUMNS)
        self.primes = primes(min(rows.shape[1], COLUMNS), bound)
        self.parts = [centred(rows, prime).astype(np.float32) for prime in self.primes]

    def products(self, others: np.ndarray, first: int, end: int) -> np.ndarray:
        """The exact inner products of ``others`` with the rows from ``first`` to ``end``."""
        found, product = np.zeros((len(others), end - first), np.int64), 1
        for prime, part in zip(self.primes, self.parts, strict=True):
            asked, rest = centred(others, prime).astype(np.float32), np.zeros(found.shape, np.int64)
            for column in self.borders:
                columns = slice(column, column + COLUMNS)
                rest += (asked[:, columns] @ part[first:end, columns].T).astype(np.int64)
            # The next digit in mixed radix around zero: how many times the product so far is still missing.
            found += product * centred((rest - found) % prime * pow(product, -1, prime), prime)
            product *= prime
        return found


def highest(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``count`` highest ``allowed`` scores, ties to the first columns."""
    masked = np.where(allowed, scores, LOWEST)
    if masked.shape[1] <= count:
        return np.nonzero(allowed)
    limit = np.partition(masked, -count, axis=1)[:, [-count]]
    above, level = masked > limit, (masked == limit) & allowed
    missing = count - above.sum(1, keepdims=True)
    return np.nonzero(above | (level & (level.cumsum(1) <= missing)))


def quantised(embeddings: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and embedding in whole numbers, of rows that have all three and only finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = embeddings.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    return known.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("embedding"))


def blocks(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` (vec_id, label, embedding of whole numbers) in blocks of at most ``size``, sorted by vec_id."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, number = [], 0
        for batch in batches:
            waiting.append(batch)
            number += batch.num_rows
            while number >= size:
                held = pa.Table.from_batches(waiting)
                yield record(held.slice(0, size))
                waiting, number = held.slice(size).to_batches(), number - size
        if number:
            yield record(pa.Table.from_batches(waiting))

    def record(block: pa.Table) -> pa.RecordBatch:
        block = block.sort_by("vec_id").combine_chunks()
        vectors = block["embedding"].to_pylist()
        matrix = np.zeros((len(vectors), max(map(len, vectors))), "<i8")
        for row, vector in zip(matrix, vectors, strict=True):
            row[: len(vector)] = vector
        ids, labels = (np.array(block[name], "<i8").tobytes() for name in ("vec_id", "label"))
        columns = [pa.array([ids]), pa.array([labels]), pa.array([matrix.tobytes()]), pa.array([matrix.shape[1]], pa.int32())]
        return pa.RecordBatch.from_arrays(columns, ["ids", "labels", "vectors", "dimensions"])

    parts = max(1, -(-rows.count() // size))
    return rows.select("vec_id", "label", "embedding").repartition(parts).mapInArrow(packed, PACKED)


def unpacked(row: dict, prefix: str, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a block, filled with zeros up to ``width`` columns."""
    ids, labels = (np.frombuffer(row[prefix + name], "<i8") for name in ("ids", "labels"))
    vectors = np.frombuffer(row[prefix + "vectors"], "<i8").reshape(len(ids), row[prefix + "dimensions"])
    return ids, labels, np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))


def met(rows: DataFrame, anchors: DataFrame, choose: Callable[..., Iterator[tuple[np.ndarray, ...]]], result: str) -> DataFrame:
    """What ``choose`` takes from every block of anchors and every slice of every block of rows.

    It gets the block's row as a dictionary, the anchors' ids and labels, those of the rows
    and their scores, and gives columns of ``result``.
    """
    names = [part.split()[0] for part in result.split(", ")]
    prefixed = anchors.select(*(F.col(name).alias(f"anchor_{name}") for name in anchors.columns))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                width = max(row["dimensions"], row["anchor_dimensions"])
                ids, labels, vectors = unpacked(row, "", width)
                anchor_ids, anchor_labels, asked = unpacked(row, "anchor_", width)
                matrix = ResidueMatrix(vectors, greatest(asked))
                for first in range(0, len(ids), SLICE):
                    end = min(first + SLICE, len(ids))
                    scores = matrix.products(asked, first, end)
                    for columns in choose(row, anchor_ids, anchor_labels, ids[first:end], labels[first:end], scores):
                        yield pa.RecordBatch.from_arrays([pa.array(column.astype(np.int64)) for column in columns], names)

    return rows.crossJoin(prefixed).mapInArrow(scanned, result)


def mined(
    embeddings: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    least: int = 80,
    most: int = 100,
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives in the positive's range.

    Both tables have vec_id, label and embedding; each component x counts as floor(``scale`` * x).
    Scores are inner products, higher first, ties to the smaller vec_id. Positives are the best other rows of
    the anchor's label; negatives are the best rows of other labels whose score lies between
    ``least`` and ``most`` percent of the positive's. An anchor without positives, or a
    positive without such negatives, gives no rows. Rows with a null label, and those whose vector
    is null or holds a null, NaN or infinity, take no part; vectors of different sizes are
    compared as if the shorter one went on with zeros. Of anchors that repeat a vec_id, one is
    asked. Other columns are not read. Scores that may not fit 64 bits are an error.
    """
    rows = stored(blocks(quantised(embeddings, scale), BLOCK_ROWS), "rows")
    asked = stored(blocks(quantised(anchors, scale).dropDuplicates(["vec_id"]), ANCHOR_ROWS), "anchors")

    def alike(_: dict, anchor_ids, anchor_labels, ids, labels, scores):
        allowed = (labels == anchor_labels[:, None]) & (ids != anchor_ids[:, None])
        anchor, row = highest(scores, allowed, positives)
        yield anchor_ids[anchor], ids[row], scores[anchor, row]

    best = met(rows, asked, alike, "anchor_id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    chosen = stored(best.withColumn("place", place).where(F.col("place") <= positives), "positives")

    # Each block of anchors takes its positives along; there are a few per anchor.
    blocked = stored(asked.withColumn("block", F.monotonically_increasing_id()), "anchor-blocks")

    def anchor_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = np.frombuffer(ids, "<i8")
                yield pa.RecordBatch.from_pydict({"block": np.full(len(found), block), "anchor_id": found})

    members = blocked.select("block", "ids").mapInArrow(anchor_ids, "block long, anchor_id long")
    positive = F.struct("anchor_id", "place", "positive_id", "positive_score")
    known = members.join(chosen, "anchor_id").groupBy("block").agg(F.collect_list(positive).alias("positives"))
    ready = stored(blocked.join(known, "block").drop("block"), "anchors-with-positives")

    def near(row: dict, anchor_ids, anchor_labels, ids, labels, scores):
        order = np.argsort(anchor_ids)
        for place in range(1, positives + 1):
            found = [p for p in row["anchor_positives"] if p["place"] == place]
            at = order[np.searchsorted(anchor_ids, [p["anchor_id"] for p in found], sorter=order)] if found else np.zeros(0, np.intp)
            limit = np.array([p["positive_score"] for p in found], np.int64)[:, None]
            part = scores[at]
            # Compared in whole numbers: score >= limit * least / 100, rounded up, and the like above.
            allowed = (labels != anchor_labels[at][:, None]) & (part >= -(-limit * least // 100)) & (part <= limit * most // 100)
            anchor, negative = highest(part, allowed, negatives)
            positive_ids = np.array([p["positive_id"] for p in found], np.int64)
            yield anchor_ids[at][anchor], positive_ids[anchor], ids[negative], limit[anchor, 0], part[anchor, negative]

    result = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    window = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    placed = met(rows, ready, near, result).withColumn("rank", F.row_number().over(window))
    return placed.where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
