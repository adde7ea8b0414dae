"""Exact top-k search by inner product over a bit-sliced index.

The index keeps one bitmap per dimension and bit of the quantised vectors, a bit per row.
A query adds the slices of its dimensions with bitmap arithmetic (carry-save adders), which
gives the slices of every row's score at once. The highest rows are then selected from the
most significant slice downward; the rows on the boundary are resolved by their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.shared import stored, table
from tradeflow.llm.vectors import blocks, matrix, usable

SCALE = 256
GROUP = 4
QUERY_ROWS = 512
LARGEST = 1 << 60
BITS = 128


class BitSlices:
    """The bit-sliced index of a block of quantised vectors."""

    def __init__(self, values: np.ndarray) -> None:
        """``values``: whole numbers, a row per vector. Slices hold them less the lowest one, so none is negative."""
        self.words = -(-len(values) // 64)
        shifted = values - values.min(initial=0)
        self.groups = []
        for first in range(0, values.shape[1], GROUP):
            part = shifted[:, first : first + GROUP]
            sums = [part[:, [i for i in range(part.shape[1]) if chosen >> i & 1]].sum(1) for chosen in range(1 << part.shape[1])]
            self.groups.append([self.sliced(one) for one in sums])

    def bitmap(self, chosen: np.ndarray) -> np.ndarray:
        bits = np.zeros(self.words * 64, bool)
        bits[: len(chosen)] = chosen
        return np.packbits(bits, bitorder="little").view("<u8")

    def sliced(self, values: np.ndarray) -> list[np.ndarray]:
        """The bitmaps of ``values``, lowest bit first."""
        return [self.bitmap(values >> bit & 1) for bit in range(int(values.max(initial=0)).bit_length())]

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """The slices of every row's inner product with ``query``, plus a number that is the same for all rows.

        The slices of each group of dimensions are summed in advance for every choice of them,
        so each bit of the query adds one number per group. The sign bit counts negatively: it
        adds the complement, which differs from that by the same number in all rows.
        """
        sign = int(np.abs(query).max(initial=0)).bit_length()
        columns: list[list[np.ndarray]] = [[] for _ in range(BITS)]
        for first, sums in zip(range(0, len(query), GROUP), self.groups, strict=True):
            part = query[first : first + GROUP].tolist()
            for bit in range(sign + 1):
                number = sums[sum((x >> bit & 1) << i for i, x in enumerate(part))]
                for at, bitmap in enumerate(number, bit):
                    columns[at].append(~bitmap if bit == sign else bitmap)
        return added(columns, self.words)

    def top(self, slices: list[np.ndarray], among: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows of ``among`` above the ``count``-th score, and those that tie with it."""
        sure, open_rows = np.zeros(self.words, np.uint64), among
        for bitmap in reversed(slices):
            high = open_rows & bitmap
            found = int(np.bitwise_count(sure | high).sum())
            if found > count:
                open_rows = high
            else:
                sure, open_rows = sure | high, open_rows & ~bitmap
        return self.positions(sure), self.positions(open_rows)

    def positions(self, bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def added(columns: list[list[np.ndarray]], words: int) -> list[np.ndarray]:
    """One bitmap per bit, from any number per bit: three of a bit become one of it and one of the next."""
    slices = []
    for bit, waiting in enumerate(columns):
        while len(waiting) > 2:
            a, b, c = waiting.pop(), waiting.pop(), waiting.pop()
            half = a ^ b
            waiting.append(half ^ c)
            columns[bit + 1].append((a & b) | (half & c))
        if len(waiting) == 2:
            a, b = waiting
            columns[bit + 1].append(a & b)
            slices.append(a ^ b)
        else:
            slices.append(waiting[0] if waiting else np.zeros(words, np.uint64))
    while slices and not slices[-1].any():
        slices.pop()
    return slices


def quantised(vectors: np.ndarray) -> np.ndarray:
    """floor(256 x) of every component, up to :data:`LARGEST`."""
    found = np.floor(vectors * SCALE)
    if np.abs(found).max(initial=0) > LARGEST:
        raise ValueError(f"a component is beyond {LARGEST / SCALE:g}")
    return found.astype(np.int64)


def top_products(embeddings: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """Each query's ``count`` rows with the highest integer inner product: query_id, rank, vec_id, score.

    Every block of queries meets every block of rows and gives ``count`` rows per query, so
    what is shuffled grows with queries and blocks, not with pairs of rows. Rows with the
    query's own vec_id are no candidates; of queries that repeat a vec_id, one is asked.
    """
    rows = stored(blocks(usable(embeddings)), "vector-blocks")
    asked = stored(blocks(usable(queries).dropDuplicates(["vec_id"]), QUERY_ROWS), "query-blocks")
    names = [F.col(name).alias(f"query_{name}") for name in asked.columns]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, index, ids, values = None, None, None, None
        for batch in batches:
            for row in batch.to_pylist():
                width = max(row["dimensions"], row["query_dimensions"])
                if last != (row["block"], width):
                    ids, vectors = matrix(row["ids"], row["vectors"], row["dimensions"], width)
                    last, values = (row["block"], width), quantised(vectors)
                    index = BitSlices(values)
                query_ids, vectors = matrix(row["query_ids"], row["query_vectors"], row["query_dimensions"], width)
                asked_values = quantised(vectors)
                if width * int(np.abs(values).max(initial=0)) * int(np.abs(asked_values).max(initial=0)) >= 1 << 63:
                    raise ValueError("scores may not fit 64 bits")
                order = np.argsort(ids, kind="stable")
                found = [[], [], []]
                for query_id, query in zip(query_ids, asked_values, strict=True):
                    first, end = np.searchsorted(ids, [query_id, query_id + 1], sorter=order)
                    others = np.ones(len(ids), bool)
                    others[order[first:end]] = False
                    sure, ties = index.top(index.scores(query), index.bitmap(others), count)
                    ties = ties[np.argsort(ids[ties], kind="stable")][: count - len(sure)]
                    best = np.concatenate([sure, ties])
                    found[0].append(np.full(len(best), query_id))
                    found[1].append(ids[best])
                    found[2].append(values[best] @ query)
                columns = [np.concatenate(column).astype(np.int64) for column in found]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    best = rows.crossJoin(asked.select(*names)).mapInArrow(searched, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.select("query_id", place.alias("rank"), "vec_id", "score").where(F.col("rank") <= count)


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest integer products of every fiftieth embedding with all others."""
    embeddings = table(spark, folder, "embeddings")
    return top_products(embeddings, embeddings.where(F.col("vec_id") % 50 == 0), 5)
