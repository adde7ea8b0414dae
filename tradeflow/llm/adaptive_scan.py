"""Approximate nearest neighbours by inner product: inverted lists with an adaptive scan.

Vectors belong to the list of their nearest centroid, and a query looks into the lists whose
centroids are nearest to it. Within a list, a random rotation spreads each vector's length
evenly over all dimensions, so a few columns of it tell the rest: after each block of columns
a test drops the candidates whose product can hardly reach the best ones found so far.
Products of those that remain are computed on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.llm.shared import stored, table
from tradeflow.llm.vectors import usable

SAMPLE = 16_384
LIST_ROWS = 4096
LISTS = 2048
RECALL = 0.95
BLOCK_ROWS = 8192
COLUMNS = 16
DOUBT = 2.1


def rotation(dimensions: int) -> np.ndarray:
    """A random orthogonal matrix, the same for the same size."""
    return np.linalg.qr(np.random.default_rng(dimensions).normal(size=(dimensions, dimensions)))[0]


def centroids(vectors: np.ndarray, count: int) -> np.ndarray:
    """``count`` unit centroids of a k-means by direction."""
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    found = unit[np.random.default_rng(1).permutation(len(unit))[:count]]
    for _ in range(12):
        nearest = (unit @ found.T).argmax(1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, unit)
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(sizes > 0, sums / np.maximum(sizes, 1e-12), found)
    return found


def lists_to_probe(sample: np.ndarray, centres: np.ndarray, count: int) -> int:
    """How many lists hold :data:`RECALL` of the sample's nearest neighbours, seen from 256 of its rows."""
    asked = sample[:256]
    scores = asked @ sample.T
    np.fill_diagonal(scores, -np.inf)
    neighbours = np.argsort(-scores, axis=1)[:, :count]
    place = np.argsort(np.argsort(-(asked @ centres.T), axis=1), axis=1)
    own = (sample @ centres.T).argmax(1)
    return int(np.quantile(np.take_along_axis(place, own[neighbours], 1), RECALL, method="higher")) + 1


def products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products, summed in the order of the dimensions, so that equal rows have equal products."""
    found = np.zeros(len(rows))
    for column, x in enumerate(query):
        found += rows[:, column] * x
    return found


class ScannedList:
    """A block of a list, rotated and cut in blocks of columns."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray) -> None:
        self.ids, self.rows, self.turn = ids, rows, rotation(rows.shape[1])
        turned = rows @ self.turn
        self.borders = [*range(0, rows.shape[1], COLUMNS), rows.shape[1]]
        self.columns = [np.ascontiguousarray(turned[:, a:b]) for a, b in zip(self.borders[:-1], self.borders[1:], strict=True)]
        self.lengths = np.cumsum([(part**2).sum(1) for part in self.columns], axis=0)

    def nearest(self, query_id: int, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and products of the ``count`` best rows, ties by the smaller id."""
        turned = query @ self.turn
        parts = [turned[a:b] for a, b in zip(self.borders[:-1], self.borders[1:], strict=True)]
        lengths = np.cumsum([part @ part for part in parts])
        partial = self.columns[0] @ parts[0]
        promising = np.argpartition(-partial, min(2 * count, len(partial) - 1))[: 2 * count]
        promising = promising[self.ids[promising] != query_id]
        seen = np.sort(self.rows[promising] @ query)
        least = seen[-count] if len(seen) >= count else -np.inf
        alive = np.flatnonzero(self.ids != query_id)
        partial = partial[alive]
        for at in range(len(parts)):
            if at:
                partial = partial + self.columns[at][alive] @ parts[at]
            if at + 1 < len(parts) and least > -np.inf:
                # Squared distances say the same as products, and the rotation makes their parts alike.
                share = self.borders[at + 1] / self.borders[-1]
                near = np.maximum(lengths[at] + self.lengths[at][alive] - 2 * partial, 0) / share
                limit = np.maximum(lengths[-1] + self.lengths[-1][alive] - 2 * least, 0)
                kept = near <= limit * (1 + DOUBT / np.sqrt(self.borders[at + 1])) ** 2
                alive, partial = alive[kept], partial[kept]
        if len(alive) > count and least > -np.inf:
            alive = alive[partial >= least - 1e-9 * (1 + abs(least))]
        exact = products(self.rows[alive], query)
        best = np.lexsort((self.ids[alive], -exact))[:count]
        return self.ids[alive][best], exact[best]


def parts(sizes: dict[int, int]) -> Column:
    """The number of blocks that ``list`` falls into."""
    return F.get(F.array(*(F.lit(-(-sizes.get(at, 0) // BLOCK_ROWS)) for at in range(max(sizes, default=0) + 1))), F.col("list"))


def in_blocks(rows: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """``list``, ``vec_id`` and ``embedding`` as one row per block; a list of any size falls into even blocks."""
    block = F.pmod(F.xxhash64("vec_id"), parts(sizes))

    def packed(group: pa.Table) -> pa.Table:
        matrix = np.array(group["embedding"].to_pylist(), "<f8")
        columns = [group["list"][:1], group["part"][:1], [np.array(group["vec_id"], "<i8").tobytes()], [matrix.tobytes()]]
        return pa.table(columns, ["list", "part", "ids", "vectors"])

    schema = "list int, part long, ids binary, vectors binary"
    return rows.withColumn("part", block).groupBy("list", "part").applyInArrow(packed, schema)


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """Each query's ``count`` nearest rows found: query_id, rank, vec_id, score (inner product).

    Every row is in a list; only the centroids come from a sample of :data:`SAMPLE` rows.
    Zero vectors take no part. Shorter vectors are filled with zeros up to the longest one, which
    leaves their products as they are; a query given twice is answered once.
    """
    spark = embeddings.sparkSession
    result = "query_id long, rank int, vec_id long, score double"
    given = usable(embeddings).where(F.exists("embedding", lambda x: x != 0))
    wanted = usable(queries).where(F.exists("embedding", lambda x: x != 0)).dropDuplicates(["vec_id"])
    total, longest = given.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not total:
        return spark.createDataFrame([], result)
    width = max(longest, wanted.agg(F.max(F.size("embedding"))).first()[0] or 0)
    filled = F.concat("embedding", F.array_repeat(F.lit(0.0), width - F.size("embedding")))
    rows, wanted = (vectors.withColumn("embedding", filled) for vectors in (given, wanted))
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toPandas()
    sample = np.vstack(drawn["embedding"].to_numpy())
    centres = centroids(sample, min(LISTS, max(1, total // LIST_ROWS), len(drawn)))
    probed = lists_to_probe(sample, centres, count)

    def nearest_lists(number: int, sizes: np.ndarray):
        """The ``number`` nearest lists, and the next ones until they hold more than ``count`` rows."""

        @F.arrow_udf(T.ArrayType(T.IntegerType()))
        def found(vectors: pa.Array) -> pa.Array:
            matrix = np.array(vectors.to_pylist(), float)
            order = np.argsort(-(matrix @ centres.T), axis=1, kind="stable").astype(np.int32)
            ends = np.maximum(number, (np.cumsum(sizes[order], axis=1) <= count).sum(1) + 1)
            return pa.array([lists[:end] for lists, end in zip(order, ends, strict=True)], pa.list_(pa.int32()))

        return found("embedding")

    def assigned(found: DataFrame, number: int, name: str, held: np.ndarray) -> tuple[DataFrame, dict[int, int]]:
        listed = stored(found.select(F.explode(nearest_lists(number, held)).alias("list"), "vec_id", "embedding"), name)
        sizes = dict(listed.groupBy("list").count().collect())
        return stored(in_blocks(listed, sizes), f"{name}-blocks"), sizes

    index, sizes = assigned(rows, 1, "lists", np.full(len(centres), count + 1))
    held = np.array([sizes.get(at, 0) for at in range(len(centres))])
    asked = assigned(wanted, probed, "queries", held)[0].drop("part").toDF("list", "query_ids", "query_vectors")
    # Queries go to each block of a list by itself, so that a popular list is many tasks' work.
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts(sizes).cast("long") - 1)))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, block = None, None
        for batch in batches:
            for ids, vectors, query_ids, query_vectors in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if last != ids:
                    last, block = ids, ScannedList(np.frombuffer(ids, "<i8"), np.frombuffer(vectors, "<f8").reshape(-1, width))
                found = [
                    (query_id, *block.nearest(query_id, query, count))
                    for query_id, query in zip(
                        np.frombuffer(query_ids, "<i8"), np.frombuffer(query_vectors, "<f8").reshape(-1, width), strict=True
                    )
                ]
                columns = [
                    np.concatenate([np.full(len(best), query_id) for query_id, best, _ in found]),
                    np.concatenate([best for _, best, _ in found]),
                    np.concatenate([scores for _, _, scores in found]),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    pairs = index.join(asked, ["list", "part"]).select("ids", "vectors", "query_ids", "query_vectors")
    best = pairs.mapInArrow(scanned, "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.select("query_id", place.alias("rank"), "vec_id", "score").where(F.col("rank") <= count)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    embeddings = table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where(F.col("vec_id") % 20 == 0), 20)
