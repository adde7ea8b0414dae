"""Blocks of vectors: many rows of an embeddings table as one row of bytes, ready for numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 15
BLOCK_SCHEMA = "block long, ids binary, vectors binary, dimensions int"


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without vectors that are null or hold a null, NaN or infinity."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull())
    return rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(finite)


def blocks(rows: DataFrame, size: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` of :func:`usable` in blocks of at most ``size``, dealt evenly.

    Shorter vectors are filled with zeros, which leave inner products as they are.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = [], []
        for batch in batches:
            ids += batch.column(0).to_pylist()
            column = batch.column(1)
            ends = column.offsets.to_numpy()
            flat = column.values.to_numpy(zero_copy_only=False)
            vectors += [flat[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
            while len(ids) >= size:
                yield record(ids[:size], vectors[:size])
                ids, vectors = ids[size:], vectors[size:]
        if ids:
            yield record(ids, vectors)

    def record(ids: list[int], vectors: list[np.ndarray]) -> pa.RecordBatch:
        matrix = np.zeros((len(ids), max(map(len, vectors))), "<f8")
        for row, vector in zip(matrix, vectors, strict=True):
            row[: len(vector)] = vector
        values = [[np.array(ids, "<i8").tobytes()], [matrix.tobytes()], pa.array([matrix.shape[1]], pa.int32())]
        return pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["ids", "vectors", "dimensions"])

    parts = max(1, -(-rows.count() // size))
    made = rows.repartition(parts).mapInArrow(packed, "ids binary, vectors binary, dimensions int")
    return made.select(F.monotonically_increasing_id().alias("block"), "ids", "vectors", "dimensions")


def matrix(ids: bytes, vectors: bytes, dimensions: int, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ids and vectors of a block, filled with zeros up to ``width`` dimensions."""
    found = np.frombuffer(vectors, "<f8").reshape(-1, dimensions) if dimensions else np.zeros((len(ids) // 8, 0))
    if width and width > dimensions:
        found = np.pad(found, ((0, 0), (0, width - dimensions)))
    return np.frombuffer(ids, "<i8"), found
