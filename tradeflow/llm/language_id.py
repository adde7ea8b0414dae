"""Language identification by the nearest of several centroids per language.

A text is a unit vector of TF-IDF weights of its letter sequences (one to three letters,
word edges included), hashed to :data:`BUCKETS` places. Document frequencies cover all
training documents; the centroids come from a spherical k-means over a sample of at most
:data:`SAMPLE` documents per language. Each sampled
text is also held out once, to see how far from its language's other texts a text may be. A
text is rejected if it is farther than that, with a margin, from the centroids of every
language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.shared import table

BUCKETS = 4096
SAMPLE = 600
CENTROIDS = 3
FOLDS = 5
MARGIN = 0.6
UNDETERMINED = "und"
CHUNK = 1 << 20


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.array([chr(code).isalpha() for code in range(0x110000)])


def letter_counts(text: str) -> np.ndarray:
    """How often each hashed letter sequence occurs in the whole text; all 0 if it has no letter."""
    counts = np.zeros(BUCKETS, np.float32)
    for at in range(0, len(text), CHUNK):
        codes = np.frombuffer(text[at : at + CHUNK].lower().encode("utf-32-le"), "<u4")
        codes = np.where(letters()[codes], codes, 0).astype(np.uint32)
        codes = np.concatenate([[0], codes, [0]]).astype(np.uint32)
        codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
        one, two, three = codes * np.uint32(2654435761), codes[1:] * np.uint32(2246822519), codes[2:] * np.uint32(3266489917)
        pairs = one[:-1] ^ (two >> np.uint32(3)) + two
        triples = pairs[:-1] * np.uint32(668265263) ^ (three >> np.uint32(5)) + three
        for found in (one[codes != 0], pairs[codes[1:] + codes[:-1] != 0], triples[codes[1:-1] != 0]):
            counts += np.bincount(found >> np.uint32(20), minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    """Inverse document frequencies, and the centroids with their languages and the lowest cosines that these accept."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    lowest: np.ndarray

    def vector(self, text: str) -> np.ndarray:
        found = np.log1p(letter_counts(text)) * self.weights
        return found / max(float(np.linalg.norm(found)), 1e-12)

    def nearest(self, text: str | None) -> tuple[str, float, bool]:
        """The language of the nearest centroid, the cosine to it, and whether no centroid accepts it."""
        vector = self.vector(text or "")
        if not self.languages or not vector.any():
            return UNDETERMINED, 0.0, True
        cosines = self.centroids @ vector
        best = int(cosines.argmax())
        return self.languages[best], min(max(float(cosines[best]), 0.0), 1.0), not (cosines >= self.lowest).any()


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all ``texts`` each letter sequence occurs, and their number."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total[:-1] += letter_counts(text.as_py()) > 0
            total[-1] += batch.num_rows
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS + 1), "documents": total})

    counts = texts.mapInArrow(counted, "bucket long, documents long").groupBy("bucket").agg(F.sum("documents"))
    found = np.zeros(BUCKETS + 1, np.int64)
    for bucket, documents in counts.collect():
        found[bucket] = documents
    return found[:-1], int(found[-1])


def clustered(vectors: np.ndarray, count: int) -> np.ndarray:
    """Unit centroids of up to ``count`` clusters."""
    centroids = vectors[[0]]
    while len(centroids) < min(count, len(vectors)):  # the next one starts at the text farthest from the others
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(1).argmin()]])
    for _ in range(10):
        nearest = (vectors @ centroids.T).argmax(1)
        sums = np.vstack([vectors[nearest == i].sum(0) if (nearest == i).any() else c for i, c in enumerate(centroids)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def lowest_held_out(vectors: np.ndarray, count: int) -> float | None:
    """The lowest cosine of a text to the nearest centroid of texts without it; none for a single text."""
    if len(vectors) < 2:
        return None
    fold = np.arange(len(vectors)) % FOLDS
    parts = [(vectors[fold == i], vectors[fold != i]) for i in range(min(FOLDS, len(vectors)))]
    return min(float((tested @ clustered(others, count).T).max(1).min()) for tested, others in parts)


def fit(documents: DataFrame) -> LanguageModel:
    """Learn from the rows of ``documents`` that have both a ``text`` and a ``lang``; ``doc_id`` only picks the sample."""
    known = documents.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    frequencies, total = document_frequencies(known.select("text"))
    model = LanguageModel(np.log((1 + total) / (1 + frequencies)).astype(np.float32) + 1, np.zeros((0, BUCKETS)), [], np.zeros(0))
    sizes = known.groupBy("lang").agg(F.count("*").alias("size"))
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    drawn = known.join(sizes, "lang").where(order * F.col("size") < 3 * SAMPLE * (1 << 30))
    ranked = drawn.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id", F.xxhash64("text"))))

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.vstack([model.vector(text) for text in rows["text"]])
        vectors = vectors[vectors.any(1)]
        if not len(vectors):
            return pd.DataFrame({"lang": [], "centroid": [], "lowest": []})
        found = clustered(vectors, CENTROIDS)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": found.tolist(), "lowest": lowest_held_out(vectors, CENTROIDS)})

    made = (
        ranked.where(F.col("place") <= SAMPLE)
        .select("lang", "text")
        .groupBy("lang")
        .applyInPandas(centroids, "lang string, centroid array<float>, lowest double")
        .orderBy("lang", "centroid")
        .collect()
    )
    if made:
        model.centroids = np.array([row.centroid for row in made], np.float32)
        model.languages = [row.lang for row in made]
        # A language with a single text has none to hold out and takes the widest limit of the others.
        known_limits = [row.lowest for row in made if row.lowest is not None and row.lowest == row.lowest]
        widest = min(known_limits, default=0.0)
        model.lowest = MARGIN * np.array([row.lowest if row.lowest in known_limits else widest for row in made])
    return model


def identified(text: Column, model: LanguageModel) -> Column:
    """lang_pred, score (cosine) and rejected for ``text``; without a letter: ``und``, 0 and rejected."""

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def nearest(texts: pa.Array) -> pa.Array:
        found = [model.nearest(text.as_py()) for text in texts]
        types = (pa.string(), pa.float64(), pa.bool_())
        columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(types)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])

    return nearest(text)


def held_out() -> Column:
    """Whether a document is kept for testing: a fifth of them, by checksum of the doc_id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with a model that never saw the held-out fifth."""
    documents = table(spark, folder, "documents")
    model = fit(documents.where(~held_out()))
    found = documents.select("doc_id", held_out().alias("held_out"), identified(F.col("text"), model).alias("made"))
    return found.select("doc_id", "held_out", "made.lang_pred", "made.score", "made.rejected")
