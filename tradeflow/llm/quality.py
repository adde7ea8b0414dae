"""Text quality by a factorisation machine over words, structure and metadata.

A text is a sparse vector: its hashed words, scaled to length one, and one place for the
range in which each statistic of its structure lies (shares of upper case, symbols, repeated
words, ...) or of its metadata. The machine weighs single features and, through short factor
vectors, how any two of them go together; the sum-of-squares identity scores all pairs in
time linear in the features. It learns from a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.shared import table
from tradeflow.llm.word_hashes import word_hashes

WORDS = 8192
RANGES = 16
#: Statistics of a text's structure, each between 0 and 1.
STRUCTURE = (
    "upper case", "digits", "blanks", "line breaks", "symbols", "beyond ASCII", "most frequent symbol",
    "most frequent word", "different words", "word length", "words per line", "words",
)
FACTORS = 8
SAMPLE = 8000
EPOCHS = 12
BATCH = 128
RATE = 0.02
DECAY = 1e-4
CHUNK = 1 << 20
LETTERS = np.array([chr(b).isalpha() and b < 0x80 for b in range(256)])
SYMBOLS = np.array([0x20 < b < 0x7F and not chr(b).isalnum() for b in range(256)])


def chunks(text: str) -> Iterator[str]:
    """``text`` in parts of about :data:`CHUNK` characters that end at a blank."""
    start = 0
    while start < len(text):
        end = text.find(" ", start + CHUNK)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def features(text: str | None, metadata: tuple[float | None, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the features of the whole ``text`` and of its ``metadata``, numbers from 0 on."""
    words, seen = np.zeros(WORDS), np.zeros(256)
    for part in chunks(text or ""):
        hashes, _, _ = word_hashes(part)
        words += np.bincount((hashes >> np.uint64(51)).astype(np.intp), minlength=WORDS)
        seen += np.bincount(np.frombuffer(part.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    size, number, lines = max(seen.sum(), 1), words.sum(), seen[0x0A] + 1
    symbols = seen[SYMBOLS]
    statistics = [
        seen[0x41:0x5B].sum() / max(seen[LETTERS].sum(), 1),
        seen[0x30:0x3A].sum() / size,
        seen[0x20] / size,
        seen[0x0A] / size,
        symbols.sum() / size,
        seen[0x80:].sum() / size,
        symbols.max() / size,
        words.max() / max(number, 1),
        np.count_nonzero(words) / max(min(number, WORDS), 1),
        min(size / max(number, 1) / 32, 1),
        min(np.log1p(number / lines) / 8, 1),
        min(np.log1p(number) / 16, 1),
    ]
    # Small shares differ most, so the ranges are narrow near 0.
    ranges = [int(np.sqrt(value) * (RANGES - 1)) for value in statistics]
    ranges += [RANGES - 1 if value is None or value != value else int(min(np.log1p(max(value, 0)), RANGES - 2)) for value in metadata]
    found = np.flatnonzero(words)
    values = np.log1p(words[found])
    places = np.concatenate([found, WORDS + RANGES * np.arange(len(ranges)) + ranges]).astype(np.int32)
    return places, np.concatenate([values / max(np.linalg.norm(values), 1e-9), np.ones(len(ranges))]).astype(np.float32)


class FactorisationMachine:
    """The bias, one weight and one factor vector per feature."""

    def __init__(self, width: int) -> None:
        self.bias = np.zeros(1)
        self.weights = np.zeros(width)
        self.factors = np.random.default_rng(3).normal(0, 0.05, (width, FACTORS))

    def probability(self, places: np.ndarray, values: np.ndarray) -> float:
        """How likely the label is 1."""
        weighted = self.factors[places] * values[:, None]
        pairs = (weighted.sum(0) ** 2).sum() - (weighted**2).sum()
        margin = self.bias[0] + self.weights[places] @ values + pairs / 2
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))

    def learn(self, rows: np.ndarray, labels: np.ndarray) -> None:
        """Minimise the logistic loss over ``rows``, dense and in random order, with the Adam method."""
        parameters = [self.bias, self.weights, self.factors]
        means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
        random, step = np.random.default_rng(4), 0
        for _ in range(EPOCHS):
            for chosen in np.array_split(random.permutation(len(rows)), -(-len(rows) // BATCH)):
                x, step = rows[chosen].astype(np.float64), step + 1
                sums = x @ self.factors
                margins = self.bias + x @ self.weights + ((sums**2).sum(1) - (x**2 @ self.factors**2).sum(1)) / 2
                slope = (1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels[chosen]) / len(chosen)
                of_factors = x.T @ (slope[:, None] * sums) - self.factors * (slope @ x**2)[:, None]
                for i, gradient in enumerate((slope.sum(keepdims=True), x.T @ slope, of_factors)):
                    gradient = gradient + DECAY * parameters[i]
                    means[i] = 0.9 * means[i] + 0.1 * gradient
                    squares[i] = 0.999 * squares[i] + 0.001 * gradient**2
                    change = means[i] / (1 - 0.9**step) / (np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8)
                    parameters[i] -= RATE * change


def fit(documents: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (), sample: int = SAMPLE) -> FactorisationMachine:
    """Learn from at most ``sample`` rows of ``labels`` (doc_id and label, 0 or 1), picked by a hash of the doc_id.

    One task turns the sampled texts into a model of fixed size. Without labelled texts every
    probability is one half.
    """
    picked = labels.where("label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("doc_id", "label")
    numbers = F.array(*(F.col(name).cast("double") for name in metadata)).cast("array<double>")
    texts = documents.select("doc_id", "text", numbers.alias("metadata")).join(F.broadcast(picked), "doc_id")
    width = WORDS + RANGES * (len(STRUCTURE) + len(metadata))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [features(text.as_py(), tuple(values.as_py())) for text, values in zip(*batch.columns[:2], strict=True)]
            columns = [pa.array([part.tobytes() for part in parts], pa.binary()) for parts in ([p for p, _ in made], [v for _, v in made])]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(2)], ["places", "found", "label"])

    def learned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches = list(batches)
        if not batches:
            return
        rows = pd.concat(batches, ignore_index=True).sort_values(["places", "found", "label"])
        dense = np.zeros((len(rows), width), np.float32)
        for at, (places, found) in enumerate(zip(rows["places"], rows["found"], strict=True)):
            dense[at, np.frombuffer(places, np.int32)] = np.frombuffer(found, np.float32)
        machine = FactorisationMachine(width)
        machine.learn(dense, rows["label"].to_numpy(float))
        parts = [part.tobytes() for part in (machine.bias, machine.weights, machine.factors)]
        yield pd.DataFrame([parts], columns=["bias", "weights", "factors"])

    known = texts.select("text", "metadata", F.col("label").cast("int")).mapInArrow(vectors, "places binary, found binary, label int")
    made = known.repartition(1).mapInPandas(learned, "bias binary, weights binary, factors binary").collect()
    machine = FactorisationMachine(width)
    machine.factors *= 0
    for bias, weights, factors in made:
        machine.bias, machine.weights = np.frombuffer(bias), np.frombuffer(weights)
        machine.factors = np.frombuffer(factors).reshape(width, FACTORS)
    return machine


def quality(machine: FactorisationMachine, text: Column, *metadata: Column) -> Column:
    """The probability that ``text`` is good; null and empty texts get one as well."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        rows = zip(texts, numbers, strict=True)
        return pa.array([machine.probability(*features(text.as_py(), tuple(found.as_py()))) for text, found in rows], pa.float64())

    return scored(text, F.array(*(number.cast("double") for number in metadata)).cast("array<double>"))


def held_out() -> Column:
    """Whether a document is kept for testing: a quarter of them, by checksum of the doc_id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, folder: str, keep: float = 0.7) -> DataFrame:
    """Score every document with a machine that never saw the labels of the held-out quarter."""
    documents = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    machine = fit(documents, labels, ("n_chars",))
    scored = documents.select("doc_id", held_out().alias("held_out"), quality(machine, F.col("text"), F.col("n_chars")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= keep).cast("int"))
