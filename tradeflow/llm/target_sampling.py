"""Draw the documents that look most like a target corpus: importance resampling over hashed word n-grams.

Features are single words and pairs of neighbours, hashed by CRC-32. Each block of text gets
an Aho-Corasick dictionary of its distinct words between delimiters, whose entries carry the
word's checksum and length. One scan of the block then yields the entry of every word, and
the checksum of a pair follows from those of its two words, without hashing any text again.

How much more frequent each bucket is in the target than in the corpus gives a document its
weight; Gumbel noise by doc_id turns the highest scores into a weighted sample.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.shared import forget, stored, table

BUCKETS = 10_000
BLOCK = 1 << 22
SHARE = 25
LEAST_WORDS = 20
SEED = 7
#: A-Z in lower case; ASCII letters, digits and all bytes beyond ASCII belong to words, the others separate them.
FOLDED = bytes(ord(chr(b).lower()) if b < 0x80 and chr(b).isalnum() else b if b >= 0x80 else 0x20 for b in range(256))
#: Stands between documents; with no bytes, it can't be mistaken for a word.
BORDER = 0


def moved(checksums: np.ndarray, tables: np.ndarray, which: np.ndarray | int = 0) -> np.ndarray:
    """``checksums`` after more bytes, each by the table (4 x 256 parts to combine by XOR) that ``which`` names."""
    found = np.zeros_like(checksums)
    for place in range(4):
        found ^= tables[which, place, checksums >> np.uint32(8 * place) & np.uint32(0xFF)]
    return found


@lru_cache(maxsize=1024)
def appended(length: int) -> np.ndarray:
    """The table for :func:`moved` that stands for ``length`` more bytes."""
    if length < 2:
        every = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
        after = [zlib.crc32(bytes(length), x) ^ zlib.crc32(bytes(length)) for x in every.ravel().tolist()]
        return np.array(after, np.uint32).reshape(4, 256)
    half = appended(length // 2)
    twice = moved(half, half[None])
    return moved(twice, appended(1)[None]) if length % 2 else twice


def joined(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of "first second" from those of both words and the ``lengths`` of the second ones."""
    sizes, which = np.unique(lengths, return_inverse=True)
    if not len(sizes):
        return second
    spaced = moved(first, appended(1)[None]) ^ np.uint32(zlib.crc32(b" "))
    return moved(spaced, np.stack([appended(int(size)) for size in sizes]), which) ^ second


def entries(text: bytes) -> np.ndarray:
    """The dictionary entry of every word of ``text``, in order: its length in the upper and its CRC-32 in the lower half."""
    from ahocorasick import Automaton

    words = set(text.split(b" ")) - {b""}
    if not words:
        return np.zeros(0, np.int64)
    dictionary = Automaton()
    for word in words:
        # Bytes as characters: the automaton takes strings.
        dictionary.add_word(f" {word.decode('latin-1')} ", BORDER if word == b"\n" else len(word) << 32 | zlib.crc32(word))
    dictionary.make_automaton()
    return np.fromiter(map(itemgetter(1), dictionary.iter(f" {text.decode('latin-1')} ")), np.int64)


def blocks(text: bytes) -> Iterator[bytes]:
    """``text`` in parts of about :data:`BLOCK` bytes that end between words."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + BLOCK)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def features(texts: list[str | None], buckets: int = BUCKETS) -> list[tuple[int, np.ndarray]]:
    """The number of words of each text, and the buckets of its words and pairs of neighbours."""
    folded = b" \n ".join((text or "").encode("utf-8", "surrogatepass").translate(FOLDED) for text in texts)
    found = np.concatenate([np.zeros(0, np.int64), *map(entries, blocks(folded))])
    checksums, lengths = found.astype(np.uint32), found >> 32
    word = found != BORDER
    pair = np.flatnonzero(word[:-1] & word[1:])
    pairs = joined(checksums[pair], checksums[pair + 1], lengths[pair + 1])
    kind = np.uint16 if buckets <= 1 << 16 else np.uint32
    singles, doubles = ((hashed % np.uint32(buckets)).astype(kind) for hashed in (checksums, pairs))
    edges = [-1, *np.flatnonzero(~word), len(found)]
    firsts = np.searchsorted(pair, edges)
    return [
        (end - start - 1, np.concatenate([singles[start + 1 : end], doubles[a:b]]))
        for start, end, a, b in zip(edges[:-1], edges[1:], firsts[:-1], firsts[1:], strict=True)
    ]


def together(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """Groups of neighbouring ``texts`` with at least :data:`BLOCK` characters, so that they share a dictionary."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= BLOCK:
            yield group
            group, size = [], 0
    if group:
        yield group


def hashed(text: Column, buckets: int = BUCKETS) -> Column:
    """``words``, their number, and ``buckets``, the bucket of every feature as little-endian numbers."""

    @F.arrow_udf("words long, buckets binary")
    def scanned(texts: pa.Array) -> pa.Array:
        found = [row for group in together(text.as_py() for text in texts) for row in features(group, buckets)]
        columns = [pa.array([words for words, _ in found], pa.int64()), pa.array([made.tobytes() for _, made in found], pa.binary())]
        return pa.StructArray.from_arrays(columns, ["words", "buckets"])

    return scanned(text)


def bucket_counts(hashes: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows of ``hashes`` (a column of :func:`hashed` buckets) fall into each bucket."""
    kind = np.uint16 if buckets <= 1 << 16 else np.uint32

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for made in batch.column(0):
                total += np.bincount(np.frombuffer(made.as_buffer() or b"", kind), minlength=buckets)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(buckets), "features": total})

    sums = hashes.mapInArrow(counted, "bucket long, features long").groupBy("bucket").agg(F.sum("features"))
    found = np.zeros(buckets, np.int64)
    for bucket, number in sums.collect():
        found[bucket] = number
    return found


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how much each bucket is more frequent in the target, as a logarithm in thousandths; counts are smoothed by one."""
    n, of_corpus, of_target = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = ((t + 1) * (of_corpus + n) / ((s + 1) * (of_target + n)) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weight(buckets: Column, gained: np.ndarray) -> Column:
    """``n_features`` and ``weight``, the floored mean gain of a document's features; 0 without features."""
    kind = np.uint16 if len(gained) <= 1 << 16 else np.uint32

    @F.arrow_udf("n_features long, weight long")
    def weighed(column: pa.Array) -> pa.Array:
        found = [np.frombuffer(made.as_buffer() or b"", kind) for made in column]
        sizes = [len(made) for made in found]
        means = [int(gained[made].sum()) // max(size, 1) for made, size in zip(found, sizes, strict=True)]
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(means, pa.int64())], ["n_features", "weight"])

    return weighed(buckets)


def noise(seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of the doc_id: the same in every run."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))


def in_order(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their ``place`` (from 1) in the given order, sorted in ranges and not in one task."""
    part = F.shiftright("place", 33)
    sorted_rows = stored(rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "order")
    sizes = sorted(sorted_rows.groupBy(part.alias("part")).count().collect())
    starts = np.cumsum([0, *(size for _, size in sizes)])
    before = rows.sparkSession.createDataFrame([(at, int(start)) for (at, _), start in zip(sizes, starts)], "part long, before long")
    placed = sorted_rows.withColumn("part", part).join(F.broadcast(before), "part")
    return placed.withColumn("place", F.col("place").bitwiseAND((1 << 33) - 1) + F.col("before") + 1).drop("part", "before")


def ranked(
    documents: DataFrame, target: DataFrame, share: int = SHARE, least_words: int = LEAST_WORDS, seed: int = SEED, buckets: int = BUCKETS
) -> DataFrame:
    """Every document's doc_id, n_features, weight, score and, if it is drawn, its rank.

    ``share`` percent of the documents with ``least_words`` words are drawn, highest scores
    first, ties to the smaller doc_id. ``target`` is any table of texts. Null texts count as
    empty; they have no features and a weight of 0. Other columns of the tables are not read.
    Rows that repeat a doc_id are scored and drawn each for itself.
    """
    wanted = bucket_counts(target.select(hashed(F.col("text"), buckets).alias("made")).select("made.buckets"), buckets)
    read = stored(documents.select("doc_id", hashed(F.col("text"), buckets).alias("made")).select("doc_id", "made.*"), "features")
    gained = gains(bucket_counts(read.select("buckets"), buckets), wanted)
    weighed = read.select("doc_id", (F.col("words") >= least_words).alias("eligible"), weight(F.col("buckets"), gained).alias("made"))
    scored = weighed.select("doc_id", "eligible", "made.*").withColumn("score", F.col("weight") + noise(seed))
    placed = in_order(scored, F.desc("eligible"), F.desc("score"), F.col("doc_id"))
    forget(read)
    drawn = placed.where("eligible").count() * share // 100
    rank = F.when(F.col("eligible") & (F.col("place") <= drawn), F.col("place"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def resampled(documents: DataFrame, target: DataFrame, **settings: int) -> DataFrame:
    """The rows of ``documents`` that :func:`ranked` draws, with all their columns."""
    drawn = ranked(documents, target, **settings).where("rank is not null").select("doc_id")
    return documents.join(drawn, "doc_id", "left_semi")


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by its likeness to the benchmark texts and draw a quarter of them."""
    return ranked(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
