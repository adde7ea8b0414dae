"""Removal of passages that occur more than once, by a radix sort that stops at the passage length.

Every 200-byte string (window) of the texts is sorted only as far as its 200 bytes, most
significant digit first, and what is alone after a digit leaves the sort; the groups that
remain are exactly the repeated windows. The digits are:

1. The window's anchor: the 16 bytes in it with the lowest hash, the first if several tie.
   Equal windows have equal anchors at the same place. Neighbours mostly share one, so texts
   are sorted as runs of windows, about one per 90 bytes.
2. All bytes of the run. Runs that are equal as a whole repeat in every window.
3. Only for the other runs of a shared anchor, at the edges of longer passages: the windows
   themselves, 40 bytes at a time. An anchor with very many different runs, such as the edge
   of a passage that a third of the documents hold, has its runs cut into smaller and smaller
   blocks of windows that are counted instead, so that no task gets them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.llm.shared import forget, free_name, stored, table
from tradeflow.llm.word_hashes import BYTES, mixed

LENGTH = 200
ANCHOR = 16
DIGIT = 40
CHUNK = 1 << 20
PLACE = np.uint64((1 << 24) - 1)
SORTED_ROWS = 4096
TOGETHER = 2000
BLOCKS = (64, 8, 1)


def grams(data: np.ndarray, doublings: int) -> np.ndarray:
    """The hash of the 2 ** ``doublings`` bytes from each place on."""
    found = BYTES[data]
    for size in (1 << power for power in range(doublings)):
        found = mixed(found[:-size] * np.uint64(3) + found[size:])
    return found


def runs(text: bytes) -> Iterator[tuple[int, int, int, int, int]]:
    """Anchor, hash of all bytes, first window, end and place of the anchor, for each run of windows with one anchor."""
    for at in range(0, len(text) - LENGTH + 1, CHUNK):
        part = text[at : at + CHUNK + LENGTH - 1]
        hashes = grams(np.frombuffer(part, np.uint8), 4)
        lowest = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
        covered, wanted = 1, LENGTH - ANCHOR + 1
        while covered < wanted:
            step = min(covered, wanted - covered)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            covered += step
        places = (lowest & PLACE).astype(np.int64)
        starts = np.flatnonzero(np.diff(places, prepend=-1))
        ends = np.append(starts[1:], len(places))
        anchors = hashes[places[starts]].view(np.int64)
        for anchor, start, end, place in zip(anchors.tolist(), starts.tolist(), ends.tolist(), places[starts].tolist(), strict=True):
            whole = xxhash.xxh3_64_intdigest(part[start : end + LENGTH - 1], seed=place - start)
            yield anchor, whole - (1 << 63), at + start, at + end, at + place


def joined(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end of each row of consecutive numbers in sorted ``places``."""
    breaks = np.flatnonzero(np.diff(places) != 1)
    return places[np.append(0, breaks + 1)], places[np.append(breaks, len(places) - 1)] + 1


def run_table(documents: DataFrame) -> DataFrame:
    """The runs of every text, with the text's ``key``."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = [
                    (key, *run)
                    for key, text in zip(part.column(0).to_pylist(), part.column(1), strict=True)
                    for run in runs((text.as_py() or "").encode())
                ]
                columns = np.array(rows, np.int64).reshape(-1, 6).T
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "anchor", "whole", "first", "end", "place"])

    return documents.select("key", "text").mapInArrow(found, "key long, anchor long, whole long, first long, end long, place long")


def edge_strings(documents: DataFrame, edges: DataFrame) -> DataFrame:
    """The bytes of the runs in ``edges``."""
    kind = "anchor long, kinds long, whole boolean, first long, end long, place long"
    wanted = edges.groupBy("key").agg(F.collect_list(F.struct(*(part.split()[0] for part in kind.split(", ")))).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "anchor", "kinds", "whole", "first", "end", "place", "bytes"]
        for batch in batches:
            for key, text, found in zip(*batch.columns, strict=True):
                data, rows = text.as_py().encode(), found.as_py()
                columns = [pa.array([row[name] for row in rows]) for name in names[1:-1]]
                strings = pa.array([data[row["first"] : row["end"] + LENGTH - 1] for row in rows], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.repeat(key, len(rows)), *columns, strings], names)

    texts = documents.select("key", "text").join(wanted, "key")
    return texts.mapInArrow(cut, f"key long, {kind}, bytes binary")


def windows(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of edge strings: their row, place in the joined bytes and group (anchor and place from it); digit hashes."""
    sizes = (rows["end"].to_numpy() - rows["first"].to_numpy()).astype(np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    number = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    lengths = sizes + LENGTH - 1
    place = (np.cumsum(lengths) - lengths)[row] + number
    offset = (rows["place"].to_numpy() - rows["first"].to_numpy())[row] - number
    group = mixed(rows["anchor"].to_numpy().view(np.uint64)[row] + mixed(offset.astype(np.uint64) + np.uint64(1)))
    eights = grams(np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8), 3)
    digits = eights[: len(eights) - DIGIT + 8].copy()
    for at in range(8, DIGIT, 8):
        digits = mixed(digits * np.uint64(3) + eights[at : at + len(digits)])
    return row, place, group, digits


def spans(rows: pa.Table, row: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Key, first and end of the rows of neighbouring windows at ``place``."""
    lengths = rows["end"].to_numpy() - rows["first"].to_numpy() + LENGTH - 1
    before = np.cumsum(lengths) - lengths
    order = np.argsort(place)
    if not len(order):
        return pa.RecordBatch.from_pydict({name: pa.array([], pa.int64()) for name in ("key", "first", "end")})
    first, end = joined(place[order])
    owner = np.searchsorted(before, first, side="right") - 1
    shift = rows["first"].to_numpy()[owner] - before[owner]
    return pa.RecordBatch.from_pydict({"key": rows["key"].to_numpy()[owner], "first": first + shift, "end": end + shift})


def sorted_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated windows; the rows of an anchor follow one another."""

    def repeated(rows: pa.Table) -> pa.RecordBatch:
        row, place, group, digits = windows(rows)
        alive = np.arange(len(row))
        for digit in range(0, LENGTH, DIGIT):
            group = mixed(group * np.uint64(3) + digits[place[alive] + digit])
            order = np.argsort(group)
            ranked = group[order]
            same = ranked[1:] == ranked[:-1]
            kept = order[np.append(same, False) | np.append(False, same)] if len(order) else order
            alive, group = alive[kept], group[kept]
        alive = alive[~rows["whole"].to_numpy()[row[alive]]]
        return spans(rows, row[alive], place[alive])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        anchors = batch.column("anchor").to_numpy()
        border = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0  # the last anchor may go on
        if border and sum(map(len, waiting)) + border >= SORTED_ROWS:
            yield repeated(pa.Table.from_batches([*waiting, batch.slice(0, border)]))
            waiting = [batch.slice(border)]
        else:
            waiting.append(batch)
    if waiting:
        yield repeated(pa.Table.from_batches(waiting))


def blocks(strings: DataFrame, size: int) -> DataFrame:
    """``strings`` cut into blocks of up to ``size`` windows, at the same distances from the anchor in all texts.

    ``outer`` is a digest of all bytes of a block, ``inner`` one of those that any window of
    a block at this distance has.
    """
    names = ["key", "whole", "first", "end", "place", "bytes"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                rows = []
                for key, whole, first, end, place, data in zip(*(c.to_pylist() for c in batch.slice(at, 1024).columns), strict=True):
                    for number in range((place - end + 1) // size, (place - first) // size + 1):
                        last = place - number * size
                        start, stop = max(first, last - size + 1), min(end, last + 1)
                        part, shared = data[start - first : stop - first + LENGTH - 1], data[last - first : last - size + 1 - first + LENGTH]
                        digests = xxhash.xxh3_128_digest(part), xxhash.xxh3_128_digest(shared)
                        rows.append((key, whole, start, stop, place, part, *digests))
                yield pa.RecordBatch.from_pylist([dict(zip(made.names, row, strict=True)) for row in rows], made)

    kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    made = pa.schema(list(zip([*names, "outer", "inner"], kinds, strict=True)))
    schema = "key long, whole boolean, first long, end long, place long, bytes binary, outer binary, inner binary"
    return strings.select(names).mapInArrow(cut, schema)


def counted_windows(strings: DataFrame) -> list[DataFrame]:
    """The same spans for anchors with very many runs, by counts of equal blocks of windows.

    All windows of a block repeat if the whole block does, and none does if the bytes that they
    share occur once. Only the other blocks are cut further, down to single windows.
    """
    found: list[DataFrame] = []
    for size in BLOCKS:
        if strings.isEmpty():
            break
        cut = stored(blocks(strings, size), "blocks")
        kinds = cut.groupBy("inner", "outer").agg(F.count("*").alias("times"), F.min("key").alias("least"))
        several = kinds.groupBy("inner").agg(F.count("*").alias("kinds"), F.sum("times").alias("total")).where("total > 1")
        shared = stored(cut.join(kinds.join(several, "inner"), ["inner", "outer"]), "shared-blocks")
        found.append(shared.where("times > 1 and not whole").select("key", "first", "end"))
        strings = shared.where("kinds > 1 and (times = 1 or key = least)").withColumn("whole", F.expr("whole or times > 1"))
    return found


def repeated_windows(documents: DataFrame) -> DataFrame:
    """``key``, ``first`` and ``end`` of rows of repeated windows, by the place where the windows start."""
    found = stored(run_table(documents), "runs")
    kinds = found.groupBy("anchor", "whole").agg(F.count("*").alias("times"), F.min("key").alias("least"))
    anchors = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("times").alias("total")).where("total > 1")
    shared = found.join(kinds.join(anchors, "anchor").drop("total"), ["anchor", "whole"])
    shared = stored(shared.withColumn("whole", F.col("times") > 1), "shared-runs")
    forget(found)
    # Of runs that are equal as a whole, one stands for all when others are compared with them.
    edges = shared.where("kinds > 1 and (not whole or key = least)")
    strings = stored(edge_strings(documents, edges), "edges")
    few = strings.where(F.col("kinds") <= TOGETHER).repartition("anchor").sortWithinPartitions("anchor")
    parts = [
        shared.where("whole").select("key", "first", "end"),
        few.mapInArrow(sorted_windows, "key long, first long, end long"),
        *counted_windows(strings.where(F.col("kinds") > TOGETHER)),
    ]
    return reduce(DataFrame.union, parts)


def with_removed(documents: DataFrame, name: str = "removed") -> DataFrame:
    """``documents`` with a new column ``name``: the byte spans (first, end) of the text that repeated windows cover.

    Spans are sorted and don't touch; a document without any has null. A null text has no bytes.
    """
    key = F.xxhash64("doc_id", "text")
    starts = stored(repeated_windows(documents.select(key.alias("key"), "text")), "repeated")
    own = free_name(documents, "key")
    listed = starts.groupBy(F.col("key").alias(own)).agg(F.sort_array(F.collect_set(F.struct("first", "end"))).alias(name))
    return documents.withColumn(own, key).join(listed, own, "left").drop(own)


def covered(starts: list[dict] | None) -> list[tuple[int, int]]:
    """The maximal byte spans that windows starting in the sorted spans ``starts`` cover."""
    out: list[tuple[int, int]] = []
    for span in starts or ():
        first, end = span["first"], span["end"] + LENGTH - 1
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def kept(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The bytes outside of ``spans``."""
    borders = [0, *(border for span in spans for border in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True))


@F.arrow_udf(
    T.StructType(
        [T.StructField(name, T.LongType()) for name in ("n_bytes", "n_removed", "n_spans")]
        + [T.StructField("kept_sha256", T.StringType())]
    )
)
def digests(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Sizes and a digest of what is left of each text."""
    rows = []
    for text, starts in zip(texts, removed, strict=True):
        data, spans = (text.as_py() or "").encode(), covered(starts.as_py())
        left = kept(data, spans)
        rows.append((len(data), len(data) - len(left), len(spans), sha256(left).hexdigest()))
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
    return pa.StructArray.from_arrays(columns, ["n_bytes", "n_removed", "n_spans", "kept_sha256"])


@F.arrow_udf(T.StringType())
def without_removed(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """What is left of each text; a character that a span cuts goes with it."""
    pairs = zip(texts, removed, strict=True)
    left = (None if t.as_py() is None else kept(t.as_py().encode(), covered(r.as_py())).decode(errors="ignore") for t, r in pairs)
    return pa.array(left, pa.string())


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats, and a digest of the rest."""
    marked = with_removed(table(spark, folder, "documents").select("doc_id", "text"))
    return marked.select("doc_id", digests("text", "removed").alias("made")).select("doc_id", "made.*")
