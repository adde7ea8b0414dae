"""Token-id files: the ids of whole documents, packed at the vocabulary's bit width.

A file is one shard. It holds, in this order and in little-endian byte order:

- a header: magic, bits per id, ids per block, documents, documents without a doc_id, ids
- the doc_ids (int64; those without one come first and count as 0)
- where each document's ids start in the shard, and where the last ones end (uint64)
- where each block starts in the packed bytes, and where the last one ends (uint64)
- the packed blocks

Blocks unpack with a few numpy operations, and a document's ids need only the blocks that
hold them. Shards are written by Spark's own file commit, so a task that is lost or runs
twice leaves no partial or double file. The text sink ends a file with a line feed, which
readers ignore.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.shared import (
    WordIds,
    WordSplitter,
    byte_characters,
    freed_shuffles,
    scratch,
    stored,
    table,
    tokenizer,
    tokenizer_spec,
)

HEADER = struct.Struct("<8sIIQQQ")
MAGIC = b"TOKPACK1"
BLOCK_IDS = 1 << 16
SHARD_IDS = 1 << 25
WORDS = WordSplitter(" ?LETTER+|'s|'t|'re|'ve|'m|'ll|'d| ?NUMBER+| ?SYMBOL+|SPACE+(?=SPACE|\\Z)|SPACE+")


def id_width(vocabulary: int) -> int:
    """The fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` at ``width`` bits each, lowest bit first; eight ids fill ``width`` bytes."""
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(groups), width), np.uint8)
    for column in range(8):
        first, shift = divmod(column * width, 8)
        bits = groups[:, column] << np.uint64(shift)
        for byte in range((shift + width + 7) // 8):
            out[:, first + byte] |= (bits >> np.uint64(8 * byte)).astype(np.uint8)
    return out.tobytes()


def unpack(data: bytes | memoryview, width: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed bytes."""
    packed = np.frombuffer(data, np.uint8).reshape(-1, width)
    groups = np.empty((len(packed), 8), np.uint32)
    for column in range(8):
        first, shift = divmod(column * width, 8)
        bits = np.zeros(len(packed), np.uint64)
        for byte in range((shift + width + 7) // 8):
            bits |= packed[:, first + byte].astype(np.uint64) << np.uint64(8 * byte)
        groups[:, column] = (bits >> np.uint64(shift)) & np.uint64((1 << width) - 1)
    return groups.reshape(-1)[:count]


class ByteBpe:
    """A byte-level BPE tokenizer of the library that encodes each distinct word once."""

    def __init__(self, spec: str) -> None:
        self.library = tokenizer(spec)
        self.special = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.characters = byte_characters()
        self.space = chr(self.characters[ord(" ")])
        self.model = self.library.model
        self.words = WordIds(self.encode_word)

    def encode_word(self, word: str) -> list[int]:
        if word.isascii() and word.isprintable():  # of these, only the space has another character
            symbols = word.replace(" ", self.space)
        else:
            symbols = word.encode().decode("latin-1").translate(self.characters)
        return [token.id for token in self.model.tokenize(symbols)]

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, as the library's own ``encode`` without added special tokens gives them."""
        if any(token in text for token in self.special):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.frombuffer(b"".join(map(self.words.__getitem__, WORDS.split(text))), "<u4")


@lru_cache(maxsize=2)
def byte_bpe(spec: str) -> ByteBpe:
    """The encoder of a tokenizer's JSON text, made once per Python worker."""
    return ByteBpe(spec)


class ShardWriter:
    """Gathers the ids of documents and makes a shard's bytes of them."""

    def __init__(self, width: int) -> None:
        self.width, self.doc_ids, self.ends, self.nulls, self.n_ids = width, [], [0], 0, 0
        self.blocks: list[bytes] = []
        self.rest: list[np.ndarray] = []
        self.n_rest = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.nulls += doc_id is None
        self.doc_ids.append(doc_id or 0)
        self.n_ids += len(ids)
        self.ends.append(self.n_ids)
        self.rest.append(ids)
        self.n_rest += len(ids)
        if self.n_rest >= BLOCK_IDS:
            self._pack(self.n_rest // BLOCK_IDS * BLOCK_IDS)

    def _pack(self, count: int) -> None:
        """Pack the first ``count`` waiting ids in blocks."""
        ids = np.concatenate(self.rest)
        self.blocks += [pack(ids[at : min(at + BLOCK_IDS, count)], self.width) for at in range(0, count, BLOCK_IDS)]
        self.rest, self.n_rest = [ids[count:].copy()], len(ids) - count

    def finish(self) -> bytes:
        if self.n_rest:
            self._pack(self.n_rest)
        header = HEADER.pack(MAGIC, self.width, BLOCK_IDS, len(self.doc_ids), self.nulls, self.n_ids)
        offsets = np.cumsum([0, *map(len, self.blocks)])
        index = [np.array(self.doc_ids, "<i8"), np.array(self.ends, "<u8"), offsets.astype("<u8")]
        return b"".join([header, *(part.tobytes() for part in index), *self.blocks])


class Shard:
    """Random access to the ids in a shard's bytes."""

    def __init__(self, data: bytes) -> None:
        magic, self.width, self.block_ids, documents, self.nulls, self.n_ids = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token-id file")
        self.data = memoryview(data)
        blocks, at = -(-self.n_ids // self.block_ids), HEADER.size
        self.doc_ids = np.frombuffer(data, "<i8", documents, at)
        self.ends = np.frombuffer(data, "<u8", documents + 1, at := at + 8 * documents).astype(np.int64)
        self.offsets = np.frombuffer(data, "<u8", blocks + 1, at := at + 8 * (documents + 1)).astype(np.int64)
        self.start = at + 8 * (blocks + 1)

    def ids(self, first: int, end: int) -> np.ndarray:
        """The ids at positions ``first`` to ``end`` of the shard, from the blocks that hold them."""
        if first >= end:
            return np.zeros(0, np.uint32)
        low, high = first // self.block_ids, -(-end // self.block_ids)
        data = self.data[self.start + self.offsets[low] : self.start + self.offsets[high]]
        skipped = low * self.block_ids
        return unpack(data, self.width, end - skipped)[first - skipped :]

    def document(self, position: int) -> np.ndarray:
        """The ids of the document at ``position`` in the shard."""
        return self.ids(int(self.ends[position]), int(self.ends[position + 1]))


def write_token_files(documents: DataFrame, path: str, spec: str, end_id: int, shard_ids: int = SHARD_IDS) -> None:
    """Encode ``text`` and write the ids, with ``end_id`` after each document, by ascending ``doc_id``.

    A null text is an empty one; documents without a doc_id come first, and equal doc_ids
    follow one another. A shard closes after the document that brings it to ``shard_ids``,
    so a task holds one shard and one document at most.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(spec)
        width = id_width(max(encoder.library.get_vocab_size(with_added_tokens=True), end_id + 1))
        writer = ShardWriter(width)

        def record() -> pa.RecordBatch:
            data = writer.finish()
            ends = pa.py_buffer(np.array([0, len(data)], np.int32))
            return pa.RecordBatch.from_arrays([pa.StringArray.from_buffers(1, ends, pa.py_buffer(data))], ["value"])

        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                writer.add(doc_id.as_py(), np.append(encoder.encode(text.as_py() or ""), np.uint32(end_id)))
                if writer.n_ids >= shard_ids:
                    yield record()
                    writer = ShardWriter(width)
        if writer.doc_ids:
            yield record()

    keys = [F.col("doc_id"), F.xxhash64("text")]
    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*keys).sortWithinPartitions(*keys)
    with freed_shuffles(documents.sparkSession):
        ordered.mapInArrow(shards, "value string").write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files in ``path``, from their ids.

    Columns: ``part`` and ``file`` (the shard's place in the order), ``position`` (of the
    document in it), ``doc_id``, ``first`` (ids before it in the shard), ``n_tokens`` and
    ``ids_crc32`` (unsigned CRC-32 of the ids as little-endian 32-bit integers).
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = Shard(batch.column(2)[row].as_buffer().to_pybytes())
                n, ids, ends = len(shard.doc_ids), shard.ids(0, shard.n_ids).astype("<u4", copy=False), shard.ends
                sums = [zlib.crc32(ids[ends[i] : ends[i + 1]]) for i in range(n)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.repeat(batch.column(0)[row], n),
                        "file": pa.repeat(batch.column(1)[row], n),
                        "position": pa.array(np.arange(n)),
                        "doc_id": pa.array(shard.doc_ids, mask=np.arange(n) < shard.nulls),
                        "first": pa.array(shard.ends[:-1]),
                        "n_tokens": pa.array(np.diff(shard.ends)),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    name = F.element_at(F.split("path", "/"), -1)
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    return files.select(
        F.regexp_extract(name, r"^part-(\d+)", 1).cast("int").alias("part"),
        F.regexp_extract(name, r"-c(\d+)\.", 1).cast("int").alias("file"),
        "content",
    ).mapInArrow(
        documents, "part int, file int, position long, doc_id long, first long, n_tokens long, ids_crc32 long"
    )


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files in ``path``: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    read = stored(read_token_files(spark, path), "token-index")
    shards = read.groupBy("part", "file").agg(F.sum("n_tokens").alias("ids"))
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return read.join(starts, ["part", "file"]).select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's byte-level BPE ids as packed files, then list the documents from those files."""
    path = scratch(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), path, tokenizer_spec("byte_bpe_50k.json"), end_id=2)
    return token_index(spark, path)
