"""Helpers that the training-data operators share: tables, shared scratch folders, tokenizers."""

from __future__ import annotations

import os
import re
import unicodedata
import uuid
from array import array
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tradeflow.session import checkpoint_dir

WORDS_KEPT = 300_000
# Numbers that \d lacks though \w has them.
FRACTIONS = "".join(c for c in map(chr, range(0x80, 0x20000)) if unicodedata.category(c) in ("No", "Nl"))
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Batches of texts that go to Python, small enough for executors with little memory.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2000", "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
#: The environment of Python workers that give freed memory back to the system, as they outlive their tasks.
LEAN_WORKERS = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_ARENA_MAX": "2",
    "MALLOC_MMAP_THRESHOLD_": str(1 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(1 << 20),
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def scratch(spark: SparkSession, name: str) -> str:
    """A new path in the folder that the driver and all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Free each query's shuffle files as soon as it ends, so that the steps' files don't add up."""
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)


def small_batches(spark: SparkSession) -> None:
    """Use :data:`SMALL_BATCHES` for the rest of the session: results are computed after the call that describes them."""
    for name, value in SMALL_BATCHES.items():
        spark.conf.set(name, value)


def lean_workers(spark: SparkSession) -> None:
    """Use :data:`LEAN_WORKERS` for the Python functions that this session describes from now on."""
    spark.sparkContext.environment.update(LEAN_WORKERS)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again.

    Later steps start from the written rows: a lost executor costs its running tasks and
    not the steps before, and rows keep the values that were written.
    """
    spark = df.sparkSession
    path = scratch(spark, name)
    with freed_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def forget(df: DataFrame) -> None:
    """Delete the files behind a result of :func:`stored` that no later step reads."""
    jvm = df.sparkSession._jvm
    conf = df.sparkSession._jsc.hadoopConfiguration()
    for folder in {os.path.dirname(file) for file in df.inputFiles()}:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(conf).delete(path, True)


def tokenizer_spec(file: str, folder: str | None = None) -> str:
    """The text of a tokenizer's JSON file; ``folder`` defaults to ``$TOKENIZER_DIR``.

    The driver reads it and ships it with the tasks, so executors need no such file.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], file).read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def tokenizer(spec: str):
    """The library's tokenizer for ``spec``, without truncation and padding, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    made = Tokenizer.from_str(spec)
    made.no_truncation()
    made.no_padding()
    return made


class WordSplitter:
    """Splits texts by a pattern in which LETTER, NUMBER, SYMBOL and SPACE stand for Unicode's classes.

    Up to U+FFFF the classes are listed by character, which the regex engine looks up in a table.
    That is much faster than asking for the properties of each character.
    """

    def __init__(self, pattern: str) -> None:
        classes = {
            "LETTER": rf"[^\W\d_{FRACTIONS}]",
            "NUMBER": rf"[\d{FRACTIONS}]",
            "SYMBOL": r"(?:[^\w\s]|[_\x1c-\x1f])",
            "SPACE": r"[^\S\x1c-\x1f]",
        }
        listed = {name: self.listed(kind) for name, kind in classes.items()}
        self.listing, self.exact = (re.compile(re.sub("[A-Z]{5,}", lambda name: kinds[name[0]], pattern)) for kinds in (listed, classes))

    @staticmethod
    def listed(kind: str) -> str:
        """The characters up to U+FFFF that ``kind`` matches."""
        runs = re.findall(f"{kind}+", "".join(map(chr, range(0x10000))))
        return "[" + "".join(rf"\u{ord(run[0]):04x}-\u{ord(run[-1]):04x}" for run in runs) + "]"

    def split(self, text: str) -> list[str]:
        short = text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text)
        return (self.listing if short else self.exact).findall(text)


class WordIds(dict):
    """From a word to its ids as little-endian unsigned 32-bit integers, each word encoded when first met.

    Two generations of :data:`WORDS_KEPT` words bound the memory: words that are in use move
    on to the new generation, the others go.
    """

    def __init__(self, encode: Callable[[str], list[int]]) -> None:
        super().__init__()
        self.encode, self.old = encode, {}

    def __missing__(self, word: str) -> bytes:
        found = self.old.get(word)
        if found is None:
            found = array("I", self.encode(word)).tobytes()
        if len(self) >= WORDS_KEPT:
            self.old = self.copy()
            self.clear()
        self[word] = found
        return found


def byte_characters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible characters stand for themselves, the other bytes are U+0100 and those after it.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = (byte for byte in range(256) if byte not in visible)
    return {byte: byte for byte in visible} | {byte: 256 + i for i, byte in enumerate(hidden)}
