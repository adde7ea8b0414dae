"""Saved results that are replaced as a whole, and know what they were built from.

Each save writes its files to a folder of their own. Only when they are complete, an entry in
the result's manifest names them as the current ones. A run that stops before leaves the
earlier result in place, and files that someone still reads are never touched: they stay
until an operator clears them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTRY = "version long, files string, built_from map<string, string>"


@dataclass
class Entry:
    """The files of a result, and the state of each of its inputs when they were written."""

    version: int
    files: str
    built_from: dict[str, str] = field(default_factory=dict)


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def current(spark: SparkSession, result: str) -> Entry | None:
    """The latest complete save of ``result``; none if there is none."""
    manifest = f"{result}/manifest"
    if not _exists(spark, manifest):
        return None
    latest = spark.read.schema(ENTRY).json(manifest).orderBy(F.desc("version"), F.desc("files")).first()
    return latest and Entry(latest.version, latest.files, latest.built_from or {})


def record(spark: SparkSession, result: str, files: str, built_from: dict[str, str] | None = None) -> Entry:
    """Make ``files`` the current ones of ``result``."""
    last = current(spark, result)
    entry = Entry(last.version + 1 if last else 1, files, built_from or {})
    row = spark.createDataFrame([(entry.version, entry.files, entry.built_from)], ENTRY)
    row.coalesce(1).write.mode("append").json(f"{result}/manifest")
    return entry


@contextmanager
def replacing(spark: SparkSession, result: str, built_from: dict[str, str] | None = None) -> Iterator[str]:
    """A new folder for the files of ``result``, which become current when the block ends without an error."""
    files = f"{result}/files-{uuid4().hex}"
    yield files
    record(spark, result, files, built_from)


def file_state(spark: SparkSession, path: str) -> str:
    """A checksum of names, sizes and times of the files at ``path``, without reading them."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    found = listed.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return "-".join(map(str, found))


def row_state(df: DataFrame) -> str:
    """A checksum of all rows of ``df`` whatever their order: equal for equal rows, repeated ones included."""
    columns = [F.col(f"`{name}`") for name in sorted(df.columns)]
    sums = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)")) for seed in (1, 2)]
    return "-".join(map(str, df.agg(F.count("*"), *sums).first()))
