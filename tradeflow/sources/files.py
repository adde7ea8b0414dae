"""File hand-offs between jobs: headed CSV, Parquet partitioned by HS version and year.

CSV is written the way the analysts' tools read it: a header row, no row-name column,
NULL as a bare ``NA``, text quoted only where needed with inner quotes doubled, and
doubles printed with enough digits to read back exactly.  Every write replaces what a
previous run left at the path, so a rerun after a failure never appends.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeflow.sources import delimited

# Rows per output file; bounds file size whatever a task holds.
MAX_RECORDS_PER_FILE = 5_000_000


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as headed CSV files under ``path``, replacing earlier output."""
    return delimited.write(df, path, mode=mode)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV written by :func:`write_csv` from a table of ``schema``."""
    names, records = delimited.read(spark, path)
    if len(names) != len(schema.fields):
        raise ValueError(f"{path} has {len(names)} columns and not {len(schema.fields)}")
    return records.select(*(F.col(f"c{i}").cast(field.dataType).alias(field.name) for i, field in enumerate(schema.fields)))


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as Parquet under ``path``, optionally partitioned, replacing earlier output.

    A partitioned write is rebalanced on the partition columns first: adaptive execution
    sizes the output partitions towards the advisory partition size and splits oversized
    ones, so each folder gets a few well-sized files instead of one small file per task,
    and one heavy partition value (a large year) is still written by several tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet written by :func:`write_parquet`, partition columns included, with the
    columns in the order of ``schema``."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _header_key(name: str) -> str:
    """Spelling-insensitive header key: ``EDGE.Scientific.name``, ``EDGE Scientific name``
    and ``edge_scientific_name`` all match."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def read_csv_table(spark: SparkSession, path: str, schema: StructType, headers: dict[str, str] | None = None) -> DataFrame:
    """Read a headed CSV file exported by another tool into the declared ``schema``.

    Headers are matched to the declared columns by :func:`_header_key`, so dots, blanks and
    underscores are interchangeable; ``headers`` maps those that have another name in the
    file to the declared ones. A leading row-name column (blank header, ``X`` or ``_c0``)
    is the declared column ``X`` if there is one, and else dropped. Bare ``NA`` is NULL;
    values such as ``1e+05`` are cast to the declared types. Columns the schema does not
    declare pass through as text.
    """
    names, records = delimited.read(spark, path)
    renamed = {_header_key(theirs): ours for theirs, ours in (headers or {}).items()}
    declared = {_header_key(f.name): f for f in schema.fields}
    found: dict[str, str] = {}
    extras = []
    keys = [_header_key(renamed.get(_header_key(name), name)) for name in names]
    if keys[0] in ("", "c0") and "x" not in keys:
        keys[0] = "x"
    for i, (name, key) in enumerate(zip(names, keys)):
        if key in declared and key not in found:
            found[key] = f"c{i}"
        elif i or key not in ("", "c0", "x"):  # else row names written by the exporting tool
            extras.append(F.col(f"c{i}").alias(name))
    missing = [f.name for k, f in declared.items() if k not in found]
    if missing:
        raise ValueError(f"{path} lacks columns: {', '.join(missing)}")
    cols = [F.col(found[k]).cast(f.dataType).alias(f.name) for k, f in declared.items()]
    return records.select(*cols, *extras)
