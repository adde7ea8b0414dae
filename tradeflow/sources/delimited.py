"""Exact CSV: what is written reads back as it was, in parallel, whatever the texts hold.

A bare ``NA`` is NULL, a quoted one is text. Spark's own CSV reader can't tell them apart and
reads a file in one task once its texts may hold line breaks. Here files are split as text,
line by line. Quotes come in pairs, so a split begins inside a quoted text exactly if an odd
number of quotes stands before it; counting them per split is enough to cut every split at
whole records. The few records torn by a border of splits are put together again.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from io import BytesIO

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MISSING = "NA"
CHUNK = 4 << 20
HEAD, WHOLE, TAIL = 0, 1, 2
TORN = "file long, block long, place int, text string"


def quoted(text: Column) -> Column:
    """``text`` in quotes, with inner quotes doubled."""
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def line(df: DataFrame, quote_all: bool = False) -> Column:
    """Each row of ``df`` as a CSV record; only texts that would be misread without quotes get them, or all texts."""
    cells = []
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`").cast("string")
        if isinstance(field.dataType, StringType):
            value = quoted(value) if quote_all else F.when((value == "") | (value == MISSING) | value.rlike('[",\r\n]'), quoted(value)).otherwise(value)
        cells.append(F.coalesce(value, F.lit(MISSING)))
    return F.concat_ws(",", *cells)


def header(names: list[str]) -> str:
    """The header record."""
    return ",".join('"' + n.replace('"', '""') + '"' if n == "" or set(n) & set('",\r\n') else n for n in names)


def write(df: DataFrame, path: str, names: list[str] | None = None, mode: str = "overwrite", quote_all: bool = False) -> str:
    """Write ``df`` as headed CSV files under ``path``, replacing what is there.

    ``names`` replace the column names in the header; ``mode`` is that of Spark's writer;
    ``quote_all`` puts every text in quotes.
    """
    first = F.lit(header(names or df.columns))
    numbered = df.select(line(df, quote_all).alias("value"), F.monotonically_increasing_id().alias("at"))
    begins = F.col("at").bitwiseAND((1 << 33) - 1) == 0  # the first row of a task, and so of a file
    rows = numbered.select(F.explode(F.when(begins, F.array(first, "value")).otherwise(F.array("value"))).alias("value"))
    rows.write.mode(mode).text(path)
    spark = df.sparkSession
    if spark.read.text(path).isEmpty():
        spark.range(1).select(first.alias("value")).write.mode("append").text(path)
    return path


def parsed(text: str, columns: int) -> pa.RecordBatch:
    """Whole records as columns of text; a bare NA is null."""
    names, data = [f"c{i}" for i in range(columns)], text.encode()
    table = csv.read_csv(
        BytesIO(data),
        csv.ReadOptions(column_names=names, block_size=len(data) + 1, use_threads=False),
        csv.ParseOptions(newlines_in_values=True, ignore_empty_lines=False),
        csv.ConvertOptions(
            column_types=dict.fromkeys(names, pa.string()),
            null_values=[MISSING],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        ),
    )
    return table.combine_chunks().to_batches()[0] if table.num_rows else pa.RecordBatch.from_pylist([], table.schema)


def pieces(batches: Iterator[pa.RecordBatch], odd: dict[int, list[int]]) -> Iterator[tuple[int, int, int, str]]:
    """The lines of each split as whole records, and what is torn off at its borders: file, block, place and text.

    ``odd`` names the blocks of each file with an odd number of quotes. The header of a file
    is left out.
    """
    key, held, size, start, inside, place, titled = None, [], 0, 0, False, WHOLE, False

    def rest() -> Iterator[tuple[int, int, int, str]]:
        if place == HEAD:  # the whole split lies within one text
            yield *key, HEAD, "\n".join(held)
        else:
            if start:
                yield *key, WHOLE, "\n".join(held[:start])
            if start < len(held):
                yield *key, TAIL, "\n".join(held[start:])

    for batch in batches:
        for value, file, block in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if key != (file, block):
                yield from rest() if held else ()
                key, held, size, start = (file, block), [], 0, 0
                inside = bisect_left(odd.get(file, []), block) % 2 == 1
                place, titled = HEAD if inside else WHOLE, block == 0
            held.append(value)
            size += len(value)
            inside ^= value.count('"') % 2 == 1
            if inside:
                continue
            start = len(held)
            if titled:
                held, size, start, titled = [], 0, 0, False
            elif place == HEAD or size >= CHUNK:
                yield *key, place, "\n".join(held)
                held, size, start, place = [], 0, 0, WHOLE
    yield from rest() if held else ()


def read(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """The header of the CSV files at ``path`` and their records as text columns ``c0``, ``c1``, ...

    All files have the same header, in one line. A record with more or fewer cells is an error.
    """
    source = spark.read.option("lineSep", "\n").text(path)
    lines = source.select("value", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    first = lines.where("block = 0").select("value").first()
    if first is None:
        raise ValueError(f"{path} has no header")
    names = titles(first[0])
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    uneven = lines.groupBy("file", "block").agg((F.sum(quotes) % 2).alias("odd")).where("odd = 1")
    odd: dict[int, list[int]] = {}
    for file, block, _ in uneven.orderBy("file", "block").collect():
        odd.setdefault(file, []).append(block)
    width, schema = len(names), ", ".join(f"c{i} string" for i in range(len(names)))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, place, text in pieces(batches, odd):
            if place == WHOLE:
                yield parsed(text, width)

    def torn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, odd):
            if piece[2] != WHOLE:
                columns = [pa.array([value], kind) for value, kind in zip(piece, (pa.int64(), pa.int64(), pa.int32(), pa.string()), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["file", "block", "place", "text"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                yield parsed(text, width)

    records = lines.mapInArrow(whole, schema)
    if odd:
        # A tail opens a record; the heads that follow in the file go on with it.
        order = Window.partitionBy("file").orderBy("block", "place")
        numbered = lines.mapInArrow(torn, TORN).withColumn("record", F.sum((F.col("place") == TAIL).cast("int")).over(order))
        parts = F.array_sort(F.collect_list(F.struct("block", "place", "text")))
        texts = numbered.groupBy("file", "record").agg(F.array_join(F.transform(parts, lambda p: p["text"]), "\n").alias("text"))
        records = records.unionByName(texts.select("text").mapInArrow(joined, schema))
    return names, records


def titles(record: str) -> list[str]:
    """The cells of a header record."""
    cells = parsed(record.removeprefix("\ufeff").removesuffix("\r"), record_width(record))
    return [column[0].as_py() or "" for column in cells.columns]


def record_width(record: str) -> int:
    """How many cells a record has: its commas outside quotes, and one."""
    return 1 + sum(part.count(",") for part in record.split('"')[::2])
