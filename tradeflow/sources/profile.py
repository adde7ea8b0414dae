"""Table profile: columns, types and row count of a table without loading its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, 1-based ``position``, Spark SQL ``data_type``
    and the table's ``row_count`` (repeated on every row).

    The count is a global aggregate with no columns read, which Parquet answers from file
    footers when aggregate pushdown is enabled; the column list comes from the schema.
    """
    entries = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(i).cast("int").alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
        )
        for i, field in enumerate(df.schema.fields, start=1)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(F.array(*entries)), F.col("row_count").cast("bigint").alias("row_count"))
