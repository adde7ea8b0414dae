"""Readers for the input tables.

:func:`read_table` reads Parquet with a declared schema: the declared columns must be
present, they are cast to the declared types (a no-op Catalyst removes when the file
already has them) and extra columns pass through.  Reading stays lazy, so filters and
column pruning still reach the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from tradeflow.sources.schemas import SCHEMAS


class MissingColumnsError(ValueError):
    """A table lacks columns a job requires."""


def conform(df: DataFrame, schema: StructType, name: str = "table") -> DataFrame:
    """Check ``df`` has the columns of ``schema``, cast them, keep extra columns after them.

    NaN in a declared number becomes NULL, so that it can't spread through sums.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(f"{name} is missing required columns: {', '.join(missing)}")
    declared = {f.name for f in schema.fields}
    dtypes = dict(df.dtypes)

    def declared_column(field: StructField) -> Column:
        column = F.col(f"`{field.name}`")
        if dtypes[field.name] != field.dataType.simpleString():
            column = column.cast(field.dataType)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            column = F.when(~F.isnan(column), column)
        return column.alias(field.name)

    cols = [declared_column(field) for field in schema.fields]
    extras = [F.col(f"`{c}`") for c in df.columns if c not in declared]
    return df.select(*cols, *extras)


def read_table(spark: SparkSession, path: str, schema: StructType, name: str = "table") -> DataFrame:
    """Read the Parquet table at ``path`` as it is now and conform it to ``schema``."""
    return conform(spark.read.parquet(path), schema, name)


class Tables:
    """The input tables of one folder, ``<root>/<name>.parquet``, read on first use.

    ``elsewhere`` gives the paths of tables that lie outside the folder.
    """

    def __init__(self, spark: SparkSession, root: str, elsewhere: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.elsewhere = elsewhere or {}

    def path(self, name: str) -> str:
        return self.elsewhere.get(name, f"{self.root}/{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), SCHEMAS[name], name)

    @cached_property
    def consumption(self) -> DataFrame:
        return self.read("consumption")

    @cached_property
    def prod(self) -> DataFrame:
        return self.read("prod")

    @cached_property
    def sciname_metadata(self) -> DataFrame:
        return self.read("sciname_metadata")

    @cached_property
    def taxonomy(self) -> DataFrame:
        return self.read("taxonomy")

    @cached_property
    def landings(self) -> DataFrame:
        return self.read("landings")

    @cached_property
    def red_list(self) -> DataFrame:
        return self.read("red_list")

    @cached_property
    def countries(self) -> DataFrame:
        return self.read("countries")

    def row_count(self, name: str) -> int:
        """Rows of a whole table; Parquet footers answer it when aggregate pushdown is on."""
        return row_count(self.spark, self.path(name))


def row_count(spark: SparkSession, path: str) -> int:
    """Row count of the Parquet table at ``path`` as it is now.

    Used as a proven upper bound before broadcasting a table or anything derived from it
    that cannot have more rows.
    """
    return spark.read.parquet(path).count()
