"""Readers and writers: declared-schema Parquet tables, CSV hand-offs, table profiles."""

from tradeflow.sources.files import read_csv, read_csv_table, read_parquet, write_csv, write_parquet
from tradeflow.sources.profile import table_profile
from tradeflow.sources.schemas import SCHEMAS
from tradeflow.sources.tables import MissingColumnsError, Tables, conform, read_table, row_count

__all__ = [
    "MissingColumnsError",
    "SCHEMAS",
    "Tables",
    "conform",
    "read_csv",
    "read_csv_table",
    "read_parquet",
    "read_table",
    "row_count",
    "table_profile",
    "write_csv",
    "write_parquet",
]
