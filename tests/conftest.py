"""Shared fixtures: a local Spark session, the test table folders and a DuckDB runner."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("consumption", "prod", "sciname_metadata", "taxonomy", "landings", "red_list", "countries")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tradeflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tradeflow-test-ckpt-"))
    from tradeflow.session import configure

    configure(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd-row copy beside them)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root: str) -> str:
    return os.path.join(data_root, "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _key(row: tuple) -> tuple:
    return tuple((v is None, round(v, 4) if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(got: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_: float = 1e-7) -> None:
    """Equal as multisets of rows, doubles compared with a small tolerance."""
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for g, e in zip(sorted(got, key=_key), sorted(expected, key=_key)):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (g, e)
                assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_), (g, e)
            else:
                assert a == b, (g, e)


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
