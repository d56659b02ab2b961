"""Shared fixtures: one local Spark session, table folders and DuckDB views over them."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("movies", "ratings", "movie_factors", "user_factors", "rating_updates", "sources", "archives")


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return str(data_root / "odd")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint = str(tmp_path_factory.mktemp("checkpoint"))
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    session = (
        SparkSession.builder.master("local[*]")
        .appName("reelrank-tests")
        .config("spark.sql.warehouse.dir", warehouse)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", checkpoint)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoint)
    yield session
    session.stop()


def duck_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def canon(value):
    """A comparable form of a result value: floats rounded, NaN named, nested values flattened."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if hasattr(value, "asDict"):
        return tuple(canon(v) for v in value.asDict().values())
    if isinstance(value, dict):
        return tuple(canon(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if hasattr(value, "timestamp"):
        return round(value.timestamp(), 6)
    return value


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(canon(v) for v in row) for row in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(canon(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)
