"""Shared fixtures: a local Spark session, the test data folders and a DuckDB comparison helper."""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "traffic_readings", "traffic_sensors", "air_lines", "air_stations", "source_files",
    "weather_stations", "district_weather_station", "weather_responses", "pollutant_codes",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="airgrid-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("airgrid-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="airgrid-case-")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _sort_key(row):
    return tuple((0, "") if x is None else (1, f"{x:.6f}") if isinstance(x, float) else (1, str(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(df: DataFrame, cols: list[str], rows: list[tuple]) -> None:
    """The DataFrame holds the same multiset of rows as ``rows``, doubles compared to 1e-6 relative."""
    assert df.columns == cols
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"{g} != {w}"


def write_tables(spark: SparkSession, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write hand-made rows as input tables of a data folder, with the declared schemas."""
    from airgrid.sources.schemas import TABLES as SCHEMAS

    for name in TABLES:
        rows = tables.get(name, [])
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
