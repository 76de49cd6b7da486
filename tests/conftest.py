"""Shared fixtures: one local Spark session and the landed test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "tick_lines",
    "rpt_lines",
    "report_pages",
    "api_responses",
    "vix_files",
    "index_store",
    "oi_store",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tickframe-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tickframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("spark.tickframe.output.dir", os.path.join(scratch, "out"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def rows(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=repr)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=repr)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"


TRADE_LINES = (
    "line_id long, archive string, line_no long, trade_date string, product string, expiry string, "
    "trade_time string, price string, volume string, near_price string, far_price string, auction string"
)


def trade_lines(spark, *trades):
    """Made-up trade lines of October 2024: (archive day, line, product, expiry, time, price[, volume])."""
    cells = []
    for i, (day, n, product, expiry, time, price, *volume) in enumerate(trades):
        lots = volume[0] if volume else "2"
        archive, date = f"Daily_2024_10_{day:02d}.zip", f"202410{day:02d}"
        cells.append((i, archive, n, date, product, expiry, time, price, lots, "-", "-", ""))
    return spark.createDataFrame(cells, TRADE_LINES)


@pytest.fixture()
def landed(spark, tmp_path):
    """Adds made-up trade lines to a data folder of the test's own and returns the folder."""

    def land(*trades) -> str:
        trade_lines(spark, *trades).write.mode("append").parquet(str(tmp_path / "data" / "tick_lines.parquet"))
        return str(tmp_path / "data")

    return land
