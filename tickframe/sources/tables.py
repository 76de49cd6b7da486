"""Landed tables, read by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TICK_LINES = "tick_lines"
RPT_LINES = "rpt_lines"
REPORT_PAGES = "report_pages"
API_RESPONSES = "api_responses"
VIX_FILES = "vix_files"
INDEX_STORE = "index_store"
OI_STORE = "oi_store"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed parquet table; later selections and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))
