"""Jobs over the monthly volatility-index text files and the daily sentiment table.

A file holds a header of labels split by runs of tabs, a dashed line, then one line
per trading day of the month so far. Columns are found by their header label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions import parse_ymd, to_double
from tickframe.plans.feeds import put_call_history
from tickframe.sources.json_payloads import latest_fetch_per
from tickframe.sources.tables import VIX_FILES, read_table
from tickframe.sources.text_files import decode_text, split_lines

# Header labels of the trading-date and volatility-index columns.
DATE_LABEL = "交易日期"
VIX_LABEL = "臺指選擇權波動率指數"


def decoded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, VIX_FILES).where(
        (F.col("http_status") == F.lit(200)) & F.col("body").isNotNull()
    )
    return files.select("file_id", "fetched_at", decode_text("body").alias("d")).select(
        "file_id", "fetched_at", F.col("d.encoding").alias("encoding"), F.col("d.text").alias("text")
    )


def decode_vix_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetched file: the encoding that decoded it and its number of lines."""
    d = decoded_files(spark, data_dir)
    return d.select(
        "file_id",
        "encoding",
        F.size(split_lines(F.col("text"))).cast("int").alias("lines"),
    ).withColumn("lines", F.when(F.col("encoding").isNotNull(), F.col("lines")))


def vix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    d = decoded_files(spark, data_dir).where(F.col("text").isNotNull())
    position = lambda label: (F.array_position("labels", F.lit(label)) - 1).cast("int")
    fields = (
        d.select("file_id", "fetched_at", split_lines(F.col("text")).alias("lines"))
        .withColumn("labels", F.split(F.get("lines", F.lit(0)), r"\t+"))
        .select(
            "file_id",
            "fetched_at",
            position(DATE_LABEL).alias("date_at"),
            position(VIX_LABEL).alias("vix_at"),
            F.posexplode("lines").alias("n", "line"),
        )
        .where((F.col("n") >= 2) & (F.col("line") != F.lit("")))
        .withColumn("f", F.split("line", r"\t+"))
    )
    typed = fields.select(
        "file_id",
        "fetched_at",
        F.when(F.col("date_at") >= 0, parse_ymd(F.get("f", F.col("date_at")))).alias("date"),
        F.when(F.col("vix_at") >= 0, to_double(F.get("f", F.col("vix_at")))).alias("vix"),
    )
    return typed.where(F.col("date").isNotNull())


def volatility_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volatility index values from every readable monthly file."""
    return vix_rows(spark, data_dir).select("file_id", "date", "vix")


def volatility_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the value from the file fetched last that holds a value for it."""
    rows = vix_rows(spark, data_dir).where(F.col("vix").isNotNull())
    return latest_fetch_per(rows, ["date"], ["vix"], id_col="file_id")


def vix_put_call_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility index and put/call ratio side by side per date; a missing side is null."""
    vix = volatility_history(spark, data_dir).select("date", "vix")
    pc = put_call_history(spark, data_dir).select("date", "ratio")
    return vix.join(pc, "date", "full").select("date", "vix", "ratio")
