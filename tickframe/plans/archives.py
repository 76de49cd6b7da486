"""Landed ZIP trade archives to lines, typed trades and bars."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.bars import bucket_partials, front_bars_from_partials, label, rejected_from_partials
from tickframe.operators.ticks import MAIN_PRODUCT, outright_candidates, typed_ticks
from tickframe.plans.bars import MINUTE, bars_from_ticks
from tickframe.sources.archives import archive_lines, archive_trades
from tickframe.sources.tables import read_table
from tickframe.workspace import checkpointed, job_dir

TICK_ARCHIVES = "tick_archives"


def latest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last successful fetch of every archive, as path and content.

    The choice is made on the small columns, so archive bodies are read but not compared.
    """
    fetches = read_table(spark, data_dir, TICK_ARCHIVES).where(
        (F.col("http_status") == 200) & F.col("body").isNotNull()
    )
    last = fetches.groupBy("archive").agg(
        F.max(F.struct("fetched_at", "archive_id")).getField("archive_id").alias("archive_id")
    )
    return (
        fetches.join(last.select("archive_id"), "archive_id", "left_semi")
        .dropDuplicates(["archive_id"])
        .select(F.col("archive").alias("path"), F.col("body").alias("content"))
    )


def read_tick_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered, decoded lines of every archive; one error row for each that cannot be read."""
    return archive_lines(latest_archives(spark, data_dir))


def fetched_archives(fetches: DataFrame) -> DataFrame:
    """Every fetch of an archive, with the reason where it brought none."""
    ok = (F.col("http_status") == 200) & F.col("body").isNotNull()
    status = F.concat(F.lit("http status "), F.col("http_status"))
    return fetches.select(
        F.col("archive_id").alias("id"),
        "archive",
        F.when(ok, F.col("body")).alias("content"),
        F.when(F.col("http_status") == 200, F.lit("no body")).otherwise(status).alias("missing"),
    )


def typed_archive_trades(archives: DataFrame) -> DataFrame:
    """Typed trades with the ``id`` of their archive, and a row with ``error`` per unreadable one."""
    raw = archive_trades(archives)
    return typed_ticks(raw.withColumn("line_id", F.xxhash64("id", "line_no")), "id", "error")


def trades_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trades of the last fetch of every CSV archive, whatever the order of its columns."""
    latest = latest_archives(spark, data_dir).select(
        F.xxhash64("path").alias("id"), F.col("path").alias("archive"), "content", F.lit("").alias("missing")
    )
    return typed_archive_trades(latest).where(F.col("error").isNull()).drop("id", "error")


def bars_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Front-month minute bars straight from the landed archives."""
    return bars_from_ticks(trades_from_archives(spark, data_dir))


@dataclass(frozen=True)
class ArchiveBars:
    """What a load of archives leaves in its folder."""

    root: str

    def load(self, archives: DataFrame) -> DataFrame:
        """Write the typed trades of readable archives and the report of the others; return the bars.

        Each archive stands alone, so two fetches of one day both give their bars.
        """
        spark, keys = archives.sparkSession, ["id", "archive_date"]
        trades = typed_archive_trades(archives)
        kind = F.when(F.col("error").isNull(), "trades").otherwise("failures")
        trades.withColumn("kind", kind).write.partitionBy("kind").parquet(f"{self.root}/read")
        landed = spark.read.schema(trades.schema)
        read = landed.parquet(f"{self.root}/read").where(F.col("error").isNull())
        partials = checkpointed(bucket_partials(outright_candidates(read, (MAIN_PRODUCT,)), keys, MINUTE))
        failed = landed.parquet(f"{self.root}/read").where(F.col("error").isNotNull())
        rejected = rejected_from_partials(partials, keys).join(archives.select("id", "archive"), "id")
        report = failed.select("id", "archive", F.col("error").alias("reason")).unionByName(
            rejected.select("id", "archive", "reason")
        )
        report.write.parquet(f"{self.root}/report")
        end = label(F.col("bucket"), MINUTE, end=True).alias("bar_end")
        return front_bars_from_partials(partials, keys).select(*keys, end, "open", "high", "low", "close")

    def report(self, spark: SparkSession) -> DataFrame:
        """Archives that gave no bars because they failed or were rejected, with the reason."""
        return spark.read.schema("id bigint, archive string, reason string").parquet(f"{self.root}/report")

    def trades(self, spark: SparkSession) -> DataFrame:
        """Typed trades of every readable archive."""
        return spark.read.parquet(f"{self.root}/read/kind=trades").drop("error")


def zip_archives_to_bars(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Front-month TX minute bars of every fetched ZIP archive, where a bad file stops no other.

    Below ``folder`` (a new one where none is given) it leaves the typed trades of the readable
    archives and the reason for each that failed or was rejected.
    """
    root = folder or f"{job_dir(spark, 'zip_archives', data_dir)}/{uuid.uuid4().hex}"
    fetches = read_table(spark, data_dir, TICK_ARCHIVES)
    return ArchiveBars(root).load(fetched_archives(fetches)).withColumnRenamed("id", "archive_id")


def failed_zip_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched archives that give no bars because they failed or were rejected, with the reason."""
    root = f"{job_dir(spark, 'zip_archives', data_dir)}/{uuid.uuid4().hex}"
    zip_archives_to_bars(spark, data_dir, root)
    return ArchiveBars(root).report(spark).withColumnRenamed("id", "archive_id")
