"""A current table of minute bars, kept while ZIP archives of trades keep landing.

Each micro-batch opens the archives that are new, and adds their bars with the time of their
fetch. The table shows, for every trading day, the bars of the fetch that came last among those
with bars, so the order of arrival does not matter, two fetches never mix, and a batch that is
repeated after a stop changes nothing. The text files of the days that a batch touched are
written anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.plans.archives import TICK_ARCHIVES, ArchiveBars, fetched_archives
from tickframe.sinks.files import has_data
from tickframe.sinks.text_files import render_bar_text, write_named_files
from tickframe.streaming.sources import stream_table
from tickframe.workspace import job_dir, shared_root

STORED = (
    "id bigint, fetched_at timestamp_ntz, archive_date date, bar_end timestamp_ntz, "
    "open double, high double, low double, close double"
)


def current_bars(spark: SparkSession, root: str) -> DataFrame:
    """Per trading day the bars of its last fetch that gave any."""
    if not has_data(spark, f"{root}/bars"):
        stored = spark.createDataFrame([], STORED)
    else:
        stored = spark.read.schema(STORED).parquet(f"{root}/bars")
    last = stored.groupBy("archive_date").agg(F.max(F.struct("fetched_at", "id")).getField("id").alias("id"))
    return (
        stored.join(last, ["archive_date", "id"], "left_semi")
        .dropDuplicates(["archive_date", "bar_end"])
        .select("archive_date", "bar_end", "open", "high", "low", "close", F.col("id").alias("archive_id"))
    )


def failed_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Archives that failed or were rejected, with the reason."""
    if not has_data(spark, f"{root}/loads"):
        return spark.createDataFrame([], "id bigint, archive string, reason string")
    reports = spark.read.schema("id bigint, archive string, reason string").parquet(f"{root}/loads/*/report")
    return reports.distinct()


def run_archive_stream(spark: SparkSession, data_dir: str, root: str, max_files: int | None = None) -> None:
    """Process every archive available now, resuming from the stream's checkpoint."""

    def load(batch: DataFrame, batch_id: int) -> None:
        bars = ArchiveBars(f"{root}/loads/{uuid.uuid4().hex}").load(fetched_archives(batch))
        fetched = batch.select(F.col("archive_id").alias("id"), "fetched_at").dropDuplicates(["id"])
        columns = [part.split()[0] for part in STORED.split(", ")]
        added = f"{root}/bars/load={uuid.uuid4().hex}"
        bars.where(F.col("archive_date").isNotNull()).join(fetched, "id").select(*columns).write.parquet(added)
        touched = [row[0] for row in spark.read.schema(STORED).parquet(added).select("archive_date").distinct().collect()]
        if touched:
            days = current_bars(spark, root).where(F.col("archive_date").isin(touched))
            write_named_files(spark, render_bar_text(days), f"{root}/files")

    archives = stream_table(spark, data_dir, TICK_ARCHIVES, max_files)
    (
        archives.writeStream.foreachBatch(load)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def refresh_bar_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the bar store up to date with the landed archives and return all of it."""
    shared_root(spark)
    root = job_dir(spark, "refresh_bar_store", data_dir)
    run_archive_stream(spark, data_dir, root)
    return current_bars(spark, root)
