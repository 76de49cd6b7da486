"""A bar table that grows archive by archive.

Each load adds mergeable aggregates per archive date, expiry and bucket. Bars, charting text
files and the report of rejected archives all come from these, and a load touches only the
archive dates that it brings. Merging takes first, last, highest and lowest values, so a load
that is repeated after a stop changes nothing, and nothing written is ever replaced. The
aggregates lie in a folder per month, sorted by archive date, so readers of a few dates skip
the rest.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.bars import (
    bucket_partials,
    front_bars_from_partials,
    label,
    merge_partials,
    rejected_from_partials,
)
from tickframe.operators.ticks import MAIN_PRODUCT, outright_candidates
from tickframe.sinks.files import has_data, list_files
from tickframe.sinks.text_files import read_named_files, render_bar_text, write_named_files

KEYS = ["archive_date"]
MINUTE = 60
BARS = "archive_date date, bar_end timestamp_ntz, open double, high double, low double, close double"
REJECTED = "archive_date date, front_expiry string, reason string"
PARTIALS = (
    "archive_date date, expiry_num string, bucket bigint, expiry string, open_key bigint, open double, "
    "high double, low double, close_key bigint, close double, bad boolean, bad_line bigint"
)


@dataclass(frozen=True)
class BarTable:
    """Front-month bars of some products below a folder that all executors share."""

    root: str
    width_seconds: int = MINUTE
    symbols: tuple[str, ...] = (MAIN_PRODUCT,)

    def add(self, ticks: DataFrame) -> list[dt.date | None]:
        """Aggregate typed ticks into the table; returns the archive dates they belong to."""
        spark = ticks.sparkSession
        load = f"{self.root}/partials/load={uuid.uuid4().hex}"
        partials = bucket_partials(outright_candidates(ticks, self.symbols), KEYS, self.width_seconds)
        # an archive has a few thousand buckets at most, so a month is one small file
        (
            partials.withColumn("month", (12 * F.year("archive_date") + F.month("archive_date")).cast("int"))
            .repartition("month")
            .sortWithinPartitions("archive_date")
            .write.partitionBy("month")
            .parquet(load)
        )
        if not has_data(spark, load):
            return []
        return [row[0] for row in spark.read.parquet(load).select(*KEYS).distinct().collect()]

    def merged(self, spark: SparkSession, dates: list[dt.date | None] | None = None) -> DataFrame:
        """One row per archive date, expiry and bucket, over all loads; optionally of some dates."""
        path = f"{self.root}/partials"
        if not has_data(spark, path):
            return spark.createDataFrame([], PARTIALS)
        stored = spark.read.schema(f"{PARTIALS}, load string, month int").parquet(path)
        if dates is not None:
            known = [d for d in dates if d is not None]
            months = sorted({12 * d.year + d.month for d in known})
            wanted = F.col("month").isin(months) & F.col("archive_date").isin(known)
            stored = stored.where(wanted | F.col("month").isNull() if None in dates else wanted)
        return merge_partials(stored, KEYS)

    def bars(self, spark: SparkSession, dates: list[dt.date | None] | None = None) -> DataFrame:
        """Front-month bars labelled with their end; rejected archives have none."""
        bars = front_bars_from_partials(self.merged(spark, dates), KEYS)
        end = label(F.col("bucket"), self.width_seconds, end=True).alias("bar_end")
        return bars.select("archive_date", end, "open", "high", "low", "close")

    def publish(self, spark: SparkSession, dates: list[dt.date | None]) -> None:
        """Write the text files and the verdicts of some archive dates."""
        if not dates:
            return
        dated = self.bars(spark, dates).where(F.col("archive_date").isNotNull())
        write_named_files(spark, render_bar_text(dated), f"{self.root}/files")
        merged = self.merged(spark, dates)
        verdicts = merged.select(*KEYS).distinct().join(rejected_from_partials(merged, KEYS), KEYS, "left")
        at = F.lit(time.time_ns()).alias("published")
        verdicts.select("*", at).coalesce(1).write.mode("append").parquet(f"{self.root}/verdicts")

    def rejected(self, spark: SparkSession) -> DataFrame:
        """Archives that gave no bars for a malformed date or time when last published."""
        if not has_data(spark, f"{self.root}/verdicts"):
            return spark.createDataFrame([], REJECTED)
        verdicts = spark.read.schema(f"{REJECTED}, published bigint").parquet(f"{self.root}/verdicts")
        last = verdicts.groupBy(*KEYS).agg(F.max_by(F.struct("front_expiry", "reason"), "published").alias("v"))
        return last.where(F.col("v.reason").isNotNull()).select(*KEYS, "v.*")

    def files(self, spark: SparkSession) -> DataFrame:
        """The text files of accepted archives, each read whole.

        The file of an archive that was rejected later may still lie in the folder and is
        left out.
        """
        name = F.concat(F.date_format("archive_date", "yyyyMMdd"), F.lit(".txt")).alias("file_name")
        return read_named_files(spark, f"{self.root}/files").join(
            self.rejected(spark).select(name), "file_name", "left_anti"
        )

    def finished(self, spark: SparkSession) -> list[dt.date]:
        """Archive dates whose text file or rejection is complete."""
        names = [n for n in list_files(spark, f"{self.root}/files") if n.endswith(".txt")]
        written = {dt.datetime.strptime(n[:8], "%Y%m%d").date() for n in names}
        return sorted(written | {row[0] for row in self.rejected(spark).select(*KEYS).collect() if row[0]})
