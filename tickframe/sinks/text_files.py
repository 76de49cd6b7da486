"""Per-archive output files: charting bar text files and headed CSV exports.

Bar text files must end without a newline, which Spark's text writer always adds, so
tasks write them through ``pyarrow.fs`` (local, HDFS or object stores): each file is
first written under a staging folder and then moved to its final name, so the output
folder never holds a partial file. CSV exports use Spark's own writer.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions import format_double
from tickframe.sinks.files import list_files, qualified
from tickframe.workspace import ship_package

# Byte-order mark that leads the first header name of an exported CSV.
BOM = "\ufeff"


def bar_lines(bars: DataFrame) -> DataFrame:
    """One text line per bar: ``yyyy-MM-dd,HH:mm:ss,open,high,low,close`` of the bar end."""
    stamp = F.col("bar_end").cast("string")
    return bars.select(
        "archive_date",
        "bar_end",
        F.concat_ws(
            ",",
            F.substring(stamp, 1, 10),
            F.substring(stamp, 12, 8),
            format_double("open"),
            format_double("high"),
            format_double("low"),
            format_double("close"),
        ).alias("line"),
    )


def render_bar_text(bars: DataFrame) -> DataFrame:
    """Per archive date: ``yyyyMMdd.txt`` and its bar lines in time order, newline-joined.

    One archive holds at most one line per minute it traded, so each group is small.
    """
    lines = bar_lines(bars)
    agg = lines.groupBy("archive_date").agg(
        F.array_sort(F.collect_list(F.struct("bar_end", "line"))).alias("a")
    )
    return agg.select(
        F.concat(F.date_format("archive_date", "yyyyMMdd"), F.lit(".txt")).alias("file_name"),
        F.array_join(F.transform("a", lambda e: e.getField("line")), "\n").alias("content"),
    )


def _writer(folder: str, staging: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        out_fs, out_root = pafs.FileSystem.from_uri(folder)
        _, stage_root = pafs.FileSystem.from_uri(staging)
        out_fs.create_dir(out_root, recursive=True)
        out_fs.create_dir(stage_root, recursive=True)
        for pdf in batches:
            sizes = []
            for name, content in zip(pdf["file_name"], pdf["content"]):
                data = (content or "").encode("utf-8")
                tmp = f"{stage_root}/{uuid.uuid4().hex}-{name}"
                with out_fs.open_output_stream(tmp) as f:
                    f.write(data)
                out_fs.move(tmp, f"{out_root}/{name}")
                sizes.append(len(data))
            yield pd.DataFrame({"file_name": pdf["file_name"], "bytes": sizes})

    return write


def write_named_files(spark: SparkSession, files: DataFrame, folder: str) -> int:
    """Write each ``(file_name, content)`` row as one UTF-8 file in ``folder``.

    A file of the same name is replaced. Returns the number of files written.
    """
    ship_package(spark)
    staging = f"{folder.rstrip('/')}/../_staging/{uuid.uuid4().hex}"
    done = files.select("file_name", "content").mapInPandas(
        _writer(qualified(spark, folder), qualified(spark, staging)), "file_name string, bytes long"
    )
    return done.count()


def read_named_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of a folder as ``(file_name, content)``, each read whole."""
    if not [n for n in list_files(spark, folder) if not n.startswith(("_", "."))]:
        return spark.createDataFrame([], "file_name string, content string")
    raw = spark.read.text(folder, wholetext=True)
    return raw.select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file_name"),
        F.col("value").alias("content"),
    ).where(~F.col("file_name").startswith("_") & ~F.col("file_name").startswith("."))


def export_csv_by_archive(rows: DataFrame, folder: str) -> None:
    """One headed UTF-8 CSV per archive, in line order, with a byte-order mark.

    The mark leads the first header name. Rows are range-sorted within each archive's
    task; a single file per archive is written by one task, with sort spilling to disk.
    """
    cells = [c for c in rows.columns if c not in ("archive_date", "line_no")]
    first, rest = cells[0], cells[1:]
    out = rows.repartition("archive_date").sortWithinPartitions("archive_date", "line_no")
    out = out.select("archive_date", F.col(first).alias(BOM + first), *rest)
    (
        out.write.mode("overwrite")
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .partitionBy("archive_date")
        .csv(folder)
    )
