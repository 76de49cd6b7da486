"""Streaming reads of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.sources.tables import table_path


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream the files of a landed table as they arrive.

    The table path is given as a one-name glob, so the file source also accepts a table
    stored as a single file as well as a folder of files landing over time.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    folder, leaf = path.rsplit("/", 1)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder}/{{{leaf}}}")
