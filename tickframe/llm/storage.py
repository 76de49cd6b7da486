"""Reading the document table and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickframe.workspace import shared_root


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text and descriptive columns."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder of this run's own, below the folder that all executors share."""
    return f"{shared_root(spark)}/tickframe-llm/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str, **options: str) -> DataFrame:
    """Write a table to the shared folder, with these options of Parquet files, and read it back.

    The rows are computed once however often they are read, and a lost executor costs
    only the readers that were running on it.
    """
    path = new_folder(df.sparkSession, job)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
