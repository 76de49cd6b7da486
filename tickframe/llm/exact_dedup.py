"""Exact duplicates found by sorting the documents by content.

Texts are equal when they are identical after lower-casing A to Z. Sampled splitters deal
the normalised texts into ranges, each range is sorted on disk if need be, and every text
is compared in full with its neighbour. A range boundary may fall inside a group of equal
texts, so one huge group spreads over many tasks; the few groups at range ends are joined
up afterwards by the digest of their text.

Null texts count as empty, so they are equal to each other and to empty texts. Repeated
rows are members of their group like any other row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.storage import documents, stored
from tickframe.llm.words import text_slices
from tickframe.workspace import ship_package

#: Characters of a text that the splitters of the ranges see.
HEAD_CHARS = 24


def sort_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the first characters and the digest of each normalised text to its row."""
    for part in text_slices(batches, "row.text"):
        row = part.column("row")
        text = normalised(row)
        digest = [hashlib.sha256(t.as_buffer()).digest() for t in text]
        yield pa.RecordBatch.from_arrays(
            [row, pc.utf8_slice_codeunits(text, 0, HEAD_CHARS), pa.array(digest, pa.binary())],
            names=["row", "head", "digest"],
        )


def normalised(row: pa.Array) -> pa.Array:
    """The texts as they are compared: A to Z in lower case, null as empty."""
    return pc.ascii_lower(pc.fill_null(pc.struct_field(row, "text"), ""))


def number_runs(
    batches: Iterator[pa.RecordBatch], heads_only: bool
) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal neighbouring texts in one sorted range.

    Gives whole rows at the head of each run, or the key of every row.
    """
    part = TaskContext.get().partitionId()
    last, run = None, -1
    for batch in text_slices(batches, "row.text"):
        row, digest = batch.column("row"), batch.column("digest")
        text = normalised(row)
        new = np.ones(len(text), dtype=bool)
        new[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(False)
        new[0] = last is None or text[0].as_py() != last
        runs = run + np.cumsum(new)
        run, last = int(runs[-1]), text[-1].as_py()
        out = pa.RecordBatch.from_arrays(
            [
                row if heads_only else pc.struct_field(row, "key"),
                digest,
                pa.array(np.full(len(text), part), pa.int32()),
                pa.array(runs, pa.int64()),
            ],
            names=["row" if heads_only else "key", "digest", "part", "run"],
        )
        yield out.filter(pa.array(new)) if heads_only else out


def sorted_runs(rows: DataFrame, key: str, heads_only: bool) -> DataFrame:
    """Sort rows (a struct column ``row`` with a ``text``) by content and number the runs."""
    ship_package(rows.sparkSession)
    kind = rows.schema["row"].dataType
    given = f"row {kind.simpleString()}" if heads_only else f"key {kind[key].dataType.simpleString()}"
    order = ["head", "digest", F.col("row")[key].asc_nulls_last()]
    return stored(
        rows.mapInArrow(sort_keys, f"row {kind.simpleString()}, head string, digest binary")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(
            lambda batches: number_runs(batches, heads_only),
            f"{given}, digest binary, part int, run bigint",
        ),
        "content-runs",
    )


def range_ends(runs: DataFrame) -> DataFrame:
    """The first and the last run of every range: two small rows each, in content order."""
    last = runs.groupBy(F.col("part").alias("p")).agg(F.max("run").alias("last_run"))
    at_end = (F.col("part") == F.col("p")) & (
        (F.col("run") == 0) | (F.col("run") == F.col("last_run"))
    )
    along = Window.orderBy("part", "run")
    return (
        runs.join(last, at_end)
        .drop("p", "last_run")
        .withColumn("continues", F.coalesce(F.lag("digest").over(along) == F.col("digest"), F.lit(False)))
    )


def duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", keep: str = "min"
) -> DataFrame:
    """One row per document: key, keep_id, group_size and the digest of its text.

    ``keep`` says whether the smallest or the largest identifier of a group stays.
    """
    best = {"min": F.min, "max": F.max}[keep]
    rows = docs.select(F.struct(F.col(key).alias("key"), F.col(text).alias("text")).alias("row"))
    runs = sorted_runs(rows, "key", heads_only=False)
    groups = runs.groupBy("part", "run").agg(
        F.count("*").alias("n"), best("key").alias("best"), F.first("digest").alias("digest")
    )
    ends = range_ends(groups).withColumn(
        "chain", F.sum((~F.col("continues")).cast("int")).over(Window.orderBy("part", "run"))
    )
    chain = Window.partitionBy("chain")
    joined = ends.select(
        "part", "run", F.sum("n").over(chain).alias("chain_n"), best("best").over(chain).alias("chain_best")
    )
    sizes = groups.join(joined, ["part", "run"], "left").select(
        "part",
        "run",
        F.coalesce("chain_n", "n").alias("group_size"),
        F.coalesce("chain_best", "best").alias("keep_id"),
    )
    return runs.join(sizes, ["part", "run"]).select(
        F.col("key").alias(key), "keep_id", "group_size", "digest"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of equal texts; the largest doc_id of a group stays."""
    return duplicate_groups(documents(spark, data_dir), keep="max").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One whole row of every group of equal texts: that with the smallest doc_id.

    Of rows that repeat an identifier and a text, one stays. Rows without an identifier
    stay only where their whole group has none.
    """
    heads = sorted_runs(docs.select(F.struct("*").alias("row")), "doc_id", heads_only=True)
    repeats = range_ends(heads.select("part", "run", "digest")).filter("continues AND run = 0")
    return heads.join(repeats.select("part", "run"), ["part", "run"], "left_anti").select("row.*")
