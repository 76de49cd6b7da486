"""Date-keyed stores on Parquet: append-only loads that never rewrite a stored date.

A store is a read-only base table (what earlier loads left, possibly missing) plus an
append folder this library writes to. Reading unions whatever exists; a store with
nothing in it reads as an empty table of the declared schema. Loads anti-join the
incoming rows against the stored dates and append the rest, so a second run writes
nothing. Parquet has no ``MERGE``; one writer per store is assumed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickframe.sinks.files import exists, has_data, list_dirs
from tickframe.workspace import checkpointed


@dataclass(frozen=True)
class DateStore:
    """A store keyed by ``date``: an optional base table plus an append folder."""

    schema: StructType
    appended: str
    base: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        parts = [p for p in (self.base, self.appended) if p and has_data(spark, p)]
        if not parts:
            return spark.createDataFrame([], self.schema)
        frames = [spark.read.schema(self.schema).parquet(p) for p in parts]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def read_appended(self, spark: SparkSession) -> DataFrame:
        if has_data(spark, self.appended):
            return spark.read.schema(self.schema).parquet(self.appended)
        return spark.createDataFrame([], self.schema)

    def dates(self, spark: SparkSession) -> DataFrame:
        return self.read(spark).select("date").distinct()


def rows_for_new_dates(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming rows whose date is not stored yet."""
    return incoming.join(stored.select("date").distinct(), "date", "left_anti")


def new_dates(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct incoming dates minus stored dates."""
    return incoming.select("date").subtract(stored.select("date"))


def append_new_dates(spark: SparkSession, incoming: DataFrame, store: DateStore) -> DataFrame:
    """Append the incoming rows of dates the store does not hold; returns the rows written.

    The rows to write are checkpointed first, so the count and the write see the same
    rows and the lineage back to the stored dates is cut before appending to them.
    """
    fresh = rows_for_new_dates(incoming, store.read(spark)).select(
        *[f.name for f in store.schema.fields]
    )
    fresh = checkpointed(fresh)
    if not fresh.isEmpty():
        fresh.write.mode("append").parquet(store.appended)
    return fresh


def append_records(df: DataFrame, path: str) -> None:
    """Unconditional append: a rerun adds the same rows again."""
    df.write.mode("append").parquet(path)


@dataclass(frozen=True)
class Load:
    """Rows that may enter a store, and the payloads they come from."""

    name: str
    #: Every payload of the store's feeds, failed ones included: payload_id.
    payloads: DataFrame
    #: A row for each row that a payload delivered: payload_id.
    read: DataFrame
    #: A row per date, in the schema of the store. Rows without a date never enter it.
    incoming: DataFrame
    #: What a date takes from a payload: date, payload_id and the number ``taken``.
    sources: DataFrame


LOG_SCHEMA = "run int, store string, payload_id bigint, rows_read bigint, rows_written bigint"


def load_log(spark: SparkSession, path: str) -> DataFrame:
    """What each payload delivered and what was written from it, for every logged run."""
    if not has_data(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def logged_load(spark: SparkSession, load: Load, store: DateStore, log: str, run: int | None = None) -> int:
    """Append a load's new dates to its store and log the run per payload; returns the run's number.

    Rows written are counted on the dates that this run has just appended, so a run that
    finds nothing new logs zeros.
    """
    if run is None:
        last = load_log(spark, log).where(F.col("store") == load.name).agg(F.max("run")).first()[0]
        run = (last or 0) + 1
    fresh = append_new_dates(spark, load.incoming.where(F.col("date").isNotNull()), store)
    read = load.read.groupBy("payload_id").agg(F.count("*").alias("rows_read"))
    written = (
        load.sources.join(fresh.select("date").distinct(), "date", "left_semi")
        .groupBy("payload_id")
        .agg(F.sum("taken").alias("rows_written"))
    )
    rows = load.payloads.join(read, "payload_id", "left").join(written, "payload_id", "left")
    counted = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_read", "rows_written")]
    append_records(rows.select(F.lit(run).alias("run"), F.lit(load.name).alias("store"), "payload_id", *counted), log)
    return run


@dataclass(frozen=True)
class VersionedTable:
    """A table rewritten as numbered versions; readers take the latest one."""

    root: str
    schema: StructType

    def latest(self, spark: SparkSession) -> str | None:
        versions = [d for d in list_dirs(spark, self.root) if d.startswith("v=")]
        # an unfinished write has files but no marker
        versions = [v for v in versions if exists(spark, f"{self.root}/{v}/_SUCCESS")]
        return f"{self.root}/{versions[-1]}" if versions else None

    def write(self, spark: SparkSession, df: DataFrame) -> str:
        versions = [d for d in list_dirs(spark, self.root) if d.startswith("v=")]
        nxt = int(versions[-1][2:]) + 1 if versions else 1
        path = f"{self.root}/v={nxt:06d}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(path)


def nest_daily(rows: DataFrame, values: list[str], key: str = "date", order: str = "row_no") -> DataFrame:
    """One row per date holding its rows as ``contracts``, in ``order`` order.

    A day holds one report's rows, so each collected list is small.
    """
    agg = rows.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"), *values))).alias("a")
    )
    return agg.select(
        key,
        F.transform("a", lambda e: F.struct(*[e.getField(v).alias(v) for v in values])).alias(
            "contracts"
        ),
    )


def flatten_snapshots(snapshots: DataFrame, key: str = "date") -> DataFrame:
    """One row per stored element: the key, its 1-based position and the element's fields."""
    return snapshots.select(key, F.posexplode("contracts").alias("position", "c")).select(
        key, (F.col("position") + 1).cast("int").alias("position"), "c.*"
    )


