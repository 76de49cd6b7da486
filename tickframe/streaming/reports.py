"""Report pages and index feeds loaded from streams.

Position pages arrive in fetch order. Each micro-batch records its page statuses
under a folder named by its batch id, picks per date the first-fetched candidate page
(ok, with rows, no missing measure) and appends its nested snapshot only for dates the
store lacks. A replayed batch finds its dates stored and writes nothing, so a stop and
restart neither loses nor doubles a snapshot.

Index payloads are landed batch by batch into a staging table; after each batch the
appended part of the index history is re-derived from everything landed so far, by
the same rules as the batch load, and written as a new version. When the stream has
caught up, the history equals the batch load's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.plans.feeds import loadable_index_rows
from tickframe.plans.reports import MEASURES, classified
from tickframe.plans.store import (
    INDEX_COLUMNS,
    INDEX_SCHEMA,
    SNAPSHOT_SCHEMA,
    first_candidate_rows,
    position_candidates,
)
from tickframe.sinks.files import has_data
from tickframe.sinks.stores import (
    DateStore,
    VersionedTable,
    append_new_dates,
    flatten_snapshots,
    nest_daily,
    rows_for_new_dates,
)
from tickframe.sources.tables import API_RESPONSES, INDEX_STORE, OI_STORE, REPORT_PAGES, table_path
from tickframe.streaming.sources import stream_table
from tickframe.workspace import job_dir, shared_root


def _positions_writer(spark: SparkSession, store: DateStore, root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        classified(batch).select("payload_id", "feed", "fetched_at", "status").write.mode(
            "overwrite"
        ).parquet(f"{root}/statuses/batch={batch_id}")
        chosen = first_candidate_rows(position_candidates(batch)).withColumnRenamed(
            "request_date", "date"
        )
        fresh = rows_for_new_dates(chosen, store.read(spark))
        append_new_dates(spark, nest_daily(fresh, ["product_name", "investor_type", *MEASURES]), store)

    return write


def stream_report_ingest(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Ingest position pages from a stream into the position store; return new snapshots."""
    shared_root(spark)
    root = job_dir(spark, "stream_report_ingest", data_dir)
    store = DateStore(SNAPSHOT_SCHEMA, appended=f"{root}/appended", base=table_path(data_dir, OI_STORE))
    pages = stream_table(spark, data_dir, REPORT_PAGES, max_files)
    (
        pages.writeStream.foreachBatch(_positions_writer(spark, store, root))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return flatten_snapshots(store.read_appended(spark))


def _index_writer(spark: SparkSession, root: str, base: str):
    staging = f"{root}/staging"
    table = VersionedTable(f"{root}/appended", INDEX_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{staging}/batch={batch_id}")
        landed = spark.read.parquet(staging).drop("batch")
        incoming = loadable_index_rows(landed).select(*INDEX_COLUMNS)
        stored = spark.read.schema(INDEX_SCHEMA).parquet(base) if has_data(spark, base) else None
        fresh = incoming if stored is None else rows_for_new_dates(incoming, stored)
        table.write(spark, fresh)

    return write, table


def stream_index_load(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Load index feeds from a stream into the index history; return the whole history."""
    shared_root(spark)
    root = job_dir(spark, "stream_index_load", data_dir)
    base = table_path(data_dir, INDEX_STORE)
    writer, table = _index_writer(spark, root, base)
    responses = stream_table(spark, data_dir, API_RESPONSES, max_files).where(
        F.col("feed").isin("MI_5MINS_HIST", "MFI94U")
    )
    (
        responses.writeStream.foreachBatch(writer)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    history = spark.read.schema(INDEX_SCHEMA).parquet(base).select(*INDEX_COLUMNS)
    latest = table.latest(spark)
    if latest:
        history = history.unionByName(table.read(spark, latest).select(*INDEX_COLUMNS))
    return history
