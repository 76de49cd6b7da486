"""Loads into the date-keyed stores and reads from them.

The index history and the position store arrive as base tables left by earlier
loads; new dates are appended beside them (see ``tickframe.sinks.stores``). Stored
dates are never changed by a load, corrections included; only the explicit repair
job rewrites the index history, as a new version.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tickframe.functions import parse_slash_date
from tickframe.plans.feeds import (
    INDEX_HISTORY_MERGED_SQL,
    PRICE_FEED,
    RETURN_FEED,
    api,
    index_prices,
    loadable_index_rows,
    merged_index,
    total_return,
)
from tickframe.plans.reports import (
    DAY_FEED,
    LARGE_COLUMNS,
    LARGE_FEED,
    MEASURES,
    NIGHT_COLUMNS,
    classified,
    day_positions,
    large_trader_rows,
    night_rows,
    pages,
)
from tickframe.sinks.files import has_data
from tickframe.sinks.stores import (
    DateStore,
    Load,
    VersionedTable,
    append_records,
    flatten_snapshots,
    load_log,
    logged_load,
    nest_daily,
    rows_for_new_dates,
)
from tickframe.sources.json_payloads import latest_fetch_per
from tickframe.sources.tables import INDEX_STORE, OI_STORE, read_table, table_path
from tickframe.workspace import checkpointed, job_dir, shared_root

INDEX_SCHEMA = StructType(
    [StructField("date", DateType())]
    + [StructField(c, DoubleType()) for c in ("open", "high", "low", "close", "tri_close")]
)
INDEX_COLUMNS = ["date", "open", "high", "low", "close", "tri_close"]
CONTRACT = StructType(
    [StructField("product_name", StringType()), StructField("investor_type", StringType())]
    + [StructField(m, LongType()) for m in MEASURES]
)
SNAPSHOT_SCHEMA = StructType(
    [StructField("date", DateType()), StructField("contracts", ArrayType(CONTRACT))]
)
LARGE_SNAPSHOT_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField(
            "contracts", ArrayType(StructType([StructField(c, StringType()) for c in LARGE_COLUMNS]))
        ),
    ]
)


def index_store(spark: SparkSession, data_dir: str) -> DateStore:
    return DateStore(
        INDEX_SCHEMA,
        appended=f"{job_dir(spark, 'index_history', data_dir)}/appended",
        base=table_path(data_dir, INDEX_STORE),
    )


def position_store(spark: SparkSession, data_dir: str) -> DateStore:
    return DateStore(
        SNAPSHOT_SCHEMA,
        appended=f"{job_dir(spark, 'position_store', data_dir)}/appended",
        base=table_path(data_dir, OI_STORE),
    )


def large_trader_store(spark: SparkSession, data_dir: str) -> DateStore:
    return DateStore(
        LARGE_SNAPSHOT_SCHEMA,
        appended=f"{job_dir(spark, 'large_trader_store', data_dir)}/appended",
    )


def date_range(df: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Inclusive ``yyyy/M/d`` bounds, each optional; an empty string is no bound."""
    if start:
        df = df.where(F.col("date") >= parse_slash_date(F.lit(start)))
    if end:
        df = df.where(F.col("date") <= parse_slash_date(F.lit(end)))
    return df


def query_by_date(
    df: DataFrame, start: str | None = None, end: str | None = None, limit: int | None = 5
) -> DataFrame:
    """Rows in the range, earliest first, at most ``limit`` of them (0 or None: all)."""
    out = date_range(df, start, end)
    out = out.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns])
    return out.limit(limit) if limit else out


def query_index_by_date(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024/03/01",
    end: str = "2024/06/30",
    limit: int = 5,
) -> DataFrame:
    stored = read_table(spark, data_dir, INDEX_STORE).select(*INDEX_COLUMNS)
    return query_by_date(stored, start, end, limit)


def query_positions_by_date(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024/02/01",
    end: str = "",
    limit: int = 0,
) -> DataFrame:
    """Stored snapshots in the range, flattened; the limit counts snapshots."""
    stored = read_table(spark, data_dir, OI_STORE).select("date", "contracts")
    stored = date_range(stored, start, end)
    if limit:
        stored = stored.orderBy("date", F.xxhash64("contracts")).limit(limit)
    w = Window.partitionBy("date").orderBy(F.xxhash64("contracts"))
    numbered = stored.withColumn("copy", F.row_number().over(w).cast("int"))
    return (
        numbered.select("date", "copy", F.posexplode("contracts").alias("position", "c"))
        .select("date", "copy", (F.col("position") + 1).cast("int").alias("position"), "c.*")
        .orderBy("date", "copy", "position")
    )


def stored_snapshot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = read_table(spark, data_dir, OI_STORE)
    return stored.groupBy("date").agg(
        F.count("*").alias("copies"), F.max(F.size("contracts")).cast("int").alias("contracts")
    )


def new_index_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    incoming = merged_index(api(spark, data_dir)).select("date")
    stored = read_table(spark, data_dir, INDEX_STORE).select("date")
    return incoming.join(stored, "date", "left_anti").distinct()


def index_store_repair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored dates with nulls the landed feeds could now fill."""
    stored = read_table(spark, data_dir, INDEX_STORE)
    gaps = stored.groupBy("date").agg(
        F.max(F.col("close").isNull()).alias("close_gap"),
        F.max(F.col("tri_close").isNull()).alias("tri_gap"),
    ).where(F.col("close_gap") | F.col("tri_gap"))
    merged = merged_index(api(spark, data_dir)).select("date", "close", "tri_close")
    j = gaps.join(merged, "date")
    out = j.select(
        "date",
        (F.col("close_gap") & F.col("close").isNotNull()).alias("missing_prices"),
        (F.col("tri_gap") & F.col("tri_close").isNotNull()).alias("missing_tri_close"),
        "close",
        "tri_close",
    )
    return out.where(F.col("missing_prices") | F.col("missing_tri_close"))


def load_log_path(spark: SparkSession, data_dir: str) -> str:
    """Where the loads of a data folder log their runs."""
    return f"{job_dir(spark, 'load_log', data_dir)}/runs"


def index_load(responses: DataFrame) -> Load:
    """Merged index rows of months that both feeds cover.

    A date takes its prices from one payload and its total return from another.
    """
    prices, returns = index_prices(responses), total_return(responses)
    sources = [latest_fetch_per(prices, ["date"], ["close"]), latest_fetch_per(returns, ["date"], ["tri_close"])]
    return Load(
        "index",
        responses.where(F.col("feed").isin(PRICE_FEED, RETURN_FEED)).select("payload_id"),
        prices.select("payload_id").unionByName(returns.select("payload_id")),
        loadable_index_rows(responses).select(*INDEX_COLUMNS),
        sources[0].select("date", "payload_id", F.lit(1).alias("taken")).unionByName(
            sources[1].select("date", "payload_id", F.lit(1).alias("taken"))
        ),
    )


def snapshot_load(name: str, payloads: DataFrame, rows: DataFrame, chosen: DataFrame, values: list[str]) -> Load:
    """Nested snapshots of the rows chosen for each ``request_date``."""
    chosen = chosen.withColumnRenamed("request_date", "date")
    return Load(
        name,
        payloads.select("payload_id"),
        rows.select("payload_id"),
        nest_daily(chosen, values),
        chosen.groupBy("date", "payload_id").agg(F.count("*").alias("taken")),
    )


def position_load(p: DataFrame, rows: DataFrame) -> Load:
    """A snapshot per date from the first page whose ``rows`` lack no measure."""
    chosen = first_candidate_rows(complete_pages(rows))
    day = p.where(F.col("feed") == DAY_FEED)
    return snapshot_load("positions", day, rows, chosen, ["product_name", "investor_type", *MEASURES])


def large_trader_load(p: DataFrame) -> Load:
    """A snapshot per date from the first page with large-trader rows."""
    rows = large_trader_rows(p)
    large = p.where(F.col("feed") == LARGE_FEED)
    return snapshot_load("large_traders", large, rows, first_candidate_rows(rows), LARGE_COLUMNS)


def update_index_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append merged index rows of new dates (loadable months only); return the whole store.

    The run is logged with the rows read and written per payload.
    """
    shared_root(spark)
    store = index_store(spark, data_dir)
    logged_load(spark, index_load(api(spark, data_dir)), store, load_log_path(spark, data_dir))
    return store.read(spark)


def run_daily_loads(spark: SparkSession, data_dir: str, folder: str | None = None, runs: int = 2) -> DataFrame:
    """Load every landed index, position and large-trader payload, ``runs`` times, and return the log.

    The stores grow below ``folder`` (a new one where none is given), beside the tables that
    earlier loads left. A later run over the same payloads finds nothing new and logs zeros. A
    failed or rejected payload is logged like any other and stops none.
    """
    root = folder or f"{job_dir(spark, 'daily_loads', data_dir)}/{uuid.uuid4().hex}"
    p = pages(spark, data_dir)
    index = DateStore(INDEX_SCHEMA, f"{root}/index", table_path(data_dir, INDEX_STORE))
    positions = DateStore(SNAPSHOT_SCHEMA, f"{root}/positions", table_path(data_dir, OI_STORE))
    loads = [
        (index_load(api(spark, data_dir)), index),
        (position_load(p, day_positions(p)), positions),
        (large_trader_load(p), DateStore(LARGE_SNAPSHOT_SCHEMA, f"{root}/large_traders")),
    ]
    # every run reads the same rows, so payloads are parsed once
    parts = lambda load: {c: checkpointed(getattr(load, c)) for c in ("read", "incoming", "sources")}
    loads = [(replace(load, **parts(load)), store) for load, store in loads]
    for run in range(1, runs + 1):
        for load, store in loads:
            logged_load(spark, load, store, f"{root}/log", run)
    return load_log(spark, f"{root}/log")


def repair_index_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feeds into the index history: stored values win, gaps fill, copies collapse.

    Per date and column, a single distinct non-null stored value is kept; otherwise the
    feed value is taken. The result is written as a new version of the history and the
    next run starts from it, so a second run gives the same table. Dates that a load has
    appended stay, whether the feeds still hold them or not.
    """
    shared_root(spark)
    table = VersionedTable(f"{job_dir(spark, 'index_history_repaired', data_dir)}", INDEX_SCHEMA)
    current, store = table.latest(spark), index_store(spark, data_dir)
    stored = store.read(spark)
    if current:  # what was repaired stands, and dates that loads appended since come with it
        repaired = table.read(spark, current)
        stored = repaired.unionByName(rows_for_new_dates(store.read_appended(spark), repaired))
    feed = loadable_index_rows(api(spark, data_dir)).select(*INDEX_COLUMNS)
    values = INDEX_COLUMNS[1:]
    per_date = stored.groupBy("date").agg(
        *[F.count_distinct(v).alias(f"{v}_n") for v in values],
        *[F.max(v).alias(f"{v}_v") for v in values],
    )
    j = per_date.join(feed.alias("f"), "date", "full")
    out = j.select(
        "date",
        *[
            F.when(F.col(f"{v}_n") == 1, F.col(f"{v}_v")).otherwise(F.col(f"f.{v}")).alias(v)
            for v in values
        ],
    )
    path = table.write(spark, out)
    return table.read(spark, path)


def complete_pages(rows: DataFrame) -> DataFrame:
    """The rows of pages that lack no measure in any row."""
    clean = rows.groupBy("payload_id").agg(
        F.max(F.greatest(*[F.col(m).isNull() for m in MEASURES])).alias("any_null")
    ).where(~F.col("any_null"))
    return rows.join(clean.select("payload_id"), "payload_id", "left_semi")


def position_candidates(p: DataFrame) -> DataFrame:
    """Pages with at least one kept row and no null measure, with their rows."""
    return complete_pages(day_positions(p))


def first_candidate_rows(rows: DataFrame) -> DataFrame:
    """Rows of the candidate page fetched first for each request date."""
    order = F.struct(F.col("fetched_at"), F.col("payload_id"))
    w = rows.groupBy("request_date").agg(F.min(order).getField("payload_id").alias("payload_id"))
    return rows.join(w, ["request_date", "payload_id"], "left_semi")


def update_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one nested snapshot per new date; return the new snapshots, flattened.

    The run is logged per payload, and pages rejected for a missing measure are reported beside
    the store with their dates.
    """
    shared_root(spark)
    store = position_store(spark, data_dir)
    p = pages(spark, data_dir)
    rows = day_positions(p)
    logged_load(spark, position_load(p, rows), store, load_log_path(spark, data_dir))
    append_records(rejected_pages(rows), f"{job_dir(spark, 'position_store', data_dir)}/rejected")
    return flatten_snapshots(store.read_appended(spark))


def rejected_pages(rows: DataFrame) -> DataFrame:
    """Pages with a missing measure, with their request dates."""
    bad = rows.where(F.greatest(*[F.col(m).isNull() for m in MEASURES]))
    return bad.select("payload_id", "request_date").distinct()


def rejected_position_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ok day pages rejected for a missing measure, with their request dates."""
    return rejected_pages(day_positions(pages(spark, data_dir)))


def update_large_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one nested large-trader snapshot per new date; return the store, flattened."""
    shared_root(spark)
    store = large_trader_store(spark, data_dir)
    logged_load(spark, large_trader_load(pages(spark, data_dir)), store, load_log_path(spark, data_dir))
    return flatten_snapshots(store.read(spark))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day-position page: status, rows read, and rows the position load stores from it."""
    p = pages(spark, data_dir)
    day = classified(p).where(F.col("feed") == F.lit(DAY_FEED)).select("payload_id", "status")
    rows = day_positions(p)
    read = rows.groupBy("payload_id").agg(
        F.count("*").alias("rows_read"),
        F.max(F.greatest(*[F.col(m).isNull() for m in MEASURES])).alias("any_null"),
    )
    stored = read_table(spark, data_dir, OI_STORE).select("date")
    chosen = first_candidate_rows(complete_pages(rows)).withColumnRenamed("request_date", "date")
    written = rows_for_new_dates(chosen, stored).groupBy("payload_id").agg(
        F.count("*").alias("rows_written")
    )
    return (
        day.join(read, "payload_id", "left")
        .join(written, "payload_id", "left")
        .select(
            "payload_id",
            F.when(
                (F.col("status") == F.lit("ok")) & F.coalesce("any_null", F.lit(False)),
                F.lit("rejected"),
            )
            .otherwise(F.col("status"))
            .alias("status"),
            F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"),
            F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written"),
        )
    )


def append_night_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append this run's night-position rows to the night table; return the rows appended."""
    run = f"{job_dir(spark, 'night_records', data_dir)}/run_id={uuid.uuid4().hex}"
    append_records(night_rows(pages(spark, data_dir)).select(*NIGHT_COLUMNS), run)
    return spark.read.parquet(run)


__all__ = [
    "append_night_records",
    "has_data",
    "index_store_repair_candidates",
    "load_summary",
    "new_index_dates",
    "query_index_by_date",
    "query_positions_by_date",
    "repair_index_history",
    "stored_snapshot_dates",
    "update_index_history",
    "update_large_traders",
    "update_positions",
]


# Stored index rows of 2024-03-01 to 2024-06-30, earliest five, in DuckDB SQL.
QUERY_INDEX_BY_DATE_SQL = """
SELECT date, open, high, low, close, tri_close FROM index_store
WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-06-30'
ORDER BY date, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST,
         tri_close NULLS FIRST
LIMIT 5
"""

# Stored position snapshots from 2024-02-01 on, flattened. Copies of a date are equal,
# so this statement numbers them by row order.
QUERY_POSITIONS_BY_DATE_SQL = """
WITH s AS (
  SELECT date, row_number() OVER (PARTITION BY date) AS copy, contracts
  FROM oi_store WHERE date >= DATE '2024-02-01'
)
SELECT date, CAST(copy AS INT), CAST(pos AS INT), unnest(c)
FROM (SELECT date, copy, unnest(contracts) AS c, unnest(range(1, len(contracts) + 1)) AS pos FROM s)
"""

# Dates of the position store with their copies and largest snapshot size.
STORED_SNAPSHOT_DATES_SQL = """
SELECT date, count(*) AS copies, CAST(max(len(contracts)) AS INT) AS contracts
FROM oi_store GROUP BY date
"""


def index_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the index history, and tell per payload what it delivered and what this run wrote.

    A date counts for the payload that gave its prices and for the one that gave its total
    return. When an earlier load has stored all dates, nothing is written.
    """
    update_index_history(spark, data_dir)
    log = load_log(spark, load_log_path(spark, data_dir)).where(F.col("store") == "index")
    last = log.agg(F.max("run").alias("run"))
    feed = api(spark, data_dir).select("payload_id", "feed")
    return log.join(last, "run", "left_semi").join(feed, "payload_id").select(
        "payload_id", "feed", "rows_read", "rows_written"
    )


# Dates of the merged index feeds that the stored history lacks, in DuckDB SQL.
NEW_INDEX_DATES_SQL = f"""
WITH m AS ({INDEX_HISTORY_MERGED_SQL})
SELECT DISTINCT date FROM m WHERE date NOT IN (SELECT date FROM index_store)
"""

# Stored dates with a null close or tri_close that the merged feeds can fill, in DuckDB SQL.
INDEX_STORE_REPAIR_CANDIDATES_SQL = f"""
WITH m AS ({INDEX_HISTORY_MERGED_SQL}),
g AS (
  SELECT date, bool_or(close IS NULL) AS close_gap, bool_or(tri_close IS NULL) AS tri_gap
  FROM index_store GROUP BY date
), c AS (
  SELECT g.date, close_gap AND m.close IS NOT NULL AS missing_prices,
         tri_gap AND m.tri_close IS NOT NULL AS missing_tri_close, m.close, m.tri_close
  FROM g JOIN m ON g.date = m.date
)
SELECT * FROM c WHERE missing_prices OR missing_tri_close
"""
