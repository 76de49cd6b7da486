"""Series for backtests: adjusted prices, traded volume, and positions as known at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions import archive_date
from tickframe.operators.bars import (
    bucket_partials,
    bucket_start,
    front_bars_from_partials,
    label,
    ohlc_columns,
    order_key,
)
from tickframe.operators.ticks import MAIN_PRODUCT, outright_candidates, typed_ticks
from tickframe.plans.reports import day_positions, one_row_per_pair, pages
from tickframe.sources.tables import TICK_LINES, read_table
from tickframe.workspace import checkpointed

MINUTE = 60
KEYS = ["archive_date"]
OPENING_SECONDS = 8 * 3600 + 45 * 60


def trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct dates in the names of the landed trade archives."""
    lines = read_table(spark, data_dir, TICK_LINES)
    # names repeat on millions of lines, so they are made distinct before they are parsed
    days = lines.select("archive").distinct().select(archive_date("archive").alias("date"))
    return days.where(F.col("date").isNotNull()).distinct()


def roll_adjustments(partials: DataFrame, bars: DataFrame) -> DataFrame:
    """Per archive date with bars, the sum of the price gaps of all later contract rolls.

    A roll's gap is the new contract's last price in the archive before it minus the old
    contract's. Where the new contract did not trade there, the roll archive's first open is
    compared instead. Windows run over one row per archive.
    """
    priced = F.when(F.col("close").isNotNull() & F.col("bucket").isNotNull(), F.col("bucket"))
    last = partials.groupBy(*KEYS, "expiry_num").agg(F.max_by("close", priced).alias("last"))
    archives = bars.groupBy(*KEYS).agg(F.min_by("open", "bucket").alias("open"))
    fronts = partials.groupBy(*KEYS).agg(F.min("expiry_num").alias("expiry_num"))
    by_date = Window.orderBy("archive_date")
    rolls = (
        archives.join(fronts, KEYS)
        .withColumns({c: F.lag(of).over(by_date) for c, of in (("before", "archive_date"), ("old", "expiry_num"))})
        .withColumn("rolled", F.coalesce(F.col("expiry_num") != F.col("old"), F.lit(False)))
    )
    price_of = lambda contract, name: last.select(
        F.col("archive_date").alias("before"), F.col("expiry_num").alias(contract), F.col("last").alias(name)
    )
    gaps = rolls.join(price_of("expiry_num", "new_last"), ["before", "expiry_num"], "left").join(
        price_of("old", "old_last"), ["before", "old"], "left"
    )
    gap = F.when(F.col("rolled"), F.coalesce("new_last", "open") - F.col("old_last")).otherwise(F.lit(0.0))
    later = by_date.rowsBetween(1, Window.unboundedFollowing)
    return gaps.select("archive_date", F.coalesce(F.sum(gap).over(later), F.lit(0.0)).alias("adjustment"))


def back_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One continuous series of front-month TX minute bars without the jumps between contracts.

    Bars since the last roll keep their prices; earlier ones are moved by the gaps of all
    rolls after them. Last prices of every contract come from the same pass as the bars.
    """
    ticks = typed_ticks(read_table(spark, data_dir, TICK_LINES))
    partials = checkpointed(bucket_partials(outright_candidates(ticks, (MAIN_PRODUCT,)), KEYS, MINUTE))
    bars = front_bars_from_partials(partials, KEYS)
    moved = [(F.col(c) + F.col("adjustment")).alias(c) for c in ("open", "high", "low", "close")]
    return bars.join(roll_adjustments(partials, bars), KEYS).select(
        *KEYS, label(F.col("bucket"), MINUTE, end=True).alias("bar_end"), *moved, "adjustment"
    )


def tick_volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Front-month TX minute bars with the lots traded in each minute.

    Copies of a line must not count twice, so the lines of the product are made distinct
    first, by line id, which spreads evenly however large one archive is.
    """
    ticks = typed_ticks(read_table(spark, data_dir, TICK_LINES))
    lines = outright_candidates(ticks, (MAIN_PRODUCT,)).select(
        "line_id", *KEYS, "expiry_num", "expiry", "ts_sec", "line_no", "price", "volume"
    )
    t = lines.dropDuplicates(["line_id"]).withColumn("bucket", bucket_start(F.col("ts_sec"), MINUTE))
    key = order_key(F.col("ts_sec") - F.col("bucket"), F.col("line_no"), F.col("price"))
    buckets = t.groupBy(*KEYS, "expiry_num", "bucket").agg(
        *ohlc_columns(F.col("price"), key),
        F.min("expiry").alias("expiry"),
        F.max(F.col("ts_sec").isNull()).alias("bad"),
        F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"),
    )
    return front_bars_from_partials(buckets, KEYS, kept=("volume",)).select(
        *KEYS, label(F.col("bucket"), MINUTE, end=True).alias("bar_end"), "open", "high", "low", "close", "volume"
    )


def pages_known_at_open(days: DataFrame, fetched: DataFrame) -> DataFrame:
    """Per day, the page with the latest request date among those fetched before its session opened.

    ``fetched`` has a row per page: request_date, fetched_at and payload_id. A page counts from
    the first opening after its fetch. The best page of each such calendar day joins the trading
    days on one time line, along which the best so far is carried; that line has a row or two per
    day, however many pages were fetched.
    """
    fetch_day = F.to_date("fetched_at")
    since_midnight = F.hour("fetched_at") * 3600 + F.minute("fetched_at") * 60 + F.second("fetched_at")
    known = F.when(since_midnight < OPENING_SECONDS, fetch_day).otherwise(F.date_add(fetch_day, 1))
    page = F.struct("request_date", "fetched_at", "payload_id")
    best = fetched.where(F.col("request_date").isNotNull()).groupBy(known.alias("date")).agg(F.max(page).alias("page"))
    line = best.withColumn("open", F.lit(False)).unionByName(
        days.select("date", F.lit(True).alias("open")), allowMissingColumns=True
    )
    so_far = Window.orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    carried = line.withColumn("page", F.max("page").over(so_far))
    return carried.where(F.col("open") & F.col("page").isNotNull()).select(
        "date", F.col("page.request_date").alias("position_date"), F.col("page.payload_id").alias("payload_id")
    )


def positions_known_at_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """The institutional positions that were known when each day session opened at 08:45.

    Pages fetched at or after the opening never change that day's rows. Of a pair of product
    and investor that a page lists twice, the later row counts.
    """
    rows = day_positions(pages(spark, data_dir))
    fetched = rows.select("request_date", "fetched_at", "payload_id").distinct()
    known = pages_known_at_open(trading_days(spark, data_dir), fetched)
    positions = one_row_per_pair(rows, ["net_trade_lots", "net_oi_lots"])
    return known.join(positions.drop("request_date"), "payload_id").select(
        "date", "position_date", "product_name", "investor_type", "net_trade_lots", "net_oi_lots", "payload_id"
    )
