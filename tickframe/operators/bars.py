"""OHLC bars from trades.

Open and close are the first and last non-null prices in (timestamp, line_no) order.
That order is packed into one long per bucket, ``offset_seconds * 2**40 + line_no``, so
``min_by``/``max_by`` run as hash aggregates with a map-side partial step. Rows with a
null price get a null key, which ``min_by``/``max_by`` skip. Repeated copies of a line
carry the same price and key, so they change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import seconds_to_timestamp
from tickframe.operators.ticks import front_months, outright_candidates

LINE_BITS = 1 << 40


def bucket_start(ts_sec: Column, width_seconds: int) -> Column:
    """Start, in epoch seconds, of the clock bucket ``[t, t + width)`` holding ``ts_sec``."""
    return F.floor(ts_sec / F.lit(width_seconds)).cast("long") * F.lit(width_seconds)


def order_key(offset_seconds: Column, line_no: Column, price: Column) -> Column:
    """Long key ordering lines by time offset then line number; null for a null price."""
    return F.when(price.isNotNull(), offset_seconds * F.lit(LINE_BITS) + line_no)


def ohlc_columns(price: Column, key: Column) -> list[Column]:
    return [
        F.min_by(price, key).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, key).alias("close"),
    ]


def bucket_bars(
    ticks: DataFrame,
    keys: list[str],
    width_seconds: int,
    file_order: bool = False,
    count_trades: bool = False,
) -> DataFrame:
    """Bars per key and clock bucket (``bucket`` holds the start in epoch seconds).

    With ``file_order`` the open and close follow ``line_no`` alone. Buckets whose
    prices are all null keep a row of null prices. Lines without a timestamp form a
    group with a null bucket, which callers drop or use for rejection.
    """
    bucket = bucket_start(F.col("ts_sec"), width_seconds)
    t = ticks.withColumn("bucket", bucket)
    offset = F.lit(0) if file_order else F.col("ts_sec") - F.col("bucket")
    key = order_key(offset, F.col("line_no"), F.col("price"))
    aggs = ohlc_columns(F.col("price"), key)
    aggs.append(F.max(F.col("ts_sec").isNull()).alias("bad"))
    if count_trades:
        aggs.append(F.count_distinct("line_id").alias("trades"))
    return t.groupBy(*keys, "bucket").agg(*aggs)


PARTIAL_KEYS = ["expiry_num", "bucket"]


def bucket_partials(candidates: DataFrame, keys: list[str], width_seconds: int) -> DataFrame:
    """Mergeable per-bucket aggregates of front-month candidates, for every expiry.

    Besides OHLC each row keeps the order keys of its open and close and a flag for
    lines with a malformed time, so partials from separate inputs (stream batches)
    merge exactly with ``merge_partials``. Spellings of one expiry (202411 and 0202411)
    are one group; ``expiry`` holds the smallest.
    """
    t = candidates.withColumn("bucket", bucket_start(F.col("ts_sec"), width_seconds))
    key = order_key(F.col("ts_sec") - F.col("bucket"), F.col("line_no"), F.col("price"))
    return t.groupBy(*keys, *PARTIAL_KEYS).agg(
        F.min("expiry").alias("expiry"),
        F.min(key).alias("open_key"),
        F.min_by(F.col("price"), key).alias("open"),
        F.max(F.col("price")).alias("high"),
        F.min(F.col("price")).alias("low"),
        F.max(key).alias("close_key"),
        F.max_by(F.col("price"), key).alias("close"),
        F.max(F.col("ts_sec").isNull()).alias("bad"),
        F.min(F.when(F.col("ts_sec").isNull(), F.col("line_no"))).alias("bad_line"),
    )


def merge_partials(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Combine partial bucket aggregates of the same bucket into one."""
    return partials.groupBy(*keys, *PARTIAL_KEYS).agg(
        F.min("expiry").alias("expiry"),
        F.min("open_key").alias("open_key"),
        F.min_by("open", "open_key").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max("close_key").alias("close_key"),
        F.max_by("close", "close_key").alias("close"),
        F.max("bad").alias("bad"),
        F.min("bad_line").alias("bad_line"),
    )


def rejected_from_partials(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose front month holds a malformed time, with the first line that does."""
    per_expiry = partials.groupBy(*keys, "expiry_num").agg(
        F.min("expiry").alias("front_expiry"), F.min("bad_line").alias("bad_line")
    )
    front = per_expiry.groupBy(*keys).agg(F.min(F.struct("expiry_num", "front_expiry", "bad_line")).alias("f"))
    return front.where(F.col("f.bad_line").isNotNull()).select(
        *keys,
        "f.front_expiry",
        F.concat(F.lit("malformed date or time in line "), F.col("f.bad_line")).alias("reason"),
    )


def front_bars_from_partials(
    partials: DataFrame,
    keys: list[str],
    reject_malformed: bool = True,
    keep_empty: bool = False,
    kept: tuple[str, ...] = (),
) -> DataFrame:
    """Front-month bars from bucket aggregates: pick each key's smallest all-digit expiry.

    The front month and the rejection flag are read off the aggregate by windows over a
    key's buckets, a few thousand rows at most. Returns ``keys``, ``front_expiry``,
    ``bucket``, the OHLC columns and those named in ``kept``.
    """
    by_key, by_expiry = Window.partitionBy(*keys), Window.partitionBy(*keys, "expiry_num")
    bars = partials.withColumns(
        {
            "front": F.min("expiry_num").over(by_key),
            "front_bad": F.max("bad").over(by_expiry),
            "front_expiry": F.min("expiry").over(by_expiry),
        }
    ).where((F.col("expiry_num") == F.col("front")) & F.col("bucket").isNotNull())
    if reject_malformed:
        bars = bars.where(~F.col("front_bad"))
    if not keep_empty:
        bars = bars.where(F.col("open").isNotNull())
    return bars.select(
        *keys,
        "front_expiry",
        "bucket",
        "open",
        "high",
        "low",
        "close",
        *kept,
    )


def front_month_bars(
    ticks: DataFrame,
    keys: list[str],
    width_seconds: int,
    products: tuple[str, ...] | None,
    reject_malformed: bool = True,
    keep_empty: bool = False,
) -> DataFrame:
    """Front-month bars per key and bucket from typed ticks, in one pass over the lines.

    The lines shuffle once, into aggregates per bucket of every candidate expiry, and the
    front month and the rejection flag are read off those.
    """
    cand = outright_candidates(ticks, products)
    partials = bucket_partials(cand, keys, width_seconds)
    return front_bars_from_partials(partials, keys, reject_malformed, keep_empty)


def label(bucket: Column, width_seconds: int, end: bool) -> Column:
    """Naive timestamp label of a bucket: its end (start plus width) or its start."""
    return seconds_to_timestamp(bucket + F.lit(width_seconds) if end else bucket)
