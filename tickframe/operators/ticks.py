"""Typed trades from raw archive lines, and the front-month rule.

A raw line keeps every cell as text. Typing trims codes, builds the naive trade
timestamp from ``trade_date`` and the zero-padded ``trade_time``, and reads prices as
numbers, junk becoming null. Lines keep their ``line_no`` so that same-second trades
stay in file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions import (
    archive_date,
    strip_ws,
    tick_seconds,
    tick_timestamp,
    to_double,
    to_long,
)

# Product codes of the index futures: the main contract, the mini and the micro.
INDEX_FUTURES = ("TX", "MTX", "TMF")
MAIN_PRODUCT = "TX"


def typed_ticks(lines: DataFrame, *kept: str) -> DataFrame:
    """Raw trade lines with typed columns added; unused columns are pruned by Catalyst."""
    return lines.select(
        *kept,
        "line_id",
        "archive",
        "line_no",
        archive_date("archive").alias("archive_date"),
        strip_ws("product").alias("product"),
        strip_ws("expiry").alias("expiry"),
        tick_timestamp("trade_date", "trade_time").alias("ts"),
        tick_seconds("trade_date", "trade_time").alias("ts_sec"),
        to_double("price", commas=False).alias("price"),
        to_long("volume", commas=False).alias("volume"),
        F.col("expiry").contains("/").alias("is_spread"),
        F.coalesce(F.col("auction") == F.lit("*"), F.lit(False)).alias("is_auction"),
        F.col("trade_date").alias("raw_trade_date"),
        F.col("product").alias("raw_product"),
        F.col("expiry").alias("raw_expiry"),
        F.col("trade_time").alias("raw_trade_time"),
        F.col("price").alias("raw_price"),
    )


def is_outright(expiry: Column) -> Column:
    """Not a calendar spread: the expiry has no ``/``. Null expiries are not outrights."""
    return ~expiry.contains("/")


def expiry_number(expiry: Column) -> Column:
    """A key that orders all-digit expiries by number; weekly codes such as 202410W4 give null.

    The count of digits stands before the digits, so numbers of any length compare.
    """
    digits = F.ltrim(expiry, F.lit("0"))
    return F.when(
        expiry.rlike(r"^[0-9]+$"), F.concat(F.lpad(F.length(digits).cast("string"), 9, "0"), digits)
    )


def outright_candidates(ticks: DataFrame, products: tuple[str, ...] | None) -> DataFrame:
    """Lines that may be front month: outright, all-digit expiry, optionally some products."""
    t = ticks.where(is_outright(F.col("expiry")))
    if products is not None:
        t = t.where(F.col("product").isin(list(products)))
    else:
        t = t.where(F.col("product").isNotNull())
    return t.withColumn("expiry_num", expiry_number(F.col("expiry"))).where(
        F.col("expiry_num").isNotNull()
    )


def front_months(candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Per key (archive, or archive and product) the smallest all-digit expiry, by number.

    Also reports ``front_bad``: whether a line of that expiry has a malformed timestamp.
    The result has one row per key, so it is small next to the lines.
    """
    per_expiry = candidates.groupBy(*keys, "expiry_num").agg(
        F.min("expiry").alias("expiry"), F.max(F.col("ts_sec").isNull()).alias("bad")
    )
    return per_expiry.groupBy(*keys).agg(
        F.min(F.struct("expiry_num", "expiry", "bad")).alias("f")
    ).select(
        *keys,
        F.col("f.expiry_num").alias("expiry_num"),
        F.col("f.expiry").alias("front_expiry"),
        F.col("f.bad").alias("front_bad"),
    )


def front_month_lines(
    ticks: DataFrame,
    keys: list[str],
    products: tuple[str, ...] | None = (MAIN_PRODUCT,),
    reject_malformed: bool = True,
) -> DataFrame:
    """The lines of each key's front month, optionally dropping keys with a malformed time.

    The per-key front-month table joins back to the lines; it holds one row per key,
    so adaptive execution broadcasts it after measuring it, and the lines never shuffle
    for this step.
    """
    cand = outright_candidates(ticks, products)
    fronts = front_months(cand, keys)
    if reject_malformed:
        fronts = fronts.where(~F.col("front_bad"))
    return cand.join(fronts.select(*keys, "expiry_num"), [*keys, "expiry_num"], "left_semi")
