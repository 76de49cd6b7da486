"""Tables with a row per trading day or run of days, across everything that has landed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions import to_long
from tickframe.plans import feeds, reports, volatility
from tickframe.plans.backtest import trading_days
from tickframe.plans.bars import continuous_front_series
from tickframe.sources.json_payloads import latest_fetch_per
from tickframe.workspace import checkpointed

#: Pattern of the key that requests a day of each feed anew.
REQUEST_KEYS = {
    reports.DAY_FEED: "yyyy/MM/dd",
    reports.NIGHT_FEED: "yyyy/MM/dd",
    reports.LARGE_FEED: "yyyy/MM/dd",
    feeds.PRICE_FEED: "yyyyMMdd",
    feeds.RETURN_FEED: "yyyyMMdd",
    feeds.CASH_FEED: "yyyyMMdd",
    feeds.FOREIGN_FEED: "yyyyMMdd",
    "vix": "yyyyMM",
}
ALL_EXPIRIES = "所有契約"


def buying_streaks(flows: DataFrame) -> DataFrame:
    """Runs of consecutive days on which a security's ``net_shares`` was above 0.

    The days of the whole table are numbered once. Within a run, a security's own count of
    buying days rises as fast as these numbers, so their difference names the run. Windows run
    over the calendar and over the days of one security.
    """
    days = flows.where(F.col("date").isNotNull()).select("date").distinct()
    numbered = days.withColumn("day", F.row_number().over(Window.orderBy("date")))
    bought = flows.where(F.col("security_id").isNotNull() & (F.col("net_shares") > 0)).join(numbered, "date")
    own = F.row_number().over(Window.partitionBy("security_id").orderBy("day"))
    return (
        bought.withColumn("run", F.col("day") - own)
        .groupBy("security_id", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("days"),
            F.sum("net_shares").alias("net_shares"),
        )
        .drop("run")
    )


def foreign_buying_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive trading days on which foreign investors were net buyers of a security.

    A day on which the security is absent, sold, or without a figure ends its run.
    """
    flows = feeds.foreign_flow_history(spark, data_dir).select("date", "security_id", "net_shares")
    return buying_streaks(checkpointed(flows))


def covered_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days for which each feed has brought usable rows, as (date, feed)."""
    pages = reports.pages(spark, data_dir)
    dated = {
        reports.DAY_FEED: reports.day_positions(pages).withColumnRenamed("request_date", "date"),
        reports.NIGHT_FEED: reports.night_rows(pages).withColumnRenamed("request_date", "date"),
        reports.LARGE_FEED: reports.large_trader_rows(pages).withColumnRenamed("request_date", "date"),
        feeds.PRICE_FEED: feeds.index_daily(spark, data_dir),
        feeds.RETURN_FEED: feeds.total_return_index(spark, data_dir),
        feeds.CASH_FEED: feeds.institutional_cash_flows(spark, data_dir),
        feeds.FOREIGN_FEED: feeds.foreign_stock_flows(spark, data_dir),
        "vix": volatility.volatility_index(spark, data_dir).where(F.col("vix").isNotNull()),
    }
    return reduce(
        DataFrame.unionByName, [rows.select("date", F.lit(feed).alias("feed")) for feed, rows in dated.items()]
    )


def refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trading day and feed without usable data, with the key to request it again.

    Days that were never fetched and days that were fetched in vain are alike.
    """
    day = F.col("date")
    requests = [
        F.struct(F.lit(feed).alias("feed"), F.date_format(day, key).alias("request_key"))
        for feed, key in REQUEST_KEYS.items()
    ]
    wanted = trading_days(spark, data_dir).select("date", F.inline(F.array(*requests)))
    return wanted.join(covered_days(spark, data_dir), ["date", "feed"], "left_anti")


def daily_market_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything collected per day in one row: futures, index, positions, flows and sentiment.

    Every source gives rows of a date and its own columns. They are put under each other and
    aggregated once, so that one shuffle merges them all. Days without a source keep nulls.
    """
    responses = feeds.api(spark, data_dir)
    date_is = lambda name: F.col(name).alias("date")
    main = F.col("product_name") == reports.MAIN_CONTRACT
    positions = reports.positions_history(spark, data_dir).where(main & (F.col("investor_type") == reports.FOREIGN))
    traders = reports.large_trader_history(spark, data_dir).where(
        (F.col("contract_name") == reports.MAIN_CONTRACT) & (F.col("expiry") == ALL_EXPIRIES)
    )
    sources = [
        continuous_front_series(spark, data_dir)
        .where(F.col("product") == "TX")
        .select(date_is("archive_date"), F.col("last_price").alias("tx_last")),
        latest_fetch_per(feeds.index_prices(responses), ["date"], ["close"]).select("date", "close"),
        latest_fetch_per(feeds.total_return(responses), ["date"], ["tri_close"]).select("date", "tri_close"),
        positions.select("date", F.col("net_oi_lots").alias("foreign_net_oi")),
        traders.select("date", "row_no", (to_long("top10_buy_lots") - to_long("top10_sell_lots")).alias("top10_net_oi")),
        feeds.cash_flow_history(spark, data_dir).select("date", F.col("net_amount").alias("institutional_net")),
        volatility.volatility_history(spark, data_dir).select("date", "vix"),
        feeds.put_call_history(spark, data_dir).select("date", F.col("ratio").alias("put_call_ratio")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    once = ["tx_last", "close", "tri_close", "foreign_net_oi"]
    return rows.where(F.col("date").isNotNull()).groupBy("date").agg(
        *[F.max(c).alias(c) for c in once],
        F.min_by("top10_net_oi", "row_no").alias("top10_net_oi"),
        F.sum("institutional_net").alias("institutional_net"),
        F.max("vix").alias("vix"),
        F.max("put_call_ratio").alias("put_call_ratio"),
    )
