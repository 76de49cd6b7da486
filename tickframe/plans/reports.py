"""Jobs over the futures-exchange HTML reports.

Three feeds: day-session positions by product and investor type
(``futContractsDate``, 15 cells per row), the night session (``futContractsDateAh``,
9 cells, trades only) and large-trader positions (``largeTraderFutQry``, 11 cells).
Each date is fetched many times; pages are classified before any parsing, and only
``ok`` pages are parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions import parse_slash_date, strip_parentheses, to_double, to_long
from tickframe.sources.html_tables import first_table_rows, keyword_table_rows
from tickframe.sources.tables import REPORT_PAGES, read_table

DAY_FEED = "futContractsDate"
NIGHT_FEED = "futContractsDateAh"
LARGE_FEED = "largeTraderFutQry"

# Page markers: the date label, and the product label (contract label on large-trader pages).
DATE_MARKER = "日期"
PRODUCT_MARKER = "商品"
CONTRACT_MARKER = "契約名稱"
NO_DATA_MARKER = "查無資料"

# The three index futures kept from the position tables: main, mini and micro.
DAY_PRODUCTS = ("臺股期貨", "小型臺指期貨", "微型臺指期貨")
# The night table also spells the micro contract with the simplified character.
NIGHT_PRODUCTS = ("臺股期貨", "小型臺指期貨", "微型臺指期貨", "微型台指期貨")
# Investor types and their English names.
FOREIGN, TRUST, DEALER = "外資", "投信", "自營商"
MAIN_CONTRACT = "臺股期貨"

TRADE_MEASURES = [
    "long_trade_lots",
    "long_trade_amount",
    "short_trade_lots",
    "short_trade_amount",
    "net_trade_lots",
    "net_trade_amount",
]
OI_MEASURES = [
    "long_oi_lots",
    "long_oi_amount",
    "short_oi_lots",
    "short_oi_amount",
    "net_oi_lots",
    "net_oi_amount",
]
MEASURES = TRADE_MEASURES + OI_MEASURES
LARGE_COLUMNS = [
    "contract_name",
    "expiry",
    "top5_buy_lots",
    "top5_buy_pct",
    "top10_buy_lots",
    "top10_buy_pct",
    "top5_sell_lots",
    "top5_sell_pct",
    "top10_sell_lots",
    "top10_sell_pct",
    "market_oi",
]
LARGE_LOTS = ["top5_buy_lots", "top10_buy_lots", "top5_sell_lots", "top10_sell_lots", "market_oi"]


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REPORT_PAGES)


def page_status(feed: Column | None = None, body: Column | None = None) -> Column:
    """``failed``, ``unexpected``, ``no_data`` or ``ok``, checked in that order."""
    feed = F.col("feed") if feed is None else feed
    body = F.col("body") if body is None else body
    second = F.when(feed == F.lit(LARGE_FEED), F.lit(CONTRACT_MARKER)).otherwise(
        F.lit(PRODUCT_MARKER)
    )
    fetched = (F.col("http_status") == F.lit(200)) & body.isNotNull()
    markers = body.contains(DATE_MARKER) & F.contains(body, second)
    return (
        F.when(~fetched, F.lit("failed"))
        .when(~markers, F.lit("unexpected"))
        .when(body.contains(NO_DATA_MARKER), F.lit("no_data"))
        .otherwise(F.lit("ok"))
    )


def classified(p: DataFrame) -> DataFrame:
    return p.withColumn("status", page_status())


def classify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetched page labelled before any parsing."""
    return classified(pages(spark, data_dir)).select("payload_id", "feed", "status")


def ok_pages(p: DataFrame, feed: str | None = None) -> DataFrame:
    c = classified(p).where(F.col("status") == F.lit("ok"))
    if feed is not None:
        c = c.where(F.col("feed") == F.lit(feed))
    return c.withColumn("request_date", parse_slash_date("query_date"))


def table_rows(ok: DataFrame) -> DataFrame:
    """Body rows of the first table of each page, numbered from 1 in page order.

    The rows are checkpointed once parsed: jobs read them more than once (to pick a
    page per date, then to keep its rows), and the HTML parse runs in Python.
    """
    from tickframe.workspace import shared_root

    shared_root(ok.sparkSession)
    parsed = ok.select(
        "payload_id",
        "feed",
        "request_date",
        "fetched_at",
        first_table_rows("body").alias("rows"),
    )
    return parsed.select(
        "payload_id",
        "feed",
        "request_date",
        "fetched_at",
        F.posexplode("rows").alias("row_no", "cells"),
    ).withColumn("row_no", (F.col("row_no") + 1).cast("int")).checkpoint(eager=True)


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_rows(ok_pages(pages(spark, data_dir))).select(
        "payload_id", "feed", "row_no", "cells"
    )


def _cell(i: int) -> Column:
    return F.get(F.col("cells"), i)


def day_positions(p: DataFrame) -> DataFrame:
    """Day-session rows of the three index futures, measures as whole numbers."""
    rows = table_rows(ok_pages(p, DAY_FEED))
    typed = rows.select(
        "payload_id",
        "request_date",
        "fetched_at",
        "row_no",
        _cell(1).alias("product_name"),
        _cell(2).alias("investor_type"),
        *[to_long(_cell(3 + i)).alias(m) for i, m in enumerate(MEASURES)],
    )
    return typed.where(F.col("product_name").isin(list(DAY_PRODUCTS)))


POSITION_COLUMNS = ["payload_id", "request_date", "row_no", "product_name", "investor_type", *MEASURES]


def institutional_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_positions(pages(spark, data_dir)).select(*POSITION_COLUMNS)


def night_rows(p: DataFrame) -> DataFrame:
    rows = table_rows(ok_pages(p, NIGHT_FEED))
    typed = rows.select(
        "payload_id",
        "request_date",
        "fetched_at",
        "row_no",
        _cell(1).alias("product_name"),
        _cell(2).alias("investor_type"),
        *[to_long(_cell(3 + i)).alias(m) for i, m in enumerate(TRADE_MEASURES)],
    )
    return typed.where(F.col("product_name").isin(list(NIGHT_PRODUCTS)))


NIGHT_COLUMNS = ["payload_id", "request_date", "row_no", "product_name", "investor_type", *TRADE_MEASURES]


def night_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return night_rows(pages(spark, data_dir)).select(*NIGHT_COLUMNS)


def large_trader_rows(p: DataFrame) -> DataFrame:
    rows = table_rows(ok_pages(p, LARGE_FEED))
    return rows.select(
        "payload_id",
        "request_date",
        "fetched_at",
        "row_no",
        *[strip_parentheses(_cell(i)).alias(n) for i, n in enumerate(LARGE_COLUMNS)],
    )


LARGE_OUTPUT = ["payload_id", "request_date", "row_no", *LARGE_COLUMNS]


def large_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    return large_trader_rows(pages(spark, data_dir)).select(*LARGE_OUTPUT)


def percent(col: Column) -> Column:
    """``52.1%`` as 52.1: one trailing percent sign removed, then read as a number."""
    return to_double(F.regexp_replace(col, "%$", ""), commas=False)


def large_traders_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = large_trader_rows(pages(spark, data_dir))
    out = []
    for n in LARGE_COLUMNS:
        if n in LARGE_LOTS:
            out.append(to_long(n).alias(n))
        elif n.endswith("_pct"):
            out.append(percent(F.col(n)).alias(n))
        else:
            out.append(F.col(n))
    return rows.select("payload_id", "request_date", "row_no", *out)


def wide_open_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per page and contract naming the main index future, investors pivoted wide."""
    rows = table_rows(ok_pages(pages(spark, data_dir), DAY_FEED)).select(
        "payload_id",
        "request_date",
        "row_no",
        _cell(1).alias("product_name"),
        _cell(2).alias("investor_type"),
        to_long(_cell(9)).alias("long_oi"),
        to_long(_cell(11)).alias("short_oi"),
    ).where(F.col("product_name").contains(MAIN_CONTRACT))
    out = []
    for who, name in ((FOREIGN, "foreign"), (TRUST, "trust"), (DEALER, "dealer")):
        pick = F.when(F.col("investor_type") == F.lit(who), F.col("row_no"))
        out.append(F.max_by("long_oi", pick).alias(f"{name}_long_oi"))
        out.append(F.max_by("short_oi", pick).alias(f"{name}_short_oi"))
    return rows.groupBy("payload_id", "request_date", "product_name").agg(*out)


def find_position_table(
    spark: SparkSession,
    data_dir: str,
    keywords: tuple[str, ...] = (PRODUCT_MARKER, "身份別"),
    skip_rows: int = 2,
    min_cells: int = 9,
) -> DataFrame:
    """Rows of the first table holding all keywords, without span expansion, per page."""
    p = pages(spark, data_dir).where(F.col("body").isNotNull())
    found = p.select(
        "payload_id",
        "feed",
        keyword_table_rows("body", keywords, skip_rows, min_cells).alias("rows"),
    )
    return found.select(
        "payload_id", "feed", F.posexplode("rows").alias("row_no", "cells")
    ).withColumn("row_no", (F.col("row_no") + 1).cast("int"))


def page_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and date: ok fetches, distinct bodies among them, first/last fetch, failures."""
    c = classified(pages(spark, data_dir)).withColumn(
        "request_date", parse_slash_date("query_date")
    )
    ok = c.where(F.col("status") == F.lit("ok")).groupBy("feed", "request_date").agg(
        F.count("*").alias("ok_fetches"),
        F.count_distinct(F.sha2(F.col("body"), 256)).alias("versions"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )
    failed = c.where(F.col("status") == F.lit("failed")).groupBy("feed", "request_date").agg(
        F.count("*").alias("failed")
    )
    return ok.join(failed, ["feed", "request_date"], "left").select(
        "feed",
        "request_date",
        "ok_fetches",
        "versions",
        "first_fetched",
        "last_fetched",
        F.coalesce("failed", F.lit(0)).cast("long").alias("failed"),
    )


def pick_page(rows: DataFrame, last: bool) -> DataFrame:
    """Rows of one page per request date: fetched first (ties: smaller id) or last (larger id).

    The winner is found by an aggregate over pages, then rows are semi-joined to it.
    """
    order = F.struct(F.col("fetched_at"), F.col("payload_id"))
    if last:
        w = rows.groupBy("request_date").agg(F.max(order).getField("payload_id").alias("payload_id"))
    else:
        w = rows.groupBy("request_date").agg(F.min(order).getField("payload_id").alias("payload_id"))
    return rows.join(w, ["request_date", "payload_id"], "left_semi")


def one_row_per_pair(rows: DataFrame, values: list[str]) -> DataFrame:
    """Within a page, one row per product and investor: the larger ``row_no`` wins."""
    keys = ["payload_id", "request_date", "product_name", "investor_type"]
    agg = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("row_no")).alias("v"))
    return agg.select(*keys, *[F.col("v").getField(v).alias(v) for v in values])


def positions_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day positions per date from the page fetched last; junk cells stay null."""
    rows = pick_page(day_positions(pages(spark, data_dir)), last=True)
    one = one_row_per_pair(rows, MEASURES)
    return one.select(
        F.col("request_date").alias("date"),
        "product_name",
        "investor_type",
        *MEASURES,
        "payload_id",
    )


def large_trader_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large-trader rows per date from the page fetched last."""
    rows = pick_page(large_trader_rows(pages(spark, data_dir)), last=True)
    return rows.select(
        F.col("request_date").alias("date"), "row_no", *LARGE_COLUMNS, "payload_id"
    )


def revised_position_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures that differ between the first and last ok fetch of a date."""
    p = pages(spark, data_dir)
    okp = ok_pages(p, DAY_FEED).select("payload_id", "request_date", "fetched_at")
    order = F.struct(F.col("fetched_at"), F.col("payload_id"))
    ends = okp.groupBy("request_date").agg(
        F.min(order).getField("payload_id").alias("first_id"),
        F.max(order).getField("payload_id").alias("last_id"),
        F.count("*").alias("n"),
    ).where(F.col("n") > 1)
    rows = one_row_per_pair(day_positions(p), MEASURES)
    first = rows.join(
        ends.select("request_date", F.col("first_id").alias("payload_id")),
        ["request_date", "payload_id"],
        "left_semi",
    )
    last = rows.join(
        ends.select("request_date", F.col("last_id").alias("payload_id")),
        ["request_date", "payload_id"],
        "left_semi",
    )
    keys = ["request_date", "product_name", "investor_type"]
    stack = ", ".join(f"'{m}', `{m}`" for m in MEASURES)
    longf = first.select(*keys, F.expr(f"stack({len(MEASURES)}, {stack}) as (measure, first_value)"))
    longl = last.select(*keys, F.expr(f"stack({len(MEASURES)}, {stack}) as (measure, last_value)"))
    both = longf.join(longl, [*keys, "measure"], "full")
    return both.where(~F.col("first_value").eqNullSafe(F.col("last_value"))).select(
        *keys, "measure", "first_value", "last_value"
    )


def first_day_positions(p: DataFrame) -> DataFrame:
    """Day positions per date from the first-fetched page having rows."""
    return one_row_per_pair(pick_page(day_positions(p), last=False), MEASURES)


def foreign_oi_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of net open interest per product and investor type.

    The window runs over one row per date for each product and investor pair.
    """
    rows = first_day_positions(pages(spark, data_dir)).select(
        F.col("request_date").alias("date"), "product_name", "investor_type", "net_oi_lots"
    )
    w = Window.partitionBy("product_name", "investor_type").orderBy("date")
    return rows.withColumn("change", F.col("net_oi_lots") - F.lag("net_oi_lots").over(w))


def positions_vs_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign net open interest in the main index future next to the index close."""
    from tickframe.plans.feeds import index_history_merged

    first = first_day_positions(pages(spark, data_dir))
    dates = first.select(F.col("request_date").alias("date")).distinct()
    foreign = first.where(
        (F.col("product_name") == F.lit(MAIN_CONTRACT)) & (F.col("investor_type") == F.lit(FOREIGN))
    ).select(F.col("request_date").alias("date"), F.col("net_oi_lots").alias("foreign_net_oi"))
    pos = dates.join(foreign, "date", "left")
    idx = index_history_merged(spark, data_dir).select("date", "close", "tri_close")
    return pos.join(idx, "date", "full").select("date", "foreign_net_oi", "close", "tri_close")


# Status of every page before parsing, in DuckDB SQL.
CLASSIFY_PAGES_SQL = """
SELECT payload_id, feed,
       CASE WHEN http_status <> 200 OR body IS NULL THEN 'failed'
            WHEN NOT (contains(body, '日期')
                      AND contains(body, CASE WHEN feed = 'largeTraderFutQry' THEN '契約名稱'
                                              ELSE '商品' END)) THEN 'unexpected'
            WHEN contains(body, '查無資料') THEN 'no_data'
            ELSE 'ok' END AS status
FROM report_pages
"""
