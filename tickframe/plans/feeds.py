"""Jobs over the stock-exchange JSON feeds and the market-sentiment series.

Index prices (``MI_5MINS_HIST``) and the total-return index (``MFI94U``) arrive as one
payload per month with Republic of China dates; institution amounts (``BFI82U``) and
foreign investors' flows per security (``TWT38U``) as one payload per day; the put/call
ratio as a whole series per fetch. The same date is fetched many times, so the
history jobs keep, per date, the payload fetched last.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions import (
    epoch_ms_to_date,
    parse_ymd,
    roc_date,
    strip_commas,
    strip_ws,
    to_double,
    to_long,
)
from tickframe.sinks.files import has_data
from tickframe.sinks.stores import append_records
from tickframe.sources.json_payloads import (
    SERIES_SCHEMA,
    data_payloads,
    feed_payloads,
    last_row_per,
    latest_fetch_per,
    latest_payload_rows,
    series_payloads,
    strict_rows,
    with_data,
)
from tickframe.sources.tables import API_RESPONSES, read_table
from tickframe.workspace import checkpointed, job_dir

PRICE_FEED = "MI_5MINS_HIST"
RETURN_FEED = "MFI94U"
CASH_FEED = "BFI82U"
FOREIGN_FEED = "TWT38U"
PUT_CALL_FEED = "put_call_options"
# Label of the total row in the institution-amount table.
TOTAL_LABEL = "合計"

PRICE_COLUMNS = [
    ("date", roc_date),
    ("open", to_double),
    ("high", to_double),
    ("low", to_double),
    ("close", to_double),
]
RETURN_COLUMNS = [("date", roc_date), ("tri_close", to_double)]
FOREIGN_CELLS = ["marker", "security_id", "security_name", "buy_shares", "sell_shares", "net_shares"]


def api(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, API_RESPONSES)


def _daily_rows(responses: DataFrame, feed: str, columns) -> DataFrame:
    rows = strict_rows(data_payloads(responses, feed), columns)
    values = [name for name, _ in columns[1:]]
    last = last_row_per(rows, ["payload_id", "date"], [*values, "fetched_at", "query_key"])
    return last


def index_prices(responses: DataFrame) -> DataFrame:
    """Daily index OHLC per valid payload; a bad date or number rejects the payload."""
    return _daily_rows(responses, PRICE_FEED, PRICE_COLUMNS)


def total_return(responses: DataFrame) -> DataFrame:
    """Daily total-return close per valid payload."""
    return _daily_rows(responses, RETURN_FEED, RETURN_COLUMNS)


def index_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_prices(api(spark, data_dir)).select(
        "payload_id", "date", "open", "high", "low", "close"
    )


def total_return_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return total_return(api(spark, data_dir)).select("payload_id", "date", "tri_close")


def merged_index(responses: DataFrame) -> DataFrame:
    """One row per date: prices and total return, each from the last fetch holding the date."""
    prices = latest_fetch_per(index_prices(responses), ["date"], ["open", "high", "low", "close"])
    tri = latest_fetch_per(total_return(responses), ["date"], ["tri_close"])
    return prices.drop("payload_id").join(tri.drop("payload_id"), "date", "full").select(
        "date", "open", "high", "low", "close", "tri_close"
    )


def index_history_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_index(api(spark, data_dir))


def feed_months(responses: DataFrame) -> DataFrame:
    """Per requested month, how many payloads of each index feed gave rows, and loadability."""
    month = F.substring("query_key", 1, 6)
    both = responses.where(F.col("feed").isin(PRICE_FEED, RETURN_FEED))
    months = both.select(month.alias("month")).distinct()
    price = index_prices(responses).select(month.alias("month"), "payload_id").distinct()
    ret = total_return(responses).select(month.alias("month"), "payload_id").distinct()
    pc = price.groupBy("month").agg(F.count("*").alias("price_payloads"))
    rc = ret.groupBy("month").agg(F.count("*").alias("return_payloads"))
    return (
        months.join(pc, "month", "left")
        .join(rc, "month", "left")
        .select(
            "month",
            F.coalesce("price_payloads", F.lit(0)).alias("price_payloads"),
            F.coalesce("return_payloads", F.lit(0)).alias("return_payloads"),
        )
        .withColumn(
            "loadable", (F.col("price_payloads") > 0) & (F.col("return_payloads") > 0)
        )
    )


def require_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_months(api(spark, data_dir))


def loadable_index_rows(responses: DataFrame) -> DataFrame:
    """Merged daily index rows of months where both feeds delivered rows."""
    months = feed_months(responses).where("loadable").select("month")
    merged = merged_index(responses).withColumn("month", F.date_format("date", "yyyyMM"))
    return merged.join(months, "month", "left_semi").drop("month")


def index_row_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed index rows whose open, high, low and close are inconsistent."""
    d = index_daily(spark, data_dir)
    low_above = F.col("low") > F.col("high")
    open_out = (F.col("open") < F.col("low")) | (F.col("open") > F.col("high"))
    close_out = (F.col("close") < F.col("low")) | (F.col("close") > F.col("high"))
    problem = (
        F.when(low_above, F.lit("low_above_high"))
        .when(open_out, F.lit("open_outside"))
        .when(close_out, F.lit("close_outside"))
    )
    return d.withColumn("problem", problem).where(F.col("problem").isNotNull())


def _cash_rows(responses: DataFrame) -> DataFrame:
    p = data_payloads(responses, CASH_FEED)
    amounts = [("buy_amount", to_long), ("sell_amount", to_long), ("net_amount", to_long)]
    good = p.where(
        F.forall(
            "data",
            lambda r: to_long(F.get(r, 1)).isNotNull()
            & to_long(F.get(r, 2)).isNotNull()
            & to_long(F.get(r, 3)).isNotNull(),
        )
    )
    rows = good.select(
        "payload_id", "query_key", "fetched_at", F.posexplode("data").alias("pos", "cells")
    )
    return rows.select(
        "payload_id",
        parse_ymd("query_key").alias("date"),
        "fetched_at",
        "pos",
        F.get(F.col("cells"), 0).alias("institution"),
        *[
            parse(F.get(F.col("cells"), i + 1)).alias(name)
            for i, (name, parse) in enumerate(amounts)
        ],
    ).where(~F.col("institution").eqNullSafe(F.lit(TOTAL_LABEL)))


def institutional_cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cash_rows(api(spark, data_dir)).select(
        "payload_id", "date", "institution", "buy_amount", "sell_amount", "net_amount"
    )


def cash_flow_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date and institution, the amounts from the payload fetched last that holds them."""
    rows = _cash_rows(api(spark, data_dir))
    return latest_fetch_per(
        rows, ["date", "institution"], ["buy_amount", "sell_amount", "net_amount"]
    )


def _foreign_rows(responses: DataFrame) -> DataFrame:
    p = data_payloads(responses, FOREIGN_FEED)
    rows = p.select(
        "payload_id",
        "query_key",
        "fetched_at",
        F.posexplode("data").alias("pos", "cells"),
    )
    cells = [F.get(F.col("cells"), i).alias(n) for i, n in enumerate(FOREIGN_CELLS)]
    typed = rows.select(
        "payload_id", parse_ymd("query_key").alias("date"), "fetched_at", "pos", *cells
    )
    return typed.select(
        "payload_id",
        "date",
        "fetched_at",
        "pos",
        *[strip_commas(n).alias(n) for n in FOREIGN_CELLS],
        F.when(F.col("marker") == F.lit("*"), F.lit(1)).otherwise(F.lit(0)).alias("is_block_trade"),
    )


def foreign_stock_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign investors' shares per security and day, commas removed, values as text."""
    return _foreign_rows(api(spark, data_dir)).select(
        "payload_id", "date", *FOREIGN_CELLS, "is_block_trade"
    )


def _latest_foreign(responses: DataFrame) -> DataFrame:
    return latest_payload_rows(_foreign_rows(responses), "date")


def foreign_flows_top_net(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Per day, the securities foreign investors bought most, net, from the last fetch.

    The ranking window runs over one payload's rows per date, bounded by the number of
    listed securities.
    """
    rows = _latest_foreign(api(spark, data_dir)).withColumn(
        "net", to_long("net_shares", commas=False)
    ).where(F.col("net").isNotNull())
    w = Window.partitionBy("date").orderBy(F.col("net").desc(), F.col("security_id").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(
        "date",
        "rank",
        "security_id",
        strip_ws("security_name").alias("security_name"),
        F.col("net").alias("net_shares"),
    )


def foreign_flow_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and security, the flows of the payload fetched last, as whole numbers."""
    rows = _latest_foreign(api(spark, data_dir))
    last = last_row_per(
        rows,
        ["date", "security_id"],
        ["security_name", "buy_shares", "sell_shares", "net_shares", "is_block_trade", "payload_id"],
    )
    return last.select(
        "date",
        "security_id",
        "security_name",
        to_long("buy_shares", commas=False).alias("buy_shares"),
        to_long("sell_shares", commas=False).alias("sell_shares"),
        to_long("net_shares", commas=False).alias("net_shares"),
        "is_block_trade",
        "payload_id",
    )


def put_call_points(responses: DataFrame) -> DataFrame:
    """Dated ratio points per payload; within a payload the later point of a date wins."""
    p = series_payloads(responses, PUT_CALL_FEED)
    pts = p.select(
        "payload_id", "query_key", "fetched_at", F.posexplode("points").alias("pos", "pt")
    ).select(
        "payload_id",
        "fetched_at",
        "pos",
        epoch_ms_to_date(F.col("pt.x")).alias("date"),
        F.col("pt.y").cast("double").alias("ratio"),
    ).where(F.col("date").isNotNull())
    return last_row_per(pts, ["payload_id", "date"], ["ratio", "fetched_at"])


def put_call_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return put_call_points(api(spark, data_dir)).select("payload_id", "date", "ratio")


def put_call_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the ratio from the payload fetched last that holds it."""
    return latest_fetch_per(put_call_points(api(spark, data_dir)), ["date"], ["ratio"])


#: Cells that decide whether a payload is taken: position, name and parser by feed.
CHECKED_CELLS = {
    PRICE_FEED: [(i, name, parse) for i, (name, parse) in enumerate(PRICE_COLUMNS)],
    RETURN_FEED: [(i, name, parse) for i, (name, parse) in enumerate(RETURN_COLUMNS)],
    CASH_FEED: [(1, "buy_amount", to_long), (2, "sell_amount", to_long), (3, "net_amount", to_long)],
}
QUARANTINE_SCHEMA = "payload_id bigint, feed string, reason string"


def _distinct_dates(rows: Column, date_of: Callable[[Column], Column]) -> Column:
    return F.size(F.array_distinct(F.filter(F.transform(rows, date_of), lambda d: d.isNotNull())))


def checked_payloads(responses: DataFrame) -> DataFrame:
    """Status, number of rows and reason of rejection per payload, from its own parsed arrays."""
    is_feed = lambda name: F.col("feed").eqNullSafe(F.lit(name))
    series = F.from_json("body", SERIES_SCHEMA).getField("put_call_options").getField("data")
    parsed = with_data(responses).withColumns(
        {
            "points": F.when(is_feed(PUT_CALL_FEED), series),
            "has_points": F.get_json_object("body", "$.put_call_options.data").startswith("["),
        }
    )
    reason = F.lit("")
    for feed, cells in CHECKED_CELLS.items():
        bad = [
            F.when(F.exists("data", lambda r: parse(F.get(r, i)).isNull()), F.lit(name))
            for i, name, parse in cells
        ]
        reason = F.when(is_feed(feed), F.concat_ws(", ", *bad)).otherwise(reason)
    fetched = (F.col("http_status") == 200) & F.try_parse_json("body").isNotNull()
    has_array = F.when(is_feed(PUT_CALL_FEED), F.col("has_points")).otherwise(F.col("data").isNotNull())
    status = (
        F.when(~F.coalesce(fetched, F.lit(False)), "failed")
        .when(~F.coalesce(has_array, F.lit(False)), "no_data")
        .when(reason != "", "rejected")
        .otherwise("ok")
    )
    n = (
        F.when(is_feed(PUT_CALL_FEED), _distinct_dates(F.col("points"), lambda p: epoch_ms_to_date(p.x)))
        .when(is_feed(FOREIGN_FEED), F.size("data"))
        .when(
            is_feed(CASH_FEED),
            F.size(F.filter("data", lambda r: ~F.get(r, 0).eqNullSafe(F.lit(TOTAL_LABEL)))),
        )
        .when(is_feed(PRICE_FEED) | is_feed(RETURN_FEED), _distinct_dates(F.col("data"), lambda r: roc_date(F.get(r, 0))))
    )
    return parsed.select("payload_id", "feed", status.alias("status"), n.alias("n"), reason.alias("reason")).select(
        "payload_id",
        "feed",
        "status",
        F.when(F.col("status") == "ok", F.greatest("n", F.lit(0))).otherwise(0).cast("long").alias("rows"),
        F.when(F.col("status") == "rejected", F.concat(F.lit("unreadable "), "reason")).alias("reason"),
    )


def quarantined_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads that validation has set aside so far: id, feed and the columns it could not read."""
    path = f"{job_dir(spark, 'payload_quarantine', data_dir)}/payloads"
    if has_data(spark, path):
        return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
    return spark.createDataFrame([], QUARANTINE_SCHEMA)


def json_payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payload: failed, no data, rejected or ok, with the rows its feed's job returns.

    Rejected payloads are added to the quarantine with their reason, each of them once.
    The responses are scanned and parsed once for both.
    """
    checked = checkpointed(checked_payloads(api(spark, data_dir)))
    rejected = checked.where(F.col("status") == "rejected").select("payload_id", "feed", "reason").distinct()
    fresh = rejected.join(quarantined_payloads(spark, data_dir), "payload_id", "left_anti")
    append_records(fresh, f"{job_dir(spark, 'payload_quarantine', data_dir)}/payloads")
    return checked.drop("reason")


def _rows_sql(feed: str) -> str:
    return f"""
p0 AS (
  SELECT payload_id, fetched_at, query_key, body FROM api_responses
  WHERE feed = '{feed}' AND http_status = 200 AND body IS NOT NULL AND json_valid(body)
), p AS (
  SELECT payload_id, fetched_at, query_key,
         json_transform(body, '{{"data": [["VARCHAR"]]}}').data AS data FROM p0
), r AS (
  SELECT payload_id, fetched_at, query_key, unnest(data) AS cells,
         unnest(range(len(data))) AS pos
  FROM p WHERE data IS NOT NULL
)"""


def _roc_sql(cell: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({cell}), '^[0-9]{{1,3}}/[0-9]{{1,2}}/[0-9]{{1,2}}$') "
        f"THEN CAST(try_strptime(CAST(CAST(split_part(trim({cell}), '/', 1) AS INT) + 1911 AS VARCHAR)"
        f" || '-' || lpad(split_part(trim({cell}), '/', 2), 2, '0')"
        f" || '-' || lpad(split_part(trim({cell}), '/', 3), 2, '0'), '%Y-%m-%d') AS DATE) END"
    )


def _num_sql(cell: str, kind: str = "DOUBLE") -> str:
    return f"TRY_CAST(replace(trim({cell}), ',', '') AS {kind})"


# Daily index OHLC per valid payload, a bad cell rejecting the payload, in DuckDB SQL.
INDEX_DAILY_SQL = f"""
WITH {_rows_sql(PRICE_FEED).strip()},
t AS (
  SELECT payload_id, pos, {_roc_sql('cells[1]')} AS date,
         {_num_sql('cells[2]')} AS open, {_num_sql('cells[3]')} AS high,
         {_num_sql('cells[4]')} AS low, {_num_sql('cells[5]')} AS close
  FROM r
), bad AS (
  SELECT DISTINCT payload_id FROM t
  WHERE date IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
)
SELECT payload_id, date, arg_max(open, pos), arg_max(high, pos), arg_max(low, pos),
       arg_max(close, pos)
FROM t WHERE payload_id NOT IN (SELECT payload_id FROM bad)
GROUP BY payload_id, date
"""

# Daily total-return close per valid payload, in DuckDB SQL.
TOTAL_RETURN_INDEX_SQL = f"""
WITH {_rows_sql(RETURN_FEED).strip()},
t AS (
  SELECT payload_id, pos, {_roc_sql('cells[1]')} AS date, {_num_sql('cells[2]')} AS tri_close
  FROM r
), bad AS (SELECT DISTINCT payload_id FROM t WHERE date IS NULL OR tri_close IS NULL)
SELECT payload_id, date, arg_max(tri_close, pos)
FROM t WHERE payload_id NOT IN (SELECT payload_id FROM bad)
GROUP BY payload_id, date
"""

# Merged daily index: each side from the last fetch holding the date, full outer join.
INDEX_HISTORY_MERGED_SQL = f"""
WITH px AS ({INDEX_DAILY_SQL.replace('SELECT payload_id, date, arg_max(open, pos), arg_max(high, pos), arg_max(low, pos),', 'SELECT payload_id, any_value(fetched_at) AS fetched_at, date, arg_max(open, pos) AS open, arg_max(high, pos) AS high, arg_max(low, pos) AS low,').replace('       arg_max(close, pos)', '       arg_max(close, pos) AS close').replace('SELECT payload_id, pos, ', 'SELECT payload_id, fetched_at, pos, ')}),
tr AS ({TOTAL_RETURN_INDEX_SQL.replace('SELECT payload_id, date, arg_max(tri_close, pos)', 'SELECT payload_id, any_value(fetched_at) AS fetched_at, date, arg_max(tri_close, pos) AS tri_close').replace('SELECT payload_id, pos, ', 'SELECT payload_id, fetched_at, pos, ')}),
a AS (SELECT date, arg_max(open, (fetched_at, payload_id)) AS open,
             arg_max(high, (fetched_at, payload_id)) AS high,
             arg_max(low, (fetched_at, payload_id)) AS low,
             arg_max(close, (fetched_at, payload_id)) AS close FROM px GROUP BY date),
b AS (SELECT date, arg_max(tri_close, (fetched_at, payload_id)) AS tri_close FROM tr GROUP BY date)
SELECT coalesce(a.date, b.date) AS date, open, high, low, close, tri_close
FROM a FULL OUTER JOIN b ON a.date = b.date
"""

def _whole_sql(cell: str) -> str:
    return (
        f"CASE WHEN regexp_matches(replace(trim({cell}), ',', ''), '^[+-]?[0-9]+$') "
        f"THEN {_num_sql(cell, 'BIGINT')} END"
    )


# Typed institution rows of valid payloads (any bad amount rejects the payload), total row
# dropped, with fetch time and row position, in DuckDB SQL.
_CASH_ROWS_SQL = f"""
{_rows_sql(CASH_FEED).strip()},
t AS (
  SELECT payload_id, fetched_at, pos, CAST(strptime(query_key, '%Y%m%d') AS DATE) AS date,
         cells[1] AS institution, {_whole_sql('cells[2]')} AS buy_amount,
         {_whole_sql('cells[3]')} AS sell_amount, {_whole_sql('cells[4]')} AS net_amount
  FROM r
), bad AS (
  SELECT DISTINCT payload_id FROM t
  WHERE buy_amount IS NULL OR sell_amount IS NULL OR net_amount IS NULL
), cash AS (
  SELECT * FROM t
  WHERE payload_id NOT IN (SELECT payload_id FROM bad) AND institution IS DISTINCT FROM '{TOTAL_LABEL}'
)"""

# Daily amounts per institution, total row dropped, in DuckDB SQL.
INSTITUTIONAL_CASH_FLOWS_SQL = f"""
WITH {_CASH_ROWS_SQL.strip()}
SELECT payload_id, date, institution, buy_amount, sell_amount, net_amount FROM cash
"""

# Per date and institution, the amounts of the payload fetched last that holds them.
CASH_FLOW_HISTORY_SQL = f"""
WITH {_CASH_ROWS_SQL.strip()}
SELECT date, institution,
       arg_max(buy_amount, (fetched_at, payload_id, pos)),
       arg_max(sell_amount, (fetched_at, payload_id, pos)),
       arg_max(net_amount, (fetched_at, payload_id, pos)),
       arg_max(payload_id, (fetched_at, payload_id, pos))
FROM cash GROUP BY date, institution
"""

# Foreign investors' rows, commas removed from the six cells, block-trade flag.
FOREIGN_STOCK_FLOWS_SQL = f"""
WITH {_rows_sql(FOREIGN_FEED).strip()}
SELECT payload_id, CAST(strptime(query_key, '%Y%m%d') AS DATE),
       replace(cells[1], ',', ''), replace(cells[2], ',', ''), replace(cells[3], ',', ''),
       replace(cells[4], ',', ''), replace(cells[5], ',', ''), replace(cells[6], ',', ''),
       CASE WHEN cells[1] = '*' THEN 1 ELSE 0 END
FROM r
"""

# Dated put/call points per payload, the later point of a date winning.
PUT_CALL_RATIO_SQL = f"""
WITH p0 AS (
  SELECT payload_id, body FROM api_responses
  WHERE feed = '{PUT_CALL_FEED}' AND http_status = 200 AND body IS NOT NULL AND json_valid(body)
), p AS (
  SELECT payload_id,
         json_transform(body, '{{"put_call_options": {{"data": [{{"x": "DOUBLE", "y": "DOUBLE"}}]}}}}')
           .put_call_options.data AS pts
  FROM p0
), r AS (
  SELECT payload_id, unnest(pts) AS pt, unnest(range(len(pts))) AS pos FROM p WHERE pts IS NOT NULL
)
SELECT payload_id, CAST(make_timestamp(CAST(floor(pt.x / 86400000) * 86400000000 AS BIGINT)) AS DATE) AS date,
       arg_max(pt.y, pos)
FROM r WHERE pt.x IS NOT NULL GROUP BY payload_id, date
"""

# Foreign investors' rows of the payload fetched last for each date, in DuckDB SQL.
_LATEST_FOREIGN_SQL = f"""
{_rows_sql(FOREIGN_FEED).strip()},
f AS (
  SELECT payload_id, fetched_at, pos, CAST(strptime(query_key, '%Y%m%d') AS DATE) AS date,
         replace(cells[2], ',', '') AS security_id, replace(cells[3], ',', '') AS security_name,
         replace(cells[4], ',', '') AS buy_shares, replace(cells[5], ',', '') AS sell_shares,
         replace(cells[6], ',', '') AS net_shares,
         CASE WHEN cells[1] = '*' THEN 1 ELSE 0 END AS is_block_trade
  FROM r
), w AS (SELECT date, max((fetched_at, payload_id)) AS k FROM f GROUP BY date),
latest AS (
  SELECT f.* FROM f JOIN w ON f.date = w.date AND f.fetched_at = w.k[1] AND f.payload_id = w.k[2]
)"""

# Per date and security, the flows of the last fetch, as whole numbers.
FOREIGN_FLOW_HISTORY_SQL = f"""
WITH {_LATEST_FOREIGN_SQL.strip()},
d AS (
  SELECT date, security_id, arg_max(security_name, pos) AS security_name,
         arg_max(buy_shares, pos) AS buy_shares, arg_max(sell_shares, pos) AS sell_shares,
         arg_max(net_shares, pos) AS net_shares, arg_max(is_block_trade, pos) AS is_block_trade,
         arg_max(payload_id, pos) AS payload_id
  FROM latest GROUP BY date, security_id
)
SELECT date, security_id, security_name, {_whole_sql('buy_shares')}, {_whole_sql('sell_shares')},
       {_whole_sql('net_shares')}, is_block_trade, payload_id
FROM d
"""

# Per date, the ten largest net buys of the last fetch, ties by security id.
FOREIGN_FLOWS_TOP_NET_SQL = f"""
WITH {_LATEST_FOREIGN_SQL.strip()},
n AS (SELECT *, {_whole_sql('net_shares')} AS net FROM latest),
ranked AS (
  SELECT date, security_id, security_name, net,
         row_number() OVER (PARTITION BY date ORDER BY net DESC, security_id ASC) AS rank
  FROM n WHERE net IS NOT NULL
)
SELECT date, rank, security_id, trim(security_name), net FROM ranked WHERE rank <= 10
"""

# Per date, the put/call ratio of the payload fetched last that holds it.
PUT_CALL_HISTORY_SQL = f"""
WITH pc(payload_id, date, ratio) AS ({PUT_CALL_RATIO_SQL}),
f AS (SELECT payload_id, fetched_at FROM api_responses)
SELECT date, arg_max(ratio, (fetched_at, payload_id)), arg_max(payload_id, (fetched_at, payload_id))
FROM pc JOIN f USING (payload_id) GROUP BY date
"""

# Parsed index rows whose open, high, low and close disagree, in DuckDB SQL.
INDEX_ROW_CHECKS_SQL = f"""
WITH d(payload_id, date, open, high, low, close) AS ({INDEX_DAILY_SQL}),
c AS (
  SELECT *, CASE WHEN low > high THEN 'low_above_high'
                 WHEN open < low OR open > high THEN 'open_outside'
                 WHEN close < low OR close > high THEN 'close_outside' END AS problem
  FROM d
)
SELECT * FROM c WHERE problem IS NOT NULL
"""

# Per requested month, the index payloads of each feed that gave rows, in DuckDB SQL.
REQUIRE_BOTH_FEEDS_SQL = f"""
WITH px(payload_id, date, open, high, low, close) AS ({INDEX_DAILY_SQL}),
tr(payload_id, date, tri_close) AS ({TOTAL_RETURN_INDEX_SQL}),
m AS (
  SELECT payload_id, feed, left(query_key, 6) AS month FROM api_responses
  WHERE feed IN ('{PRICE_FEED}', '{RETURN_FEED}')
), c AS (
  SELECT month,
         count(DISTINCT CASE WHEN feed = '{PRICE_FEED}' AND payload_id IN (SELECT payload_id FROM px)
                             THEN payload_id END) AS price_payloads,
         count(DISTINCT CASE WHEN feed = '{RETURN_FEED}' AND payload_id IN (SELECT payload_id FROM tr)
                             THEN payload_id END) AS return_payloads
  FROM m GROUP BY month
)
SELECT month, price_payloads, return_payloads, price_payloads > 0 AND return_payloads > 0 FROM c
"""
