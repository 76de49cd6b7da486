"""Bar jobs over the landed trade archives.

The flagship answers "what were the front-month one-minute bars of each trading day?":
keep TX outright trades, choose each archive's front month, reject archives whose kept
lines hold a malformed time, and aggregate one-minute OHLC bars labelled with the bar
end. The other jobs vary the width, the products, the label or the gap handling.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions import seconds_to_timestamp
from tickframe.operators.bars import (
    bucket_bars,
    bucket_start,
    front_month_bars,
    label,
    ohlc_columns,
    order_key,
)
from tickframe.operators.ticks import (
    MAIN_PRODUCT,
    outright_candidates,
    typed_ticks,
)
from tickframe.sinks.bar_table import BarTable
from tickframe.sources.tables import TICK_LINES, read_table
from tickframe.workspace import job_dir

MINUTE = 60
HOUR = 3600

# Typed trade lines in DuckDB SQL, the shared first step of the statements below.
TYPED_TICKS_SQL = """
typed AS (
  SELECT line_id, archive, line_no, trade_date AS raw_trade_date,
         CAST(strptime(regexp_extract(archive, '([0-9]{4}_[0-9]{2}_[0-9]{2})', 1), '%Y_%m_%d') AS DATE)
           AS archive_date,
         trim(product) AS product, trim(expiry) AS expiry,
         CASE WHEN regexp_matches(trade_date, '^[0-9]{8}$')
                   AND regexp_matches(trade_time, '^[0-9]{1,6}$')
              THEN try_strptime(trade_date || lpad(trade_time, 6, '0'), '%Y%m%d%H%M%S') END AS ts,
         TRY_CAST(price AS DOUBLE) AS price,
         TRY_CAST(volume AS BIGINT) AS volume,
         expiry LIKE '%/%' AS is_spread,
         coalesce(auction = '*', false) AS is_auction
  FROM tick_lines
)"""

# Front-month lines per archive (and product when KEYS says so) in DuckDB SQL.
FRONT_LINES_SQL = """
cand AS (
  SELECT *, TRY_CAST(expiry AS BIGINT) AS expiry_num FROM typed
  WHERE product IS NOT NULL AND expiry NOT LIKE '%/%' AND regexp_matches(expiry, '^[0-9]+$')
), front AS (
  SELECT archive_date, product, min(expiry_num) AS fnum FROM cand GROUP BY archive_date, product
), kept AS (
  SELECT cand.* FROM cand JOIN front USING (archive_date, product) WHERE cand.expiry_num = front.fnum
), accepted AS (
  SELECT archive_date, product FROM kept GROUP BY archive_date, product HAVING count(*) = count(ts)
)"""


def _bars_sql(unit: str, tx_only: bool) -> str:
    where = "WHERE product = 'TX'" if tx_only else ""
    product = "" if tx_only else "kept.product, "
    return f"""
WITH {TYPED_TICKS_SQL.strip()}, {FRONT_LINES_SQL.strip()}
SELECT kept.archive_date, {product}
       date_trunc('{unit}', ts) + INTERVAL 1 {unit} AS bar_end,
       first(price ORDER BY ts, line_no) FILTER (WHERE price IS NOT NULL) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, line_no) FILTER (WHERE price IS NOT NULL) AS close
FROM kept JOIN accepted USING (archive_date, product)
{where}
GROUP BY kept.archive_date, kept.product, date_trunc('{unit}', ts)
HAVING count(price) > 0
"""


# Front-month TX one-minute bars labelled with the bar end, in DuckDB SQL.
FRONT_MONTH_MINUTE_BARS_SQL = _bars_sql("minute", tx_only=True)
# The same bars one hour wide.
FRONT_MONTH_HOURLY_BARS_SQL = _bars_sql("hour", tx_only=True)
# Front-month minute bars of every product, each product with its own front month.
ALL_PRODUCT_MINUTE_BARS_SQL = _bars_sql("minute", tx_only=False)

# Start-labelled minute bars per product and expiry, open and close in file order.
FLOOR_BARS_SQL = f"""
WITH {TYPED_TICKS_SQL.strip()}
SELECT archive_date, product, expiry, date_trunc('minute', ts) AS bar_start,
       first(price ORDER BY line_no) FILTER (WHERE price IS NOT NULL) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY line_no) FILTER (WHERE price IS NOT NULL) AS close,
       count(DISTINCT line_id) AS trades
FROM typed
WHERE ts IS NOT NULL AND product IS NOT NULL AND expiry IS NOT NULL
GROUP BY archive_date, product, expiry, date_trunc('minute', ts)
"""

# Night and day session OHLC of the front-month TX contract, malformed times left out.
SESSION_BARS_SQL = f"""
WITH {TYPED_TICKS_SQL.strip()}, {FRONT_LINES_SQL.strip()}
SELECT archive_date,
       CASE WHEN CAST(ts AS TIME) >= TIME '15:00:00' OR CAST(ts AS TIME) < TIME '05:00:01'
            THEN 'night' ELSE 'day' END AS session,
       first(price ORDER BY ts, line_no) FILTER (WHERE price IS NOT NULL) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, line_no) FILTER (WHERE price IS NOT NULL) AS close,
       count(DISTINCT line_id) FILTER (WHERE price IS NOT NULL) AS trades
FROM kept WHERE product = 'TX' AND ts IS NOT NULL
GROUP BY 1, 2 HAVING count(price) > 0
"""

# Every minute from each archive's first to last front-month TX trade, malformed times
# left out, empty minutes null, in DuckDB SQL.
DENSE_MINUTE_BARS_SQL = f"""
WITH {TYPED_TICKS_SQL.strip()}, {FRONT_LINES_SQL.strip()},
b AS (
  SELECT archive_date, date_trunc('minute', ts) AS m,
         first(price ORDER BY ts, line_no) FILTER (WHERE price IS NOT NULL) AS open,
         max(price) AS high, min(price) AS low,
         last(price ORDER BY ts, line_no) FILTER (WHERE price IS NOT NULL) AS close
  FROM kept WHERE product = 'TX' AND ts IS NOT NULL GROUP BY 1, 2
), span AS (SELECT archive_date, min(m) AS lo, max(m) AS hi FROM b GROUP BY 1),
g AS (
  SELECT archive_date, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS m FROM span
)
SELECT g.archive_date, g.m, b.open, b.high, b.low, b.close
FROM g LEFT JOIN b ON g.archive_date = b.archive_date AND g.m = b.m
"""

# Last front-month price per archive of TX, MTX and TMF, and whether the contract rolled
# since the product's previous archive, in DuckDB SQL.
CONTINUOUS_FRONT_SERIES_SQL = f"""
WITH {TYPED_TICKS_SQL.strip()}, {FRONT_LINES_SQL.strip()},
l AS (
  SELECT archive_date, product, any_value(expiry) AS front_expiry,
         arg_max(price, (ts, line_no)) AS last_price
  FROM kept
  WHERE product IN ('TX', 'MTX', 'TMF') AND ts IS NOT NULL AND price IS NOT NULL
  GROUP BY 1, 2
)
SELECT archive_date, product, front_expiry, last_price,
       lag(front_expiry) OVER (PARTITION BY product ORDER BY archive_date) <> front_expiry
FROM l
"""


def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trade lines of every landed archive."""
    return typed_ticks(read_table(spark, data_dir, TICK_LINES))


def bars_from_ticks(
    t: DataFrame, width_seconds: int = MINUTE, symbols: tuple[str, ...] = (MAIN_PRODUCT,)
) -> DataFrame:
    """Front-month bars labelled with the bar end, from typed ticks."""
    bars = front_month_bars(t, ["archive_date"], width_seconds, symbols)
    return bars.select(
        "archive_date",
        label(F.col("bucket"), width_seconds, end=True).alias("bar_end"),
        "open",
        "high",
        "low",
        "close",
    )


def ticks_to_bars(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Front-month TX one-minute bars per archive, labelled with the bar end.

    One aggregate over the lines gives the bars, a text file per archive date below
    ``folder`` (a new one where none is given) and the report of rejected archives.
    """
    table = BarTable(folder or f"{job_dir(spark, 'ticks_to_bars', data_dir)}/{uuid.uuid4().hex}")
    table.publish(spark, table.add(ticks(spark, data_dir)))
    return table.bars(spark)


def hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same bars one clock hour wide."""
    return bars_from_ticks(ticks(spark, data_dir), HOUR)


def bars_all_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Front-month end-labelled minute bars for every product, each with its own front month."""
    keys = ["archive_date", "product"]
    bars = front_month_bars(ticks(spark, data_dir), keys, MINUTE, products=None)
    return bars.select(
        *keys,
        label(F.col("bucket"), MINUTE, end=True).alias("bar_end"),
        "open",
        "high",
        "low",
        "close",
    )


def ticks_dense_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every minute from an archive's first to last front-month trade; empty minutes null.

    Lines with a malformed time are left out rather than rejecting the archive. The
    minute grid is generated per archive from its first and last minute and joined to
    the observed bars; nothing is carried forward.
    """
    bars = front_month_bars(
        ticks(spark, data_dir),
        ["archive_date"],
        MINUTE,
        (MAIN_PRODUCT,),
        reject_malformed=False,
        keep_empty=True,
    )
    span = bars.groupBy("archive_date").agg(
        F.min("bucket").alias("first"), F.max("bucket").alias("last")
    )
    grid = span.select(
        "archive_date",
        F.explode(F.sequence("first", "last", F.lit(MINUTE).cast("long"))).alias("bucket"),
    )
    return grid.join(
        bars.select("archive_date", "bucket", "open", "high", "low", "close"),
        ["archive_date", "bucket"],
        "left",
    ).select(
        "archive_date",
        seconds_to_timestamp(F.col("bucket")).alias("bar_start"),
        "open",
        "high",
        "low",
        "close",
    )


def ticks_floor_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start-labelled minute bars for every product and expiry, open and close in file order."""
    t = ticks(spark, data_dir).where(
        F.col("ts_sec").isNotNull()
        & F.col("product").isNotNull()
        & F.col("expiry").isNotNull()
    )
    keys = ["archive_date", "product", "expiry"]
    bars = bucket_bars(t, keys, MINUTE, file_order=True, count_trades=True)
    return bars.select(
        *keys,
        seconds_to_timestamp(F.col("bucket")).alias("bar_start"),
        "open",
        "high",
        "low",
        "close",
        "trades",
    )


def session_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Night-session and day-session OHLC of the front-month TX contract per archive.

    Night is 15:00:00 onwards or before 05:00:01. Lines with a malformed time are left
    out. One scan: TX outright lines are made distinct by ``line_id`` (copies are equal;
    only the trade count needs this), minute bars are aggregated per archive, expiry and
    session, and rolled up into sessions: a session opens with the open of its earliest
    minute holding a price and closes with the close of its latest one. The front
    expiry, decided over every outright TX line, is then picked from that small table.
    """
    from pyspark.sql import Window

    cand = outright_candidates(ticks(spark, data_dir), (MAIN_PRODUCT,))
    tod = F.col("ts_sec") % F.lit(86400)
    night = (tod >= F.lit(15 * 3600)) | (tod < F.lit(5 * 3600 + 1))
    session = F.when(F.col("ts_sec").isNotNull(), F.when(night, F.lit("night")).otherwise(F.lit("day")))
    lines = cand.select(
        "line_id", "archive_date", "expiry_num", "ts_sec", "line_no", "price",
        session.alias("session"),
    ).dropDuplicates(["line_id"])
    keys = ["archive_date", "expiry_num", "session"]
    bucket = bucket_start(F.col("ts_sec"), MINUTE)
    key = order_key(F.col("ts_sec") - bucket, F.col("line_no"), F.col("price"))
    minute = lines.groupBy(*keys, bucket.alias("bucket")).agg(
        *ohlc_columns(F.col("price"), key), F.count("price").alias("trades")
    )
    priced = F.when(F.col("open").isNotNull(), F.col("bucket"))
    per_session = minute.groupBy(*keys).agg(
        F.min_by("open", priced).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", priced).alias("close"),
        F.sum("trades").alias("trades"),
    )
    front = F.min("expiry_num").over(Window.partitionBy("archive_date"))
    return (
        per_session.withColumn("is_front", F.col("expiry_num") == front)
        .where(F.col("is_front") & F.col("session").isNotNull() & (F.col("trades") > 0))
        .select("archive_date", "session", "open", "high", "low", "close", "trades")
    )


def front_last_prices(ticks: DataFrame, products: tuple[str, ...] | None) -> DataFrame:
    """Last front-month price per archive and product, with the contract it belongs to.

    One pass: each archive, product and expiry keeps the close of its minutes and then the
    close of its latest priced minute; the front expiry, decided over all outright lines, is
    picked from that small table.
    """
    from pyspark.sql import Window

    keys = ["archive_date", "product", "expiry_num"]
    bucket = bucket_start(F.col("ts_sec"), MINUTE)
    key = order_key(F.col("ts_sec") - bucket, F.col("line_no"), F.col("price"))
    minute = outright_candidates(ticks, products).groupBy(*keys, bucket.alias("bucket")).agg(
        F.max_by("price", key).alias("close"), F.min("expiry").alias("expiry")
    )
    per_expiry = minute.groupBy(*keys).agg(
        F.min("expiry").alias("expiry"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("bucket"))).alias("last_price")
    )
    front = F.min("expiry_num").over(Window.partitionBy("archive_date", "product"))
    return (
        per_expiry.withColumn("is_front", F.col("expiry_num") == front)
        .where(F.col("is_front") & F.col("last_price").isNotNull())
        .drop("is_front")
    )


def continuous_front_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last front-month price per archive for TX, MTX and TMF, and where the contract rolls.

    ``rolled`` compares with the product's previous archive in this output; that window runs
    over one row per archive and product, never over trade lines.
    """
    from pyspark.sql import Window

    last = front_last_prices(ticks(spark, data_dir), ("TX", "MTX", "TMF"))
    prev = F.lag("expiry_num").over(Window.partitionBy("product").orderBy("archive_date"))
    return last.select(
        "archive_date",
        "product",
        F.col("expiry").alias("front_expiry"),
        "last_price",
        F.when(prev.isNull(), F.lit(None).cast("boolean")).otherwise(prev != F.col("expiry_num")).alias("rolled"),
    )


def futures_basis_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted archive the front expiry and its last day-session price (08:45-13:45).

    One scan: per archive and TX expiry, whether a line has a malformed time and the
    last in-session price; the front expiry is then picked from that small table and
    kept only when none of its lines has a malformed time.
    """
    from pyspark.sql import Window

    keys = ["archive_date", "expiry_num"]
    cand = outright_candidates(ticks(spark, data_dir), (MAIN_PRODUCT,))
    day_start = F.unix_date("archive_date").cast("long") * F.lit(86400)
    offset = F.col("ts_sec") - day_start
    in_session = (offset >= F.lit(8 * 3600 + 45 * 60)) & (offset <= F.lit(13 * 3600 + 45 * 60))
    key = order_key(offset, F.col("line_no"), F.when(in_session, F.col("price")))
    per_expiry = cand.groupBy(*keys).agg(
        F.min("expiry").alias("expiry"),
        F.max(F.col("ts_sec").isNull()).alias("bad"),
        F.max_by("price", key).alias("tx_close"),
    )
    front = F.min("expiry_num").over(Window.partitionBy("archive_date"))
    return (
        per_expiry.withColumn("is_front", F.col("expiry_num") == front)
        .where(F.col("is_front") & ~F.col("bad") & F.col("tx_close").isNotNull())
        .select("archive_date", F.col("expiry").alias("front_expiry"), "tx_close")
    )


__all__ = [
    "bars_all_products",
    "bars_from_ticks",
    "continuous_front_series",
    "futures_basis_inputs",
    "hourly_bars",
    "ohlc_columns",
    "session_bars",
    "ticks",
    "ticks_dense_bars",
    "ticks_floor_bars",
    "ticks_to_bars",
]


def bar_text_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the bars of each archive date as a charting text file and return the files.

    A rerun into the same ``folder`` overwrites the files of the same dates.
    """
    folder = folder or job_dir(spark, "bar_text_files", data_dir)
    ticks_to_bars(spark, data_dir, folder)
    return BarTable(folder).files(spark)


def resume_bar_backfill(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Backfill bar files, skipping archives that an earlier run already finished.

    A file only appears under its final name once complete, so a present file marks a
    finished archive, and so does a reported rejection. The lines of finished archives are
    dropped before anything is computed from them. Returns every file at the end.
    """
    table = BarTable(folder or job_dir(spark, "bar_backfill", data_dir))
    finished = table.finished(spark)
    left = ticks(spark, data_dir).where(F.col("archive_date").isNotNull())
    if finished:
        left = left.where(~F.col("archive_date").isin(finished))
    table.publish(spark, table.add(left))
    return table.files(spark)
