"""Jobs over the positional RPT form of the trade archives.

Each line is ``date,product,expiry,HHmmss,price,quantity,near,far,auction``; fields
are taken by position after stripping the line, with no quoting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions import strip_ws, tick_seconds, tick_timestamp, to_double, to_long
from tickframe.operators.bars import bucket_bars, front_month_bars, label
from tickframe.sources.tables import RPT_LINES, read_table

MINUTE = 60


def rpt_fields(lines: DataFrame) -> DataFrame:
    """Typed RPT trades: header skipped, six fields by position, missing fields null."""
    cells = F.split(strip_ws("line"), ",")
    date = F.get(cells, 0)
    time = F.when(F.get(cells, 3).rlike(r"^[0-9]{6}$"), F.get(cells, 3))
    return lines.where(F.col("line_no") > 0).select(
        "line_id",
        "archive",
        "line_no",
        strip_ws(F.get(cells, 1)).alias("product"),
        strip_ws(F.get(cells, 2)).alias("expiry"),
        tick_timestamp(date, time).alias("ts"),
        tick_seconds(date, time).alias("ts_sec"),
        to_double(F.get(cells, 4), commas=False).alias("price"),
        to_long(F.get(cells, 5), commas=False).alias("quantity"),
    )


def rpt_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return rpt_fields(read_table(spark, data_dir, RPT_LINES))


def parse_rpt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trades from the positional RPT lines."""
    return rpt_ticks(spark, data_dir).select(
        "line_id", "archive", "line_no", "product", "expiry", "ts", "price", "quantity"
    )


def rpt_to_bars(spark: SparkSession, data_dir: str, symbol: str = "TX") -> DataFrame:
    """Start-labelled minute bars of one product, all expiries mixed, open/close in file order.

    An archive where a kept line has an unreadable timestamp gives no bars.
    """
    t = rpt_ticks(spark, data_dir).where(F.col("product") == F.lit(symbol))
    bars = bucket_bars(t, ["archive"], MINUTE, file_order=True)
    rejected = bars.where(F.col("bad")).select("archive")
    start = label(F.col("bucket"), MINUTE, end=False).cast("string")
    return (
        bars.where(F.col("bucket").isNotNull())
        .join(rejected, "archive", "left_anti")
        .select(
            "archive",
            F.replace(F.substring(start, 1, 10), F.lit("-"), F.lit("/")).alias("bar_date"),
            F.concat(F.substring(start, 12, 2), F.substring(start, 15, 2)).alias("bar_time"),
            "open",
            "high",
            "low",
            "close",
        )
    )


def rpt_front_month_bars(spark: SparkSession, data_dir: str, symbol: str = "TX") -> DataFrame:
    """End-labelled front-month minute bars from RPT lines, by the flagship's rules."""
    bars = front_month_bars(rpt_ticks(spark, data_dir), ["archive"], MINUTE, (symbol,))
    return bars.select(
        "archive",
        label(F.col("bucket"), MINUTE, end=True).alias("bar_end"),
        "open",
        "high",
        "low",
        "close",
    )


# Typed RPT lines in DuckDB SQL: six comma fields of the stripped line, header skipped.
RPT_FIELDS_SQL = """
f AS (
  SELECT line_id, archive, line_no, string_split(trim(line, ' \t\r\n'), ',') AS c FROM rpt_lines
  WHERE line_no > 0
), typed AS (
  SELECT line_id, archive, line_no, trim(c[2]) AS product, trim(c[3]) AS expiry,
         CASE WHEN regexp_matches(c[1], '^[0-9]{8}$') AND regexp_matches(c[4], '^[0-9]{6}$')
              THEN try_strptime(c[1] || c[4], '%Y%m%d%H%M%S') END AS ts,
         TRY_CAST(trim(c[5]) AS DOUBLE) AS price,
         CASE WHEN regexp_matches(trim(c[6]), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(c[6]) AS BIGINT) END
           AS quantity
  FROM f
)"""

# Typed trades from the positional RPT lines.
PARSE_RPT_LINES_SQL = f"""
WITH {RPT_FIELDS_SQL.strip()}
SELECT line_id, archive, line_no, product, expiry, ts, price, quantity FROM typed
"""

# Start-labelled TX minute bars in file order, archives with an unreadable time dropped.
RPT_TO_BARS_SQL = f"""
WITH {RPT_FIELDS_SQL.strip()},
k AS (SELECT * FROM typed WHERE product = 'TX'),
ok AS (SELECT archive FROM k GROUP BY archive HAVING count(*) = count(ts))
SELECT archive, strftime(date_trunc('minute', ts), '%Y/%m/%d') AS bar_date,
       strftime(date_trunc('minute', ts), '%H%M') AS bar_time,
       first(price ORDER BY line_no) FILTER (WHERE price IS NOT NULL) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY line_no) FILTER (WHERE price IS NOT NULL) AS close
FROM k JOIN ok USING (archive)
GROUP BY archive, date_trunc('minute', ts)
"""

# End-labelled front-month TX minute bars from RPT lines, by the flagship's rules.
RPT_FRONT_MONTH_BARS_SQL = f"""
WITH {RPT_FIELDS_SQL.strip()},
c AS (SELECT *, TRY_CAST(expiry AS BIGINT) AS n FROM typed
      WHERE product = 'TX' AND expiry NOT LIKE '%/%' AND regexp_matches(expiry, '^[0-9]+$')),
fr AS (SELECT archive, min(n) AS n FROM c GROUP BY archive),
k AS (SELECT c.* FROM c JOIN fr USING (archive, n)),
ok AS (SELECT archive FROM k GROUP BY archive HAVING count(*) = count(ts))
SELECT archive, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS bar_end,
       first(price ORDER BY ts, line_no) FILTER (WHERE price IS NOT NULL) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, line_no) FILTER (WHERE price IS NOT NULL) AS close
FROM k JOIN ok USING (archive)
GROUP BY archive, date_trunc('minute', ts) HAVING count(price) > 0
"""
