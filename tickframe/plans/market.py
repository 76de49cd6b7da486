"""Jobs joining the futures trades with the index feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.plans.bars import FRONT_LINES_SQL, TYPED_TICKS_SQL, futures_basis_inputs
from tickframe.plans.feeds import INDEX_HISTORY_MERGED_SQL, index_history_merged


def futures_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last day-session front-month TX price minus the index close, per trading day."""
    tx = futures_basis_inputs(spark, data_dir).withColumnRenamed("archive_date", "date")
    idx = index_history_merged(spark, data_dir).select(
        "date", F.col("close").alias("index_close")
    ).where(F.col("index_close").isNotNull())
    return tx.join(idx, "date").select(
        "date",
        "front_expiry",
        "tx_close",
        "index_close",
        (F.col("tx_close") - F.col("index_close")).alias("basis"),
    )


# Last day-session price of accepted front-month TX archives minus the index close,
# in DuckDB SQL.
FUTURES_BASIS_SQL = f"""
WITH {TYPED_TICKS_SQL.strip()}, {FRONT_LINES_SQL.strip()},
tx AS (
  SELECT kept.archive_date, any_value(expiry) AS front_expiry,
         arg_max(price, (ts, line_no)) FILTER (
           WHERE price IS NOT NULL AND CAST(ts AS DATE) = kept.archive_date
             AND CAST(ts AS TIME) BETWEEN TIME '08:45:00' AND TIME '13:45:00'
         ) AS tx_close
  FROM kept JOIN accepted USING (archive_date, product)
  WHERE product = 'TX' GROUP BY 1
), ix AS ({INDEX_HISTORY_MERGED_SQL})
SELECT tx.archive_date, front_expiry, tx_close, ix.close, tx_close - ix.close
FROM tx JOIN ix ON tx.archive_date = ix.date
WHERE tx_close IS NOT NULL AND ix.close IS NOT NULL
"""
