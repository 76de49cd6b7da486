"""How prices, volatility and the collected indicators move together.

Windows run over one row per day, over the minutes of one archive or over the days of one
product; trade lines are only aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.operators.bars import front_month_bars
from tickframe.operators.ticks import MAIN_PRODUCT
from tickframe.plans.backtest import trading_days
from tickframe.plans.bars import MINUTE, front_last_prices, ticks
from tickframe.plans.daily import daily_market_table
from tickframe.plans.volatility import volatility_history
from tickframe.workspace import checkpointed

TRADING_DAYS_A_YEAR = 252
INDICATORS = ("foreign_net_oi", "top10_net_oi", "institutional_net", "vix", "put_call_ratio")
HORIZONS = (1, 5, 20)


def correlation(a: str, b: str) -> Column:
    """Pearson's correlation, null where either side never changes."""
    varies = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    # the built-in function divides by zero where nothing varies
    value = F.covar_pop(a, b) / (F.stddev_pop(a) * F.stddev_pop(b))
    return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value)))


def daily_variances(bars: DataFrame) -> DataFrame:
    """Per archive date the sum of squared log changes between neighbouring bars."""
    before = F.lag("close").over(Window.partitionBy("archive_date").orderBy("bucket"))
    pairs = bars.select("archive_date", "close", before.alias("before")).where("close > 0 and before > 0")
    change = F.log(F.col("close") / F.col("before"))
    return pairs.groupBy(F.col("archive_date").alias("date")).agg(F.sum(change * change).alias("variance"))


def compare_volatility(implied: DataFrame, variances: DataFrame, days: int) -> DataFrame:
    """Implied volatility beside that of the same date and of the next ``days`` traded dates."""
    yearly = lambda variance: 100 * F.sqrt(TRADING_DAYS_A_YEAR * variance)
    ahead = Window.orderBy("date").rowsBetween(0, days - 1)
    following = variances.where(F.col("date").isNotNull()).select(
        F.row_number().over(Window.orderBy("date")).cast("bigint").alias("next"),
        F.when(F.count("*").over(ahead) == days, F.avg("variance").over(ahead)).alias("mean"),
    )
    line = implied.join(variances, "date", "full")
    so_far = Window.orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    dated = line.withColumn("next", F.count("variance").over(so_far) + 1).where(F.col("asked"))
    realized_next = yearly(F.col("mean"))
    return dated.join(following, "next", "left").select(
        "date",
        "vix",
        yearly(F.col("variance")).alias("realized"),
        realized_next.alias("realized_next"),
        (F.col("vix") - realized_next).alias("premium"),
    )


def implied_vs_realized_volatility(spark: SparkSession, data_dir: str, days: int = 21) -> DataFrame:
    """The option volatility index of each day, and how much the TX future then really moved."""
    bars = front_month_bars(ticks(spark, data_dir), ["archive_date"], MINUTE, (MAIN_PRODUCT,))
    implied = volatility_history(spark, data_dir).select("date", "vix", F.lit(True).alias("asked"))
    return compare_volatility(implied, checkpointed(daily_variances(bars)), days)


def product_returns(last: DataFrame, days: DataFrame) -> DataFrame:
    """Change of each product's last price since the archive just before, within one contract."""
    numbered = days.select(F.col("date").alias("archive_date"), F.row_number().over(Window.orderBy("date")).alias("day"))
    own = Window.partitionBy("product").orderBy("day")
    before = {c: F.lag(c).over(own) for c in ("day", "expiry_num", "last_price")}
    rows = last.join(numbered, "archive_date").withColumns({f"{c}_before": lag for c, lag in before.items()})
    return rows.where(
        (F.col("day") == F.col("day_before") + 1)
        & (F.col("expiry_num") == F.col("expiry_num_before"))
        & (F.col("last_price") > 0)
        & (F.col("last_price_before") > 0)
    ).select("archive_date", "product", (F.col("last_price") / F.col("last_price_before") - 1).alias("change"))


def index_hedge_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly every futures product moves with the TX future.

    ``beta`` is the share of TX that offsets a position in the product. A change of contract is
    no move.
    """
    last = front_last_prices(ticks(spark, data_dir), None)
    changes = checkpointed(product_returns(last, trading_days(spark, data_dir)))
    index = changes.where(F.col("product") == MAIN_PRODUCT).select("archive_date", F.col("change").alias("index_change"))
    moved = F.min("index_change") < F.max("index_change")
    return changes.join(index, "archive_date").groupBy("product").agg(
        F.count("*").alias("days"),
        F.when(moved, F.covar_pop("change", "index_change") / F.var_pop("index_change")).alias("beta"),
        correlation("change", "index_change").alias("correlation"),
    )


def lead_correlations(table: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Correlation of each indicator with the index return over the days that follow."""
    by_date = Window.orderBy("date")
    changes = [
        F.struct(F.lit(h).alias("horizon"), (F.lead("close", h).over(by_date) / F.col("close") - 1).alias("change"))
        for h in horizons
    ]
    values = [F.struct(F.lit(name).alias("indicator"), F.col(name).cast("double").alias("value")) for name in INDICATORS]
    rows = (
        table.where(F.col("close") > 0)
        .select(F.array(*changes).alias("changes"), F.array(*values).alias("values"))
        .select("values", F.inline("changes"))
        .select("horizon", "change", F.inline("values"))
    )
    pairs = rows.where(F.col("change").isNotNull() & F.col("value").isNotNull())
    found = pairs.groupBy("indicator", "horizon").agg(
        F.count("*").alias("days"), correlation("value", "change").alias("correlation")
    )
    every = table.sparkSession.createDataFrame(
        [(name, h) for name in INDICATORS for h in horizons], "indicator string, horizon int"
    )
    return every.join(found, ["indicator", "horizon"], "left").select(
        "indicator", "horizon", F.coalesce("days", F.lit(0)).cast("bigint").alias("days"), "correlation"
    )


def indicator_lead_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which collected indicators went along with the index moves of the following days."""
    return lead_correlations(checkpointed(daily_market_table(spark, data_dir)))
