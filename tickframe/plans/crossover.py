"""Moving-average crossover rules tested on the continuous minute bars.

All bars form one line, which is cut into chunks of fixed length. A chunk also gets the bars
before it that its longest mean needs, so no task ever sees the whole line. What a rule earns
in a chunk is merged afterwards from one row per chunk and rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.plans.backtest import back_adjusted_bars
from tickframe.workspace import checkpointed

FAST = (5, 10, 20, 30, 60)
SLOW = (60, 120, 240, 480, 1200)
CHUNK_BARS = 20_000
#: Prices are compared as whole numbers of this fraction, so that equal means are equal.
PRICE_UNITS = 1_000_000


def numbered_bars(bars: DataFrame) -> DataFrame:
    """Each bar's number from 1 over all archives, and its close in price units."""
    earlier = Window.orderBy("archive_date").rowsBetween(Window.unboundedPreceding, -1)
    counts = bars.groupBy("archive_date").agg(F.count("*").alias("bars"))
    before = counts.select("archive_date", F.coalesce(F.sum("bars").over(earlier), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("archive_date").orderBy("bar_end"))
    return (
        bars.select("archive_date", "close", own.alias("own"))
        .join(before, "archive_date")
        .select((F.col("before") + F.col("own")).alias("n"), F.round(F.col("close") * PRICE_UNITS).cast("bigint").alias("price"))
    )


def rule_positions(line: DataFrame, rules: list[tuple[int, int]], chunk_bars: int) -> DataFrame:
    """Per chunk, bar and rule: its position, and the price move up to the next bar.

    A chunk's rows start before its first own bar; ``own`` tells them apart.
    """
    reach = max(slow for _, slow in rules) + 1
    chunks = F.expr(f"sequence(greatest(n - 2, 0) div {chunk_bars}, (n - 1 + {reach}) div {chunk_bars})")
    by_bar = Window.partitionBy("chunk").orderBy("n")
    rows = line.select("n", "price", F.explode(chunks).alias("chunk")).withColumns(
        {"total": F.sum("price").over(by_bar), "move": F.coalesce(F.lead("price").over(by_bar) - F.col("price"), F.lit(0))}
    )
    lengths = sorted({length for rule in rules for length in rule})
    rows = rows.withColumns(
        {f"last{k}": F.col("total") - F.coalesce(F.lag("total", k).over(by_bar), F.lit(0)) for k in lengths}
    )
    position = lambda fast, slow: F.when(
        F.col("n") >= slow, F.signum(F.col(f"last{fast}") * slow - F.col(f"last{slow}") * fast).cast("int")
    ).otherwise(0)
    held = [
        F.struct(F.lit(fast).alias("fast"), F.lit(slow).alias("slow"), position(fast, slow).alias("position"))
        for fast, slow in rules
    ]
    first = F.col("chunk") * chunk_bars + 1
    # the bar before the first own one tells whether that one changes the position
    return rows.where(F.col("n").between(first - 1, first + chunk_bars - 1)).select(
        "chunk", "n", "move", (F.col("n") >= first).alias("own"), F.inline(F.array(*held))
    )


def sweep(
    bars: DataFrame, fast: tuple[int, ...] = FAST, slow: tuple[int, ...] = SLOW, chunk_bars: int = CHUNK_BARS
) -> DataFrame:
    """What every rule with its fast length below its slow one would have earned.

    ``bars`` has archive_date, bar_end and close. A rule is long while the mean of the last
    ``fast`` closes is above that of the last ``slow`` ones, short while below, and out of the
    market while they are equal or bars are too few. There are no costs.
    """
    rules = [(a, b) for a in fast for b in slow if a < b]
    by_bar = Window.partitionBy("chunk", "fast", "slow").orderBy("n")
    so_far = by_bar.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.coalesce(F.lag("position").over(by_bar), F.lit(0))
    gain = F.when(F.col("own"), F.col("position") * F.col("move")).otherwise(0)
    steps = (
        rule_positions(numbered_bars(bars), rules, chunk_bars)
        .withColumns({"changed": (F.col("position") != before) & F.col("own"), "earned": F.sum(gain).over(so_far), "gain": gain})
        .withColumn("highest", F.greatest(F.lit(0), F.max("earned").over(so_far)))
    )
    parts = steps.groupBy("fast", "slow", "chunk").agg(
        F.count_if("changed").alias("changes"),
        F.sum("gain").alias("gain"),
        F.max("highest").alias("highest"),
        F.min("earned").alias("lowest"),
        F.max(F.col("highest") - F.col("earned")).alias("fall"),
    )
    earlier = Window.partitionBy("fast", "slow").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    merged = (
        parts.withColumn("start", F.coalesce(F.sum("gain").over(earlier), F.lit(0)))
        .withColumn("peak", F.coalesce(F.max(F.col("start") + F.col("highest")).over(earlier), F.lit(0)))
        .groupBy("fast", "slow")
        .agg(
            F.sum("changes").alias("changes"),
            (F.sum("gain") / PRICE_UNITS).alias("points"),
            (F.max(F.greatest("fall", F.col("peak") - F.col("start") - F.col("lowest"))) / PRICE_UNITS).alias("max_drawdown"),
        )
    )
    every = bars.sparkSession.createDataFrame(rules, "fast int, slow int")
    return every.join(merged, ["fast", "slow"], "left").na.fill(0, ["changes", "points", "max_drawdown"])


def moving_average_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which moving-average lengths would have paid on the continuous TX minute bars."""
    return sweep(checkpointed(back_adjusted_bars(spark, data_dir).select("archive_date", "bar_end", "close")))
