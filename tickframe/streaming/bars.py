"""The flagship bar job on trade lines arriving as a stream.

Lines may arrive in any order and batching, and an archive's front month is only known from
all of its lines, so a batch cannot emit final bars by itself. Each micro-batch adds its
aggregates to a bar table (those of a replayed batch change nothing) and publishes the archives it touched again, reading no other archive. The stream's
offsets live in its checkpoint folder, so a restart resumes after the last committed batch;
once all lines are processed the bar table equals the batch job's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators.ticks import MAIN_PRODUCT, typed_ticks
from tickframe.sinks.bar_table import MINUTE, BarTable
from tickframe.sources.tables import TICK_LINES
from tickframe.streaming.sources import stream_table
from tickframe.workspace import job_dir, shared_root


def run_stream_bars(
    spark: SparkSession,
    data_dir: str,
    root: str,
    width_seconds: int = MINUTE,
    symbols: tuple[str, ...] = (MAIN_PRODUCT,),
    max_files: int | None = None,
) -> None:
    """Process every trade line available now, resuming from the stream's checkpoint."""
    table = BarTable(root, width_seconds, symbols)

    def load(batch: DataFrame, batch_id: int) -> None:
        table.publish(spark, table.add(typed_ticks(batch)))

    lines = stream_table(spark, data_dir, TICK_LINES, max_files)
    query = (
        lines.writeStream.foreachBatch(load)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_stream_bars(spark: SparkSession, root: str) -> DataFrame:
    """The bars of everything the stream has processed."""
    return BarTable(root).bars(spark)


def stream_ticks_to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run (or resume) the streaming bar job over the landed lines; return the bar table."""
    shared_root(spark)
    root = job_dir(spark, "stream_ticks_to_bars", data_dir)
    run_stream_bars(spark, data_dir, root)
    return read_stream_bars(spark, root)
