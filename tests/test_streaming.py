"""Streaming loads: lines landing in several files, a stop and restart, same end result."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import rows
from tickframe.plans import bars
from tickframe.streaming.bars import read_stream_bars, run_stream_bars


def test_stream_bars_equal_batch_after_restart(spark, sf_dir):
    lines = spark.read.parquet(os.path.join(sf_dir, "tick_lines.parquet"))
    landing = tempfile.mkdtemp(prefix="landing-")
    table = os.path.join(landing, "tick_lines.parquet")
    root = tempfile.mkdtemp(prefix="stream-bars-")
    # the lines land in three files, in shuffled order
    parts = lines.withColumn("part", F.abs(F.xxhash64("line_id")) % 3)
    for i in range(3):
        chunk = parts.where(F.col("part") == i).drop("part").orderBy(F.rand(i))
        chunk.coalesce(1).write.mode("append").parquet(table)
        run_stream_bars(spark, landing, root, max_files=1)
    assert rows(read_stream_bars(spark, root)) == rows(bars.ticks_to_bars(spark, sf_dir))
    run_stream_bars(spark, landing, root, max_files=1)
    assert rows(read_stream_bars(spark, root)) == rows(bars.ticks_to_bars(spark, sf_dir))
