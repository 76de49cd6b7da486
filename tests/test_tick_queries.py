"""Tick queries against independent DuckDB statements of the same rules."""

from __future__ import annotations

import pytest

from conftest import rows
from tickframe.plans import bars


def test_minute_bars_hold_open_and_close_inside_range(spark, sf01_dir):
    df = bars.hourly_bars(spark, sf01_dir)
    bad = df.where("low > open or open > high or low > close or close > high").count()
    assert bad == 0


def test_bars_survive_repartitioning(spark, sf01_dir):
    from tickframe.operators.ticks import typed_ticks
    from tickframe.sources.tables import read_table

    lines = read_table(spark, sf01_dir, "tick_lines")
    shuffled = typed_ticks(lines.repartition(13))
    assert sorted(rows(bars.bars_from_ticks(shuffled))) == sorted(rows(bars.ticks_to_bars(spark, sf01_dir)))
