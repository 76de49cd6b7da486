"""Crossover rules against a plain loop over all bars, with chunks much shorter than the line."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest

from tickframe.plans import crossover


def looped(closes: list[float], fast: int, slow: int) -> tuple[int, float, float]:
    """Changes, points and largest fall of one rule, bar by bar in exact fractions."""
    prices = [Fraction(str(c)) for c in closes]
    mean = lambda i, k: sum(prices[i - k + 1 : i + 1]) / k
    changes, earned, highest, fall, before = 0, Fraction(0), Fraction(0), Fraction(0), 0
    for i, price in enumerate(prices):
        position = 0
        if i + 1 >= slow:
            position = (mean(i, fast) > mean(i, slow)) - (mean(i, fast) < mean(i, slow))
        changes += position != before
        before = position
        if i + 1 < len(prices):
            earned += position * (prices[i + 1] - price)
        highest = max(highest, earned)
        fall = max(fall, highest - earned)
    return changes, float(earned), float(fall)


def bars(spark, closes: list[float]):
    """Bars of made-up prices, 37 to an archive."""
    start = dt.datetime(2024, 1, 1, 9)
    rows = [
        (start.date() + dt.timedelta(i // 37), start + dt.timedelta(i // 37, 60 * (i % 37)), c)
        for i, c in enumerate(closes)
    ]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "archive_date date, bar_end timestamp, close double")


@pytest.mark.parametrize("n, chunk", [(400, 50), (400, 7), (101, 100), (100, 100), (12, 5), (1, 5), (0, 5)])
def test_rules_match_a_plain_loop(spark, n, chunk):
    draw = random.Random(n)
    closes, price = [], 170.0
    for _ in range(n):
        # prices that stand still give equal means
        price = round(price + draw.choice([0, 0, 0, 0.1, -0.1, 0.7, -0.7]), 1)
        closes.append(price)
    found = crossover.sweep(bars(spark, closes), (2, 3, 10), (3, 10, 25), chunk).collect()
    assert sorted((r.fast, r.slow) for r in found) == [(2, 3), (2, 10), (2, 25), (3, 10), (3, 25), (10, 25)]
    for r in found:
        assert (r.changes, r.points, r.max_drawdown) == pytest.approx(looped(closes, r.fast, r.slow)), (r.fast, r.slow)


def test_sweep_covers_every_pair(spark, sf_dir):
    found = crossover.moving_average_sweep(spark, sf_dir)
    assert found.columns == ["fast", "slow", "changes", "points", "max_drawdown"]
    assert found.count() == 24
