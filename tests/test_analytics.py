"""Volatility, hedge ratios and lead correlations against plain Python, on made-up figures."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest

from tickframe.plans import analytics

DAY = lambda d: dt.date(2024, 10, d)


def test_volatility_of_the_following_days(spark):
    bars = [(DAY(1), 60, 100.0), (DAY(1), 180, 110.0), (DAY(1), 120, 0.0), (DAY(1), 240, 121.0), (DAY(2), 60, 50.0)]
    rows = spark.createDataFrame(bars, "archive_date date, bucket bigint, close double")
    got = analytics.daily_variances(rows).collect()
    assert [(r.date, r.variance) for r in got] == [(DAY(1), pytest.approx(math.log(1.1) ** 2))]
    variances = {DAY(1): 1.0, DAY(3): 2.0, DAY(4): 4.0, DAY(7): 8.0}
    asked = [(DAY(d), 20.0 + d, True) for d in (1, 2, 3, 4, 7)]
    result = analytics.compare_volatility(
        spark.createDataFrame(asked, "date date, vix double, asked boolean"),
        spark.createDataFrame(list(variances.items()), "date date, variance double"),
        days=2,
    ).collect()
    yearly = lambda v: None if v is None else pytest.approx(100 * math.sqrt(252 * v))
    want = {1: (1.0, 3.0), 2: (None, 3.0), 3: (2.0, 6.0), 4: (4.0, None), 7: (8.0, None)}
    assert {r.date.day: (r.realized, r.realized_next) for r in result} == {
        d: (yearly(a), yearly(b)) for d, (a, b) in want.items()
    }
    assert {r.date.day for r in result if r.premium is None} == {4, 7}


def test_hedge_ratios(spark, landed):
    tx, other = [100, 110, 99, 120, 126], [10, 12, 9, 9, 12]
    trades = [(d, 1, "TX", "202410" if d < 4 else "202411", "90000", str(p)) for d, p in enumerate(tx, 1)]
    trades += [(d, 2, "CD", "202411", "90000", str(p)) for d, p in enumerate(other, 1)]
    trades += [(d, 3, "ONE", "202411", "90000", "5") for d in (1, 3)]  # absent on the day between
    got = {r.product: tuple(r)[1:] for r in analytics.index_hedge_ratios(spark, landed(*trades)).collect()}
    # TX changed its contract on the 4th, so that day has no pair
    x, y = [0.1, 99 / 110 - 1, 0.05], [0.2, -0.25, 12 / 9 - 1]
    beta = statistics.covariance(x, y) / statistics.variance(x)
    assert got == {
        "TX": (3, pytest.approx(1), pytest.approx(1)),
        "CD": (3, pytest.approx(beta), pytest.approx(statistics.correlation(x, y))),
    }


def test_lead_correlations(spark):
    closes, vix = [10.0, 11.0, 0.0, 12.0, 15.0, 9.0], [1.0, 4.0, 9.0, None, 2.0, 3.0]
    rows = [(DAY(d), c, 7, None, 10 * d, v, None) for d, (c, v) in enumerate(zip(closes, vix), 1)]
    schema = (
        "date date, close double, foreign_net_oi bigint, top10_net_oi bigint, institutional_net bigint, "
        "vix double, put_call_ratio double"
    )
    got = analytics.lead_correlations(spark.createDataFrame(rows, schema), (1, 5)).collect()
    result = {(r.indicator, r.horizon): (r.days, r.correlation) for r in got}
    returns = [11 / 10 - 1, 12 / 11 - 1, 15 / 12 - 1, 9 / 15 - 1]
    assert len(result) == 10 and all(result[name, 5] == (0, None) for name in analytics.INDICATORS)
    assert result["foreign_net_oi", 1] == (4, None) and result["put_call_ratio", 1] == (0, None)
    assert result["institutional_net", 1] == (4, pytest.approx(statistics.correlation([1, 2, 4, 5], returns)))
    pairs = [returns[0], returns[1], returns[3]]
    assert result["vix", 1] == (3, pytest.approx(statistics.correlation([1, 4, 2], pairs)))
