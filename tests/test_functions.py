"""Scalar column functions on small hand-made cells, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickframe.functions import (
    epoch_ms_to_date,
    format_double,
    parse_slash_date,
    parse_ymd,
    roc_date,
    strip_commas,
    strip_parentheses,
    tick_timestamp,
    to_double,
    to_long,
)


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_numbers(spark):
    assert one_col(spark, ["1,234", "-5,678", "-", "", None, " 12 ", "--"], to_long) == [
        1234, -5678, None, None, None, 12, None
    ]
    assert one_col(spark, ["18,900.50", "--", "1d", "NaN", "12.0"], to_double) == [
        18900.5, None, None, None, 12.0
    ]
    assert one_col(spark, ["12.0", "12"], to_long) == [None, 12]
    assert one_col(spark, ["A,B Corp", "1,000"], strip_commas) == ["AB Corp", "1000"]


def test_parentheses(spark):
    got = one_col(
        spark,
        ["45,123 (40,001)", "52.1% (46.2%)", "甲（乙）", "臺股期貨(TX+MTX/4)", "33,741  (20,861)"],
        strip_parentheses,
    )
    assert got == ["45,123", "52.1%", "甲（乙）", "臺股期貨", "33,741"]


def test_dates(spark):
    assert one_col(spark, ["113/02/29", "99/1/5", "112/02/29", "113/6/3", None], roc_date) == [
        dt.date(2024, 2, 29), dt.date(2010, 1, 5), None, dt.date(2024, 6, 3), None
    ]
    assert one_col(spark, ["2024/9/9", "2024/09/09", "2024-09-09", ""], parse_slash_date) == [
        dt.date(2024, 9, 9), dt.date(2024, 9, 9), None, None
    ]
    assert one_col(spark, ["20240909", "2024090", "20240230"], parse_ymd) == [
        dt.date(2024, 9, 9), None, None
    ]


def test_epoch_ms_is_utc_whatever_the_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Asia/Taipei", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert one_col(spark, [1725840000000], epoch_ms_to_date, "long") == [dt.date(2024, 9, 9)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_tick_timestamp(spark):
    df = spark.createDataFrame(
        [("20241023", "84500"), ("20241023", "5"), ("20241023", "9:9:99"), ("20241023", None),
         ("20241023", "246000"), ("20241023", "235960"), ("20241023", "1234567"),
         ("20240310", "23000")],
        "d string, t string",
    )
    got = [r[0] for r in df.select(tick_timestamp("d", "t")).collect()]
    assert got == [
        dt.datetime(2024, 10, 23, 8, 45), dt.datetime(2024, 10, 23, 0, 0, 5), None, None,
        None, None, None, dt.datetime(2024, 3, 10, 2, 30),
    ]


def test_format_double(spark):
    got = one_col(spark, [23538.0, 45.95, 0.1 + 0.2, 1e7, -3.5, None], format_double, "double")
    assert got == ["23538.0", "45.95", "0.30000000000000004", "10000000.0", "-3.5", None]
