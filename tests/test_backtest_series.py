"""Adjusted bars, traded volume and positions known at the open, worked out by hand."""

from __future__ import annotations

import datetime as dt

from conftest import rows
from tickframe.plans import backtest, bars

DAY = lambda d: dt.date(2024, 10, d)


def test_bars_are_adjusted_for_every_later_roll(spark, landed):
    """Two rolls: one with both contracts priced the day before, one without the new contract there."""
    data = landed(
        (1, 1, "TX", "202410", "90000", "100"),
        (1, 2, "TX", "202410", "90100", "104"),
        (1, 3, "TX", "202411", "90200", "110"),
        (1, 4, "TX", "0202411", "90200", "111"),
        (1, 5, "TX", "202411", "90300", "-"),
        (2, 1, "TX", "202411", "90000", "113"),
        (2, 2, "TX", "202411", "90001", "109"),
        (3, 1, "TX", "202412", "90000", "120"),
        (3, 2, "TX", "202412", "90001", "125"),
        (4, 1, "TX", "202412", "9:1", "99"),
        (7, 1, "TX", "202412", "90000", "126"),
    )
    # gaps: 111 - 104 = 7 at the first roll, 120 - 109 = 11 at the second
    got = {(r.archive_date.day, r.bar_end.minute): tuple(r)[2:] for r in backtest.back_adjusted_bars(spark, data).collect()}
    assert got == {
        (1, 1): (118.0, 118.0, 118.0, 118.0, 18.0),
        (1, 2): (122.0, 122.0, 122.0, 122.0, 18.0),
        (2, 1): (124.0, 124.0, 120.0, 120.0, 11.0),
        (3, 1): (120.0, 125.0, 120.0, 125.0, 0.0),
        (7, 1): (126.0, 126.0, 126.0, 126.0, 0.0),
    }


def test_volume_counts_every_line_once(spark, landed):
    trades = [
        (1, 1, "TX", "202410", "90000", "100", " 3 "),
        (1, 2, "TX", "202410", "90001", "-", "4"),
        (1, 3, "TX", "202410", "90002", "101", None),
        (1, 4, "TX", "202410", "90003", "102", "x"),
        (1, 5, "TX", "202410", "90100", "-", "8"),
        (1, 6, "TX", "202411", "90004", "103", "50"),
        (1, 7, "TX", "202410/202411", "90004", "103", "50"),
    ]
    landed(*trades)
    data = landed(*trades)  # every line has landed twice
    got = [tuple(r) for r in backtest.tick_volume_bars(spark, data).collect()]
    assert got == [(DAY(1), dt.datetime(2024, 10, 1, 9, 1), 100.0, 102.0, 100.0, 102.0, 7)]


def test_volume_bars_are_the_flagships_bars(spark, sf_dir):
    assert rows(backtest.tick_volume_bars(spark, sf_dir).drop("volume")) == rows(bars.ticks_to_bars(spark, sf_dir))


def page(*table: tuple[str, str, int | str]) -> str:
    """A made-up position page: product, investor and the net figures of each row."""
    row = "<tr><td>1</td><td>{}</td><td>{}</td>" + "<td>0</td>" * 4 + "<td>{}</td>" + "<td>0</td>" * 5 + "<td>{}</td><td>0</td></tr>"
    body = "".join(row.format(p, who, net, net) for p, who, net in table)
    return f"日期 <table><tr><th>商品</th></tr>{body}</table>"


def test_positions_known_when_the_session_opened(spark, landed):
    data = landed(*[(d, 1, "TX", "202410", "90000", "1") for d in (1, 2, 3, 4, 7)])
    tx, other = "臺股期貨", "黃金期貨"
    at = lambda d, h, m, s=0: dt.datetime(2024, 10, d, h, m, s)
    pages = [
        (1, "2024/10/1", at(1, 16, 0), page((tx, "外資", 10))),
        (2, "2024/10/1", at(2, 8, 44, 59), page((tx, "外資", 11), (tx, "外資", 12), (tx, "投信", "-"))),
        (3, "2024/10/1", at(2, 8, 45), page((tx, "外資", 13))),  # too late for the 2nd
        (4, "2024/10/2", at(3, 8, 45), page((tx, "外資", 20))),  # too late for the 3rd
        (5, "2024/10/1", at(3, 23, 0), page((tx, "外資", 14))),  # a revision of an older date
        (6, "2024/10/3", at(3, 23, 0), page((other, "外資", 99))),  # none of the index futures
        (7, "2024/10/4", at(5, 9, 0), page((tx, "外資", 40))),
        (8, "2024/10/4", at(5, 9, 0), page((tx, "外資", 41))),
        (9, "soon", at(5, 10, 0), page((tx, "外資", 77))),
    ]
    landed_pages = [(i, "futContractsDate", date, fetched, 200, body) for i, date, fetched, body in pages]
    schema = "payload_id long, feed string, query_date string, fetched_at timestamp_ntz, http_status int, body string"
    spark.createDataFrame(landed_pages, schema).write.parquet(f"{data}/report_pages.parquet")
    got = {tuple(r) for r in backtest.positions_known_at_open(spark, data).collect()}
    assert got == {
        (DAY(2), DAY(1), tx, "外資", 12, 12, 2),
        (DAY(2), DAY(1), tx, "投信", None, None, 2),
        (DAY(3), DAY(1), tx, "外資", 13, 13, 3),
        (DAY(4), DAY(2), tx, "外資", 20, 20, 4),
        (DAY(7), DAY(4), tx, "外資", 41, 41, 8),
    }
