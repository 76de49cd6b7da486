"""Streaks, the refetch list and the daily table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import rows
from tickframe.plans import daily, feeds, reports, volatility
from tickframe.plans.bars import continuous_front_series

DAY = lambda d: dt.date(2024, 10, d)


def test_streaks_follow_the_shared_calendar(spark):
    """Made-up flows on the 1st, 2nd, 4th, 7th and 8th; what lies between is no trading day."""
    flows = [
        (DAY(1), "A", 5), (DAY(2), "A", 6), (DAY(4), "A", 7), (DAY(7), "A", 0), (DAY(8), "A", 1),
        (DAY(1), "B", 1), (DAY(4), "B", 2), (DAY(7), "B", None), (DAY(8), "B", -3),
        (DAY(2), None, 9), (None, "A", 9), (DAY(7), "b", 4), (DAY(8), "b", 4),
    ]
    got = daily.buying_streaks(spark.createDataFrame(flows, "date date, security_id string, net_shares bigint"))
    assert {tuple(r) for r in got.collect()} == {
        ("A", DAY(1), DAY(4), 3, 18), ("A", DAY(8), DAY(8), 1, 1),
        ("B", DAY(1), DAY(1), 1, 1), ("B", DAY(4), DAY(4), 1, 2), ("b", DAY(7), DAY(8), 2, 8),
    }


def test_streaks_hold_every_buying_day(spark, sf_dir):
    flows = feeds.foreign_flow_history(spark, sf_dir).where("net_shares > 0 and security_id is not null")
    want = flows.groupBy().agg(F.count("*"), F.sum("net_shares")).first()
    got = daily.foreign_buying_streaks(spark, sf_dir)
    assert tuple(got.groupBy().agg(F.sum("days"), F.sum("net_shares")).first()) == tuple(want)


def test_refetch_list_is_what_no_history_covers(spark, sf_dir):
    histories = {
        "futContractsDate": reports.positions_history(spark, sf_dir).select("date"),
        "futContractsDateAh": reports.night_positions(spark, sf_dir).select("request_date"),
        "largeTraderFutQry": reports.large_trader_history(spark, sf_dir).select("date"),
        "MI_5MINS_HIST": feeds.index_daily(spark, sf_dir).select("date"),
        "MFI94U": feeds.total_return_index(spark, sf_dir).select("date"),
        "BFI82U": feeds.cash_flow_history(spark, sf_dir).select("date"),
        "TWT38U": feeds.foreign_flow_history(spark, sf_dir).select("date"),
        "vix": volatility.volatility_history(spark, sf_dir).select("date"),
    }
    days = {r[0] for r in daily.trading_days(spark, sf_dir).collect()}
    want = set()
    for feed, dates in histories.items():
        key = "%Y%m" if feed == "vix" else "%Y/%m/%d" if feed.startswith(("fut", "large")) else "%Y%m%d"
        want |= {(d, feed, d.strftime(key)) for d in days - {r[0] for r in dates.distinct().collect()}}
    got = [tuple(r) for r in daily.refetch_list(spark, sf_dir).collect()]
    assert len(got) == len(want) and set(got) == want and len({feed for _, feed, _ in got}) > 3


def test_daily_table_holds_every_source(spark, sf_dir):
    table = daily.daily_market_table(spark, sf_dir)
    got = {r.date: r for r in table.collect()}
    want = {}
    put = lambda date, name, value: want.setdefault(date, {}).__setitem__(name, value)
    for r in continuous_front_series(spark, sf_dir).where("product = 'TX'").collect():
        put(r.archive_date, "tx_last", r.last_price)
    for r in feeds.index_history_merged(spark, sf_dir).collect():
        put(r.date, "close", r.close)
        put(r.date, "tri_close", r.tri_close)
    for r in reports.positions_history(spark, sf_dir).collect():
        if (r.product_name, r.investor_type) == ("臺股期貨", "外資"):
            put(r.date, "foreign_net_oi", r.net_oi_lots)
    number = lambda text: int(text.replace(",", "")) if text.strip("0123456789,") == "" else None
    for r in sorted(reports.large_trader_history(spark, sf_dir).collect(), key=lambda r: -r.row_no):
        if (r.contract_name, r.expiry) == ("臺股期貨", "所有契約"):
            buy, sell = number(r.top10_buy_lots), number(r.top10_sell_lots)
            put(r.date, "top10_net_oi", None if buy is None or sell is None else buy - sell)
    for r in feeds.cash_flow_history(spark, sf_dir).groupBy("date").agg(F.sum("net_amount").alias("n")).collect():
        put(r.date, "institutional_net", r.n)
    for r in volatility.volatility_history(spark, sf_dir).collect():
        put(r.date, "vix", r.vix)
    for r in feeds.put_call_history(spark, sf_dir).collect():
        put(r.date, "put_call_ratio", r.ratio)
    want.pop(None, None)
    names = table.columns[1:]
    assert rows(table) and {d: tuple(r)[1:] for d, r in got.items()} == {
        d: tuple(values.get(n) for n in names) for d, values in want.items()
    }
