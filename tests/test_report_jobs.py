"""Histories, revisions and streamed loads of report pages, worked out by hand on made-up pages."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from conftest import rows
from tickframe.plans import reports, store
from tickframe.streaming import reports as streams

DAY = lambda d: dt.date(2024, 10, d)
AT = lambda d, hour=18: dt.datetime(2024, 10, d, hour)
PAGES = "payload_id long, feed string, query_date string, fetched_at timestamp_ntz, http_status int, body string"
API = PAGES.replace("query_date", "query_key")
TX, MINI = "臺股期貨", "小型臺指期貨"
DAILY, LARGE = "futContractsDate", "largeTraderFutQry"


def page(*table) -> str:
    """A position page: product, investor, long, short and net figures of each row."""
    row = lambda p, who, a, b, net: (
        f"<tr><td>1</td><td>{p}</td><td>{who}</td>" + "".join(f"<td>{x}</td>" * 2 for x in (a, b, net)) * 2 + "</tr>"
    )
    return f"日期 <table><tr><th>商品</th><th>身份別</th></tr>{''.join(row(*r) for r in table)}</table>"


def large(lots: int) -> str:
    cells = f"<td>{TX} (TX)</td><td>所有契約</td>" + f"<td>{lots:,} (1)</td><td>5% (1%)</td>" * 4 + "<td>9</td>"
    return f"日期 契約名稱 <table><tr>{cells}</tr></table>"


LANDED = [
    (1, DAILY, "2024/10/1", AT(1), 200, page((TX, "外資", 5, 3, 2), (TX, "投信", 1, 1, 0), (MINI, "外資", 1, 2, -1))),
    (2, DAILY, "2024/10/1", AT(9), 200, page((TX, "外資", 7, 3, 4), (TX, "投信", 1, 1, 0))),
    (3, DAILY, "2024/10/2", AT(2), 200, page((TX, "外資", "1,009", "1,000", 9), (TX, "自營商", 4, 6, "-"))),
    (4, DAILY, "2024/10/2", AT(3), 503, None),
    (5, DAILY, "2024/10/5", AT(5), 200, "日期 商品 查無資料"),
    (6, LARGE, "2024/10/1", AT(1), 200, large(1000)),
    (7, LARGE, "2024/10/1", AT(2), 200, large(2000)),
]


@pytest.fixture()
def data(spark, tmp_path):
    spark.createDataFrame(LANDED, PAGES).write.parquet(str(tmp_path / "report_pages.parquet"))
    return str(tmp_path)


def test_histories_take_the_last_page(spark, data):
    got = {(r.date, r.product_name, r.investor_type): (r.net_oi_lots, r.payload_id) for r in reports.positions_history(spark, data).collect()}
    assert got == {
        (DAY(1), TX, "外資"): (4, 2), (DAY(1), TX, "投信"): (0, 2),
        (DAY(2), TX, "外資"): (9, 3), (DAY(2), TX, "自營商"): (None, 3),
    }
    traders = reports.large_trader_history(spark, data).collect()
    assert [(r.date, r.contract_name, r.top10_sell_lots, r.top5_buy_pct, r.payload_id) for r in traders] == [
        (DAY(1), TX, "2,000", "5%", 7)
    ]


def test_changes_start_from_the_first_page(spark, data):
    got = {(r.date, r.product_name, r.investor_type): (r.net_oi_lots, r.change) for r in reports.foreign_oi_changes(spark, data).collect()}
    assert got == {
        (DAY(1), TX, "外資"): (2, None), (DAY(1), TX, "投信"): (0, None), (DAY(1), MINI, "外資"): (-1, None),
        (DAY(2), TX, "外資"): (9, 7), (DAY(2), TX, "自營商"): (None, None),
    }


def test_revisions_and_versions(spark, data):
    revised = {(r.product_name, r.measure): (r.first_value, r.last_value) for r in reports.revised_position_days(spark, data).collect()}
    assert revised[TX, "long_oi_lots"] == (5, 7) and revised[TX, "net_trade_amount"] == (2, 4)
    assert revised[MINI, "short_oi_lots"] == (2, None)  # the last page no longer lists the row
    assert len(revised) == 4 * 2 + 12 and (TX, "short_oi_lots") not in revised
    versions = {(r.feed, r.request_date): tuple(r)[2:] for r in reports.page_versions(spark, data).collect()}
    assert versions == {
        (DAILY, DAY(1)): (2, 2, AT(1), AT(9), 0),
        (DAILY, DAY(2)): (1, 1, AT(2), AT(2), 1),
        (LARGE, DAY(1)): (2, 2, AT(1), AT(2), 0),
    }


def test_wide_and_searched_tables(spark, data):
    wide = {r.payload_id: tuple(r)[3:] for r in reports.wide_open_interest(spark, data).collect()}
    assert wide == {1: (5, 3, 1, 1, None, None), 2: (7, 3, 1, 1, None, None), 3: (1009, 1000, None, None, 4, 6)}
    found = reports.find_position_table(spark, data, skip_rows=1).collect()
    assert sorted((r.payload_id, r.row_no, r.cells[2]) for r in found) == [
        (1, 1, "外資"), (1, 2, "投信"), (1, 3, "外資"), (2, 1, "外資"), (2, 2, "投信"), (3, 1, "外資"), (3, 2, "自營商")
    ]


def test_streamed_pages_end_as_the_batch_load(spark, tmp_path):
    """The pages land in three files; the stream stops and starts again between them."""
    folder = str(tmp_path)
    spark.createDataFrame([], store.SNAPSHOT_SCHEMA).write.parquet(f"{folder}/oi_store.parquet")
    for part in (LANDED[:1], LANDED[1:3], LANDED[3:]):
        spark.createDataFrame(part, PAGES).coalesce(1).write.mode("append").parquet(f"{folder}/report_pages.parquet")
        got = rows(streams.stream_report_ingest(spark, folder, max_files=1))
    assert {(r[0], r[1]) for r in got} == {(DAY(1), 1), (DAY(1), 2), (DAY(1), 3)}  # the 2nd lacks a measure
    assert got == rows(streams.stream_report_ingest(spark, folder)) == rows(store.update_positions(spark, folder))


def test_streamed_index_feeds_end_as_the_batch_load(spark, tmp_path):
    folder = str(tmp_path)
    stored = [(DAY(1), 1.0, 1.0, 1.0, 1.0, None)]
    spark.createDataFrame(stored, store.INDEX_SCHEMA).write.parquet(f"{folder}/index_store.parquet")
    price = lambda *days: json.dumps({"data": [[f"113/10/{d:02d}", "1", "3", "1", str(d)] for d in days]})
    tri = lambda *days: json.dumps({"data": [[f"113/10/{d:02d}", str(100 + d)] for d in days]})
    payloads = [
        (1, "MI_5MINS_HIST", "20241001", AT(2), 200, price(1, 2)),
        (2, "MI_5MINS_HIST", "20241001", AT(3), 200, price(1, 2, 3)),
        (3, "MFI94U", "20241001", AT(3), 200, tri(2)),
    ]
    for payload in payloads:
        spark.createDataFrame([payload], API).coalesce(1).write.mode("append").parquet(f"{folder}/api_responses.parquet")
        got = rows(streams.stream_index_load(spark, folder, max_files=1))
    assert [(r[0], r[4], r[5]) for r in got] == [(DAY(1), 1.0, None), (DAY(2), 2.0, 102.0), (DAY(3), 3.0, None)]
    assert got == rows(store.update_index_history(spark, folder))
