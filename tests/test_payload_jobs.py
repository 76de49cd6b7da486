"""Jobs on fetched payloads and files, on small invented inputs with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from conftest import same_rows
from tickframe.plans import feeds, reports, store, volatility

AT = dt.datetime(2024, 3, 1, 18)
API = "payload_id long, feed string, query_key string, fetched_at timestamp_ntz, http_status int, body string"
PAGES = API.replace("query_key", "query_date")
FILES = "file_id long, month_key string, fetched_at timestamp_ntz, http_status int, body binary"
INDEX = "date date, open double, high double, low double, close double, tri_close double"


@pytest.fixture
def land(spark, tmp_path):
    def write(name, data, schema):
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def test_validation_and_quarantine(spark, land):
    data = lambda *rows: json.dumps({"data": rows})
    price = ["113/02/27", "1", "2", "0.5", "1.5"]
    points = {"put_call_options": {"data": [{"x": 0, "y": 1.5}, {"x": 1000, "y": 2}, {"x": 86400000, "y": 3}]}}
    bodies = [
        ("MI_5MINS_HIST", 200, data(price, price)),  # one date, stated twice
        ("MI_5MINS_HIST", 200, data(price, ["113/02/30", "1", "--", "0.5", "1.5"])),
        ("MI_5MINS_HIST", 200, '{"stat": "none"}'),
        ("MI_5MINS_HIST", 500, data(price)),
        ("MFI94U", 200, "<html>"),
        ("MFI94U", 200, None),
        ("BFI82U", 200, data(["a", "1,000", "2", "3"], ["合計", "1", "2", "3"])),
        ("BFI82U", 200, data(["a", "1", "x", "3"])),
        ("TWT38U", 200, data(["*", "1", "n", "x", "-", "?"], [" ", "2", "m", "1", "1", "0"])),
        ("put_call_options", 200, json.dumps(points)),
        ("put_call_options", 200, "{}"),
        ("BFI82U", 200, data()),
    ]
    folder = land("api_responses", [(i, f, "20240201", AT, s, b) for i, (f, s, b) in enumerate(bodies)], API)
    want = [("ok", 1), ("rejected", 0), ("no_data", 0), ("failed", 0), ("failed", 0), ("failed", 0)]
    want += [("ok", 1), ("rejected", 0), ("ok", 2), ("ok", 2), ("no_data", 0), ("ok", 0)]
    for _ in range(2):  # a second run sets nothing aside again
        found = feeds.json_payload_validation(spark, folder).collect()
        same_rows(found, [(i, bodies[i][0], *w) for i, w in enumerate(want)])
        same_rows(
            feeds.quarantined_payloads(spark, folder).collect(),
            [(1, "MI_5MINS_HIST", "unreadable date, high"), (7, "BFI82U", "unreadable sell_amount")],
        )


def test_volatility_files(spark, land):
    text = "第三欄\t\t交易日期\t臺指選擇權波動率指數\r\n-----\r\nx\t20240301\t\t15.5\r\n\r\nx\t20240304\t--\r\nx\tsum\t1\r\n"
    late = "交易日期\t臺指選擇權波動率指數\n---\n20240301\t16\n"
    files = [
        (1, "202403", AT, 200, text.encode("big5")),
        (2, "202403", AT + dt.timedelta(days=1), 200, late.encode()),
        (3, "202403", AT, 404, None),
        (4, "202403", AT, 200, b"\xff\xff"),
    ]
    folder = land("vix_files", files, FILES)
    same_rows(volatility.decode_vix_files(spark, folder).collect(), [(1, "big5", 6), (2, "utf-8", 3), (4, None, None)])
    first, second = dt.date(2024, 3, 1), dt.date(2024, 3, 4)
    rows = volatility.volatility_index(spark, folder).collect()
    same_rows(rows, [(1, first, 15.5), (1, second, None), (2, first, 16.0)])
    same_rows(volatility.volatility_history(spark, folder).collect(), [(first, 16.0, 2)])


def page(*rows: list[str], label: str = "商品") -> str:
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>" for row in rows)
    return f"<p>日期 {label}</p><table><tr><th>x</th></tr>{body}</table>"


def test_large_trader_and_night_pages(spark, land):
    large = ["臺股期貨(TX+MTX/4)", "202403", "45,123 (40,001)", "52.1% (46.2%)", "7（6）", "1%", "2", "3%", "4", "5%", "-"]
    night = lambda name: ["1", name, "外資", "1,000", "-2", "3", "-", "5", "6"]
    pages = [
        (1, "largeTraderFutQry", "2024/3/1", AT, 200, page(large, label="契約名稱")),
        (2, "largeTraderFutQry", "2024/3/1", AT, 200, page(large)),
        (3, "futContractsDateAh", "2024/03/01", AT, 200, page(night("電子期貨"), night("微型台指期貨"))),
    ]
    folder, day = land("report_pages", pages, PAGES), dt.date(2024, 3, 1)
    text = ("臺股期貨", "202403", "45,123", "52.1%", "7（6）", "1%", "2", "3%", "4", "5%", "-")
    same_rows(reports.large_traders(spark, folder).collect(), [(1, day, 1, *text)])
    typed = ("臺股期貨", "202403", 45123, 52.1, None, 1.0, 2, 3.0, 4, 5.0, None)
    same_rows(reports.large_traders_typed(spark, folder).collect(), [(1, day, 1, *typed)])
    trades = [(3, day, 2, "微型台指期貨", "外資", 1000, -2, 3, None, 5, 6)]
    same_rows(reports.night_positions(spark, folder).collect(), trades)
    for _ in range(2):  # every run returns the rows that it appended
        same_rows(store.append_night_records(spark, folder).collect(), trades)


def test_history_repair_fills_gaps_and_keeps_stored_values(spark, land):
    prices = [["113/02/27", "10", "20", "5", "15"], ["113/02/29", "11", "21", "6", "16"]]
    payloads = [
        (1, "MI_5MINS_HIST", "20240201", AT, 200, json.dumps({"data": prices})),
        (2, "MFI94U", "20240201", AT, 200, json.dumps({"data": [["113/02/27", "100"]]})),
    ]
    land("api_responses", payloads, API)
    old, day, new = dt.date(2023, 1, 3), dt.date(2024, 2, 27), dt.date(2024, 2, 29)
    stored = [(old, 1.0, 2.0, 0.5, 1.5, None), (day, 9.0, None, 5.0, 14.0, None), (day, 9.0, None, 5.0, 13.0, None)]
    folder = land("index_store", stored, INDEX)
    want = [(old, 1.0, 2.0, 0.5, 1.5, None), (day, 9.0, 20.0, 5.0, 15.0, 100.0), (new, 11.0, 21.0, 6.0, 16.0, None)]
    for _ in range(2):
        same_rows(store.repair_index_history(spark, folder).collect(), want)
