"""Loads into the date-keyed stores: append-only, idempotent, never rewriting a date."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from conftest import rows
from tickframe.plans import store


def land(spark, folder, name, data, schema):
    spark.createDataFrame(data, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


API_SCHEMA = (
    "payload_id long, feed string, query_key string, fetched_at timestamp_ntz, "
    "http_status int, body string"
)
INDEX_SCHEMA = "date date, open double, high double, low double, close double, tri_close double"


def index_payloads(prices_rows, tri_rows):
    fetched = dt.datetime(2024, 3, 1, 18)
    return [
        (1, "MI_5MINS_HIST", "20240201", fetched, 200, json.dumps({"data": prices_rows})),
        (2, "MFI94U", "20240201", fetched, 200, json.dumps({"data": tri_rows})),
    ]


def test_index_load_worked_example(spark):
    folder = tempfile.mkdtemp(prefix="index-load-")
    prices = [
        ["113/02/27", "18,900.50", "19,000.00", "18,750.25", "18,850.00"],
        ["113/02/29", "18,860.00", "19,010.00", "18,800.00", "18,960.75"],
    ]
    tri = [["113/02/26", "41,000.00"], ["113/02/29", "41,100.50"]]
    land(spark, folder, "api_responses", index_payloads(prices, tri), API_SCHEMA)
    stored = [(dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, None)]
    land(spark, folder, "index_store", stored, INDEX_SCHEMA)
    expected = sorted(
        [
            (dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, None),
            (dt.date(2024, 2, 26), None, None, None, None, 41000.0),
            (dt.date(2024, 2, 27), 18900.5, 19000.0, 18750.25, 18850.0, None),
            (dt.date(2024, 2, 29), 18860.0, 19010.0, 18800.0, 18960.75, 41100.5),
        ],
        key=repr,
    )
    assert rows(store.update_index_history(spark, folder)) == expected
    assert rows(store.update_index_history(spark, folder)) == expected
    got = rows(store.query_by_date(store.update_index_history(spark, folder), "2024/02/27", "", 1))
    assert got == [expected[2]]
    assert len(rows(store.query_by_date(store.update_index_history(spark, folder), "", "", 0))) == 4


def test_index_load_needs_both_feeds(spark):
    folder = tempfile.mkdtemp(prefix="index-gate-")
    prices = [["113/02/27", "1", "2", "0.5", "1.5"]]
    land(spark, folder, "api_responses", index_payloads(prices, [])[:1], API_SCHEMA)
    land(spark, folder, "index_store", [], INDEX_SCHEMA)
    assert rows(store.update_index_history(spark, folder)) == []


def test_stored_dates_are_never_rewritten(spark, sf01_dir):
    base = rows(spark.read.parquet(os.path.join(sf01_dir, "index_store.parquet")))
    after = rows(store.update_index_history(spark, sf01_dir))
    again = rows(store.update_index_history(spark, sf01_dir))
    assert after == again
    remaining = list(after)
    for r in base:
        remaining.remove(r)
    assert not {r[0] for r in remaining} & {r[0] for r in base}


def test_position_load_rejects_days_with_missing_measures(spark, sf01_dir):
    first = rows(store.update_positions(spark, sf01_dir))
    assert first == rows(store.update_positions(spark, sf01_dir))
    stored = {r[0] for r in rows(spark.read.parquet(os.path.join(sf01_dir, "oi_store.parquet")))}
    assert not {r[0] for r in first} & stored
    assert all(v is not None for r in first for v in r[4:])
    summary = rows(store.load_summary(spark, sf01_dir))
    assert sum(r[3] for r in summary) == len(first)
    assert all(r[3] == 0 for r in summary if r[1] != "ok")


def test_night_records_append_every_run(spark, sf01_dir):
    one = rows(store.append_night_records(spark, sf01_dir))
    two = rows(store.append_night_records(spark, sf01_dir))
    assert one == two and one


def position_page(*table) -> str:
    """A made-up position page: product, investor and one figure for all measures of a row."""
    row = lambda p, who, n: f"<tr><td>1</td><td>{p}</td><td>{who}</td>" + f"<td>{n}</td>" * 12 + "</tr>"
    return f"日期 <table><tr><th>商品</th></tr>{''.join(row(*r) for r in table)}</table>"


def large_page(*contracts) -> str:
    """A made-up large-trader page with a row per contract."""
    return f"日期 契約名稱 <table>{''.join(f'<tr><td>{c}</td>' + '<td>1</td>' * 10 + '</tr>' for c in contracts)}</table>"


def test_runs_are_logged_per_payload(spark, tmp_path):
    folder, at = str(tmp_path), lambda d: dt.datetime(2024, 3, d, 18)
    prices = [["113/02/26", "1", "2", "1", "2"], ["113/02/27", "1", "2", "1", "2"]]
    responses = index_payloads(prices, [["113/02/27", "5"], ["113/02/29", "6"]])
    responses.append((3, "MI_5MINS_HIST", "20240201", at(2), 200, json.dumps({"data": prices[1:]})))
    responses.append((4, "MFI94U", "20240201", at(2), 500, None))
    land(spark, folder, "api_responses", responses, API_SCHEMA)
    land(spark, folder, "index_store", [(dt.date(2024, 2, 29), None, None, None, None, None)], INDEX_SCHEMA)
    tx = "臺股期貨"
    day, large = "futContractsDate", "largeTraderFutQry"
    pages = [
        (10, day, "2024/2/26", at(1), 200, position_page((tx, "外資", 1), (tx, "投信", "-"))),  # rejected
        (11, day, "2024/2/26", at(2), 200, position_page((tx, "外資", 1), (tx, "投信", 2))),
        (12, day, "2024/2/26", at(3), 200, position_page((tx, "外資", 3))),  # too late
        (13, day, "2024/2/27", at(1), 200, position_page((tx, "外資", 4))),  # stored already
        (14, day, "?", at(1), 200, position_page((tx, "外資", 4))),
        (15, day, "2024/2/29", at(1), 503, None),
        (20, large, "2024/2/26", at(1), 200, large_page("a", "b", "c")),
    ]
    land(spark, folder, "report_pages", pages, API_SCHEMA.replace("query_key", "query_date"))
    spark.createDataFrame([(dt.date(2024, 2, 27), [])], store.SNAPSHOT_SCHEMA).write.parquet(f"{folder}/oi_store.parquet")
    want = {
        ("index", 1): (2, 1), ("index", 2): (2, 1), ("index", 3): (1, 1), ("index", 4): (0, 0),
        ("positions", 10): (2, 0), ("positions", 11): (2, 2), ("positions", 12): (1, 0),
        ("positions", 13): (1, 0), ("positions", 14): (1, 0), ("positions", 15): (0, 0),
        ("large_traders", 20): (3, 3),
    }
    log = store.run_daily_loads(spark, folder).collect()
    assert len(log) == 2 * len(want)
    assert {(r.store, r.payload_id): (r.rows_read, r.rows_written) for r in log if r.run == 1} == want
    assert {(r.store, r.payload_id): (r.rows_read, r.rows_written) for r in log if r.run == 2} == {
        key: (read, 0) for key, (read, _) in want.items()
    }
    first = {r.payload_id: r.rows_written for r in store.index_load_summary(spark, folder).collect()}
    again = {r.payload_id: r.rows_written for r in store.index_load_summary(spark, folder).collect()}
    assert first == {1: 1, 2: 1, 3: 1, 4: 0} and set(again.values()) == {0}
    assert {tuple(r) for r in store.rejected_position_days(spark, folder).collect()} == {(10, dt.date(2024, 2, 26))}
    assert {r.date.day for r in store.update_positions(spark, folder).collect()} == {26}
    contracts = [(r.position, r.contract_name) for r in store.update_large_traders(spark, folder).collect()]
    assert sorted(contracts) == [(1, "a"), (2, "b"), (3, "c")]


def test_repair_keeps_dates_that_a_load_appended(spark, tmp_path):
    folder = str(tmp_path)
    land(spark, folder, "index_store", [(dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, None)], INDEX_SCHEMA)
    feed = lambda day: index_payloads([[day, "1", "2", "1", "2"]], [[day, "5"]])
    landing = spark.createDataFrame(feed("113/02/27"), API_SCHEMA).write
    landing.parquet(f"{folder}/api_responses.parquet")
    store.update_index_history(spark, folder)
    # the feed goes on to the next month and holds February no more
    spark.createDataFrame(feed("113/03/01"), API_SCHEMA).write.mode("overwrite").parquet(f"{folder}/api_responses.parquet")
    dates = [dt.date(2024, 1, 2), dt.date(2024, 2, 27)]
    assert sorted(r.date for r in store.repair_index_history(spark, folder).collect()) == dates
    assert sorted(r.date for r in store.repair_index_history(spark, folder).collect()) == dates


def test_stored_positions_come_in_order(spark, sf01_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = [(r.date, r["copy"], r.position) for r in store.query_positions_by_date(spark, sf01_dir).collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert got == sorted(got) and len(got) > 100
