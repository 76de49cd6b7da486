"""Jobs over more report pages than are parsed at a time, all in one made-up file."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from tickframe.plans import reports, store
from tickframe.sources.html_tables import PAGES, first_table_rows, keyword_table_rows

DATES = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(2 * PAGES + 3)]
TX, FOREIGN = reports.MAIN_CONTRACT, reports.FOREIGN


def position_page(net: int) -> str:
    return f"日期 商品 <table><tr><td>1</td><td>{TX}</td><td>{FOREIGN}</td>{f'<td>{net}</td>' * 12}</tr></table>"


def trader_page(lots: int) -> str:
    return f"日期 契約名稱 <table><tr><td>{TX}</td><td>所有契約</td>{f'<td>{lots}</td>' * 9}</tr></table>"


@pytest.fixture(scope="module")
def folder(spark, sf_dir, tmp_path_factory):
    """A position and a large-trader page per date; the other tables are empty."""
    root = tmp_path_factory.mktemp("many-pages")
    landed = []
    for i, date in enumerate(DATES):
        key, at = f"{date:%Y/%m/%d}", dt.datetime(2024, 6, 1)
        landed.append((2 * i, reports.DAY_FEED, key, at, 200, position_page(i * i)))
        landed.append((2 * i + 1, reports.LARGE_FEED, key, at, 200, trader_page(i)))
    schema = "payload_id long, feed string, query_date string, fetched_at timestamp_ntz, http_status int, body string"
    spark.createDataFrame(landed, schema).coalesce(1).write.parquet(str(root / "report_pages.parquet"))
    for name in ("api_responses", "index_store", "oi_store"):
        spark.read.parquet(f"{sf_dir}/{name}.parquet").limit(0).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_daily_loads_write_every_page_once(spark, folder):
    got = {(r.run, r.store, r.payload_id): (r.rows_read, r.rows_written) for r in store.run_daily_loads(spark, folder).collect()}
    names = ("positions", "large_traders")
    assert got == {(run, names[i % 2], i): (1, 2 - run) for run in (1, 2) for i in range(2 * len(DATES))}


def test_changes_follow_the_dates_of_all_pages(spark, folder):
    got = {r.date: (r.net_oi_lots, r.change) for r in reports.foreign_oi_changes(spark, folder).collect()}
    assert got == {date: (i * i, 2 * i - 1 if i else None) for i, date in enumerate(DATES)}


def test_load_summary_counts_every_page(spark, folder):
    got = {tuple(r) for r in store.load_summary(spark, folder).collect()}
    assert got == {(2 * i, "ok", 1, 1) for i in range(len(DATES))}


def test_positions_of_all_pages_stand_beside_the_index(spark, folder):
    got = {tuple(r) for r in reports.positions_vs_index(spark, folder).collect()}
    assert got == {(date, i * i, None, None) for i, date in enumerate(DATES)}


@pytest.mark.parametrize("rows", [first_table_rows, lambda body: keyword_table_rows(body, (TX,), 0, 1)])
def test_a_page_is_parsed_once(spark, folder, capsys, rows):
    parsed = reports.pages(spark, folder).select("payload_id", rows("body").alias("rows"))
    exploded = parsed.select("payload_id", F.posexplode("rows"))
    exploded.explain()
    plan = capsys.readouterr().out
    # plain rows reach a Python worker a hundred at a time, Arrow batches hold thousands of pages
    assert (plan.count("BatchEvalPython"), plan.count("ArrowEvalPython")) == (1, 0)
    assert exploded.count() >= len(DATES)


@pytest.mark.parametrize("query", [reports.foreign_oi_changes, store.load_summary, reports.positions_vs_index])
def test_pages_reach_python_in_small_batches(spark, folder, capsys, monkeypatch, query):
    frame = type(spark.range(0))
    keep = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *a, **b: df.explain() or keep(df, *a, **b))
    query(spark, folder).explain()
    plans = capsys.readouterr().out
    assert "BatchEvalPython" in plans and "ArrowEvalPython" not in plans
