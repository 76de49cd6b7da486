"""JSON feed, page classification and store-read queries against DuckDB statements."""

from __future__ import annotations

import pytest

from conftest import duck, rows, same_rows
from tickframe.plans import feeds, reports, store

CASES = [
    (feeds.index_daily, feeds.INDEX_DAILY_SQL),
    (feeds.total_return_index, feeds.TOTAL_RETURN_INDEX_SQL),
    (feeds.index_history_merged, feeds.INDEX_HISTORY_MERGED_SQL),
    (feeds.institutional_cash_flows, feeds.INSTITUTIONAL_CASH_FLOWS_SQL),
    (feeds.foreign_stock_flows, feeds.FOREIGN_STOCK_FLOWS_SQL),
    (feeds.put_call_ratio, feeds.PUT_CALL_RATIO_SQL),
    (feeds.put_call_history, feeds.PUT_CALL_HISTORY_SQL),
    (feeds.cash_flow_history, feeds.CASH_FLOW_HISTORY_SQL),
    (feeds.foreign_flow_history, feeds.FOREIGN_FLOW_HISTORY_SQL),
    (feeds.foreign_flows_top_net, feeds.FOREIGN_FLOWS_TOP_NET_SQL),
    (feeds.index_row_checks, feeds.INDEX_ROW_CHECKS_SQL),
    (feeds.require_both_feeds, feeds.REQUIRE_BOTH_FEEDS_SQL),
    (reports.classify_pages, reports.CLASSIFY_PAGES_SQL),
    (store.query_index_by_date, store.QUERY_INDEX_BY_DATE_SQL),
    (store.query_positions_by_date, store.QUERY_POSITIONS_BY_DATE_SQL),
    (store.stored_snapshot_dates, store.STORED_SNAPSHOT_DATES_SQL),
    (store.new_index_dates, store.NEW_INDEX_DATES_SQL),
    (store.index_store_repair_candidates, store.INDEX_STORE_REPAIR_CANDIDATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    actual, expected = rows(job(spark, data_dir)), duck(data_dir, sql)
    if job is store.query_positions_by_date:
        # copies of one date may be numbered in any order
        actual = [r[:1] + r[2:] for r in actual]
        expected = [r[:1] + r[2:] for r in expected]
    same_rows(actual, expected)
