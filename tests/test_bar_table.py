"""The growing bar table: restarts, rejections and expiries in two spellings, worked out by hand."""

from __future__ import annotations

import datetime as dt

from conftest import trade_lines
from tickframe.operators.ticks import typed_ticks
from tickframe.plans import bars
from tickframe.sinks.bar_table import BarTable

FIRST, SECOND, THIRD = (dt.date(2024, 10, d) for d in (23, 24, 25))


TRADES = [
    (23, 1, "TX", "202411", "90001", "10"),
    (23, 2, "TX", "0202411", "90002", "12"),
    (23, 3, "TX", "202412", "90003", "50"),
    (23, 4, "MTX", "202411", "90003", "99"),
    (24, 1, "TX", "202411", "90001", "20"),
    (24, 2, "TX", "202411", "9:1", "21"),
]


def test_files_and_rejections_come_with_the_bars(spark, landed, tmp_path):
    folder = str(tmp_path / "out")
    data = landed(*TRADES)
    bars.ticks_to_bars(spark, data, folder)
    table = BarTable(folder)
    files = [(r.file_name, r.content) for r in table.files(spark).collect()]
    assert files == [("20241023.txt", "2024-10-23,09:01:00,10.0,12.0,10.0,12.0")]
    rejected = [tuple(r) for r in table.rejected(spark).collect()]
    assert rejected == [(SECOND, "202411", "malformed date or time in line 2")]
    # a line that makes an accepted archive a rejected one takes its file out of the result
    landed((23, 9, "TX", "202411", None, "1"), (25, 1, "TX", "202411", "100000", "7"))
    assert [r.file_name for r in bars.bar_text_files(spark, data, folder).collect()] == ["20241025.txt"]
    assert {r.archive_date for r in table.rejected(spark).collect()} == {FIRST, SECOND}


def test_backfill_leaves_finished_archives_alone(spark, landed, tmp_path):
    folder = tmp_path / "backfill"
    (folder / "files").mkdir(parents=True)
    (folder / "files" / "20241023.txt").write_text("written by an earlier run")
    data = landed(*TRADES, (25, 1, "TX", "202411", "100000", "7"))
    want = {"20241023.txt": "written by an earlier run", "20241025.txt": "2024-10-25,10:01:00,7.0,7.0,7.0,7.0"}
    for _ in range(2):
        got = {r.file_name: r.content for r in bars.resume_bar_backfill(spark, data, str(folder)).collect()}
        assert got == want
    table = BarTable(str(folder))
    assert table.finished(spark) == [FIRST, SECOND, THIRD]
    stored = spark.read.parquet(str(folder / "partials"))
    assert {r.archive_date for r in stored.collect()} == {SECOND, THIRD}


def test_loads_add_up_and_a_repeated_load_changes_nothing(spark, tmp_path):
    table = BarTable(str(tmp_path / "table"))
    first = trade_lines(spark, (23, 5, "TX", "202412", "90030", "3"), (24, 1, "TX", "202412", "90000", "4"))
    second = trade_lines(spark, (23, 1, "TX", "202412", "90010", "9"), (23, 7, "TX", "202412", "90050", "5"))
    assert len(table.add(typed_ticks(first))) == 2 and table.add(typed_ticks(second)) == [FIRST]
    table.add(typed_ticks(second))
    got = {r.archive_date: (r.open, r.high, r.low, r.close) for r in table.bars(spark).collect()}
    assert got == {FIRST: (9.0, 9.0, 3.0, 5.0), SECOND: (4.0, 4.0, 4.0, 4.0)}
    assert table.bars(spark, [SECOND]).count() == 1
    # an older contract that arrives later becomes the front month
    table.add(typed_ticks(trade_lines(spark, (23, 8, "TX", "202411", "90000", "1"))))
    assert table.bars(spark, [FIRST]).first().open == 1.0
