"""Filters reach the scan, unfinished writes are not read, and bars need no checkpoint."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickframe.operators.ticks import expiry_number
from tickframe.plans import archives, bars, store
from tickframe.sinks.stores import VersionedTable


def test_date_bounds_reach_the_scan(spark, sf_dir, capsys):
    store.query_index_by_date(spark, sf_dir).explain("formatted")
    pushed = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line)
    assert "GreaterThanOrEqual(date" in pushed and "LessThanOrEqual(date" in pushed


def test_unlimited_range_is_ordered(spark):
    days = [dt.date(2024, 3, d) for d in (9, 2, 7, 4)]
    table = spark.createDataFrame([(d,) for d in days], "date date").repartition(4)
    assert [r.date for r in store.query_by_date(table, limit=0).collect()] == sorted(days)


def test_expiries_of_any_length_compare_as_numbers(spark):
    codes = ["9" * 25, "202411", "0202410", "1" + "0" * 25, "202410W4"]
    rows = spark.createDataFrame([(c,) for c in codes], "expiry string").select(
        "expiry", expiry_number(F.col("expiry")).alias("n")
    )
    ordered = [r.expiry for r in rows.where("n IS NOT NULL").orderBy("n").collect()]
    assert ordered == ["0202410", "202411", "9" * 25, "1" + "0" * 25]


def test_unfinished_version_is_passed_over(spark, tmp_path):
    rows = spark.createDataFrame([(1,), (2,)], "x int")
    table = VersionedTable(str(tmp_path / "history"), rows.schema)
    done = table.write(spark, rows)
    broken = tmp_path / "history" / "v=000002" / "_temporary" / "0"
    broken.mkdir(parents=True)
    (broken / "part-00000.parquet").write_bytes(b"cut off")
    assert table.latest(spark) == done
    later = table.write(spark, rows.limit(1))
    assert table.latest(spark) == later and later != done


def test_bars_read_the_lines_without_a_checkpoint(spark, sf_dir):
    for job in (bars.hourly_bars, bars.bars_all_products):
        files = job(spark, sf_dir).inputFiles()
        assert files and all("tick_lines" in name for name in files)
    # the flagship also writes files and rejections, and all of them come from one stored aggregate
    files = bars.ticks_to_bars(spark, sf_dir).inputFiles()
    assert files and all("/partials/" in name for name in files)


def test_archives_to_trades(spark, sf_dir):
    lines = archives.read_tick_archives(spark, sf_dir)
    trades = archives.trades_from_archives(spark, sf_dir)
    assert trades.where("price IS NOT NULL AND ts IS NOT NULL").count() > 0.8 * lines.where(
        "line_no > 0 AND lower(member) LIKE '%.csv'"
    ).count() > 0
    assert lines.where("error IS NOT NULL").count() < lines.select("archive").distinct().count()
