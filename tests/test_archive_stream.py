"""The bar store under refetched, late, failed and repeated archives, all made up here."""

from __future__ import annotations

import datetime as dt

from tickframe.sinks.text_files import read_named_files
from tickframe.streaming.archives import current_bars, failed_fetches, run_archive_stream
from test_archives import csv, zip_bytes

SCHEMA = "archive_id bigint, archive string, fetched_at timestamp_ntz, http_status int, body binary"
AT = lambda hour: dt.datetime(2024, 10, 24, hour)


def test_the_last_good_fetch_of_a_day_counts(spark, tmp_path):
    data, root = str(tmp_path / "data"), str(tmp_path / "store")
    trades = lambda *prices: zip_bytes({"a.csv": csv(*[f"{p},TX,20241023,9{m:02d}00,202411,2" for m, p in prices])})
    first = (1, "Daily_2024_10_23.zip", AT(10), 200, trades((0, 10), (1, 11)))
    revised = (2, "Daily_2024_10_23.zip", AT(12), 200, trades((0, 20)))

    def step(*fetches) -> list[tuple]:
        landing = spark.createDataFrame(fetches, SCHEMA).coalesce(1).write.mode("append")
        landing.parquet(f"{data}/tick_archives.parquet")
        run_archive_stream(spark, data, root, max_files=1)
        return sorted((r.archive_date.day, r.bar_end.minute, r.open, r.archive_id) for r in current_bars(spark, root).collect())

    assert step(first, (7, "notes.zip", AT(10), 200, trades((0, 1)))) == [(23, 1, 10.0, 1), (23, 2, 11.0, 1)]
    assert step(revised, revised, (3, "Daily_2024_10_24.zip", AT(12), 200, trades((5, 30)))) == [
        (23, 1, 20.0, 2), (24, 6, 30.0, 3)
    ]
    # a late arrival of an older fetch, a newer one that failed, and one delivered again
    late = (4, "Daily_2024_10_23.zip", AT(11), 200, trades((0, 40), (3, 41)))
    broken = (5, "Daily_2024_10_23.zip", AT(13), 200, b"<html>")
    assert step(late, broken, revised) == [(23, 1, 20.0, 2), (24, 6, 30.0, 3)]
    assert {(r.id, r.reason) for r in failed_fetches(spark, root).collect()} == {(5, "not a zip archive")}
    files = {r.file_name: r.content for r in read_named_files(spark, f"{root}/files").collect()}
    assert files == {
        "20241023.txt": "2024-10-23,09:01:00,20.0,20.0,20.0,20.0",
        "20241024.txt": "2024-10-23,09:06:00,30.0,30.0,30.0,30.0",
    }
