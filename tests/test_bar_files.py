"""The bar text file of one made-up archive, worked out by hand."""

from __future__ import annotations

import os
import tempfile

from tickframe.operators.ticks import typed_ticks
from tickframe.plans.bars import bars_from_ticks
from tickframe.sinks.text_files import read_named_files, render_bar_text, write_named_files

# Made-up trades of one archive: same-second ties, a bucket edge, midnight, lost zeros,
# a junk opening price, a line out of order, an all-junk minute, a far month, a spread,
# another product and a repeated line.
LINES = [
    ("20241022", "TX   ", "202411   ", "150000", "23500"),
    ("20241022", "TX   ", "202411   ", "150000", "23510"),
    ("20241022", "TX   ", "202411   ", "150059", "23490"),
    ("20241022", "TX   ", "202411   ", "150059", "23495"),
    ("20241022", "TX   ", "202411   ", "150100", "23505"),
    ("20241022", "TX   ", "202411   ", "235930", "23450"),
    ("20241023", "TX   ", "202411   ", "5", "23455"),
    ("20241023", "TX   ", "202411   ", "84500", "-"),
    ("20241023", "TX   ", "202411   ", "84530", "23538"),
    ("20241023", "TX   ", "202411   ", "84510", "23530"),
    ("20241023", "TX   ", "202411   ", "84600", "-"),
    ("20241023", "TX   ", "202412   ", "84500", "23600"),
    ("20241023", "TX   ", "202411/202412", "84500", "62"),
    ("20241023", "MTX  ", "202410W4 ", "84500", "23520"),
]

EXPECTED = "\n".join(
    [
        "2024-10-22,15:01:00,23500.0,23510.0,23490.0,23495.0",
        "2024-10-22,15:02:00,23505.0,23505.0,23505.0,23505.0",
        "2024-10-23,00:00:00,23450.0,23450.0,23450.0,23450.0",
        "2024-10-23,00:01:00,23455.0,23455.0,23455.0,23455.0",
        "2024-10-23,08:46:00,23530.0,23538.0,23530.0,23538.0",
    ]
)


def archive(spark, extra=()):
    rows = [
        (i, "Daily_2024_10_23.zip", i + 1, *cells, "1", "-", "-", "")
        for i, cells in enumerate(LINES)
    ]
    rows += [rows[3]] + list(extra)
    return spark.createDataFrame(
        rows,
        "line_id long, archive string, line_no long, trade_date string, product string, "
        "expiry string, trade_time string, price string, volume string, near_price string, "
        "far_price string, auction string",
    )


def test_text_file_content(spark):
    files = render_bar_text(bars_from_ticks(typed_ticks(archive(spark)))).collect()
    assert [(f.file_name, f.content) for f in files] == [("20241023.txt", EXPECTED)]


def test_malformed_time_rejects_the_archive(spark):
    bad = (99, "Daily_2024_10_23.zip", 99, "20241023", "TX", "202411", "9:9:99", "1", "1", "-", "-", "")
    assert bars_from_ticks(typed_ticks(archive(spark, [bad]))).count() == 0


def test_files_written_whole_and_rewritten(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="bars-"), "files")
    files = render_bar_text(bars_from_ticks(typed_ticks(archive(spark))))
    assert write_named_files(spark, files, folder) == 1
    assert write_named_files(spark, files, folder) == 1
    with open(os.path.join(folder, "20241023.txt"), encoding="utf-8") as f:
        assert f.read() == EXPECTED
    back = read_named_files(spark, folder).collect()
    assert [(r.file_name, r.content) for r in back] == [("20241023.txt", EXPECTED)]
