"""ZIP archive reading on small made-up archives, broken ones included."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

from tickframe.plans import archives
from tickframe.sources.archives import read_archives

TEXT = "成交日期,商品代號,到期月份(週別),成交時間,成交價格\r\n20241023,TX   ,202411   ,84530,23538\r\n"


def zip_bytes(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def test_members_encodings_and_errors(spark):
    folder = tempfile.mkdtemp(prefix="archives-")
    files = {
        "Daily_2024_10_23.zip": zip_bytes(
            {"a.txt": b"x", "b.CSV": TEXT.encode("big5"), "c.csv": b"other"}
        ),
        "Daily_2024_10_24.zip": zip_bytes({"d.csv": TEXT.encode("utf-8")}),
        "Daily_2024_10_25.zip": b"this is not a zip file",
        "Daily_2024_10_28.zip": zip_bytes({"notes.txt": b"none"}),
    }
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    lines = read_archives(spark, folder)
    got = {(r.archive, r.member, r.encoding, r.line_no, r.error) for r in lines.collect()}
    assert ("Daily_2024_10_23.zip", "b.CSV", "big5", 1, None) in got
    assert ("Daily_2024_10_24.zip", "d.csv", "utf-8", 1, None) in got
    assert ("Daily_2024_10_25.zip", None, None, None, "not a zip archive") in got
    assert ("Daily_2024_10_28.zip", None, None, None, "no csv or rpt member") in got
    texts = {r.archive: r.line for r in lines.where("line_no = 1").collect()}
    assert texts["Daily_2024_10_23.zip"] == texts["Daily_2024_10_24.zip"]


HEADER = "成交價格,商品代號,成交日期,成交時間,到期月份(週別),成交數量(B+S)"


def csv(*rows: str, header: str = HEADER) -> bytes:
    return "\r\n".join([header, *rows, ""]).encode("big5")


def damaged(data: bytes) -> bytes:
    """The archive with a few bytes of its first member flipped."""
    return data[:60] + bytes(255 - b for b in data[60:70]) + data[70:]


def test_bad_archives_never_stop_the_others(spark, tmp_path):
    """Made-up archives; every expected row and reason is worked out by hand."""
    good = ["10,TX  ,20241023,84501,202411 ,2", "", "12,TX,20241023,84559,202411", "9,TX,20241023,84502,202412,2"]
    whole = zip_bytes({"a.CSV": csv(*good), "b.csv": csv("1,TX,20241023,84501,202410,2")})
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("a.csv", csv(*good * 50))
    fetches = [
        (1, "Daily_2024_10_23.zip", 200, whole),
        (2, "Daily_2024_10_23.zip", 200, zip_bytes({"x.csv": csv("7,TX,20241023,1,202411,2")})),
        (3, "Daily_2024_10_24.zip", 200, damaged(packed.getvalue())),
        (4, "Daily_2024_10_24.zip", 200, whole[: len(whole) // 2]),
        (5, "Daily_2024_10_24.zip", 200, zip_bytes({"x.rpt": b"1"})),
        (6, "Daily_2024_10_24.zip", 200, zip_bytes({"x.csv": csv("1,TX", header="成交價格,商品代號")})),
        (7, "Daily_2024_10_24.zip", 200, zip_bytes({"x.csv": csv(*good, "9,TX,20241023,9:1,202411,2")})),
        (8, "Daily_2024_10_24.zip", 404, None),
        (9, "Daily_2024_10_24.zip", 200, None),
        (10, "Daily_2024_10_24.zip", 200, b""),
        (11, "Daily_2024_10_24.zip", 200, zip_bytes({"x.csv": b""})),
        (12, "Daily_2024_10_24.zip", 200, zip_bytes({"x.csv": csv()})),
    ]
    schema = "archive_id bigint, archive string, http_status int, body binary"
    spark.createDataFrame(fetches, schema).write.parquet(str(tmp_path / "tick_archives.parquet"))
    folder = str(tmp_path / "out")
    bars = archives.zip_archives_to_bars(spark, str(tmp_path), folder).collect()
    day = dt.date(2024, 10, 23)
    assert sorted(map(tuple, bars)) == [
        (1, day, dt.datetime(2024, 10, 23, 8, 46), 10.0, 12.0, 10.0, 12.0),
        (2, day, dt.datetime(2024, 10, 23, 0, 1), 7.0, 7.0, 7.0, 7.0),
    ]
    result = archives.ArchiveBars(folder)
    reasons = {r.id: r.reason for r in result.report(spark).collect()}
    assert sorted(reasons) == [3, 4, 5, 6, 7, 8, 9, 10, 11]
    assert reasons[3].startswith("damaged member") and reasons[4] == reasons[10] == "not a zip archive"
    assert reasons[5] == "no csv member" and reasons[6] == "missing column: 成交日期, 到期月份(週別), 成交時間"
    assert reasons[7] == "malformed date or time in line 5" and reasons[8] == "http status 404" and reasons[9] == "no body"
    assert reasons[11].startswith("missing column")
    trades = result.trades(spark).where("id = 1").orderBy("line_no").collect()
    assert [(t.line_no, t.expiry, t.price, t.volume) for t in trades] == [
        (1, "202411", 10.0, 2), (3, "202411", 12.0, None), (4, "202412", 9.0, 2)
    ]
