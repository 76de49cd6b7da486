"""Landed ZIP trade archives: pick the member, decode it, number its lines.

Archives are read with Spark's ``binaryFile`` source, one row per archive. A pandas
function over Arrow batches opens each archive, takes the first member whose name ends
in ``.csv`` or ``.rpt`` (any case), decodes the whole member with the first encoding
that works and emits its lines in bounded batches. An archive that is not a ZIP, has
no such member, is damaged or cannot be decoded gives one error row and does not stop
the others.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickframe.workspace import ship_package

ARCHIVE_LINES = (
    "archive string, member string, encoding string, line_no long, line string, error string"
)
MEMBER_SUFFIXES = (".csv", ".rpt")
ENCODINGS = ("utf-8", "big5")
BATCH_LINES = 10_000
# Columns that bars are made of.
NEEDED = ("trade_date", "product", "expiry", "trade_time", "price")

# Header labels of the trade CSV and the tick-line column each one fills.
CSV_LABELS = {
    "成交日期": "trade_date",
    "商品代號": "product",
    "到期月份(週別)": "expiry",
    "成交時間": "trade_time",
    "成交價格": "price",
    "成交數量(B+S)": "volume",
    "近月價格": "near_price",
    "遠月價格": "far_price",
    "開盤集合競價": "auction",
}


def open_member(content: bytes, suffixes: tuple[str, ...], encodings: tuple[str, ...]) -> tuple[str, str, list[str]]:
    """Name, encoding and lines of an archive's first member with one of the suffixes.

    Whatever is wrong with the archive is raised as ``ValueError`` with a short reason.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        raise ValueError("not a zip archive") from None
    except Exception as error:
        raise ValueError(f"unreadable archive: {error}") from error
    members = [m for m in archive.namelist() if m.lower().endswith(suffixes)]
    if not members:
        raise ValueError(f"no {' or '.join(x.strip('.') for x in suffixes)} member")
    try:
        raw = archive.read(members[0])
    except Exception as error:  # bad checksum, damaged or cut-off data, encryption, unknown compression
        raise ValueError(f"damaged member: {error}") from error
    for encoding in encodings:
        try:
            text = raw.decode(encoding)
        except UnicodeDecodeError:
            continue
        lines = re.split(r"\r?\n", text)
        return members[0], encoding, lines[:-1] if lines[-1] == "" else lines
    raise ValueError("undecodable")


def _lines_of(archives: Iterator[pd.DataFrame], suffixes, encodings) -> Iterator[pd.DataFrame]:
    columns = ["archive", "member", "encoding", "line_no", "line", "error"]
    for pdf in archives:
        for path, content in zip(pdf["path"], pdf["content"]):
            name = str(path).rsplit("/", 1)[-1]
            try:
                member, encoding, lines = open_member(bytes(content), suffixes, encodings)
            except ValueError as error:
                yield pd.DataFrame([[name, None, None, None, None, str(error)]], columns=columns)
                continue
            for start in range(0, len(lines), BATCH_LINES):
                chunk = lines[start : start + BATCH_LINES]
                yield pd.DataFrame(
                    {
                        "archive": name,
                        "member": member,
                        "encoding": encoding,
                        "line_no": range(start, start + len(chunk)),
                        "line": chunk,
                        "error": None,
                    },
                    columns=columns,
                )


def archive_lines(
    binaries: DataFrame,
    suffixes: tuple[str, ...] = MEMBER_SUFFIXES,
    encodings: tuple[str, ...] = ENCODINGS,
) -> DataFrame:
    """Numbered decoded lines (0 is the header) of every archive in a ``binaryFile`` frame."""
    ship_package(binaries.sparkSession)
    sfx = tuple(s.lower() for s in suffixes)

    def run(batches):
        return _lines_of(batches, sfx, tuple(encodings))

    return binaries.select("path", "content").mapInPandas(run, ARCHIVE_LINES)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the ZIP archives under ``path`` (a folder or glob of ``*.zip`` files)."""
    return archive_lines(spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path))


def _trades_of(archives: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trade lines, or one row with the reason, for every archive of the batches."""
    schema = pa.schema([("id", pa.int64()), ("archive", pa.string()), ("line_no", pa.int64())])
    for name in [*CSV_LABELS.values(), "error"]:
        schema = schema.append(pa.field(name, pa.string()))

    def rows(key: int, archive: str, n: int, **columns) -> pa.RecordBatch:
        columns |= {"id": [key] * n, "archive": [archive] * n}
        return pa.RecordBatch.from_arrays(
            [pa.array(columns.get(f.name) or [None] * n, f.type) for f in schema], schema=schema
        )

    for batch in archives:
        for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
            try:
                if row["content"] is None:
                    raise ValueError(row["missing"])
                _, _, lines = open_member(row["content"], (".csv",), ENCODINGS)
                labels = [x.strip() for x in (lines or [""])[0].removeprefix("\ufeff").split(",")]
                places = {name: labels.index(label) for label, name in CSV_LABELS.items() if label in labels}
                absent = [label for label, name in CSV_LABELS.items() if name in NEEDED and name not in places]
                if absent:
                    raise ValueError(f"missing column: {', '.join(absent)}")
            except ValueError as error:
                yield rows(row["id"], row["archive"], 1, error=[str(error)])
                continue
            for start in range(1, len(lines), BATCH_LINES):
                numbered = enumerate(lines[start : start + BATCH_LINES], start)
                cells = [(n, line.split(",")) for n, line in numbered if line]
                columns = {name: [c[i] if i < len(c) else None for _, c in cells] for name, i in places.items()}
                yield rows(row["id"], row["archive"], len(cells), line_no=[n for n, _ in cells], **columns)


def archive_trades(archives: DataFrame) -> DataFrame:
    """Trade lines of headed CSV archives in the landed tick-line layout, in one pass.

    ``archives`` has ``id``, ``archive`` (its file name), ``content`` and ``missing``, the reason
    for a null content. Columns are found by label, whatever their order; absent cells are null.
    An archive that can't be read, or lacks a column that bars need, gives a single row with
    ``error`` and nothing else, and never stops the others. A CSV without trades gives no rows.
    """
    ship_package(archives.sparkSession)
    texts = ", ".join(f"{name} string" for name in CSV_LABELS.values())
    return archives.select("id", "archive", "content", "missing").mapInArrow(
        _trades_of, f"id bigint, archive string, line_no bigint, {texts}, error string"
    )
