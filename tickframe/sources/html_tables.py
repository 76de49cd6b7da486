"""Tables out of landed HTML report pages.

The grid work (row and column spans) is per-page imperative logic, so it runs in a Python
UDF built on the standard library's ``html.parser``; pages are spread over tasks like any
other rows, and the result comes back as ``array<array<string>>`` for native explode and
projection. The UDFs take plain rows, which Spark hands to a Python worker a hundred at a
time; an Arrow batch would hold thousands of pages. They are marked as nondeterministic: where
rows are exploded, Spark would otherwise parse each page twice, in two Python workers, first
to drop pages without rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from html.parser import HTMLParser
from typing import TYPE_CHECKING

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tickframe.workspace import ship_package

if TYPE_CHECKING:
    import pyarrow as pa

ROWS = ArrayType(ArrayType(StringType()))
#: Pages of an Arrow column whose cells are held at a time.
PAGES = 32


def _span(value: str | None) -> int:
    try:
        n = int(str(value).strip())
    except (TypeError, ValueError):
        return 1
    return n if n > 0 else 1


class _Tables(HTMLParser):
    """Collects every top-level table as rows of ``(tag, text, rowspan, colspan)`` cells."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[list[list[tuple[str, str, int, int]]]] = []
        self.texts: list[list[str]] = []
        self.depth = 0
        self.row: list | None = None
        self.cell: list | None = None

    def _close_cell(self) -> None:
        if self.cell is not None and self.row is not None:
            tag, parts, rs, cs = self.cell
            self.row.append((tag, "".join(parts).strip(), rs, cs))
        self.cell = None

    def _close_row(self) -> None:
        self._close_cell()
        if self.row is not None and self.depth == 1:
            self.tables[-1].append(self.row)
        self.row = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.depth += 1
            if self.depth == 1:
                self.tables.append([])
                self.texts.append([])
            return
        if self.depth != 1:
            return
        if tag == "tr":
            self._close_row()
            self.row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self.row is None:
                self.row = []
            a = dict(attrs)
            self.cell = [tag, [], _span(a.get("rowspan")), _span(a.get("colspan"))]

    def handle_endtag(self, tag):
        if tag == "table":
            if self.depth == 1:
                self._close_row()
            self.depth = max(0, self.depth - 1)
            return
        if self.depth != 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()

    def handle_data(self, data):
        if self.depth >= 1:
            self.texts[-1].append(data)
            if self.cell is not None:
                self.cell[1].append(data)


def parse_tables(html: str):
    p = _Tables()
    p.feed(html)
    p.close()
    if p.depth >= 1:
        p._close_row()
    return p.tables, ["".join(t) for t in p.texts]


def expand_spans(rows) -> list[list[str]]:
    """Body rows of a table with spanning cells repeated; all-``<th>`` rows dropped."""
    pending: dict[int, list] = {}
    out = []
    for row in rows:
        if not row:
            continue
        cells: list[str] = []
        col = 0

        def carry():
            nonlocal col
            while col in pending:
                left, text = pending[col]
                cells.append(text)
                if left <= 1:
                    del pending[col]
                else:
                    pending[col] = [left - 1, text]
                col += 1

        for _tag, text, rs, cs in row:
            carry()
            for _ in range(cs):
                cells.append(text)
                if rs > 1:
                    pending[col] = [rs - 1, text]
                col += 1
        carry()
        if all(tag == "th" for tag, *_ in row):
            continue
        out.append(cells)
    return out


def in_pieces(batches: Iterator[pa.Array], rows_of: Callable[[str], list | None]) -> Iterator[pa.Array]:
    """For pages in Arrow columns: the rows of every page in turn, at most ``PAGES`` pages at a time.

    Null for a null page.
    """
    import pyarrow as pa  # workers that get plain rows do without it

    kind = pa.list_(pa.list_(pa.string()))
    for batch in batches:
        for start in range(0, len(batch), PAGES):
            pages = batch.slice(start, PAGES)
            yield pa.array([rows_of(p.as_py()) if p.is_valid else None for p in pages], kind)


def _first_rows(html: str | None) -> list[list[str]] | None:
    tables = parse_tables(html)[0] if html is not None else []
    return expand_spans(tables[0]) if tables else None


def first_table_rows(body: Column | str) -> Column:
    """Body rows of the first ``<table>`` as cell texts, spans expanded, header rows dropped.

    Cell text has tags removed, entities decoded and surrounding white space trimmed.
    Null for a page without a table.
    """
    ship_package()
    c = F.col(body) if isinstance(body, str) else body
    return F.udf(_first_rows, ROWS, useArrow=False).asNondeterministic()(c)


def _keyword_table_udf(keywords: tuple[str, ...], skip_rows: int, min_cells: int):
    def rows_of(html: str | None) -> list[list[str]] | None:
        if html is None:
            return None
        for table, text in zip(*parse_tables(html)):
            if all(k in text for k in keywords):
                cells = [[t for tag, t, _, _ in row if tag == "td"] for row in table[skip_rows:]]
                return [tds for tds in cells if len(tds) >= min_cells]
        return None

    return F.udf(rows_of, ROWS, useArrow=False)


def keyword_table_rows(
    body: Column | str,
    keywords: tuple[str, ...],
    skip_rows: int = 2,
    min_cells: int = 9,
) -> Column:
    """Rows of the first table whose text holds every keyword, spans not expanded.

    The first ``skip_rows`` rows are skipped, and only rows with at least ``min_cells``
    ``<td>`` cells are kept.
    """
    ship_package()
    c = F.col(body) if isinstance(body, str) else body
    return _keyword_table_udf(tuple(keywords), skip_rows, min_cells).asNondeterministic()(c)
