"""HTML table extraction and the position parser on small made-up pages."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa

from tickframe.plans import reports
from tickframe.sources.html_tables import PAGES, expand_spans, first_table_rows, in_pieces, parse_tables

HEADER = (
    "<tr><th rowspan='3'>序號</th><th rowspan='3'>商品<br>名稱</th><th rowspan='3'>身份別</th>"
    "<th colspan='6'>交易</th><th colspan='6'>未平倉</th></tr>"
    "<tr>" + "<th colspan='2'>x</th>" * 6 + "</tr>"
    "<tr>" + "<th>口數</th><th>金額</th>" * 6 + "</tr>"
)


def block(serial, product, start):
    out = []
    for i, who in enumerate(("自營商", "投信", "外資")):
        cells = "".join(f"<td>{start + i * 100 + k:,}</td>" for k in range(12))
        lead = (
            f"<td rowspan='3'>{serial}</td><td rowspan='3'>\n  {product}\n</td>" if i == 0 else ""
        )
        out.append(f"<tr>{lead}<td>{who}</td>{cells}</tr>")
    return "".join(out)


# A made-up day-position page: three header rows, then four products.
PAGE = (
    "<html><body><form><label>日期</label><label>商品</label></form><table>"
    + HEADER
    + block(1, "臺股期貨", 1000)
    + block(2, "電子期貨", 2000)
    + block(3, "小型臺指期貨", 3000)
    + block(4, "微型臺指期貨", 4000)
    + "<tr><td colspan='3'>期貨合計</td>" + "<td>1</td>" * 12 + "</tr>"
    + "</table></body></html>"
)


def test_spans_are_expanded_and_headers_dropped():
    tables, _ = parse_tables(PAGE)
    rows = expand_spans(tables[0])
    assert len(rows) == 13
    assert rows[1][:3] == ["1", "臺股期貨", "投信"]
    assert all(len(r) == 15 for r in rows)
    assert rows[-1][:3] == ["期貨合計"] * 3


def test_unclosed_cells_and_entities():
    page = "<table><tr><td>a &amp; b<td> c <tr><td rowspan=2>x<td>1</tr><tr><td>2</table>"
    tables, _ = parse_tables(page)
    assert expand_spans(tables[0]) == [["a & b", "c"], ["x", "1"], ["x", "2"]]


def test_positions_from_pages(spark):
    # made-up fetches of one date: an ok page, a no-data page and a failed fetch
    no_data = "<html><label>日期</label><label>商品</label><p>查無資料</p></html>"
    df = spark.createDataFrame(
        [
            (1, "futContractsDate", "2024/8/26", dt.datetime(2024, 8, 26, 16), 200, PAGE),
            (2, "futContractsDate", "2024/8/26", dt.datetime(2024, 8, 26, 9), 200, no_data),
            (3, "futContractsDate", "2024/8/26", dt.datetime(2024, 8, 26, 9), 503, None),
        ],
        "payload_id long, feed string, query_date string, fetched_at timestamp_ntz, "
        "http_status int, body string",
    )
    status = {r.payload_id: r.status for r in reports.classified(df).collect()}
    assert status == {1: "ok", 2: "no_data", 3: "failed"}
    rows = reports.day_positions(df).orderBy("row_no").collect()
    assert len(rows) == 9
    assert {r.product_name for r in rows} == {"臺股期貨", "小型臺指期貨", "微型臺指期貨"}
    assert rows[0].request_date == dt.date(2024, 8, 26)
    assert rows[0].long_trade_lots == 1000 and rows[0].net_oi_amount == 1011


def test_a_batch_of_pages_is_parsed_in_pieces():
    parsed = []
    pages = pa.array([None, *map(str, range(2 * PAGES))])
    pieces = in_pieces(iter([pages, pages[:0]]), lambda html: parsed.append(html) or [[html]])
    assert next(pieces).to_pylist() == [None, *([[str(i)]] for i in range(PAGES - 1))]
    assert len(parsed) == PAGES - 1  # the rest of the batch waits until this piece is gone
    assert [len(p) for p in pieces] == [PAGES, 1]


def test_rows_stay_with_their_page_across_pieces(spark):
    table = "case when id % 5 > 0 then concat('<table><tr><td>', id, '</td></tr></table>') end"
    pages = spark.range(0, 3 * PAGES + 1, 1, 1).selectExpr("id", f"{table} as body")
    got = {r.id: r.rows for r in pages.select("id", first_table_rows("body").alias("rows")).collect()}
    assert got == {i: [[str(i)]] if i % 5 else None for i in range(3 * PAGES + 1)}
