"""Rows out of landed JSON responses.

Bodies hold ``data`` as an array of arrays of strings (optionally named by ``fields``),
or a series of ``{"x": epoch ms, "y": value}`` points. Parsing is ``from_json`` with a
fixed schema; whole-payload checks run as higher-order functions over the parsed array,
so rejecting a payload needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATA_SCHEMA = "data array<array<string>>"
SERIES_SCHEMA = "put_call_options struct<data: array<struct<x: double, y: double>>>"

Parser = Callable[[Column], Column]


def feed_payloads(api: DataFrame, feed: str) -> DataFrame:
    """Responses of one feed."""
    return api.where(F.col("feed") == F.lit(feed))


def fetched_ok(col_status: str = "http_status", col_body: str = "body") -> Column:
    return (F.col(col_status) == F.lit(200)) & F.col(col_body).isNotNull()


def with_data(payloads: DataFrame) -> DataFrame:
    """Adds ``data``: the parsed array of string arrays, null when absent or not JSON."""
    return payloads.withColumn(
        "data", F.when(fetched_ok(), F.from_json("body", DATA_SCHEMA).getField("data"))
    )


def data_payloads(api: DataFrame, feed: str) -> DataFrame:
    """Valid payloads of a feed: fetched with status 200 and holding a ``data`` array."""
    return with_data(feed_payloads(api, feed)).where(F.col("data").isNotNull())


def cells_ok(columns: list[tuple[str, Parser]]) -> Callable[[Column], Column]:
    """Predicate on one data row: every parsed cell is non-null."""

    def check(row: Column) -> Column:
        cond = F.lit(True)
        for i, (_, parse) in enumerate(columns):
            cond = cond & parse(F.get(row, i)).isNotNull()
        return cond

    return check


def strict_rows(payloads: DataFrame, columns: list[tuple[str, Parser]]) -> DataFrame:
    """Typed rows of payloads where every cell parses; one bad cell drops the payload.

    Returns the payload columns, ``pos`` (row position) and one column per parser.
    """
    good = payloads.where(F.forall("data", cells_ok(columns)))
    return exploded(good, columns)


def exploded(payloads: DataFrame, columns: list[tuple[str, Parser]]) -> DataFrame:
    rows = payloads.select(
        "payload_id", "query_key", "fetched_at", F.posexplode("data").alias("pos", "cells")
    )
    return rows.select(
        "payload_id",
        "query_key",
        "fetched_at",
        "pos",
        *[parse(F.get(F.col("cells"), i)).alias(name) for i, (name, parse) in enumerate(columns)],
    )


def last_row_per(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Within each key, the values of the row with the largest ``pos`` (the last row)."""
    agg = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("pos")).alias("v")
    )
    return agg.select(*keys, *[F.col("v").getField(v).alias(v) for v in values])


def latest_fetch_per(rows: DataFrame, keys: list[str], values: list[str], id_col: str = "payload_id") -> DataFrame:
    """Within each key, the values from the payload fetched last (ties: larger id).

    A key held twice by that payload takes its later row when the rows carry ``pos``.
    An aggregate rather than a window, so a key holding many rows combines map-side.
    """
    tie = [F.col("pos")] if "pos" in rows.columns else []
    order = F.struct(F.col("fetched_at"), F.col(id_col), *tie)
    agg = rows.groupBy(*keys).agg(F.max_by(F.struct(*values, id_col), order).alias("v"))
    return agg.select(*keys, *[F.col("v").getField(v).alias(v) for v in [*values, id_col]])


def latest_payload_rows(rows: DataFrame, key: str, id_col: str = "payload_id") -> DataFrame:
    """All rows of the payload fetched last for each value of ``key`` (ties: larger id)."""
    winners = rows.groupBy(key).agg(
        F.max(F.struct(F.col("fetched_at"), F.col(id_col))).getField(id_col).alias(id_col)
    )
    return rows.join(winners, [key, id_col], "left_semi")


def series_payloads(api: DataFrame, feed: str) -> DataFrame:
    """Valid sentiment payloads with ``points``: the array at ``put_call_options.data``."""
    parsed = F.from_json("body", SERIES_SCHEMA)
    p = feed_payloads(api, feed).withColumn(
        "points", F.when(fetched_ok(), parsed.getField("put_call_options").getField("data"))
    )
    return p.where(F.col("points").isNotNull())
