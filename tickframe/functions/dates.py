"""Date and timestamp parsing for exchange feeds.

Timestamps are naive local times (``timestamp_ntz``), so no session time zone
shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _ymd(year: Column, month: Column, day: Column) -> Column:
    text = F.concat_ws(
        "-", F.lpad(year, 4, "0"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0")
    )
    return F.try_to_date(text, "yyyy-MM-dd")


def roc_date(col: Column | str) -> Column:
    """Republic of China date ``y/M/d`` to a date: year plus 1911 (``113/02/29`` is 2024-02-29)."""
    c = F.btrim(_c(col))
    pattern = r"^([0-9]{1,3})/([0-9]{1,2})/([0-9]{1,2})$"
    year = (F.regexp_extract(c, pattern, 1).try_cast("int") + F.lit(1911)).cast("string")
    return F.when(
        c.rlike(pattern),
        _ymd(year, F.regexp_extract(c, pattern, 2), F.regexp_extract(c, pattern, 3)),
    )


def parse_slash_date(col: Column | str) -> Column:
    """``yyyy/M/d`` with optional zero padding (``2024/9/9`` or ``2024/09/09``)."""
    c = F.btrim(_c(col))
    pattern = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$"
    return F.when(
        c.rlike(pattern),
        _ymd(
            F.regexp_extract(c, pattern, 1),
            F.regexp_extract(c, pattern, 2),
            F.regexp_extract(c, pattern, 3),
        ),
    )


def parse_ymd(col: Column | str) -> Column:
    """``yyyyMMdd`` to a date; anything else is null."""
    c = _c(col)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def _tick_parts(date_col: Column, time_col: Column):
    ok = date_col.rlike(r"^[0-9]{8}$") & time_col.rlike(r"^[0-9]{1,6}$")
    t = F.lpad(time_col, 6, "0")
    year = F.substring(date_col, 1, 4).try_cast("int")
    month = F.substring(date_col, 5, 2).try_cast("int")
    day = F.substring(date_col, 7, 2).try_cast("int")
    hour = F.substring(t, 1, 2).try_cast("int")
    minute = F.substring(t, 3, 2).try_cast("int")
    sec = F.substring(t, 5, 2).try_cast("int")
    ok = ok & (hour < 24) & (minute < 60) & (sec < 60)
    return ok, year, month, day, hour, minute, sec


def tick_timestamp(date_col: Column | str, time_col: Column | str) -> Column:
    """Trade date ``yyyyMMdd`` plus a time left-padded to ``HHmmss`` (``84500`` is 08:45:00).

    Null, non-digit, over-long or out-of-range values give null.
    """
    ok, year, month, day, hour, minute, sec = _tick_parts(_c(date_col), _c(time_col))
    return F.when(ok, F.try_make_timestamp_ntz(year, month, day, hour, minute, sec))


def tick_seconds(date_col: Column | str, time_col: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of the same naive timestamp, as a long."""
    return F.timestamp_diff("SECOND", F.expr(EPOCH_NTZ), tick_timestamp(date_col, time_col))


def seconds_to_timestamp(col: Column | str) -> Column:
    """Naive timestamp from seconds since 1970-01-01 00:00:00."""
    return F.timestamp_add("SECOND", _c(col), F.expr(EPOCH_NTZ))


def epoch_ms_to_date(col: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds, whatever the session time zone."""
    ms = _c(col).try_cast("double")
    return F.date_from_unix_date(F.floor(ms / F.lit(86400000.0)).cast("int"))
