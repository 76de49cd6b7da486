"""Number parsing: report cells with thousands separators, junk becoming null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickframe.functions.text import strip_ws

DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
WHOLE_PATTERN = r"^[+-]?[0-9]+$"


def _clean(col: Column | str, commas: bool) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    c = strip_ws(c)
    if commas:
        c = F.replace(c, F.lit(","), F.lit(""))
    return c


def strip_commas(col: Column | str) -> Column:
    """Remove every comma; the value stays a string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(c, F.lit(","), F.lit(""))


def to_double(col: Column | str, commas: bool = True) -> Column:
    """The cell read as a double; ``-``, empty, ``--`` and other junk give null."""
    c = _clean(col, commas)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def to_long(col: Column | str, commas: bool = True) -> Column:
    """The cell read as a whole number (``-46,780`` gives -46780); anything else is null."""
    c = _clean(col, commas)
    return F.when(c.rlike(WHOLE_PATTERN), c.try_cast("bigint"))


def is_whole_number(col: Column | str, commas: bool = True) -> Column:
    """True when the cell reads as a whole number, false otherwise (null stays false)."""
    return F.coalesce(to_long(col, commas).isNotNull(), F.lit(False))
