"""Text cleanup and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around codes and cells: ASCII blanks, no-break space, ideographic space.
WHITE_SPACE = " \t\n\r\f\v\u00a0\u3000"


def strip_ws(col: Column | str) -> Column:
    """Remove white space (not only blanks) from both ends of a string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))


def strip_parentheses(col: Column | str) -> Column:
    """Remove every ASCII ``(...)`` group and the white space just before it.

    Full-width brackets are left alone: ``45,123 (40,001)`` gives ``45,123`` while
    ``甲（乙）`` is unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)\s*\([^)]*\)", "")


def archive_date(col: Column | str) -> Column:
    """Trading day of an archive named like ``Daily_2024_10_23.zip``."""
    c = F.col(col) if isinstance(col, str) else col
    pattern = r"([0-9]{4})_([0-9]{2})_([0-9]{2})"
    parts = [F.regexp_extract(c, pattern, i).try_cast("int") for i in (1, 2, 3)]
    return F.try_make_timestamp_ntz(*parts, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def format_double(col: Column | str) -> Column:
    """Shortest plain decimal text that reads back to the same double, always with a point.

    ``23538`` prints as ``23538.0`` and ``45.95`` as ``45.95``; no exponent is used.
    """
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for digits in range(1, 18):
        text = F.format_string(f"%.{digits}f", c)
        cond = text.try_cast("double") == c
        expr = F.when(cond, text) if expr is None else expr.when(cond, text)
    full = F.format_string("%.17f", c)
    return F.when(c.isNull(), F.lit(None)).otherwise(
        F.regexp_replace(expr.otherwise(full), r"(\.\d*?[1-9])0+$|(\.0)0+$", "$1$2")
    )
