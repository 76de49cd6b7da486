"""Column functions: number and date parsing, text cleanup and value formatting.

All are native Spark expressions, so they stay inside whole-stage code generation.
"""

from tickframe.functions.dates import (
    epoch_ms_to_date,
    parse_slash_date,
    parse_ymd,
    roc_date,
    seconds_to_timestamp,
    tick_seconds,
    tick_timestamp,
)
from tickframe.functions.numbers import (
    is_whole_number,
    strip_commas,
    to_double,
    to_long,
)
from tickframe.functions.text import (
    archive_date,
    format_double,
    strip_parentheses,
    strip_ws,
)

__all__ = [
    "archive_date",
    "epoch_ms_to_date",
    "format_double",
    "is_whole_number",
    "parse_slash_date",
    "parse_ymd",
    "roc_date",
    "seconds_to_timestamp",
    "strip_commas",
    "strip_parentheses",
    "strip_ws",
    "tick_seconds",
    "tick_timestamp",
    "to_double",
    "to_long",
]
