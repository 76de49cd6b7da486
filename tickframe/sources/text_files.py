"""Landed text files: decoding with an encoding fallback, and line splitting.

Spark 4 only reads Big5 with a legacy session switch, so decoding runs as an
Arrow-batched pandas UDF using Python's codecs; every other step is a native
expression.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickframe.workspace import ship_package

DEFAULT_ENCODINGS = ("utf-8", "big5")

DECODED = StructType(
    [StructField("encoding", StringType()), StructField("text", StringType())]
)


def _decoder(encodings: tuple[str, ...]):
    @F.pandas_udf(DECODED)
    def decode(bodies: pd.Series) -> pd.DataFrame:
        names, texts = [], []
        for raw in bodies:
            name = text = None
            if raw is not None:
                for enc in encodings:
                    try:
                        text = bytes(raw).decode(enc)
                        name = enc
                        break
                    except UnicodeDecodeError:
                        continue
            names.append(name)
            texts.append(text)
        return pd.DataFrame({"encoding": names, "text": texts})

    return decode


def decode_text(body: Column | str, encodings: tuple[str, ...] = DEFAULT_ENCODINGS) -> Column:
    """Struct of the first encoding that decodes the whole body, and the text."""
    ship_package()
    c = F.col(body) if isinstance(body, str) else body
    return _decoder(tuple(encodings))(c)


def split_lines(text: Column) -> Column:
    """Lines ending in CR LF or LF; a final empty line (after the last break) is dropped."""
    body = F.regexp_replace(text, r"\r?\n$", "")
    return F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(body, r"\r?\n")
    )
