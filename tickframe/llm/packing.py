"""Packing tokenised documents into fixed-length training sequences.

Each task packs its documents online with a fixed number of open sequences. What does not
fill a sequence by itself goes to the open sequence it fits best; when none has room, the
fullest is closed. The sequences still open when a task ends are merged with those of
other tasks, a bounded number of tasks at a time.

Null and empty texts hold only the end token and are packed like any other. Repeated rows
are packed as often as they occur.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.storage import documents, stored
from tickframe.llm.tokens import byte_encoder, tokenizer_file
from tickframe.llm.words import text_slices
from tickframe.workspace import ship_package

LENGTH = 2048
OPEN_SEQUENCES = 64
#: Tasks whose open sequences are merged together.
MERGED_TASKS = 64

PIECE_FIELDS = {
    "start": pa.int64(),
    "length": pa.int64(),
    "ids_crc32": pa.int64(),
    "doc_tokens": pa.int64(),
    "part": pa.int32(),
    "window": pa.int64(),
    "offset": pa.int64(),
}


class OpenWindows:
    """Best-fit packing with a bounded number of open windows."""

    def __init__(self, length: int = LENGTH, most_open: int = OPEN_SEQUENCES):
        self.length, self.most_open = length, most_open
        self.filled: dict[int, int] = {}
        self.opened = 0

    def place(self, size: int) -> tuple[int, int]:
        """The window for an item of up to ``length`` tokens, and its offset there."""
        if size == self.length:
            self.opened += 1
            return self.opened - 1, 0
        room = self.length - size
        fits = [(filled, window) for window, filled in self.filled.items() if filled <= room]
        if fits:
            filled, window = max(fits)
        else:
            if len(self.filled) >= self.most_open:
                del self.filled[max(self.filled, key=self.filled.get)]
            window, filled = self.opened, 0
            self.opened += 1
        if filled + size == self.length:
            self.filled.pop(window, None)
        else:
            self.filled[window] = filled + size
        return window, filled


def pack_documents(content, end_id: int):
    """A task that encodes texts, cuts them to pieces and packs the pieces."""
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, windows = byte_encoder(content.value), OpenWindows()
        part = TaskContext.get().partitionId()
        for batch in text_slices(batches):
            rows, owner = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = encoder.encode(text or "") + end
                total = len(ids) // 4
                for start in range(0, total, LENGTH):
                    piece = ids[4 * start : 4 * (start + LENGTH)]
                    size = len(piece) // 4
                    rows.append((start, size, zlib.crc32(piece), total, part, *windows.place(size)))
                    owner.append(i)
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), PIECE_FIELDS.values())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(owner)), *columns], names=["key", *PIECE_FIELDS]
            )

    return pack


def merge_windows(table: pa.Table) -> pa.Table:
    """Fit the partly filled windows of several tasks into common sequences, largest first."""
    table = table.sort_by([("filled", "descending"), ("part", "ascending"), ("window", "ascending")])
    windows, base, rows = OpenWindows(), {}, []
    for part, window, filled in zip(*(table.column(c).to_pylist() for c in ("part", "window", "filled"))):
        target, shift = windows.place(filled)
        rows.append((part, window, *base.setdefault(target, (part, window)), shift))
    names = ["part", "window", "to_part", "to_window", "shift"]
    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def pack(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", end_id: int = 1) -> DataFrame:
    """Every document's pieces with the sequence and the offset where they lie."""
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(key).alias("key"), F.col("text").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    pieces = stored(
        rows.mapInArrow(
            pack_documents(tokenizer_file(spark, tokenizer_path), end_id),
            f"key {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
            "part int, window bigint, offset bigint",
        ),
        "packed-pieces",
    )
    filled = pieces.groupBy("part", "window").agg(F.sum("length").alias("filled"))
    # a window that has room for a small piece is worth merging, the others stay as they are
    merged = (
        filled.filter(F.col("filled") < LENGTH)
        .groupBy(F.floor(F.col("part") / MERGED_TASKS).alias("tasks"))
        .applyInArrow(merge_windows, "part int, window bigint, to_part int, to_window bigint, shift bigint")
    )
    return pieces.join(merged, ["part", "window"], "left").select(
        F.col("key").alias(key),
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        F.expr(
            "shiftleft(CAST(coalesce(to_part, part) AS BIGINT), 36) + coalesce(to_window, window)"
        ).alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"))
