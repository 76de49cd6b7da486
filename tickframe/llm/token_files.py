"""Token ids in compact files, and reading them back.

A file set is a Parquet folder with one row per block of documents, in ascending order of
their identifiers. Within a block, ids are numbered anew by frequency, so frequent ids are
small numbers. Each number takes one to four whole bytes. Its length stands apart as two
bits in a control stream, and a reader finds where every number lies by a table lookup on
control bytes. ``ranks`` holds the block's ids by frequency, so blocks are read alone.

Null and empty texts hold only the end id. Repeated rows are written as often as they
occur; rows without an identifier come first.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.storage import documents, new_folder
from tickframe.llm.tokens import byte_encoder, tokenizer_file
from tickframe.llm.words import text_slices
from tickframe.workspace import ship_package

#: For each control byte, the lengths in bytes of the four numbers it stands for.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
BYTES = np.arange(4)
#: Ids in a block at least, if the range has as many.
BLOCK_IDS = 1 << 20

BLOCK_FIELDS = "part int, before bigint, n_tokens bigint, sizes array<bigint>, ranks binary, control binary, data binary"


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit numbers."""
    numbers = numbers.astype("<u4")
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    data = numbers.view(np.uint8).reshape(-1, 4)[BYTES <= extra[:, None]]
    groups = np.zeros(-(-len(numbers) // 4) * 4, dtype=np.uint8)
    groups[: len(numbers)] = extra
    control = (groups.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1)
    return control.astype(np.uint8).tobytes(), data.tobytes()


def unpack_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers that ``pack_numbers`` packed."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    out = np.zeros((count, 4), dtype=np.uint8)
    out[BYTES < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def block_row(keys: list[pa.Array], texts: list[bytes], part: int, before: int) -> pa.RecordBatch:
    """One block: the keys of its documents and their ids."""
    ids = np.frombuffer(b"".join(texts), "<u4")
    counts = np.bincount(ids)
    ranks = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank_of = np.zeros(len(counts), dtype=np.uint32)
    rank_of[ranks] = np.arange(len(ranks))
    control, data = pack_numbers(rank_of[ids])
    keys = pa.concat_arrays(keys)
    return pa.RecordBatch.from_arrays(
        [
            pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
            pa.array([part], pa.int32()),
            pa.array([before], pa.int64()),
            pa.array([len(ids)], pa.int64()),
            pa.array([[len(text) // 4 for text in texts]], pa.list_(pa.int64())),
            *(pa.array([x], pa.binary()) for x in (ranks.astype("<u4").tobytes(), control, data)),
        ],
        names=["keys", "part", "before", "n_tokens", "sizes", "ranks", "control", "data"],
    )


def write_blocks(content, end_id: int):
    """A task that encodes texts in order and gathers them to blocks."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = byte_encoder(content.value), end_id.to_bytes(4, "little")
        part, before, size = TaskContext.get().partitionId(), 0, 0
        keys, texts = [], []
        for batch in text_slices(batches, limit=1 << 20):
            keys.append(batch.column("key"))
            texts += [encoder.encode(text or "") + end for text in batch.column("text").to_pylist()]
            size = sum(map(len, texts)) // 4
            if size >= BLOCK_IDS:
                yield block_row(keys, texts, part, before)
                before, keys, texts = before + size, [], []
        if texts:
            yield block_row(keys, texts, part, before)

    return write


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, key: str = "doc_id", end_id: int = 0
) -> None:
    """Write the ids of all documents, each followed by the end id, to the folder ``path``."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col("text").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    (
        rows.repartitionByRange("key")
        .sortWithinPartitions("key")
        .mapInArrow(
            write_blocks(tokenizer_file(docs.sparkSession, tokenizer_path), end_id),
            f"keys array<{kind}>, {BLOCK_FIELDS}",
        )
        .write.parquet(path)
    )


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each block with their ids and their place in the block's range."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            ranks = np.frombuffer(row["ranks"].as_py(), "<u4")
            sizes = row["sizes"].values.to_numpy()
            ids = ranks[unpack_numbers(row["control"].as_py(), row["data"].as_py(), int(sizes.sum()))]
            begins = np.cumsum(sizes) - sizes
            texts = [ids[a : a + n].tobytes() for a, n in zip(begins.tolist(), sizes.tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    row["keys"].values,
                    pa.array(np.full(len(sizes), row["part"].as_py()), pa.int32()),
                    pa.array(begins + row["before"].as_py(), pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(texts, pa.binary()),
                ],
                names=["key", "part", "before", "n_tokens", "ids"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a file set: key, start, n_tokens and ids (little-endian, 32 bits each)."""
    ship_package(spark)
    files = spark.read.parquet(path)
    kind = files.schema["keys"].dataType.elementType.simpleString()
    # one row per written range, so a single ordered pass over them is small
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        files.groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    )
    return (
        files.mapInArrow(read_blocks, f"key {kind}, part int, before bigint, n_tokens bigint, ids binary")
        .join(F.broadcast(ranges), "part")
        .select("key", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids")
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the ids of all documents to files, and describe each document as read back."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = new_folder(spark, "token-files")
    write_token_files(documents(spark, data_dir), path, os.path.join(folder, "byte_bpe_50k.json"))
    return read_token_files(spark, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
