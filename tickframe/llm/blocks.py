"""Blocks of documents that ask buckets of keys, so that documents never join row by row.

A task packs its documents into blocks of bounded size. For the keys that a block holds it
asks each bucket of keys one question, in one row, and a bucket answers all blocks at once.
A key that a third of all documents hold thus costs one entry per block.

A block is a row with ``block bigint``, ``asked array<binary>`` (a question per bucket, null
where the block has none) and whatever else is needed to finish it. Questions that follow from
the rest of the row need not be carried in it: ``answered`` can be told how to make them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a block, and bytes of text whose keys share a bucket on average.
BLOCK_BYTES, BUCKET_BYTES = 12 << 20, 64 << 20


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """Bytes of all these texts."""
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def bucket_count(docs: DataFrame, text: str = "text", size: int | None = None) -> int:
    """Buckets for the keys of these texts: their number grows with the texts, not their size."""
    size = text_bytes(docs, text) if size is None else size
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))


def block_name(number: int, asked: list[bytes | None]) -> int:
    """A name that a repeated task gives again, but only to a block with the same questions."""
    digest = hashlib.md5(f"{TaskContext.get().partitionId()}:{number}".encode())
    for question in asked:
        digest.update(question or b"-")
    return int.from_bytes(digest.digest()[:8], "little", signed=True)


def packed(*arrays: np.ndarray, level: int = 1) -> bytes:
    """Arrays of numbers as compressed bytes."""
    sink = pa.BufferOutputStream()
    columns = [pa.array([a.tobytes()], pa.large_binary()) for a in arrays]
    batch = pa.RecordBatch.from_arrays(columns, names=[a.dtype.str for a in arrays])
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=level))
    with pa.ipc.new_stream(sink, batch.schema, options=options) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(data: bytes) -> list[np.ndarray]:
    """The arrays that ``packed`` compressed."""
    batch = pa.ipc.open_stream(data).read_next_batch()
    return [np.frombuffer(c[0].as_buffer(), name) for name, c in zip(batch.schema.names, batch.columns)]


def questions(bucket: np.ndarray, buckets: int, *arrays: np.ndarray) -> tuple[np.ndarray, list[bytes | None]]:
    """One question per bucket from the arrays' entries there, and the order they are asked in."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    held = [a[order] for a in arrays]
    return order, [
        packed(*(a[i:j] for a in held)) if j > i else None for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist())
    ]


def _carried(block: dict) -> pa.Array:
    return block["asked"].values


def answered(
    blocks: DataFrame,
    answer: Callable[[list[bytes]], list[bytes]],
    finish: Callable[[dict, list[bytes]], pa.Table],
    schema: str,
    ask: Callable[[dict], pa.Array] | None = None,
) -> DataFrame:
    """Let buckets answer the blocks' questions, and finish each block with its answers.

    ``answer`` takes all questions to a bucket and returns an answer to each. ``finish`` takes
    a block's columns and its answers in the order of their buckets. ``ask`` makes a block's
    questions from its columns where no column ``asked`` has them; ``finish`` then has to see
    to it that there is an answer to each.
    """
    n = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    questions_of = ask or _carried

    def put(block: pa.Table) -> pa.Table:
        asked = questions_of({name: block[name][0] for name in block.column_names})
        held = pc.is_valid(asked)
        buckets = pa.array(np.arange(len(asked)), pa.int32()).filter(held)
        names = pa.array([block["block"][0].as_py()] * len(buckets), pa.int64())
        return pa.table({"bucket": buckets, "block": names, "question": asked.filter(held)})

    def reply(table: pa.Table) -> pa.Table:
        replies = answer(table["question"].to_pylist())
        return pa.table({"bucket": table["bucket"], "block": table["block"], "answer": pa.array(replies, pa.binary())})

    def end(block: pa.Table, answers: pa.Table) -> pa.Table:
        if ask is None:
            asked = block["asked"].combine_chunks().flatten()
            if len(answers) != len(asked) - asked.null_count:
                raise ValueError("a block was computed anew with other documents; run the job again")
        found = answers.sort_by("bucket")["answer"].to_pylist()
        return finish({name: block[name][0] for name in block.column_names}, found)

    # both readers of the blocks share this one shuffle
    grouped = blocks.repartition(n, "block").groupBy("block")
    asked = grouped.applyInArrow(put, "bucket int, block bigint, question binary")
    answers = asked.groupBy("bucket").applyInArrow(reply, "bucket int, block bigint, answer binary")
    return grouped.cogroup(answers.groupBy("block")).applyInArrow(end, schema)
