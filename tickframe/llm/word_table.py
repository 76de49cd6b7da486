"""BPE encoding through a table of distinct words, and decoding by piece lookup.

For tokenizers that drop white space, a text's ids are those of its words in order. Each
task turns its texts into blocks: the distinct words, and every word's number among them.
Every distinct word of the corpus is encoded once, and its ids return to the blocks that
hold it, where they are put in place by word position. Texts themselves are never shuffled,
only their word numbers. A block's question to a bucket of words and the answer are one
compressed row each, in an order that both sides know.

Null and empty texts have no ids and decode to the empty text. Every input row gives one
row, repeated rows included.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tickframe.llm.storage import documents
from tickframe.llm.tokens import tokenizer_file
from tickframe.llm.words import split_words, text_slices
from tickframe.workspace import ship_package

CODEC = pa.Codec("zstd", compression_level=6)
#: Bytes of text in a block, and bytes whose words are split at a time.
BLOCK_BYTES, SPLIT_BYTES = 12 << 20, 2 << 20
#: Words whose ids are put in place at a time.
PLACED_WORDS = 500_000


@functools.lru_cache(maxsize=2)
def tokenizer(content: str) -> Tokenizer:
    """The tokenizer of a file, built once per Python process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    built = Tokenizer.from_str(content)
    built.no_padding()
    built.no_truncation()
    return built


@functools.lru_cache(maxsize=2)
def pieces(content: str) -> np.ndarray:
    """The id-to-piece table."""
    vocabulary = tokenizer(content).get_vocab(with_added_tokens=True)
    table = np.full(max(vocabulary.values()) + 1, "", dtype=object)
    table[list(vocabulary.values())] = list(vocabulary)
    return table


def squeeze(data: bytes) -> bytes:
    """Length and compressed bytes."""
    return len(data).to_bytes(8, "little") + CODEC.compress(data, asbytes=True)


def unsqueeze(data: bytes) -> bytes:
    """The bytes that ``squeeze`` compressed."""
    return CODEC.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)


def squeeze_numbers(numbers: np.ndarray) -> bytes:
    """Compressed 32-bit numbers: all lowest bytes first, so that alike bytes lie together."""
    return squeeze(numbers.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T.tobytes())


def unsqueeze_numbers(data: bytes) -> np.ndarray:
    """The numbers that ``squeeze_numbers`` compressed."""
    planes = np.frombuffer(unsqueeze(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").reshape(-1)


def coded_block(parts: list[tuple], name: str, buckets: int) -> pa.RecordBatch:
    """One row for a block of texts.

    ``words`` has the distinct words of each bucket, compressed. ``codes`` numbers every word
    of the texts by frequency, and ``places`` has the position of each number in ``words``.
    """
    keys, counts, coded = zip(*parts)
    distinct = pc.unique(pa.chunked_array([c.dictionary for c in coded], pa.string()))
    found = [
        pc.index_in(c.dictionary, value_set=distinct).to_numpy(False)[c.indices.to_numpy(False)]
        for c in coded
        if len(c)
    ]
    codes = np.concatenate([np.zeros(0, np.int32), *found])
    common = np.argsort(-np.bincount(codes, minlength=len(distinct)), kind="stable")
    bucket = np.zeros(0, np.int64)
    if len(distinct):
        bucket = (pd.util.hash_array(distinct.to_numpy(False), categorize=False) % buckets).astype(np.int64)
    order = np.lexsort((pc.rank(distinct).to_numpy(), bucket))
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
    listed = distinct.take(pa.array(order)).to_pylist()
    words = [squeeze("\n".join(listed[a:b]).encode()) if b > a else None for a, b in zip(cuts, cuts[1:])]
    # the name depends on the words, so that answers never meet a block they were not made for
    digest = hashlib.md5(name.encode())
    for word_list in words:
        digest.update(word_list or b"-")
    row = {
        "block": pa.array([int.from_bytes(digest.digest()[:8], "little", signed=True)], pa.int64()),
        "keys": pa.ListArray.from_arrays(pa.array([0, sum(map(len, keys))], pa.int32()), pa.concat_arrays(keys)),
        "counts": pa.array([squeeze_numbers(np.concatenate(counts))], pa.binary()),
        "codes": pa.array([squeeze_numbers(np.argsort(common).astype(np.uint32)[codes])], pa.binary()),
        "places": pa.array([squeeze_numbers(np.argsort(order)[common])], pa.binary()),
        "words": pa.array([words], pa.list_(pa.binary())),
    }
    return pa.RecordBatch.from_pydict(row)


def code_texts(buckets: int):
    """A step that turns the texts of a task into blocks of bounded size."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, made = [], 0, 0
        name = lambda: f"{TaskContext.get().partitionId()}:{made}"
        for part in text_slices(batches, limit=SPLIT_BYTES):
            words, offsets = split_words(part.column("text"))
            parts.append((part.column("key"), np.diff(offsets), words.dictionary_encode()))
            size += part.column("text").nbytes
            if size >= BLOCK_BYTES:
                yield coded_block(parts, name(), buckets)
                parts, size, made = [], 0, made + 1
        if parts:
            yield coded_block(parts, name(), buckets)
        # the worker stays for later tasks, its unused memory need not
        parts.clear()
        pa.default_memory_pool().release_unused()

    return code


def ask(block: pa.Table) -> pa.Table:
    """One row per bucket with the distinct words that a block has there."""
    words = block["words"].combine_chunks().flatten()
    held = pc.is_valid(words)
    buckets = pa.array(np.arange(len(words)), pa.int32()).filter(held)
    names = pa.array([block["block"][0].as_py()] * len(buckets), pa.int64())
    return pa.table({"bucket": buckets, "block": names, "words": words.filter(held)})


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Ranges of an array, one after another."""
    return values[np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]


def encode_words(content):
    """A step that encodes every distinct word of a bucket once and answers all blocks."""

    def encode(table: pa.Table) -> pa.Table:
        lists = [pa.array(unsqueeze(x).decode().split("\n")) for x in table["words"].to_pylist()]
        coded = pa.concat_arrays(lists).dictionary_encode()
        found = tokenizer(content.value).encode_batch_fast(coded.dictionary.to_pylist(), add_special_tokens=False)
        ids = [np.array(f.ids, dtype="<u4") for f in found]
        sizes = np.array([len(x) for x in ids])
        ids, starts = np.concatenate(ids), np.cumsum(sizes) - sizes
        codes = np.split(coded.indices.to_numpy(False), np.cumsum([len(x) for x in lists])[:-1])
        return pa.table(
            {
                "bucket": table["bucket"],
                "block": table["block"],
                "sizes": pa.array([squeeze_numbers(sizes[c]) for c in codes], pa.binary()),
                "ids": pa.array([squeeze_numbers(gather(ids, starts[c], sizes[c])) for c in codes], pa.binary()),
            }
        )

    return encode


def place_ids(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Put the ids of a block's words in the order of its texts."""
    keys = block["keys"].combine_chunks().flatten()
    counts, codes, places = (unsqueeze_numbers(block[c][0].as_py()) for c in ("counts", "codes", "places"))
    rows = sorted(zip(*(answers[c].to_pylist() for c in ("bucket", "sizes", "ids"))))
    read = lambda at: np.concatenate([np.zeros(0, "<u4"), *(unsqueeze_numbers(row[at]) for row in rows)])
    sizes, ids = read(1).astype(np.int64), read(2)
    starts = np.cumsum(sizes) - sizes
    offsets = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    cuts = np.flatnonzero(np.diff(offsets[1:] // PLACED_WORDS)) + 1
    out = []
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
        code = places[codes[offsets[a] : offsets[b]]]
        placed = gather(ids, starts[code], sizes[code])
        ends = 4 * np.concatenate([[0], np.cumsum(sizes[code])])[offsets[a : b + 1] - offsets[a]]
        column = pa.Array.from_buffers(
            pa.binary(), b - a, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(placed)]
        )
        out.append(pa.RecordBatch.from_arrays([keys[a:b], column], names=["key", "ids"]))
    return pa.Table.from_batches(out)


def encode(docs: DataFrame, tokenizer_path: str, key: str = "doc_id") -> DataFrame:
    """Per document its key and ids (little-endian unsigned 32-bit integers)."""
    spark = docs.sparkSession
    ship_package(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).alias("key"), F.col("text").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    # both readers of the blocks share this one shuffle
    blocks = (
        rows.mapInArrow(
            code_texts(n),
            f"block bigint, keys array<{kind}>, counts binary, codes binary, places binary, words array<binary>",
        )
        .repartition(n, "block")
        .groupBy("block")
    )
    answers = (
        blocks.applyInArrow(ask, "bucket int, block bigint, words binary")
        .groupBy("bucket")
        .applyInArrow(
            encode_words(tokenizer_file(spark, tokenizer_path)),
            "bucket int, block bigint, sizes binary, ids binary",
        )
    )
    return (
        blocks.cogroup(answers.groupBy("block"))
        .applyInArrow(place_ids, f"key {kind}, ids binary")
        .withColumnRenamed("key", key)
    )


def decode(encoded: DataFrame, tokenizer_path: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of each row's ids, special tokens included."""
    ship_package(encoded.sparkSession)
    content = tokenizer_file(encoded.sparkSession, tokenizer_path)

    def add_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder, table = tokenizer(content.value).decoder, pieces(content.value)
        join = " ".join if decoder is None else decoder.decode
        for part in text_slices(batches, ids, SPLIT_BYTES):
            texts = [join(table[np.frombuffer(row, "<u4")].tolist()) for row in part.column(ids).to_pylist()]
            columns = [*part.columns, pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "decoded"])

    return encoded.mapInArrow(add_text, T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())]))


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return decode(encode(documents(spark, data_dir), path), path).select(
        "doc_id",
        F.expr("octet_length(ids) DIV 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
