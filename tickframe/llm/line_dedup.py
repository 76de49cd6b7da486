"""Removal of lines that many documents share, through sharded tables of line hashes.

Blocks of documents send the hashes of their distinct lines to shards. A shard keeps the
lines found in enough documents in a minimal perfect hash table: a few bits per line lead to
its place in arrays of fingerprints, document counts and largest identifiers. Documents
probe those arrays; the lines themselves are never joined or shuffled by content.

A line's key is the line without white space at both ends, A to Z lower-cased. Null and empty
texts hold one empty line. Every input row gives one row and counts as a document of its own,
repeated rows included; a null identifier counts as the smallest. An empty table gives no
rows, and further columns of the input play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.blocks import BLOCK_BYTES, answered, block_name, bucket_count, packed, questions, unpacked
from tickframe.llm.storage import documents
from tickframe.llm.words import owners, text_slices
from tickframe.workspace import ship_package

WHITE_SPACE = " \t\n\v\f\r"
HASH_KEYS = ("line-table-place", "line-fingerprint")
NO_ID = np.iinfo(np.int64).min


class LineTable:
    """A minimal perfect hash over distinct 128-bit line hashes, with arrays it indexes.

    Keys are thrown into a bit array somewhat larger than their number; those that land alone
    set their bit, the others go on to the next array. A key's place is the number of set bits
    before its own. The second half of its hash is kept there as a fingerprint, so that lines
    outside the table are told apart.
    """

    ROOM = 1.5

    def __init__(self, keys: np.ndarray, counts: np.ndarray, largest: np.ndarray):
        self.levels, rest = [], np.arange(len(keys))
        while len(rest):
            size = int(self.ROOM * len(rest)) + 1
            at = self._throw(keys[rest], len(self.levels), size)
            bits = np.bincount(at, minlength=size) == 1
            self.levels.append(bits)
            rest = rest[~bits[at]]
        self.sizes = [len(b) for b in self.levels]
        bits = np.concatenate([np.zeros(0, bool), *self.levels])
        self.levels = np.concatenate([np.packbits(bits, bitorder="little"), np.zeros(8, np.uint8)])
        self.levels = self.levels[: len(self.levels) // 8 * 8].view("<u8")
        self.before = np.cumsum(np.bitwise_count(self.levels), dtype=np.int64) - np.bitwise_count(self.levels)
        place = self._places(keys)
        self.fingerprints, self.counts, self.largest = (np.empty(len(keys), x.dtype) for x in (keys[:, 1], counts, largest))
        self.fingerprints[place], self.counts[place], self.largest[place] = keys[:, 1], counts, largest

    @staticmethod
    def _throw(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        x = keys[:, 0] + np.uint64(level + 1) * keys[:, 1]
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place, -1 for keys that no level holds."""
        places, rest, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = start + self._throw(keys[rest], level, size)
            word, bit = self.levels[at >> 6], (at & 63).astype(np.uint64)
            held = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            places[rest[held]] = (self.before[at >> 6] + below)[held]
            rest, start = rest[~held], start + size
        return places

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key in the arrays, -1 for keys outside the table."""
        places = self._places(keys)
        known = np.flatnonzero(places >= 0)
        places[known[self.fingerprints[places[known]] != keys[known, 1]]] = -1
        return places


def line_keys(texts: pa.Array) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """All lines of the texts in order, the n + 1 offsets of each text's lines, and their keys."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines = lists.flatten()
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(False), dtype=np.int64)])
    return lines, offsets, pc.ascii_lower(pc.ascii_trim(lines, WHITE_SPACE))


def line_hashes(keys: pa.Array) -> np.ndarray:
    """Two 64-bit hashes of each key, as columns."""
    values = keys.to_numpy(zero_copy_only=False)
    return np.column_stack(
        [pd.util.hash_array(values, hash_key=k, categorize=False) for k in HASH_KEYS]
    ) if len(values) else np.zeros((0, 2), np.uint64)


def _block(ids: pa.Array, texts: pa.Array, min_chars: int, buckets: int, number: int) -> pa.RecordBatch:
    """One row for a block of documents.

    ``codes`` gives every line its number among the block's distinct long keys, counted from 1
    in the order of the questions; 0 marks a short line.
    """
    _, offsets, keys = line_keys(texts)
    long = pc.greater_equal(pc.utf8_length(keys), min_chars)
    coded = keys.filter(long).dictionary_encode()
    code = coded.indices.to_numpy(False).astype(np.int64)
    at = np.flatnonzero(long.to_numpy(False))
    doc = owners(offsets)[at]
    hashes = line_hashes(coded.dictionary)
    pairs = np.unique(doc * len(hashes) + code)  # each document counts once per key
    held = pairs % max(len(hashes), 1)
    ids_of = pc.fill_null(ids, NO_ID).to_numpy(False).astype(np.int64)
    largest = np.full(len(hashes), NO_ID)
    np.maximum.at(largest, held, ids_of[pairs // max(len(hashes), 1)])
    counts = np.bincount(held, minlength=len(hashes)).astype(np.int64)
    bucket = (hashes[:, 0] >> np.uint64(16)) % np.uint64(buckets)
    order, asked = questions(bucket, buckets, hashes[:, 0], hashes[:, 1], counts, largest)
    codes = np.zeros(offsets[-1], np.uint32)
    codes[at] = np.argsort(order)[code] + 1
    return pa.RecordBatch.from_pydict(
        {
            "block": pa.array([block_name(number, asked)], pa.int64()),
            "asked": pa.array([asked], pa.list_(pa.binary())),
            "ids": pa.array([ids.to_pylist()], pa.list_(pa.int64())),
            "texts": pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts.cast(pa.string())),
            "codes": pa.array([packed(codes)], pa.binary()),
        }
    )


def _answer(min_docs: int):
    """A shard's answers: the largest identifier that holds each repeated line."""

    def answer(asked: list[bytes]) -> list[bytes]:
        parts = [unpacked(q) for q in asked]
        first, second, counts, largest = map(np.concatenate, zip(*parts))
        order = np.lexsort((second, first))
        first, second = first[order], second[order]
        new = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])]))
        counts, largest = np.add.reduceat(counts[order], new), np.maximum.reduceat(largest[order], new)
        many = counts >= min_docs
        table = LineTable(np.column_stack([first[new], second[new]])[many], counts[many], largest[many])
        replies = []
        for part in parts:
            place = table.find(np.column_stack(part[:2]))
            known = np.flatnonzero(place >= 0)
            replies.append(packed(np.array([len(place)]), known.astype(np.uint32), table.largest[place[known]]))
        return replies

    return answer


def _finish(block: dict, answers: list[bytes]) -> pa.Table:
    """Drop the repeated lines that a document with a larger identifier holds."""
    ids, texts = block["ids"].values, block["texts"].values
    dropped_for, size = [], 0
    for answer in answers:
        (asked,), known, largest = unpacked(answer)
        dropped_for.append((known + size + 1, largest))
        size += int(asked)
    keeper, repeated = np.full(size + 1, NO_ID), np.zeros(size + 1, bool)
    for known, largest in dropped_for:
        keeper[known], repeated[known] = largest, True
    (codes,) = unpacked(block["codes"].as_py())
    lines, offsets, _ = line_keys(texts)
    doc = owners(offsets)
    own = pc.fill_null(ids, NO_ID).to_numpy(False).astype(np.int64)[doc]
    keep = ~(repeated[codes] & (keeper[codes] != own))
    before = np.concatenate([[0], np.cumsum(keep)])[offsets]
    kept = pa.ListArray.from_arrays(pa.array(before, pa.int32()), lines.filter(pa.array(keep)))
    n_lines = np.diff(offsets)
    return pa.table(
        {
            "key": ids,
            "n_lines": pa.array(n_lines, pa.int64()),
            "n_dropped": pa.array(n_lines - np.diff(before), pa.int64()),
            "text": pc.binary_join(kept, "\n"),
        }
    )


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Per document its identifier (a whole number), ``n_lines``, ``n_dropped`` and the ``text`` left.

    Lines whose key has at least ``min_chars`` code points and is found in at least ``min_docs``
    documents stay only in the document with the largest identifier; all other lines stay.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col("text").alias("text"))
    buckets = bucket_count(rows)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, made = [], 0, 0
        block = lambda: _block(
            pa.concat_arrays([p.column("key") for p in parts]),
            pa.concat_arrays([p.column("text") for p in parts]),
            min_chars, buckets, made,
        )
        for part in text_slices(batches, limit=BLOCK_BYTES // 4):
            parts.append(part)
            size += part.column("text").nbytes
            if size >= BLOCK_BYTES:
                yield block()
                parts, size, made = [], 0, made + 1
        if parts:
            yield block()
        # the worker stays for later tasks, its unused memory need not
        parts.clear()
        pa.default_memory_pool().release_unused()

    blocks = rows.mapInArrow(
        pack, "block bigint, asked array<binary>, ids array<bigint>, texts array<string>, codes binary"
    )
    schema = "key bigint, n_lines bigint, n_dropped bigint, text string"
    return answered(blocks, _answer(min_docs), _finish, schema).withColumnRenamed("key", key)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many of them other documents keep, and the rest's digest."""
    return drop_repeated_lines(documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256")
    )
