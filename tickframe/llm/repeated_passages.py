"""Removes passages that an earlier document holds already.

A byte goes when a 50-byte string covers it that also starts in a document with a smaller
identifier. Strings are judged on the input, and matches stay within documents.

Every 50-byte string has an anchor: the 20 bytes in it with the smallest hash. Equal
strings have equal anchors, so strings need comparing only within an anchor.

1. Each block of documents names its distinct anchors and learns which occur elsewhere.
2. It sends the distinct passages around those anchors, with the smallest identifier that
   holds each. They meet by anchor, a suffix array finds their equal 50-byte strings by
   adjacent common prefixes, and every string's smallest identifier returns to the block.
3. The block removes what has a smaller identifier than the document at hand.

A block asks once for each distinct passage, so a passage in a third of all documents costs
no task more than a row per block. Null texts are empty. Rows without an identifier come
after all others. Rows that share an identifier do not remove from each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.near_duplicates import mix
from tickframe.llm.storage import documents
from tickframe.llm.suffix_array import equal_prefixes, suffix_array
from tickframe.llm.words import text_slices
from tickframe.workspace import ship_package

LENGTH = 50
GRAM = 20
#: Bytes of text whose hashes are computed at a time; they fit a core's cache.
SLICE = 1 << 18
#: Bytes of passages that are sorted together, where anchors allow.
SORTED_BYTES = 2 << 20
LAST = np.iinfo(np.int64).max

BYTE_VALUES = np.random.default_rng(50).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)
POSITION_BITS = np.uint64(28)


def powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Passages:
    """The passages of some documents: runs of 50-byte strings with a common anchor."""

    def __init__(self, part: pa.RecordBatch):
        texts = pc.fill_null(part.column("text"), "").cast(pa.binary())
        self.keys = pc.fill_null(part.column("key"), LAST).to_numpy(False)
        self.sizes = pc.binary_length(texts).to_numpy(False).astype(np.int64)
        self.bytes = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes)])
        n = len(self.bytes) - LENGTH + 1
        if n <= 0:
            self.start = self.count = self.row = np.zeros(0, np.int64)
            self.anchor = self.content = np.zeros(0, np.uint64)
            return
        values = BYTE_VALUES[self.bytes]
        grams = {1: values}
        for size in (1, 2, 4, 8):
            half = grams[size]
            grams[2 * size] = half[:-size] * np.uint64(FACTOR + 2 * size) + half[size:]
        gram = mix(grams[16][: len(self.bytes) - GRAM + 1] * np.uint64(FACTOR) + grams[4][16:])
        best = (gram >> POSITION_BITS << POSITION_BITS) | np.arange(len(gram), dtype=np.uint64)
        for size in (1, 2, 4, 8, LENGTH - GRAM + 1 - 16):
            best = np.minimum(best[:-size], best[size:])
        place = (best & np.uint64((1 << int(POSITION_BITS)) - 1)).astype(np.int64)
        row = np.repeat(np.arange(len(self.sizes)), self.sizes)
        inside = row[:n] == row[LENGTH - 1 :]
        first = inside.copy()
        first[1:] &= (place[1:] != place[:-1]) | ~inside[:-1]
        last = inside.copy()
        last[:-1] &= (place[1:] != place[:-1]) | ~inside[1:]
        self.start = np.flatnonzero(first)
        self.count = np.flatnonzero(last) - self.start + 1
        self.row = row[self.start]
        self.anchor = gram[place[self.start]]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(FACTOR, len(values)), dtype=np.uint64)])
        end = self.start + self.count + LENGTH - 1
        content = (sums[end] - sums[self.start]) * powers(INVERSE, len(values))[self.start]
        self.content = mix(content + self.count.astype(np.uint64)) ^ self.anchor


def all_passages(table: pa.Table) -> list[Passages]:
    """The passages of a block, in pieces of bounded size."""
    return [Passages(part) for part in text_slices(iter(table.to_batches()), limit=SLICE)]


def joined(pieces: list[Passages], field: str) -> np.ndarray:
    values = [getattr(piece, field) for piece in pieces]
    return np.concatenate(values) if values else np.zeros(0, np.uint64)


def by_bucket(values: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that groups distinct hashes by bucket, and the offsets of the buckets."""
    bucket = (values % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def name_anchors(table: pa.Table, buckets: int) -> pa.Table:
    """A block's distinct anchors per bucket, and whether two of its documents hold each."""
    pieces = all_passages(table)
    anchor = joined(pieces, "anchor")
    key = np.concatenate([p.keys[p.row] for p in pieces]) if pieces else np.zeros(0, np.int64)
    distinct, of = np.unique(anchor, return_inverse=True)
    low, high = np.full(len(distinct), LAST), np.full(len(distinct), -LAST)
    np.minimum.at(low, of, key)
    np.maximum.at(high, of, key)
    order, cuts = by_bucket(distinct, buckets)
    names, several = (distinct[order] >> np.uint64(32)).astype(np.uint32), (low != high)[order]
    block = table["block"][0].as_py()
    rows = [
        (b, block, names[i:j].tobytes(), several[i:j].tobytes())
        for b, (i, j) in enumerate(zip(cuts, cuts[1:]))
        if j > i
    ]
    return table_of(rows, ["bucket", "block", "names", "several"], [pa.int32(), pa.int32(), pa.binary(), pa.binary()])


def table_of(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def find_shared(table: pa.Table) -> pa.Table:
    """For each block and anchor of a bucket, whether other documents hold the anchor."""
    names = [np.frombuffer(x, np.uint32) for x in table["names"].to_pylist()]
    several = np.frombuffer(b"".join(table["several"].to_pylist()), bool)
    distinct, of = np.unique(np.concatenate(names), return_inverse=True)
    weight = np.bincount(of, 1 + several, len(distinct))
    shared = np.split(weight[of] > 1, np.cumsum([len(x) for x in names])[:-1])
    rows = zip(table["bucket"].to_pylist(), table["block"].to_pylist(), [x.tobytes() for x in shared])
    return table_of(list(rows), ["bucket", "block", "shared"], [pa.int32(), pa.int32(), pa.binary()])


def answers(table: pa.Table, field: str, kind: type) -> np.ndarray:
    """What the buckets answered a block, in the order in which it asked."""
    rows = sorted(zip(table["bucket"].to_pylist(), table[field].to_pylist()))
    return np.frombuffer(b"".join([x for _, x in rows]), kind)


def ask_passages(texts: pa.Table, shared: pa.Table, buckets: int) -> pa.Table:
    """A block's distinct passages with shared anchors, and the smallest key of each."""
    pieces = all_passages(texts)
    distinct = np.unique(joined(pieces, "anchor"))
    order, _ = by_bucket(distinct, buckets)
    wanted = np.zeros(len(distinct), dtype=bool)
    wanted[order] = answers(shared, "shared", bool)
    found = []
    for number, piece in enumerate(pieces):
        at = np.flatnonzero(wanted[np.searchsorted(distinct, piece.anchor)])
        found.append(np.stack([np.full(len(at), number), at]))
    number, at = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    pick = lambda field: np.concatenate([getattr(p, field)[at[number == i]] for i, p in enumerate(pieces)])
    block = texts["block"][0].as_py()
    names = ["bucket", "block", "contents", "counts", "parts", "lows", "texts"]
    kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 5]
    if not len(at):
        return table_of([], names, kinds)
    content, anchor, count = pick("content"), pick("anchor"), pick("count")
    key = np.concatenate([p.keys[p.row[at[number == i]]] for i, p in enumerate(pieces)])
    distinct, first, of = np.unique(content, return_index=True, return_inverse=True)
    low = np.full(len(distinct), LAST)
    np.minimum.at(low, of, key)
    bucket = (anchor[first] % np.uint64(buckets)).astype(np.int64)
    part = (anchor[first] >> np.uint64(32)).astype(np.uint32)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = []
    for b, (i, j) in enumerate(zip(cuts, cuts[1:])):
        if j > i:
            some = order[i:j]
            parts = []
            for k in first[some]:
                piece = pieces[number[k]]
                start = piece.start[at[k]]
                parts.append(piece.bytes[start : start + count[k] + LENGTH - 1].tobytes())
            rows.append(
                (
                    b,
                    block,
                    distinct[some].tobytes(),
                    count[first[some]].astype(np.uint8).tobytes(),
                    part[some].tobytes(),
                    low[some].tobytes(),
                    b"".join(parts),
                )
            )
    return table_of(rows, names, kinds)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of ranges, one range after another."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def lowest_per_string(text: np.ndarray, sizes: np.ndarray, lowest: np.ndarray) -> np.ndarray:
    """For each position where a 50-byte string starts, the smallest key of equal strings.

    ``text`` holds passages of the given sizes, ``lowest`` the smallest key of each.
    """
    begins = np.cumsum(sizes) - sizes
    starts = np.zeros(len(text), dtype=bool)
    starts[spread(begins, sizes - LENGTH + 1)] = True
    order = suffix_array(text, LENGTH)
    order = order[starts[order]]
    groups = np.flatnonzero(~equal_prefixes(text, order, LENGTH))
    least = np.minimum.reduceat(np.repeat(lowest, sizes)[order], groups)
    out = np.zeros(len(text), dtype=np.int64)
    out[order] = np.repeat(least, np.diff(np.append(groups, len(order))))
    return out


def lowest_holders(table: pa.Table) -> pa.Table:
    """For every 50-byte string in the passages of a bucket, the smallest key that holds it."""
    read = lambda field, kind: np.frombuffer(b"".join(table[field].to_pylist()), kind)
    content, low, text = read("contents", np.uint64), read("lows", np.int64), read("texts", np.uint8)
    count = read("counts", np.uint8).astype(np.int64)
    size = count + LENGTH - 1
    begin = np.cumsum(size) - size
    # the same passage from several blocks is sorted once
    _, first, of = np.unique(content, return_index=True, return_inverse=True)
    lowest = np.full(len(first), LAST)
    np.minimum.at(lowest, of, low)
    # equal strings have equal anchors: an anchor's only passage shares no string with others,
    # and parts of the anchors' range are sorted apart
    anchor = read("parts", np.uint32)[first]
    _, group, members = np.unique(anchor, return_inverse=True, return_counts=True)
    alone = np.flatnonzero(members[group] == 1)
    begins = np.zeros(len(first), dtype=np.int64)
    begins[alone] = np.cumsum(count[first[alone]]) - count[first[alone]]
    by_string = [np.repeat(lowest[alone], count[first[alone]])]
    at = len(by_string[0])
    order = np.flatnonzero(members[group] > 1)
    part = (anchor >> 24).astype(np.int64)
    order = order[np.argsort(part[order], kind="stable")]
    chunk = np.cumsum(np.bincount(part[order], size[first[order]], 256)) // SORTED_BYTES
    cuts = np.flatnonzero(np.diff(chunk[part[order]])) + 1
    for some in np.split(order, cuts) if len(order) else []:
        sizes = size[first[some]]
        own = text[spread(begin[first[some]], sizes)]
        begins[some] = at + np.cumsum(sizes) - sizes
        by_string.append(lowest_per_string(own, sizes, lowest[some]))
        at += len(own)
    by_string = np.concatenate(by_string)
    rows = []
    at = 0
    for bucket, block, contents in zip(*(table[c].to_pylist() for c in ("bucket", "block", "contents"))):
        n = len(contents) // 8
        some = of[at : at + n]
        rows.append((bucket, block, contents, by_string[spread(begins[some], count[at : at + n])].tobytes()))
        at += n
    return table_of(rows, ["bucket", "block", "contents", "holders"], [pa.int32(), pa.int32(), pa.binary(), pa.binary()])


def remove_repeated(texts: pa.Table, holders: pa.Table) -> pa.Table:
    """Each text of a block without its repeated bytes."""
    content, holder = answers(holders, "contents", np.uint64), answers(holders, "holders", np.int64)
    order = np.argsort(content)
    content = content[order]
    out: list[tuple] = []
    pieces = all_passages(texts)
    counts = np.zeros(len(content), dtype=np.int64)
    found = []
    for piece in pieces:
        at = np.minimum(np.searchsorted(content, piece.content), max(len(content) - 1, 0))
        hit = np.flatnonzero(content[at] == piece.content) if len(content) else np.zeros(0, np.int64)
        counts[order[at[hit]]] = piece.count[hit]
        found.append((hit, order[at[hit]]))
    begins = np.cumsum(counts) - counts
    for piece, (hit, asked) in zip(pieces, found):
        count = piece.count[hit]
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        low = holder[np.repeat(begins[asked], count) + step]
        start = (np.repeat(piece.start[hit], count) + step)[low < np.repeat(piece.keys[piece.row[hit]], count)]
        edges = np.zeros(len(piece.bytes) + 1, dtype=np.int64)
        edges[start] += 1
        edges[start + LENGTH] -= 1
        gone = np.cumsum(edges[:-1]) > 0
        for key, a, b in zip(piece.keys.tolist(), piece.offsets, piece.offsets[1:]):
            cut = gone[a:b]
            spans = int(cut[:1].sum() + (cut[1:] & ~cut[:-1]).sum())
            kept = piece.bytes[a:b][~cut] if spans else piece.bytes[a:b]
            out.append((None if key == LAST else key, int(b - a), int(cut.sum()), spans, kept.tobytes()))
    names = ["key", "n_bytes", "n_removed", "n_spans", "kept"]
    return table_of(out, names, [*[pa.int64()] * 4, pa.binary()])


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document its key, counts of bytes and the ``kept`` bytes."""
    spark = docs.sparkSession
    ship_package(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.col(key).cast("bigint").alias("key"),
        F.col("text").alias("text"),
        F.pmod(F.xxhash64(key), F.lit(n)).cast("int").alias("block"),
    ).repartition(n, "block")
    blocks = rows.groupBy("block")
    shared = (
        blocks.applyInArrow(lambda t: name_anchors(t, n), "bucket int, block int, names binary, several binary")
        .groupBy("bucket")
        .applyInArrow(find_shared, "bucket int, block int, shared binary")
    )
    holders = (
        blocks.cogroup(shared.groupBy("block"))
        .applyInArrow(
            lambda t, s: ask_passages(t, s, n),
            "bucket int, block int, contents binary, counts binary, parts binary, lows binary, texts binary",
        )
        .groupBy("bucket")
        .applyInArrow(lowest_holders, "bucket int, block int, contents binary, holders binary")
    )
    return (
        blocks.cogroup(holders.groupBy("block"))
        .applyInArrow(remove_repeated, "key bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
        .withColumnRenamed("key", key)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to passages of documents with a smaller doc_id."""
    return remove_repeated_passages(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
