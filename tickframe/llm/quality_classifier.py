"""Document quality scores from random-indexing word vectors.

Every distinct word has a fixed sparse random index vector. Its word vector is the sum of the
index vectors of its neighbours over the whole corpus, so words used alike get like vectors.
A document is the mean of its words' vectors, their spread, and how much neighbours agree. A
two-layer network scores it, and a temperature fitted on rows it was not trained on calibrates
the probability.

Most words of a text are common ones. A bounded number of them, found in a sample of the texts, is
summed by each task over all its texts, and their finished vectors are given to every task. The
sample decides only where a word is summed, never its vector. For the other words, texts stay in
blocks of bounded size. A block sends the sums of its rare words to buckets, which add up those of
words that several blocks hold; a word of one block only is finished there. The
network is fitted on at most ``SAMPLE`` labelled documents, taken in hash order. Texts without
words, null ones included, get the score of an all-zero document. Repeated rows are scored like
any other; labels that are null or lack a document are unused.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.blocks import answered, block_name, bucket_count, packed, text_bytes, unpacked
from tickframe.llm.storage import documents, stored
from tickframe.llm.words import owners, split_words, text_slices, word_codes
from tickframe.workspace import ship_package

DIMENSIONS, NONZERO = 32, 4
WIDTH = DIMENSIONS // NONZERO
REACH = 2
SAMPLE = 40_000
HIDDEN = 32

#: Bytes of text in a block: fewer blocks share fewer words.
BLOCK_BYTES = 30 << 20
#: How hard blocks and what they ask are compressed.
LEVEL = 6
#: Common words at most, and bytes of text that are searched for them.
COMMON_WORDS, COMMON_BYTES = 1 << 19, 64 << 20
#: Common words whose sums travel in one row.
SHARE = 1 << 13
#: Bits that tell words apart.
WORD_BITS = 48

#: Highest number in a finished word vector, before it is brought to length one.
FINEST = 31
#: Words whose vectors are pooled at a time.
POOLED_WORDS = 200_000


def numbered(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' distinct words as ascending numbers, every word's place there, and the texts' offsets."""
    found, offsets = split_words(texts)
    codes, distinct = word_codes(found)
    words = np.zeros(0, np.uint64)
    if len(distinct):
        words = pd.util.hash_array(distinct.to_numpy(False), categorize=False) % np.uint64(1 << WORD_BITS)
    # words of one hash are one word
    words, place = np.unique(words, return_inverse=True)
    return words, place[codes], offsets


def neighbour_sums(words: np.ndarray, codes: np.ndarray, offsets: np.ndarray, first: int = 0) -> np.ndarray:
    """Per distinct word, from number ``first`` on, the summed index vectors of its neighbours.

    ``words`` has the distinct words as 64-bit numbers. Each number gives one sign in each of
    ``NONZERO`` groups of dimensions.
    """
    text = owners(offsets)
    total = np.zeros((len(words) - first, DIMENSIONS), np.int32)
    pairs = []
    for step in range(1, REACH + 1):
        together = text[step:] == text[:-step]
        for one, other in ((codes[:-step], codes[step:]), (codes[step:], codes[:-step])):
            summed = together & (one >= first)
            pairs.append((one[summed] - first, other[summed]))
    for i in range(NONZERO):
        place = ((words >> np.uint64(8 * i)) % np.uint64(WIDTH)).astype(np.int64)
        sign = ((words >> np.uint64(40 + i)) % np.uint64(2)).astype(np.float64) * 2 - 1
        group = np.zeros(len(total) * WIDTH)
        for one, other in pairs:
            group += np.bincount(one * WIDTH + place[other], sign[other], minlength=len(group))
        total[:, i * WIDTH : (i + 1) * WIDTH] = group.reshape(-1, WIDTH)
    return total


def planes(numbers: np.ndarray) -> np.ndarray:
    """The numbers' bytes, all lowest ones first, so that alike bytes lie together."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T)


def from_planes(data: np.ndarray, kind: str) -> np.ndarray:
    """The numbers that ``planes`` took apart."""
    return np.ascontiguousarray(data.reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


def sum_planes(sums: np.ndarray) -> np.ndarray:
    """Sums as planes of bytes, the sign lowest, so that small ones fill one plane only."""
    flat = np.ascontiguousarray(sums, np.int32).reshape(-1)
    return planes((flat << 1) ^ (flat >> 31))


def from_sum_planes(data: np.ndarray) -> np.ndarray:
    """The sums that ``sum_planes`` took apart."""
    flat = from_planes(data, "<u4")
    return ((flat >> 1).astype(np.int32) ^ -(flat & 1).astype(np.int32)).reshape(-1, DIMENSIONS)


def ascending(words: np.ndarray) -> np.ndarray:
    """Ascending words as planes of their steps."""
    return planes(np.diff(words, prepend=np.uint64(0)))


def from_ascending(data: np.ndarray) -> np.ndarray:
    """The words that ``ascending`` took apart."""
    return np.cumsum(from_planes(data, "<u8"), dtype=np.uint64)


def finished(sums: np.ndarray) -> np.ndarray:
    """Sums brought into one byte each; a word's direction is all that counts."""
    highest = np.abs(sums).max(axis=1, keepdims=True, initial=0)
    return np.rint(sums * (FINEST / np.maximum(highest, FINEST))).astype(np.int8)


def add_up(asked: list[bytes]) -> list[bytes]:
    """For each question, which words other blocks hold too, and what those blocks add to their sums."""
    parts = [from_ascending(unpacked(q)[0]) for q in asked]
    distinct, holders = np.unique(np.concatenate(parts), return_counts=True)
    distinct = distinct[holders > 1]
    total = np.zeros((len(distinct), DIMENSIONS), np.int32)
    held = []
    for words, data in zip(parts, asked):
        place = np.searchsorted(distinct, words)
        shared = np.zeros(len(words), bool)
        inside = place < len(distinct)
        shared[inside] = distinct[place[inside]] == words[inside]
        own = from_sum_planes(unpacked(data)[1])[shared]
        held.append((shared, place[shared], own))
        # a question names each word once
        total[place[shared]] += own
    return [packed(np.packbits(shared), sum_planes(total[place] - own), level=LEVEL) for shared, place, own in held]


def pool(words: np.ndarray, offsets: np.ndarray, table: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Mean, spread and neighbour agreement of the word vectors of each text, brought to length one."""
    n_texts = len(offsets) - 1
    out = np.zeros((n_texts, 2 * DIMENSIONS + 1), dtype=np.float32)
    filled = np.flatnonzero(np.diff(offsets))
    if not len(filled):
        return out
    vectors, starts = table[words] / norms[words, None], offsets[filled]
    n = np.diff(offsets)[filled, None]
    mean = np.add.reduceat(vectors, starts) / n
    square = np.add.reduceat(vectors * vectors, starts) / n
    alike = np.zeros(len(words), dtype=np.float32)
    alike[1:] = np.einsum("ij,ij->i", vectors[1:], vectors[:-1])
    alike[starts] = 0
    out[filled, :DIMENSIONS] = mean
    out[filled, DIMENSIONS:-1] = np.sqrt(np.maximum(square - mean * mean, 0))
    out[filled, -1] = np.add.reduceat(alike, starts) / n[:, 0]
    return out


def common_words(texts: DataFrame, size: int) -> np.ndarray:
    """The words that a sample of these texts, ``size`` bytes in all, holds most often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words, codes, _ = numbered(part.column("text"))
            held = np.bincount(codes, minlength=len(words))
            yield pa.RecordBatch.from_pydict({"word": words.astype(np.int64), "held": held})

    sample = texts.sample(min(1.0, COMMON_BYTES / max(size, 1)), seed=0)
    held = sample.mapInArrow(count, "word bigint, held bigint").groupBy("word").agg(F.sum("held").alias("held"))
    most = held.where("held > 1").orderBy(F.desc("held"), "word").limit(COMMON_WORDS)
    return most.select("word").toArrow()["word"].to_numpy().astype(np.uint64)


def common_vectors(texts: DataFrame, common: np.ndarray) -> np.ndarray:
    """The finished vectors of the common words, summed over all texts."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = pd.Index(common), np.zeros((len(common), DIMENSIONS), np.int32)
        for part in text_slices(batches):
            words, codes, offsets = numbered(part.column("text"))
            place = known.get_indexer(words)
            total[place[place >= 0]] += neighbour_sums(words, codes, offsets)[place >= 0]
        for start in range(0, len(common), SHARE):
            share = total[start : start + SHARE]
            if share.any():
                yield pa.RecordBatch.from_pydict({"start": [start], "sums": [packed(sum_planes(share))]})

    def finish(share: pa.Table) -> pa.Table:
        total = np.int64(0)
        for data in share["sums"]:
            total = total + from_sum_planes(unpacked(data.as_py())[0])
        return pa.table({"start": share["start"][:1], "vectors": pa.array([finished(total).tobytes()], pa.binary())})

    out = np.zeros((len(common), DIMENSIONS), np.int8)
    shares = texts.mapInArrow(add, "start bigint, sums binary").groupBy("start")
    for row in shares.applyInArrow(finish, "start bigint, vectors binary").toArrow().to_pylist():
        vectors = np.frombuffer(row["vectors"], np.int8).reshape(-1, DIMENSIONS)
        out[row["start"] : row["start"] + len(vectors)] = vectors
    return out


def coded_block(parts: list[pa.RecordBatch], common: pd.Index, number: int) -> pa.RecordBatch:
    """One row for a block of texts: its rare words, and every word's number, common ones first."""
    keys, texts = (pa.concat_arrays([p.column(c) for p in parts]) for c in ("key", "text"))
    words, codes, offsets = numbered(texts)
    place = common.get_indexer(words)
    rare = place < 0
    place[rare] = len(common) + np.arange(rare.sum())
    data = packed(np.diff(offsets), ascending(words[rare]), planes(place[codes].astype("<u4")), level=LEVEL)
    return pa.RecordBatch.from_pydict(
        {
            "block": pa.array([block_name(number, [data])], pa.int64()),
            "keys": pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
            "words": pa.array([data], pa.binary()),
        }
    )


def rare_words(data: bytes, common: np.ndarray, buckets: int) -> tuple[np.ndarray, ...]:
    """A block's rare words and their sums, where each bucket's begin, and the texts' words and offsets."""
    lengths, steps, numbers = unpacked(data)
    rare, codes = from_ascending(steps), from_planes(numbers, "<u4").astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    sums = neighbour_sums(np.concatenate([common, rare]), codes, offsets, len(common))
    edges = [(i << WORD_BITS) // buckets for i in range(buckets + 1)]
    return rare, sums, np.searchsorted(rare, np.array(edges, np.uint64)), codes, offsets


def describe(
    block: dict, answers: list[bytes], common: np.ndarray, vectors: bytes, buckets: int
) -> pa.Table:
    """Key and pooled vector of every text of a block, given what the buckets added up."""
    _, sums, cuts, codes, offsets = rare_words(block["words"].as_py(), common, buckets)
    asked = [(a, b) for a, b in zip(cuts[:-1], cuts[1:]) if b > a]
    if len(answers) != len(asked):
        raise ValueError("a block was computed anew with other documents; run the job again")
    for (a, b), answer in zip(asked, answers):
        shared, others = unpacked(answer)
        sums[a:b][np.unpackbits(shared, count=b - a).astype(bool)] += from_sum_planes(others)
    table = np.concatenate([unpacked(vectors)[0].reshape(-1, DIMENSIONS), finished(sums)])
    norms = np.sqrt(np.einsum("ij,ij->i", table, table, dtype=np.float32, casting="unsafe"))
    norms = np.maximum(norms, np.float32(1e-9))
    cuts = np.flatnonzero(np.diff(offsets[:-1] // POOLED_WORDS)) + 1
    pooled = []
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(offsets) - 1]):
        part = offsets[a : b + 1]
        pooled.append(pool(codes[part[0] : part[-1]], part - part[0], table, norms))
    flat = np.concatenate(pooled).reshape(-1)
    ends = np.arange(len(offsets), dtype=np.int32) * (2 * DIMENSIONS + 1)
    return pa.table({"key": block["keys"].values, "vector": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))})


def document_vectors(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document its key and pooled vector."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col("text").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    size = text_bytes(rows)
    buckets = bucket_count(rows, size=size)
    common = common_words(rows.select("text"), size)
    vectors = packed(common_vectors(rows.select("text"), common))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, parts, held, made = pd.Index(common), [], 0, 0
        for part in text_slices(batches):
            parts.append(part)
            held += part.column("text").nbytes
            if held >= BLOCK_BYTES:
                yield coded_block(parts, known, made)
                parts, held, made = [], 0, made + 1
        if parts:
            yield coded_block(parts, known, made)

    def ask(block: dict) -> pa.Array:
        words, sums, cuts, *_ = rare_words(block["words"].as_py(), common, buckets)
        parts = [(words[a:b], sums[a:b]) for a, b in zip(cuts, cuts[1:])]
        asked = [packed(ascending(w), sum_planes(s), level=LEVEL) if len(w) else None for w, s in parts]
        return pa.array(asked, pa.binary())

    def finish(block: dict, answers: list[bytes]) -> pa.Table:
        return describe(block, answers, common, vectors, buckets)

    blocks = rows.mapInArrow(code, f"block bigint, keys array<{kind}>, words binary")
    return answered(blocks, add_up, finish, f"key {kind}, vector array<float>", ask).withColumnRenamed("key", key)


class Network:
    """Two layers with a calibrated probability at the end."""

    def __init__(self, x: np.ndarray, y: np.ndarray, steps: int = 1500, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        self.weights = [
            draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)),
            np.zeros(HIDDEN),
            draw.normal(0, HIDDEN**-0.5, HIDDEN),
            np.zeros(1),
        ]
        self.temperature = 1.0
        order = draw.permutation(len(x))
        held, train = np.split(order, [len(x) // 5])
        self.fit((x[train] - self.mean) / self.scale, y[train], steps, draw)
        if len(held):
            raw = self.raw(x[held])
            loss = lambda t: np.logaddexp(0, np.where(y[held] == 1, -raw, raw) / t).mean()
            self.temperature = min(np.geomspace(0.25, 8, 60), key=loss)

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int, draw: np.random.Generator) -> None:
        """Adam on random batches, with a light pull of the weights to zero."""
        first = [np.zeros_like(w) for w in self.weights]
        second = [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            pick = draw.integers(0, len(x), 256)
            w1, b1, w2, b2 = self.weights
            hidden = np.tanh(x[pick] @ w1 + b1)
            error = (1 / (1 + np.exp(-(hidden @ w2 + b2))) - y[pick]) / len(pick)
            back = np.outer(error, w2) * (1 - hidden**2)
            slopes = [x[pick].T @ back + 1e-4 * w1, back.sum(0), hidden.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                size = np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8
                self.weights[i] = self.weights[i] - 0.01 * first[i] / (1 - 0.9**step) / size

    def raw(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1."""
        return 1 / (1 + np.exp(-np.clip(self.raw(x) / self.temperature, -60, 60)))


def score_documents(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id") -> DataFrame:
    """Per document its key and the probability that its label is 1."""
    vectors = stored(document_vectors(docs, key), "document-vectors", compression="zstd")
    sample = (
        labels.filter(F.col(label).isNotNull())
        .select(key, F.col(label).alias("label"))
        .orderBy(F.xxhash64(key))
        .limit(SAMPLE)
        .join(vectors, key)
        .select("vector", "label")
        .toArrow()
    )
    if not sample.num_rows:
        return vectors.select(key, F.lit(0.5).alias("score"))
    x = np.stack(sample["vector"].to_numpy()).astype(float)
    network = Network(x, sample["label"].to_numpy().astype(float))

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series(network.score(np.stack(column.to_numpy()).astype(float)) if len(column) else [])

    return vectors.select(key, score("vector").alias("score"))


def in_held_out_fold(key: str | Column) -> Column:
    """The third of all identifiers whose labels are never learnt from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from two thirds of the labels."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    learnt = labels.filter(~in_held_out_fold("doc_id"))
    return score_documents(documents(spark, data_dir), learnt).select(
        "doc_id",
        F.coalesce(in_held_out_fold("doc_id"), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
