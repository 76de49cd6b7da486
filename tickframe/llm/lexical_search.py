"""Ranked lexical search of a set of query items over all documents, without an index.

The terms of the items form an Aho-Corasick automaton. Each pattern is a term between two
separators, so only whole terms match, and one scan of a text counts all of them. The
automaton goes to the tasks by broadcast, so items are handled in blocks of bounded size. A
first scan writes each document's term counts, from which the corpus statistics follow; the
scores are then summed per item through the automaton's outputs, and every task hands on no
more than its best documents of each item.

A term is a maximal run of letters, digits and non-ASCII characters, A to Z lower-cased. Null
texts have none. Rows with the same item identifier, null included, form one item. Repeated
document rows are documents of their own; documents without an identifier count in the
statistics but are never listed. Without items or matching documents there are no rows.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.storage import documents, stored
from tickframe.llm.words import text_slices
from tickframe.workspace import ship_package

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: UTF-8 bytes to bytes of lower-cased terms, and to a space between terms.
NORMAL = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))
#: Bytes of item text in a block, bytes of document text scanned at a time, and cells of a score table.
ITEM_BYTES, SCAN_BYTES, CELLS = 128 << 10, 4 << 20, 4 << 20
#: Terms whose scores are summed in doubles at a time; such sums stay whole numbers below 2^53.
EXACT_TERMS = 50_000


@functools.lru_cache(maxsize=2)
def automaton(terms: tuple[str, ...]) -> ahocorasick.Automaton:
    """The automaton of the terms, built once per Python process; it yields their numbers."""
    built = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        built.add_word(f" {term} ".encode().decode("latin-1"), number)
    built.make_automaton()
    return built


def count_terms(texts: pa.Array, terms: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of terms, and the (text, known term, occurrences) triples."""
    texts = pc.fill_null(texts, "")
    # every text stands between two separators, so no term crosses from one text to the next
    joined = (" " + "  ".join(texts.to_pylist()) + " ").encode().translate(NORMAL)
    starts = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(False).astype(np.int64) + 2)])
    letter = np.frombuffer(joined, np.uint8) != 32
    begins = np.concatenate([[0], np.cumsum(letter[1:] & ~letter[:-1])])
    n_terms = np.diff(begins[np.minimum(starts, len(joined) - 1)])
    found = list(automaton(terms).iter(joined.decode("latin-1"))) if terms else []
    ends, numbers = np.array(found, np.int64).reshape(-1, 2).T
    owner = np.searchsorted(starts, ends - 1, side="right") - 1
    pairs, times = np.unique(owner * max(len(terms), 1) + numbers, return_counts=True)
    return n_terms, *np.divmod(pairs, max(len(terms), 1)), times


def term_counts(docs: DataFrame, terms) -> DataFrame:
    """Per document its identifier, number of terms, and the known terms with their occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=SCAN_BYTES):
            n_terms, owner, numbers, times = count_terms(part.column("text"), terms.value)
            cuts = pa.array(np.searchsorted(owner, np.arange(len(part) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(cuts, pa.array(x, pa.int32())) for x in (numbers, times)]
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(n_terms, pa.int64()), *lists], names=["key", "n_terms", "terms", "times"]
            )

    return docs.mapInArrow(count, "key bigint, n_terms bigint, terms array<int>, times array<int>")


def corpus_statistics(counts: DataFrame) -> tuple[int, int, dict[int, int]]:
    """Documents with a term, terms in all of them, and the documents that hold each known term."""
    n, total = counts.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = counts.select(F.explode("terms").alias("term")).groupBy("term").count()
    return n, total, {row["term"]: row["count"] for row in holding.collect()}


def term_scores(n_terms: np.ndarray, times: np.ndarray, weights: np.ndarray, n: int, total: int) -> np.ndarray:
    """What each occurring term adds to its document's score, in whole numbers."""
    length = 100 - 50 + (50 * n_terms * n) // max(total, 1)
    return weights * ((1_000_000_000 * times) // (1000 * times + 20 * length))


def best(scores: np.ndarray, keys: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores above 0, equal ones by ascending key."""
    held = np.flatnonzero(scores > 0)
    if len(held) > k:
        least = np.partition(scores[held], len(held) - k)[len(held) - k]
        held = held[scores[held] >= least]
    return held[np.lexsort((keys[held], -scores[held]))[:k]]


def _rank_task(weights, holds, n: int, total: int, k: int):
    """A step that gives the best documents of a task for every item, as (item, key, score)."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, in_item = weights.value, holds.value.astype(float)
        n_known, n_items = in_item.shape
        keys, scores = np.zeros(0, np.int64), np.zeros((0, n_items), np.int64)
        top = [(keys, keys)] * n_items
        rows = max(1, CELLS // max(n_known, n_items, 1))
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column("key")))
            for start in range(0, len(batch), rows):
                part = batch.slice(start, rows)
                keys = part.column("key").to_numpy(False)
                sizes = pc.list_value_length(part.column("terms")).to_numpy(False)
                terms, times = (part.column(c).flatten().to_numpy(False).astype(np.int64) for c in ("terms", "times"))
                owner = np.repeat(np.arange(len(part)), sizes)
                lengths = part.column("n_terms").to_numpy(False)[owner]
                table = np.zeros((len(part), n_known))
                table[owner, terms] = term_scores(lengths, times, weight[terms], n, total)
                scores = sum(
                    (table[:, i : i + EXACT_TERMS] @ in_item[i : i + EXACT_TERMS]).astype(np.int64)
                    for i in range(0, n_known, EXACT_TERMS)
                )
                for item in range(n_items):
                    held_keys, held = top[item]
                    column = scores[:, item]
                    if len(held) == k and column.max() < held[-1]:
                        continue
                    all_keys, both = np.concatenate([held_keys, keys]), np.concatenate([held, column])
                    chosen = best(both, all_keys, k)
                    top[item] = all_keys[chosen], both[chosen]
        sizes = [len(scores) for _, scores in top]
        task = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict(
            {
                "item": pa.array(np.repeat(np.arange(n_items), sizes), pa.int32()),
                "task": pa.array([task] * sum(sizes), pa.int32()),
                "key": pa.array(np.concatenate([x for x, _ in top]), pa.int64()),
                "score": pa.array(np.concatenate([x for _, x in top]), pa.int64()),
            }
        )

    return rank


def _search_block(docs: DataFrame, item_terms: list, k: int) -> DataFrame:
    """The ranked documents of a block of items, given as (identifier, terms) rows."""
    spark = docs.sparkSession
    context = spark.sparkContext
    terms = tuple(sorted({t for _, found in item_terms for t in found}))
    counts = stored(term_counts(docs, context.broadcast(terms)), "term-counts")
    n, total, holding = corpus_statistics(counts)
    weights = np.array(
        [math.floor(1000 * math.log((2 * n + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(terms))], np.int64
    )
    place = {t: i for i, t in enumerate(terms)}
    holds = np.zeros((len(terms), len(item_terms)), np.int8)
    for item, (_, found) in enumerate(item_terms):
        holds[[place[t] for t in found], item] = 1
    ranked = counts.mapInArrow(
        _rank_task(context.broadcast(weights), context.broadcast(holds), n, total, k),
        "item int, task int, key bigint, score bigint",
    )
    order = [F.desc("score"), F.asc("key")]
    # tasks meet in groups first, so that no item's candidates grow with the number of tasks at once
    for group in (["item", F.floor(F.col("task") / 256)], ["item"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(
            F.col("rank") <= k
        )
    names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(item_terms)], "item int, name bigint")
    return ranked.join(F.broadcast(names), "item").select("name", "rank", "key", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 50, key: str = "doc_id", item_key: str = "item_id") -> DataFrame:
    """The ``k`` highest-scoring documents of each item: item, ``rank`` from 1, document, ``score``.

    Both identifiers are whole numbers. Items are searched in blocks of about 128 KB of text (some
    hundred items), each with a pass over the documents.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col("text").alias("text"))
    known = items.select(F.col(item_key).cast("bigint").alias("name"), F.translate("text", UPPER, LOWER).alias("text"))
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // ITEM_BYTES) or 1
    terms = known.select("name", F.explode(F.regexp_extract_all("text", F.lit(TERM), F.lit(0))).alias("term"))
    per_item = terms.groupBy("name").agg(F.collect_set("term").alias("terms"))
    found = docs.sparkSession.createDataFrame([], "name bigint, rank int, key bigint, score bigint")
    for block in range(blocks):
        held = per_item.where(F.pmod(F.xxhash64("name"), F.lit(blocks)) == block).collect()
        if held:
            found = found.unionByName(_search_block(rows, [tuple(row) for row in held], k))
    return found.select(F.col("name").alias(item_key), "rank", F.col("key").alias(key), "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that each benchmark item resembles most in its terms."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return search(documents(spark, data_dir), items)
