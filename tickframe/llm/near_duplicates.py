"""Near-duplicate documents by word shingles, found through SetSketch registers.

A document's set is its distinct runs of five words, A to Z in lower case (the whole
sequence where there are fewer). Two documents are linked when their sets' intersection
is at least a threshold's share of their union (85 % unless asked otherwise), and groups are what links connect.

1. Each set gets 384 registers: minima of exponential random values, one sequence per
   shingle, rounded to exponentially spaced steps and truncated to 16 bits. Registers of
   a union are the minima of both, and two registers agree about as often as the sets do.
2. Documents that agree on all registers of any band fall into one rough group. Bands are
   as long as they can be while a pair at the threshold is missed with a probability below
   one in a million: 48 bands of eight registers at 85 %, 64 bands of six at 80 %.
3. Rough groups are cut into blocks of bounded size. In a block the similarity of pairs is
   estimated by likelihood from the registers that are equal, higher and lower, and pairs
   that may reach the threshold are confirmed on their full sets, the likeliest first.
   Pairs already connected need no check, so a group of copies costs one check a member.
4. Large groups take two passes. The first compares nodes within slices and with a few nodes
   that all slices share, which connects nearly all of a group of near copies. The second
   compares what is left over with the rest of its group, so no pair is skipped.

Equal sets are one node throughout. Texts without words have an empty set and stand alone.
Repeated rows have equal sets; rows without an identifier join groups like any other, and
the smallest identifier names the group. Node numbers have 64 bits.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.components import connected
from tickframe.llm.storage import documents, stored
from tickframe.llm.words import split_words, text_slices, word_codes
from tickframe.workspace import ship_package

WIDTH = 5
#: Least similarity of linked documents in percent.
THRESHOLD = 85
REGISTERS = 384
#: Probability with which a pair at the threshold may share no band.
MISSED = 1e-6
#: Spacing of the register steps, and the scale that puts small sets above step 0.
BASE, SCALE = 1.001, 20.0
BLOCK = 512
#: Nodes of a large group that are compared with all others, on average.
HUBS = 8

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def band_rows(threshold: int) -> int:
    """Registers in a band: the most that still bring pairs at the threshold together."""
    missed = lambda rows: (1 - (threshold / 100) ** rows) ** (REGISTERS // rows)
    return max(n for n in range(1, REGISTERS) if REGISTERS % n == 0 and (n == 1 or missed(n) <= MISSED))


def least_shared(threshold: int) -> int:
    """Sets smaller than this reach the threshold only with an equal set."""
    return math.ceil(threshold / (100 - threshold))


def likely(threshold: int) -> float:
    """Five standard errors of the estimated similarity below the threshold."""
    share = threshold / 100
    return share - 5 * math.sqrt(share * (1 - share) / REGISTERS)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingles of each text as 64-bit numbers."""
    words, offsets = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    codes, distinct = word_codes(words)
    if not len(codes):
        return [np.zeros(0, np.uint64)] * len(texts)
    hashes = pd.util.hash_array(distinct.to_numpy(False), categorize=False)[codes]
    n = max(len(codes) - WIDTH + 1, 0)
    runs = np.zeros(n, dtype=np.uint64)
    for step in range(WIDTH):
        runs = mix(runs + hashes[step : step + n] + GOLDEN)
    sets = []
    for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
        if b - a >= WIDTH:
            sets.append(np.unique(runs[a : b - WIDTH + 1]))
        elif b > a:
            whole = np.full(1, b - a, dtype=np.uint64)
            for word in hashes[a:b]:
                whole = mix(whole + word + GOLDEN)
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers of non-empty sets, one row of 16-bit numbers each.

    Every shingle draws rising exponential times with a register each. A shingle is done
    once its time passes the highest minimum of its set, so large sets need few draws.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    seed = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    time = np.zeros(len(seed))
    least = np.full((len(sets), REGISTERS), np.inf)
    while len(seed):
        seed = seed + GOLDEN
        draw = mix(seed)
        time = time - np.log1p(-((draw >> np.uint64(11)) / 2.0**53))
        register = (mix(draw) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(least.reshape(-1), owner * REGISTERS + register, time)
        open_sets = np.unique(owner)
        highest = np.zeros(len(sets))
        highest[open_sets] = least[open_sets].max(axis=1)
        going = time < highest[owner]
        owner, seed, time = owner[going], seed[going], time[going]
    steps = np.floor(1 - np.log(least / REGISTERS / SCALE) / math.log(BASE))
    return np.clip(steps, 0, 0xFFFF).astype(np.uint16)


def node_of(shingles: np.ndarray) -> int:
    """The number of a set."""
    return int.from_bytes(hashlib.md5(shingles.tobytes()).digest()[:8], "little", signed=True)


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of each sketch."""
    bands = REGISTERS // rows
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64) * GOLDEN, (len(sketch), bands))
    for row in range(rows):
        keys = mix(keys + sketch[:, row::rows].astype(np.uint64) + GOLDEN)
    return keys.view(np.int64)


def sketch_documents(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    """Key, text mark, set size, node and band keys of each text."""
    least, rows = least_shared(threshold), band_rows(threshold)
    for part in text_slices(batches):
        sets = shingle_sets(part.column("text"))
        nodes = [node_of(s) if len(s) else None for s in sets]
        first = {node: i for i, node in enumerate(nodes) if len(sets[i]) >= least}
        keys = dict(zip(first, band_keys(registers([sets[i] for i in first.values()]), rows)))
        yield pa.RecordBatch.from_arrays(
            [
                part.column("key"),
                part.column("mark"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(nodes, pa.int64()),
                pa.array([keys.get(node) for node in nodes], pa.list_(pa.int64())),
            ],
            names=["key", "mark", "n_shingles", "node", "bands"],
        )


def similarity(same: np.ndarray, more: np.ndarray, less: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Most likely similarity of one set and others, given how their registers compare.

    ``more`` counts registers that are higher for the one set. For sets that hold shares u
    and v of the elements, a register is higher for the first with a probability that
    depends on u - v * similarity, and likewise for the second.
    """
    u, v = size / (size + sizes), sizes / (size + sizes)
    levels = np.linspace(0.5, 1.0, 101)[:, None]
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / math.log(BASE)
    higher, lower = chance(u - v * levels), chance(v - u * levels)
    equal = np.maximum(1 - higher - lower, 1e-9)
    fit = more * np.log(higher) + less * np.log(lower) + same * np.log(equal)
    fit = np.where(levels <= np.minimum(u / v, v / u) + 0.005, fit, -np.inf)
    return levels[np.argmax(fit, axis=0), 0]


def confirmed_links(table: pa.Table, threshold: int) -> pa.Table:
    """Links that connect the same nodes of a block as all its links do."""
    table = table.combine_chunks()
    sets, kept, least = [], [], likely(threshold)
    for part in text_slices(iter(table.to_batches())):
        sets += shingle_sets(part.column("text"))
    nodes = table["node"].to_pylist()
    first: dict[tuple, int] = {}
    for i, (group, half, node) in enumerate(zip(table["component"].to_pylist(), table["half"].to_pylist(), nodes)):
        # texts that share an identifier and a mark could still differ
        if node_of(sets[i]) == node and (group, half, node) not in first:
            first[group, half, node] = i
            kept.append((group, half, i))
    kept.sort()
    order = np.array([i for *_, i in kept], dtype=np.int64)
    group = np.array([g for g, *_ in kept], dtype=np.int64)
    half = np.array([h for _, h, _ in kept], dtype=np.int64)
    sets = [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    sketch = registers(sets)
    ends = np.searchsorted(group, group, side="right")
    pairs = []
    for i, end in enumerate(ends.tolist()):
        j = np.arange(i + 1, end)
        # where two slices of a group meet, only pairs across them are compared
        j = j[(half[i] == 0) | (half[j] != half[i])]
        j = j[100 * np.minimum(sizes[i], sizes[j]) >= threshold * np.maximum(sizes[i], sizes[j])]
        if not len(j):
            continue
        same = (sketch[j] == sketch[i]).sum(axis=1)
        near = same >= (least - 0.1) * REGISTERS
        j, same = j[near], same[near]
        if len(j):
            more = (sketch[i] > sketch[j]).sum(axis=1)
            alike = similarity(same, more, REGISTERS - same - more, sizes[i], sizes[j])
            pairs += [(-a, i, int(k)) for a, k in zip(alike.tolist(), j) if a >= least]
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for _, i, j in sorted(pairs):
        a, b = find(i), find(j)
        if a != b:
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= threshold * (sizes[i] + sizes[j] - shared):
                root[b] = a
                links.append((nodes[order[i]], nodes[order[j]]))
    u, v = zip(*links) if links else ((), ())
    return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})


def rough_groups(sketches: DataFrame) -> DataFrame:
    """Nodes connected by common bands: node and component."""
    nodes = sketches.filter("bands IS NOT NULL").groupBy("node").agg(F.first("bands").alias("bands"))
    bands = nodes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    edges = bands.join(shared.filter("low != high"), "band").select(
        F.col("node").alias("u"), F.col("low").alias("v")
    )
    return connected(edges)


def blocks_of(groups: DataFrame) -> DataFrame:
    """Deal the nodes of rough groups into blocks, each node once.

    Small groups share blocks. A group above the block size is cut into slices, and a few of
    its nodes are in every slice, so that the slices of a group of near copies hang together.
    """
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    n_blocks = max(1, groups.count() // BLOCK)
    sized = groups.join(sizes, "component").withColumn("slices", F.ceil(F.col("size") / BLOCK).cast("int"))
    everywhere = F.pmod(F.xxhash64("node", F.lit(1)), F.col("size")) < HUBS
    own = F.pmod(F.xxhash64("node"), F.col("slices")).cast("int")
    slices = F.when(everywhere, F.sequence(F.lit(0), F.col("slices") - 1)).otherwise(F.array(own))
    return sized.select("node", "component", "slices", F.explode(slices).alias("slice")).select(
        "node",
        "component",
        F.when(F.col("slices") == 1, F.pmod(F.xxhash64("component"), F.lit(n_blocks)))
        .otherwise(F.xxhash64("component", "slice"))
        .alias("block"),
        F.lit(0).alias("half"),
    )


def open_blocks(groups: DataFrame, linked: DataFrame) -> DataFrame:
    """Blocks with the pairs of large groups that no block has compared and no link connects.

    Nodes of a group's largest linked part need no comparison with each other. Every slice of
    the other nodes meets all slices of that part, and all slices of other nodes.
    """
    sizes = groups.groupBy("component").agg(F.count("*").alias("size")).filter(F.col("size") > BLOCK)
    labelled = (
        groups.join(sizes, "component")
        .join(linked.select("node", F.col("component").alias("part")), "node", "left")
        .withColumn("part", F.coalesce("part", "node"))
    )
    slices = lambda n: F.ceil(n / BLOCK).cast("int")
    shape = (
        labelled.groupBy("component", "part")
        .agg(F.count("*").alias("n"))
        .groupBy("component")
        .agg(F.max(F.struct("n", "part")).alias("main"), F.sum("n").alias("all"))
        .filter(F.col("all") > F.col("main.n"))
        .select(
            "component",
            F.col("main.part").alias("main"),
            slices(F.col("main.n")).alias("main_slices"),
            slices(F.col("all") - F.col("main.n")).alias("other_slices"),
        )
    )
    in_main = F.col("part") == F.col("main")
    dealt = labelled.join(shape, "component").withColumn(
        "own", F.pmod(F.xxhash64("node"), F.when(in_main, F.col("main_slices")).otherwise(F.col("other_slices"))).cast("int")
    )
    own = F.col("own")
    place = lambda a, b, half: F.struct(a.alias("a"), b.alias("b"), half.alias("half"))
    up_to = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    with_main = F.transform(up_to("main_slices"), lambda b: place(own, b, F.lit(2)))
    with_others = F.transform(
        up_to("other_slices"),
        lambda x: place(
            F.least(own, x),
            F.col("main_slices") + F.greatest(own, x),
            F.when(own == x, 0).when(own < x, 1).otherwise(2),
        ),
    )
    met = F.when(in_main, F.transform(up_to("other_slices"), lambda a: place(a, own, F.lit(1)))).otherwise(
        F.concat(with_main, with_others)
    )
    return dealt.select("node", "component", F.explode(met).alias("at")).select(
        "node", "component", F.xxhash64("component", "at.a", "at.b").alias("block"), "at.half"
    )


def texts_of(groups: DataFrame, named: DataFrame, rows: DataFrame) -> DataFrame:
    """The text of every node in a rough group, written once for all comparisons.

    All texts move for this join, and few of them are in a group. The mark keeps rows that
    share an identifier, or have none, from meeting each other's nodes.
    """
    wanted = groups.select("node").join(named, "node").select("node", "shown.*")
    same_row = rows["key"].eqNullSafe(wanted["key"]) & (rows["mark"] == wanted["mark"])
    return stored(rows.join(wanted, same_row).select("node", "text"), "grouped-texts")


def links_in(blocks: DataFrame, texts: DataFrame, threshold: int) -> DataFrame:
    """Confirmed links of all blocks."""
    return (
        texts.join(blocks, "node")
        .select("block", "component", "half", "node", "text")
        .groupBy("block")
        .applyInArrow(lambda table: confirmed_links(table, threshold), "u bigint, v bigint")
    )


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", threshold: int = THRESHOLD) -> DataFrame:
    """One row per document: key, n_shingles and component_id.

    Documents are linked from a similarity of ``threshold`` percent.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(
        F.col(key).alias("key"), F.col("text").alias("text"), F.xxhash64("text").alias("mark")
    )
    kind = rows.schema["key"].dataType.simpleString()
    sketches = stored(
        rows.mapInArrow(
            lambda batches: sketch_documents(batches, threshold),
            f"key {kind}, mark bigint, n_shingles bigint, node bigint, bands array<bigint>",
        ),
        "shingle-sketches",
    )
    # the row with the smallest identifier shows a node's text
    named = (
        sketches.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "mark")).alias("shown"))
    )
    groups = rough_groups(sketches)
    texts = texts_of(groups, named, rows)
    linked = connected(links_in(blocks_of(groups), texts, threshold))
    left = stored(open_blocks(groups, linked), "open-blocks")
    if not left.isEmpty():
        known = linked.select(F.col("node").alias("u"), F.col("component").alias("v"))
        linked = connected(known.union(links_in(left, texts, threshold)))
    names = (
        named.join(linked, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"), "shown.key")
    )
    lowest = names.groupBy("component").agg(F.min("key").alias("component_id"))
    ids = names.join(lowest, "component").select("node", "component_id")
    return sketches.join(ids, "node", "left").select(
        F.col("key").alias(key),
        "n_shingles",
        F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its near-duplicate group; the smallest doc_id of a group stays."""
    return near_duplicate_groups(documents(spark, data_dir)).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """The documents that name their near-duplicate group, with all their columns.

    Rows that share an identifier stay or go together.
    """
    kept = (
        near_duplicate_groups(docs, threshold=threshold)
        .filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .select(F.col("doc_id").alias("kept_id"))
        .distinct()
    )
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
