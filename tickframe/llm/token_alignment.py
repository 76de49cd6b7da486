"""Alignment of two tokenisers' tokens over the same texts, and how well their tokens pair up.

Both tokenisers encode a whole text. Where both have a token's end at the same byte and both
go on with a token that starts with a space, the text is cut into windows, about a word each.
A window's groups are the stretches between ends that both share, and its links are the pairs
of tokens that overlap. A block of texts keeps the links of each distinct window once.
The documents that hold a link are counted over the whole corpus by way of blocks.

A text that is null, empty, or not given back byte for byte by both tokenisers has no tokens.
Every input row gives one row and counts as a document of its own, repeated rows included. An
empty table gives no rows, and further columns of the input play no part.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.blocks import BLOCK_BYTES, answered, block_name, bucket_count, packed, questions, unpacked
from tickframe.llm.storage import documents
from tickframe.llm.tokens import byte_encoder, tokenizer_file
from tickframe.llm.words import text_slices
from tickframe.workspace import ship_package

SPACE = "▁"
#: Added to the second tokeniser's ids where ids of both stand together.
SECOND = 1 << 31
#: Bytes of text tokenised at a time, and links counted per document at a time.
SLICE_BYTES, COUNTED_LINKS = 2 << 20, 2_000_000
SCHEMA = (
    "key {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
    "count_sum bigint, groups_sha256 string"
)


class PieceEncoder:
    """Encodes texts with a sentencepiece model; its tokens' bytes are in ``pieces``."""

    def __init__(self, model: bytes):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = self.encoder.get_piece_size()
        shown = [self.encoder.id_to_piece(i) for i in range(n)]
        self.pieces = [
            bytes([int(p[3:-1], 16)]) if self.encoder.is_byte(i) else p.replace(SPACE, " ").encode()
            for i, p in enumerate(shown)
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of whole texts; the model puts a space before each."""
        return self.encoder.encode(texts, num_threads=1)


@functools.lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model, built once per Python process."""
    return PieceEncoder(model)


@functools.lru_cache(maxsize=2)
def byte_pieces(content: str) -> list[bytes]:
    """The bytes of each token of a byte-level vocabulary."""
    encoding = byte_encoder(content).encoding
    return [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]


def _offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some stretches starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def _at(ends: np.ndarray, size: int) -> np.ndarray:
    """For every byte position up to ``size``, whether it is one of the ends."""
    found = np.zeros(size + 1, bool)
    found[ends] = True
    return found


def _given_back(pieces: pa.Array, ids: np.ndarray, counts: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Whether each text's tokens join to its bytes."""
    _, ends, data = pieces.take(pa.array(ids)).buffers()
    ends = np.frombuffer(ends, np.int64)[_offsets(counts)].tolist()
    data = memoryview(data or b"").cast("B")
    return np.array([data[i:j] == text for i, j, text in zip(ends, ends[1:], texts)], bool)


class Aligner:
    """Aligns texts, many at a time."""

    def __init__(self, content: str, model: bytes):
        self.encoding, self.encoder = byte_encoder(content).encoding, piece_encoder(model)
        pieces = byte_pieces(content), self.encoder.pieces
        self.pieces = [pa.array(x, pa.large_binary()) for x in pieces]
        self.sizes = [np.array([len(p) for p in x]) for x in pieces]
        self.marked = [np.array([p[:1] == b" " for p in x]) for x in pieces]
        self.n = max(map(len, pieces))
        #: every id with a comma, then with a bar, then with a semicolon
        self.written = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(self.n)], pa.large_string())

    def tokens(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts by both tokenisers, and each text's number of them.

        A text that either tokeniser changes has none.
        """
        spaced = [f" {t}" if t else "" for t in texts]
        of_a = [self.encoding.encode_to_numpy(t, disallowed_special=()) for t in spaced]
        of_b = self.encoder.encode([t or "" for t in texts])
        counts = [np.array([len(x) for x in ids], np.int64) for ids in (of_a, of_b)]
        ids = [
            np.concatenate([np.zeros(0, np.uint32), *of_a]).astype(np.int64),
            np.fromiter(itertools.chain.from_iterable(of_b), np.int64, counts[1].sum()),
        ]
        whole = [t.encode() for t in spaced]
        kept = np.array([len(t) > 0 for t in whole], bool)
        for x in zip(self.pieces, ids, counts):
            kept &= _given_back(*x, whole)
        if not kept.all():
            ids = [x[np.repeat(kept, n)] for x, n in zip(ids, counts)]
        return *ids, *(np.where(kept, n, 0) for n in counts)

    def aligned(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, pa.Array]:
        """Figures and the groups' digest of each text, its number of windows, and the windows.

        A window is the ids of its groups in order, those of the second tokeniser marked.
        """
        a, b, n_a, n_b = self.tokens(texts)
        end_a, end_b = self.sizes[0][a].cumsum(), self.sizes[1][b].cumsum()
        size = end_a[-1] if len(a) else 0
        last_a, last_b = np.flatnonzero(_at(end_b, size)[end_a]), np.flatnonzero(_at(end_a, size)[end_b])
        groups_a, groups_b = (np.concatenate([[0], x + 1]) for x in (last_a, last_b))
        place_a = np.arange(len(a)) + np.repeat(groups_b[:-1], np.diff(groups_a))
        place_b = np.arange(len(b)) + np.repeat(groups_a[1:], np.diff(groups_b))

        written = np.empty(len(a) + len(b), np.int64)
        written[place_a], written[place_b] = a, b
        written[place_a[last_a]] += self.n
        written[place_b[last_b]] += 2 * self.n
        _, ends, data = self.written.take(pa.array(written)).buffers()
        ends = np.frombuffer(ends, np.int64)[_offsets(n_a + n_b)].tolist()
        data = memoryview(data or b"").cast("B")
        digests = [hashlib.sha256(data[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(ends, ends[1:])]

        texts_a = _offsets(n_a)
        groups = np.searchsorted(groups_a, texts_a)
        starts = np.ones(len(groups_a), bool)  # of windows
        starts[1:-1] = self.marked[0][a[groups_a[1:-1]]] & self.marked[1][b[groups_b[1:-1]]]
        starts[groups] = True
        ids = np.empty(len(a) + len(b), "<u4")
        ids[place_a], ids[place_b] = a, b + SECOND
        cuts = (groups_a + groups_b)[starts]
        windows = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, *map(pa.py_buffer, (4 * cuts, ids))])
        counts = np.diff(np.searchsorted(groups_a[starts], texts_a))
        return np.array([n_a, n_b, np.diff(groups), n_a + n_b - np.diff(groups)]), digests, counts, windows.dictionary_encode()

    def links(self, windows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The overlapping pairs of tokens of all windows in order, and each window's number of them.

        A pair is one number, with the first id above 32 bits of the second.
        """
        ids = np.frombuffer(b"".join(windows.to_pylist()), "<u4").astype(np.int64)
        first = ids < SECOND
        a, b = ids[first], ids[~first] - SECOND
        end_a, end_b = self.sizes[0][a].cumsum(), self.sizes[1][b].cumsum()
        # between two ends of either kind lies one pair
        size = end_a[-1] if len(a) else 0
        ends = np.flatnonzero(_at(end_a, size) | _at(end_b, size))
        pairs = a[np.searchsorted(end_a, ends)] << 32 | b[np.searchsorted(end_b, ends)]
        held = _offsets(first)[_offsets(pc.binary_length(windows).to_numpy(False) // 4)]
        return pairs, np.diff(np.searchsorted(ends, _offsets(self.sizes[0][a])[held], "right"))


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of ranges, one after another."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _documents_per_link(offsets: np.ndarray, windows: np.ndarray, sizes: np.ndarray, link: np.ndarray, n: int) -> np.ndarray:
    """How many texts of a block hold each link."""
    starts, held = np.cumsum(sizes) - sizes, np.zeros(n, np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    before = np.concatenate([[0], np.cumsum(sizes[windows])])[offsets]
    cuts = np.flatnonzero(np.diff(before[1:] // COUNTED_LINKS)) + 1
    for i, j in zip([0, *cuts.tolist()], [*cuts.tolist(), len(offsets) - 1]):
        part = slice(offsets[i], offsets[j])
        pairs = np.unique(text[part] * len(sizes) + windows[part]) if len(sizes) else windows[part]
        owner, window = np.divmod(pairs, max(len(sizes), 1))
        links = link[_spread(starts[window], sizes[window])]
        held += np.bincount(np.unique(np.repeat(owner, sizes[window]) * n + links) % max(n, 1), minlength=n)
    return held


def _block(aligner: Aligner, parts: list[tuple], keys: pa.Array, buckets: int, number: int) -> pa.RecordBatch:
    """One row for a block of texts: figures per text, and links as numbers in question order."""
    figures, digests, counts, windows = zip(*parts)
    windows = pa.chunked_array(windows).unify_dictionaries()
    links, sizes = aligner.links(windows.chunk(0).dictionary)
    windows = np.concatenate([x.indices.to_numpy(False).astype(np.int64) for x in windows.chunks])
    offsets = _offsets(np.concatenate(counts))
    distinct, link = np.unique(links, return_inverse=True)
    held = _documents_per_link(offsets, windows, sizes, link, len(distinct))
    a, b = (distinct >> 32).astype("<u4"), (distinct & 0xFFFFFFFF).astype("<u4")
    order, asked = questions(a % buckets, buckets, a, b, held.astype("<u4"))
    return pa.RecordBatch.from_pydict(
        {
            "block": pa.array([block_name(number, asked)], pa.int64()),
            "asked": pa.array([asked], pa.list_(pa.binary())),
            "keys": pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
            "figures": pa.array([packed(*np.concatenate(figures, axis=1))], pa.binary()),
            "digests": pa.array([list(itertools.chain(*digests))], pa.list_(pa.string())),
            "windows": pa.array(
                [packed(offsets, windows.astype("<u4"), sizes.astype("<u4"), np.argsort(order)[link].astype("<u4"))],
                pa.binary(),
            ),
        }
    )


def _answer(asked: list[bytes]) -> list[bytes]:
    """For each asked link the documents that hold it, and whether no link of its first id has more."""
    parts = [unpacked(q) for q in asked]
    a, b, held = (np.concatenate(x).astype(np.int64) for x in zip(*parts))
    distinct, place = np.unique(a << 32 | b, return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, place, held)
    starts = np.flatnonzero(np.diff(distinct >> 32, prepend=-1))
    highest = np.repeat(np.maximum.reduceat(total, starts), np.diff([*starts, len(distinct)]))
    best = total == highest
    cuts = np.cumsum([len(p[0]) for p in parts])[:-1]
    return [packed(total[x], best[x]) for x in np.split(place, cuts)]


def _finish(block: dict, answers: list[bytes]) -> pa.Table:
    """Sum the answers over each text's links."""
    offsets, windows, sizes, link = (x.astype(np.int64) for x in unpacked(block["windows"].as_py()))
    figures = unpacked(block["figures"].as_py())
    replies = [unpacked(x) for x in answers]
    sums = []
    for which in (1, 0):
        value = np.concatenate([np.zeros(0, np.int64), *(r[which].astype(np.int64) for r in replies)])
        of_links = np.concatenate([[0], np.cumsum(value[link])])
        ends = np.cumsum(sizes)
        of_window = of_links[ends] - of_links[ends - sizes]
        sums.append(np.diff(np.concatenate([[0], np.cumsum(of_window[windows])])[offsets]))
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    columns = {name: pa.array(x, pa.int64()) for name, x in zip(names, [*figures, *sums])}
    return pa.table({"key": block["keys"].values, **columns, "groups_sha256": block["digests"].values})


def align_tokenizers(docs: DataFrame, bytes_path: str, pieces_path: str, key: str = "doc_id") -> DataFrame:
    """Per document how the tokens of a byte-level BPE file and of a piece model pair up.

    ``n_a``, ``n_b``: tokens of both; ``n_groups``: stretches between shared ends; ``n_links``:
    overlapping pairs; ``n_best``: those whose pair of ids is found in as many documents as any
    of its first id; ``count_sum``: these document counts over all links; ``groups_sha256``: digest
    of the groups, written ``a1,a2|b1;a3|b2``, and empty without tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)
    content = tokenizer_file(spark, bytes_path)
    with open(pieces_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(key).alias("key"), F.col("text").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    buckets = bucket_count(rows)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, parts, keys, size, made = Aligner(content.value, model.value), [], [], 0, 0
        for part in text_slices(batches, limit=SLICE_BYTES):
            parts.append(aligner.aligned(part.column("text").to_pylist()))
            keys.append(part.column("key"))
            size += part.column("text").nbytes
            if size >= BLOCK_BYTES:
                yield _block(aligner, parts, pa.concat_arrays(keys), buckets, made)
                parts, keys, size, made = [], [], 0, made + 1
        if parts:
            yield _block(aligner, parts, pa.concat_arrays(keys), buckets, made)

    blocks = rows.mapInArrow(
        pack,
        f"block bigint, asked array<binary>, keys array<{kind}>, figures binary, digests array<string>, windows binary",
    )
    return answered(blocks, _answer, _finish, SCHEMA.format(kind=kind)).withColumnRenamed("key", key)


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How byte-level BPE tokens of each document pair up with sentencepiece tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokenizers(documents(spark, data_dir), *paths)
