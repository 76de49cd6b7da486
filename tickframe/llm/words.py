"""Words of Arrow text columns, handled a bounded number of bytes at a time.

A word is a run of characters other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``limit`` bytes of text (or one long row).

    ``column`` may name a field of a struct column as ``struct.field``.
    """
    column, *field = column.split(".")
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column)
        texts = pc.struct_field(texts, field) if field else texts
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(False)
        block = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and the n + 1 offsets of each text's words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(False), dtype=np.int64)
    filled = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(False), dtype=np.int64)])
    return words.filter(filled), before[np.concatenate([[0], ends])]


def word_codes(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each word's number in the list of distinct words, and that list."""
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(False).astype(np.int64), coded.dictionary


def owners(offsets: np.ndarray) -> np.ndarray:
    """For every word, the position of the text that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def repeated_window_words(codes: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Per text, the words lying in a ``width``-word window that the text holds twice or more."""
    n_texts = len(offsets) - 1
    n_windows = len(codes) - width + 1
    if n_windows <= 0:
        return np.zeros(n_texts, dtype=np.int64)
    text = owners(offsets)
    starts = np.flatnonzero(text[:n_windows] == text[width - 1 :])
    if not len(starts):
        return np.zeros(n_texts, dtype=np.int64)
    size = int(codes.max()) + 1
    key = text[starts]
    for step in range(width):
        # numbering the distinct prefixes keeps the combined key exact within 64 bits
        key, _ = pd.factorize(key * size + codes[starts + step])
    found = starts[np.bincount(key)[key] > 1]
    edges = np.zeros(len(codes) + 1, dtype=np.int64)
    edges[found] += 1
    edges[found + width] -= 1
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
    return covered[offsets[1:]] - covered[offsets[:-1]]
