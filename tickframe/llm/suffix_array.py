"""Two-stage suffix sorting with numpy.

A suffix is rising when it is smaller than its successor. Only rising suffixes are sorted
by comparison. Each other one is its first symbol followed by a suffix that is smaller, so
one scan of the buckets of first symbols puts all of them in place.
"""

from __future__ import annotations

import numpy as np


def rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last one is not."""
    change = np.flatnonzero(text[:-1] != text[1:])
    up = np.zeros(len(text), dtype=bool)
    # within a run of one symbol, what follows the run decides for all of it
    starts = np.concatenate([[0], change + 1])
    ends = np.concatenate([change, [len(text) - 1]])
    verdict = np.zeros(len(starts), dtype=bool)
    verdict[:-1] = text[change] < text[change + 1]
    up[:] = np.repeat(verdict, ends - starts + 1)
    return up


def words_at(text: np.ndarray) -> np.ndarray:
    """The next eight bytes at every position as one number that sorts like them."""
    words = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    for size in (1, 2, 4):
        words = (words[:-size] << np.uint64(8 * size)) | words[size:]
    return words[: len(text)]


def sort_directly(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes or more, eight at a time."""
    last = len(words) - 1
    order = at[np.argsort(words[at], kind="stable")]
    key = words[order]
    group = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
    for offset in range(8, depth, 8):
        tied = np.bincount(group)[group] > 1
        if not tied.any():
            break
        where = np.flatnonzero(tied)
        part, of = order[where], group[where]
        key = words[np.minimum(part + offset, last)]
        inner = np.lexsort((key, of))
        part, of, key = part[inner], of[inner], key[inner]
        order[where] = part
        new = np.zeros(len(order), dtype=np.int64)
        new[where[1:]] = (key[1:] != key[:-1]) & (of[1:] == of[:-1])
        new[1:] += group[1:] != group[:-1]
        group = np.cumsum(new)
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes in the order of their first ``depth`` bytes.

    Suffixes that agree that far stand next to each other in any order.
    """
    words, up = words_at(text), rising(text)
    sorted_up = sort_directly(words, np.flatnonzero(up), depth)
    first = text[sorted_up]
    bounds = np.searchsorted(first, np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if len(text):
        waiting[text[-1]].append(np.array([len(text) - 1]))
    out = []

    def hand_on(found: np.ndarray, symbol: int) -> np.ndarray:
        """Queue the falling predecessors of sorted suffixes; return those of this bucket."""
        before = found[found > 0] - 1
        before = before[~up[before]]
        symbols = text[before]
        same = before[symbols == symbol]
        order = np.argsort(symbols, kind="stable")
        before, symbols = before[order], symbols[order]
        cuts = np.flatnonzero(np.diff(symbols)) + 1
        for group in np.split(before, cuts):
            if len(group) and text[group[0]] != symbol:
                waiting[text[group[0]]].append(group)
        return same

    for symbol in range(256):
        found = np.concatenate(waiting[symbol]) if waiting[symbol] else np.zeros(0, np.int64)
        while len(found):
            out.append(found)
            found = hand_on(found, symbol)
        found = sorted_up[bounds[symbol] : bounds[symbol + 1]]
        if len(found):
            out.append(found)
            hand_on(found, symbol)
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def equal_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in order shares its first ``length`` bytes with the one before."""
    words, last = words_at(text), max(len(text) - 1, 0)
    equal = np.ones(len(order), dtype=bool)
    equal[:1] = False
    for offset in [*range(0, length - 8, 8), length - 8]:
        key = words[np.minimum(order + offset, last)]
        equal[1:] &= key[1:] == key[:-1]
    return equal
