"""Line deduplication, lexical search and token alignment against brute-force versions.

All texts are made up for these tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import sys

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tickframe.llm import blocks, lexical_search, line_dedup, token_alignment

SCHEMA = "doc_id bigint, text string, block bigint, key string, n_terms int, rank int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def invented_texts() -> list[tuple[int | None, str | None]]:
    """Short texts that share lines in all forms, with odd rows and one long text."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeéstuß", k=draw.randint(1, 8))) for _ in range(150)]
    line = lambda n: " ".join(draw.choices(words, k=n)).capitalize()
    shared = [line(6) for _ in range(12)] + ["short line", "exactly twenty chars", "only nineteen chars"]
    rows: list[tuple[int | None, str | None]] = [(1, None), (2, ""), (3, "\n\n"), (None, shared[0]), (4, " \t")]
    for key in range(10, 60):
        lines = [line(draw.randint(1, 12)) for _ in range(draw.randint(0, 5))]
        for text in draw.sample(shared, draw.randint(0, 6)):
            lines.append(draw.choice(["", " ", "\t"]) + draw.choice([text, text.upper()]) + draw.choice(["", "  ", "\r"]))
        draw.shuffle(lines)
        rows.append((key, "\n".join(lines)))
    rows += [(61, "  two  spaces ▁ and <|endoftext|> </s>\x00 end"), (62, "日本語のテキスト 𝒳 é"), (63, line(4000))]
    return [*rows, rows[20], rows[20]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, "k", 2, 3) for i, t in invented_texts()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def same(got, want) -> None:
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_repeated_lines_stay_in_the_largest_document(docs, empty):
    holders = collections.defaultdict(list)
    key_of = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    for key, text in invented_texts():
        for line in {key_of(x) for x in (text or "").split("\n")}:
            holders[line].append(-1 if key is None else key)
    want = []
    for key, text in invented_texts():
        lines = (text or "").split("\n")
        gone = lambda k: len(k) >= 20 and len(holders[k]) >= 3 and max(holders[k]) != (-1 if key is None else key)
        kept = [x for x in lines if not gone(key_of(x))]
        want.append((key, len(lines), len(lines) - len(kept), "\n".join(kept)))
    assert sum(row[2] for row in want) > 50
    same(line_dedup.drop_repeated_lines(docs).collect(), want)
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_line_table_finds_its_own_lines_only():
    draw = np.random.default_rng(1)
    for n in (0, 1, 5000):
        keys = draw.integers(0, 1 << 63, (n, 2)).astype(np.uint64)
        keys[: n // 2, 0] = 7  # half of the keys agree in their first part
        table = line_dedup.LineTable(keys, np.arange(n), np.arange(n) * 2)
        place = table.find(keys)
        assert sorted(place) == list(range(n))
        assert (table.counts[place] == np.arange(n)).all() and (table.largest[place] == 2 * np.arange(n)).all()
        assert (table.find(draw.integers(0, 1 << 63, (1000, 2)).astype(np.uint64)) == -1).all()


def test_questions_come_back_in_order():
    bucket, values = np.array([2, 0, 2, 1, 0]), np.arange(5)
    order, asked = blocks.questions(bucket, 4, values, values.astype("<u4"))
    assert asked[3] is None
    assert [blocks.unpacked(q)[0].tolist() for q in asked[:3]] == [[1, 4], [3], [0, 2]] and order.tolist() == [1, 4, 3, 0, 2]
    assert blocks.unpacked(asked[0])[1].dtype == np.dtype("<u4")


@pytest.mark.parametrize("item_bytes", [1 << 20, 200])
def test_search_ranks_all_documents(docs, empty, spark, monkeypatch, item_bytes):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes)
    monkeypatch.setattr(lexical_search, "CELLS", 500)
    texts = [t for _, t in invented_texts() if t]
    items = [(1, texts[5]), (1, texts[6]), (2, texts[7].upper()), (3, None), (4, "..."), (None, texts[9]), (5, "nowhere")]
    terms = lambda text: TERM.findall((text or "").translate(LOWER))
    wanted = collections.defaultdict(set)
    for name, text in items:
        wanted[name] |= set(terms(text))
    counts = [(key, collections.Counter(terms(text))) for key, text in invented_texts()]
    n = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    holding = collections.Counter(t for _, c in counts for t in c)
    want = []
    for name, searched in wanted.items():
        found = []
        for key, c in counts:
            length = 50 + (50 * sum(c.values()) * n) // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
            score = sum(weight(t) * ((10**9 * c[t]) // (1000 * c[t] + 20 * length)) for t in searched if c[t])
            if score > 0 and key is not None:
                found.append((-score, key))
        want += [(name, rank, key, -score) for rank, (score, key) in enumerate(sorted(found)[:7], 1)]
    known = spark.createDataFrame(items, "item_id bigint, text string")
    same(lexical_search.search(docs, known, k=7).collect(), want)
    assert lexical_search.search(empty, known).count() == 0
    assert lexical_search.search(docs, known.limit(0)).count() == 0


def brute_alignment(a, b):
    """Groups and links of two lists of (id, bytes) over the same text."""
    spans = []
    for tokens in (a, b):
        ends = np.cumsum([len(piece) for _, piece in tokens]).tolist()
        spans.append([(end - len(piece), end, i) for (i, piece), end in zip(tokens, ends)])
    links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
    groups, start = [], 0
    for end in sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]}):
        groups.append("|".join(",".join(str(x[2]) for x in s if start < x[1] <= end) for s in spans))
        start = end
    return groups, links


def test_alignment_of_two_tokenizers(docs, empty, monkeypatch):
    monkeypatch.setattr(token_alignment, "COUNTED_LINKS", 100)
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    first = Tokenizer.from_file(paths[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    shown = {chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    shown |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown.values())}
    byte = re.compile("<0x(..)>")
    piece = lambda p: bytes([int(byte.fullmatch(p)[1], 16)]) if byte.fullmatch(p) else p.replace("▁", " ").encode()
    aligned, held = [], collections.Counter()
    for key, text in invented_texts():
        a = [(i, bytes(shown[c] for c in first.id_to_token(i))) for i in first.encode(f" {text or ''}", add_special_tokens=False).ids]
        b = [(i, piece(second.id_to_piece(i))) for i in second.encode(text or "")]
        whole = f" {text}".encode()
        if not text or any(b"".join(p for _, p in x) != whole for x in (a, b)):
            aligned.append((key, 0, 0, [], []))
            continue
        groups, links = brute_alignment(a, b)
        aligned.append((key, len(a), len(b), groups, links))
        held.update(set(links))
    highest = collections.defaultdict(int)
    for (a, _), count in held.items():
        highest[a] = max(highest[a], count)
    want = []
    for key, n_a, n_b, groups, links in aligned:
        best = sum(held[x] == highest[x[0]] for x in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        want.append((key, n_a, n_b, len(groups), len(links), best, sum(held[x] for x in links), digest))
    assert sum(row[1] == 0 for row in want) < 8
    same(token_alignment.align_tokenizers(docs, *paths).collect(), want)
    assert token_alignment.align_tokenizers(empty, *paths).count() == 0


def test_new_words_are_aligned_without_a_call_for_each():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as content, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        aligner = token_alignment.Aligner(content.read(), model.read())

    def calls(n: int) -> int:
        text, seen = " ".join(f"w{i * 7919:x}" for i in range(n)), []
        sys.setprofile(lambda frame, event, what: seen.append(event) if event.endswith("call") else None)
        try:
            figures, _, counts, windows = aligner.aligned([text])
            aligner.links(windows.dictionary)
        finally:
            sys.setprofile(None)
        assert figures[0, 0] > n and counts.tolist() == [n] and len(windows.dictionary) == n
        return len(seen)

    calls(10)
    assert calls(5000) < calls(50) + 50
