"""Secrets of made-up texts, against plain Python patterns and with texts cut in many ways.

All keys and passwords here are invented for the test.
"""

from __future__ import annotations

import random
import re

from tickframe.llm import secret_scan

PLAIN = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}
LEAST = {"assign": (2, 6), "access": (0, 20), "hex": (0, 24)}


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of every known format, found without Spark."""
    found = []
    for number, (kind, pattern) in enumerate(PLAIN.items()):
        group, least = LEAST[kind]
        found += [(m.start(), number, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found)


def made_up_texts() -> list[str | None]:
    draw = random.Random(3)
    some = lambda letters, n: "".join(draw.choices(letters, k=n))
    digits = "0123456789abcdef"
    parts = [
        lambda: draw.choice(["token", "API_KEY", "passwd", "Secret", "apikey", "password"]),
        lambda: draw.choice(["=", ":", " = ", " :  ", '": "', "' ='", "==", "\n", ", ", " ", "  ", "é", "😀", "\t"]),
        lambda: some(digits, draw.choice([4, 6, 23, 24, 40])),
        lambda: "AKIA" + some("ABCDEFGH01234567", draw.choice([3, 15, 16, 17])),
        lambda: some("ABCDefghijkLMNOPqrstuvWXYZ0123456789+/", draw.choice([5, 22, 44])),
        lambda: some("etaoinsrhl", 5),
    ]
    texts: list[str | None] = [None, "", " ", "\n", "token=", "token = abcdef", "a" * 9000, "token=" + "x" * 9000]
    return texts + ["".join(draw.choice(parts)() for _ in range(draw.randint(1, 120))) for _ in range(200)]


def test_spans_do_not_depend_on_where_texts_are_cut(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    plain = lambda found: [tuple(s) for s in found]
    results = []
    for length in (1, 50, 1_000_000):
        rows = secret_scan.find_secrets(docs, length=length).collect()
        results.append({r.doc_id: (plain(r.base), plain(r.found)) for r in rows})
    assert results[0] == results[1] == results[2]
    assert {i: base for i, (base, _) in results[0].items()} == {i: plain_spans(t or "") for i, t in enumerate(texts)}
    assert any(len(found) > len(base) for base, found in results[0].values())


def test_masking_keeps_everything_but_the_secrets(spark):
    # longer than a piece, with an invented key in every line
    line = "the key is token = abc123def456 and é stays\n"
    docs = spark.createDataFrame([(1, line * 500), (2, None), (3, "")], "doc_id int, text string")
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert masked == {1: line.replace("token = abc123def456", "[secret]") * 500, 2: None, 3: ""}
