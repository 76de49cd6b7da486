"""Secrets in texts: known key formats, and other strings that look random.

Known formats are found by pattern. In what they leave, every long run of key characters
is tested for randomness under the encoding it seems to have: uniform use
of the alphabet (chi-squared), runs above and below the middle, and correlation of
neighbours. Natural strings fail. Their failures are declared under false-discovery
control within each encoding and length class, since short strings give weak evidence;
what is left is reported as kind ``random``.

Strings without a digit are classes of their own. Among them, letters of a single case count
as words.

Texts are scanned in pieces of bounded length, cut where no match can lie across, so the time
grows with a text's length only. Everything is made of built-in functions. Positions count code points, ends exclusive.
Null and empty texts have no secrets. Repeated rows are scanned like any other.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.storage import documents, stored

#: Known formats in report order: pattern, the group that must be long enough, its length.
FORMATS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
KINDS = [*FORMATS, "random"]
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
#: Letters, the common ones of written languages first, so that words use them unevenly.
LETTERS = "etaoinsrhldcumfpgwybvkxjqz" + "ETAOINSRHLDCUMFPGWYBVKXJQZ"
#: Encodings, the narrowest first: what their strings look like, and their alphabet.
ENCODINGS = {
    "letters": ("^[A-Za-z]+$", LETTERS),
    "letters and marks": ("^[^0-9]+$", LETTERS + "+/"),
    "hex": ("^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    "base32": ("^[A-Z2-7]+$", "abcdefghijklmnopqrstuvwxyz234567"),
    "base64": ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
}
#: Where a text can be cut: after a character that no pattern takes, or at a space that cannot
#: belong to the spaces around an assignment's sign.
CUT = r"""(?:[^A-Za-z0-9+/_.=:"'\x20-]|(?<![\x20:=])\x20(?![\x20:=])|\z)"""
#: Characters in a piece, if it has a place to cut.
PIECE = 4000
#: Groups of neighbouring symbols whose counts the uniformity test compares.
GROUPS = 5
#: Share of false ones allowed among the strings declared natural.
FALSE_DISCOVERIES = 0.05
MASK = "[secret]"

SPAN = "array<struct<start:bigint,kind:int,end:bigint>>"


def spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of a pattern's matches whose given group is long enough, leftmost first.

    Splitting by the same pattern gives the text between matches, and the lengths of both
    add up to the positions.
    """
    regex = F.lit(pattern)
    lengths = F.zip_with(
        F.transform(F.split(text, pattern, -1), F.char_length),
        F.zip_with(
            F.regexp_extract_all(text, regex, F.lit(0)),
            F.regexp_extract_all(text, regex, F.lit(group)),
            lambda whole, part: F.struct(F.char_length(whole).alias("n"), F.char_length(part).alias("part")),
        ),
        lambda gap, found: F.struct(gap.alias("gap"), found.n.alias("n"), found.part.alias("part")),
    )
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPAN).alias("found"))

    def step(so_far: Column, piece: Column) -> Column:
        at = so_far.at + piece.gap
        end = at + piece.n
        span = F.struct(at.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        return F.struct(
            F.coalesce(end, at).alias("at"),
            F.when(piece.part >= least, F.concat(so_far.found, F.array(span)))
            .otherwise(so_far.found)
            .alias("found"),
        )

    return F.when(text.rlike(pattern), F.aggregate(lengths, start, step, lambda s: s.found)).otherwise(
        F.array().cast(SPAN)
    )


def two_sided(z: Column) -> Column:
    """Probability of a normal deviate at least this far from zero (error below 1e-6)."""
    a = F.abs(z) / math.sqrt(2)
    t = 1 / (1 + a * 0.3275911)
    series = F.lit(0.0)
    for factor in (1.061405429, -1.453152027, 1.421413741, -0.284496736, 0.254829592):
        series = (series + factor) * t
    return series * F.exp(-a * a)


def place(alphabet: str, character: Column) -> Column:
    """Where an alphabet holds a character, from 0."""
    return F.instr(F.lit(alphabet), character) - 1


def randomness(value: Column, alphabet: str, fold_case: bool) -> Column:
    """Probability that a random string of the alphabet looks at least as odd as this one."""
    k = len(alphabet)
    plain = F.lower(value) if fold_case else F.translate(value, "-_", "+/")
    numbers = F.transform(F.split(plain, "(?!^)"), lambda c: place(alphabet, c))

    def tests(x: Column) -> Column:
        n = F.size(x)
        chi = -n.cast("double")
        for group in range(GROUPS):
            share = sum(i * GROUPS // k == group for i in range(k)) / k
            seen = F.size(F.filter(x, lambda v: F.floor(v * GROUPS / k) == group))
            chi = chi + seen * seen / (n * share)
        uniform = F.exp(-chi / 2) * (1 + chi / 2)  # exact for four degrees of freedom
        pairs = F.zip_with(
            F.slice(x, F.lit(1), n - 1),
            F.slice(x, F.lit(2), n - 1),
            lambda a, b: F.struct(
                ((a >= k // 2) != (b >= k // 2)).cast("int").alias("turn"),
                ((a - (k - 1) / 2) * (b - (k - 1) / 2)).alias("product"),
            ),
        )
        total = lambda field: F.aggregate(pairs, F.lit(0.0), lambda s, p: s + p[field])
        runs = two_sided((2 * total("turn") - (n - 1)) / F.sqrt(n - 1))
        serial = two_sided(total("product") * 12 / (k * k - 1) / F.sqrt(n - 1))
        return F.least(F.lit(1.0), 3 * F.least(uniform, runs, serial))

    return F.transform(F.array(numbers), tests)[0]


def replaced(text: Column, found: Column, put: Callable[[Column, Column], Column]) -> Column:
    """The text with ordered spans replaced by ``put(span, position reached before it)``."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def step(so_far: Column, span: Column) -> Column:
        gap = F.substring(text, so_far.at + 1, F.greatest(span.start - so_far.at, F.lit(0)))
        return F.struct(
            F.greatest(so_far.at, span.end).alias("at"),
            F.concat(so_far.out, gap, put(span, so_far.at)).alias("out"),
        )

    rest = lambda s: F.concat(s.out, F.substring(text, s.at + 1, F.char_length(text)))
    return F.when(F.size(found) == 0, text).otherwise(F.aggregate(found, start, step, rest))


def blanked(text: Column, found: Column) -> Column:
    """The text with spaces in place of the spans, so that all positions stay."""
    width = lambda span, at: F.greatest(span.end - F.greatest(span.start, at), F.lit(0)).cast("int")
    return replaced(text, found, lambda span, at: F.repeat(F.lit(" "), width(span, at)))


def tested(text: Column) -> Column:
    """Candidate strings with their span, class (encoding and length) and probability."""
    found = F.filter(
        spans(text, "random", CANDIDATE, 0, 20),
        lambda s: F.substring(text, s.start + 1, s.end - s.start).rlike("[A-Za-z0-9]"),
    )

    def test(span: Column) -> Column:
        # a mark at the edge mostly joins the string to its surroundings
        value = F.regexp_replace(
            F.substring(text, span.start + 1, span.end - span.start), "^[+/_-]|[+/_-]$", ""
        )
        octave = F.floor(F.log2(F.char_length(value).cast("double"))).cast("int")
        number, chance = F.lit(None), F.lit(None)
        for i, (shape, alphabet) in reversed(list(enumerate(ENCODINGS.values()))):
            fits, p = value.rlike(shape), randomness(value, alphabet, fold_case=alphabet.islower())
            number = F.when(fits, F.lit(i)).otherwise(number)
            chance = F.when(fits, p).otherwise(chance)
        return F.struct(span.alias("span"), (number * 64 + octave).alias("class"), chance.alias("p"))

    return F.transform(found, test)


def natural_limits(scanned: DataFrame) -> dict[int, float]:
    """Per class the probability up to which strings are declared natural.

    Step-up control (Benjamini and Hochberg) on counts per rounded probability: at most
    a few hundred rows per class, and a few classes in all.
    """
    steps = F.least(F.lit(600), F.floor(-20 * F.log10(F.greatest("c.p", F.lit(1e-30)))))
    up_to = Window.partitionBy("class").orderBy(F.desc("step"))
    limit = F.pow(F.lit(10.0), -F.col("step") / 20)
    rows = (
        scanned.select(F.explode(F.flatten("pieces.candidates")).alias("c"))
        .groupBy("c.class", steps.alias("step"))
        .count()
        .withColumns(
            {"rank": F.sum("count").over(up_to), "all": F.sum("count").over(Window.partitionBy("class"))}
        )
        .filter(limit <= FALSE_DISCOVERIES * F.col("rank") / F.col("all"))
        .groupBy("class")
        .agg(F.max(limit).alias("p"))
        .collect()
    )
    return {row["class"]: row["p"] for row in rows}


def with_random(piece: Column, limits: dict[int, float]) -> Column:
    """A piece's known spans and the random strings between them, in order."""

    def is_random(c: Column) -> Column:
        bound = F.lit(0.0)
        for number, p in limits.items():
            bound = F.when(c["class"] == number, F.lit(p)).otherwise(bound)
        return c.p > bound

    return F.array_sort(F.concat(piece.base, F.transform(F.filter(piece.candidates, is_random), lambda c: c.span)))


def cut(text: Column, length: int) -> Column:
    """The text's pieces in order."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{0,{length}}}{CUT}|.{{{length},}}?{CUT}"), F.lit(0))


def scan(docs: DataFrame, *kept: str, length: int = PIECE) -> DataFrame:
    """Add ``pieces``: where each starts, ``base`` (its spans of known formats in order) and
    tested ``candidates`` from the rest. Spans count from the start of their piece."""
    known = lambda piece: F.array_sort(F.concat(*(spans(piece, kind, *rule) for kind, rule in FORMATS.items())))
    starts = F.aggregate(
        F.transform("texts", F.char_length),
        F.array(F.lit(0).cast("bigint")),
        lambda so_far, n: F.concat(so_far, F.array(F.element_at(so_far, -1) + n)),
    )
    parts = F.arrays_zip(F.slice("starts", F.lit(1), F.size("texts")).alias("at"), "base", "candidates")
    return (
        docs.select(*kept, cut(F.coalesce(F.col("text"), F.lit("")), length).alias("texts"))
        .select(*kept, "texts", starts.alias("starts"), F.transform("texts", known).alias("base"))
        .select(*kept, "texts", "starts", "base", F.zip_with("texts", "base", blanked).alias("rest"))
        .select(*kept, "texts", "starts", "base", F.transform("rest", tested).alias("candidates"))
        .select(*kept, parts.alias("pieces"))
    )


def located(found: Callable[[Column], Column]) -> Column:
    """Spans of all pieces, counted from the start of the text."""
    move = lambda piece: lambda s: F.struct(
        (s.start + piece["at"]).alias("start"), s.kind.alias("kind"), (s.end + piece["at"]).alias("end")
    )
    return F.flatten(F.transform("pieces", lambda piece: F.transform(found(piece), move(piece))))


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(found, lambda s: F.concat_ws(":", kinds[s.kind], s.start, s.end)), ","
    )


def find_secrets(docs: DataFrame, key: str = "doc_id", length: int = PIECE) -> DataFrame:
    """Per document its key, ``base`` spans and all ``found`` spans."""
    scanned = stored(scan(docs, key, length=length), "secret-candidates")
    limits = natural_limits(scanned)
    return scanned.select(
        key, located(lambda piece: piece.base).alias("base"), located(lambda piece: with_random(piece, limits)).alias("found")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == KINDS.index(kind))).cast("bigint")
    return find_secrets(documents(spark, data_dir)).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in FORMATS),
        F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The same documents with every secret replaced by ``[secret]``.

    Each row is written once with its spans, and both the limits and the masked texts come
    from there.
    """
    scanned = stored(scan(docs.select(F.struct("*").alias("row"), "text"), "row"), "secret-rows")
    limits = natural_limits(scanned)
    mask = lambda span, at: F.when(span.start >= at, F.lit(MASK)).otherwise("")
    masked = F.zip_with(
        cut(F.col("row.text"), PIECE),
        F.transform("pieces", lambda piece: with_random(piece, limits)),
        lambda text, found: replaced(text, found, mask),
    )
    text = F.when(F.col("row.text").isNotNull(), F.array_join(masked, ""))
    return scanned.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
