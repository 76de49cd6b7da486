"""Quality rules kept as a ledger of measurements and failure bits.

Every rule is evaluated once per document. The ledger stores the measurements and one
bit per failed rule, so policies (sets of rules with a version name) and what-if counts
are bitwise operations on the ledger and never read the texts again.

Null and empty texts have no words: all counts are 0 and the first rule fails. Every
input row gives one ledger row, repeated rows included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.storage import documents
from tickframe.llm.words import repeated_window_words, split_words, text_slices, word_codes
from tickframe.workspace import ship_package

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_upper_words",
)

#: Rules in bit order: name and the condition under which a document fails.
RULES = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "long_words": "word_chars > 20 * n_words",
    "upper_case": "10 * n_upper_words > 4 * n_words",
}

#: Policies by version: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": tuple(RULES),
}


def rule_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    order = list(RULES)
    return sum(1 << order.index(name) for name in rules)


def repeated_lines(text: str) -> tuple[int, int]:
    """Lines that hold a word, and those among them equal to an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines), len(lines) - len(set(lines))


def measurements(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measurements of each text."""
    texts = pc.fill_null(texts, "")
    words, offsets = split_words(texts)
    codes, distinct = word_codes(words)

    def per_text(of_word: pa.Array) -> np.ndarray:
        sums = np.cumsum(of_word.to_numpy(False)[codes] if len(codes) else [], dtype=np.int64)
        return np.diff(np.concatenate([[0], sums])[offsets])

    plain = texts.to_pylist()
    lines = np.array([repeated_lines(text) for text in plain], dtype=np.int64).reshape(-1, 2)
    return {
        "n_words": np.diff(offsets),
        "word_chars": per_text(pc.utf8_length(distinct)),
        "n_symbols": np.array([sum(map(text.count, SYMBOLS)) for text in plain]),
        "n_lines": lines[:, 0],
        "n_dup_lines": lines[:, 1],
        "n_repeat_words": repeated_window_words(codes, offsets, 5),
        "n_upper_words": per_text(pc.utf8_is_upper(distinct)),
    }


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Measurements of each text beside its key."""
    for part in text_slices(batches):
        found = measurements(part.column("text"))
        yield pa.RecordBatch.from_arrays(
            [part.column("key"), *(pa.array(found[name], pa.int64()) for name in MEASURES)],
            names=["key", *MEASURES],
        )


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, the measurements and ``failed_rules`` (a bit per rule)."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    measured = rows.mapInArrow(
        measure, f"key {kind}, " + ", ".join(f"{name} bigint" for name in MEASURES)
    )
    bits = " | ".join(
        f"CASE WHEN {failure} THEN {1 << bit}L ELSE 0L END"
        for bit, failure in enumerate(RULES.values())
    )
    return measured.withColumn("failed_rules", F.expr(bits)).withColumnRenamed("key", key)


def rejected_by(policy: str, failed: str | Column = "failed_rules") -> Column:
    """Whether a policy rejects a ledger row."""
    failed = F.col(failed) if isinstance(failed, str) else failed
    return failed.bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) != 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents failing it, and documents only it rejects.

    The second figure is what the policy would keep in addition without the rule. The
    ledger is first reduced to one row per combination of failure bits.
    """
    order = list(RULES)
    failed = F.col("failed_rules").bitwiseAND(F.lit(rule_mask(POLICIES[policy])))
    counts = rows.groupBy(failed.alias("bits")).agg(F.count("*").alias("docs"))
    rules = F.explode(
        F.array(
            *(
                F.struct(F.lit(name).alias("rule"), F.lit(1 << order.index(name)).alias("bit"))
                for name in POLICIES[policy]
            )
        )
    )
    return (
        counts.select("bits", "docs", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.expr("IF((bits & r.bit) != 0, docs, 0)")).alias("n_failing"),
            F.sum(F.expr("IF(bits = r.bit, docs, 0)")).alias("n_only_this_rule"),
        )
    )


def apply_rules(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The ledger with ``base_failed`` and ``kept`` under a policy."""
    base = rejected_by("base")
    return ledger(docs).withColumns(
        {"base_failed": base, "kept": ~(base | rejected_by(policy))}
    )


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measurements and verdict of every document."""
    return apply_rules(documents(spark, data_dir))


def keep_good_documents(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that a policy keeps, with all their columns.

    The text travels through the measuring step with its row, so nothing is joined back.
    """
    ship_package(docs.sparkSession)
    schema = docs.schema
    mask = rule_mask(POLICIES[policy]) | rule_mask(POLICIES["base"])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            measured = pd.DataFrame(measurements(part.column("text")))
            failed = sum(
                measured.eval(failure).to_numpy().astype(np.int64) << bit
                for bit, failure in enumerate(RULES.values())
            )
            yield part.filter(pa.array(failed & mask == 0))

    return docs.mapInArrow(keep, schema)
