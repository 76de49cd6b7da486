"""Cleans a text corpus and packs it for training, one stage after another.

Each stage takes the documents its predecessor kept, and its result is written before the
next one reads it, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickframe.llm.exact_dedup import drop_duplicates
from tickframe.llm.near_duplicates import drop_near_duplicates
from tickframe.llm.packing import pack
from tickframe.llm.quality_rules import keep_good_documents
from tickframe.llm.secret_scan import mask_secrets
from tickframe.llm.storage import documents, stored


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return keep_good_documents(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, linked from 80 % similarity."""
    return drop_near_duplicates(docs, threshold=80)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    return mask_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality),
    ("exact duplicates", exact_copies),
    ("near duplicates", near_copies),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
