"""Byte-level BPE ids of whole texts.

Gives the ids of the tokenizers library for a byte-level BPE file whose ids rise in merge
order, several times as fast.
"""

from __future__ import annotations

import functools
import json

import tiktoken
from pyspark.sql import SparkSession

#: The split pattern of byte-level BPE files with ``use_regex``.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

def tokenizer_file(spark: SparkSession, path: str):
    """A tokenizer file's content as a broadcast value: a vocabulary, a few MB at most."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteEncoder:
    """Encodes texts to ids, given as little-endian unsigned 32-bit integers in bytes."""

    def __init__(self, content: str):
        spec = json.loads(content)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        alphabet = byte_alphabet()
        ranks = {
            bytes(alphabet[c] for c in piece): i
            for piece, i in spec["model"]["vocab"].items()
            if piece not in special
        }
        self.size = len(ranks) + len(special)
        self.encoding = tiktoken.Encoding(
            "byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special
        )

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


@functools.lru_cache(maxsize=2)
def byte_encoder(content: str) -> ByteEncoder:
    """The encoder of a tokenizer file, built once per Python process."""
    return ByteEncoder(content)
