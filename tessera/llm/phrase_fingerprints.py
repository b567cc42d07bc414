"""Lempel-Ziv phrase fingerprints: how alike two texts would compress.

A text is parsed into dictionary phrases, each the shortest string that the
dictionary lacks. Texts that share passages share phrases. The fingerprint is
the smallest hashes of the phrase set, so two fingerprints estimate the share
of phrases that two texts have in common.
"""

from __future__ import annotations

import gc
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashes kept of each text. The estimated likeness has a standard error of at most 0.045.
SIGNATURE = 128
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def phrase_ends(text: str) -> list[int]:
    """Where each phrase ends; the last phrase may repeat an earlier one.

    The dictionary is a tree of characters: a phrase is the path to the first missing branch.
    """
    root: dict[str, dict] = {}
    ends, node = [], root
    collecting = gc.isenabled()
    gc.disable()  # the many small branches would set off a search for cycles again and again; a tree has none
    try:
        for end, character in enumerate(text, 1):
            longer = node.get(character)
            if longer is None:
                node[character] = {}
                ends.append(end)
                node = root
            else:
                node = longer
    finally:
        if collecting:
            gc.enable()
    if node is not root:
        ends.append(len(text))
    return ends


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _phrase_hashes(text: str, ends: list[int]) -> np.ndarray:
    """A 32-bit hash of each phrase, from differences of one running polynomial sum."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64) + np.uint64(1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers(_BASE, len(codes)), dtype=np.uint64)])
    ends_at = np.asarray(ends)
    starts_at = np.concatenate([[0], ends_at[:-1]])
    hashes = (sums[ends_at] - sums[starts_at]) * _powers(_INVERSE, len(codes))[starts_at]
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return (hashes >> np.uint64(32)).astype(np.uint32)


@lru_cache(maxsize=8)
def fingerprint(text: str | None) -> str:
    """The smallest phrase hashes in order, eight hex digits each; empty for a text that is NULL or empty.

    The last few results are kept, as rows that compare neighbours ask for the same text twice.
    """
    if not text:
        return ""
    hashes = np.sort(_phrase_hashes(text, phrase_ends(text)))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])][:SIGNATURE].astype(">u4").tobytes().hex()


def likeness(left: str, right: str) -> float:
    """Estimated share of common phrases, 0 to 1. Two empty texts are alike, an empty and another are not."""
    if left == right:
        return 1.0
    both = np.sort(np.frombuffer(bytes.fromhex(left + right), dtype=">u4").astype(np.uint32))
    common = both[1:] == both[:-1]
    place = np.arange(1, len(both)) - np.cumsum(common)  # of the hash before, among the distinct ones
    distinct = len(both) - int(common.sum())
    return float((common & (place < min(SIGNATURE, distinct))).sum()) / min(SIGNATURE, distinct)


def with_fingerprints(texts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each text column by its fingerprint, under the name that ``columns`` gives it.

    Rows are independent: nothing is shuffled, repeated rows give repeated
    results and an empty table an empty one. Columns that ``columns`` doesn't
    name stay, except where a fingerprint takes their name.
    """
    prints = F.udf(lambda *row: [fingerprint(text) for text in row],
                   "struct<" + ",".join(f"f{i}: string" for i in range(len(columns))) + ">")
    kept = [c for c in texts.columns if c not in columns and c not in columns.values()]
    done = texts.select(*kept, prints(*columns).alias("_prints"))
    return done.select(*kept, *(F.col(f"_prints.f{i}").alias(name) for i, name in enumerate(columns.values())))


def likeness_of(left: str, right: str) -> Column:
    """:func:`likeness` of two fingerprint columns."""
    return F.udf(lambda one, other: likeness(one, other), "double")(left, right)
