"""Near-duplicate detection by SimHash fingerprints and a generalised pigeonhole search.

A fingerprint has 64 bits, the majority votes of the text's shingle hashes.
Two fingerprints are linked if they differ in at most ``distance`` bits.

The search cuts the bits into parts, correlated bits together, and gives every
part a threshold. If the thresholds plus one add up to the distance plus one,
two linked fingerprints are within the threshold in at least one part. Dynamic
programming picks the thresholds with the fewest expected candidates. Within a
part, all fingerprints meet that agree after masking out as many bits as the
threshold allows, and candidates are verified by their distance.

Many near copies of one text crowd in the same buckets. A crowded bucket isn't
compared pair by pair: there each fingerprint visits all patterns that are half
the distance away, and linked fingerprints meet at such a pattern.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.session import materialize

BITS = 64
SEED = 42
#: Fingerprints of a bucket that are compared pair by pair; larger buckets are searched by patterns.
CROWD = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Majority vote of the shingles' hashes, as a signed integer.

    Words are separated by ASCII white space, with A-Z in lower case. A text with
    fewer words than a shingle has is one shingle, one without words gives zero.
    A bit is set if more than half of the hashes have it set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    votes, total = np.zeros(BITS, dtype=np.int64), max(1, len(words) - shingle + 1)
    for start in range(0, total, 1 << 16):
        rows = range(start, min(total, start + (1 << 16)))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), SEED) for i in rows], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``key`` and ``fingerprint`` of every row."""
    of = F.udf(lambda given: fingerprint(given, shingle), "long")
    return documents.select(key, of(text).alias("fingerprint"))


def _bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have each pair of bits set. Tasks return 4,096 numbers each."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = batch["fingerprint"].to_numpy(dtype=">i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1)[:, ::-1].astype(np.float64)
            rows, both = rows + len(bits), both + bits.T @ bits
        yield pd.DataFrame({"at": np.arange(BITS * BITS + 1), "n": np.append(both.ravel(), rows)})

    found = prints.select("fingerprint").mapInPandas(count, "at int, n double").groupBy("at").agg(F.sum("n").alias("n")).collect()
    numbers = np.zeros(BITS * BITS + 1)
    for row in found:
        numbers[row["at"]] = row["n"]
    return int(numbers[-1]), numbers[:-1].reshape(BITS, BITS)


def correlated_parts(rows: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into parts of nearly equal width; each part gathers the bits most correlated with those it has."""
    share = np.diag(both) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs(both / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, found = list(range(BITS)), []
    for part in range(parts):
        width = len(free) // (parts - part)
        chosen = [free.pop(0)]
        while len(chosen) < width:
            nearest = max(free, key=lambda bit: correlation[bit, chosen].sum())
            free.remove(nearest)
            chosen.append(nearest)
        found.append(sorted(chosen))
    return found


def allocate(rows: int, share: np.ndarray, parts: list[list[int]], distance: int) -> list[int]:
    """The threshold of each part, -1 to skip it, with the least expected work.

    The work of a threshold is the number of its masks and of the fingerprints
    expected within it, from how often two fingerprints differ in each bit.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for bits in parts:
        differing = np.array([1.0])
        for bit in bits:
            differs = 2 * share[bit] * (1 - share[bit])
            differing = np.convolve(differing, [1 - differs, differs])
        after: dict[int, tuple[float, list[int]]] = {}
        for used, (work, chosen) in best.items():
            for threshold in range(-1, distance + 1 - used):
                masks = len(list(combinations(bits, threshold))) if threshold >= 0 else 0
                total = work + masks + rows * differing[: threshold + 1].sum()
                if total < after.get(used + threshold + 1, (np.inf,))[0]:
                    after[used + threshold + 1] = (total, [*chosen, threshold])
        best = after
    return best[distance + 1][1]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def masks(parts: list[list[int]], thresholds: list[int]) -> list[int]:
    """The bits that are compared: a part without as many bits as its threshold, in every way."""
    return [_signed(sum(1 << bit for bit in bits if bit not in left_out))
            for bits, threshold in zip(parts, thresholds) if threshold >= 0
            for left_out in combinations(bits, threshold)]


def _patterns(distance: int) -> Column:
    """Keys at which exactly the fingerprints within ``distance`` of each other meet.

    An even distance is halved: both visit the patterns half of it away. Of an
    odd one, a bit is masked out first.
    """
    one = [_signed(1 << bit) for bit in range(BITS)]
    flips = [0]
    for _ in range(distance // 2):
        flips = sorted({flip ^ bit for flip in flips for bit in one} | set(flips))
    flipped = F.transform(F.array(*map(F.lit, flips)), lambda flip: F.col("fingerprint").bitwiseXOR(flip))
    if distance % 2 == 0:
        return F.transform(flipped, lambda pattern: F.struct(F.lit(0).cast("long").alias("hidden"), pattern.alias("pattern")))
    return F.flatten(F.transform(F.array(*map(F.lit, one)), lambda bit: F.transform(
        flipped, lambda pattern: F.struct(bit.alias("hidden"), pattern.bitwiseAND(F.bitwise_not(bit)).alias("pattern")))))


def links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` between the nodes of distinct fingerprints (``fingerprint``, ``node``).

    They connect exactly what all pairs within the distance connect: in crowded
    buckets every fingerprint is linked to the smallest that it meets.
    """
    rows, both = _bit_statistics(prints)
    parts = correlated_parts(rows, both, distance + 1)
    chosen = masks(parts, allocate(rows, np.diag(both) / max(rows, 1), parts, distance))
    probes = prints.select("fingerprint", "node", F.posexplode(F.array(*map(F.lit, chosen))).alias("mask", "bits")) \
        .select("fingerprint", "node", "mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("value"))
    buckets = probes.groupBy("mask", "value").agg(F.count("*").alias("members")).where("members > 1")
    placed = materialize(probes.join(buckets, ["mask", "value"]), "probes")

    small = placed.where(F.col("members") <= CROWD).drop("members")
    other = small.select("mask", "value", F.col("fingerprint").alias("other"), F.col("node").alias("b"))
    near = small.join(other, ["mask", "value"]).where(
        (F.col("node") < F.col("b")) & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= distance)) \
        .select(F.col("node").alias("a"), "b")

    crowded = placed.where(F.col("members") > CROWD).select("fingerprint", "node").distinct()
    meeting = crowded.select("node", F.explode(_patterns(distance)).alias("at")) \
        .groupBy("at").agg(F.collect_list("node").alias("nodes")).where(F.size("nodes") > 1)
    met = meeting.select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b")).where("a < b")
    return near.union(met).distinct()


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle: int = 3, distance: int = 2) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the smallest key that can be reached over links, the
    row's own included. Equal fingerprints are linked. Rows with repeated keys
    are all returned; a row without a key has a fingerprint and, unless it is
    linked to a row with one, no component.
    """
    prints = materialize(fingerprints(documents, key, text, shingle), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(key).alias("node")), "distinct-fingerprints")
    found = connected_components(links(distinct.where("node is not null"), distance), "a", "b")
    named = distinct.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(key, "fingerprint", "component_id")
