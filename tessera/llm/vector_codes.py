"""Short codes for vectors: each part of a vector becomes the number of the nearest entry in a codebook.

Vectors are scaled to integers and cut into equal parts; every position has a
codebook of its own, fitted in a few rounds. A task sorts the distinct parts at
a position, so that they form a trie whose levels are the part's dimensions. The
distances to all entries add up dimension by dimension, and parts with a common
beginning share them. Only sums per entry leave a task, so fitting shuffles
nothing that grows with the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.vectors import matrix

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Subtrees of up to this many parts are finished level by level; each part needs one distance per entry.
SUBTREE = 4096


def distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, how often each occurs, and where each given row is among them."""
    order = np.lexsort(parts.T[::-1])
    new = np.ones(len(parts), bool)
    new[1:] = (parts[order[1:]] != parts[order[:-1]]).any(axis=1)
    starts = np.flatnonzero(new)
    places = np.empty(len(parts), np.int64)
    places[order] = np.cumsum(new) - 1
    return parts[order[starts]], np.diff(starts, append=len(parts)), places


def _leaves(parts: np.ndarray, depth: int, distances: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Distances from each part of a subtree to each entry, given those of its first ``depth`` dimensions."""
    node, new = np.zeros(len(parts), np.int64), np.zeros(len(parts), bool)
    new[:1] = True
    distances = distances[None, :]
    for dimension in range(depth, parts.shape[1]):
        values = parts[:, dimension]
        new[1:] |= values[1:] != values[:-1]
        starts = np.flatnonzero(new)
        distances = distances[node[starts]] + (values[starts, None] - entries[:, dimension]) ** 2
        node = np.cumsum(new) - 1
    return distances


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry to each of the distinct, ascending parts (of equals the first), and its squared distance.

    Walks the trie of the parts depth first, keeping distances for the current path only.
    """
    chosen, errors = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    waiting = [(0, len(parts), 0, np.zeros(len(entries), np.int64))]
    while waiting:
        first, end, depth, distances = waiting.pop()
        if end - first <= SUBTREE:
            below = _leaves(parts[first:end], depth, distances, entries)
            chosen[first:end] = below.argmin(axis=1)
            errors[first:end] = below.min(axis=1)
            continue
        values = parts[first:end, depth]
        starts = np.flatnonzero(np.diff(values, prepend=values[0] - 1))
        for start, stop in reversed([*zip(starts, [*starts[1:], end - first])]):
            waiting.append((first + start, first + stop, depth + 1, distances + (values[start] - entries[:, depth]) ** 2))
    return chosen, errors


def _whole(vectors: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * vectors).astype(np.int64)


def _refit(vectors: DataFrame, vector: str, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them; unused entries stay."""
    positions, size, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((positions, size, width + 1), np.int64)  # of each component, then the number of parts
        for batch in batches:
            whole = _whole(matrix(batch.column(0))).reshape(-1, positions, width)
            for position in range(positions if len(whole) else 0):
                parts, counts, _ = distinct(whole[:, position])
                chosen, _ = nearest(parts, books[position])
                np.add.at(totals[position], chosen, np.column_stack([parts * counts[:, None], counts]))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals.ravel()[used])], ["cell", "total"])

    totals = np.zeros(positions * size * (width + 1), np.int64)
    for cell, total in vectors.select(vector).mapInArrow(sums, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect():
        totals[cell] = total  # one row for each component of the codebooks, however many vectors there are
    totals = totals.reshape(positions, size, width + 1)
    counts = totals[:, :, width:]
    return np.where(counts > 0, totals[:, :, :width] // np.maximum(counts, 1), books)


def fit(vectors: DataFrame, vector: str = "embedding", id: str = "vec_id", parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks for finite vectors of one length, as whole numbers by part, entry and component.

    They start as the parts of the vectors with the smallest ids, of which there
    may be fewer than ``entries``. The length of the vectors has to be a multiple
    of ``parts``, and there can be no more than 256 entries.
    """
    first = vectors.orderBy(F.col(id).asc_nulls_last(), vector).select(vector).limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    if len(first[0][0]) % parts:
        raise ValueError(f"vectors of {len(first[0][0])} components can't be cut into {parts} equal parts")
    books = _whole(np.array([row[0] for row in first], np.float64)).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _refit(vectors, vector, books)
    return books


def encode(vectors: DataFrame, books: np.ndarray, vector: str = "embedding") -> DataFrame:
    """Replace the vector column by ``code``, two hex digits for each part, and ``error``, the squared distance coded away."""
    positions, _, width = books.shape
    kept = [field for field in vectors.schema if field.name not in (vector, "code", "error")]

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _whole(matrix(batch.column(len(kept)))).reshape(-1, positions, width)
            numbers, errors = np.zeros((len(whole), positions), np.uint8), np.zeros(len(whole), np.int64)
            for position in range(positions if len(whole) else 0):
                parts, _, places = distinct(whole[:, position])
                chosen, distances = nearest(parts, books[position])
                numbers[:, position] = chosen[places]
                errors += distances[places]
            digits = [row.tobytes().hex() for row in numbers]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(digits, pa.string()), pa.array(errors)],
                                             [*(field.name for field in kept), "code", "error"])

    schema = T.StructType([*kept, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    return vectors.select(*(F.col(f"`{field.name}`") for field in kept), vector).mapInArrow(codes, schema)
