"""Packing documents into token windows by multiway number partitioning.

Documents are tokenized, closed with an end token and cut into pieces. A block
of pieces is spread over windows by the Karmarkar-Karp differencing method:
every piece starts as a partial partition of its own, and the two partial
partitions of the greatest imbalance are merged so that the fullest window of
one meets the emptiest of the other. The windows come out nearly equal. If one
exceeds the capacity, the block gets one window more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tessera.llm.byte_pairs import SPLIT, read_ranks

#: Longest piece, as a share of the window. Shorter pieces fill windows better, longer ones keep documents together.
PIECE_SHARE = 4
#: Windows that are packed together. A task holds the tokens of one block.
BLOCK = 128


def partition(sizes: list[int], windows: int) -> list[list[int]]:
    """Spread items over so many windows with nearly equal sums; returns the items' indexes by window."""
    partial = []
    for item, size in enumerate(sizes):
        sums = np.zeros(windows, dtype=np.int64)
        sums[-1] = size
        partial.append((-size, item, sums, {windows - 1: [item]}))
    heapq.heapify(partial)
    serial = len(sizes)
    while len(partial) > 1:
        _, _, one, one_items = heapq.heappop(partial)
        _, _, other, other_items = heapq.heappop(partial)
        sums = one + other[::-1]
        order = np.argsort(sums, kind="stable")
        place = np.empty(windows, dtype=np.int64)
        place[order] = np.arange(windows)
        items: dict[int, list[int]] = {}
        for at, found in one_items.items():
            items[int(place[at])] = found
        for at, found in other_items.items():
            target = int(place[windows - 1 - at])
            items[target] = items[target] + found if target in items else found
        sums = sums[order]
        heapq.heappush(partial, (int(sums[0] - sums[-1]), serial, sums, items))
        serial += 1
    return [sorted(partial[0][3].get(at, [])) for at in range(windows)] if partial else []


def fill(sizes: list[int], capacity: int) -> list[list[int]]:
    """The fewest windows for which the method keeps every one within its capacity. No item may exceed it."""
    windows = -(-sum(sizes) // capacity)
    while True:
        found = partition(sizes, windows)
        if all(sum(sizes[item] for item in window) <= capacity for window in found):
            return found
        windows += 1


def pack(documents: DataFrame, ranks_path: str, end_token: int, capacity: int = 2048,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document, with its place in a window.

    Columns: the key, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (binary, little-endian unsigned 32-bit token ids),
    ``doc_tokens``, ``sequence_id`` (unique in the result) and ``offset``.

    A NULL or empty text gives a piece with the end token alone. Rows are
    packed one by one, so repeated keys are packed as often as they occur.
    Tasks pack what they read, without a shuffle; each leaves at most one block
    of windows that isn't full.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    longest = max(1, capacity // PIECE_SHARE)
    key_type = documents.schema[key].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=vocabulary.value, special_tokens={})
        sequence = TaskContext.get().partitionId() << 40
        pieces: list[tuple] = []
        waiting = 0

        def packed() -> pd.DataFrame:
            nonlocal sequence
            rows = []
            for window in fill([len(piece[2]) for piece in pieces], capacity):
                offset = 0
                for item in window:
                    document, start, ids, total = pieces[item]
                    rows.append((document, start, len(ids), ids.tobytes(), total, sequence, offset))
                    offset += len(ids)
                sequence += 1
            return pd.DataFrame(rows, columns=[key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for document, given in zip(batch[key].astype(object).where(batch[key].notna(), None), batch[text]):
                ids = np.array([*encoding.encode_ordinary(given or ""), end_token], dtype="<u4")
                for start in range(0, len(ids), longest):
                    pieces.append((document, start, ids[start : start + longest], len(ids)))
                    waiting += len(pieces[-1][2])
                    if waiting > BLOCK * capacity - longest:
                        yield packed()
                        pieces, waiting = [], 0
        if pieces:
            yield packed()

    return documents.select(key, text).mapInPandas(
        run, f"`{key}` {key_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
