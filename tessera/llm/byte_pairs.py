"""Byte-level BPE encoding and decoding as a tree reduction.

A piece of text is cut in halves down to a few bytes. Neighbours are joined by
re-encoding a window around their boundary. A sequence of tokens is the
encoding of its bytes exactly when every two neighbouring tokens are the
encoding of theirs, so once the outermost tokens of the window come out as they
went in, all tokens beyond it are final; until then the window grows.
Joining is associative, and so is decoding, which concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How the vocabularies split a text before encoding; each match is encoded for itself.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces whose encoding a task remembers.
REMEMBERED = 400_000
#: Bytes that are merged directly, without cutting them in halves.
LEAF = 32
#: Documents of one output batch.
BATCH = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file on the Spark driver's machine: lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairCodec:
    """Encodes and decodes with one vocabulary of ranked tokens."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._pieces = regex.compile(split)
        self._remembered: dict[str, list[int]] = {}

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; special tokens are ordinary text."""
        ids: list[int] = []
        remembered = self._remembered
        for piece in self._pieces.findall(text):
            found = remembered.get(piece)
            if found is None:
                if len(remembered) >= REMEMBERED:
                    remembered.clear()
                found = remembered[piece] = self._encode_piece(piece.encode("utf-8", "surrogatepass"))
            ids += found
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids))

    def _encode_piece(self, piece: bytes) -> list[int]:
        whole = self._ranks.get(piece)
        return [whole] if whole is not None else [self._ranks[token] for token in self._reduce(piece)]

    def _reduce(self, piece: bytes) -> list[bytes]:
        if len(piece) <= LEAF:
            return self._merge(piece)
        half = len(piece) // 2
        return self._join(self._reduce(piece[:half]), self._reduce(piece[half:]))

    def _join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        width = 2
        while True:
            before, after = left[-width:], right[:width]
            window = self._merge(b"".join(before + after))
            steady_left = len(before) == len(left) or window[0] == before[0]
            steady_right = len(after) == len(right) or window[-1] == after[-1]
            if steady_left and steady_right:
                return left[: len(left) - len(before)] + window + right[len(after):]
            width *= 2

    def _merge(self, data: bytes) -> list[bytes]:
        """Merge the pair of lowest rank, the leftmost of equals, until no pair is a token."""
        ranks = self._ranks
        if len(data) <= 2 * LEAF:
            never, rank_of = len(ranks), ranks.get
            parts = [data[i : i + 1] for i in range(len(data))]
            pairs = [rank_of(data[i : i + 2], never) for i in range(len(data) - 1)]
            while pairs and (lowest := min(pairs)) < never:
                at = pairs.index(lowest)
                merged = parts[at] = parts[at] + parts.pop(at + 1)
                del pairs[at]
                if at:
                    pairs[at - 1] = rank_of(parts[at - 1] + merged, never)
                if at < len(pairs):
                    pairs[at] = rank_of(merged + parts[at + 1], never)
            return parts
        ends = list(range(1, len(data) + 1))  # of the token that starts here; 0 once it is part of another
        starts = list(range(-1, len(data)))  # of the token before the one that starts here
        waiting = [(ranks[data[i : i + 2]], i, i + 2) for i in range(len(data) - 1) if data[i : i + 2] in ranks]
        heapq.heapify(waiting)
        while waiting:
            _, at, end = heapq.heappop(waiting)
            middle = ends[at]
            if not middle or middle >= len(data) or ends[middle] != end:
                continue  # one of the two has changed since
            ends[at], ends[middle] = end, 0
            if end < len(data):
                starts[end] = at
                if (rank := ranks.get(data[at : ends[end]])) is not None:
                    heapq.heappush(waiting, (rank, at, ends[end]))
            if at and (rank := ranks.get(data[starts[at] : end])) is not None:
                heapq.heappush(waiting, (rank, starts[at], end))
        return [data[i:end] for i, end in enumerate(ends) if end]


def encode(documents: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``ids`` (token ids) and ``decoded`` (the bytes that the ids stand for) of every document.

    An empty or NULL text has no ids. Rows are independent: repeated keys give
    repeated rows, and nothing is shuffled. The vocabulary, a file of bounded
    size, is sent to every executor once.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    key_type = documents.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(vocabulary.value)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                keys, texts = batch.slice(start, BATCH).columns
                ids = [codec.encode(given.as_py() or "") for given in texts]
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(ids, pa.list_(pa.int32())), pa.array(map(codec.decode, ids), pa.binary())],
                    names=[key, "ids", "decoded"])

    return documents.select(key, text).mapInArrow(run, f"`{key}` {key_type}, ids array<int>, decoded binary")
