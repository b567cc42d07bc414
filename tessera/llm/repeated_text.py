"""Removing passages that an earlier document already has.

A passage is repeated if ``LENGTH`` bytes of it also occur in a document with a
smaller key. Windows of that length are grouped by hashes, from coarse to fine;
suffixes aren't sorted. Only groups in which texts differ go on to the next
step. The hash that groups the entries of a step is called their digit.

First: every window of ``LENGTH`` bytes is represented by the smallest
hash among its ``GRAM``-byte strings. Neighbouring windows mostly share it, so a
text has one entry for a run of windows, and equal windows have equal digits.
Second: the hash of all bytes that a run covers. Of runs equal in both,
all but the first document's are repeated as a whole.
Last: where runs share the first digit only, as at the ends of a
repeated passage, they are spread out into their windows. Equal hashes are then
exactly the repeated windows.

A passage may occur in very many documents. Each task therefore passes on one
document for each digit that it meets and settles the others by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

LENGTH = 50
GRAM = 24
#: Documents that a task compares by itself before it passes on what is left.
BATCH = 2000
#: Buckets of the first digit for each shuffle partition.
BUCKETS = 4
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class Hashes:
    """64-bit hashes of any substrings of one text, from differences of a running polynomial sum."""

    def __init__(self, data: bytes):
        codes = np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers(_BASE, len(codes)), dtype=np.uint64)])
        self._inverse = _powers(_INVERSE, len(codes) + 1)

    def of(self, starts, ends) -> np.ndarray:
        hashes = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        return hashes ^ (hashes >> np.uint64(32))


def runs(hashes: Hashes, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last + 1 window start of each run, and its first digit. A short text has no run."""
    if size < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = hashes.of(slice(0, size - GRAM + 1), slice(GRAM, size + 1))
    width, wanted = 1, LENGTH - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    firsts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    return firsts, np.append(firsts[1:], len(least)), least[firsts]


def _answers(kinds: np.ndarray, spread: bool) -> np.ndarray:
    """What a document is told about a kind of run: repeated as a whole, or to be spread out (the lowest bit)."""
    return (kinds.astype(np.int64) << 1) | int(spread)


def _grouped(digits: np.ndarray, kinds: np.ndarray, documents: np.ndarray):
    """The entries in order, with each one's group by digit and by kind, and the first entry of each kind."""
    order = np.lexsort((documents, kinds, digits))
    digits, kinds, documents = digits[order], kinds[order], documents[order]
    new_digit = np.append(True, digits[1:] != digits[:-1])[: len(digits)]
    new_kind = new_digit | np.append(True, kinds[1:] != kinds[:-1])[: len(digits)]
    by_digit, by_kind = np.cumsum(new_digit) - 1, np.cumsum(new_kind) - 1
    several = np.bincount(by_digit, new_kind)[by_digit] > 1 if len(digits) else new_digit
    repeated = documents > documents[new_kind][by_kind]
    return digits, kinds, documents, new_digit, new_kind, several, repeated


#: Stands for several kinds of one digit.
_SEVERAL = (1 << 48) - 1
_ENTRY = "bucket int, settled boolean, size_ int, digits binary, kinds binary, documents binary"
_ENTRY_TYPES = pa.schema([("bucket", pa.int32()), ("settled", pa.bool_()), ("size_", pa.int32()),
                          ("digits", pa.binary()), ("kinds", pa.binary()), ("documents", pa.binary())])


def _planes(values: np.ndarray) -> bytes:
    """Differences of whole numbers, high bytes first and together, so that a shuffle compresses them well."""
    return np.diff(values, prepend=0).astype(">i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, size)
    return np.cumsum(np.ascontiguousarray(planes.T).view(">i8").ravel().astype(np.int64))


def _deal(hashes: np.ndarray, kinds: np.ndarray, documents: np.ndarray, buckets: int, last: bool) -> pa.RecordBatch:
    """Settle what a task can tell by itself, and deal the first document of each digit to its bucket."""
    digits, kinds, documents, new_digit, new_kind, several, repeated = _grouped(
        hashes, kinds & np.uint64(_SEVERAL), documents)
    if last:
        several = np.zeros_like(several)
    settled = repeated | (new_kind & several)
    told = _answers(kinds, False) | (several & ~repeated)
    sent = new_kind & ~several | new_digit & several
    rows = []
    order = np.argsort(documents[settled], kind="stable")
    if len(order):
        owners = documents[settled][order]
        rows.append({"bucket": int(owners[0] % buckets), "settled": True, "size_": len(order), "digits": b"",
                     "kinds": told[settled][order].tobytes(), "documents": _planes(owners)})
    kinds = np.where(several, np.uint64(_SEVERAL), kinds)[sent]
    digits, documents = digits[sent], documents[sent]
    bucket = ((digits >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((documents, bucket))
    digits, kinds, documents, bucket = digits[order].astype(np.uint32), kinds[order], documents[order], bucket[order]
    edges = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)])
    for start, end in zip(edges, np.append(edges[1:], len(bucket))):
        part = slice(start, end)
        rows.append({"bucket": int(bucket[start]), "settled": False, "size_": int(end - start), "digits": digits[part].tobytes(),
                     "kinds": kinds[part].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes(),
                     "documents": _planes(documents[part])})
    return pa.RecordBatch.from_pylist(rows, schema=_ENTRY_TYPES)


def _settle(entries: pd.DataFrame, last: bool) -> pd.DataFrame:
    """The answers of one bucket: a document and what it is told."""
    owners, told = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    open_entries = []
    for row in entries.itertuples():
        documents = _from_planes(row.documents, row.size_)
        if row.settled:
            owners.append(documents)
            told.append(np.frombuffer(row.kinds, np.int64))
        else:
            kinds = np.zeros((row.size_, 8), np.uint8)
            kinds[:, :6] = np.frombuffer(row.kinds, np.uint8).reshape(-1, 6)
            open_entries.append((np.frombuffer(row.digits, np.uint32), kinds.view("<u8").ravel(), documents))
    if open_entries:
        _, kinds, documents, _, new_kind, several, repeated = _grouped(*map(np.concatenate, zip(*open_entries)))
        whole = repeated & (kinds != _SEVERAL)
        spread = several & ~repeated & (kinds != _SEVERAL) if not last else np.zeros_like(several)
        owners += [documents[whole], documents[spread]]
        told += [_answers(kinds[whole], False), _answers(kinds[spread], True)]
    return pd.DataFrame({"key": np.concatenate(owners), "answer": np.concatenate(told)})


def _ask(entries: DataFrame, last: bool) -> DataFrame:
    """Answers by document: ``key`` and the array ``answers``."""
    settled = entries.groupBy("bucket").applyInPandas(
        lambda bucket: _settle(bucket, last), "key long, answer long")
    return settled.groupBy("key").agg(F.collect_set("answer").alias("answers"))


def _slices(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[zip]:
    """Rows of the named columns, in batches of bounded size."""
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            part = batch.slice(start, BATCH)
            yield zip(*(part.column(name).to_pylist() for name in columns))


def _run_entries(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for rows in _slices(batches, "_key", "_text"):
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for key, text in rows:
            data = text.encode("utf-8", "surrogatepass")
            hashes = Hashes(data)
            firsts, ends, digits = runs(hashes, len(data))
            found.append((digits, hashes.of(firsts, ends + LENGTH - 1), np.full(len(digits), key)))
        yield _deal(*map(np.concatenate, zip(*found)), buckets, last=False)


def _window_entries(batches: Iterator[pa.RecordBatch], buckets: int, text_column: str) -> Iterator[pa.RecordBatch]:
    for rows in _slices(batches, "_key", text_column, "_answers"):
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for key, text, answers in rows:
            if not any(answer & 1 for answer in answers or ()):
                continue
            data = text.encode("utf-8", "surrogatepass")
            hashes = Hashes(data)
            firsts, ends, _ = runs(hashes, len(data))
            starts = _told(hashes, firsts, ends, answers, spread=True)
            windows = np.unique(hashes.of(starts, starts + LENGTH))
            found.append((windows, np.full(len(windows), key)))
        windows, keys = map(np.concatenate, zip(*found))
        yield _deal(windows, windows >> np.uint64(16), keys, buckets, last=True)


def _told(hashes: Hashes, firsts: np.ndarray, ends: np.ndarray, answers, spread: bool) -> np.ndarray:
    """Starts of the windows in all runs that the answers name."""
    kinds = hashes.of(firsts, ends + LENGTH - 1) & np.uint64(_SEVERAL)
    named = np.isin(_answers(kinds, spread), np.asarray(answers, dtype=np.int64))
    sizes = (ends - firsts)[named]
    return np.repeat(firsts[named] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def repeated_spans(text: str, answers: list[int] | None, windows: list[int] | None) -> list[tuple[int, int]]:
    """Start and end of each stretch of bytes covered by repeated windows."""
    if not answers:
        return []
    data = text.encode("utf-8", "surrogatepass")
    hashes = Hashes(data)
    firsts, ends, _ = runs(hashes, len(data))
    starts = [_told(hashes, firsts, ends, answers, spread=False)]
    if windows:
        spread = _told(hashes, firsts, ends, answers, spread=True)
        kinds = hashes.of(spread, spread + LENGTH) >> np.uint64(16)
        starts.append(spread[np.isin(_answers(kinds, False), np.asarray(windows, dtype=np.int64))])
    marks = np.zeros(len(data) + 1, dtype=np.int64)
    for found in starts:
        np.add.at(marks, found, 1)
        np.add.at(marks, found + LENGTH, -1)
    covered = np.concatenate([[0], np.cumsum(marks) > 0, [0]]).astype(np.int8)
    edges = np.flatnonzero(np.diff(covered))
    return [(int(start), int(end)) for start, end in zip(edges[::2], edges[1::2])]


def find_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", found: str = "repeats") -> DataFrame:
    """Add ``found`` to every row: the stretches of its UTF-8 bytes that a smaller key has too.

    It is an array of ``start`` and ``end`` (exclusive), empty where nothing is
    repeated. All strings are judged on the texts as given. Keys are whole
    numbers. Rows of one key are one document, so they don't repeat each other;
    a row with a NULL key or text is neither searched nor searched for. A
    column named like ``found`` is replaced.
    """
    buckets = BUCKETS * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col(key).cast("long").alias("_key"), F.col(text).alias("_text")).where("_key is not null and _text is not null")
    answers = materialize(_ask(texts.mapInArrow(lambda batches: _run_entries(batches, buckets), _ENTRY), last=False), "repeated-runs")

    given = documents.drop(found).withColumn("_key", F.col(key).cast("long"))
    told = given.join(answers.select(F.col("key").alias("_key"), F.col("answers").alias("_answers")), "_key", "left")
    # This reads all columns and rows, as the result does, so that Spark shuffles the texts once for both.
    windows = _ask(told.mapInArrow(lambda batches: _window_entries(batches, buckets, text), _ENTRY), last=True)
    spans = F.udf(lambda given_, told_, windows_: repeated_spans(given_ or "", told_, windows_), "array<struct<start:int,end:int>>")
    return told.join(windows.select(F.col("key").alias("_key"), F.col("answers").alias("_windows")), "_key", "left") \
        .withColumn(found, spans(text, "_answers", "_windows")).select(*documents.drop(found).columns, found)


def without_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The bytes outside the spans, concatenated."""
    edges = [0, *(edge for span in spans for edge in span), len(data)]
    return b"".join(data[start:end] for start, end in zip(edges[::2], edges[1::2]))


def whole_characters(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the characters that lie in the spans with all their bytes."""
    data = text.encode("utf-8", "surrogatepass")
    inner = []
    for start, end in spans:
        while start < end and data[start] & 0xC0 == 0x80:
            start += 1
        while end > start and end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        inner.append((start, end))
    return without_spans(data, inner).decode("utf-8", "surrogatepass")
