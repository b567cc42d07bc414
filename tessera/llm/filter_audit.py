"""How filters overlap: what each removes after any others, from sorted lists of failing documents.

For every part of a corpus and every filter, the ids of the documents that fail
it are kept as ascending lists, one for each range of ids. Within a range,
filters are combined by merging those lists: a merge leaps ahead in a list for
as long as no other has an id in between. Ranges are independent, so the sizes
found in them are simply added up.

A document is an id within a part: rows that repeat one count once, and fail a
filter if any of them does. Rows without an id can't be listed and are left out.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heapreplace
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ids in one range, which bounds the length of a list.
RANGE = 4096


def leap(ids: list[int], start: int, wanted: int) -> int:
    """Position of the first id that is ``wanted`` or greater, sought from ``start`` in doubling steps."""
    step = 1
    while start + step < len(ids) and ids[start + step] < wanted:
        step *= 2
    return bisect_left(ids, wanted, start + step // 2, min(start + step, len(ids)))


def union(lists: Sequence[list[int]]) -> list[int]:
    """The ids that are in any of the ascending lists."""
    heads = [(ids[0], which, 0) for which, ids in enumerate(lists) if ids]
    heapify(heads)
    merged: list[int] = []
    while len(heads) > 1:
        _, which, at = heads[0]
        ids, rival = lists[which], min(heads[1:3])[0]
        end = leap(ids, at, rival)
        merged += ids[at:end]
        end += end < len(ids) and ids[end] == rival  # that one comes from the other list
        if end < len(ids):
            heapreplace(heads, (ids[end], which, end))
        else:
            heappop(heads)
    return merged + lists[heads[0][1]][heads[0][2]:] if heads else merged


def difference(ids: list[int], others: list[int]) -> list[int]:
    """The ids of the first ascending list that the second lacks."""
    left: list[int] = []
    at = beside = 0
    while at < len(ids):
        beside = leap(others, beside, ids[at])
        if beside == len(others):
            return left + ids[at:]
        end = leap(ids, at, others[beside])
        left += ids[at:end]
        at = end + (end < len(ids) and ids[end] == others[beside])
    return left


def posting_lists(documents: DataFrame, part: str, filters: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """One row per part and range of ids: its number of documents, and ascending ids by filter failed and by mark.

    ``filters`` and ``marks`` name boolean columns; NULL counts as false.
    """
    lists = [F.array_sort(F.collect_set(F.when(F.col(name), F.col("doc_id")))).alias(name) for name in (*filters, *marks)]
    return (documents.where("doc_id is not null").groupBy(part, F.floor(F.col("doc_id") / RANGE).alias("_range"))
            .agg(F.size(F.collect_set("doc_id")).cast("long").alias("documents"), *lists).drop("_range"))


def removals(lists: DataFrame, part: str, filters: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """What each filter removes after each set of others, by part.

    ``earlier`` has one bit for each filter applied before. ``gone`` counts the
    documents that these removed, ``removed`` those that the filter removes
    then and ``lost_<mark>`` the marked ones among them. ``failing`` counts all
    that fail the filter, and ``alone`` those that fail no other. The number of
    sets doubles with each filter, so this is meant for up to about ten.
    """
    counts = ["documents", "gone", "removed", "failing", "alone", *(f"lost_{mark}" for mark in marks)]
    everything = (1 << len(filters)) - 1

    def sizes(row: dict) -> Iterator[tuple]:
        gone = [union([row[name] for bit, name in enumerate(filters) if earlier >> bit & 1]) for earlier in range(everything + 1)]
        for bit, name in enumerate(filters):
            alone = len(difference(row[name], gone[everything ^ 1 << bit]))
            for earlier in (earlier for earlier in range(everything + 1) if not earlier >> bit & 1):
                removed = difference(row[name], gone[earlier])
                lost = (len(removed) - len(difference(removed, row[mark])) for mark in marks)
                yield row[part], name, earlier, row["documents"], len(gone[earlier]), len(removed), len(row[name]), alone, *lost

    columns = [part, "filter", "earlier", *counts]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                found = [size for row in batch.slice(start, 64).to_pylist() for size in sizes(row)]
                yield pa.RecordBatch.from_pylist([dict(zip(columns, size)) for size in found], schema=arrow)

    kind = lists.schema[part].dataType
    arrow = pa.schema([(part, pa.string()), ("filter", pa.string()), ("earlier", pa.int32()), *((name, pa.int64()) for name in counts)])
    schema = f"`{part}` {kind.simpleString()}, filter string, earlier int, " + ", ".join(f"`{name}` long" for name in counts)
    found = lists.mapInArrow(of_batches, schema)
    return found.groupBy(part, "filter", "earlier").agg(*(F.sum(name).alias(name) for name in counts))


def audit(documents: DataFrame, part: str, filters: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """Each step of each order in which the filters can be applied, for each part (a text column).

    ``kept`` documents remain after the step, which ``removed`` some.
    ``redundant`` ones fail its filter but were gone already, and
    ``unique_fails`` fail no other filter. ``lost_<mark>`` counts marked
    documents among the removed. ``shapley`` adds up what the filter removes
    over all orders. A table without documents gives no rows.
    """
    steps = [("".join(order), step, name, sum(1 << filters.index(earlier) for earlier in order[: step - 1]))
             for order in permutations(filters) for step, name in enumerate(order, 1)]
    orders = documents.sparkSession.createDataFrame(steps, "filter_order string, step int, filter string, earlier int")
    found = removals(posting_lists(documents, part, filters, marks), part, filters, marks).join(F.broadcast(orders), ["filter", "earlier"])
    return found.select(part, "filter_order", "step", (F.col("documents") - F.col("gone") - F.col("removed")).alias("kept"), "removed",
                        (F.col("failing") - F.col("removed")).alias("redundant"), F.col("alone").alias("unique_fails"),
                        *(f"lost_{mark}" for mark in marks),
                        F.sum("removed").over(Window.partitionBy(part, "filter")).alias("shapley"))
