"""Approximate nearest neighbours by cosine, through a tree of k-means clusters.

The tree is fitted on a bounded sample; every vector is then filed under the
leaf that it reaches. A query descends to its closest leaf and keeps the
branches that it passed in a priority queue, from which it goes on with the best.
How many leaves are worth visiting is measured: a sample of queries searches all
of them, and the visits are widened until those queries would find the wanted
share of their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.vectors import finite, matrix, usable
from tessera.session import materialize

#: Vectors from which the tree is fitted, on the Spark driver.
SAMPLE = 50_000
BRANCHES = 8
#: Vectors that a leaf should hold, and the least of the sample that it is cut from.
LEAF, LEAST = 1_000, 32
#: Queries that search every leaf, and the share of neighbours that the visits have to reach for them.
TRIALS, RECALL = 400, 0.95
#: Vectors and queries that are compared in one group, and queries in one product of matrices.
BLOCK, ROWS = 8_192, 256


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=-1, keepdims=True))


@dataclass
class Tree:
    """Centres of clusters within clusters. Node 0 is the root, and a node without children is a leaf."""

    centres: np.ndarray
    children: list[tuple[int, int]]  # from and to

    @classmethod
    def grow(cls, sample: np.ndarray, most: int) -> Tree:
        """Split clusters of unit vectors until each has at most ``most``, or can't be split."""
        centres, children, waiting = [np.zeros(sample.shape[1])], [(0, 0)], [(0, sample)]
        while waiting:
            node, members = waiting.pop()
            groups = cls._split(members) if len(members) > most else []
            if len(groups) > 1:
                children[node] = len(centres), len(centres) + len(groups)
                for centre, group in groups:
                    waiting.append((len(centres), group))
                    centres.append(centre)
                    children.append((0, 0))
        return cls(np.array(centres), children)

    @staticmethod
    def _split(members: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        centres = members[np.random.default_rng(len(members)).choice(len(members), BRANCHES, replace=False)]
        for _ in range(8):
            nearest = (members @ centres.T).argmax(axis=1)
            sums = np.array([members[nearest == each].sum(axis=0) for each in range(len(centres))])
            centres = unit(sums[(sums * sums).sum(axis=1) > 0])
        nearest = (members @ centres.T).argmax(axis=1)
        return [(centre, members[nearest == each]) for each, centre in enumerate(centres) if (nearest == each).any()]

    @property
    def leaves(self) -> int:
        return sum(first == end for first, end in self.children)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf under which each vector is filed: always down the closest branch."""
        found, waiting = np.zeros(len(vectors), np.int32), [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            first, end = self.children[node]
            if first == end:
                found[rows] = node
                continue
            nearest = first + (vectors[rows] @ self.centres[first:end].T).argmax(axis=1)
            waiting += [(child, rows[nearest == child]) for child in range(first, end) if (nearest == child).any()]
        return found

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves for a query, best branches first."""
        found: list[int] = []
        branches = [(0.0, 0)]
        while branches and len(found) < most:
            node = heappop(branches)[1]
            while self.children[node][0] < self.children[node][1]:
                first, end = self.children[node]
                passed = (-(self.centres[first:end] @ query)).tolist()
                node = first + passed.index(min(passed))
                for child, distance in enumerate(passed, first):
                    if child != node:
                        heappush(branches, (distance, child))
            found.append(node)
        return found


def fit(vectors: DataFrame) -> Tree:
    """A tree for ``vectors`` (``id``, ``vector``), from a sample chosen by hashes of the ids."""
    total = vectors.count()
    chosen = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < int((1 << 40) * min(1, SAMPLE / max(total, 1)))
    sample = [row[0] for row in vectors.where(chosen).select("vector").limit(2 * SAMPLE).collect()]
    if not sample:
        return Tree(np.zeros((1, 1)), [(0, 0)])
    return Tree.grow(np.unique(unit(np.array(sample, np.float64)), axis=0), max(LEAST, LEAF * len(sample) // total))


def file(vectors: DataFrame, tree: Tree, copies: int) -> DataFrame:
    """Store each vector with its leaf. Of equal vectors, the ``copies`` smallest ids stand for all: no other can be among the nearest."""
    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = tree.leaf_of(unit(matrix(batch.column(1))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], ["id", "vector", "leaf"])

    same = Window.partitionBy("vector").orderBy("id")
    first = vectors.withColumn("_place", F.dense_rank().over(same)).where(F.col("_place") <= copies).select("id", "vector")
    return materialize(first.mapInArrow(leaves, f"id long, vector {vectors.schema['vector'].dataType.simpleString()}, leaf int"), "filed-vectors")


def _compare(items: pa.Table, queries: pa.Table, count: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query ids, item ids and cosines of at least each query's ``count`` closest items."""
    (ids, these), (asking, those) = (
        (side.column("id").to_numpy(), matrix(side.column("vector").combine_chunks())) for side in (items, queries))
    lengths, units = np.sqrt((these * these).sum(axis=1)), unit(these)
    for start in range(0, len(those), ROWS):
        block, own = those[start : start + ROWS], asking[start : start + ROWS]
        near = unit(block) @ units.T
        near[own[:, None] == ids] = -np.inf
        least = np.partition(near, -count, axis=1)[:, -count] if len(ids) > count else np.full(len(block), -2.0)
        # Products of matrices may round equal vectors differently, so close calls are all kept and measured one by one.
        query, item = np.nonzero(near >= np.maximum(least - 1e-9, -2)[:, None])
        lengths_of_queries = np.sqrt((block * block).sum(axis=1))
        yield own[query], ids[item], (block[query] * these[item]).sum(axis=1) / (lengths_of_queries[query] * lengths[item])


def search(filed: DataFrame, queries: DataFrame, tree: Tree, visits: int, count: int) -> DataFrame:
    """The ``count`` closest filed vectors in the first ``visits`` leaves of each query, with the leaf where each was found.

    What meets in a leaf is dealt to groups of bounded size, each with a share of its vectors and of its queries.
    """
    def routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                ways = [tree.visits(query, visits) for query in unit(matrix(part.column(1)))]
                rows = np.repeat(np.arange(len(ways)), [len(way) for way in ways])
                yield pa.RecordBatch.from_arrays([*part.take(pa.array(rows)).columns, pa.array(np.concatenate(ways).astype(np.int32))],
                                                 ["id", "vector", "leaf"])

    def closest(key: tuple, items: pa.Table, asked: pa.Table) -> pa.Table:
        found = [*_compare(items, asked, count)] if items.num_rows and asked.num_rows else []
        query, item, score = (np.concatenate(column) for column in zip(*found)) if found else ([], [], [])
        return pa.table({"query_id": pa.array(query, pa.int64()), "id": pa.array(item, pa.int64()), "score": pa.array(score, pa.float64()),
                         "leaf": pa.array([key[0].as_py()] * len(query), pa.int32())})

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one of its side's shares, and there once for every share of the other side."""
        return (rows.join(F.broadcast(shares), "leaf")
                .withColumn(own, F.pmod(F.xxhash64("id", F.lit(own)), F.col(own)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))))

    routed = materialize(queries.mapInArrow(routes, filed.schema), "routed-queries")
    in_leaf = [rows.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias(name)) for rows, name in ((filed, "items"), (routed, "asked"))]
    shares = in_leaf[0].join(in_leaf[1], "leaf")  # one row per leaf, which the sample bounds
    group = "leaf", "items", "asked"
    pairs = (dealt(filed, "items", "asked").groupBy(*group).cogroup(dealt(routed, "asked", "items").groupBy(*group))
             .applyInArrow(closest, "query_id long, id long, score double, leaf int"))
    best = pairs.groupBy("query_id", "id").agg(F.max("score").alias("score"), F.min("leaf").alias("leaf"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= count)


def widen(filed: DataFrame, queries: DataFrame, tree: Tree, count: int, recall: float = RECALL) -> int:
    """Leaves to visit so that a sample of queries finds the share ``recall`` of its nearest neighbours."""
    trials = queries.orderBy(F.xxhash64("id"), "id").limit(TRIALS)
    asked = {row["id"]: unit(np.array(row["vector"], np.float64)) for row in trials.collect()}
    ways = {id: tree.visits(vector, tree.leaves) for id, vector in asked.items()}
    found = search(filed, trials, tree, tree.leaves, count).select("query_id", "leaf").collect()
    needed = sorted(ways[query].index(leaf) + 1 for query, leaf in found)
    return needed[int(np.ceil(recall * len(needed))) - 1] if needed else 1


def nearest(items: DataFrame, queries: DataFrame, count: int = 5, vector: str = "embedding", id: str = "vec_id",
            recall: float = RECALL) -> DataFrame:
    """For each query the ``count`` nearest items found: ``query_id``, ``rank`` from 1, the item's id and its cosine as ``score``.

    Ties go to the smaller id, and an item with the query's own id is left out.
    Vectors that are NULL, zero or not finite take no part, nor do rows without
    an id or with a vector of another length than the first item's. Rows that
    share an id are one item, as near as the nearest of its vectors.
    """
    def prepared(rows: DataFrame) -> DataFrame:
        good = finite(F.col(vector)) & F.exists(vector, lambda x: x != 0) & F.col(id).isNotNull()
        return rows.where(good).select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"))

    items = usable(items, vector, id)
    vectors = prepared(items)
    size = items.select(F.size(vector)).first()
    asked = prepared(queries.where(F.size(vector) == (size[0] if size else 0)))
    tree = fit(vectors)
    filed = file(vectors, tree, count + 1)
    found = search(filed, asked, tree, widen(filed, asked, tree, count, recall), count)
    return found.select("query_id", "rank", F.col("id").alias(id), "score")
