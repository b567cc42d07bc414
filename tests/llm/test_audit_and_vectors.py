"""Filter audits, vector codes and neighbour search against plain loops, on small invented rows."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from tessera.llm import filter_audit, nearest_neighbours, queries, vector_codes
from tessera.llm.vectors import usable

DIMENSIONS = 8


def test_merges_of_ascending_lists_equal_sets():
    draw = random.Random(1)
    for _ in range(300):
        lists = [sorted(draw.sample(range(60), draw.randint(0, draw.choice([3, 50])))) for _ in range(draw.randint(0, 5))]
        assert filter_audit.union(lists) == sorted(set().union(*lists))
        a, b = (sorted(draw.sample(range(60), draw.randint(0, 50))) for _ in range(2))
        assert filter_audit.difference(a, b) == sorted({*a} - {*b})


def audited(rows, filters, marks):
    """The same report by applying the filters one after the other to sets of ids."""
    expected = {}
    for part in {row["part"] for row in rows}:
        ids = {row["doc_id"] for row in rows if row["part"] == part} - {None}
        having = {name: {row["doc_id"] for row in rows if row["part"] == part and row[name]} & ids for name in (*filters, *marks)}
        total = dict.fromkeys(filters, 0)
        for order in permutations(filters):
            left = set(ids)
            for step, name in enumerate(order, 1):
                removed = left & having[name]
                left -= removed
                total[name] += len(removed)
                others = set().union(*(having[other] for other in filters if other != name))
                expected[part, "".join(order), step] = [len(left), len(removed), len(having[name] - removed), len(having[name] - others),
                                                        *(len(removed & having[mark]) for mark in marks), name]
        for key, row in expected.items():
            if key[0] == part:
                row[-1] = total[row[-1]]
    return {key: tuple(row) for key, row in expected.items()}


def test_audit_equals_filters_applied_in_turn(spark):
    draw = random.Random(2)
    names = ["A", "B", "C", "good"]
    rows = [{"doc_id": draw.randrange(12_000), "part": draw.choice(["x", "y", ""]), "filter": "mine",
             **{name: draw.choice([True, False, False, None]) for name in names}} for _ in range(400)]
    rows += [dict(rows[0]), {**rows[1], "A": True}, {**rows[2], "doc_id": None}]
    table = spark.createDataFrame(rows, "doc_id long, part string, filter string, " + ", ".join(f"{name} boolean" for name in names))
    found = filter_audit.audit(table, "part", names[:3], names[3:])
    assert {tuple(row[:3]): tuple(row[3:]) for row in found.collect()} == audited(rows, names[:3], names[3:])
    assert filter_audit.audit(table.limit(0), "part", names[:3]).isEmpty()


@pytest.fixture(scope="module")
def vectors(spark):
    """Clustered vectors, equal ones, a repeated row, rows that can't be used, and a column whose name clashes."""
    draw = np.random.default_rng(3)
    good = [(draw.normal(size=DIMENSIONS) + 3 * np.eye(DIMENSIONS)[i % 4]).tolist() for i in range(600)]
    good[200:240] = [good[0]] * 40
    good[240] = [-2.5] * DIMENSIONS
    bad = [None, [], [1.0] * (DIMENSIONS - 1) + [None], [float("nan")] * DIMENSIONS, [float("inf")] + [0.0] * (DIMENSIONS - 1), [1.0] * 3, [0.0] * DIMENSIONS]
    rows = [(i, vector, i % 3 or None, "mine") for i, vector in enumerate(good + bad)]
    return spark.createDataFrame(rows + rows[5:6], "vec_id long, embedding array<float>, label int, code string")


def kept(vectors):
    rows = [row for row in vectors.collect() if row["embedding"] and len(row["embedding"]) == DIMENSIONS and None not in row["embedding"]]
    return [row for row in rows if np.isfinite(row["embedding"]).all()]


def test_codes_equal_a_plain_loop(vectors):
    rows = sorted(kept(vectors), key=lambda row: row["vec_id"])
    whole = [[int(np.floor(256 * x)) for x in row["embedding"]] for row in rows]
    cut = [[tuple(row[at : at + 4]) for row in whole] for at in (0, 4)]
    books = [parts[:16] for parts in cut]

    def closest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(book))

    for _ in range(2):
        for position, book in enumerate(books):
            chosen = [closest(part, book)[1] for part in cut[position]]
            for n in {*chosen}:
                members = [part for part, its in zip(cut[position], chosen) if its == n]
                book[n] = tuple(sum(column) // len(members) for column in zip(*members))
    good = usable(vectors)
    fitted = vector_codes.fit(good, parts=2, entries=16)
    assert [[tuple(entry) for entry in book] for book in fitted.tolist()] == books
    expected = {}
    for row, *parts in zip(rows, *cut):
        found = [closest(part, book) for part, book in zip(parts, books)]
        expected[row["vec_id"]] = ("".join(f"{n:02x}" for _, n in found), sum(distance for distance, _ in found))
    coded = vector_codes.encode(good, fitted).collect()
    assert {row["vec_id"]: (row["code"], row["error"]) for row in coded} == expected and len(coded) == len(rows)


def test_large_tries_are_walked_in_pieces(monkeypatch):
    parts, _, _ = vector_codes.distinct(np.random.default_rng(4).integers(-9, 9, (3000, 4)))
    entries = np.random.default_rng(5).integers(-9, 9, (7, 4))
    distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
    monkeypatch.setattr(vector_codes, "SUBTREE", 5)
    chosen, errors = vector_codes.nearest(parts, entries)
    assert (chosen == distances.argmin(axis=1)).all() and (errors == distances.min(axis=1)).all()


def exact(rows, query, count):
    """The nearest rows to a query by measuring all of them."""
    def cosine(a, b):
        a, b = np.array(a, float), np.array(b, float)
        return float((a * b).sum() / (np.sqrt((a * a).sum()) * np.sqrt((b * b).sum())))
    scores = {row["vec_id"]: cosine(row["embedding"], query["embedding"]) for row in rows if row["vec_id"] != query["vec_id"] and any(row["embedding"])}
    return sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:count]


def test_search_finds_the_nearest(vectors, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "LEAF", 40)
    monkeypatch.setattr(nearest_neighbours, "BLOCK", 50)
    rows, found = kept(vectors), {}
    asked = vectors.where("vec_id % 20 = 0")
    for row in nearest_neighbours.nearest(vectors, asked, 5).collect():
        found.setdefault(row["query_id"], {})[row["rank"]] = row["vec_id"], row["score"]
    queries_ = [row for row in {row["vec_id"]: row for row in rows}.values() if row["vec_id"] % 20 == 0 and any(row["embedding"])]
    assert {*found} == {row["vec_id"] for row in queries_} and all([*sorted(ranks)] == [1, 2, 3, 4, 5] for ranks in found.values())
    hits = 0
    for query in queries_:
        truth = exact(rows, query, 5)
        mine = [found[query["vec_id"]][rank] for rank in range(1, 6)]
        hits += len({id for id, _ in truth} & {id for id, _ in mine})
        assert mine == sorted(mine, key=lambda item: (-item[1], item[0]))
    assert hits >= 0.9 * 5 * len(queries_)
    assert [id for id, _ in (found[200][rank] for rank in range(1, 6))] == [0, 201, 202, 203, 204]


def test_search_of_few_and_no_vectors(spark, vectors):
    few = vectors.where("vec_id in (1, 2, 3, 601)")
    found = nearest_neighbours.nearest(few, few, 5).collect()
    assert sorted((row["query_id"], row["rank"]) for row in found) == [(id, rank) for id in (1, 2, 3) for rank in (1, 2)]
    none = vectors.where("vec_id < 0")
    assert nearest_neighbours.nearest(none, vectors, 5).isEmpty() and nearest_neighbours.nearest(few, none, 5).isEmpty()
    assert vector_codes.encode(usable(none), vector_codes.fit(usable(none))).isEmpty()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_embeddings_of_the_tables(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    rows = [row for row in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
            if row["embedding"] and None not in row["embedding"] and np.isfinite(row["embedding"]).all()]
    found = {}
    for row in queries.search_embeddings(spark, folder).collect():
        found.setdefault(row["query_id"], set()).add(row["vec_id"])
    asked = [row for row in {row["vec_id"]: row for row in rows}.values() if row["vec_id"] % 50 == 0 and any(row["embedding"])]
    hits = [len(found[query["vec_id"]] & {id for id, _ in exact(rows, query, 5)}) for query in asked]
    assert {*found} == {row["vec_id"] for row in asked} and sum(hits) >= 0.9 * 5 * len(asked)
    coded, labels, lost = queries.encode_embeddings(spark, folder).collect(), {row["vec_id"]: row["label"] for row in rows}, Counter()
    for row in coded:
        lost[labels[row["vec_id"]]] += row["error"]
    assert len(coded) == len(rows) and all(row["label_error"] == lost[labels[row["vec_id"]]] for row in coded)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_filters_of_the_documents(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    labels = {row["doc_id"]: row for row in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows, seen = [], set()
    for row in sorted(spark.read.parquet(f"{folder}/documents.parquet").collect(), key=lambda row: row["doc_id"]):
        text, label = row["text"] or "", labels.get(row["doc_id"])
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        rows.append({"doc_id": row["doc_id"], "part": row["lang"] or "", "A": len(words) < 100, "B": 100 * len({*words}) < 80 * len(words),
                     "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": text in seen,
                     "good": bool(label and label["quality"] == 1), "toxic": bool(label and label["toxic"] == 1)})
        seen.add(text)
    found = queries.audit_filters(spark, folder)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(row[:3]): tuple(row[3:]) for row in found.collect()} == audited(rows, "ABCDE", ["good", "toxic"])
