"""Parallel positions and running sums equal a single-partition window."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.history import latest_per_key
from tessera.operators.ordering import assign_surrogate_key, with_positions


def test_positions_and_running_sums_match_plain_window(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 50), rng.randint(-5, 100), i) for i in range(3000)]
    rows += [(None, 3, 10_000), (None, None, 10_001)]  # odd rows: NULL sort key and value
    df = spark.createDataFrame(rows, "k int, v int, id int").repartition(7)
    order = [F.col("k").asc_nulls_first(), F.col("id").asc()]
    got = with_positions(df, order, "pos", running_sums={"run": F.col("v")}, with_totals=True)
    w = Window.orderBy(*order)
    expected = df.select("id", F.row_number().over(w).alias("pos"),
                         F.sum(F.col("v").cast("long")).over(
                             w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    a = {r.id: (r.pos, r.run) for r in got.collect()}
    b = {r.id: (r.pos, r.run) for r in expected.collect()}
    assert a == b
    totals = {r.run_total for r in got.select("run_total").collect()}
    assert totals == {sum(v for _, v, _ in rows if v is not None)}


def test_surrogate_key_is_gap_free_and_independent_of_partitioning(spark):
    rows = [(i % 97, f"n{i}") for i in range(1000)]
    df = spark.createDataFrame(rows, "a int, b string")
    order = [F.col("a").asc(), F.col("b").asc()]
    one = assign_surrogate_key(df.repartition(1), "key", order)
    many = assign_surrogate_key(df.repartition(13), "key", order)
    keys = sorted(r.key for r in many.collect())
    assert keys == list(range(1, 1001))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_latest_per_key_prefers_dates_over_nulls(spark):
    import datetime as dt
    rows = [(1, dt.date(2020, 1, 1), "a"), (1, dt.date(2020, 2, 1), "b"), (1, None, "c"),
            (2, None, "d"), (3, dt.date(2020, 1, 1), "e"), (3, dt.date(2020, 1, 1), "f")]
    df = spark.createDataFrame(rows, "id int, d date, x string")
    out = {r.id: r.x for r in latest_per_key(df, "id", ["d"]).collect()}
    assert out[1] == "b" and out[2] == "d" and out[3] in ("e", "f")


def test_neighbours_match_window_functions_with_a_hot_group(spark):
    from tessera.operators.ordering import neighbours_in_group
    rng = random.Random(11)
    # One group holds half of the rows; NULL is a group of its own.
    rows = [(("hot" if i % 2 else f"g{rng.randint(0, 40)}") if i % 97 else None,
             rng.randint(0, 500), i) for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(9)
    order = [F.col("v").asc(), F.col("id").asc()]
    w = Window.partitionBy("g").orderBy(*order)
    expected = df.select("id", F.lead("v").over(w).alias("nxt"), F.lag("v").over(w).alias("prv"),
                         F.row_number().over(w).alias("rk"))
    want = {r.id: (r.nxt, r.prv, r.rk) for r in expected.collect()}
    # Without coalescing, the hot group is cut into several ranges.
    for coalesce in ("false", "true"):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
        try:
            got = neighbours_in_group(df, F.col("g"), order, "v", lead="nxt", lag="prv", rank="rk").collect()
        finally:
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        assert {r.id: (r.nxt, r.prv, r.rk) for r in got} == want


def test_copies_of_one_row_are_spread_over_ranges(spark):
    # Made-up input: a third of the rows are copies of one row.
    rows = [(1, "same")] * 3000 + [(i, f"r{i}") for i in range(6000)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(8)
    out = with_positions(df, [F.col("a"), F.col("b")], "pos")
    assert sorted(r.pos for r in out.collect()) == list(range(1, 9001))
    from tessera.operators.ordering import _tag_ranges
    # Small test data would be coalesced into one range; keep every range.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = _tag_ranges(df, [F.col("a"), F.col("b")]).groupBy("_range_id").count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) > 1 and max(r["count"] for r in sizes) < 3000


def test_left_lookup_multiplies_repeated_keys(spark):
    from tessera.operators.joins import left_lookup
    # Made-up lookup: key "h" holds most rows; NULL keys and unmatched keys too.
    left = spark.createDataFrame([(1, "h"), (2, "c"), (3, "x"), (4, None), (5, "h")],
                                 "id int, k string")
    lookup = spark.createDataFrame([("h", i) for i in range(500)] + [("c", 1), ("c", 2),
                                                                     (None, 9)],
                                   "k2 string, v int")
    found = [tuple(row) for row in left_lookup(left, lookup, F.col("k"), F.col("k2"), ["v"]).collect()]
    expected = [(i, "h", v) for i in (1, 5) for v in range(500)]
    expected += [(2, "c", 1), (2, "c", 2), (3, "x", None), (4, None, None)]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
