"""Analytics checked against brute force, exact counts or known answers."""

import itertools
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tessera.plans import analytics, silver


def _sales(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/crm_sales_details.parquet")


def _baskets_py(raw):
    baskets = {}
    for r in raw.select("sls_ord_num", "sls_prd_key").collect():
        if r.sls_ord_num is None or r.sls_prd_key is None:
            continue
        baskets.setdefault(r.sls_ord_num, set()).add(r.sls_prd_key.rstrip(" ").upper())
    return list(baskets.values())


def test_frequent_sets_use_more_tasks_for_more_baskets(spark, monkeypatch):
    monkeypatch.setattr(analytics, "ENTRIES_PER_TREE", 50, raising=False)
    rows = spark.createDataFrame([(["a", "b", f"c{n}"],) for n in range(200)], "items array<string>").coalesce(1)
    found = analytics.frequent_itemsets(rows, 200)
    assert found.rdd.getNumPartitions() == 13
    assert sorted((tuple(row["items"]), row["freq"]) for row in found.collect()) == [(("a",), 200), (("a", "b"), 200), (("b",), 200)]


def test_frequent_sets_match_brute_force(spark, data_root):
    raw = _sales(spark, data_root)
    min_orders = 20
    got = {tuple(r["items"]): r["orders"]
           for r in analytics.frequent_product_sets(raw, min_orders).collect()}
    baskets = _baskets_py(raw)
    counts = Counter()
    for size in range(1, 4):
        for b in baskets:
            for combo in itertools.combinations(sorted(b), size):
                counts[combo] += 1
    expected = {k: v for k, v in counts.items() if v >= min_orders}
    assert {k: v for k, v in got.items() if len(k) <= 3} == expected
    assert all(len(k) <= 3 for k in got) or max(len(k) for k in got) > 3
    for items in got:
        for sub in itertools.combinations(items, len(items) - 1):
            assert not sub or sub in got


def test_top_products_bounds(spark, data_root):
    raw = _sales(spark, data_root)
    n = raw.count()
    got = {r.product_key: r.line_estimate for r in analytics.approx_top_products(raw).collect()}
    exact = Counter(r[0].rstrip(" ").upper() for r in raw.select("sls_prd_key").collect() if r[0])
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert abs(got[key] - count) <= 0.001 * n
        if count < 0.009 * n:
            assert key not in got


def test_distinct_customer_estimates_within_tolerance(spark, data_root):
    raw = _sales(spark, data_root)
    est = {r.month: r.customers_estimate
           for r in analytics.approx_distinct_customers_monthly(raw).collect()}
    clean = silver.sales_rules(raw).where(F.col("sls_order_dt").isNotNull()
                                          & F.col("sls_cust_id").isNotNull())
    exact = {r.m: r.n for r in clean.groupBy(F.trunc("sls_order_dt", "month").alias("m"))
             .agg(F.count_distinct("sls_cust_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    errors = [abs(est[m] - exact[m]) / exact[m] for m in exact]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_are_actual_values_within_rank_error(spark, data_root):
    folder = f"{data_root}/odd"
    sales = silver.clean_sales(spark.read.parquet(f"{folder}/crm_sales_details.parquet"))
    products = silver.clean_products(spark.read.parquet(f"{folder}/crm_prd_info.parquet"))
    out = analytics.approx_amount_quantiles(sales, products).collect()
    current = {}
    for r in products.where(F.col("prd_end_dt").isNull()).select(
            F.upper(F.rtrim("prd_key")).alias("k"), "prd_line").collect():
        current.setdefault(r.k, []).append(r.prd_line)
    amounts = {}
    for r in sales.where(F.col("sls_sales").isNotNull()).select("sls_prd_key", "sls_sales").collect():
        key = r.sls_prd_key.rstrip(" ").upper() if r.sls_prd_key else None
        for line in (current.get(key, ["Unknown"]) if key is not None else ["Unknown"]):
            amounts.setdefault(line, []).append(r.sls_sales)
    for row in out:
        values = np.sort(np.array(amounts[row.prd_line]))
        n = len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            assert v in values and lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_sample_rate_is_the_same_in_every_month(spark, data_root):
    raw = _sales(spark, data_root)
    sample = analytics.sales_sample_by_month(raw, fraction=0.5, seed=3)
    other_layout = analytics.sales_sample_by_month(raw.repartition(7), fraction=0.5, seed=3)
    assert sample.exceptAll(other_layout).isEmpty() and other_layout.exceptAll(sample).isEmpty()
    whole = analytics.sales_sample_by_month(raw, fraction=1.0)
    counts = {r.order_month: r["count"] for r in sample.groupBy("order_month").count().collect()}
    for month in whole.groupBy("order_month").count().collect():
        spread = 4 * (month["count"] * 0.25) ** 0.5 + 2
        assert abs(counts.get(month.order_month, 0) - month["count"] / 2) <= spread


def test_products_without_recent_sales_are_forecast_as_zero(spark):
    # Made-up lines: one product sold this year, one only two years before.
    df = spark.createDataFrame(
        [("A", "NEW", 1, 20141215, 0, 0, 5, 5, 1), ("B", "OLD", 1, 20121215, 0, 0, 5, 5, 1)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, sls_ship_dt int, "
        "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")
    found = {(r.product_key, r.forecast_quantity) for r in analytics.demand_forecast(df).collect()}
    assert ("OLD", 0.0) in found and {key for key, _ in found} == {"NEW", "OLD"}


def test_shared_products_cost_only_their_pairs(spark):
    # Made-up orders: five orders of the same 17 products, one of two rare ones.
    rows = [(f"O{order}", f"P{item:02}") for order in range(5) for item in range(17)] + [("X", "R1"), ("X", "R2")]
    pairs = analytics.basket_product_pairs(spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string")).collect()
    assert len(pairs) == 136 and {(p.pair_orders, p.confidence_ab, round(p.support, 6)) for p in pairs} == {(5, 1.0, round(5 / 6, 6))}


def test_forecast_matches_least_squares(spark):
    # Made-up monthly quantities for one product over 12 months of history.
    rows, qty = [], [5, 7, 6, 9, 11, 10, 12, 14, 13, 15, 18, 17]
    for m, q in enumerate(qty):
        date = 20140000 + (m + 1) * 100 + 15
        rows.append(("SO%d" % m, "P-1 ", 1, date, date, date, q, q, 1))
    df = spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string, sls_cust_id long, "
                                     "sls_order_dt int, sls_ship_dt int, sls_due_dt int, "
                                     "sls_sales int, sls_quantity int, sls_price int")
    out = analytics.demand_forecast(df).orderBy("forecast_month").collect()
    slope, intercept = np.polyfit(np.arange(12), qty, 1)
    assert [r.product_key for r in out] == ["P-1"] * 3
    for h, r in enumerate(out, start=1):
        assert abs(r.forecast_quantity - (intercept + slope * (11 + h))) < 1e-9


def test_segments_cover_each_buying_customer_once(spark, data_root):
    raw = _sales(spark, data_root)
    seg = analytics.customer_segments(raw)
    assert seg.count() == seg.select("customer_id").distinct().count()
    scores = seg.agg(F.min("r_score"), F.max("r_score"), F.min("f_score"), F.max("m_score")).first()
    assert scores[0] >= 1 and scores[1] <= 5 and scores[2] >= 1 and scores[3] <= 5


def test_recommendations_beat_random_on_held_out_purchases(spark, data_root):
    raw = _sales(spark, data_root).where(F.col("sls_cust_id").isNotNull()
                                         & F.col("sls_prd_key").isNotNull())
    key = F.upper(F.rtrim("sls_prd_key"))
    pairs = raw.select(F.col("sls_cust_id").alias("c"), key.alias("p")).distinct()
    # Hold out, per customer with at least three products, the product with the
    # greatest hash; train on every line of the other products.
    ranked = pairs.withColumn("h", F.xxhash64("c", "p")).withColumn(
        "n", F.count("*").over(__import__("pyspark.sql").sql.Window.partitionBy("c")))
    held = ranked.where(F.col("n") >= 3).groupBy("c").agg(F.max_by("p", "h").alias("p"))
    train = raw.join(held, (F.col("sls_cust_id") == F.col("c")) & (key == F.col("p")),
                     "left_anti")
    recs = analytics.product_recommendations(train, k=5, max_iter=5)
    bought = {(r.c, r.p) for r in train.select(F.col("sls_cust_id").alias("c"),
                                               key.alias("p")).distinct().collect()}
    got = recs.collect()
    assert all((r.customer_id, r.product_key) not in bought for r in got)
    per_customer = Counter(r.customer_id for r in got)
    assert max(per_customer.values()) <= 5
    hits = {(r.customer_id, r.product_key) for r in got}
    held_rows = held.collect()
    hit_rate = sum((r.c, r.p) in hits for r in held_rows) / len(held_rows)
    n_items = pairs.select("p").distinct().count()
    assert hit_rate > 2 * 5 / n_items
