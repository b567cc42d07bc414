"""Analytics over the order lines: sketches, samples, baskets, anomalies, segments, forecasts.

Everything is expressed with built-in aggregates or Spark ML estimators, so
the work is distributed: sketches (HyperLogLog++, quantile summaries) merge
partial results from every task, and frequent itemsets are mined with
parallel FP-growth, which never enumerates the item pairs of a basket.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import month_start, months_between_starts
from tessera.functions.text import key_norm
from tessera.operators.history import current_versions
from tessera.plans.silver import sales_rules
from tessera.session import materialize


def _clean(raw_sales: DataFrame) -> DataFrame:
    return sales_rules(raw_sales)


# Sketches -------------------------------------------------------------------

DISTINCT_RSD = 0.01  # relative standard deviation of the HyperLogLog++ estimate
QUANTILE_ACCURACY = 10_000  # rank error at most n / accuracy


def approx_distinct_customers_monthly(raw_sales: DataFrame) -> DataFrame:
    """Estimated distinct buying customers per order month (HyperLogLog++)."""
    clean = _clean(raw_sales).where(F.col("sls_order_dt").isNotNull()
                                    & F.col("sls_cust_id").isNotNull())
    return clean.groupBy(month_start(F.col("sls_order_dt")).alias("month")).agg(
        F.approx_count_distinct("sls_cust_id", rsd=DISTINCT_RSD).cast("double")
        .alias("customers_estimate"))


def approx_amount_quantiles(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Approximate median, p90 and p99 of line amounts per product line.

    Lines take the line of their current product version (matched on the
    normalised short key); lines without one count as 'Unknown'.
    """
    lines = current_versions(products, "prd_end_dt").select(
        key_norm(F.col("prd_key")).alias("_pk"), F.col("prd_line").alias("_line"))
    amounts = (sales.where(F.col("sls_sales").isNotNull())
               .join(lines, key_norm(F.col("sls_prd_key")) == F.col("_pk"), "left")
               .select(F.coalesce(F.col("_line"), F.lit("Unknown")).alias("prd_line"),
                       "sls_sales"))
    q = F.percentile_approx("sls_sales", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = amounts.groupBy("prd_line").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return agg.select("prd_line", "lines", F.col("_q")[0].cast("int").alias("p50"),
                      F.col("_q")[1].cast("int").alias("p90"),
                      F.col("_q")[2].cast("int").alias("p99"))


HEAVY_HITTER_SHARE = 0.01


def approx_top_products(raw_sales: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line counts.

    Counts are exact: each task pre-aggregates its lines per product, so the
    shuffle carries one row per product and task whatever the skew, and the
    threshold needs the total line count (one scalar).
    """
    total = raw_sales.count()
    counts = (raw_sales.select(key_norm(F.col("sls_prd_key")).alias("product_key"))
              .where(F.col("product_key").isNotNull())
              .groupBy("product_key").agg(F.count(F.lit(1)).alias("line_estimate")))
    return counts.where(F.col("line_estimate") >= F.lit(share * total))


# Sampling -------------------------------------------------------------------

DEFAULT_SAMPLE_FRACTION = 0.1


def sales_sample_by_month(raw_sales: DataFrame, fraction: float = DEFAULT_SAMPLE_FRACTION,
                          seed: int = 42) -> DataFrame:
    """Clean order lines sampled with the same probability in every order month.

    A line is kept if the hash of its values and the seed falls into the
    fraction, so the sample is the same however the table is stored, and every
    month, including that of unparsable dates, is sampled at the same rate.
    """
    clean = _clean(raw_sales)
    drawn = F.pmod(F.xxhash64(F.lit(seed), *clean.columns), F.lit(1_000_000)) < F.lit(fraction * 1_000_000)
    return clean.where(drawn).withColumn("order_month", month_start(F.col("sls_order_dt")))


# Baskets --------------------------------------------------------------------

def _basket_lines(raw_sales: DataFrame) -> DataFrame:
    """Distinct order numbers and normalised product keys (NULLs ignored)."""
    return raw_sales.select(F.col("sls_ord_num"), key_norm(F.col("sls_prd_key")).alias("item")) \
        .where(F.col("sls_ord_num").isNotNull() & F.col("item").isNotNull()).distinct()


def baskets(raw_sales: DataFrame) -> DataFrame:
    """One row per order: its distinct normalised product keys (NULLs ignored)."""
    return _basket_lines(raw_sales).groupBy("sls_ord_num").agg(F.array_sort(F.collect_list("item")).alias("items"))


#: Basket entries for which one task builds its tree of shared item sequences.
ENTRIES_PER_TREE = 100_000


def frequent_itemsets(basket_rows: DataFrame, min_orders: int) -> DataFrame:
    """Every item set contained in at least ``min_orders`` baskets (parallel FP-growth).

    Tasks hold trees of their baskets in memory, so the number of tasks grows
    with the baskets, which are stored once for the passes over them.
    """
    stored = materialize(basket_rows.select("items"), "baskets")
    n, entries = stored.agg(F.count(F.lit(1)), F.sum(F.size("items"))).first()
    if n == 0:
        return basket_rows.sparkSession.createDataFrame([], "items array<string>, freq long")
    # FP-growth keeps sets with count >= ceil(minSupport * n); half an order
    # below the threshold makes that bound exactly min_orders.
    support = max(min_orders - 0.5, 0.0) / n
    trees = entries // ENTRIES_PER_TREE + 1
    model = FPGrowth(itemsCol="items", minSupport=support, numPartitions=trees).fit(stored.repartition(trees))
    return model.freqItemsets.where(F.col("freq") >= min_orders).select(
        F.array_sort("items").alias("items"), F.col("freq").cast("long").alias("freq"))


def frequent_product_sets(raw_sales: DataFrame, min_orders: int = 20) -> DataFrame:
    """Product sets bought together in at least ``min_orders`` orders, any size."""
    sets = frequent_itemsets(baskets(raw_sales), min_orders)
    return sets.select("items", F.size("items").cast("int").alias("size"),
                       F.col("freq").alias("orders"))


def basket_product_pairs(raw_sales: DataFrame, min_orders: int = 5) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders, with support
    and confidence in both directions.

    A pair is no more frequent than its rarer product, so rare products are
    left out before the lines of an order are joined with each other.
    """
    lines = _basket_lines(raw_sales)
    frequent = lines.groupBy("item").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    kept = lines.join(frequent, "item")
    a = kept.select("sls_ord_num", F.col("item").alias("product_a"), F.col("orders").alias("_na"))
    c = kept.select("sls_ord_num", F.col("item").alias("product_b"), F.col("orders").alias("_nb"))
    joined = (a.join(c, "sls_ord_num").where(F.col("product_a") < F.col("product_b"))
              .groupBy("product_a", "product_b")
              .agg(F.count(F.lit(1)).alias("pair_orders"), F.first("_na").alias("_na"), F.first("_nb").alias("_nb"))
              .where(F.col("pair_orders") >= min_orders))
    n = lines.select("sls_ord_num").distinct().count()
    return joined.select(
        "product_a", "product_b", "pair_orders",
        (F.col("pair_orders") / F.lit(float(n))).alias("support"),
        (F.col("pair_orders") / F.col("_na")).alias("confidence_ab"),
        (F.col("pair_orders") / F.col("_nb")).alias("confidence_ba"))


# Anomalies ------------------------------------------------------------------

ANOMALY_FACTOR = 10


def lower_median(c: str) -> Column:
    """Value at position ceil(k/2) of the k sorted values (exact)."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})")


def sales_amount_anomalies(raw_sales: DataFrame, factor: int = ANOMALY_FACTOR) -> DataFrame:
    """Lines whose amount exceeds ``factor`` times the product's lower median amount."""
    clean = _clean(raw_sales).withColumn("_pk", key_norm(F.col("sls_prd_key")))
    medians = (clean.where(F.col("_pk").isNotNull() & (F.col("sls_sales") > 0))
               .groupBy(F.col("_pk").alias("_mk"))
               .agg(lower_median("sls_sales").cast("int").alias("median_amount")))
    joined = clean.join(medians, F.col("_pk") == F.col("_mk"))
    return joined.where(F.col("sls_sales") > F.lit(factor) * F.col("median_amount").cast("long")).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_sales", "median_amount",
        (F.col("sls_sales") / F.col("median_amount")).alias("ratio"))


# Segments -------------------------------------------------------------------

SEGMENT_QUANTILES = [0.2, 0.4, 0.6, 0.8]


def _score(c: Column, cuts: list[float], higher_is_better: bool = True) -> Column:
    """1..5 by the quintile cuts of the column."""
    score = F.lit(1)
    for cut in cuts:
        score = score + F.when(c > F.lit(cut), 1).otherwise(0)
    return score if higher_is_better else F.lit(6) - score


def customer_segments(raw_sales: DataFrame) -> DataFrame:
    """Recency, frequency and monetary (RFM) scores and a segment per buying customer.

    Scores are quintiles over all buying customers; the cut points come from
    one approximate-quantile aggregate.  Recency is measured in days before
    the day after the latest order in the data.
    """
    clean = _clean(raw_sales).where(F.col("sls_cust_id").isNotNull()
                                    & F.col("sls_order_dt").isNotNull())
    per_customer = clean.groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.max("sls_order_dt").alias("last_order_date"),
        F.count_distinct("sls_ord_num").alias("frequency"),
        F.coalesce(F.sum(F.col("sls_sales").cast("long")), F.lit(0)).alias("monetary"))
    stats = per_customer.agg(
        F.date_add(F.max("last_order_date"), 1).alias("ref"),
        F.percentile_approx("frequency", SEGMENT_QUANTILES, QUANTILE_ACCURACY).alias("fq"),
        F.percentile_approx("monetary", SEGMENT_QUANTILES, QUANTILE_ACCURACY).alias("mq")).first()
    if stats is None or stats["ref"] is None:
        return per_customer.limit(0)
    recency = F.datediff(F.lit(stats["ref"]), F.col("last_order_date"))
    rq = per_customer.select(recency.alias("r")).agg(
        F.percentile_approx("r", SEGMENT_QUANTILES, QUANTILE_ACCURACY)).first()[0]
    scored = per_customer.select(
        "customer_id", recency.alias("recency_days"), "frequency", "monetary",
        _score(recency, [float(x) for x in rq], higher_is_better=False).alias("r_score"),
        _score(F.col("frequency"), [float(x) for x in stats["fq"]]).alias("f_score"),
        _score(F.col("monetary"), [float(x) for x in stats["mq"]]).alias("m_score"))
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (F.when((r >= 4) & (f >= 4) & (m >= 4), "champions")
               .when((r >= 3) & (f >= 4), "loyal")
               .when((r >= 4) & (f <= 2), "new")
               .when((r <= 2) & (f >= 3), "at risk")
               .when((r <= 2) & (f <= 2), "hibernating")
               .otherwise("promising"))
    return scored.withColumn("segment", segment)


# Forecast -------------------------------------------------------------------

FORECAST_HISTORY_MONTHS = 12
FORECAST_HORIZON_MONTHS = 3


def demand_forecast(raw_sales: DataFrame, history: int = FORECAST_HISTORY_MONTHS,
                    horizon: int = FORECAST_HORIZON_MONTHS) -> DataFrame:
    """Quantity forecast per product for the months after the latest order month.

    A least-squares linear trend is fitted to each product's monthly quantity
    over the last ``history`` months (months without sales count as 0) and
    extended ``horizon`` months ahead, floored at 0.  Because months without
    sales contribute only to sums that are the same for every product, the fit
    needs just two sums per product: one aggregation, no per-product series.
    """
    clean = _clean(raw_sales).where(F.col("sls_order_dt").isNotNull()
                                    & F.col("sls_prd_key").isNotNull())
    last = clean.agg(F.max(month_start(F.col("sls_order_dt")))).first()[0]
    if last is None:
        return clean.sparkSession.createDataFrame(
            [], "product_key string, forecast_month date, forecast_quantity double, "
                "level double, trend double")
    t = (F.lit(history - 1) - months_between_starts(F.lit(last),
                                                    month_start(F.col("sls_order_dt"))))
    # Lines from before the history count as nothing sold, so that their products are forecast too.
    recent = F.coalesce(t >= 0, F.lit(False))
    window = clean.select(key_norm(F.col("sls_prd_key")).alias("product_key"),
                          F.when(recent, t).otherwise(0).alias("t"),
                          F.when(recent, F.coalesce(F.col("sls_quantity"), F.lit(0))).otherwise(0).alias("q"))
    n = float(history)
    sum_t = n * (n - 1) / 2
    sum_tt = (n - 1) * n * (2 * n - 1) / 6
    sums = window.groupBy("product_key").agg(
        F.sum(F.col("q").cast("double")).alias("sy"),
        F.sum(F.col("q").cast("double") * F.col("t")).alias("sty"))
    denom = n * sum_tt - sum_t * sum_t
    trend = (F.lit(n) * F.col("sty") - F.lit(sum_t) * F.col("sy")) / F.lit(denom) \
        if denom else F.lit(0.0)
    fitted = sums.select("product_key", trend.alias("trend"), "sy")
    fitted = fitted.withColumn("level", (F.col("sy") - F.col("trend") * F.lit(sum_t)) / F.lit(n))
    ahead = fitted.select("product_key", "level", "trend",
                          F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return ahead.select(
        "product_key",
        F.add_months(F.lit(last), F.col("h")).alias("forecast_month"),
        F.greatest(F.lit(0.0), F.col("level") + F.col("trend") * (F.lit(history - 1) + F.col("h")))
        .alias("forecast_quantity"),
        "level", "trend")


# Recommendations ------------------------------------------------------------

RECOMMENDATIONS_PER_CUSTOMER = 5


def product_recommendations(raw_sales: DataFrame, k: int = RECOMMENDATIONS_PER_CUSTOMER,
                            rank: int = 16, max_iter: int = 10, seed: int = 42) -> DataFrame:
    """Top-``k`` products each customer has not bought, from implicit-feedback ALS.

    Preferences are the number of distinct orders in which a customer bought
    a product.  Customers and products get dense integer ids from the
    parallel position operator.  The best products are found exactly, without
    scoring those that can't be among them (see ``tessera.operators.top_scores``).
    """
    from pyspark.ml.recommendation import ALS

    from tessera.operators.ordering import with_positions
    from tessera.operators.top_scores import top_scores

    clean = _clean(raw_sales).select(
        F.col("sls_cust_id").alias("customer_id"),
        key_norm(F.col("sls_prd_key")).alias("product_key"), "sls_ord_num").where(
        F.col("customer_id").isNotNull() & F.col("product_key").isNotNull())
    prefs = clean.groupBy("customer_id", "product_key").agg(
        F.count_distinct("sls_ord_num").cast("float").alias("orders"))
    users = with_positions(prefs.select("customer_id").distinct(), [F.col("customer_id")],
                           "u", label="als-users")
    items = with_positions(prefs.select("product_key").distinct(), [F.col("product_key")],
                           "i", label="als-items")
    ratings = materialize(prefs.join(users, "customer_id").join(items, "product_key")
                          .select(F.col("u").cast("int"), F.col("i").cast("int"), "orders"), "ratings")
    als = ALS(userCol="u", itemCol="i", ratingCol="orders", implicitPrefs=True, rank=rank,
              maxIter=max_iter, regParam=0.05, alpha=10.0, seed=seed,
              coldStartStrategy="drop", nonnegative=True)
    model = als.fit(ratings)
    bought = ratings.groupBy(F.col("u").alias("id")).agg(F.collect_list("i").alias("excluded"))
    top = top_scores(model.userFactors.join(bought, "id"), model.itemFactors, k)
    return (top.join(users, F.col("user") == F.col("u")).join(items, F.col("item") == F.col("i"))
            .select("customer_id", "product_key", F.col("rank").cast("int"),
                    F.col("score").cast("double")))
