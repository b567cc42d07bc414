"""Business reports over the star schema and the clean order lines.

Aggregations reduce rows map-side before shuffling.  Windows are only used
over already-aggregated rows whose group size is bounded (days or months of
one customer, products of one category after a per-task top-k), never over a
whole hot group of raw lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import month_start, months_between_starts, whole_years
from tessera.functions.text import key_norm
from tessera.operators.ordering import carried_forward, neighbours_in_group, with_positions
from tessera.plans.silver import sales_rules


def _sum0(c: str | Column) -> Column:
    """Sum of the non-NULL values as bigint, 0 when there are none."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col.cast("long")), F.lit(0)).cast("long")


def report_sales_monthly(fact: DataFrame) -> DataFrame:
    """Per order month: amount, quantity, distinct orders and customers."""
    return fact.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        _sum0("sales_amount").alias("total_amount"),
        _sum0("quantity").alias("total_quantity"),
        F.count_distinct("order_number").alias("order_count"),
        F.count_distinct("customer_key").alias("customer_count"))


def report_customers(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Per dimension customer: orders, amount, quantity, first and last order date."""
    per_key = fact.where(F.col("customer_key").isNotNull()).groupBy(
        F.col("customer_key").alias("_ck")).agg(
        F.count_distinct("order_number").alias("order_count"),
        _sum0("sales_amount").alias("total_amount"),
        _sum0("quantity").alias("total_quantity"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    joined = customers.join(per_key, F.col("customer_key") == F.col("_ck"), "left")
    return joined.select(
        "customer_key", "customer_id", "customer_number", "country",
        F.coalesce(F.col("order_count"), F.lit(0)).cast("long").alias("order_count"),
        F.coalesce(F.col("total_amount"), F.lit(0)).cast("long").alias("total_amount"),
        F.coalesce(F.col("total_quantity"), F.lit(0)).cast("long").alias("total_quantity"),
        "first_order_date", "last_order_date")


def pareto(fact: DataFrame, key: str, share: float = 0.8) -> DataFrame:
    """Rank ``key`` values by total amount with cumulative share and the top-share flag.

    Ranking and the running sum are computed in parallel over range
    partitions (``with_positions``); only one scalar, the first rank that
    reaches ``share``, goes through the Spark driver.
    """
    totals = fact.where(F.col(key).isNotNull()).groupBy(key).agg(
        _sum0("sales_amount").alias("total_amount"))
    ranked = with_positions(
        totals, [F.col("total_amount").desc(), F.col(key).asc()], "rank",
        running_sums={"running": F.col("total_amount")}, label=f"pareto-{key}",
        with_totals=True)
    ranked = ranked.withColumn(
        "cumulative_share",
        F.when(F.col("running_total") != 0,
               F.col("running").cast("double") / F.col("running_total").cast("double")))
    first = ranked.where(F.col("cumulative_share") >= share).agg(F.min("rank")).first()[0]
    flag = F.lit(False) if first is None else (F.col("rank") <= F.lit(first))
    return ranked.select(key, "total_amount", F.col("rank").cast("long"), "cumulative_share",
                         flag.alias("in_top_80"))


def _with_blank_line(flat: DataFrame, *columns: str) -> DataFrame:
    """The columns with ``_line`` = 1, and a row of NULLs with 0, so that totals have a row to start from."""
    lines = flat.select(*columns, F.lit(1).cast("long").alias("_line"))
    blank = flat.sparkSession.range(1).select(
        *(F.lit(None).cast(lines.schema[c].dataType).alias(c) for c in columns), F.lit(0).cast("long").alias("_line"))
    return lines.unionByName(blank)


def category_rollup(flat: DataFrame) -> DataFrame:
    """Revenue and quantity per (category, subcategory), per category, and in total.

    The total is there even without sales.
    """
    agg = _with_blank_line(flat, "category", "subcategory", "sales_amount", "quantity") \
        .rollup("category", "subcategory").agg(
            F.grouping_id().alias("_g"),
            _sum0("sales_amount").alias("revenue"),
            _sum0("quantity").alias("quantity"),
            F.sum("_line").alias("line_count")).where((F.col("line_count") > 0) | (F.col("_g") == 3))
    level = (F.when(F.col("_g") == 0, F.lit("subcategory"))
             .when(F.col("_g") == 1, F.lit("category")).otherwise(F.lit("total")))
    return agg.select(level.alias("level"), "category", "subcategory", "revenue", "quantity",
                      "line_count")


def country_gender_cube(flat: DataFrame) -> DataFrame:
    """Revenue, customers and lines over every (country, gender) grouping.

    The total is there even without sales.
    """
    agg = _with_blank_line(flat, "country", "gender", "sales_amount", "customer_id") \
        .cube("country", "gender").agg(
            F.grouping("country").alias("_gc"), F.grouping("gender").alias("_gg"),
            _sum0("sales_amount").alias("revenue"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("_line").alias("line_count")) \
        .where((F.col("line_count") > 0) | (F.col("_gc") + F.col("_gg") == 2))
    return agg.select("country", "gender", (F.col("_gc") == 1).alias("country_all"),
                      (F.col("_gg") == 1).alias("gender_all"), "revenue",
                      F.col("customers").cast("long"), "line_count")


def order_totals(raw_sales: DataFrame) -> DataFrame:
    """Per order number: lines, amount, quantity, earliest order date, customers named."""
    clean = sales_rules(raw_sales)
    return clean.groupBy("sls_ord_num").agg(
        F.count(F.lit(1)).alias("line_count"),
        _sum0("sls_sales").alias("total_amount"),
        _sum0("sls_quantity").alias("total_quantity"),
        F.min("sls_order_dt").alias("order_date"),
        F.count_distinct("sls_cust_id").alias("customer_ids"))


def shipping_lead_time(raw_sales: DataFrame) -> DataFrame:
    """Per order month: days from order to shipment and the share shipped late."""
    clean = sales_rules(raw_sales).where(
        F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
    days = F.datediff(F.col("sls_ship_dt"), F.col("sls_order_dt"))
    with_due = F.col("sls_due_dt").isNotNull()
    late = with_due & (F.col("sls_ship_dt") > F.col("sls_due_dt"))
    agg = clean.groupBy(month_start(F.col("sls_order_dt")).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(days).alias("avg_days"),
        F.min(days).cast("int").alias("min_days"),
        F.max(days).cast("int").alias("max_days"),
        F.count_if(late).alias("_late"), F.count_if(with_due).alias("_due"))
    return agg.select("month", "lines", "avg_days", "min_days", "max_days",
                      F.when(F.col("_due") > 0, F.col("_late") / F.col("_due"))
                      .alias("late_share"))


AGE_BANDS = [(25, "under 25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]
OLDEST_BAND = "65+"
DEFAULT_AGE_DATE = dt.date(2015, 1, 1)


def age_band(birth: Column, as_of: dt.date) -> Column:
    age = whole_years(birth, F.lit(as_of))
    out = F.when(birth.isNull(), F.lit("unknown"))
    for upper, name in AGE_BANDS:
        out = out.when(age < upper, F.lit(name))
    return out.otherwise(F.lit(OLDEST_BAND))


def customer_age_bands(flat: DataFrame, as_of: dt.date = DEFAULT_AGE_DATE) -> DataFrame:
    """Customers, revenue and lines per age band on ``as_of``."""
    return flat.groupBy(age_band(F.col("birth_date"), as_of).alias("band")).agg(
        F.count_distinct("customer_id").alias("customers"),
        _sum0("sales_amount").alias("revenue"),
        F.count(F.lit(1)).alias("line_count"))


def running_customer_revenue(fact: DataFrame) -> DataFrame:
    """Each fact row with its customer's cumulative amount up to its order date.

    Lines are first reduced to one row per customer and day, so the window
    over a customer holds at most one row per calendar day, however many lines
    a hot customer has.
    """
    rows = fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    daily = rows.groupBy("customer_key", "order_date").agg(
        F.sum(F.col("sales_amount").cast("long")).alias("_day"))
    w = Window.partitionBy("customer_key").orderBy("order_date")
    running = daily.select(
        F.col("customer_key").alias("_ck"), F.col("order_date").alias("_od"),
        F.coalesce(F.sum("_day").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
        .cast("long").alias("running_amount"),
        F.row_number().over(w).cast("int").alias("order_rank"))
    joined = rows.join(running, (F.col("customer_key") == F.col("_ck"))
                       & (F.col("order_date") == F.col("_od")))
    return joined.select("customer_key", "order_number", "order_date", "sales_amount",
                         "running_amount", "order_rank")


def monthly_revenue_growth(fact: DataFrame) -> DataFrame:
    """Revenue per calendar month (gaps filled with 0), previous month and growth."""
    dated = fact.where(F.col("order_date").isNotNull()).select(
        month_start(F.col("order_date")).alias("month"), "sales_amount")
    monthly = dated.groupBy("month").agg(_sum0("sales_amount").alias("revenue"))
    calendar = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = calendar.join(monthly, "month", "left").select(
        "month", F.coalesce(F.col("revenue"), F.lit(0)).cast("long").alias("revenue"))
    # One row per calendar month: the ordered window is bounded by the span.
    w = Window.orderBy("month")
    prev = F.lag("revenue").over(w)
    return filled.select(
        "month", "revenue", prev.alias("previous_revenue"),
        F.when(prev.isNotNull() & (prev != 0), F.col("revenue") / prev - 1).alias("growth"))


def _customer_months(fact: DataFrame) -> DataFrame:
    rows = fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    return rows.groupBy("customer_key", month_start(F.col("order_date")).alias("month")).agg(
        F.sum(F.col("sales_amount").cast("long")).alias("amount"))


def _first_months(customer_months: DataFrame) -> DataFrame:
    return customer_months.groupBy("customer_key").agg(F.min("month").alias("cohort_month"))


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Per first-order month cohort and month offset: active customers and retention."""
    cm = _customer_months(fact)
    cohorts = _first_months(cm)
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (cm.join(cohorts, "customer_key")
              .groupBy("cohort_month",
                       months_between_starts(F.col("month"), F.col("cohort_month"))
                       .alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def new_vs_returning_customers(fact: DataFrame) -> DataFrame:
    """Per order month: new and returning buying customers and their revenue."""
    cm = _customer_months(fact)
    tagged = cm.join(_first_months(cm), "customer_key").withColumn(
        "is_new", F.col("month") == F.col("cohort_month"))
    return tagged.groupBy("month").agg(
        F.count_if(F.col("is_new")).alias("new_customers"),
        F.count_if(~F.col("is_new")).alias("returning_customers"),
        _sum0(F.when(F.col("is_new"), F.col("amount"))).alias("new_revenue"),
        _sum0(F.when(~F.col("is_new"), F.col("amount"))).alias("returning_revenue"))


def top_n_per_group(flat: DataFrame, group: str, item: str, n: int) -> DataFrame:
    """Top ``n`` items by revenue in each group, ties by item ascending.

    The rank filter lets Spark cut each group to ``n`` rows inside every task
    before the shuffle (a partial window group limit), so a huge group never
    reaches one task whole.
    """
    revenue = flat.where(F.col(item).isNotNull()).groupBy(group, item).agg(
        _sum0("sales_amount").alias("revenue"))
    w = Window.partitionBy(group).orderBy(F.col("revenue").desc(), F.col(item).asc())
    return (revenue.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select(group, item, "revenue", F.col("rank").cast("int")))


def sales_product_asof(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each clean line with the product version valid on its order date.

    A range join, bucketed by month: every version is listed under each order
    month its validity covers (open versions up to the last order month), and
    lines join on (normalised short key, order month) before the exact range
    check.  A line therefore meets only the versions valid in its month, not
    a key's whole history; lines without a version keep NULLs.

    The listing has many times the rows of the product table, which Spark's
    size estimate doesn't see. So both sides are sorted, and the listing is
    never gathered on the driver to be sent to every executor.
    """
    od = F.col("sls_order_dt")
    last = sales.agg(F.max(month_start(od))).first()[0]
    versions = products.select(
        key_norm(F.col("prd_key")).alias("_vk"), "prd_id",
        F.col("prd_cost").alias("version_cost"), F.col("prd_start_dt").alias("version_start"),
        F.col("prd_end_dt").alias("_vend"))
    if last is None:
        months = versions.withColumn("_vm", F.lit(None).cast("date")).limit(0)
    else:
        first_month = month_start(F.col("version_start"))
        last_month = F.least(F.coalesce(month_start(F.col("_vend")), F.lit(last)), F.lit(last))
        # Versions that can match some line: a start, an end not before the
        # start, and a start not after the last order month.
        usable = (F.col("version_start").isNotNull()
                  & (F.col("_vend").isNull() | (F.col("_vend") >= F.col("version_start")))
                  & (first_month <= F.lit(last)))
        months = versions.where(usable).withColumn(
            "_vm", F.explode(F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))))
    cond = ((key_norm(F.col("sls_prd_key")) == F.col("_vk"))
            & (month_start(od) == F.col("_vm"))
            & (F.col("version_start") <= od)
            & (F.col("_vend").isNull() | (F.col("_vend") >= od)))
    return sales.join(months.hint("merge"), cond, "left").select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", od.alias("order_date"), "sls_sales",
        "sls_quantity", "prd_id", "version_cost", "version_start")


def product_cost_history(raw_products: DataFrame) -> DataFrame:
    """Per version: previous version's cost, the change, and the version number.

    Versions of a raw key (normalised) are ordered by raw start, then id; the
    neighbours come from global positions, so no key is held by one task.
    """
    cost = F.coalesce(F.col("prd_cost"), F.lit(0)).cast("int")
    versions = raw_products.select("prd_id", "prd_key", "prd_start_dt", cost.alias("prd_cost"))
    order = [F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first()]
    linked = neighbours_in_group(versions, key_norm(F.col("prd_key")), order, "prd_cost",
                                 lag="previous_cost", rank="version_no", label="cost-history")
    return linked.select(
        "prd_id", F.substring(F.col("prd_key"), 7, 1 << 30).alias("prd_key"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"), "prd_cost",
        F.col("previous_cost").cast("int").alias("previous_cost"),
        (F.col("prd_cost") - F.col("previous_cost")).cast("int").alias("cost_change"),
        "version_no")


def report_product_margin(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost and margin per product key and order month, at the cost that was valid on each order date.

    ``sales`` are clean lines and ``products`` clean versions. A line's version
    is the last with its key that started by the order date, of tied starts the
    one with the highest id. Lines without a version, an amount or a quantity
    are only counted. Lines are summed per key and day, sorted together with the
    versions, and each day gets the cost that was last carried past it.
    """
    full = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    days = sales.groupBy(key_norm(F.col("sls_prd_key")).alias("product_key"), F.col("sls_order_dt").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(full).alias("full"),
        _sum0(F.when(full, F.col("sls_sales"))).alias("revenue"), _sum0(F.when(full, F.col("sls_quantity"))).alias("units"))
    starts = products.select(key_norm(F.col("prd_key")).alias("product_key"), F.col("prd_start_dt").alias("day"),
                             F.col("prd_id").alias("version"), F.col("prd_cost").cast("long").alias("new_cost"))
    both = days.unionByName(starts, allowMissingColumns=True).where("product_key is not null and day is not null")
    # On one day versions come first, by id, then the lines, which have none.
    costed = carried_forward(both, F.col("product_key"), [F.col("day"), F.col("version").asc_nulls_last()], F.col("new_cost"), "cost") \
        .where("lines is not null")
    known = F.col("cost").isNotNull()
    sums = costed.groupBy("product_key", F.trunc("day", "month").alias("month")).agg(
        _sum0(F.when(known, F.col("revenue"))).alias("revenue"), _sum0(F.col("units") * F.col("cost")).alias("cost"),
        _sum0(F.col("lines") - F.when(known, F.col("full")).otherwise(0)).alias("uncosted_lines"))
    return sums.select("product_key", "month", "revenue", "cost", (F.col("revenue") - F.col("cost")).alias("margin"), "uncosted_lines")
