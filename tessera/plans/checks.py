"""Data-quality checks: integrity, conformance and source profiles.

Each check is an aggregation or an anti/left join over whole tables; groups
are reduced map-side before any shuffle, so a hot key costs no more than
others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import text
from tessera.functions.dates import compact_date_class
from tessera.operators.joins import count_matches, orphans
from tessera.plans.silver import sales_rules
from tessera.schemas import SALES_COLUMNS


def orphan_facts(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose ``key`` is NULL or has no dimension row (empty = key holds)."""
    return orphans(fact, dim, key)


def gender_reconciliation(enriched: DataFrame) -> DataFrame:
    """Distinct (CRM gender, ERP gender, merged gender), sorted by the first two."""
    return (enriched.select("cst_gndr", "gen",
                            text.merged_gender(F.col("cst_gndr"), F.col("gen")).alias("new_gen"))
            .distinct()
            .orderBy(F.col("cst_gndr").asc_nulls_first(), F.col("gen").asc_nulls_first()))


def dimension_key_check(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Natural keys of the dimensions that are NULL or held by several rows."""
    def bad_keys(dim: DataFrame, name: str, key) -> DataFrame:
        return (dim.groupBy(key.alias("natural_key")).agg(F.count(F.lit(1)).alias("row_count"))
                .where(F.col("natural_key").isNull() | (F.col("row_count") > 1))
                .select(F.lit(name).alias("dimension"), "natural_key", "row_count"))
    return bad_keys(customers, "dim_customers", F.col("customer_id").cast("string")).unionByName(
        bad_keys(products, "dim_products", text.key_norm(F.col("product_number"))))


def measure_repair_summary(raw_sales: DataFrame) -> DataFrame:
    """How many lines each amount, price and date repair changed (one pass)."""
    clean = sales_rules(raw_sales.select(
        *SALES_COLUMNS,
        *[F.col(c).alias(f"raw_{c}") for c in
          ("sls_sales", "sls_price", "sls_order_dt", "sls_ship_dt", "sls_due_dt")]),
        extra=("raw_sls_sales", "raw_sls_price", "raw_sls_order_dt", "raw_sls_ship_dt",
               "raw_sls_due_dt"))
    rules = {
        "amount_repaired": ~F.col("sls_sales").eqNullSafe(F.col("raw_sls_sales")),
        "price_repaired": ~F.col("sls_price").eqNullSafe(F.col("raw_sls_price")),
        "order_date_nulled": F.col("raw_sls_order_dt").isNotNull() & F.col("sls_order_dt").isNull(),
        "ship_date_nulled": F.col("raw_sls_ship_dt").isNotNull() & F.col("sls_ship_dt").isNull(),
        "due_date_nulled": F.col("raw_sls_due_dt").isNotNull() & F.col("sls_due_dt").isNull(),
    }
    counts = clean.agg(F.count(F.lit(1)).alias("rows_total"),
                       *[F.count_if(cond).alias(name) for name, cond in rules.items()])
    stacked = ", ".join(f"'{name}', `{name}`" for name in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stacked}) AS (rule, rows_affected)",
                             "rows_total") \
        .select("rule", F.col("rows_affected").cast("long"), F.col("rows_total").cast("long"))


DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
DATE_CLASSES = ("null", "zero", "bad_length", "impossible", "valid")


def sales_date_quality(raw_sales: DataFrame) -> DataFrame:
    """Per compact date column: counts of missing, zero, malformed, impossible, valid."""
    aggs = [F.count(F.lit(1)).alias("total_count")]
    for c in DATE_COLUMNS:
        cls = compact_date_class(F.col(c))
        aggs += [F.count_if(cls == k).alias(f"{c}__{k}") for k in DATE_CLASSES]
    counts = raw_sales.agg(*aggs)
    parts = []
    for c in DATE_COLUMNS:
        parts.append(f"'{c}', total_count, " + ", ".join(f"`{c}__{k}`" for k in DATE_CLASSES))
    names = ", ".join(["column_name", "total_count"] + [f"{k}_count" for k in DATE_CLASSES])
    out = counts.selectExpr(f"stack({len(DATE_COLUMNS)}, {', '.join(parts)}) AS ({names})")
    return out.select("column_name", *[F.col(c).cast("long") for c in out.columns[1:]])


def date_order_violations(raw_sales: DataFrame) -> DataFrame:
    """Clean lines shipped before ordered, due before ordered or shipped after due."""
    clean = sales_rules(raw_sales)
    o, s, d = F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt")
    flagged = clean.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
        F.coalesce(s < o, F.lit(False)).alias("ship_before_order"),
        F.coalesce(d < o, F.lit(False)).alias("due_before_order"),
        F.coalesce(s > d, F.lit(False)).alias("shipped_late"))
    return flagged.where(F.col("ship_before_order") | F.col("due_before_order")
                         | F.col("shipped_late"))


def code_value_profile(customers: DataFrame, products: DataFrame, demographics: DataFrame,
                       locations: DataFrame) -> DataFrame:
    """Each raw code value of the coded columns, its standard value and row count."""
    profiled = [
        ("crm_cust_info.cst_marital_status", customers, "cst_marital_status", text.marital_status),
        ("crm_cust_info.cst_gndr", customers, "cst_gndr", text.crm_gender),
        ("crm_prd_info.prd_line", products, "prd_line", text.product_line),
        ("erp_cust_az12.gen", demographics, "gen", text.erp_gender),
        ("erp_loc_a101.cntry", locations, "cntry", text.country),
    ]
    out = None
    for name, df, col, rule in profiled:
        part = (df.groupBy(F.col(col).alias("raw_value"))
                .agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(name).alias("column_name"), "raw_value",
                        rule(F.col("raw_value")).alias("standard_value"), "row_count"))
        out = part if out is None else out.unionByName(part)
    return out


def key_conformance_report(customers: DataFrame, demographics: DataFrame,
                           locations: DataFrame) -> DataFrame:
    """How well conformed ERP ids match CRM customer numbers, per ERP table."""
    crm_keys = customers.select(text.key_norm(F.col("cst_key")).alias("k")) \
        .where(F.col("k").isNotNull()).distinct()

    def report(name: str, erp: DataFrame) -> DataFrame:
        per_id = (erp.groupBy(text.key_norm(F.col("cid")).alias("k"))
                  .agg(F.count(F.lit(1)).alias("n")))
        marked = per_id.join(crm_keys.withColumn("matched", F.lit(True)), "k", "left") \
            .withColumn("matched", F.coalesce(F.col("matched"), F.lit(False)))
        # Every ERP id group and every CRM customer without an ERP row
        # contributes to the counters; one aggregation sums them.
        counters = ("erp_rows", "matched_rows", "unmatched_ids", "repeated_ids",
                    "crm_without_row")
        from_erp = marked.select(
            F.col("n").alias("erp_rows"),
            F.when(F.col("matched"), F.col("n")).otherwise(0).alias("matched_rows"),
            F.when(~F.col("matched") & F.col("k").isNotNull(), 1).otherwise(0)
            .alias("unmatched_ids"),
            F.when(F.col("matched") & (F.col("n") > 1), 1).otherwise(0).alias("repeated_ids"),
            F.lit(0).alias("crm_without_row"))
        erp_keys = per_id.select("k").where(F.col("k").isNotNull())
        from_crm = (customers.select(text.key_norm(F.col("cst_key")).alias("k"))
                    .join(erp_keys, "k", "left_anti")
                    .select(*[F.lit(1 if c == "crm_without_row" else 0).alias(c)
                              for c in counters]))
        return (from_erp.unionByName(from_crm)
                .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counters])
                .select(F.lit(name).alias("source_table"), *counters))

    return report("erp_cust_az12", demographics).unionByName(report("erp_loc_a101", locations))


def duplicate_sales_lines(raw_sales: DataFrame) -> DataFrame:
    """Groups of raw order lines equal in every column (NULLs equal), with their size."""
    return (raw_sales.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


CUSTOMER_COLUMNS = ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status",
                    "cst_gndr", "cst_create_date"]


def customer_version_conflicts(raw_customers: DataFrame) -> DataFrame:
    """CRM ids with several raw rows, and whether their newest version is ambiguous."""
    rows = raw_customers.where(F.col("cst_id").isNotNull()).select(*CUSTOMER_COLUMNS)
    distinct_rows = rows.groupBy(*CUSTOMER_COLUMNS).agg(F.count(F.lit(1)).alias("m"))
    per_date = (distinct_rows.groupBy("cst_id", "cst_create_date")
                .agg(F.count(F.lit(1)).alias("d"), F.sum("m").alias("m")))
    per_id = per_date.groupBy("cst_id").agg(
        F.sum("m").alias("row_count"),
        F.sum("d").alias("distinct_rows"),
        F.max("cst_create_date").alias("latest_date"),
        F.coalesce(F.sum(F.when(F.col("cst_create_date").isNull(), F.col("m"))), F.lit(0))
        .alias("null_dates"),
        F.max_by("d", "cst_create_date").alias("_at_latest"))
    ambiguous = (F.coalesce(F.col("_at_latest"), F.lit(0)) >= 2) | (
        F.col("latest_date").isNull() & (F.col("distinct_rows") > 1))
    return per_id.where(F.col("row_count") >= 2).select(
        "cst_id", F.col("row_count").cast("long"), F.col("distinct_rows").cast("long"),
        "latest_date", F.col("null_dates").cast("long"), ambiguous.alias("ambiguous"))


def product_history_anomalies(raw_products: DataFrame) -> DataFrame:
    """Product versions with a tied start, a source end before the start, or a shared short key."""
    base = raw_products.select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt",
        text.key_norm(F.col("prd_key")).alias("_raw"),
        text.key_norm(F.substring(F.col("prd_key"), 7, 1 << 30)).alias("_short"))
    ties = (base.where(F.col("_raw").isNotNull() & F.col("prd_start_dt").isNotNull())
            .groupBy("_raw", "prd_start_dt").agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).select("_raw", "prd_start_dt", F.lit(True).alias("tied_start")))
    shared = (base.where(F.col("_short").isNotNull() & F.col("_raw").isNotNull())
              .groupBy("_short").agg(F.count_distinct("_raw").alias("_k"))
              .where(F.col("_k") > 1).select("_short", F.lit(True).alias("short_key_shared")))
    flagged = (base.join(ties, ["_raw", "prd_start_dt"], "left")
               .join(shared, ["_short"], "left")
               .select("prd_id", "prd_key",
                       F.coalesce(F.col("tied_start"), F.lit(False)).alias("tied_start"),
                       F.coalesce(F.col("prd_end_dt") < F.col("prd_start_dt"), F.lit(False))
                       .alias("source_end_before_start"),
                       F.coalesce(F.col("short_key_shared"), F.lit(False))
                       .alias("short_key_shared")))
    return flagged.where(F.col("tied_start") | F.col("source_end_before_start")
                         | F.col("short_key_shared"))


def unmatched_category_ids(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Category ids of product versions that find no category row."""
    ids = (categories.select(text.key_norm(F.col("id")).alias("_id"))
           .where(F.col("_id").isNotNull()).distinct())
    missing = products.join(ids, text.key_norm(F.col("cat_id")) == F.col("_id"), "left_anti")
    return missing.groupBy("cat_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("prd_end_dt").isNull()).alias("current_versions"))


def fact_line_multiplication(sales: DataFrame, products: DataFrame,
                             customers: DataFrame) -> DataFrame:
    """Clean lines that the star joins turn into several fact rows."""
    lines = sales.select("sls_ord_num", "sls_prd_key", "sls_cust_id")
    with_p = count_matches(lines, products, text.key_norm(F.col("sls_prd_key")),
                           text.key_norm(F.col("product_number")), "product_matches")
    with_c = count_matches(with_p, customers, F.col("sls_cust_id"), F.col("customer_id"),
                           "customer_matches")
    fact_rows = F.greatest(F.col("product_matches"), F.lit(1)) * \
        F.greatest(F.col("customer_matches"), F.lit(1))
    return with_c.withColumn("fact_rows", fact_rows.cast("long")).where(F.col("fact_rows") > 1)
