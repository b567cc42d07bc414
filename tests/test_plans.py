"""Physical plans: pruning and pushdown at the scan, no Python, no single-task windows."""

from tessera import catalog
from tessera.plans import gold


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_silver_sales_is_one_narrow_projection(spark, data_root):
    plan = _plan(catalog.silver_tables(spark, f"{data_root}/sf0.001", names=("crm_sales_details",))["crm_sales_details"])
    assert "Exchange" not in plan and "Python" not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    df = catalog.order_totals(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "ReadSchema" in plan or "FileScan" in plan
    df = catalog.sales_date_quality(spark, f"{data_root}/sf0.001")
    scan = [line for line in _plan(df).splitlines() if "FileScan" in line][0]
    assert "sls_sales" not in scan and "sls_order_dt" in scan


def test_top_k_is_cut_before_the_shuffle(spark, data_root):
    df = catalog.top_customers_per_country(spark, f"{data_root}/sf0.001")
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_dimensions_do_not_use_a_single_partition_window(spark, data_root):
    """The only single-partition step is over one count row per key range."""
    df = catalog.star(spark, f"{data_root}/sf0.001").dim_customers
    lines = [line.strip(" +-:") for line in _plan(df).splitlines()]
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles
    for i in singles:
        assert lines[i + 1].startswith("HashAggregate(keys=[_range_id")
    assert "Python" not in _plan(df)


def test_newest_customer_is_an_aggregation(spark, data_root):
    df = catalog.silver_tables(spark, f"{data_root}/sf0.001", names=("crm_cust_info",))["crm_cust_info"]
    plan = _plan(df)
    assert "Window" not in plan and "Aggregate" in plan


def test_version_months_are_not_broadcast(spark, data_root):
    joins = [line for line in _plan(catalog.sales_product_asof(spark, f"{data_root}/sf0.001")).splitlines() if "Join" in line]
    assert "SortMergeJoin" in joins[0]


def test_customers_are_shuffled_once_for_both_erp_lookups(spark):
    names = ("cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date")
    customers = spark.range(9).selectExpr(*(f"string(id) {name}" for name in names))
    demographics = spark.range(9).selectExpr("string(id) cid", "date'2000-01-01' bdate", "'M' gen")
    locations = spark.range(9).selectExpr("string(id) cid", "'France' cntry")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(gold.enrich_customers(customers, demographics, locations))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("SortMergeJoin") == 2 and plan.count("Exchange hashpartitioning") == 3
