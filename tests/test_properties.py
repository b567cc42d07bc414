"""Properties of the warehouse tables that hold for any input."""

import datetime as dt

from pyspark.sql import functions as F

from tessera import catalog
from tessera.plans import checks, gold, silver
from tessera.sources.tables import read_bronze
from tests.compare import tables_dir


def test_silver_customers_have_unique_non_null_ids(spark):
    df = catalog.silver_customers(spark, tables_dir("odd"))
    assert df.where(F.col("cst_id").isNull()).count() == 0
    assert df.count() == df.select("cst_id").distinct().count()


def test_each_product_key_has_one_open_version(spark):
    raw = spark.read.parquet(f"{tables_dir('odd')}/crm_prd_info.parquet")
    clean = silver.clean_products(raw).join(raw.select("prd_id", F.upper(F.rtrim("prd_key"))
                                                       .alias("k"), F.col("prd_start_dt").alias("s")),
                                            "prd_id")
    with_starts = clean.groupBy("k").agg(F.count_if(F.col("s").isNull()).alias("nulls"),
                                         F.count_if(F.col("prd_end_dt").isNull()).alias("open"))
    assert with_starts.where((F.col("nulls") == 0) & (F.col("open") != 1)).count() == 0


def test_second_load_changes_only_the_load_time(spark):
    bronze = read_bronze(spark, tables_dir("sf0.001"))
    for name, clean in silver.CLEANERS.items():
        a = clean(bronze[name], dt.datetime(2020, 1, 1)).drop("dwh_create_date")
        b = clean(bronze[name], dt.datetime(2021, 6, 1)).drop("dwh_create_date")
        if name == "erp_cust_az12":
            # Birth dates between the two load times are nulled only by the earlier one.
            continue
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name


def test_fact_rows_follow_dimension_multiplicity(spark):
    folder = tables_dir("odd")
    s = catalog.silver_tables(spark, folder)
    star = gold.build_star(s)
    extra = checks.fact_line_multiplication(s["crm_sales_details"], star.dim_products,
                                            star.dim_customers) \
        .agg(F.coalesce(F.sum(F.col("fact_rows") - 1), F.lit(0))).first()[0]
    assert star.fact_sales.count() == s["crm_sales_details"].count() + extra


def test_surrogate_keys_are_one_to_n(spark):
    folder = tables_dir("odd")
    for df, key in ((catalog.dim_customers(spark, folder), "customer_key"),
                    (catalog.dim_products(spark, folder), "product_key")):
        keys = sorted(r[0] for r in df.select(key).collect())
        assert keys == list(range(1, len(keys) + 1))


def test_results_do_not_depend_on_ansi_mode(spark):
    folder = tables_dir("odd")
    results = []
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            results.append(sorted(map(tuple, catalog.silver_sales(spark, folder)
                                      .drop("dwh_create_date").collect()), key=repr))
            results.append(sorted(map(tuple, catalog.csv_reject_lines(spark, folder).collect())))
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
    assert results[0] == results[2] and results[1] == results[3]
