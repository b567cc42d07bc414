"""Named warehouse queries over a folder of input tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` and returns a lazy DataFrame.  The functions are thin
compositions of the plans in ``tessera.plans``; they fix the parameters a
scheduled run would use (load time, thresholds).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import key_norm
from tessera.plans import analytics, checks, gold, incremental, kept_reports, loads, propensity, reports, silver
from tessera.session import new_scratch_path, scratch_root
from tessera.sources import feeds
from tessera.sources.sinks import TableStore
from tessera.sources.tables import read_bronze, read_table

# Load time of the scheduled queries: the end of the window that the extracts cover.
LOAD_TIME = dt.datetime(2015, 4, 1)


# Setting that names the warehouse's root folder, which all executors must reach.
WAREHOUSE_SETTING = "spark.tessera.warehouse"


def warehouse(spark: SparkSession) -> TableStore:
    """The lasting warehouse: the configured root, or else a fixed place in the scratch folder."""
    return TableStore(spark, spark.conf.get(WAREHOUSE_SETTING, None) or f"{scratch_root(spark)}/tessera/warehouse")


def publish(df: DataFrame, layer: str, table: str) -> DataFrame:
    """Store a table as a new version in the warehouse, name it ``layer.table`` and return what was stored."""
    store = warehouse(df.sparkSession)
    with store.change() as change:
        change.replace(df, layer, table)
        if layer == "gold":
            kept_reports.stop_keeping(change)
    return df.sparkSession.table(store.register(layer, table))


def silver_tables(spark: SparkSession, tables_dir: str, as_of=LOAD_TIME,
                  names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """Silver tables cleansed from the typed source tables (all six, or ``names``).

    Only the requested tables are built, since building product history
    already runs a job.
    """
    bronze = read_bronze(spark, tables_dir, names)
    return {name: silver.CLEANERS[name](df, as_of) for name, df in bronze.items()}


CUSTOMER_TABLES = ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")
PRODUCT_TABLES = ("crm_prd_info", "erp_px_cat_g1v2")
SALES_TABLES = ("crm_sales_details", "crm_prd_info")


def star(spark: SparkSession, tables_dir: str, as_of=LOAD_TIME) -> gold.Star:
    return gold.build_star(silver_tables(spark, tables_dir, as_of))


# Silver layer ---------------------------------------------------------------

def silver_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest version of each CRM customer, names trimmed, codes decoded."""
    return publish(silver.clean_customers(read_table(spark, tables_dir, "crm_cust_info"), LOAD_TIME), "silver", "crm_cust_info")


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of each customer with their validity dates, from the extract and all later changes."""
    changes = read_table(spark, tables_dir, "cust_info_updates")
    extract = read_table(spark, tables_dir, "crm_cust_info")
    return publish(silver.customer_history(extract.unionByName(changes.select(*extract.columns))), "silver", "customer_history")


def silver_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product versions with split keys, repaired cost and line, recomputed ends."""
    return publish(silver.clean_products(read_table(spark, tables_dir, "crm_prd_info"), LOAD_TIME), "silver", "crm_prd_info")


def silver_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with parsed dates and repaired amount and price."""
    return publish(silver.clean_sales(read_table(spark, tables_dir, "crm_sales_details"), LOAD_TIME), "silver", "crm_sales_details")


def silver_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ERP demographics with conformed ids, future births nulled, gender standardised."""
    return publish(silver.clean_demographics(read_table(spark, tables_dir, "erp_cust_az12"), LOAD_TIME), "silver", "erp_cust_az12")


def silver_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ERP locations with hyphen-free ids and standard country names."""
    return publish(silver.clean_locations(read_table(spark, tables_dir, "erp_loc_a101"), LOAD_TIME), "silver", "erp_loc_a101")


def silver_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ERP category lookup copied unchanged, with the load time."""
    return publish(silver.clean_categories(read_table(spark, tables_dir, "erp_px_cat_g1v2"), LOAD_TIME), "silver", "erp_px_cat_g1v2")


# Gold layer -----------------------------------------------------------------

def customer_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean customers with ERP birth date, gender and country, before merging."""
    s = silver_tables(spark, tables_dir, names=CUSTOMER_TABLES)
    return gold.enrich_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def _stored_star(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Store dimensions and fact at once and return one of them as a later session finds it."""
    store, tables = warehouse(spark), silver_tables(spark, tables_dir)
    with store.change() as change:
        change.replace(gold.dim_customers(*(tables[name] for name in CUSTOMER_TABLES)), "gold", "dim_customers")
        change.replace(gold.dim_products(*(tables[name] for name in PRODUCT_TABLES)), "gold", "dim_products")
        change.replace(loads.fact_from_stored_dimensions(change, tables["crm_sales_details"]), "gold", "fact_sales")
        kept_reports.stop_keeping(change)
    store.attach()
    return spark.table(f"gold.{table}")


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension with a gap-free surrogate key. A stored fact is renewed along with it, as its keys may move."""
    if warehouse(spark).current_version("gold", "fact_sales"):
        return _stored_star(spark, tables_dir, "dim_customers")
    s = silver_tables(spark, tables_dir, names=CUSTOMER_TABLES)
    return publish(gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]), "gold", "dim_customers")


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current products with their category, with a gap-free surrogate key. A stored fact is renewed along with it."""
    if warehouse(spark).current_version("gold", "fact_sales"):
        return _stored_star(spark, tables_dir, "dim_products")
    s = silver_tables(spark, tables_dir, names=PRODUCT_TABLES)
    return publish(gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"]), "gold", "dim_products")


def fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with product and customer surrogate keys. Both dimensions are stored with them, so that the keys agree."""
    return _stored_star(spark, tables_dir, "fact_sales")


def sales_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact row with all customer and product attributes."""
    return publish(star(spark, tables_dir).flat(), "gold", "sales_flat")


# Integrity and quality checks -------------------------------------------------

def orphan_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose customer key finds no dimension row (empty = the key holds)."""
    s = star(spark, tables_dir)
    return checks.orphan_facts(s.fact_sales, s.dim_customers, "customer_key")


def orphan_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose product key finds no dimension row (empty = the key holds)."""
    s = star(spark, tables_dir)
    return checks.orphan_facts(s.fact_sales, s.dim_products, "product_key")


def gender_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct CRM/ERP/merged gender combinations, sorted."""
    return checks.gender_reconciliation(customer_enrichment(spark, tables_dir))


def dimension_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Natural keys of the dimensions that are NULL or repeated."""
    s = star(spark, tables_dir)
    return checks.dimension_key_check(s.dim_customers, s.dim_products)


def measure_repair_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many order lines each measure and date repair changed."""
    return checks.measure_repair_summary(read_table(spark, tables_dir, "crm_sales_details"))


def sales_date_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the three compact date columns of the order lines."""
    return checks.sales_date_quality(read_table(spark, tables_dir, "crm_sales_details"))


def date_order_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean order lines whose dates are out of order."""
    return checks.date_order_violations(read_table(spark, tables_dir, "crm_sales_details"))


def code_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw code values of the coded columns with their standard values and counts."""
    return checks.code_value_profile(
        read_table(spark, tables_dir, "crm_cust_info"), read_table(spark, tables_dir, "crm_prd_info"),
        read_table(spark, tables_dir, "erp_cust_az12"), read_table(spark, tables_dir, "erp_loc_a101"))


def key_conformance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well conformed ERP customer ids match CRM customer numbers."""
    s = silver_tables(spark, tables_dir, names=CUSTOMER_TABLES)
    return checks.key_conformance_report(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def duplicate_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order lines sent more than once, with their multiplicity."""
    return checks.duplicate_sales_lines(read_table(spark, tables_dir, "crm_sales_details"))


def customer_version_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CRM ids with several raw rows and whether the newest is ambiguous."""
    return checks.customer_version_conflicts(read_table(spark, tables_dir, "crm_cust_info"))


def product_history_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product versions with tied starts, bad source ends or shared short keys."""
    return checks.product_history_anomalies(read_table(spark, tables_dir, "crm_prd_info"))


def unmatched_category_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product category ids without a category row."""
    s = silver_tables(spark, tables_dir, names=PRODUCT_TABLES)
    return checks.unmatched_category_ids(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def fact_line_multiplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines that the star joins turn into several fact rows."""
    s = silver_tables(spark, tables_dir)
    st = gold.build_star(s)
    return checks.fact_line_multiplication(s["crm_sales_details"], st.dim_products,
                                           st.dim_customers)


# Reports ---------------------------------------------------------------------

def report_sales_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly amount, quantity, distinct orders and customers."""
    return publish(reports.report_sales_monthly(star(spark, tables_dir).fact_sales), "gold", "report_sales_monthly")


def report_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dimension customer: orders, amount, quantity, first and last order."""
    s = star(spark, tables_dir)
    return publish(reports.report_customers(s.dim_customers, s.fact_sales), "gold", "report_customers")


def pareto_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products ranked by amount with cumulative share and the 80% set."""
    return reports.pareto(star(spark, tables_dir).fact_sales, "product_key")


def pareto_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers ranked by amount with cumulative share and the 80% set."""
    return reports.pareto(star(spark, tables_dir).fact_sales, "customer_key")


def category_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by category and subcategory with subtotals and a grand total."""
    return reports.category_rollup(star(spark, tables_dir).flat())


def country_gender_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue cube over customer country and gender."""
    return reports.country_gender_cube(star(spark, tables_dir).flat())


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order with its lines, amount, quantity, date and customers."""
    return reports.order_totals(read_table(spark, tables_dir, "crm_sales_details"))


def shipping_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipping days and late share per order month."""
    return reports.shipping_lead_time(read_table(spark, tables_dir, "crm_sales_details"))


def customer_age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and customers by age band."""
    return reports.customer_age_bands(star(spark, tables_dir).flat())


def running_customer_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact row with its customer's running amount."""
    return reports.running_customer_revenue(star(spark, tables_dir).fact_sales)


def monthly_revenue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month revenue growth."""
    return reports.monthly_revenue_growth(star(spark, tables_dir).fact_sales)


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention of first-order-month cohorts."""
    return reports.customer_cohort_retention(star(spark, tables_dir).fact_sales)


def new_vs_returning_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and returning customers and their revenue per month."""
    return reports.new_vs_returning_customers(star(spark, tables_dir).fact_sales)


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five products by revenue in each category."""
    return reports.top_n_per_group(star(spark, tables_dir).flat(), "category", "product_number", 5)


def top_customers_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten customers by revenue in each country."""
    return reports.top_n_per_group(star(spark, tables_dir).flat(), "country", "customer_id", 10)


def sales_product_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order line with the product version valid on its order date."""
    s = silver_tables(spark, tables_dir, names=SALES_TABLES)
    return reports.sales_product_asof(s["crm_sales_details"], s["crm_prd_info"])


def product_cost_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product version: previous cost, change and version number."""
    return reports.product_cost_history(read_table(spark, tables_dir, "crm_prd_info"))


def report_product_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit per product and month, at the product cost valid on each order date."""
    # Starts and costs don't depend on the recomputed ends of the versions.
    products = silver.product_rules(read_table(spark, tables_dir, "crm_prd_info"))
    sales = silver_tables(spark, tables_dir, names=("crm_sales_details",))["crm_sales_details"]
    return publish(reports.report_product_margin(sales, products), "gold", "report_product_margin")


# Feeds and layer loads --------------------------------------------------------

def csv_scan_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the CRM customer feed, text kept exactly as sent."""
    return feeds.scan_feed(read_table(spark, tables_dir, "feed_lines"), "crm_cust_info")


def csv_scan_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the product feed, dates and date-times read as timestamps."""
    return feeds.scan_feed(read_table(spark, tables_dir, "feed_lines"), "crm_prd_info")


def csv_scan_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the sales-details feed, dates kept as integers."""
    return feeds.scan_feed(read_table(spark, tables_dir, "feed_lines"), "crm_sales_details")


def csv_reject_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines that cannot be loaded, with their target table and reason."""
    return feeds.rejected_lines(feeds.classify_lines(read_table(spark, tables_dir, "feed_lines")))


def load_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the six CSV feeds into bronze tables and report one audit row per table."""
    audit = loads.load_bronze(warehouse(spark), read_table(spark, tables_dir, "feed_lines"))
    return loads.audit_frame(spark, audit).select(
        "layer", "table_name", F.col("rows").alias("rows_loaded"),
        F.col("rejected").alias("rows_rejected"), "status")


def load_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the six silver tables from the typed source tables; one audit row each."""
    audit = loads.load_silver(warehouse(spark), LOAD_TIME, bronze=read_bronze(spark, tables_dir))
    return loads.audit_frame(spark, audit).select(
        "layer", "table_name", F.col("rows").alias("rows_written"), "status")


def load_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the star schema from one silver snapshot; one audit row per gold table."""
    store = warehouse(spark)
    loads.load_silver(store, LOAD_TIME, bronze=read_bronze(spark, tables_dir))
    audit = loads.load_gold(store)
    return loads.audit_frame(spark, audit).select(
        "layer", "table_name", F.col("rows").alias("rows_written"), "status")


def warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run feed lines through bronze, silver and gold; one audit row per table."""
    audit = loads.warehouse_refresh(warehouse(spark), read_table(spark, tables_dir, "feed_lines"), LOAD_TIME)
    return loads.audit_frame(spark, audit).select("layer", "table_name", "rows", "rejected",
                                                  "status")


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each table and each layer of one full refresh took, with row counts and errors."""
    store, run = warehouse(spark), loads.new_run()
    loads.warehouse_refresh(store, read_table(spark, tables_dir, "feed_lines"), LOAD_TIME, run=run)
    return loads.read_audit(store, run).select("layer", "table_name", "status", F.col("rows").alias("row_count"), "seconds", "error")


def _load_extracts(store: TableStore, tables_dir: str) -> None:
    """Store the typed source tables as bronze and build silver and gold from them."""
    loads.store_bronze(store, read_bronze(store.spark, tables_dir))
    loads.load_silver(store, LOAD_TIME)
    loads.load_gold(store)


def warehouse_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen stored tables with their columns and rows, as a session that built none of them finds them by name."""
    _load_extracts(warehouse(spark), tables_dir)
    later = spark.newSession()
    warehouse(later).attach()
    return loads.published_tables(later)


def warehouse_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of each silver and gold table before, during and after clean-up, in a store refreshed three times."""
    found = loads.clean_up_between_refreshes(TableStore(spark, new_scratch_path(spark, "cleaned")), read_bronze(spark, tables_dir), LOAD_TIME)
    warehouse(spark).attach()  # the names belong to the lasting warehouse again
    return found


# Incremental maintenance ------------------------------------------------------

def incremental_customer_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean customers after merging every change batch (equals a full reload)."""
    return incremental.merge_customers(
        spark, new_scratch_path(spark, "customer-merge"),
        read_table(spark, tables_dir, "crm_cust_info"),
        read_table(spark, tables_dir, "cust_info_updates"), per_batch=False)


def incremental_product_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean product history after merging every version batch (equals a full reload)."""
    return incremental.merge_products(
        spark, new_scratch_path(spark, "product-merge"),
        read_table(spark, tables_dir, "crm_prd_info"),
        read_table(spark, tables_dir, "prd_info_updates"), per_batch=False)


def sales_batch_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sales built by appending arriving lines per arrival day, resends dropped."""
    store = incremental.SalesAppend(spark, new_scratch_path(spark, "sales-append"))
    store.append(read_table(spark, tables_dir, "sales_arrivals"))
    return store.table()


def incremental_warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored fact row with its customer, product and category, after all later batches and arrival days were applied."""
    store = warehouse(spark)
    _load_extracts(store, tables_dir)
    incremental.update_warehouse(store, *(read_table(spark, tables_dir, name) for name in ("cust_info_updates", "prd_info_updates", "sales_arrivals")),
                                 as_of=LOAD_TIME)
    customers = spark.table("gold.dim_customers").select("customer_key", "customer_id")
    products = spark.table("gold.dim_products").select("product_key", key_norm(F.col("product_number")).alias("product_number"), "category")
    return (spark.table("gold.fact_sales").join(customers, "customer_key", "left").join(products, "product_key", "left")
            .select("order_number", "order_date", "customer_id", "product_number", "category", "sales_amount", "quantity", "sales_price"))


def incremental_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly report as it stood after each arrival day, for the months that the day changed."""
    store = warehouse(spark)
    _load_extracts(store, tables_dir)
    with store.change() as change:
        kept_reports.store_reports(change)
    incremental.update_warehouse(store, arrivals=read_table(spark, tables_dir, "sales_arrivals"), as_of=LOAD_TIME)
    return store.read("gold", kept_reports.DAILY)


# Analytics -------------------------------------------------------------------

def approx_distinct_customers_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buying customers per order month."""
    return analytics.approx_distinct_customers_monthly(
        read_table(spark, tables_dir, "crm_sales_details"))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate amount percentiles per product line."""
    s = silver_tables(spark, tables_dir, names=SALES_TABLES)
    return analytics.approx_amount_quantiles(s["crm_sales_details"], s["crm_prd_info"])


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products on at least one percent of all order lines."""
    return analytics.approx_top_products(read_table(spark, tables_dir, "crm_sales_details"))


def sales_sample_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A ten percent sample of clean order lines, the same rate in every month."""
    return analytics.sales_sample_by_month(read_table(spark, tables_dir, "crm_sales_details"))


def frequent_product_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product sets bought together in at least 20 orders."""
    return analytics.frequent_product_sets(read_table(spark, tables_dir, "crm_sales_details"))


def basket_product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs bought together in at least 5 orders, with support and confidence."""
    return analytics.basket_product_pairs(read_table(spark, tables_dir, "crm_sales_details"))


def sales_amount_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines above ten times their product's median amount."""
    return analytics.sales_amount_anomalies(read_table(spark, tables_dir, "crm_sales_details"))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM scores and segments of buying customers."""
    return analytics.customer_segments(read_table(spark, tables_dir, "crm_sales_details"))


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-month quantity forecast per product from a 12-month trend."""
    return analytics.demand_forecast(read_table(spark, tables_dir, "crm_sales_details"))


def refresh_after_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed refresh keeps tables readable; the rerun equals a clean run."""
    return loads.rerun_after_failure(TableStore(spark, new_scratch_path(spark, "warehouse")), read_table(spark, tables_dir, "feed_lines"), LOAD_TIME)


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five products per customer that the customer has not bought yet (ALS)."""
    return analytics.product_recommendations(read_table(spark, tables_dir, "crm_sales_details"))


def customer_purchase_propensity(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """How likely each customer is to order within 90 days of ``as_of`` (by default the day after the last order)."""
    sales = silver_tables(spark, tables_dir, names=("crm_sales_details",))["crm_sales_details"]
    return propensity.purchase_propensity(sales, as_of)
