"""Silver layer: one cleansing job per bronze table.

Each job keeps or reduces rows as its table demands, applies the table's
standardisation rules in one projection and stamps the load time
``dwh_create_date``.  Only customers and products need a shuffle (newest
version per id, validity intervals per product key); the other four are
narrow projections.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import text
from tessera.functions.dates import parse_compact_date
from tessera.functions.measures import repaired_amount, repaired_price
from tessera.operators.history import close_validity_intervals, latest_per_key, require_keys


def load_time(as_of: dt.datetime | None) -> Column:
    """The given load time, for reproducible reruns, or the current time."""
    return F.lit(as_of).cast("timestamp_ntz") if as_of else F.localtimestamp()


def stamp(df: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    return df.withColumn("dwh_create_date", load_time(as_of))


def customer_rules(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Trim names and decode marital status and gender (no row change)."""
    return df.select(
        "cst_id", "cst_key",
        text.trim_spaces(F.col("cst_firstname")).alias("cst_firstname"),
        text.trim_spaces(F.col("cst_lastname")).alias("cst_lastname"),
        text.marital_status(F.col("cst_marital_status")).alias("cst_marital_status"),
        text.crm_gender(F.col("cst_gndr")).alias("cst_gndr"),
        "cst_create_date", *extra)


def newest_customer_versions(raw: DataFrame) -> DataFrame:
    """Raw customer rows reduced to one per non-NULL id: the newest create date."""
    raw = raw.select("cst_id", "cst_key", "cst_firstname", "cst_lastname",
                     "cst_marital_status", "cst_gndr", "cst_create_date")
    return latest_per_key(require_keys(raw, ["cst_id"]), "cst_id", ["cst_create_date"])


def clean_customers(raw: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """CRM customers: newest version per id, trimmed names, decoded codes."""
    return stamp(customer_rules(newest_customer_versions(raw)), as_of)


CUSTOMER_ATTRIBUTES = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")


def customer_history(raw: DataFrame) -> DataFrame:
    """Every version of each customer with the days on which it was valid.

    Of a customer's rows with one create date the greatest counts, so resent
    and late rows change nothing. Dates with equal cleansed attributes in a row
    are one version. It ends on the day before the next begins; the last is
    open, and one that begins with a missing date comes first.
    """
    sent = require_keys(raw, ["cst_id"]).groupBy("cst_id", "cst_create_date").agg(F.max(F.struct(*CUSTOMER_ATTRIBUTES)).alias("sent"))
    # At most one row per day is left of a customer, so a window holds few rows however often they were sent.
    by_date = Window.partitionBy("cst_id").orderBy(F.col("cst_create_date").asc_nulls_first())
    attributes = F.struct(*CUSTOMER_ATTRIBUTES)
    clean = customer_rules(sent.select("cst_id", "sent.*", "cst_create_date"))
    begins = clean.withColumn("_before", F.lag(attributes).over(by_date)).where(~attributes.eqNullSafe(F.col("_before")))
    return begins.select(
        "cst_id", F.row_number().over(by_date).alias("version_no"), *CUSTOMER_ATTRIBUTES,
        F.col("cst_create_date").alias("valid_from"), F.date_sub(F.lead("cst_create_date").over(by_date), 1).alias("valid_to"))


def product_rules(df: DataFrame) -> DataFrame:
    """Split the raw key, repair cost and line, keep start as a date.

    Expects ``prd_end_dt`` to be already recomputed on the raw key.
    """
    raw_key = F.col("prd_key")
    return df.select(
        "prd_id",
        F.translate(F.substring(raw_key, 1, 5), "-", "_").alias("cat_id"),
        F.substring(raw_key, 7, 1 << 30).alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).cast("int").alias("prd_cost"),
        text.product_line(F.col("prd_line")).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.col("prd_end_dt").cast("date").alias("prd_end_dt"))


def product_intervals(raw: DataFrame) -> DataFrame:
    """Recompute validity ends per raw product key, before the key is split."""
    return close_validity_intervals(raw, text.key_norm(F.col("prd_key")), "prd_start_dt",
                                    "prd_end_dt", tie_breakers=["prd_id"])


def clean_products(raw: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """CRM product versions with category id, short key and recomputed ends."""
    return stamp(product_rules(product_intervals(raw)), as_of)


def sales_rules(df: DataFrame, extra: tuple[str, ...] = (), strict: bool = False) -> DataFrame:
    """Parse the compact dates and repair amount and price from the raw values.

    All expressions read the raw columns, in one projection.  With ``strict``
    an impossible calendar date raises instead of becoming NULL.
    """
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return df.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        parse_compact_date(F.col("sls_order_dt"), strict).alias("sls_order_dt"),
        parse_compact_date(F.col("sls_ship_dt"), strict).alias("sls_ship_dt"),
        parse_compact_date(F.col("sls_due_dt"), strict).alias("sls_due_dt"),
        repaired_amount(s, q, p).alias("sls_sales"),
        q.cast("int").alias("sls_quantity"),
        repaired_price(s, q, p).alias("sls_price"),
        *extra)


def clean_sales(raw: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """CRM order lines with parsed dates and repaired measures; no row dropped."""
    return stamp(sales_rules(raw), as_of)


def clean_demographics(raw: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """ERP demographics: id conformed to the CRM key, future births nulled."""
    bdate = F.col("bdate")
    return raw.select(
        text.strip_prefix(F.col("cid"), "NAS").alias("cid"),
        F.when(bdate.cast("timestamp_ntz") > load_time(as_of), F.lit(None).cast("date"))
        .otherwise(bdate).alias("bdate"),
        text.erp_gender(F.col("gen")).alias("gen"),
        load_time(as_of).alias("dwh_create_date"))


def clean_locations(raw: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """ERP locations: hyphens removed from ids, countries standardised."""
    return raw.select(
        text.remove_chars(F.col("cid"), "-").alias("cid"),
        text.country(F.col("cntry")).alias("cntry"),
        load_time(as_of).alias("dwh_create_date"))


def clean_categories(raw: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """ERP categories, copied unchanged."""
    return raw.select("id", "cat", "subcat", "maintenance",
                      load_time(as_of).alias("dwh_create_date"))


CLEANERS = {
    "crm_cust_info": clean_customers,
    "crm_prd_info": clean_products,
    "crm_sales_details": clean_sales,
    "erp_cust_az12": clean_demographics,
    "erp_loc_a101": clean_locations,
    "erp_px_cat_g1v2": clean_categories,
}
