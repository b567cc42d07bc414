"""Gold layer: the sales star schema.

``dim_customers`` and ``dim_products`` get gap-free surrogate keys computed in
parallel (see ``tessera.operators.ordering``); ``fact_sales`` swaps each order
line's natural keys for those surrogate keys.  Text keys are compared in
their normalised form (upper case, trailing spaces removed), the way the
source systems compare them.  Lookups are left joins: an unmatched line keeps
NULL keys, and a repeated dimension key multiplies the line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import key_norm, merged_gender
from tessera.operators.history import current_versions
from tessera.operators.joins import left_lookup
from tessera.operators.ordering import assign_surrogate_key


def enrich_customers(customers: DataFrame, demographics: DataFrame,
                     locations: DataFrame) -> DataFrame:
    """Clean CRM customers with ERP birth date, gender and country.

    Unmatched customers stay with NULLs; ERP ids without a customer vanish;
    a repeated ERP id multiplies the customer.
    """
    cust = customers.select("cst_id", "cst_key", "cst_firstname", "cst_lastname",
                            "cst_marital_status", "cst_gndr", "cst_create_date",
                            key_norm(F.col("cst_key")).alias("_customer"))
    with_demo = left_lookup(cust, demographics, "_customer", key_norm(F.col("cid")), ["bdate", "gen"])
    return left_lookup(with_demo, locations, "_customer", key_norm(F.col("cid")), ["cntry"]).drop("_customer")


def customer_dimension_rows(enriched: DataFrame) -> DataFrame:
    """Business columns of the customer dimension, before keys are assigned."""
    return enriched.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        merged_gender(F.col("cst_gndr"), F.col("gen")).alias("gender"),
        F.col("bdate").alias("birth_date"),
        F.col("cst_create_date").alias("create_date"))


def dim_customers(customers: DataFrame, demographics: DataFrame,
                  locations: DataFrame) -> DataFrame:
    """Customer dimension keyed 1..N by customer id (ties by the other columns)."""
    rows = customer_dimension_rows(enrich_customers(customers, demographics, locations))
    order = [F.col(c).asc_nulls_first() for c in rows.columns]
    return assign_surrogate_key(rows, "customer_key", order, label="dim-customers")


def product_dimension_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category, before keys are assigned."""
    current = current_versions(products, "prd_end_dt")
    joined = left_lookup(current, categories, key_norm(F.col("cat_id")), key_norm(F.col("id")),
                         ["cat", "subcat", "maintenance"])
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("product_start_date"))


PRODUCT_KEY_ORDER = ["product_start_date", "product_number", "product_id", "product_name",
                     "category_id", "category", "subcategory", "maintenance", "product_cost",
                     "product_line"]


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension keyed 1..N by start date, then short product key."""
    rows = product_dimension_rows(products, categories)
    order = [F.col(c).asc_nulls_first() for c in PRODUCT_KEY_ORDER]
    dim = assign_surrogate_key(rows, "product_key", order, label="dim-products")
    return dim.select("product_key", "product_id", "product_number", "product_name",
                      "category_id", "category", "subcategory", "maintenance",
                      "product_cost", "product_line", "product_start_date")


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Order lines with product and customer surrogate keys (NULL when unmatched), and their ``extra`` columns."""
    prod_keys = products.select("product_number", F.col("product_key").alias("_product_key"))
    cust_keys = customers.select("customer_id", F.col("customer_key").alias("_customer_key"))
    with_product = left_lookup(sales, prod_keys, key_norm(F.col("sls_prd_key")),
                               key_norm(F.col("product_number")), ["_product_key"])
    joined = left_lookup(with_product, cust_keys, F.col("sls_cust_id"), F.col("customer_id"),
                         ["_customer_key"])
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("_product_key").alias("product_key"),
        F.col("_customer_key").alias("customer_key"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("sales_price"), *extra)


def sales_flat(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each fact row with all customer and product attributes (keys are unique)."""
    cust = customers.select(F.col("customer_key").alias("_ck"), "customer_id", "customer_number",
                            "first_name", "last_name", "country", "marital_status", "gender",
                            "birth_date")
    prod = products.select(F.col("product_key").alias("_pk"), "product_number", "product_name",
                           "category", "subcategory", "product_line", "product_cost")
    joined = (fact.join(cust, F.col("customer_key") == F.col("_ck"), "left")
              .join(prod, F.col("product_key") == F.col("_pk"), "left"))
    return joined.select(
        "order_number", "order_date", "shipping_date", "due_date", "sales_amount", "quantity",
        "sales_price", "customer_id", "customer_number", "first_name", "last_name", "country",
        "marital_status", "gender", "birth_date", "product_number", "product_name", "category",
        "subcategory", "product_line", "product_cost")


@dataclass
class Star:
    """The three gold tables of one run, with consistent keys."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame

    def flat(self) -> DataFrame:
        return sales_flat(self.fact_sales, self.dim_customers, self.dim_products)


def build_star(silver: dict[str, DataFrame]) -> Star:
    """Assemble the star from the six silver tables (keyed by bronze name)."""
    customers = dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"],
                              silver["erp_loc_a101"])
    products = dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    fact = fact_sales(silver["crm_sales_details"], products, customers)
    return Star(customers, products, fact)
