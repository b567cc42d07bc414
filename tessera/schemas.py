"""Declared schemas of every warehouse table, bronze to gold.

Tables are flat and all columns are nullable: the sources enforce no key and
no NOT NULL.  Bronze tables keep the source types; silver tables add the load
time ``dwh_create_date``; gold tables use business names.
"""

from __future__ import annotations

from pyspark.sql import types as T

TEXT_WIDTH = 50  # every text column of the source systems holds at most 50 characters


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name.lower()], True))
    return T.StructType(fields)


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}

# Bronze: the six raw tables, in feed column order.
BRONZE = {
    "crm_cust_info": _schema(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"),
    "crm_prd_info": _schema(
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"),
    "crm_sales_details": _schema(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"),
    "erp_cust_az12": _schema("cid string, bdate date, gen string"),
    "erp_loc_a101": _schema("cid string, cntry string"),
    "erp_px_cat_g1v2": _schema("id string, cat string, subcat string, maintenance string"),
}

# Order in which the loaders process the tables: CRM first, then ERP.
TABLE_ORDER = ["crm_cust_info", "crm_prd_info", "crm_sales_details",
               "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"]

SALES_COLUMNS = [f.name for f in BRONZE["crm_sales_details"].fields]
