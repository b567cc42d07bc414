"""DuckDB SQL stating the expected gold tables over the source tables.

Surrogate keys follow the documented order; remaining ties are broken by the
other output columns, ascending with NULLs first, as the jobs do.
"""

from tessera.plans.silver_sql import (CLEAN_CUSTOMER_ROWS, CLEAN_DEMOGRAPHIC_ROWS,
                                      CLEAN_LOCATION_ROWS, CLEAN_PRODUCT_ROWS, CLEAN_SALES_ROWS)

CUSTOMER_ENRICHMENT = f"""
SELECT c.cst_id, c.cst_key, c.cst_firstname, c.cst_lastname, c.cst_marital_status, c.cst_gndr,
       c.cst_create_date, d.bdate, d.gen, l.cntry
FROM ({CLEAN_CUSTOMER_ROWS}) c
LEFT JOIN ({CLEAN_DEMOGRAPHIC_ROWS}) d ON upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
LEFT JOIN ({CLEAN_LOCATION_ROWS}) l ON upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
"""

_CUSTOMER_ROWS = f"""
SELECT cst_id AS customer_id, cst_key AS customer_number, cst_firstname AS first_name,
       cst_lastname AS last_name, cntry AS country, cst_marital_status AS marital_status,
       CASE WHEN cst_gndr = 'FEMALE' THEN 'Female' WHEN cst_gndr = 'MALE' THEN 'Male'
            ELSE coalesce(gen, 'n/a') END AS gender,
       bdate AS birth_date, cst_create_date AS create_date
FROM ({CUSTOMER_ENRICHMENT}) e
"""

DIM_CUSTOMERS = f"""
SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST,
         first_name NULLS FIRST, last_name NULLS FIRST, country NULLS FIRST,
         marital_status NULLS FIRST, gender NULLS FIRST, birth_date NULLS FIRST,
         create_date NULLS FIRST) AS BIGINT) AS customer_key, *
FROM ({_CUSTOMER_ROWS}) r
"""

_PRODUCT_ROWS = f"""
SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
       p.cat_id AS category_id, c.cat AS category, c.subcat AS subcategory, c.maintenance,
       p.prd_cost AS product_cost, p.prd_line AS product_line, p.prd_start_dt AS product_start_date
FROM ({CLEAN_PRODUCT_ROWS}) p
LEFT JOIN erp_px_cat_g1v2 c ON upper(rtrim(c.id, ' ')) = upper(rtrim(p.cat_id, ' '))
WHERE p.prd_end_dt IS NULL
"""

DIM_PRODUCTS = f"""
SELECT CAST(row_number() OVER (ORDER BY product_start_date NULLS FIRST,
         product_number NULLS FIRST, product_id NULLS FIRST, product_name NULLS FIRST,
         category_id NULLS FIRST, category NULLS FIRST, subcategory NULLS FIRST,
         maintenance NULLS FIRST, product_cost NULLS FIRST, product_line NULLS FIRST) AS BIGINT)
         AS product_key, *
FROM ({_PRODUCT_ROWS}) r
"""

FACT_SALES = f"""
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
       s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS sales_price
FROM ({CLEAN_SALES_ROWS}) s
LEFT JOIN ({DIM_PRODUCTS}) p
  ON upper(rtrim(p.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
LEFT JOIN ({DIM_CUSTOMERS}) c ON c.customer_id = s.sls_cust_id
"""

SALES_FLAT = f"""
SELECT f.order_number, f.order_date, f.shipping_date, f.due_date, f.sales_amount, f.quantity,
       f.sales_price, c.customer_id, c.customer_number, c.first_name, c.last_name, c.country,
       c.marital_status, c.gender, c.birth_date, p.product_number, p.product_name, p.category,
       p.subcategory, p.product_line, p.product_cost
FROM ({FACT_SALES}) f
LEFT JOIN ({DIM_CUSTOMERS}) c ON c.customer_key = f.customer_key
LEFT JOIN ({DIM_PRODUCTS}) p ON p.product_key = f.product_key
"""
