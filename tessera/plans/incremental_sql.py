"""DuckDB SQL stating the expected results of the incremental merges (full reloads)."""

from tessera.plans.gold_sql import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES
from tessera.plans.silver_sql import compact_date

INCREMENTAL_CUSTOMER_MERGE = """
WITH u AS (
  SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
         cst_create_date, CAST(NULL AS INTEGER) AS last_batch_no FROM crm_cust_info
  UNION ALL
  SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
         cst_create_date, batch_no FROM cust_info_updates),
r AS (SELECT *, row_number() OVER (
        PARTITION BY cst_id
        ORDER BY cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST,
                 cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST,
                 cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST,
                 coalesce(last_batch_no, 0) ASC) AS rn
      FROM u WHERE cst_id IS NOT NULL)
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'MARRIED' WHEN 'S' THEN 'SINGLE'
            ELSE 'UNKNOWN' END AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'FEMALE' WHEN 'M' THEN 'MALE'
            ELSE 'UNKNOWN' END AS cst_gndr,
       cst_create_date, last_batch_no
FROM r WHERE rn = 1
"""

INCREMENTAL_PRODUCT_MERGE = """
WITH upd AS (
  SELECT * EXCLUDE (batch_no, received_at, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY prd_id ORDER BY received_at) AS rn
    FROM prd_info_updates) x
  WHERE rn = 1 AND prd_id NOT IN (SELECT prd_id FROM crm_prd_info)),
v AS (SELECT * FROM crm_prd_info UNION ALL SELECT * FROM upd)
SELECT prd_id,
       replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
       substring(prd_key, 7) AS prd_key,
       prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'Unknown' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(lead(prd_start_dt) OVER (
              PARTITION BY upper(rtrim(prd_key, ' '))
              ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST) AS DATE) - 1
         AS prd_end_dt
FROM v
"""

_FIRST_ARRIVALS = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
       sls_quantity, sls_price, min(received_at) AS received_at
FROM sales_arrivals GROUP BY ALL
"""

SALES_BATCH_APPEND = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {compact_date('sls_order_dt')} AS sls_order_dt,
       {compact_date('sls_ship_dt')} AS sls_ship_dt,
       {compact_date('sls_due_dt')} AS sls_due_dt,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                   OR sls_sales <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                 THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                 ELSE sls_sales END AS INTEGER) AS sls_sales,
       sls_quantity,
       CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                 THEN CAST(sls_sales AS BIGINT) // NULLIF(CAST(sls_quantity AS BIGINT), 0)
                 ELSE sls_price END AS INTEGER) AS sls_price,
       received_at
FROM ({_FIRST_ARRIVALS}) a
"""

# The star over the extracts with all later rows: what a full reload would give.
INCREMENTAL_WAREHOUSE_LOAD = f"""
WITH crm_cust_info AS (
  SELECT * FROM main.crm_cust_info
  UNION ALL SELECT * EXCLUDE (batch_no, received_at) FROM cust_info_updates),
crm_prd_info AS (
  SELECT * FROM main.crm_prd_info
  UNION ALL SELECT * EXCLUDE (batch_no, received_at, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY prd_id ORDER BY received_at) AS rn FROM prd_info_updates) u
  WHERE rn = 1 AND prd_id NOT IN (SELECT prd_id FROM main.crm_prd_info)),
crm_sales_details AS (
  SELECT * FROM main.crm_sales_details
  UNION ALL SELECT DISTINCT * EXCLUDE (received_at) FROM sales_arrivals)
SELECT f.order_number, f.order_date, c.customer_id, upper(rtrim(p.product_number, ' ')) AS product_number, p.category,
       f.sales_amount, f.quantity, f.sales_price
FROM ({FACT_SALES}) f
LEFT JOIN ({DIM_CUSTOMERS}) c ON c.customer_key = f.customer_key
LEFT JOIN ({DIM_PRODUCTS}) p ON p.product_key = f.product_key
"""

# What each month adds up to after every day that brought lines of it, counted anew over all lines until then.
INCREMENTAL_REPORTS = f"""
WITH fact AS (
  SELECT CAST(NULL AS DATE) AS arrival_day, order_number, customer_key, order_date, sales_amount, quantity FROM ({FACT_SALES}) f
  UNION ALL
  SELECT CAST(a.received_at AS DATE), a.sls_ord_num, c.customer_key, a.sls_order_dt, a.sls_sales, a.sls_quantity
  FROM ({SALES_BATCH_APPEND}) a
  LEFT JOIN ({DIM_CUSTOMERS}) c ON c.customer_id = a.sls_cust_id
  LEFT JOIN ({DIM_PRODUCTS}) p ON upper(rtrim(p.product_number, ' ')) = upper(rtrim(a.sls_prd_key, ' '))),
dated AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM fact),
changed AS (SELECT DISTINCT arrival_day, month FROM dated WHERE arrival_day IS NOT NULL)
SELECT d.arrival_day, d.month,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_amount,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
       count(DISTINCT order_number) AS order_count,
       count(DISTINCT customer_key) AS customer_count
FROM changed d JOIN dated f ON f.month IS NOT DISTINCT FROM d.month AND (f.arrival_day IS NULL OR f.arrival_day <= d.arrival_day)
GROUP BY d.arrival_day, d.month
"""
