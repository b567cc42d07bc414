"""DuckDB SQL stating the expected results of the quality checks."""

from tessera.plans.gold_sql import CUSTOMER_ENRICHMENT, DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES
from tessera.plans.silver_sql import (CLEAN_CUSTOMER_ROWS, CLEAN_DEMOGRAPHIC_ROWS,
                                      CLEAN_LOCATION_ROWS, CLEAN_PRODUCT_ROWS, CLEAN_SALES_ROWS,
                                      compact_date)

ORPHAN_CUSTOMERS = f"""
SELECT f.* FROM ({FACT_SALES}) f
WHERE f.customer_key IS NULL
   OR NOT EXISTS (SELECT 1 FROM ({DIM_CUSTOMERS}) d WHERE d.customer_key = f.customer_key)
"""

ORPHAN_PRODUCTS = f"""
SELECT f.* FROM ({FACT_SALES}) f
WHERE f.product_key IS NULL
   OR NOT EXISTS (SELECT 1 FROM ({DIM_PRODUCTS}) d WHERE d.product_key = f.product_key)
"""

GENDER_RECONCILIATION = f"""
SELECT DISTINCT cst_gndr, gen,
       CASE WHEN cst_gndr = 'FEMALE' THEN 'Female' WHEN cst_gndr = 'MALE' THEN 'Male'
            ELSE coalesce(gen, 'n/a') END AS new_gen
FROM ({CUSTOMER_ENRICHMENT}) e
ORDER BY cst_gndr ASC NULLS FIRST, gen ASC NULLS FIRST
"""

DIMENSION_KEY_CHECK = f"""
SELECT 'dim_customers' AS dimension, CAST(customer_id AS VARCHAR) AS natural_key,
       count(*) AS row_count
FROM ({DIM_CUSTOMERS}) c GROUP BY customer_id
HAVING customer_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_products', upper(rtrim(product_number, ' ')), count(*)
FROM ({DIM_PRODUCTS}) p GROUP BY upper(rtrim(product_number, ' '))
HAVING upper(rtrim(product_number, ' ')) IS NULL OR count(*) > 1
"""

MEASURE_REPAIR_SUMMARY = f"""
WITH r AS (SELECT * FROM crm_sales_details),
     c AS ({CLEAN_SALES_ROWS}),
     j AS (SELECT r.sls_sales AS rs, r.sls_price AS rp, r.sls_order_dt AS ro,
                  r.sls_ship_dt AS rsh, r.sls_due_dt AS rd,
                  CASE WHEN r.sls_sales IS NULL OR r.sls_sales <= 0
                         OR r.sls_sales <> CAST(r.sls_quantity AS BIGINT) * abs(CAST(r.sls_price AS BIGINT))
                       THEN CAST(r.sls_quantity AS BIGINT) * abs(CAST(r.sls_price AS BIGINT))
                       ELSE r.sls_sales END AS cs,
                  CASE WHEN r.sls_price IS NULL OR r.sls_price <= 0
                       THEN CAST(r.sls_sales AS BIGINT) // NULLIF(CAST(r.sls_quantity AS BIGINT), 0)
                       ELSE r.sls_price END AS cp,
                  {compact_date('r.sls_order_dt')} AS co,
                  {compact_date('r.sls_ship_dt')} AS csh,
                  {compact_date('r.sls_due_dt')} AS cd
           FROM r)
SELECT 'amount_repaired' AS rule, count(*) FILTER (WHERE cs IS DISTINCT FROM rs) AS rows_affected,
       count(*) AS rows_total FROM j
UNION ALL SELECT 'price_repaired', count(*) FILTER (WHERE cp IS DISTINCT FROM rp), count(*) FROM j
UNION ALL SELECT 'order_date_nulled', count(*) FILTER (WHERE ro IS NOT NULL AND co IS NULL), count(*) FROM j
UNION ALL SELECT 'ship_date_nulled', count(*) FILTER (WHERE rsh IS NOT NULL AND csh IS NULL), count(*) FROM j
UNION ALL SELECT 'due_date_nulled', count(*) FILTER (WHERE rd IS NOT NULL AND cd IS NULL), count(*) FROM j
"""


def _date_profile(col: str) -> str:
    s = f"CAST({col} AS VARCHAR)"
    return f"""
SELECT '{col}' AS column_name, count(*) AS total_count,
       count(*) FILTER (WHERE {col} IS NULL) AS null_count,
       count(*) FILTER (WHERE {col} = 0) AS zero_count,
       count(*) FILTER (WHERE {col} <> 0 AND length({s}) <> 8) AS bad_length_count,
       count(*) FILTER (WHERE {col} <> 0 AND length({s}) = 8
                        AND ({compact_date(col)}) IS NULL) AS impossible_count,
       count(*) FILTER (WHERE ({compact_date(col)}) IS NOT NULL) AS valid_count
FROM crm_sales_details"""


SALES_DATE_QUALITY = " UNION ALL ".join(
    _date_profile(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"))

DATE_ORDER_VIOLATIONS = f"""
SELECT * FROM (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
         coalesce(sls_ship_dt < sls_order_dt, false) AS ship_before_order,
         coalesce(sls_due_dt < sls_order_dt, false) AS due_before_order,
         coalesce(sls_ship_dt > sls_due_dt, false) AS shipped_late
  FROM ({CLEAN_SALES_ROWS}) c) t
WHERE ship_before_order OR due_before_order OR shipped_late
"""

CODE_VALUE_PROFILE = """
SELECT 'crm_cust_info.cst_marital_status' AS column_name, cst_marital_status AS raw_value,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'MARRIED' WHEN 'S' THEN 'SINGLE'
            ELSE 'UNKNOWN' END AS standard_value, count(*) AS row_count
FROM crm_cust_info GROUP BY cst_marital_status
UNION ALL
SELECT 'crm_cust_info.cst_gndr', cst_gndr,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'FEMALE' WHEN 'M' THEN 'MALE'
            ELSE 'UNKNOWN' END, count(*)
FROM crm_cust_info GROUP BY cst_gndr
UNION ALL
SELECT 'crm_prd_info.prd_line', prd_line,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'Unknown' END, count(*)
FROM crm_prd_info GROUP BY prd_line
UNION ALL
SELECT 'erp_cust_az12.gen', gen,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END, count(*)
FROM erp_cust_az12 GROUP BY gen
UNION ALL
SELECT 'erp_loc_a101.cntry', cntry,
       CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            ELSE trim(cntry, ' ') END, count(*)
FROM erp_loc_a101 GROUP BY cntry
"""


def _erp_keys(rows: str) -> str:
    return f"SELECT upper(rtrim(cid, ' ')) AS k FROM ({rows}) r"


KEY_CONFORMANCE_REPORT = f"""
WITH cust AS ({CLEAN_CUSTOMER_ROWS}),
     crm AS (SELECT DISTINCT upper(rtrim(cst_key, ' ')) AS k FROM cust),
     demo AS ({_erp_keys(CLEAN_DEMOGRAPHIC_ROWS)}),
     loc AS ({_erp_keys(CLEAN_LOCATION_ROWS)})
SELECT 'erp_cust_az12' AS source_table,
  (SELECT count(*) FROM demo) AS erp_rows,
  (SELECT count(*) FROM demo WHERE k IN (SELECT k FROM crm WHERE k IS NOT NULL)) AS matched_rows,
  (SELECT count(DISTINCT k) FROM demo WHERE k IS NOT NULL
     AND k NOT IN (SELECT k FROM crm WHERE k IS NOT NULL)) AS unmatched_ids,
  (SELECT count(*) FROM (SELECT k FROM demo WHERE k IN (SELECT k FROM crm WHERE k IS NOT NULL)
     GROUP BY k HAVING count(*) > 1) x) AS repeated_ids,
  (SELECT count(*) FROM cust c WHERE NOT EXISTS (
     SELECT 1 FROM demo d WHERE d.k = upper(rtrim(c.cst_key, ' ')))) AS crm_without_row
UNION ALL
SELECT 'erp_loc_a101',
  (SELECT count(*) FROM loc),
  (SELECT count(*) FROM loc WHERE k IN (SELECT k FROM crm WHERE k IS NOT NULL)),
  (SELECT count(DISTINCT k) FROM loc WHERE k IS NOT NULL
     AND k NOT IN (SELECT k FROM crm WHERE k IS NOT NULL)),
  (SELECT count(*) FROM (SELECT k FROM loc WHERE k IN (SELECT k FROM crm WHERE k IS NOT NULL)
     GROUP BY k HAVING count(*) > 1) x),
  (SELECT count(*) FROM cust c WHERE NOT EXISTS (
     SELECT 1 FROM loc d WHERE d.k = upper(rtrim(c.cst_key, ' '))))
"""

DUPLICATE_SALES_LINES = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
       sls_quantity, sls_price, count(*) AS copies
FROM crm_sales_details
GROUP BY ALL HAVING count(*) >= 2
"""

CUSTOMER_VERSION_CONFLICTS = """
WITH r AS (SELECT * FROM crm_cust_info WHERE cst_id IS NOT NULL),
     d AS (SELECT DISTINCT * FROM r),
     agg AS (SELECT cst_id, count(*) AS row_count, max(cst_create_date) AS latest_date,
                    count(*) FILTER (WHERE cst_create_date IS NULL) AS null_dates
             FROM r GROUP BY cst_id),
     dd AS (SELECT cst_id, count(*) AS distinct_rows FROM d GROUP BY cst_id),
     lat AS (SELECT d.cst_id, count(*) AS at_latest FROM d JOIN agg a
               ON a.cst_id = d.cst_id AND d.cst_create_date = a.latest_date GROUP BY d.cst_id)
SELECT a.cst_id, a.row_count, dd.distinct_rows, a.latest_date, a.null_dates,
       (coalesce(lat.at_latest, 0) >= 2) OR (a.latest_date IS NULL AND dd.distinct_rows > 1)
         AS ambiguous
FROM agg a JOIN dd ON dd.cst_id = a.cst_id LEFT JOIN lat ON lat.cst_id = a.cst_id
WHERE a.row_count >= 2
"""

PRODUCT_HISTORY_ANOMALIES = """
WITH b AS (SELECT prd_id, prd_key, prd_start_dt, prd_end_dt,
                  upper(rtrim(prd_key, ' ')) AS rk,
                  upper(rtrim(substring(prd_key, 7), ' ')) AS sk FROM crm_prd_info),
     f AS (
  SELECT prd_id, prd_key,
         EXISTS (SELECT 1 FROM b o WHERE o.rk = b.rk AND o.prd_start_dt = b.prd_start_dt
                 AND o.prd_id IS DISTINCT FROM b.prd_id) AS tied_start,
         coalesce(prd_end_dt < prd_start_dt, false) AS source_end_before_start,
         coalesce((SELECT count(DISTINCT o.rk) FROM b o WHERE o.sk = b.sk) >= 2, false)
           AS short_key_shared
  FROM b)
SELECT * FROM f WHERE tied_start OR source_end_before_start OR short_key_shared
"""

UNMATCHED_CATEGORY_IDS = f"""
SELECT cat_id, count(*) AS versions, count(*) FILTER (WHERE prd_end_dt IS NULL) AS current_versions
FROM ({CLEAN_PRODUCT_ROWS}) p
WHERE NOT EXISTS (SELECT 1 FROM erp_px_cat_g1v2 c
                  WHERE upper(rtrim(c.id, ' ')) = upper(rtrim(p.cat_id, ' ')))
GROUP BY cat_id
"""

FACT_LINE_MULTIPLICATION = f"""
WITH s AS ({CLEAN_SALES_ROWS}),
     m AS (
  SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id,
         (SELECT count(*) FROM ({DIM_PRODUCTS}) p
            WHERE upper(rtrim(p.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' ')))
           AS product_matches,
         (SELECT count(*) FROM ({DIM_CUSTOMERS}) c WHERE c.customer_id = s.sls_cust_id)
           AS customer_matches
  FROM s)
SELECT *, CAST(greatest(product_matches, 1) * greatest(customer_matches, 1) AS BIGINT) AS fact_rows
FROM m WHERE greatest(product_matches, 1) * greatest(customer_matches, 1) > 1
"""
