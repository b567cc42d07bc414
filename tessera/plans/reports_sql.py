"""DuckDB SQL stating the expected results of the reports."""

from tessera.plans.gold_sql import DIM_CUSTOMERS, FACT_SALES, SALES_FLAT
from tessera.plans.silver_sql import CLEAN_PRODUCT_ROWS, CLEAN_SALES_ROWS

REPORT_SALES_MONTHLY = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_amount,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
       count(DISTINCT order_number) AS order_count,
       count(DISTINCT customer_key) AS customer_count
FROM ({FACT_SALES}) f GROUP BY 1
"""

REPORT_CUSTOMERS = f"""
SELECT c.customer_key, c.customer_id, c.customer_number, c.country,
       count(DISTINCT f.order_number) AS order_count,
       CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_amount,
       CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS total_quantity,
       min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date
FROM ({DIM_CUSTOMERS}) c LEFT JOIN ({FACT_SALES}) f ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.customer_id, c.customer_number, c.country
"""


def _pareto(key: str) -> str:
    return f"""
WITH t AS (SELECT {key}, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_amount
           FROM ({FACT_SALES}) f WHERE {key} IS NOT NULL GROUP BY {key}),
     r AS (SELECT {key}, total_amount,
                  row_number() OVER (ORDER BY total_amount DESC, {key} ASC) AS rank,
                  sum(total_amount) OVER (ORDER BY total_amount DESC, {key} ASC
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                    AS running,
                  sum(total_amount) OVER () AS grand
           FROM t),
     s AS (SELECT *, CASE WHEN grand <> 0 THEN CAST(running AS DOUBLE) / CAST(grand AS DOUBLE)
                     END AS cumulative_share FROM r)
SELECT {key}, total_amount, CAST(rank AS BIGINT) AS rank, cumulative_share,
       coalesce(rank <= (SELECT min(rank) FROM s WHERE cumulative_share >= 0.8), false)
         AS in_top_80
FROM s
"""


PARETO_PRODUCTS = _pareto("product_key")
PARETO_CUSTOMERS = _pareto("customer_key")

CATEGORY_ROLLUP = f"""
SELECT CASE grouping(category, subcategory) WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category'
            ELSE 'total' END AS level,
       category, subcategory,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       count(*) AS line_count
FROM ({SALES_FLAT}) f GROUP BY ROLLUP (category, subcategory)
"""

COUNTRY_GENDER_CUBE = f"""
SELECT country, gender, grouping(country) = 1 AS country_all, grouping(gender) = 1 AS gender_all,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue,
       count(DISTINCT customer_id) AS customers, count(*) AS line_count
FROM ({SALES_FLAT}) f GROUP BY CUBE (country, gender)
"""

ORDER_TOTALS = f"""
SELECT sls_ord_num, count(*) AS line_count,
       CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS total_amount,
       CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS total_quantity,
       min(sls_order_dt) AS order_date, count(DISTINCT sls_cust_id) AS customer_ids
FROM ({CLEAN_SALES_ROWS}) s GROUP BY sls_ord_num
"""

SHIPPING_LEAD_TIME = f"""
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, count(*) AS lines,
       avg(sls_ship_dt - sls_order_dt) AS avg_days,
       CAST(min(sls_ship_dt - sls_order_dt) AS INTEGER) AS min_days,
       CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_days,
       CASE WHEN count(sls_due_dt) > 0
            THEN count(*) FILTER (WHERE sls_due_dt IS NOT NULL AND sls_ship_dt > sls_due_dt)
                 / count(sls_due_dt) END AS late_share
FROM ({CLEAN_SALES_ROWS}) s
WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL
GROUP BY 1
"""

CUSTOMER_AGE_BANDS = f"""
WITH a AS (SELECT *, CASE WHEN birth_date IS NULL THEN NULL
                     ELSE date_part('year', DATE '2015-01-01') - date_part('year', birth_date)
                          - CASE WHEN strftime(DATE '2015-01-01', '%m%d') < strftime(birth_date, '%m%d')
                                 THEN 1 ELSE 0 END END AS age
           FROM ({SALES_FLAT}) f)
SELECT CASE WHEN birth_date IS NULL THEN 'unknown' WHEN age < 25 THEN 'under 25'
            WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54'
            WHEN age < 65 THEN '55-64' ELSE '65+' END AS band,
       count(DISTINCT customer_id) AS customers,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue, count(*) AS line_count
FROM a GROUP BY 1
"""

RUNNING_CUSTOMER_REVENUE = f"""
WITH f AS (SELECT * FROM ({FACT_SALES}) x WHERE customer_key IS NOT NULL AND order_date IS NOT NULL)
SELECT customer_key, order_number, order_date, sales_amount,
       CAST(coalesce(sum(sales_amount) OVER (PARTITION BY customer_key ORDER BY order_date
              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS running_amount,
       CAST(dense_rank() OVER (PARTITION BY customer_key ORDER BY order_date) AS INTEGER)
         AS order_rank
FROM f
"""

MONTHLY_REVENUE_GROWTH = f"""
WITH m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
                  CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
           FROM ({FACT_SALES}) f WHERE order_date IS NOT NULL GROUP BY 1),
     cal AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE)
               AS month FROM m),
     r AS (SELECT cal.month, CAST(coalesce(m.revenue, 0) AS BIGINT) AS revenue
           FROM cal LEFT JOIN m ON m.month = cal.month)
SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS previous_revenue,
       CASE WHEN lag(revenue) OVER (ORDER BY month) <> 0
            THEN revenue / lag(revenue) OVER (ORDER BY month) - 1 END AS growth
FROM r
"""

_CUSTOMER_MONTHS = f"""
SELECT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month,
       sum(sales_amount) AS amount
FROM ({FACT_SALES}) f WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1, 2
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH cm AS ({_CUSTOMER_MONTHS}),
     c AS (SELECT customer_key, min(month) AS cohort_month FROM cm GROUP BY 1),
     sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, cm.month) AS INTEGER) AS months_since,
       sz.cohort_size, count(*) AS active_customers, count(*) / sz.cohort_size AS retention
FROM cm JOIN c USING (customer_key) JOIN sz USING (cohort_month)
GROUP BY c.cohort_month, months_since, sz.cohort_size
"""

NEW_VS_RETURNING_CUSTOMERS = f"""
WITH cm AS ({_CUSTOMER_MONTHS}),
     c AS (SELECT customer_key, min(month) AS first_month FROM cm GROUP BY 1)
SELECT cm.month,
       count(*) FILTER (WHERE cm.month = c.first_month) AS new_customers,
       count(*) FILTER (WHERE cm.month > c.first_month) AS returning_customers,
       CAST(coalesce(sum(amount) FILTER (WHERE cm.month = c.first_month), 0) AS BIGINT)
         AS new_revenue,
       CAST(coalesce(sum(amount) FILTER (WHERE cm.month > c.first_month), 0) AS BIGINT)
         AS returning_revenue
FROM cm JOIN c USING (customer_key) GROUP BY cm.month
"""


def _top(group: str, item: str, n: int) -> str:
    return f"""
SELECT {group}, {item}, revenue, CAST(rank AS INTEGER) AS rank FROM (
  SELECT {group}, {item}, revenue,
         row_number() OVER (PARTITION BY {group} ORDER BY revenue DESC, {item} ASC) AS rank
  FROM (SELECT {group}, {item}, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
        FROM ({SALES_FLAT}) f WHERE {item} IS NOT NULL GROUP BY {group}, {item}) g) r
WHERE rank <= {n}
"""


TOP_PRODUCTS_PER_CATEGORY = _top("category", "product_number", 5)
TOP_CUSTOMERS_PER_COUNTRY = _top("country", "customer_id", 10)

SALES_PRODUCT_ASOF = f"""
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id, s.sls_order_dt AS order_date, s.sls_sales,
       s.sls_quantity, p.prd_id, p.prd_cost AS version_cost, p.prd_start_dt AS version_start
FROM ({CLEAN_SALES_ROWS}) s
LEFT JOIN ({CLEAN_PRODUCT_ROWS}) p
  ON upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
 AND p.prd_start_dt <= s.sls_order_dt
 AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt)
"""

PRODUCT_COST_HISTORY = """
SELECT prd_id, substring(prd_key, 7) AS prd_key, CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(coalesce(prd_cost, 0) AS INTEGER) AS prd_cost,
       CAST(lag(coalesce(prd_cost, 0)) OVER w AS INTEGER) AS previous_cost,
       CAST(coalesce(prd_cost, 0) - lag(coalesce(prd_cost, 0)) OVER w AS INTEGER) AS cost_change,
       CAST(row_number() OVER w AS INTEGER) AS version_no
FROM crm_prd_info
WINDOW w AS (PARTITION BY upper(rtrim(prd_key, ' '))
             ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST)
"""

REPORT_PRODUCT_MARGIN = f"""
WITH lines AS (
  SELECT upper(rtrim(sls_prd_key, ' ')) AS product_key, sls_order_dt AS day, sls_sales, sls_quantity,
         row_number() OVER () AS line
  FROM ({CLEAN_SALES_ROWS}) s WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL),
costed AS (
  SELECT l.line, arg_max(v.prd_cost, (v.prd_start_dt, v.prd_id)) AS cost
  FROM lines l JOIN ({CLEAN_PRODUCT_ROWS}) v ON upper(rtrim(v.prd_key, ' ')) = l.product_key AND v.prd_start_dt <= l.day
  WHERE l.sls_sales IS NOT NULL AND l.sls_quantity IS NOT NULL
  GROUP BY l.line)
SELECT product_key, CAST(date_trunc('month', day) AS DATE) AS month,
       CAST(coalesce(sum(CASE WHEN cost IS NOT NULL THEN sls_sales END), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(CAST(sls_quantity AS BIGINT) * cost), 0) AS BIGINT) AS cost,
       CAST(coalesce(sum(CASE WHEN cost IS NOT NULL THEN sls_sales END), 0)
            - coalesce(sum(CAST(sls_quantity AS BIGINT) * cost), 0) AS BIGINT) AS margin,
       count(*) FILTER (WHERE cost IS NULL) AS uncosted_lines
FROM lines LEFT JOIN costed USING (line)
GROUP BY ALL
"""
