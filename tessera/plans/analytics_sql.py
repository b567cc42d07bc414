"""DuckDB SQL stating the expected results of the exact analytics queries."""

from tessera.plans.silver_sql import CLEAN_SALES_ROWS

_BASKETS = """
SELECT DISTINCT sls_ord_num, upper(rtrim(sls_prd_key, ' ')) AS item FROM crm_sales_details
WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
"""

BASKET_PRODUCT_PAIRS = f"""
WITH b AS ({_BASKETS}),
     n AS (SELECT count(DISTINCT sls_ord_num) AS baskets FROM b),
     i AS (SELECT item, count(*) AS orders FROM b GROUP BY item),
     p AS (SELECT x.item AS product_a, y.item AS product_b, count(*) AS pair_orders
           FROM b x JOIN b y ON x.sls_ord_num = y.sls_ord_num AND x.item < y.item
           GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT p.product_a, p.product_b, p.pair_orders,
       p.pair_orders / n.baskets AS support,
       p.pair_orders / ia.orders AS confidence_ab,
       p.pair_orders / ib.orders AS confidence_ba
FROM p, n, i ia, i ib WHERE ia.item = p.product_a AND ib.item = p.product_b
"""

SALES_AMOUNT_ANOMALIES = f"""
WITH c AS (SELECT *, upper(rtrim(sls_prd_key, ' ')) AS pk FROM ({CLEAN_SALES_ROWS}) s),
     r AS (SELECT pk, sls_sales,
                  row_number() OVER (PARTITION BY pk ORDER BY sls_sales) AS pos,
                  count(*) OVER (PARTITION BY pk) AS k
           FROM c WHERE pk IS NOT NULL AND sls_sales > 0),
     m AS (SELECT pk, min(sls_sales) AS median_amount FROM r WHERE pos = ceil(k / 2.0) GROUP BY pk)
SELECT c.sls_ord_num, c.sls_prd_key, c.sls_cust_id, c.sls_sales, m.median_amount,
       c.sls_sales / m.median_amount AS ratio
FROM c JOIN m USING (pk) WHERE c.sls_sales > 10 * m.median_amount
"""
