"""DuckDB SQL stating the expected audit counts of the layer loads."""

from tessera.plans.gold_sql import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES
from tessera.schemas import TABLE_ORDER
from tessera.sources.feeds_sql import BRONZE_FROM_FEEDS, CLASSIFIED_LINES

LOAD_BRONZE = f"""
SELECT 'bronze' AS layer, t.table_name,
       count(*) FILTER (WHERE c.status = 'loaded') AS rows_loaded,
       count(*) FILTER (WHERE c.status = 'rejected') AS rows_rejected, 'ok' AS status
FROM (VALUES {', '.join(f"('{t}')" for t in TABLE_ORDER)}) t(table_name)
LEFT JOIN ({CLASSIFIED_LINES}) c ON c.table_name = t.table_name
GROUP BY t.table_name
"""

_SILVER_COUNTS = " UNION ALL ".join(
    ["SELECT 'crm_cust_info' AS table_name, count(DISTINCT cst_id) AS n FROM crm_cust_info"]
    + [f"SELECT '{t}', count(*) FROM {t}" for t in TABLE_ORDER[1:]])

LOAD_SILVER = f"""
SELECT 'silver' AS layer, table_name, n AS rows_written, 'ok' AS status FROM ({_SILVER_COUNTS}) s
"""

_GOLD_COUNTS = f"""
SELECT 'dim_customers' AS table_name, count(*) AS n FROM ({DIM_CUSTOMERS}) a
UNION ALL SELECT 'dim_products', count(*) FROM ({DIM_PRODUCTS}) b
UNION ALL SELECT 'fact_sales', count(*) FROM ({FACT_SALES}) c
"""

LOAD_GOLD = f"""
SELECT 'gold' AS layer, table_name, n AS rows_written, 'ok' AS status FROM ({_GOLD_COUNTS}) g
"""

_BRONZE_COUNTS = f"""
SELECT t.table_name, count(*) FILTER (WHERE c.status = 'loaded') AS n,
       count(*) FILTER (WHERE c.status = 'rejected') AS rejected
FROM (VALUES {', '.join(f"('{t}')" for t in TABLE_ORDER)}) t(table_name)
LEFT JOIN ({CLASSIFIED_LINES}) c ON c.table_name = t.table_name
GROUP BY t.table_name
"""

WAREHOUSE_REFRESH = f"""
SELECT 'bronze' AS layer, table_name, n AS rows, rejected, 'ok' AS status FROM ({_BRONZE_COUNTS}) b
UNION ALL
SELECT * FROM (
  {BRONZE_FROM_FEEDS}
  SELECT 'silver', table_name, n, 0, 'ok' FROM ({_SILVER_COUNTS}) s
  UNION ALL
  SELECT 'gold', table_name, n, 0, 'ok' FROM ({_GOLD_COUNTS}) g) fed
"""

WAREHOUSE_CLEANUP = f"""
SELECT layer, table_name, 3 AS versions_before, 2 AS versions_while_read, 1 AS versions_after,
       rows_written AS reader_rows, rows_written AS row_count
FROM ({LOAD_SILVER} UNION ALL {LOAD_GOLD}) loaded
"""
