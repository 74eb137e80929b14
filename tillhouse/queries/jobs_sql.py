"""DuckDB reference SQL for the warehouse job queries."""

from tillhouse.queries.inputs_sql import INPUT_CTES
from tillhouse.queries.reports_sql import DAILY_SALES

STAR_SCHEMA_OBJECTS = f"""{INPUT_CTES}
SELECT 'stg_sales' AS object_name, 'staging' AS layer, 'view' AS kind, count(*) AS n_rows,
       count(DISTINCT (store_key, sale_date)) AS n_keys, sum(sales)::BIGINT AS total_sales
FROM staged
UNION ALL SELECT 'stg_store', 'staging', 'view', count(*), count(DISTINCT store_key), NULL FROM listed
UNION ALL SELECT 'dim_store', 'marts', 'table', count(*), count(DISTINCT store_key), NULL FROM listed
UNION ALL SELECT 'dim_date', 'marts', 'table', count(DISTINCT sale_date), count(DISTINCT date_key), NULL FROM facts
UNION ALL SELECT 'fct_sales', 'marts', 'table', count(*), count(DISTINCT sales_key), sum(sales)::BIGINT FROM facts
"""

_STAR_AND_VIEW_COUNTS = """
SELECT 'fct_sales' AS object_name, count(*) AS n_rows FROM store_days
UNION ALL SELECT 'dim_store', count(*) FROM stores
UNION ALL SELECT unnest(['dim_date', 'daily_sales']), count(DISTINCT sale_date) FROM store_days
UNION ALL SELECT 'store_summary', count(*) FROM stores SEMI JOIN store_days USING (store_id)
"""

PUBLISHED_ROW_COUNTS = f"""
SELECT object_name, true AS available, n_rows FROM ({_STAR_AND_VIEW_COUNTS})
UNION ALL SELECT unnest(['forecast', 'promo_effect']), false, NULL
"""

REFRESHED_ROW_COUNTS = f"""{_STAR_AND_VIEW_COUNTS}
UNION ALL SELECT 'forecast', if(count(DISTINCT sale_date) > 112, 126, 0) FROM store_days
UNION ALL SELECT 'promo_effect', 1
"""

PUBLISHED_DAILY_TOTALS = (
    f"SELECT date_day, total_sales, total_customers, open_stores FROM ({DAILY_SALES})"
)

CHAIN_SERIES = f"""{INPUT_CTES}
SELECT sale_date AS date, sum(sales)::BIGINT AS sales,
       sum(promo) / (SELECT greatest(count(*), 1) FROM stores) AS promo_rate, sum(open_flag)::BIGINT AS open_stores
FROM staged GROUP BY 1
"""
