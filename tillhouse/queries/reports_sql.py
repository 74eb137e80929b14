"""DuckDB reference SQL for the sales reports."""

from tillhouse.queries.inputs_sql import INPUT_CTES

_TOTALS = "sum(sales)::BIGINT AS total_sales, sum(customers)::BIGINT AS total_customers"

DAILY_SALES = f"""{INPUT_CTES}
SELECT sale_date AS date_day, year(sale_date)::INT AS year, month(sale_date)::INT AS month,
       isodow(sale_date)::INT AS day_of_week, isodow(sale_date) > 5 AS is_weekend, {_TOTALS},
       sum(open_flag)::BIGINT AS open_stores, avg(promo) AS promo_rate,
       coalesce(sum(sales) FILTER (open_flag = 1), 0) / nullif(open_stores, 0) AS avg_sales_per_open_store
FROM staged GROUP BY sale_date
"""

STORE_SUMMARY = f"""{INPUT_CTES}
SELECT store_key, store_type, assortment_name, competition_distance, sum(sales)::BIGINT AS total_sales,
       avg(sales) FILTER (open_flag = 1) AS avg_open_day_sales, avg(promo) AS promo_rate
FROM staged JOIN listed USING (store_key) GROUP BY ALL
"""

HEADLINE_KPIS = f"""{INPUT_CTES}
SELECT sum(sales)::BIGINT AS total_sales, sum(sales) / count(DISTINCT sale_date) AS avg_daily_sales,
       sum(customers)::BIGINT AS total_customers, min(sale_date) AS first_day, max(sale_date) AS last_day,
       (SELECT count(*) FROM listed SEMI JOIN staged USING (store_key)) AS n_stores
FROM staged
"""

MONTHLY_SALES = f"{INPUT_CTES} SELECT date_trunc('month', sale_date)::DATE AS month, {_TOTALS} FROM staged GROUP BY 1"

RECENT_DAYS = f"""{INPUT_CTES}
SELECT sale_date AS date_day, sum(sales)::BIGINT AS total_sales
FROM staged GROUP BY 1 QUALIFY max(sale_date) OVER () - sale_date <= 120
"""

TOP_STORES = f"""
SELECT row_number() OVER (ORDER BY total_sales DESC, store_key)::INT AS position, *
FROM ({STORE_SUMMARY}) ORDER BY 1 LIMIT 20
"""

DATASET_PROFILE = """
SELECT count(*) AS n_rows, count(DISTINCT store_id) AS n_stores,
       min(sale_date) AS first_day, max(sale_date) AS last_day,
       avg(sales) FILTER (open_flag = 1 AND promo = 1) AS promo_mean,
       avg(sales) FILTER (open_flag = 1 AND promo = 0) AS nonpromo_mean,
       promo_mean / nullif(nonpromo_mean, 0) - 1 AS uplift,
       count(*) FILTER (open_flag = 0 AND sales = 0) AS closed_zero_rows
FROM store_days
"""

SEGMENT_MONTHLY_SALES = f"""{INPUT_CTES},
joined AS (SELECT *, date_trunc('month', sale_date)::DATE AS month FROM staged JOIN listed USING (store_key))
SELECT month, 'segment' AS level, store_type, assortment_name, {_TOTALS}, count(DISTINCT store_key) AS n_stores
FROM joined GROUP BY month, store_type, assortment_name
UNION ALL
SELECT month, 'type', store_type, NULL, {_TOTALS}, count(DISTINCT store_key) FROM joined GROUP BY month, store_type
UNION ALL
SELECT month, 'chain', NULL, NULL, {_TOTALS}, count(DISTINCT store_key) FROM joined GROUP BY month
"""

SALES_BY_COMPETITION = f"""
SELECT store_type, count(*) AS n_stores, avg(x) AS mean_distance, avg(y) AS mean_level,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
FROM (SELECT store_type, competition_distance AS x, avg_open_day_sales AS y FROM ({STORE_SUMMARY}))
WHERE isfinite(x) AND y IS NOT NULL GROUP BY 1
"""
