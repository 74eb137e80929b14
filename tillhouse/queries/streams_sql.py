"""DuckDB reference SQL for the streaming output tables after all input has been processed."""

from tillhouse.queries.inputs_sql import INPUT_CTES
from tillhouse.queries.promotions_sql import COHORT_STATISTICS
from tillhouse.queries.reports_sql import DAILY_SALES

DISTINCT_MESSAGES = f"{INPUT_CTES} SELECT * FROM messages"

LATEST_SALES_RECORDS = f"""{INPUT_CTES}
SELECT store_key, sale_date, feed_id, received_at, sales, customers, open_flag, promo FROM winners
"""

HOURLY_ERROR_COUNTS = """
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, count(*) AS n_messages,
       count(*) FILTER (store_id NOT IN (SELECT store_id FROM stores)) AS n_unknown_store,
       count(*) - count(sales) AS n_null_sales,
       count(*) FILTER (open_flag NOT IN (0, 1) OR promo NOT IN (0, 1)) AS n_bad_flag,
       count(*) FILTER (make_timestamp(epoch_us(received_at))::DATE - sale_date > 1) AS n_late
FROM (SELECT DISTINCT * FROM sales_feed) GROUP BY 1
"""

DAILY_FORECAST_ERRORS = f"""{INPUT_CTES}
SELECT model, forecast_date, count(*) AS n_stores, sum(sales)::BIGINT AS actual_sales,
       sum(predicted_sales) AS predicted_sales, avg(abs(sales - predicted_sales)) AS mae
FROM plan_forecasts JOIN winners ON store_id = store_key AND forecast_date = sale_date
WHERE isfinite(predicted_sales) GROUP BY 1, 2
"""

DAILY_TOTALS = (
    f"SELECT * EXCLUDE (year, month, day_of_week, is_weekend) FROM ({DAILY_SALES})"
)

PROMO_TESTS_BY_TYPE = f"""{INPUT_CTES}
SELECT * EXCLUDE (v1, v0)
FROM (SELECT store_type, {COHORT_STATISTICS} FROM panel JOIN listed USING (store_key) GROUP BY 1)
"""

NEXT_DAY_FEATURES = f"""{INPUT_CTES}
SELECT store_id, max(date) AS last_date, max(sales) FILTER (t = n - 1) AS lag_1, max(sales) FILTER (t = n - 7) AS lag_7,
       avg(sales) FILTER (n >= 7 AND t >= n - 7) AS roll_mean_7,
       avg(sales) FILTER (n >= 28 AND t >= n - 28) AS roll_mean_28
FROM series GROUP BY 1
"""
