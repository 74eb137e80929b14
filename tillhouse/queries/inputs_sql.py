"""DuckDB CTEs for the shared query inputs, as a WITH clause to prepend to other SQL."""

INPUT_CTES = """
WITH RECURSIVE
staged AS (
    SELECT store_id AS store_key, sale_date, day_of_week, coalesce(sales, 0)::BIGINT AS sales,
           coalesce(customers, 0) AS customers, coalesce(open_flag, 0) AS open_flag, coalesce(promo, 0) AS promo,
           coalesce(state_holiday, '0') AS state_holiday, coalesce(school_holiday, 0) AS school_holiday
    FROM store_days
),
facts AS (
    SELECT TRY_CAST(store_key::HUGEINT * 100000000 + strftime(sale_date, '%Y%m%d')::INT AS BIGINT) AS sales_key,
           store_key, strftime(sale_date, '%Y%m%d')::INT AS date_key, * EXCLUDE (store_key, day_of_week)
    FROM staged
),
listed AS (
    SELECT store_id AS store_key, store_type, assortment,
           CASE assortment WHEN 'a' THEN 'basic' WHEN 'b' THEN 'extra' WHEN 'c' THEN 'extended' ELSE 'unknown' END
               AS assortment_name,
           competition_distance
    FROM stores
),
series AS (
    SELECT store_key AS store_id, sale_date AS date, sum(sales)::BIGINT AS sales, sum(promo)::DOUBLE AS promo_rate,
           sum(open_flag)::BIGINT AS open_stores,
           row_number() OVER (PARTITION BY store_key ORDER BY sale_date) - 1 AS t,
           count(*) OVER (PARTITION BY store_key) AS n
    FROM staged GROUP BY store_key, sale_date
),
panel AS (
    SELECT store_key, sale_date, isodow(sale_date)::INT AS day_of_week, sales, promo FROM staged WHERE open_flag = 1
),
messages AS (
    SELECT DISTINCT feed_id, received_at, store_id AS store_key, sale_date, day_of_week,
           coalesce(sales, 0)::BIGINT AS sales, coalesce(customers, 0) AS customers,
           coalesce(open_flag, 0) AS open_flag, coalesce(promo, 0) AS promo,
           coalesce(state_holiday, '0') AS state_holiday, coalesce(school_holiday, 0) AS school_holiday
    FROM sales_feed
),
winners AS (
    SELECT * FROM messages
    QUALIFY row_number() OVER (PARTITION BY store_key, sale_date ORDER BY received_at DESC, feed_id DESC) = 1
)"""
