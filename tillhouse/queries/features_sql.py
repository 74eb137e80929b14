"""DuckDB reference SQL for the time series and feature queries."""

from tillhouse.queries.inputs_sql import INPUT_CTES

_LAGS = ", ".join(f"lag(sales, {k}) OVER w AS lag_{k}" for k in (1, 7, 14, 21, 28))
_WEEKDAY_MEAN = """
    (lag(sales, 7) OVER w + lag(sales, 14) OVER w + lag(sales, 21) OVER w + lag(sales, 28) OVER w) / 4
        AS samedow_mean_4"""
_ROLLING = """
    if(t >= 7, avg(sales) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), NULL) AS roll_mean_7,
    if(t >= 28, avg(sales) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING), NULL) AS roll_mean_28,
    if(t >= 7, stddev_samp(sales) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), NULL) AS roll_std_7"""
_CALENDAR = """
    isodow(date)::INT - 1 AS dow, month(date)::INT AS month, dayofyear(date)::INT AS doy,
    sin(2 * pi() * doy / 365.25) AS doy_sin, cos(2 * pi() * doy / 365.25) AS doy_cos"""
_STORE_DATE_WINDOW = "WINDOW w AS (PARTITION BY store_id ORDER BY date)"

DAILY_SERIES = f"""{INPUT_CTES}
SELECT sale_date AS date, sum(sales)::BIGINT AS sales,
       sum(promo) / (SELECT count(DISTINCT store_id) FROM store_days) AS promo_rate,
       sum(open_flag)::BIGINT AS open_stores
FROM staged GROUP BY 1
"""

SEGMENT_DAILY_SERIES = f"""{INPUT_CTES}
SELECT store_type, sale_date AS date, sum(sales)::BIGINT AS sales, sum(promo) / max(n_stores) AS promo_rate,
       sum(open_flag)::BIGINT AS open_stores
FROM staged JOIN (SELECT *, count(*) OVER (PARTITION BY store_type) AS n_stores FROM listed) USING (store_key)
GROUP BY 1, 2
"""

WEEKDAY_PROFILE = f"""{INPUT_CTES}
SELECT store_id, isodow(date)::INT - 1 AS dow, count(*) AS n_days, avg(promo_rate) AS mean_promo_rate,
       avg(open_stores) AS mean_open_stores
FROM series GROUP BY 1, 2
"""

LAG_FEATURES = f"{INPUT_CTES} SELECT store_id, date, sales, {_LAGS}, {_WEEKDAY_MEAN} FROM series {_STORE_DATE_WINDOW}"
ROLLING_FEATURES = f"{INPUT_CTES} SELECT store_id, date, sales, {_ROLLING} FROM series {_STORE_DATE_WINDOW}"
CALENDAR_TREND_FEATURES = (
    f"{INPUT_CTES} SELECT store_id, date, {_CALENDAR}, t::INT AS trend FROM series"
)

SUPERVISED_FEATURES = f"""{INPUT_CTES}
SELECT store_id, date, sales, promo_rate, open_stores, {_LAGS}, {_ROLLING}, {_WEEKDAY_MEAN}, {_CALENDAR},
       t::INT AS trend
FROM series {_STORE_DATE_WINDOW} QUALIFY lag_28 IS NOT NULL
"""

WALK_FORWARD_FOLDS = f"""{INPUT_CTES},
folds AS (SELECT r AS refit_every, unnest(range(84 // r))::INT AS fold FROM (VALUES (7), (14)) AS intervals(r)),
sides AS (
    SELECT *, t < n - 84 + fold * refit_every AS trains
    FROM series JOIN folds ON t < n - 84 + (fold + 1) * refit_every WHERE n > 84
)
SELECT store_id, refit_every, fold, count(*) FILTER (trains) AS train_rows, max(date) FILTER (trains) AS train_end,
       min(date) FILTER (NOT trains) AS test_start, max(date) AS test_end,
       (sum(sales) FILTER (trains))::BIGINT AS train_sales, (sum(sales) FILTER (NOT trains))::BIGINT AS test_sales
FROM sides GROUP BY 1, 2, 3
"""

FUTURE_COVARIATES = f"""{INPUT_CTES},
ends AS (SELECT store_id, date AS last_date, n, unnest(range(1, 43))::INT AS step FROM series WHERE t = n - 1),
days AS (SELECT *, {_CALENDAR} FROM (SELECT store_id, n, step, last_date + step AS date FROM ends))
SELECT days.* EXCLUDE n, (n - 1 + step)::INT AS trend, coalesce(mean_promo_rate, 0) AS promo_rate,
       coalesce(mean_open_stores, 0) AS open_stores
FROM days LEFT JOIN ({WEEKDAY_PROFILE}) USING (store_id, dow)
"""

DENSE_STORE_FEATURES = f"""{INPUT_CTES},
days AS (
    SELECT store_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM series GROUP BY 1
),
dense AS (
    SELECT store_id, date, t IS NOT NULL AS observed, coalesce(sales, 0) AS sales
    FROM days LEFT JOIN series USING (store_id, date)
)
SELECT *, lag(sales, 7) OVER w AS lag_7, {_WEEKDAY_MEAN},
       if(row_number() OVER w > 28, avg(sales) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING), NULL) AS roll_mean_28
FROM dense {_STORE_DATE_WINDOW}
"""
