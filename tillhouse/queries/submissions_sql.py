"""DuckDB reference SQL for scoring submitted forecasts."""

from tillhouse.queries.inputs_sql import INPUT_CTES

_SCORED = f"""{INPUT_CTES},
finite AS (SELECT * FROM plan_forecasts WHERE isfinite(predicted_sales)),
scored AS (
    SELECT finite.*, sales AS actual_sales, sales - predicted_sales AS residual, t
    FROM finite JOIN series ON finite.store_id = series.store_id AND forecast_date = date
),
errors AS (
    SELECT store_id, model, count(*) AS n_days, list_sum(list_sort(list(abs(residual)))) / count(*) AS mae,
           stddev_pop(residual) AS sigma
    FROM scored GROUP BY 1, 2
),
best AS (SELECT * FROM errors QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY mae, model) = 1),
baselines AS (
    SELECT days.store_id, avg(abs(actual_sales - sales)) AS baseline_mae
    FROM (SELECT DISTINCT store_id, t, actual_sales FROM scored) AS days
    JOIN series ON days.store_id = series.store_id AND series.t = days.t - 7
    GROUP BY 1
)"""

FORECAST_MAE = f"{_SCORED} SELECT * EXCLUDE sigma FROM errors"

MODEL_COMPARISON = f"""{_SCORED}
SELECT store_id, model, mae, baseline_mae, 100 * (1 - mae / nullif(baseline_mae, 0)) AS improvement_pct,
       coalesce(mae < baseline_mae, false) AS beats_baseline
FROM errors LEFT JOIN baselines USING (store_id)
"""

BEST_MODEL_GATE = f"""{_SCORED}
SELECT store_id, model AS best_model, mae AS best_mae, baseline_mae, coalesce(mae < baseline_mae, false) AS passed
FROM best LEFT JOIN baselines USING (store_id)
"""

MODEL_LEADERBOARD = f"""{_SCORED},
overall AS (
    SELECT model, list_sum(list_sort(list(abs(residual)))) / count(*) AS mae, count(*) AS n_days,
           count(DISTINCT store_id) AS n_stores
    FROM scored GROUP BY 1
)
SELECT row_number() OVER (ORDER BY mae, model)::INT AS position, *,
       (SELECT count(*) FROM best WHERE best.model = overall.model) AS stores_won
FROM overall
"""

BACKTEST_INTERVALS = f"""{_SCORED}
SELECT store_id, model, forecast_date, actual_sales, predicted_sales, sigma,
       predicted_sales - 1.96 * sigma AS yhat_lower, predicted_sales + 1.96 * sigma AS yhat_upper,
       actual_sales < yhat_lower OR actual_sales > yhat_upper AS outside
FROM scored JOIN errors USING (store_id, model)
"""

FORECAST_TABLE = f"""{_SCORED},
kept AS (
    SELECT finite.*, actual_sales, sigma, forecast_date > last_date AS is_future
    FROM finite JOIN best USING (store_id, model)
    JOIN (SELECT store_id, max(date) AS last_date FROM series GROUP BY 1) USING (store_id)
    LEFT JOIN scored USING (store_id, model, forecast_date)
)
SELECT forecast_date, store_id::VARCHAR AS segment, model, actual_sales, predicted_sales,
       if(is_future, greatest(predicted_sales - 1.96 * sigma, 0), predicted_sales - 1.96 * sigma) AS yhat_lower,
       predicted_sales + 1.96 * sigma AS yhat_upper, is_future
FROM kept WHERE is_future OR actual_sales IS NOT NULL
"""

FORECAST_SLICES = f"""
SELECT if(is_future, 'future', 'backtest') AS slice, segment, forecast_date, model, actual_sales, predicted_sales,
       if(is_future, yhat_lower, NULL) AS yhat_lower, if(is_future, yhat_upper, NULL) AS yhat_upper
FROM ({FORECAST_TABLE})
"""

_SUMS = "count(*) AS n_stores, sum(predicted_sales) AS predicted_sales, sum(actual_sales)::BIGINT AS actual_sales"
BOTTOM_UP_FORECAST = f"""{_SCORED},
typed AS (
    SELECT finite.*, store_type, actual_sales
    FROM finite JOIN stores USING (store_id) LEFT JOIN scored USING (store_id, model, forecast_date)
)
SELECT model, forecast_date, 'type' AS level, store_type, {_SUMS} FROM typed GROUP BY 1, 2, 4
UNION ALL
SELECT model, forecast_date, 'chain', NULL, {_SUMS} FROM typed GROUP BY 1, 2
"""
