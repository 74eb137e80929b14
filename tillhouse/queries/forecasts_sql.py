"""DuckDB reference SQL for the forecasts that do not require a fitted model."""

from tillhouse.queries.inputs_sql import INPUT_CTES

SEASONAL_NAIVE_BACKTEST = f"""{INPUT_CTES}
SELECT a.store_id, a.date, a.sales AS actual, b.sales AS predicted, abs(a.sales - b.sales) AS abs_error
FROM series a JOIN series b ON a.store_id = b.store_id AND b.t = a.t - 7
WHERE a.t >= a.n - 84
"""

RECURSIVE_WEEKDAY_FORECAST = f"""{INPUT_CTES},
extended(store_id, step, date, y) AS (
    SELECT store_id, 0, max(date), list(sales::DOUBLE ORDER BY date)
    FROM series WHERE n >= 28 AND t >= n - 28 GROUP BY store_id
    UNION ALL
    SELECT store_id, step + 1, date + 1, list_append(y, (y[-7] + y[-14] + y[-21] + y[-28]) / 4)
    FROM extended WHERE step < 42
)
SELECT store_id, step, date, y[-1] AS yhat FROM extended WHERE step > 0
"""
