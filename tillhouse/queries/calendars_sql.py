"""DuckDB reference SQL for the calendar queries."""

from tillhouse.queries.inputs_sql import INPUT_CTES

_STATE_HOLIDAY = """
    CASE WHEN strftime(sale_date, '%m-%d') IN ('01-01', '05-01', '10-03') THEN 'a'
         WHEN strftime(sale_date, '%m-%d') = '04-01' THEN 'b'
         WHEN strftime(sale_date, '%m-%d') IN ('12-25', '12-26') THEN 'c' ELSE '0' END"""
_SCHOOL_HOLIDAY = "(month(sale_date) IN (7, 8) OR strftime(sale_date, '%m-%d') NOT BETWEEN '01-07' AND '12-19')::INT"
_BLOCK = "((sale_date - (SELECT min(sale_date) FROM store_days)) // 14)::INT"
_PLANNED_PROMO = f"(({_BLOCK} & 1) = (store_key & 1) AND isodow(sale_date) < 7)::INT"
_LISTED_CLOSURE = "EXISTS (FROM store_closures c WHERE c.store_id = store_key AND c.closed_on = sale_date)"

STORE_DAY_GRID = """
WITH days AS (SELECT generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY) FROM store_days),
grid AS (SELECT store_id, unnest((FROM days))::DATE AS date FROM stores)
SELECT grid.store_id, date, isodow(date)::INT AS day_of_week, count(sale_date) AS n_rows
FROM grid LEFT JOIN store_days ON grid.store_id = store_days.store_id AND date = sale_date GROUP BY 1, 2
"""

HOLIDAY_TAGS = f"""{INPUT_CTES}
SELECT store_key AS store_id, sale_date, {_STATE_HOLIDAY} AS rule_state_holiday,
       {_SCHOOL_HOLIDAY} AS rule_school_holiday, state_holiday <> rule_state_holiday AS state_differs,
       school_holiday <> rule_school_holiday AS school_differs
FROM staged
"""

PROMO_BLOCKS = f"""{INPUT_CTES}
SELECT * EXCLUDE promo, promo = planned_promo AS followed
FROM (SELECT store_key AS store_id, sale_date, {_BLOCK} AS block, {_PLANNED_PROMO} AS planned_promo, promo FROM staged)
"""

SALES_AFTER_CLOSURES = f"""{INPUT_CTES},
marked AS (
    SELECT *, CASE WHEN isodow(sale_date) = 7 THEN 'sunday' WHEN state_holiday IN ('a', 'b', 'c') THEN 'holiday'
                   WHEN {_LISTED_CLOSURE} THEN 'closure' END AS closed_for
    FROM staged
)
SELECT store_key AS store_id, sale_date, if(closed_for IS NULL, open_flag, 0) AS open_flag,
       if(closed_for IS NULL, sales, 0) AS sales, if(closed_for IS NULL, customers, 0) AS customers, promo, closed_for
FROM marked
"""

PLANNING_CALENDAR = f"""
WITH grid AS (
    SELECT store_id AS store_key, (SELECT max(sale_date) FROM store_days) + unnest(range(1, 43))::INT AS sale_date
    FROM stores
)
SELECT store_key AS store_id, sale_date AS date, isodow(sale_date)::INT AS day_of_week,
       {_STATE_HOLIDAY} AS state_holiday, {_SCHOOL_HOLIDAY} AS school_holiday, {_PLANNED_PROMO} AS promo,
       (day_of_week < 7 AND state_holiday = '0' AND NOT {_LISTED_CLOSURE})::INT AS open_flag
FROM grid WHERE sale_date IS NOT NULL
"""

CLOSURE_LOST_SALES = f"""{INPUT_CTES},
days AS (
    SELECT *, {_LISTED_CLOSURE} AS closed
    FROM (SELECT store_key, sale_date, sum(sales)::BIGINT AS total, bool_or(open_flag = 1) AS traded
          FROM staged GROUP BY 1, 2)
)
SELECT a.store_key AS store_id, a.sale_date AS closed_on, a.total AS actual_sales, avg(b.total) AS usual_sales,
       usual_sales - a.total AS lost_sales
FROM days a LEFT JOIN (FROM days WHERE traded AND NOT closed) b
    ON a.store_key = b.store_key AND isodow(a.sale_date) = isodow(b.sale_date)
WHERE a.closed GROUP BY 1, 2, 3
"""
