"""DuckDB reference SQL for the modelling and data quality queries."""

from tillhouse.queries.inputs_sql import INPUT_CTES

STAGED_SALES = f"{INPUT_CTES} SELECT * FROM staged"
STORE_DIMENSION = f"{INPUT_CTES} SELECT * FROM listed"
SALES_FACT = f"{INPUT_CTES} SELECT * FROM facts"

DATE_DIMENSION = """
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS date_day, isodow(d)::INT AS day_of_week, dayname(d) AS day_name,
       month(d)::INT AS month, strftime(d, '%b') AS month_name, year(d)::INT AS year, quarter(d)::INT AS quarter,
       weekofyear(d)::INT AS week_of_year, isodow(d) > 5 AS is_weekend
FROM (SELECT DISTINCT sale_date AS d FROM store_days)
"""

WIDE_FACTS = f"""{INPUT_CTES}
SELECT store_key, date_key, sale_date AS date_day, sales, customers, open_flag, promo,
       isodow(sale_date)::INT AS day_of_week, year(sale_date)::INT AS year, month(sale_date)::INT AS month,
       isodow(sale_date) > 5 AS is_weekend, store_type, assortment_name, competition_distance
FROM facts JOIN listed USING (store_key)
"""

_NOT_NULL = "not_null", "SELECT count(*) FROM {table} WHERE {column} IS NULL"
_UNIQUE = (
    "unique",
    "SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY {column} HAVING count({column}) > 1)",
)


def _accepted_values_check(values: str) -> tuple[str, str]:
    return (
        "accepted_values",
        f"SELECT count(DISTINCT {{column}}) FROM {{table}} WHERE {{column}} NOT IN ({values})",
    )


def _relationship_check(parent_table: str) -> tuple[str, str]:
    return (
        "relationships",
        f"SELECT count({{column}}) FROM {{table}} ANTI JOIN {parent_table} USING ({{column}})",
    )


_CHECKS = {
    ("stg_sales", "store_key"): [_NOT_NULL],
    ("stg_sales", "sale_date"): [_NOT_NULL],
    ("stg_store", "store_key"): [_NOT_NULL, _UNIQUE],
    ("stg_store", "assortment_name"): [
        _accepted_values_check("'basic', 'extra', 'extended', 'unknown'")
    ],
    ("dim_store", "store_key"): [_NOT_NULL, _UNIQUE],
    ("dim_store", "assortment_name"): [
        _accepted_values_check("'basic', 'extra', 'extended', 'unknown'")
    ],
    ("dim_date", "date_key"): [_NOT_NULL, _UNIQUE],
    ("dim_date", "day_of_week"): [_accepted_values_check("1, 2, 3, 4, 5, 6, 7")],
    ("fct_sales", "sales_key"): [_NOT_NULL, _UNIQUE],
    ("fct_sales", "store_key"): [_NOT_NULL, _relationship_check("dim_store")],
    ("fct_sales", "date_key"): [_NOT_NULL, _relationship_check("dim_date")],
    ("fct_sales", "sales"): [_NOT_NULL],
    ("fct_sales", "open_flag"): [_accepted_values_check("0, 1")],
    ("fct_sales", "promo"): [_accepted_values_check("0, 1")],
}
_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}', '{column}', '{check_name}', ({sql.format(table=table, column=column)})"
    for (table, column), checks in _CHECKS.items()
    for check_name, sql in checks
)
QUALITY_REPORT = f"""{INPUT_CTES},
stg_sales AS (FROM staged), stg_store AS (FROM listed), dim_store AS (FROM listed), fct_sales AS (FROM facts),
dim_date AS ({DATE_DIMENSION})
SELECT *, failures = 0 AS passed FROM ({_COUNTS}) AS counts(table_name, column_name, check_name, failures)
"""

NULL_CELLS = """
SELECT 'store_days' AS table_name, column_name, id AS store_id, day AS sale_date
FROM (UNPIVOT (SELECT store_id AS id, sale_date AS day, COLUMNS(*) IS NULL FROM store_days)
      ON COLUMNS(* EXCLUDE (id, day)) INTO NAME column_name VALUE missing)
WHERE missing
UNION ALL
SELECT 'stores', column_name, id, NULL
FROM (UNPIVOT (SELECT store_id AS id, COLUMNS(*) IS NULL FROM stores)
      ON COLUMNS(* EXCLUDE id) INTO NAME column_name VALUE missing)
WHERE missing
"""

DUPLICATE_STORE_DAYS = """
SELECT store_id, sale_date, count(*) AS n_rows, count(DISTINCT store_days) AS n_versions
FROM store_days GROUP BY 1, 2 HAVING count(*) > 1
"""

INVALID_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS bad_value, count(*) AS n_rows
    FROM {table} WHERE {column} NOT IN ({values}) GROUP BY {column}"""
    for table, column, values in (
        ("store_days", "day_of_week", "1, 2, 3, 4, 5, 6, 7"),
        ("store_days", "open_flag", "0, 1"),
        ("store_days", "promo", "0, 1"),
        ("store_days", "state_holiday", "'0', 'a', 'b', 'c'"),
        ("store_days", "school_holiday", "0, 1"),
        ("stores", "store_type", "'a', 'b', 'c', 'd'"),
        ("stores", "assortment", "'a', 'b', 'c'"),
    )
)

ORPHAN_FACTS = f"""{INPUT_CTES}
SELECT store_key, date_key, sale_date, sales, customers FROM facts ANTI JOIN listed USING (store_key)
"""

FACTS_WITH_QUALITY_STATUS = f"""{INPUT_CTES}
SELECT store_key, sale_date, sales, open_flag, promo,
       CASE WHEN store_key NOT IN (SELECT store_id FROM stores) THEN 'unknown_store'
            WHEN open_flag NOT IN (0, 1) OR promo NOT IN (0, 1) THEN 'bad_flag'
            WHEN count(*) OVER (PARTITION BY store_key, sale_date) > 1 THEN 'repeated_key'
            ELSE 'clean' END AS status
FROM staged
"""

MISSING_DAY_GAPS = f"""{INPUT_CTES}
SELECT a.store_id, a.date + 1 AS gap_start, b.date - 1 AS gap_end, (b.date - a.date - 1)::INT AS n_days
FROM series a JOIN series b ON a.store_id = b.store_id AND b.t = a.t + 1
WHERE b.date - a.date > 1
"""

_MERGED = f"""{INPUT_CTES},
merged AS (
    SELECT staged.* FROM staged ANTI JOIN winners USING (store_key, sale_date)
    UNION ALL
    SELECT * EXCLUDE (feed_id, received_at) FROM winners
)"""

MERGED_FACTS = f"""{_MERGED}
SELECT merged.* EXCLUDE day_of_week, feed_id FROM merged LEFT JOIN winners USING (store_key, sale_date)
"""

UPDATED_DAILY_SALES = f"""{_MERGED}
SELECT sale_date AS date_day, sum(sales)::BIGINT AS total_sales, sum(customers)::BIGINT AS total_customers,
       sum(open_flag)::BIGINT AS open_stores,
       (SELECT sum(sales)::BIGINT FROM staged WHERE staged.sale_date = merged.sale_date) AS previous_sales,
       sale_date IN (SELECT sale_date FROM sales_feed) AS refreshed
FROM merged GROUP BY sale_date
"""
