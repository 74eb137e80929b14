"""DuckDB reference SQL for the loading queries."""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def _split_fields_sql(table: str, n_fields: int) -> str:
    """Build SQL that splits the table's CSV data lines into unquoted fields f1, f2, etc."""
    line_pattern = "^" + ",".join([_FIELD_PATTERN] * n_fields) + "$"
    raw_exprs = [
        f"regexp_extract(line_text, '{line_pattern}', {i})"
        for i in range(1, n_fields + 1)
    ]
    unquoted_exprs = [
        f"""nullif(replace(regexp_replace({expr}, '^"|"$', '', 'g'), '""', '"'), '')"""
        for expr in raw_exprs
    ]
    select_list = ", ".join(
        f"{expr} AS f{i}" for i, expr in enumerate(unquoted_exprs, 1)
    )
    return f"""
        SELECT *, regexp_full_match(line_text, '{line_pattern}') AS well_formed, {select_list}
        FROM {table} WHERE line_no <> 1 AND line_text <> ''"""


def _parse_integer_sql(field: str, sql_type: str = "INT") -> str:
    return rf"if(regexp_full_match({field}, '-?[0-9]+(\.0)?'), TRY_CAST(split_part({field}, '.', 1) AS {sql_type}), NULL)"


PARSED_LINES = rf"""
WITH sales_lines AS (
    SELECT *, {_parse_integer_sql("f1", "BIGINT")} AS store_id, {_parse_integer_sql("f2")} AS day_of_week,
           if(regexp_full_match(f3, '\d\d\d\d-\d\d-\d\d') AND f3 >= '0001', TRY_CAST(f3 AS DATE), NULL) AS sale_date,
           {_parse_integer_sql("f4")} AS sales, {_parse_integer_sql("f5")} AS customers, {_parse_integer_sql("f6")} AS open_flag, {_parse_integer_sql("f7")} AS promo,
           if(length(f8) <= 2, f8, NULL) AS state_holiday, {_parse_integer_sql("f9")} AS school_holiday,
           CASE WHEN NOT well_formed THEN 'shape'
                WHEN f1 IS NULL OR f3 IS NULL THEN 'missing_key'
                WHEN sale_date IS NULL OR length(f8) > 2 OR list_count([f1, f2, f4, f5, f6, f7, f9])
                     > list_count([store_id, day_of_week, sales, customers, open_flag, promo, school_holiday])
                THEN 'bad_value' END AS reason
    FROM ({_split_fields_sql("sales_export", 9)})
),
store_lines AS (
    SELECT *, {_parse_integer_sql("f1", "BIGINT")} AS store_id, f2 AS store_type, f3 AS assortment,
           TRY_CAST(f4 AS DOUBLE) AS competition_distance,
           CASE WHEN NOT well_formed THEN 'shape'
                WHEN f1 IS NULL THEN 'missing_key'
                WHEN store_id IS NULL OR length(f2) > 1 OR length(f3) > 1
                     OR NOT regexp_full_match(f4, '-?[0-9]+(\.[0-9]+)?') THEN 'bad_value' END AS reason
    FROM ({_split_fields_sql("store_export", 4)})
)"""

VALID_SALES_LINES = f"""{PARSED_LINES}
SELECT store_id, day_of_week, sale_date, sales, customers, open_flag, promo, state_holiday, school_holiday
FROM sales_lines WHERE reason IS NULL
"""

VALID_STORE_LINES = f"""{PARSED_LINES}
SELECT store_id, store_type, assortment, competition_distance FROM store_lines WHERE reason IS NULL
"""

REJECTED_LINES = f"""{PARSED_LINES}
SELECT 'sales' AS source, file_name, line_no, reason, line_text FROM sales_lines WHERE reason IS NOT NULL
UNION ALL
SELECT 'store', file_name, line_no, reason, line_text FROM store_lines WHERE reason IS NOT NULL
"""

SEEDED_ROW_COUNTS = f"""{PARSED_LINES}
SELECT 'sales' AS table_name, count(*) - count(reason) AS rows_loaded, count(reason) AS rows_rejected,
       count(DISTINCT store_id) FILTER (reason IS NULL) AS n_stores
FROM sales_lines
UNION ALL
SELECT 'store', count(*), (SELECT count(*) FROM store_lines) - count(*), count(*)
FROM (SELECT store_id FROM store_lines WHERE reason IS NULL GROUP BY store_id HAVING count(*) = 1)
"""

_COLUMNS = {
    "store_days": "store_id day_of_week sale_date sales customers open_flag promo state_holiday school_holiday",
    "stores": "store_id store_type assortment competition_distance",
}
EXTRACT_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count(cell) AS n_null, count(DISTINCT cell) AS n_distinct
    FROM (SELECT if({column}::VARCHAR = '', NULL, {column}) AS cell FROM {table})"""
    for table, columns in _COLUMNS.items()
    for column in columns.split()
)

RAW_SALES = (
    "SELECT * REPLACE (nullif(state_holiday, '') AS state_holiday) FROM store_days"
)

STORE_ACTIVITY = """
SELECT store_id, bool_or(s.store_id IS NOT NULL) AS listed, count(sale_date) AS n_rows,
       coalesce(sum(sales), 0)::BIGINT AS total_sales, min(sale_date) AS first_day, max(sale_date) AS last_day
FROM store_days FULL JOIN stores s USING (store_id) GROUP BY 1
"""

DAILY_TOTALS = """
SELECT sale_date AS date, coalesce(sum(sales), 0)::BIGINT AS sales, coalesce(sum(promo), 0)::BIGINT AS promo_stores,
       coalesce(sum(open_flag), 0)::BIGINT AS open_stores
FROM store_days GROUP BY 1
"""
