"""Staging transformations and the star schema: a sales fact table with store and date dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tillhouse.functions.dates import date_attributes, date_key
from tillhouse.operators.joins import join_lookup

# Written in SQL because the same expressions define the warehouse's staging views.
STAGED_SALES_COLUMNS = (
    "CAST(store_id AS BIGINT) AS store_key",
    "CAST(sale_date AS DATE) AS sale_date",
    "CAST(day_of_week AS INT) AS day_of_week",
    "CAST(coalesce(sales, 0) AS BIGINT) AS sales",
    "CAST(coalesce(customers, 0) AS INT) AS customers",
    "CAST(coalesce(open_flag, 0) AS INT) AS open_flag",
    "CAST(coalesce(promo, 0) AS INT) AS promo",
    "coalesce(CAST(state_holiday AS STRING), '0') AS state_holiday",
    "CAST(coalesce(school_holiday, 0) AS INT) AS school_holiday",
)
STAGED_STORE_COLUMNS = (
    "CAST(store_id AS BIGINT) AS store_key",
    "store_type",
    "assortment",
    "decode(assortment, 'a', 'basic', 'b', 'extra', 'c', 'extended', 'unknown') AS assortment_name",
    "CAST(competition_distance AS DOUBLE) AS competition_distance",
)
STORE_ATTRIBUTES = ("store_type", "assortment_name", "competition_distance")
MEASURES = ("sales", "customers", "open_flag", "promo")
HOLIDAY_COLUMNS = ("state_holiday", "school_holiday")

_DATE_KEY_RANGE = 100_000_000
_MAX_SAFE_STORE_KEY = 90_000_000_000


def stage_sales(raw: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Cast raw sales columns and fill null measures and flags. ``passthrough_columns`` are kept unchanged."""
    return raw.selectExpr(*passthrough_columns, *STAGED_SALES_COLUMNS)


def stage_stores(raw: DataFrame) -> DataFrame:
    """Cast raw store columns and map assortment codes to names."""
    return raw.selectExpr(*STAGED_STORE_COLUMNS)


def build_store_dimension(staged_stores: DataFrame) -> DataFrame:
    """Build the store dimension with one row per store, including stores without sales."""
    return staged_stores.select(
        "store_key",
        "store_type",
        "assortment",
        "assortment_name",
        "competition_distance",
    )


def build_date_dimension(staged_sales: DataFrame) -> DataFrame:
    """Build the date dimension with one row per distinct sale date. Date gaps are not filled."""
    dates = staged_sales.select(col("sale_date").alias("date_day")).distinct()
    return dates.select(date_key("date_day").alias("date_key"), "date_day").withColumns(
        date_attributes("date_day")
    )


def sales_fact(staged_sales: DataFrame) -> DataFrame:
    """Build the sales fact table with a date key and surrogate key. Rows are not filtered or deduplicated."""
    with_date_key = staged_sales.withColumn("date_key", date_key("sale_date"))
    sales_key = _sales_key(col("store_key"), col("date_key"))
    return with_date_key.select(
        sales_key.alias("sales_key"),
        "store_key",
        "date_key",
        "sale_date",
        *MEASURES,
        *HOLIDAY_COLUMNS,
    )


def _sales_key(store: Column, day: Column) -> Column:
    """Build a surrogate key from the store key's digits followed by the date key's, or null on 64-bit overflow.

    The slower decimal arithmetic is only used for very large store ids.
    """
    overflow_safe_key = (store.cast("decimal(20,0)") * _DATE_KEY_RANGE + day).try_cast(
        "long"
    )
    return when(
        store.between(-_MAX_SAFE_STORE_KEY, _MAX_SAFE_STORE_KEY),
        store * _DATE_KEY_RANGE + day,
    ).otherwise(overflow_safe_key)


def join_stores(facts: DataFrame, stores: DataFrame, *attributes: str) -> DataFrame:
    """Join store attributes to the facts, dropping facts with no matching store."""
    return join_lookup(facts, stores.select("store_key", *attributes), ["store_key"])


def join_dates(facts: DataFrame, dates: DataFrame, *attributes: str) -> DataFrame:
    """Join attributes from a stored date dimension to the facts, dropping facts with no matching date."""
    return join_lookup(facts, dates.select("date_key", *attributes), ["date_key"])


def denormalize_facts(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Add store and date attributes to the facts, dropping facts with no matching store.

    Date attributes are derived from ``sale_date``, which avoids a join to the date dimension.
    """
    date_columns = date_attributes("sale_date")
    return join_stores(facts, stores, *STORE_ATTRIBUTES).select(
        "store_key",
        "date_key",
        col("sale_date").alias("date_day"),
        *MEASURES,
        *[
            date_columns[name].alias(name)
            for name in ("day_of_week", "year", "month", "is_weekend")
        ],
        *STORE_ATTRIBUTES,
    )
