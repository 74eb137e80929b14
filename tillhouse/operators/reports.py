"""Reporting aggregates. Facts are pre-aggregated before any dimension join, which also removes their skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    regr_sxy,
    row_number,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
)

from tillhouse.functions.dates import date_attributes
from tillhouse.functions.numeric import is_finite, sum_squared_deviations
from tillhouse.operators.star import STORE_ATTRIBUTES

# The measures are defined in SQL because batch reports, streams and published views all share them.
DAILY_MEASURES = {
    "total_sales": "sum(sales)",
    "total_customers": "sum(customers)",
    "open_stores": "sum(open_flag)",
    "promo_rate": "avg(promo)",
    "avg_sales_per_open_store": "try_divide(sum(if(open_flag = 1, sales, 0)), sum(open_flag))",
}
STORE_MEASURES = {
    "total_sales": "sum(sales)",
    "avg_open_day_sales": "avg(if(open_flag = 1, sales, NULL))",
    "promo_rate": "avg(promo)",
}
DAILY_ATTRIBUTES = ("year", "month", "day_of_week", "is_weekend")


def _build_agg_exprs(measures: Mapping[str, str]) -> list[Column]:
    return [expr(sql).alias(name) for name, sql in measures.items()]


def _build_sum_exprs(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def daily_totals(facts: DataFrame) -> DataFrame:
    """Aggregate the chain-wide measures by date."""
    return facts.groupBy(col("sale_date").alias("date_day")).agg(
        *_build_agg_exprs(DAILY_MEASURES)
    )


def daily_sales(facts: DataFrame) -> DataFrame:
    """Build the daily report: chain-wide measures per date, with date attributes."""
    report = daily_totals(facts).withColumns(date_attributes("date_day"))
    return report.select("date_day", *DAILY_ATTRIBUTES, *DAILY_MEASURES)


def store_totals(facts: DataFrame) -> DataFrame:
    """Aggregate the measures by store, including stores missing from the store dimension."""
    return facts.groupBy("store_key").agg(*_build_agg_exprs(STORE_MEASURES))


def add_store_attributes(totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Inner-join the store dimension to ``totals``, with the attribute columns first."""
    return stores.select("store_key", *STORE_ATTRIBUTES).join(totals, "store_key")


def store_summary(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Build the store report: one row per store present in both ``stores`` and ``facts``."""
    return add_store_attributes(store_totals(facts), stores)


def headline_kpis(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Return one row of totals, mean daily sales, date range and the number of stores in ``stores`` with facts.

    A single pass aggregates the facts to one row per date and one row per store.
    """
    date = col("sale_date")
    store = col("store_key")
    is_day = col("is_day")
    aggregated = facts.groupingSets([[date], [store]], date, store).agg(
        (grouping(date) == 0).alias("is_day"), *_build_sum_exprs("sales", "customers")
    )
    total_sales, total_customers = (
        F.sum(when(is_day, col(name))) for name in ("sales", "customers")
    )
    return aggregated.join(
        stores.select("store_key", lit(True).alias("listed")), "store_key", "left"
    ).agg(
        total_sales.alias("total_sales"),
        try_divide(total_sales, count_if(is_day)).alias("avg_daily_sales"),
        total_customers.alias("total_customers"),
        F.min(date).alias("first_day"),
        F.max(date).alias("last_day"),
        count("listed").alias("n_stores"),
    )


def monthly_sales(daily: DataFrame) -> DataFrame:
    """Sum sales and customers by calendar month, keyed by the first day of the month."""
    return daily.groupBy(trunc("date_day", "month").alias("month")).agg(
        *_build_sum_exprs("total_sales", "total_customers")
    )


def recent_days(daily: DataFrame, lookback_days: int = 120) -> DataFrame:
    """Return daily sales for the latest date and the ``lookback_days`` days before it."""
    age_days = datediff(F.max("date_day").over(Window.partitionBy()), "date_day")
    return (
        daily.select("date_day", "total_sales", age_days.alias("age"))
        .filter(col("age") <= lookback_days)
        .drop("age")
    )


def top_stores(summary: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` stores by sales, ranked from 1. Ties are broken by ascending store key."""
    sort_order = [desc("total_sales"), asc("store_key")]
    return (
        summary.orderBy(*sort_order)
        .limit(n)
        .select(row_number().over(Window.orderBy(*sort_order)).alias("position"), "*")
    )


def dataset_profile(raw_sales: DataFrame) -> DataFrame:
    """Profile raw sales: size, date range, unadjusted promotion uplift and the count of closed, zero-sales rows.

    Null values never satisfy a filter condition.
    """
    promo_mean, nonpromo_mean = (
        avg(when((col("open_flag") == 1) & (col("promo") == promo), col("sales")))
        for promo in (1, 0)
    )
    return raw_sales.agg(
        count("*").alias("n_rows"),
        count_distinct("store_id").alias("n_stores"),
        F.min("sale_date").alias("first_day"),
        F.max("sale_date").alias("last_day"),
        promo_mean.alias("promo_mean"),
        nonpromo_mean.alias("nonpromo_mean"),
        (try_divide(promo_mean, nonpromo_mean) - 1).alias("uplift"),
        count_if((col("open_flag") == 0) & (col("sales") == 0)).alias(
            "closed_zero_rows"
        ),
    )


def segment_monthly_sales(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up monthly totals for ``stores`` to the 'segment' (type and assortment), 'type' and 'chain' levels."""
    store_months = facts.groupBy(
        "store_key", trunc("sale_date", "month").alias("month")
    ).agg(
        F.sum("sales").alias("total_sales"), F.sum("customers").alias("total_customers")
    )
    keys = ["month", "store_type", "assortment_name"]
    level = when(grouping("store_type") == 1, "chain").when(
        grouping("assortment_name") == 1, "type"
    )
    return (
        add_store_attributes(store_months, stores)
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            level.otherwise("segment").alias("level"),
            *_build_sum_exprs("total_sales", "total_customers"),
            count("*").alias("n_stores"),
        )
        .select(
            "month", "level", *keys[1:], "total_sales", "total_customers", "n_stores"
        )
    )


def sales_by_competition(summary: DataFrame) -> DataFrame:
    """Regress stores' mean open-day sales on competitor distance, per store type."""
    distance_col = "competition_distance"
    sales_col = "avg_open_day_sales"
    distance_ss = sum_squared_deviations(distance_col)
    sales_ss = sum_squared_deviations(sales_col)
    cross_product = when(sales_ss > 0, regr_sxy(sales_col, distance_col)).otherwise(0.0)
    return (
        summary.filter(is_finite(distance_col) & col(sales_col).isNotNull())
        .groupBy("store_type")
        .agg(
            count("*").alias("n_stores"),
            avg(distance_col).alias("mean_distance"),
            avg(sales_col).alias("mean_level"),
            try_divide(cross_product, distance_ss).alias("slope"),
            try_divide(cross_product, sqrt(distance_ss) * sqrt(sales_ss)).alias(
                "correlation"
            ),
        )
    )


def sales_quantiles(
    panel: DataFrame, keys: Sequence[str], percentiles: Sequence[int] = (5, 50, 95, 99)
) -> DataFrame:
    """Approximate sales quantiles per group using a mergeable sketch, with a relative rank error of at most 0.01%."""
    quantile_array = percentile_approx(
        "sales", [percentile / 100 for percentile in percentiles], 10_000
    )
    quantiles = [
        quantile_array[i].alias(f"p{percentile:02d}")
        for i, percentile in enumerate(percentiles)
    ]
    return panel.groupBy(*keys).agg(count("*").alias("n_obs"), *quantiles)


def trading_store_sketches(facts: DataFrame) -> DataFrame:
    """Count open rows per date and build a HyperLogLog sketch of their stores (at most 16 KB, 0.8% standard error)."""
    by_date = facts.filter(col("open_flag") == 1).groupBy("sale_date")
    return by_date.agg(
        count("*").alias("open_rows"), hll_sketch_agg("store_key", 14).alias("stores")
    )


def estimate_trading_store_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trading stores per day, month and year using only the daily sketches."""
    period_starts = {
        "day": col("sale_date"),
        "month": trunc("sale_date", "month"),
        "year": trunc("sale_date", "year"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    # The default HLL estimator depends on insertion order. A self-union selects the order-independent estimator.
    merged_sketch = hll_union(hll_union_agg("stores"), hll_union_agg("stores"))
    return (
        sketches.select(inline(array(*periods)), "open_rows", "stores")
        .groupBy("grain", "period_start")
        .agg(
            *_build_sum_exprs("open_rows"),
            hll_sketch_estimate(merged_sketch).alias("trading_stores"),
        )
    )
