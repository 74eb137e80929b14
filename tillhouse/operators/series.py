"""Daily time series: one row per key and ``date`` with ``sales``, ``promo_rate`` and ``open_stores``.

Aggregating to a series removes data skew. However many fact rows a store has, its series has at most
one row per day, so windows and model fits over one series are bounded by the number of days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    greatest,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.star import join_stores


def date_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date. With no keys, all rows form one series."""
    return Window.partitionBy(*keys).orderBy("date")


def get_latest_rows(series: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Return the latest ``n_rows`` rows of each series. Each task drops its older rows before the shuffle."""
    recency_rank = row_number().over(Window.partitionBy(*keys).orderBy(desc("date")))
    return (
        series.withColumn("_age", recency_rank)
        .filter(col("_age") <= n_rows)
        .drop("_age")
    )


def _aggregate_daily_totals(
    facts: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    return facts.groupBy(*keys, col("sale_date").alias("date")).agg(
        F.sum("sales").alias("sales"),
        F.sum("promo").alias("promo_rate"),
        F.sum("open_flag").alias("open_stores"),
    )


def _normalize_promo_rate(totals: DataFrame, n_stores: Column) -> DataFrame:
    return totals.withColumn(
        "promo_rate", col("promo_rate") / greatest(n_stores, lit(1))
    )


def store_series(facts: DataFrame) -> DataFrame:
    """Build one series per ``store_id``, including stores missing from the store dimension."""
    return _normalize_promo_rate(
        _aggregate_daily_totals(facts, [col("store_key").alias("store_id")]), lit(1)
    )


def chain_series(facts: DataFrame, stores: DataFrame | None = None) -> DataFrame:
    """Aggregate all facts into one chain-wide series.

    The denominator of ``promo_rate`` is the row count of ``stores``, which defaults to the distinct stores in ``facts``.
    """
    stores = facts.select("store_key").distinct() if stores is None else stores
    return _normalize_promo_rate(
        _aggregate_daily_totals(facts, []), stores.agg(count("*")).scalar()
    )


def segment_series(
    facts: DataFrame, stores: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build one series per segment of ``stores``.

    The denominator of ``promo_rate`` is the segment's store count, including stores without sales.
    """
    store_counts = stores.groupBy(*keys).agg(count("*").alias("n_stores"))
    totals = _aggregate_daily_totals(join_stores(facts, stores, *keys), keys)
    return _normalize_promo_rate(
        null_safe_join(totals, store_counts, keys), col("n_stores")
    ).drop("n_stores")


def fill_missing_days(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fill date gaps within each series with zero-valued rows that have ``observed`` set to false.

    Lags are row offsets, so filling gaps keeps them aligned by weekday. Each row is exploded up to
    the day before the next row, which avoids a join to a calendar table.
    """
    fill_end = coalesce(
        date_sub(lead("date").over(date_ordered_window(keys)), 1), col("date")
    )
    exploded = series.withColumn("until", fill_end).withColumn(
        "day", explode(sequence("date", "until"))
    )
    is_observed = col("day") == col("date")
    measures = [name for name in series.columns if name not in (*keys, "date")]
    return exploded.select(
        *keys,
        col("day").alias("date"),
        is_observed.alias("observed"),
        *[when(is_observed, col(name)).otherwise(0).alias(name) for name in measures],
    )
