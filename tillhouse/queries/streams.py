"""Streaming queries that each replay a full table in micro-batches, with a restart partway through."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.forecasting import fit_sarima
from tillhouse.queries import inputs
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import feed, forecasts, reports
from tillhouse.streaming.runner import replay


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and deduplicate the sales feed so that each message appears exactly once."""
    return replay(read_table(spark, data_dir, "sales_feed"), feed.ingest_feed)


def stream_upsert_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sales feed, keeping the latest record for each store and date."""
    return replay(read_table(spark, data_dir, "sales_feed"), feed.upsert_facts)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the sales feed by hour received."""
    job = partial(feed.monitor_quality, stores=inputs.stores(spark, data_dir))
    return replay(read_table(spark, data_dir, "sales_feed"), job)


def stream_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each submitted model's daily forecast error against the latest actuals in the sales feed."""
    job = partial(
        feed.track_forecast_errors,
        forecasts=inputs.read_submitted_forecasts(spark, data_dir),
    )
    return replay(read_table(spark, data_dir, "sales_feed"), job)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily sales report incrementally as sales rows arrive."""
    return replay(
        read_table(spark, data_dir, "store_days"), reports.maintain_daily_sales
    )


def stream_store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the store summary incrementally as sales rows arrive."""
    job = partial(reports.maintain_store_summary, stores=inputs.stores(spark, data_dir))
    return replay(read_table(spark, data_dir, "store_days"), job)


def stream_promo_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update Welch's t-test of promo versus non-promo sales per store type as sales rows arrive."""
    job = partial(reports.maintain_promo_ttest, stores=inputs.stores(spark, data_dir))
    return replay(read_table(spark, data_dir, "store_days"), job)


def stream_next_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the lag and rolling mean features for each store's next forecast as sales rows arrive."""
    features = replay(
        read_table(spark, data_dir, "store_days"), forecasts.maintain_next_day_features
    )
    return features.drop("recent")


def stream_sarima_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one-step-ahead SARIMA forecasts for new feed dates, using fixed coefficients fitted on the snapshot."""
    marts = Warehouse.scratch(spark).marts
    marts.replace_table(
        "sarima_fits",
        fit_sarima(inputs.read_store_sales(spark, data_dir), inputs.STORE_KEYS),
    )
    job = partial(forecasts.maintain_sarima_forecasts, fitted=marts.read("sarima_fits"))
    return replay(read_table(spark, data_dir, "sales_feed"), job).selectExpr(
        "store_key AS store_id",
        "sale_date AS date",
        "sales AS actual",
        "theta",
        "seasonal_theta",
        "predicted",
    )
