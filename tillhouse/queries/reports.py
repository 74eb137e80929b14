"""Sales reports and dashboard metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators import reports
from tillhouse.queries import inputs
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate chain-wide sales, customers, open stores and promotion rate by day."""
    return reports.daily_sales(inputs.read_staged_sales(spark, data_dir))


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total sales, mean open-day sales and promotion rate for each store in the store dimension."""
    return reports.store_summary(
        inputs.read_staged_sales(spark, data_dir), inputs.stores(spark, data_dir)
    )


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall totals, mean daily sales, date range and store count."""
    return reports.headline_kpis(
        inputs.read_staged_sales(spark, data_dir), inputs.stores(spark, data_dir)
    )


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate chain-wide sales and customers by calendar month."""
    return reports.monthly_sales(daily_sales(spark, data_dir))


def recent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chain-wide daily sales for the last 120 days of the data."""
    return reports.recent_days(daily_sales(spark, data_dir))


def top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 stores in the store dimension by total sales."""
    return reports.top_stores(store_summary(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw sales table: size, date range, unadjusted promotion uplift and closed days with zero sales."""
    return reports.dataset_profile(read_table(spark, data_dir, "store_days"))


def segment_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly sales by store type and assortment, with subtotals."""
    return reports.segment_monthly_sales(
        inputs.read_staged_sales(spark, data_dir), inputs.stores(spark, data_dir)
    )


def sales_by_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress mean open-day sales on distance to the nearest competitor for each store type."""
    return reports.sales_by_competition(store_summary(spark, data_dir))


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of open-day sales by store type and promotion flag."""
    panel = inputs.read_panel(spark, data_dir, "store_type").filter(
        col("promo").isin(0, 1)
    )
    return reports.sales_quantiles(panel, ["store_type", "promo"])


def approx_trading_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of trading stores per day, month and year from persisted daily sketches."""
    marts = Warehouse.scratch(spark).marts
    marts.replace_table(
        "trading_store_sketches",
        reports.trading_store_sketches(inputs.read_open_day_sales(spark, data_dir)),
    )
    return reports.estimate_trading_store_counts(marts.read("trading_store_sketches"))
