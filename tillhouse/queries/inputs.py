"""Input DataFrames shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import cohorts, series, star, submissions
from tillhouse.sources.tables import read_table

STORE_KEYS = ["store_id"]


def read_staged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.stage_sales(read_table(spark, data_dir, "store_days"))


def read_open_day_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read staged sales for open days. Filtering before nulls are filled allows predicate pushdown."""
    return star.stage_sales(
        read_table(spark, data_dir, "store_days").filter("open_flag = 1")
    )


def stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_store_dimension(
        star.stage_stores(read_table(spark, data_dir, "stores"))
    )


def read_store_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.store_series(read_staged_sales(spark, data_dir))


def read_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the per-store time series without the ``promo_rate`` and ``open_stores`` covariates."""
    return read_store_series(spark, data_dir).select("store_id", "date", "sales")


def read_panel(spark: SparkSession, data_dir: str, *store_attributes: str) -> DataFrame:
    """Read the panel of open store-days. Requesting store attributes drops stores missing from the store dimension."""
    panel = cohorts.build_promo_panel(read_open_day_sales(spark, data_dir))
    return (
        star.join_stores(panel, stores(spark, data_dir), *store_attributes)
        if store_attributes
        else panel
    )


def read_submitted_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return submissions.filter_valid_forecasts(
        read_table(spark, data_dir, "plan_forecasts")
    )
