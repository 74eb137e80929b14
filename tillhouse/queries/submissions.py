"""Queries that score and publish forecasts submitted by external planning tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators import scoring, submissions
from tillhouse.operators.unions import labelled_union
from tillhouse.plans.publishing import write_forecast_slices
from tillhouse.queries import inputs
from tillhouse.queries.inputs import STORE_KEYS
from tillhouse.sources.warehouse import Warehouse


def _read_forecasts_and_sales(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.read_submitted_forecasts(spark, data_dir), inputs.read_store_sales(
        spark, data_dir
    )


def _compute_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.forecast_errors(
        submissions.join_actuals(*_read_forecasts_and_sales(spark, data_dir)),
        STORE_KEYS,
    )


def _publish_best_forecasts(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.marts.replace_table(
        "forecast",
        submissions.build_best_forecast_table(
            *_read_forecasts_and_sales(spark, data_dir)
        ),
    )
    return warehouse


def forecast_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error of the submitted forecasts per store and model."""
    return _compute_forecast_errors(spark, data_dir).select(
        "store_id", "model", "n_days", "mae"
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each submitted model with the seasonal-naive baseline per store."""
    comparison = submissions.compare_with_baseline(
        *_read_forecasts_and_sales(spark, data_dir)
    )
    return comparison.filter(~col("is_baseline")).select(
        "store_id", *scoring.METRIC_COLUMNS
    )


def best_model_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's best submitted model and whether it passes the publishing gate by beating the baseline."""
    gate_results = scoring.evaluate_forecast_gate(
        submissions.compare_with_baseline(*_read_forecasts_and_sales(spark, data_dir)),
        STORE_KEYS,
    )
    return gate_results.selectExpr(
        "store_id", "model AS best_model", "mae AS best_mae", "baseline_mae", "passed"
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the submitted models by chain-wide MAE and count the stores where each performs best."""
    return scoring.model_leaderboard(
        _compute_forecast_errors(spark, data_dir), STORE_KEYS
    )


def residual_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a 95% prediction interval to each backtest forecast and flag actual sales outside it."""
    intervals = scoring.add_backtest_intervals(
        submissions.join_actuals(*_read_forecasts_and_sales(spark, data_dir)),
        STORE_KEYS,
    )
    alias_exprs = (
        "date AS forecast_date",
        "actual AS actual_sales",
        "predicted AS predicted_sales",
    )
    return intervals.selectExpr(
        "store_id",
        "model",
        *alias_exprs,
        "sigma",
        "yhat_lower",
        "yhat_upper",
        "outside"
    )


def forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish backtest and future forecasts from each store's best submitted model, with prediction intervals."""
    return _publish_best_forecasts(spark, data_dir).marts.read("forecast")


def forecast_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the published forecasts into backtest and future datasets for the dashboard."""
    return labelled_union(
        "slice", write_forecast_slices(_publish_best_forecasts(spark, data_dir))
    )


def bottom_up_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up store forecasts and their matching actuals to store type and chain level."""
    return submissions.bottom_up_forecast(
        *_read_forecasts_and_sales(spark, data_dir), inputs.stores(spark, data_dir)
    )
