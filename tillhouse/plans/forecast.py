"""Forecast job: backtest three models and publish forecasts that pass the gate by beating the baseline."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillhouse.functions.dates import date_key
from tillhouse.models.boosting import BoostingSettings
from tillhouse.operators import forecasting, pooled, scoring
from tillhouse.operators.features import HORIZON, TEST_SIZE, WEEK, with_test_step
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.series import chain_series, get_latest_rows
from tillhouse.operators.star import join_dates
from tillhouse.operators.unions import labelled_union, union_all
from tillhouse.sources.csv_extracts import write_csv
from tillhouse.sources.folders import materialize, materialize_as_parquet
from tillhouse.sources.warehouse import Layer, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Backtest:
    """Materialized results of backtesting every model on ``series``."""

    keys: Sequence[str]
    series: DataFrame
    predictions: DataFrame
    metrics: DataFrame

    @property
    def verdicts(self) -> DataFrame:
        """The best non-baseline model for each series and whether it ``passed`` the gate."""
        return scoring.evaluate_forecast_gate(self.metrics, self.keys)


def series_from_marts(marts: Layer) -> DataFrame:
    """Build the chain-wide series for the dates in ``dim_date``, with ``promo_rate`` per store in ``dim_store``."""
    series = chain_series(marts.read("fct_sales"), marts.read("dim_store"))
    return join_dates(
        series.withColumn("date_key", date_key("date")), marts.read("dim_date")
    ).drop("date_key")


def run_backtest(
    series: DataFrame,
    keys: Sequence[str],
    artifacts_dir: str,
    test_size: int = TEST_SIZE,
) -> Backtest:
    """Backtest the baseline, seasonal ARIMA and boosted trees, and write their metrics as CSV to ``artifacts_dir``."""
    series = materialize_as_parquet(
        forecasting.filter_backtestable_series(series, keys, test_size)
    )
    recent = get_latest_rows(series, keys, test_size + WEEK)
    backtests = {
        scoring.BASELINE: forecasting.backtest_seasonal_naive(recent, keys, test_size),
        "sarima": forecasting.backtest_sarima(series, keys, test_size),
        "gbm": forecasting.backtest_gbm(series, keys, test_size),
    }
    predictions = materialize(labelled_union("model", backtests).drop("fold"))
    metrics = materialize(
        scoring.compare_models(scoring.forecast_errors(predictions, keys), keys)
    )
    write_csv(
        metrics.select(*keys, *scoring.METRIC_COLUMNS), artifacts_dir, "model_metrics"
    )
    return Backtest(keys, series, predictions, metrics)


def publish_forecasts(
    marts: Layer, backtest: Backtest, selected: DataFrame, horizon: int = HORIZON
) -> None:
    """Overwrite ``forecast`` with the rows for the ``selected`` models, and ``forecast_metrics`` with all metrics.

    Future predictions always come from boosted trees, but use the name and interval width of the best backtest model.
    """
    keys = backtest.keys
    series = (
        null_safe_join(backtest.series, selected.select(*keys), keys, "left_semi")
        if keys
        else backtest.series
    )
    future = forecasting.forecast_gbm(series, keys, horizon)
    marts.replace_table(
        "forecast",
        scoring.build_forecast_table(backtest.predictions, future, selected, keys),
    )
    marts.replace_table(
        "forecast_metrics", backtest.metrics.select(*keys, *scoring.METRIC_COLUMNS)
    )


def forecast_chain(warehouse: Warehouse, enforce_gate: bool = True) -> bool:
    """Forecast chain-wide sales from the star schema, and return whether a trained model beat the baseline.

    If none did and the gate is enforced, the existing output tables are left unchanged.
    """
    backtest = run_backtest(series_from_marts(warehouse.marts), (), warehouse.artifacts)
    gate_result = materialize(backtest.verdicts)
    passed = not gate_result.filter("passed").isEmpty()
    if not passed:
        log.warning("Forecast gate failed: no learned model beat the seasonal baseline")
    if passed or not enforce_gate:
        publish_forecasts(warehouse.marts, backtest, gate_result)
    return passed


def forecast_by_key(warehouse: Warehouse, series: DataFrame, key: str) -> DataFrame:
    """Run the forecast job per ``key``, gating each series independently, and return one summary row per key."""
    series = materialize_as_parquet(series)
    backtest = run_backtest(series, [key], warehouse.artifacts)
    publish_forecasts(warehouse.marts, backtest, backtest.verdicts.filter("passed"))

    model_by_column = {
        "baseline_mae": scoring.BASELINE,
        "sarima_mae": "sarima",
        "gbm_mae": "gbm",
    }
    mae_aggs = [
        F.max(when(col("model") == model, col("mae"))).alias(name)
        for name, model in model_by_column.items()
    ]
    gate_results = backtest.verdicts.select(
        key, col("model").alias("best_model"), "passed"
    )
    published_counts = (
        warehouse.marts.read("forecast")
        .groupBy("segment")
        .agg(count("*").alias("published_rows"))
    )

    summary = series.groupBy(key).agg(count("*").alias("n_days"))
    for details in (backtest.metrics.groupBy(key).agg(*mae_aggs), gate_results):
        summary = null_safe_join(summary, details, [key], "left")
    with_counts = summary.join(
        published_counts, scoring.segment_name([key]) == col("segment"), "left"
    )
    return with_counts.drop("segment").fillna(0, "published_rows")


def build_chart_data(
    backtest: Backtest, history_days: int = 120, horizon: int = HORIZON
) -> DataFrame:
    """Build the data points for two review charts per series, whether or not the series passed the gate.

    The 'backtest' chart has lines for 'actual', the best model and the baseline. The 'future' chart
    has the recent 'history' and the 'forecast' with its prediction interval.
    """
    keys = backtest.keys
    future = forecasting.forecast_gbm(backtest.series, keys, horizon)
    forecast = scoring.build_forecast_table(
        backtest.predictions, future, backtest.verdicts, keys
    )
    past_rows, future_rows = (
        forecast.filter(col("is_future") == is_future) for is_future in (False, True)
    )
    baseline = backtest.predictions.filter(col("model") == scoring.BASELINE)
    history = with_test_step(backtest.series, keys, history_days).filter(
        col("test_step") >= 0
    )

    def build_line(
        chart: str,
        label: Column,
        df: DataFrame,
        sales_column: str,
        *interval_columns: str,
    ) -> DataFrame:
        with_segment = (
            df
            if "segment" in df.columns
            else df.withColumn("segment", scoring.segment_name(keys))
        )
        point_columns = (
            "date",
            col(sales_column).cast("double").alias("sales"),
            *interval_columns,
        )
        renamed = with_segment.withColumnRenamed("forecast_date", "date")
        return renamed.select(
            "segment", lit(chart).alias("chart"), label.alias("line"), *point_columns
        )

    return union_all(
        build_line("backtest", lit("actual"), past_rows, "actual_sales"),
        build_line("backtest", col("model"), past_rows, "predicted_sales"),
        build_line("backtest", col("model"), baseline, "predicted"),
        build_line("future", lit("history"), history, "sales"),
        build_line(
            "future",
            lit("forecast"),
            future_rows,
            "predicted_sales",
            "yhat_lower",
            "yhat_upper",
        ),
    )


def train_pooled_model(
    train_df: DataFrame,
    artifacts_dir: str,
    settings: BoostingSettings = BoostingSettings(),
) -> PipelineModel | None:
    """Train the pooled demand model, save it as ``pooled_model`` in ``artifacts_dir``, and return the reloaded model."""
    model = pooled.fit_pooled(train_df, settings)
    if model is None:
        return None
    model.write().overwrite().save(f"{artifacts_dir}/pooled_model")
    return PipelineModel.load(f"{artifacts_dir}/pooled_model")
