"""Backtest and forecast queries for the built-in demand models."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.operators import feed, forecasting, pooled, scoring
from tillhouse.operators.series import chain_series
from tillhouse.plans.forecast import (
    Backtest,
    build_chart_data,
    run_backtest,
    train_pooled_model,
)
from tillhouse.queries import inputs
from tillhouse.queries.calendars import planning_calendar
from tillhouse.queries.features import segment_daily_series, supervised_features
from tillhouse.queries.inputs import STORE_KEYS
from tillhouse.sources.folders import materialize, new_temp_path, materialize_as_parquet
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse


def backtest_seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the seasonal naive baseline (the previous week's value) on each store's last 84 days."""
    backtest = forecasting.backtest_seasonal_naive(
        inputs.read_store_sales(spark, data_dir), STORE_KEYS
    )
    return backtest.withColumn("abs_error", F.abs(col("actual") - col("predicted")))


def backtest_gbm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest of one gradient-boosted model (GBM) per store, refitted every 7 days."""
    return forecasting.backtest_gbm(
        inputs.read_store_series(spark, data_dir), STORE_KEYS
    )


def univariate_series_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the GBM backtest using only dates and sales, alongside the seasonal naive baseline."""
    series = materialize_as_parquet(inputs.read_store_sales(spark, data_dir))
    baseline = forecasting.backtest_seasonal_naive(series, STORE_KEYS).selectExpr(
        *STORE_KEYS, "date", "predicted AS baseline"
    )
    backtest = forecasting.backtest_gbm(series, STORE_KEYS).join(
        baseline, [*STORE_KEYS, "date"]
    )
    return backtest.select(
        *STORE_KEYS, "date", "fold", "actual", "baseline", "predicted"
    )


def backtest_sarima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest of one SARIMA model per store, refitted every 14 days."""
    return forecasting.backtest_sarima(
        inputs.read_store_sales(spark, data_dir), STORE_KEYS
    )


def sarima_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's two SARIMA coefficients, goodness of fit and one-day-ahead forecast."""
    fitted = forecasting.fit_sarima(
        inputs.read_store_sales(spark, data_dir), STORE_KEYS
    )
    return fitted.drop("last_date", "last_sales", "last_errors")


def sarima_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's best SARIMA order by backtest error, and its improvement over the default order."""
    return forecasting.search_sarima_orders(
        inputs.read_store_sales(spark, data_dir), STORE_KEYS
    )


def forecast_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 42 days with one GBM per store, with prediction intervals from the baseline's backtest residuals."""
    series = materialize(
        forecasting.filter_backtestable_series(
            inputs.read_store_series(spark, data_dir), STORE_KEYS
        )
    )
    baseline = forecasting.backtest_seasonal_naive(series, STORE_KEYS).withColumn(
        "model", lit(scoring.BASELINE)
    )
    residual_std = scoring.forecast_errors(baseline, STORE_KEYS).select(
        *STORE_KEYS, "sigma"
    )
    forecast = scoring.add_prediction_interval(
        forecasting.forecast_gbm(series, STORE_KEYS).join(residual_std, STORE_KEYS),
        is_future=True,
    )
    return forecast.selectExpr(
        "store_id",
        "step",
        "date",
        "predicted AS yhat",
        "yhat_lower",
        "yhat_upper",
        "sigma AS resid_std",
    )


def forecast_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each store's forecast from the snapshot and evaluate it by horizon week against the latest feed actuals."""
    marts = Warehouse.scratch(spark).marts
    marts.replace_table("store_forecast", forecast_future(spark, data_dir))
    latest_messages = feed.get_latest_messages(
        feed.stage_feed(read_table(spark, data_dir, "sales_feed"))
    )
    actuals = latest_messages.selectExpr(
        "store_key AS store_id", "sale_date AS date", "sales AS actual"
    )
    return scoring.evaluate_forecast_by_week(
        marts.read("store_forecast"),
        actuals,
        inputs.read_store_sales(spark, data_dir),
        STORE_KEYS,
    )


def recursive_weekday_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast each store's next 42 days using its four-week same-weekday mean."""
    forecast = forecasting.forecast_weekday_mean(
        inputs.read_store_sales(spark, data_dir), STORE_KEYS
    )
    return forecast.withColumnRenamed("predicted", "yhat")


def _run_chain_backtest(spark: SparkSession, data_dir: str) -> Backtest:
    series = chain_series(
        inputs.read_staged_sales(spark, data_dir), inputs.stores(spark, data_dir)
    )
    return run_backtest(series, (), new_temp_path(spark, "artifacts"))


def chain_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the baseline, SARIMA and GBM models on the last 84 days of chain-wide sales."""
    metrics = _run_chain_backtest(spark, data_dir).metrics
    return scoring.rank_models(
        metrics.select("model", col("n_days").cast("int"), *scoring.METRIC_COLUMNS[1:])
    )


def chain_forecast_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chain-wide chart data: the backtest against the baseline, and recent history followed by the forecast."""
    return build_chart_data(_run_chain_backtest(spark, data_dir))


def gbm_target_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare GBMs trained on log-transformed and untransformed sales for each store type."""
    return forecasting.compare_gbm_targets(
        segment_daily_series(spark, data_dir), ["store_type"]
    )


def _get_pooled_model_and_holdout(
    spark: SparkSession, data_dir: str, model: PipelineModel | None
) -> tuple[PipelineModel, DataFrame]:
    """Return the pooled model and holdout set. If no model is given, train one on the rows before the holdout."""
    train_df, holdout_df = pooled.split_holdout(
        supervised_features(spark, data_dir), inputs.read_staged_sales(spark, data_dir)
    )
    return (
        model or train_pooled_model(train_df, new_temp_path(spark, "artifacts")),
        holdout_df,
    )


def pooled_gbm_holdout(
    spark: SparkSession, data_dir: str, model: PipelineModel | None = None
) -> DataFrame:
    """Predict the 84-day holdout with one saved model for all stores, alongside the seasonal naive baseline."""
    predictions = pooled.predict_pooled(
        *_get_pooled_model_and_holdout(spark, data_dir, model)
    )
    return predictions.selectExpr(
        "store_id", "date", "sales AS actual", "lag_7 AS baseline", "predicted"
    )


def planned_promo_scenarios(
    spark: SparkSession, data_dir: str, model: PipelineModel | None = None
) -> DataFrame:
    """Return the pooled model's predictions for each store's last open days, with and without a promotion."""
    return pooled.promo_scenarios(
        *_get_pooled_model_and_holdout(spark, data_dir, model), key="store_id"
    )


def gbm_feature_importance(
    spark: SparkSession, data_dir: str, model: PipelineModel | None = None
) -> DataFrame:
    """Rank the pooled model's nine features by importance (share of total error reduction)."""
    return pooled.feature_importance(
        spark, _get_pooled_model_and_holdout(spark, data_dir, model)[0]
    )


def planned_demand_job(
    spark: SparkSession, data_dir: str, model: PipelineModel | None = None
) -> DataFrame:
    """Publish a 42-day pooled model forecast for each store in ``stores``, given planned promotions and closures."""
    warehouse = Warehouse.scratch(spark)
    model = model or train_pooled_model(
        supervised_features(spark, data_dir), warehouse.artifacts
    )
    plan = planning_calendar(spark, data_dir).selectExpr(
        *STORE_KEYS, "date", "promo promo_rate", "open_flag open_stores"
    )
    demand = pooled.forecast_plan(
        model, inputs.read_store_sales(spark, data_dir), plan, "store_id"
    )
    warehouse.marts.replace_table(
        "demand", demand.toDF("store_id", "step", "date", "promo", "open_flag", "yhat")
    )
    return warehouse.marts.read("demand")
