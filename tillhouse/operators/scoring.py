"""Forecast evaluation, model selection and output formatting.

The operators take any table of predictions with the columns (keys, ``model``, ``date``, ``actual``,
``predicted``), whether they come from this library's models or from external planning tools.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    row_number,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.numeric import (
    floor_at_zero,
    sum_squared_deviations,
    stable_sum,
)
from tillhouse.operators.features import WEEK
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.series import get_latest_rows

BASELINE = "seasonal_naive"
BAND_SIGMAS = 1.96
METRIC_COLUMNS = ("model", "mae", "baseline_mae", "improvement_pct", "beats_baseline")


def _residual() -> Column:
    return col("actual") - col("predicted").cast("double")


def forecast_errors(
    predictions: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_days``, total and mean absolute error, and residual standard deviation ``sigma`` per key and model.

    Days without an actual are excluded from these metrics. ``extra_aggs`` are added to the same aggregation.
    """
    total_error = stable_sum(F.abs(_residual()))
    n_days = count(_residual())
    return predictions.groupBy(*keys, "model").agg(
        n_days.alias("n_days"),
        total_error.alias("total_error"),
        try_divide(total_error, n_days).alias("mae"),
        sqrt(try_divide(sum_squared_deviations(_residual()), n_days)).alias("sigma"),
        *extra_aggs,
    )


def compare_models(
    errors: DataFrame, keys: Sequence[str], baseline: str | None = BASELINE
) -> DataFrame:
    """Compare each model's MAE with the ``baseline`` model's for the same key. A tie does not beat the baseline."""
    flagged = errors.withColumn("is_baseline", col("model").eqNullSafe(lit(baseline)))
    baseline_mae = F.max(when(col("is_baseline"), col("mae"))).over(
        Window.partitionBy(*keys)
    )
    return flagged.withColumn("baseline_mae", baseline_mae).withColumns(
        {
            "improvement_pct": 100 * (1 - try_divide("mae", "baseline_mae")),
            "beats_baseline": coalesce(col("mae") < col("baseline_mae"), lit(False)),
        }
    )


def best_model(errors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the lowest ``mae`` for each key, breaking ties by model name."""
    other_columns = [
        name for name in errors.columns if name not in (*keys, "mae", "model")
    ]
    best = errors.groupBy(*keys).agg(
        F.min(struct("mae", "model", *other_columns)).alias("best")
    )
    return best.dropna(subset="best").select(*keys, "best.*")


def evaluate_forecast_gate(comparison: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the best non-baseline model for each key, with ``passed`` set if it beats the baseline."""
    return best_model(comparison.filter(~col("is_baseline")), keys).withColumnRenamed(
        "beats_baseline", "passed"
    )


def rank_models(errors: DataFrame) -> DataFrame:
    """Add a 1-based ``position``, ordered by ascending ``mae`` and then model name. Expects one row per model."""
    return errors.withColumn(
        "position", row_number().over(Window.orderBy("mae", "model"))
    )


def model_leaderboard(errors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank the models by their MAE over all days, and count the stores where each ranks first."""
    is_best = row_number().over(Window.partitionBy(*keys).orderBy("mae", "model")) == 1
    overall = (
        errors.withColumn("wins", is_best)
        .groupBy("model")
        .agg(
            (stable_sum(col("total_error")) / F.sum("n_days")).alias("mae"),
            F.sum("n_days").alias("n_days"),
            count("*").alias("n_stores"),
            count_if("wins").alias("stores_won"),
        )
    )
    return rank_models(overall).select("position", *overall.columns)


def add_prediction_interval(
    predictions: DataFrame, is_future: Column | bool
) -> DataFrame:
    """Add a 95% prediction interval from ``predicted`` and ``sigma``.

    The lower bound is floored at 0 for future rows only. The width is constant because daily shocks
    are independent and do not accumulate over the horizon.
    """
    margin = BAND_SIGMAS * col("sigma")
    lower = col("predicted") - margin
    floored_lower = when(lit(is_future), floor_at_zero(lower)).otherwise(lower)
    return predictions.withColumns(
        {"yhat_lower": floored_lower, "yhat_upper": col("predicted") + margin}
    )


def add_backtest_intervals(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each model's ``sigma`` and prediction interval to its backtest rows, and flag actuals ``outside`` it."""
    sigma = stddev_pop(_residual()).over(Window.partitionBy(*keys, "model"))
    with_intervals = add_prediction_interval(
        predictions.withColumn("sigma", sigma), is_future=False
    )
    return with_intervals.withColumn(
        "outside", ~col("actual").between(col("yhat_lower"), col("yhat_upper"))
    )


def segment_name(keys: Sequence[str]) -> Column:
    """Build a series' segment label: its key values joined with '/', or 'total' if there are no keys."""
    parts = [coalesce(col(key).cast("string"), lit("")) for key in keys]
    return concat_ws("/", *parts) if keys else lit("total")


def build_forecast_table(
    backtest: DataFrame, future: DataFrame, selected: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Combine the backtest and future rows of each key's ``selected`` model, with that model's prediction interval.

    Future rows without a ``model`` column are labelled with the selected model's name.
    """
    predictions = backtest.withColumn("is_future", lit(False)).unionByName(
        future.withColumn("is_future", lit(True)), allowMissingColumns=True
    )
    if keys:
        joined = null_safe_join(
            predictions,
            selected.select(*keys, col("model").alias("chosen"), "sigma"),
            keys,
        )
    else:
        joined = predictions.withColumns(
            {
                "chosen": selected.select("model").scalar(),
                "sigma": selected.select("sigma").scalar(),
            }
        )
    selected_predictions = joined.filter(
        col("model").isNull() | (col("model") == col("chosen"))
    )
    return published_rows(selected_predictions.withColumn("model", col("chosen")), keys)


def published_rows(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add prediction intervals and project to the forecast table schema. Requires ``sigma`` and ``is_future``."""
    return add_prediction_interval(predictions, col("is_future")).select(
        col("date").alias("forecast_date"),
        segment_name(keys).alias("segment"),
        "model",
        col("actual").alias("actual_sales"),
        col("predicted").alias("predicted_sales"),
        "yhat_lower",
        "yhat_upper",
        "is_future",
    )


def select_forecast_slice(forecast: DataFrame, future: bool) -> DataFrame:
    """Select a forecast table's future rows with their interval bounds, or its past rows with their actuals."""
    value_columns = (
        ("predicted_sales", "yhat_lower", "yhat_upper")
        if future
        else ("actual_sales", "predicted_sales")
    )
    return forecast.filter(col("is_future") == future).select(
        "segment", "forecast_date", "model", *value_columns
    )


def evaluate_forecast_by_week(
    forecast: DataFrame, actuals: DataFrame, series: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Evaluate a forecast (``step``, ``date``, ``yhat`` and interval bounds) against actuals, per key and horizon week.

    The baseline repeats the last week of the ``series`` that the forecast was made from.
    """
    sorted_history = sort_array(collect_list(struct("date", "sales")))
    last_week = F.slice(sorted_history["sales"], -WEEK, WEEK).alias("last_week")
    last_week_by_key = get_latest_rows(series, keys, WEEK).groupBy(*keys).agg(last_week)
    actual = col("actual")
    baseline = get("last_week", (col("step") - 1) % WEEK)
    joined = forecast.join(actuals, [*keys, "date"]).join(last_week_by_key, list(keys))
    return joined.groupBy(
        *keys, ceil(col("step") / WEEK).cast("int").alias("week")
    ).agg(
        count("*").alias("n_days"),
        F.sum(actual).alias("actual_sales"),
        F.sum("yhat").alias("predicted_sales"),
        avg(F.abs(actual - col("yhat"))).alias("mae"),
        avg(F.abs(actual - baseline)).alias("baseline_mae"),
        count_if(actual.between(col("yhat_lower"), col("yhat_upper"))).alias(
            "n_inside"
        ),
    )
