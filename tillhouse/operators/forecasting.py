"""Backtests and forecasts with one model per series.

Spark builds the features, packs each series into one row and distributes the rows across executors.
Models receive only numeric arrays, whose size is bounded by the number of days; keys and dates stay in Spark.
Backtests return rows of (keys, ``date``, ``actual``, ``predicted``).
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_position,
    arrays_zip,
    call_function,
    col,
    collect_list,
    count,
    date_add,
    desc,
    element_at,
    flatten,
    floor,
    inline,
    lit,
    pandas_udf,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    zip_with,
)

from tillhouse.models import java_functions, sarima
from tillhouse.models.boosting import (
    BoostingSettings,
    fit_prefixes_batched,
    make_rowwise_predictor,
)
from tillhouse.models.sarima import Sarima
from tillhouse.operators import features
from tillhouse.operators.features import (
    HORIZON,
    ROLLING_SIZES,
    TEST_SIZE,
    WARM_UP,
    WEEK,
)
from tillhouse.operators.partitioning import repartition_for_parallelism

# The default order comes first so that it wins ties. The rest are nearby orders that add a term or drop a difference.
SARIMA_CANDIDATES = (
    Sarima(),
    Sarima((1, 1, 1), (0, 1, 1, 7)),
    Sarima((0, 1, 2), (0, 1, 1, 7)),
    Sarima((1, 0, 1), (0, 1, 1, 7)),
    Sarima((1, 0, 0), (0, 1, 1, 7)),
    Sarima((0, 1, 1), (1, 1, 0, 7)),
)
_FIT_TASKS_PER_CORE = 4
_SERIES_PER_BATCH = 96
_BOOSTED_FITS_PER_BATCH = 48


def backtest_seasonal_naive(
    series: DataFrame,
    keys: Sequence[str],
    test_size: int = TEST_SIZE,
    season: int = WEEK,
) -> DataFrame:
    """Predict each of the last ``test_size`` rows as the sales ``season`` rows earlier, skipping missing lags."""
    lagged = features.with_test_step(
        features.lag_features(series, keys, [season]), keys, test_size
    )
    test_rows = lagged.where(col("test_step") >= 0).dropna(subset=f"lag_{season}")
    return test_rows.select(
        *keys,
        "date",
        col("sales").alias("actual"),
        col(f"lag_{season}").alias("predicted"),
    )


def backtest_gbm(
    series: DataFrame,
    keys: Sequence[str],
    test_size: int = TEST_SIZE,
    refit_every: int = 7,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Backtest boosted trees with one-step-ahead predictions, refitting on all earlier rows for each ``fold``.

    Series with no training rows between the warm-up and the test period are excluded.
    """
    packed = _pack_supervised(series, keys, test_size)
    predicted = _gbm_backtest(series.sparkSession, settings, test_size, refit_every)
    return _build_backtest_rows(packed, keys, predicted, refit_every)


def backtest_sarima(
    series: DataFrame,
    keys: Sequence[str],
    test_size: int = TEST_SIZE,
    refit_every: int = 14,
    model: Sarima = Sarima(),
) -> DataFrame:
    """Backtest seasonal ARIMA with one-step-ahead predictions, on the same series as ``backtest_gbm``.

    Coefficients are fixed within a ``fold``, but each observation updates the state for the next prediction.
    """
    packed = _pack_sales(series, keys, WARM_UP + test_size)
    return _build_backtest_rows(
        packed, keys, _sarima_backtest(model, test_size, refit_every), refit_every
    )


def fit_sarima(
    series: DataFrame, keys: Sequence[str], longer_than: int = WARM_UP + TEST_SIZE
) -> DataFrame:
    """Fit the default seasonal ARIMA on the full history of each series.

    Each row holds the two coefficients, the fit errors, the next-day forecast and the state
    needed to resume forecasting: ``last_date``, ``last_sales`` and ``last_errors``.
    """

    @pandas_udf(
        "parameters array<double>, sse double, sse_at_zero double, next_prediction double, last_errors array<double>"
    )
    def estimate(sales: pd.Series) -> pd.DataFrame:
        return pd.concat(
            [
                pd.DataFrame(sarima.fit(batch, Sarima()))
                for batch in _iter_batches(sales)
            ],
            ignore_index=True,
        )

    fitted = _pack_sales(series, keys, longer_than).withColumn(
        "fit", estimate("days.sales")
    )
    return fitted.select(
        *keys,
        F.size("days").cast("long").alias("n_days"),
        col("fit.parameters")[0].alias("theta"),
        col("fit.parameters")[1].alias("seasonal_theta"),
        "fit.sse",
        "fit.sse_at_zero",
        "fit.next_prediction",
        element_at("days.date", -1).alias("last_date"),
        F.slice("days.sales", -(WEEK + 1), WEEK + 1).alias("last_sales"),
        "fit.last_errors",
    )


def search_sarima_orders(
    series: DataFrame,
    keys: Sequence[str],
    candidates: Sequence[Sarima] = SARIMA_CANDIDATES,
    test_size: int = TEST_SIZE,
    refit_every: int = 14,
) -> DataFrame:
    """Backtest all candidates and return the lowest-MAE order per series, with the first candidate as the baseline.

    The best MAE is optimistically biased because the same days are used for model selection and evaluation.
    """
    maes = array(
        *[
            _tail_mae(_sarima_backtest(model, test_size, refit_every), test_size)
            for model in candidates
        ]
    )
    scored = _pack_sales(series, keys, WARM_UP + test_size).withColumn("errors", maes)
    best_mae = array_min("errors")
    default_mae = col("errors")[0]
    order_names = lit([str(model) for model in candidates])
    return scored.select(
        *keys,
        element_at(order_names, array_position("errors", best_mae).cast("int")).alias(
            "best_order"
        ),
        best_mae.alias("best_mae"),
        default_mae.alias("default_mae"),
        (100 * (1 - try_divide(best_mae, default_mae))).alias("improvement_pct"),
    )


def compare_gbm_targets(
    series: DataFrame,
    keys: Sequence[str],
    test_size: int = TEST_SIZE,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Compare the holdout MAE of one fit each on 'log' and 'plain' sales against a weekly seasonal naive baseline."""
    variants = {
        target: replace(settings, log_target=target == "log")
        for target in ("log", "plain")
    }
    backtests = [
        struct(
            lit(target).alias("target"),
            _gbm_backtest(series.sparkSession, variant, test_size, test_size).alias(
                "predicted"
            ),
        )
        for target, variant in variants.items()
    ]
    predictions = _pack_supervised(series, keys, test_size, "lag_7").select(
        "*", inline(array(*backtests))
    )
    return predictions.select(
        *keys,
        "target",
        (F.size("days") - test_size).cast("long").alias("n_train"),
        _tail_mae(col("predicted"), test_size).alias("mae"),
        _tail_mae(F.slice("days.lag_7", -test_size, test_size), test_size).alias(
            "baseline_mae"
        ),
        F.size(F.filter("predicted", lambda value: value < 0))
        .cast("long")
        .alias("n_negative"),
    )


def forecast_gbm(
    series: DataFrame,
    keys: Sequence[str],
    horizon: int = HORIZON,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit boosted trees on each full series and forecast recursively, feeding predictions into the rolling means.

    Returns (keys, ``step``, ``date``, ``predicted``) for every series longer than the warm-up period.
    """
    # Historical and future rows both inherit this partitioning, so their union needs no further shuffle.
    series = repartition_for_parallelism(series, keys, _FIT_TASKS_PER_CORE)
    future = features.build_future_covariates(series, keys, horizon)
    timeline = features.build_features(series, keys).unionByName(
        future, allowMissingColumns=True
    )
    rolling_sizes = {
        features.get_available_inputs(timeline).index(f"roll_mean_{size}"): size
        for size in ROLLING_SIZES
    }

    def forecast_recursively(
        inputs: list[np.ndarray], sales: list[np.ndarray]
    ) -> np.ndarray:
        train_sets = [
            (x[WARM_UP:], y[WARM_UP:], [len(y) - horizon - WARM_UP])
            for x, y in zip(inputs, sales)
        ]
        predict = make_rowwise_predictor(
            [model for (model,) in fit_prefixes_batched(train_sets, settings)]
        )
        values = np.array([y[-WARM_UP - horizon :] for y in sales])
        for day, day_inputs in enumerate(
            np.stack([x[-horizon:] for x in inputs], axis=1), WARM_UP
        ):
            for column, size in rolling_sizes.items():
                day_inputs[:, column] = values[:, day - size : day].mean(axis=1)
            values[:, day] = predict(day_inputs)
        return values[:, WARM_UP:]

    if java_functions.can_fit(series.sparkSession, settings):
        window_sizes = [
            rolling_sizes.get(column, 0)
            for column in range(len(features.get_available_inputs(timeline)))
        ]
        udf_args = (
            java_functions.settings_to_struct(settings, WARM_UP),
            lit(int(horizon)),
            lit(window_sizes),
        )
        predicted = call_function(
            java_functions.FORECAST, *_packed_inputs_and_sales(), *udf_args
        )
    else:
        predicted = _predict_per_series(forecast_recursively, fits_each=1)
    packed = _pack_series(timeline, keys, WARM_UP + horizon, _inputs(timeline))
    return _explode_predictions(packed, keys, predicted).select(
        *keys, (col("offset") + 1).alias("step"), "date", "predicted"
    )


def forecast_weekday_mean(
    series: DataFrame, keys: Sequence[str], horizon: int = HORIZON, weeks: int = 4
) -> DataFrame:
    """Forecast each day as the mean of its last ``weeks`` weekly lags, which may be actuals or earlier forecasts."""
    lookback = weeks * WEEK
    recency_rank = row_number().over(Window.partitionBy(*keys).orderBy(desc("date")))
    packed = _pack_series(
        series.withColumn("age", recency_rank).where(col("age") <= lookback),
        keys,
        lookback - 1,
    )

    def append_forecast(acc: Column, _step: Column) -> Column:
        return array_append(
            acc,
            sum(element_at(acc, -lag) for lag in range(WEEK, lookback + 1, WEEK))
            / weeks,
        )

    extended = aggregate(
        sequence(lit(1), lit(horizon)),
        col("days.sales").cast("array<double>"),
        append_forecast,
    )
    forecasts = packed.select(
        *keys,
        element_at("days.date", -1).alias("last_date"),
        posexplode(F.slice(extended, lookback + 1, horizon)).alias(
            "offset", "predicted"
        ),
    )
    step = col("offset") + 1
    return forecasts.select(
        *keys,
        step.alias("step"),
        date_add("last_date", step).alias("date"),
        "predicted",
    )


def filter_backtestable_series(
    series: DataFrame, keys: Sequence[str], test_size: int = TEST_SIZE
) -> DataFrame:
    """Keep only the series that are long enough for the GBM and SARIMA backtests."""
    with_counts = series.withColumn(
        "n_days", count("*").over(Window.partitionBy(*keys))
    )
    return with_counts.where(col("n_days") > WARM_UP + test_size).drop("n_days")


def _pack_series(
    df: DataFrame, keys: Sequence[str], longer_than: int, *extra_cols: Column | str
) -> DataFrame:
    """Collect each series with more than ``longer_than`` rows into one row with a date-sorted ``days`` array."""
    days = sort_array(collect_list(struct("date", "sales", *extra_cols)))
    return df.groupBy(*keys).agg(days.alias("days")).where(F.size("days") > longer_than)


def _pack_sales(series: DataFrame, keys: Sequence[str], longer_than: int) -> DataFrame:
    return _pack_series(repartition_for_parallelism(series, keys, 1), keys, longer_than)


def _pack_supervised(
    series: DataFrame, keys: Sequence[str], longer_than: int, *extra_cols: str
) -> DataFrame:
    df = features.build_training_features(
        repartition_for_parallelism(series, keys, _FIT_TASKS_PER_CORE), keys
    )
    return _pack_series(df, keys, longer_than, _inputs(df), *extra_cols)


def _inputs(df: DataFrame) -> Column:
    return array(
        *[col(name).cast("double") for name in features.get_available_inputs(df)]
    ).alias("inputs")


def _predict_per_series(
    predict: Callable[[list, list], Iterable[np.ndarray]], fits_each: int
) -> Column:
    """Apply ``predict`` to batches of feature matrices and sales in a pandas UDF, returning one array per series."""
    batch_size = max(_BOOSTED_FITS_PER_BATCH // fits_each, 1)

    @pandas_udf("array<double>")
    def boosted_trees(inputs: pd.Series, sales: pd.Series) -> pd.Series:
        predictions = []
        for x_batch, y_batch in zip(
            _iter_batches(inputs, batch_size), _iter_batches(sales, batch_size)
        ):
            matrices = [
                np.array(x, float).reshape(len(y), -1) for x, y in zip(x_batch, y_batch)
            ]
            predictions.extend(predict(matrices, [np.array(y, float) for y in y_batch]))
        return pd.Series(predictions)

    return boosted_trees(*_packed_inputs_and_sales())


def _packed_inputs_and_sales() -> tuple[Column, Column]:
    return flatten("days.inputs"), col("days.sales").cast("array<double>")


def _gbm_backtest(
    spark: SparkSession, settings: BoostingSettings, test_size: int, refit_every: int
) -> Column:
    if java_functions.can_fit(spark, settings):
        udf_args = (
            java_functions.settings_to_struct(settings),
            lit(int(test_size)),
            lit(int(refit_every)),
        )
        return call_function(
            java_functions.BACKTEST, *_packed_inputs_and_sales(), *udf_args
        )

    def walk_forward(
        inputs: list[np.ndarray], sales: list[np.ndarray]
    ) -> Iterator[np.ndarray]:
        series = [
            (x, y, range(len(y) - test_size, len(y), refit_every))
            for x, y in zip(inputs, sales)
        ]
        for (x, _, starts), models in zip(
            series, fit_prefixes_batched(series, settings)
        ):
            yield np.concatenate(
                [
                    model.predict(x[start : start + refit_every])
                    for model, start in zip(models, starts)
                ]
            )

    return _predict_per_series(
        walk_forward, fits_each=len(range(0, test_size, refit_every))
    )


def _sarima_backtest(model: Sarima, test_size: int, refit_every: int) -> Column:
    @pandas_udf("array<double>")
    def seasonal_arima(sales: pd.Series) -> pd.Series:
        forecasts = [
            sarima.backtest(batch, model, test_size, refit_every)
            for batch in _iter_batches(sales)
        ]
        return pd.Series(list(np.concatenate(forecasts)))

    return seasonal_arima("days.sales")


def _iter_batches(
    series: pd.Series, size: int = _SERIES_PER_BATCH
) -> Iterator[list[np.ndarray]]:
    for start in range(0, len(series), size):
        yield series.iloc[start : start + size].tolist()


def _tail_mae(predicted: Column, size: int) -> Column:
    """Compute the mean absolute error of a prediction array against the last ``size`` days of a packed series."""
    errors = zip_with(
        F.slice("days.sales", -size, size),
        predicted,
        lambda y_true, y_pred: F.abs(y_true - y_pred),
    )
    return aggregate(errors, lit(0.0), lambda acc, error: acc + error) / size


def _explode_predictions(
    packed: DataFrame, keys: Sequence[str], predicted: Column
) -> DataFrame:
    """Explode the predictions for the last days of each series into one row per day, with a zero-based ``offset``."""
    size = F.size("predicted")
    pairs = arrays_zip(F.slice("days", -size, size).alias("day"), "predicted")
    exploded = packed.withColumn("predicted", predicted).select(
        *keys, posexplode(pairs).alias("offset", "pair")
    )
    return exploded.select(
        *keys,
        "offset",
        "pair.day.date",
        col("pair.day.sales").alias("actual"),
        "pair.predicted",
    )


def _build_backtest_rows(
    packed: DataFrame, keys: Sequence[str], predicted: Column, refit_every: int
) -> DataFrame:
    fold = floor(col("offset") / refit_every).cast("int")
    return _explode_predictions(packed, keys, predicted).select(
        *keys, "date", fold.alias("fold"), "actual", "predicted"
    )
