"""Feature engineering for daily time series. Offsets are in rows, not days; no feature uses the current row's sales.

All features share one window spec, so any combination costs one shuffle and one sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    explode,
    floor,
    get,
    isnan,
    lit,
    min_by,
    row_number,
    sequence,
    stddev_samp,
    weekday,
    when,
)
from pyspark.sql.types import IntegralType

from tillhouse.functions.dates import seasonal_inputs
from tillhouse.operators.series import date_ordered_window

WEEK = 7
LAGS = (1, 7, 14, 21, 28)
ROLLING_SIZES = (7, 28)
WARM_UP = 28
TEST_SIZE = 84
HORIZON = 42
# Single-day lags are excluded from the model: they would propagate a one-day, chain-wide shock into the forecast.
MODEL_INPUTS = (
    "roll_mean_7",
    "roll_mean_28",
    "dow",
    "month",
    "doy_sin",
    "doy_cos",
    "trend",
    "promo_rate",
    "open_stores",
)
PLANNED_INPUTS = ("promo_rate", "open_stores")


def get_available_inputs(df: DataFrame) -> list[str]:
    """Return the model inputs present in ``df``. A series with only dates and sales lacks ``PLANNED_INPUTS``."""
    return [name for name in MODEL_INPUTS if name in df.columns]


def lag_features(
    series: DataFrame, keys: Sequence[str], lags: Sequence[int] = LAGS
) -> DataFrame:
    """Add ``lag_<k>``, the sales ``k`` rows earlier."""
    return series.withColumns(
        {f"lag_{k}": F.lag("sales", k).over(date_ordered_window(keys)) for k in lags}
    )


def same_weekday_mean(
    series: DataFrame, keys: Sequence[str], weeks: int = 4
) -> DataFrame:
    """Add ``samedow_mean_<weeks>``, the mean of the weekly lags, or null if any lag is missing."""
    lags = [
        F.lag("sales", WEEK * week).over(date_ordered_window(keys))
        for week in range(1, weeks + 1)
    ]
    return series.withColumn(f"samedow_mean_{weeks}", sum(lags) / weeks)


def rolling_mean(
    series: DataFrame, keys: Sequence[str], sizes: Sequence[int] = ROLLING_SIZES
) -> DataFrame:
    """Add ``roll_mean_<k>``, the mean sales of the previous ``k`` rows, or null if any value is missing or NaN.

    Spark recomputes a sliding frame's aggregate for every row. For integral types, the difference of two
    cumulative sums is equally exact, and its cost does not depend on ``k``.
    """
    window = date_ordered_window(keys)
    is_integral = isinstance(series.schema["sales"].dataType, IntegralType)
    sales = col("sales") if is_integral else when(~isnan("sales"), col("sales"))

    def trailing_total(agg_expr: Column, size: int) -> Column:
        if not is_integral:
            return agg_expr.over(window.rowsBetween(-size, -1))
        cumsum, lagged_cumsum = (
            agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -lag - 1))
            for lag in (0, size)
        )
        return cumsum - coalesce(lagged_cumsum, lit(0))

    def trailing_mean(size: int) -> Column:
        return when(
            trailing_total(count(sales), size) == size,
            trailing_total(F.sum(sales), size) / size,
        )

    return series.withColumns(
        {f"roll_mean_{size}": trailing_mean(size) for size in sizes}
    )


def rolling_std(series: DataFrame, keys: Sequence[str], size: int = WEEK) -> DataFrame:
    """Add ``roll_std_<size>``, the sample standard deviation of the previous ``size`` rows, or null if incomplete."""
    window = date_ordered_window(keys).rowsBetween(-size, -1)
    stddev = when(
        count("sales").over(window) == size, stddev_samp("sales").over(window)
    )
    return series.withColumn(f"roll_std_{size}", stddev)


def calendar_features(series: DataFrame) -> DataFrame:
    """Add ``dow`` (Monday = 0), ``month``, ``doy``, ``doy_sin`` and ``doy_cos``."""
    return series.withColumns(seasonal_inputs("date"))


def trend_index(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``trend``, the zero-based row index within each series."""
    return series.withColumn("trend", row_number().over(date_ordered_window(keys)) - 1)


def build_features(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add all features, keeping the warm-up rows where some are still null."""
    return (
        series.transform(lag_features, keys)
        .transform(rolling_mean, keys)
        .transform(rolling_std, keys)
        .transform(same_weekday_mean, keys)
        .transform(trend_index, keys)
        .transform(calendar_features)
    )


def build_training_features(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the training table from the rows with enough history to compute every feature."""
    features = build_features(series, keys)
    return features.filter(col("trend") >= WARM_UP).select(
        *features.drop("trend").columns, "trend"
    )


def with_test_step(
    series: DataFrame, keys: Sequence[str], test_size: int = TEST_SIZE
) -> DataFrame:
    """Add ``test_step``, a zero-based index over each series' last ``test_size`` rows, negative for earlier rows."""
    window = date_ordered_window(keys)
    row_count = count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return series.withColumn(
        "test_step", row_number().over(window) - 1 - (row_count - test_size)
    )


def walk_forward_folds(
    series: DataFrame,
    keys: Sequence[str],
    test_size: int = TEST_SIZE,
    refit_intervals: Sequence[int] = (7, 14),
) -> DataFrame:
    """Summarize the walk-forward folds, each of which tests on ``refit_every`` rows and trains on all earlier rows.

    Training statistics come from running totals, which avoids duplicating rows per fold. A series with
    no rows before its test period has no folds.
    """
    window = date_ordered_window(keys)
    train_stats = {
        "train_rows": (row_number().over(window) - 1).cast("long"),
        "train_end": F.lag("date").over(window),
        "train_sales": F.sum("sales").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    step = col("test_step")
    return (
        with_test_step(series.withColumns(train_stats), keys, test_size)
        .filter((step >= 0) & (col("train_rows") > step))
        .withColumn("refit_every", explode(lit(list(refit_intervals))))
        .groupBy(
            *keys,
            "refit_every",
            floor(step / col("refit_every")).cast("int").alias("fold"),
        )
        .agg(
            F.min("train_rows").alias("train_rows"),
            F.min("train_end").alias("train_end"),
            F.min("date").alias("test_start"),
            F.max("date").alias("test_end"),
            min_by("train_sales", "date").alias("train_sales"),
            F.sum("sales").alias("test_sales"),
        )
    )


def build_weekday_profile(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Average the promotion rate and open store count by weekday (Monday = 0) over each series' full history."""
    means = [avg(name).alias(f"mean_{name}") for name in PLANNED_INPUTS]
    return series.groupBy(*keys, weekday("date").alias("dow")).agg(
        count("*").alias("n_days"), *means
    )


def build_future_covariates(
    series: DataFrame, keys: Sequence[str], horizon: int = HORIZON
) -> DataFrame:
    """Build the covariates known in advance for the ``horizon`` days after each series' last date.

    Promotion rate and open store count use the historical weekday mean, or 0 for a weekday with no history.
    Holidays are therefore not accounted for.
    """
    planned_cols = [name for name in PLANNED_INPUTS if name in series.columns]
    weekday_means = [
        array(
            *[avg(when(weekday("date") == dow, col(name))) for dow in range(WEEK)]
        ).alias(name)
        for name in planned_cols
    ]
    future_dates = (
        series.groupBy(*keys)
        .agg(
            F.max("date").alias("last_date"), count("*").alias("n_days"), *weekday_means
        )
        .filter(col("n_days") > 0)
        .withColumn("step", explode(sequence(lit(1), lit(horizon))))
        .withColumn("date", date_add("last_date", "step"))
    )
    return future_dates.select(
        *keys,
        "step",
        "date",
        *[expr.alias(name) for name, expr in seasonal_inputs("date").items()],
        (col("n_days") - 1 + col("step")).cast("int").alias("trend"),
        *[
            coalesce(get(name, weekday("date")), lit(0.0)).alias(name)
            for name in planned_cols
        ],
    )
