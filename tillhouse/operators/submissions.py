"""Evaluation of store-day forecasts submitted by external planning tools against actual sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    grouping,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from tillhouse.functions.numeric import is_finite, stable_sum
from tillhouse.operators import scoring
from tillhouse.operators.features import WEEK, lag_features

STORE_KEYS = ["store_id"]
STORE_DAY_KEYS = ["store_id", "date"]


def filter_valid_forecasts(submissions: DataFrame) -> DataFrame:
    """Return the forecasts with finite predictions, as (``store_id``, ``model``, ``date``, ``predicted``)."""
    renamed = submissions.withColumnsRenamed(
        {"forecast_date": "date", "predicted_sales": "predicted"}
    )
    return renamed.filter(is_finite("predicted"))


def _get_actuals(series: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return store-day sales from the first forecast date on. The filter is pushed down to skip older history."""
    recent = series.filter(col("date") >= forecasts.agg(F.min("date")).scalar())
    return recent.select(*STORE_DAY_KEYS, col("sales").alias("actual"))


def join_actuals(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Inner join the forecasts to ``actual`` sales on store and date."""
    return forecasts.join(_get_actuals(series, forecasts), STORE_DAY_KEYS)


def compare_with_baseline(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Compare each store's models with a seasonal naive baseline (sales lagged by 7 rows).

    The baseline is scored on the days that any of the store's models forecast. Its rows have a null
    ``model``, so it cannot collide with a submitted model name.
    """
    actuals = lag_features(series, STORE_KEYS, [WEEK]).select(
        *STORE_DAY_KEYS, col("sales").alias("actual"), "lag_7"
    )
    is_first_model = (
        row_number().over(Window.partitionBy(*STORE_DAY_KEYS).orderBy("model")) == 1
    )
    joined = forecasts.join(actuals, STORE_DAY_KEYS).withColumn(
        "naive", when(is_first_model, col("lag_7").cast("double"))
    )
    baseline = struct(
        lit(None).cast("string").alias("model"), col("naive").alias("predicted")
    )
    predictions = joined.select(
        *STORE_DAY_KEYS, "actual", inline(array(struct("model", "predicted"), baseline))
    )
    errors = scoring.forecast_errors(predictions.dropna(subset="predicted"), STORE_KEYS)
    return scoring.compare_models(errors, STORE_KEYS, baseline=None)


def build_best_forecast_table(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Build the forecast table from each store's best model, for days with actuals and days after its last sale.

    A single outer join reads both sides once. All later steps run per store, where the date range bounds the row count.
    """
    last_sale_date = F.max(when(col("actual").isNotNull(), col("date"))).over(
        Window.partitionBy(*STORE_KEYS)
    )
    predictions = (
        forecasts.join(_get_actuals(series, forecasts), STORE_DAY_KEYS, "full")
        .withColumn("is_future", col("date") > last_sale_date)
        .filter(
            col("model").isNotNull() & (col("actual").isNotNull() | col("is_future"))
        )
    )
    daily_rows = collect_list(struct("date", "actual", "predicted", "is_future")).alias(
        "days"
    )
    errors = scoring.forecast_errors(predictions, STORE_KEYS, daily_rows).filter(
        col("n_days") > 0
    )
    model_rank = row_number().over(
        Window.partitionBy(*STORE_KEYS).orderBy("mae", "model")
    )
    best = errors.withColumn("place", model_rank).filter(col("place") == 1)
    return scoring.published_rows(
        best.select(*STORE_KEYS, "model", "sigma", inline("days")), STORE_KEYS
    )


def bottom_up_forecast(
    forecasts: DataFrame, series: DataFrame, stores: DataFrame
) -> DataFrame:
    """Roll up forecasts and their matching actuals to the 'type' and 'chain' levels, for stores in ``stores``."""
    store_types = stores.select(col("store_key").alias("store_id"), "store_type")
    keys = ["model", "forecast_date", "store_type"]
    return (
        forecasts.join(store_types, STORE_KEYS)
        .join(_get_actuals(series, forecasts), STORE_DAY_KEYS, "left")
        .withColumnRenamed("date", "forecast_date")
        .groupingSets([keys, keys[:2]], *keys)
        .agg(
            when(grouping("store_type") == 1, "chain").otherwise("type").alias("level"),
            count("*").alias("n_stores"),
            stable_sum(col("predicted")).alias("predicted_sales"),
            F.sum("actual").alias("actual_sales"),
        )
        .select(
            *keys[:2],
            "level",
            "store_type",
            "n_stores",
            "predicted_sales",
            "actual_sales"
        )
    )


def daily_errors(predictions: DataFrame) -> DataFrame:
    """Compute the store count, actual and predicted totals, and mean absolute error per model and date."""
    return predictions.groupBy("model", col("date").alias("forecast_date")).agg(
        count("*").alias("n_stores"),
        F.sum("actual").alias("actual_sales"),
        stable_sum(col("predicted")).alias("predicted_sales"),
        (stable_sum(F.abs(col("actual") - col("predicted"))) / count("*")).alias("mae"),
    )
