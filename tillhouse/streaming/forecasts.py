"""Streaming jobs that update each store's forecast features and one-step-ahead forecasts as sales arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    arrays_zip,
    col,
    collect_list,
    element_at,
    expr,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tillhouse.operators.features import ROLLING_SIZES, WARM_UP, WEEK
from tillhouse.operators.feed import STORE_DAY_KEY, get_latest_messages, stage_feed
from tillhouse.operators.series import store_series
from tillhouse.operators.star import stage_sales
from tillhouse.sources.versions import VersionedTable
from tillhouse.streaming.runner import StreamJob

_NEXT_DAY_FEATURES_SCHEMA = """
    store_id bigint, last_date date, lag_1 bigint, lag_7 bigint, roll_mean_7 double, roll_mean_28 double,
    recent array<struct<date: date, sales: bigint>>
"""
_ONE_STEP_FORECASTS_SCHEMA = """
    store_key bigint, sale_date date, feed_id bigint, received_at timestamp, sales bigint,
    theta double, seasonal_theta double, predicted double
"""


def maintain_next_day_features(stream: DataFrame, folder: str) -> StreamJob:
    """Maintain each store's next-day lag and rolling mean features from a stream of raw sales rows.

    A store's state is its latest 28 dates, held in ``recent``. Dates are append-only, so a date
    evicted from this window is never needed again, and late rows need no watermark.
    """
    features_table = VersionedTable(
        stream.sparkSession, f"{folder}/features", _NEXT_DAY_FEATURES_SCHEMA, "store_id"
    )

    def merge_features(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return _build_next_day_features(
            existing_df.select("store_id", inline("recent")).unionByName(updates_df)
        )

    def update_features(batch_df: DataFrame, batch_id: int) -> None:
        features_table.update(
            batch_id,
            store_series(batch_df).select("store_id", "date", "sales"),
            merge_features,
        )

    return StreamJob(stage_sales(stream), update_features, features_table, folder)


def _build_next_day_features(sales_df: DataFrame) -> DataFrame:
    sales_by_date_desc = sort_array(collect_list(struct("date", "sales")), asc=False)
    recent_sales_df = (
        sales_df.groupBy("store_id", "date")
        .agg(F.sum("sales").alias("sales"))
        .groupBy("store_id")
        .agg(F.slice(sales_by_date_desc, 1, WARM_UP).alias("recent"))
    )

    def rolling_mean(window_size: int) -> Column:
        total = aggregate(
            F.slice("recent.sales", 1, window_size),
            lit(0.0),
            lambda acc, sales: acc + sales,
        )
        return when(size("recent") >= window_size, total / window_size)

    return recent_sales_df.withColumns(
        {
            "last_date": get("recent.date", 0),
            **{f"lag_{lag}": get("recent.sales", lag - 1) for lag in (1, WEEK)},
            **{
                f"roll_mean_{window_size}": rolling_mean(window_size)
                for window_size in ROLLING_SIZES
            },
        }
    )


def maintain_sarima_forecasts(
    stream: DataFrame, folder: str, fitted: DataFrame
) -> StreamJob:
    """Maintain one-step-ahead forecasts from the sales feed for every day after a store's training period.

    ``fitted`` is the stored result of ``fit_sarima``. Its coefficients stay fixed, and the recursion
    restarts from its state, so a late or corrected day revises all later forecasts.
    """
    messages_df = stage_feed(stream).select(
        *STORE_DAY_KEY, "feed_id", "received_at", "sales"
    )
    fitted = fitted.withColumnRenamed("store_id", "store_key")
    forecasts_table = VersionedTable(
        stream.sparkSession,
        f"{folder}/forecasts",
        _ONE_STEP_FORECASTS_SCHEMA,
        "store_key",
    )

    def recompute_forecasts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return _predict_from_fitted_state(
            get_latest_messages(
                existing_df.select(*updates_df.columns).unionByName(updates_df)
            ),
            fitted,
        )

    return StreamJob(
        messages_df,
        lambda batch_df, batch_id: forecasts_table.update(
            batch_id, batch_df, recompute_forecasts
        ),
        forecasts_table,
        folder,
    )


def _predict_from_fitted_state(sales_df: DataFrame, fitted: DataFrame) -> DataFrame:
    """Return each store's rows after its training period, with ``predicted`` and the model coefficients added."""
    theta = col("theta")
    seasonal_theta = col("seasonal_theta")

    def update_state(state: Column, observation: Column) -> Column:
        y1, y7, y8, e1, e7, e8 = (
            element_at(state[name], -lag)
            for name in "ye"
            for lag in (1, WEEK, WEEK + 1)
        )
        forecast = (
            y1
            + y7
            - y8
            + theta * e1
            + seasonal_theta * e7
            + theta * seasonal_theta * e8
        )
        new_values = {"y": observation["sales"], "e": observation["sales"] - forecast}
        lag_buffers = [
            array_append(F.slice(state[name], -WEEK, WEEK), value).alias(name)
            for name, value in new_values.items()
        ]
        return struct(
            *lag_buffers, array_append(state["predicted"], forecast).alias("predicted")
        )

    initial_state = expr(
        "struct(last_sales AS y, last_errors AS e, CAST(array() AS ARRAY<DOUBLE>) AS predicted)"
    )
    sorted_observations = sort_array(
        collect_list(struct(*sales_df.drop("store_key").columns))
    )
    return (
        sales_df.groupBy("store_key")
        .agg(sorted_observations.alias("days"))
        .join(fitted, "store_key")
        .withColumn(
            "days",
            F.filter(
                "days", lambda observation: observation["sale_date"] > col("last_date")
            ),
        )
        .withColumn(
            "predicted", aggregate("days", initial_state, update_state)["predicted"]
        )
        .select(
            "store_key",
            "theta",
            "seasonal_theta",
            inline(arrays_zip("days", "predicted")),
        )
        .select("store_key", "days.*", "theta", "seasonal_theta", "predicted")
    )
