"""Streaming jobs for the sales feed. Each takes a stream of raw messages and a folder for its tables and checkpoints.

Late messages are never dropped, so a watermark cannot bound the state store. State is kept in the
persisted tables instead, and each micro-batch reads only the weekly partitions its messages affect.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, datediff, lit, trunc

from tillhouse.functions.dates import utc_date, utc_hour
from tillhouse.operators import submissions
from tillhouse.operators.feed import STORE_DAY_KEY, get_latest_messages, stage_feed
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.quality import has_invalid_flag
from tillhouse.operators.star import MEASURES
from tillhouse.sources.stored import PartitionedTable
from tillhouse.streaming.runner import StreamJob

_COMPACT_EVERY = 32
_HOURLY_ERROR_COUNTS_SCHEMA = """
    hour_start timestamp, n_messages bigint, n_unknown_store bigint, n_null_sales bigint,
    n_bad_flag bigint, n_late bigint
"""


def ingest_feed(
    stream: DataFrame, folder: str, compact_every: int = _COMPACT_EVERY
) -> StreamJob:
    """Append each staged message exactly once, even if it is redelivered or arrives late.

    A weekly partition is compacted once more than ``compact_every`` batches have written to it.
    """
    staged_df = stage_feed(stream)
    message_log = _open_message_log(staged_df, folder)
    return StreamJob(
        staged_df,
        lambda batch_df, _: _append_new_messages(message_log, batch_df, compact_every),
        message_log,
        folder,
    )


def upsert_facts(stream: DataFrame, folder: str) -> StreamJob:
    """Upsert one row per store-day, taking all values from its latest message."""
    staged_df = stage_feed(stream).select(
        *STORE_DAY_KEY, "feed_id", "received_at", *MEASURES
    )
    fact_table = PartitionedTable(
        stream.sparkSession,
        f"{folder}/facts",
        staged_df.schema,
        _week_start("sale_date"),
    )
    return StreamJob(
        staged_df,
        lambda batch_df, _: fact_table.merge(batch_df, _upsert_latest_messages),
        fact_table,
        folder,
    )


def monitor_quality(stream: DataFrame, folder: str, stores: DataFrame) -> StreamJob:
    """Count distinct messages and their data quality errors per UTC hour of receipt."""
    messages_df = stream.select(
        "feed_id", "received_at", "store_id", "sale_date", "sales", "open_flag", "promo"
    )
    message_log = _open_message_log(messages_df, folder)
    counts_table = PartitionedTable(
        stream.sparkSession,
        f"{folder}/counts",
        _HOURLY_ERROR_COUNTS_SCHEMA,
        _week_start(utc_date("hour_start")),
    )

    def update_counts(batch_df: DataFrame, _batch_id: int) -> None:
        counts_table.replace_partitions(
            count_hourly_errors(
                message_log.read_partitions(
                    _append_new_messages(message_log, batch_df)
                ),
                stores,
            )
        )

    return StreamJob(messages_df, update_counts, counts_table, folder)


def count_hourly_errors(messages_df: DataFrame, stores: DataFrame) -> DataFrame:
    """Count raw messages per UTC hour, and those with an unknown store, null sales, an invalid flag or over a day's delay."""
    known_stores_df = stores.select(
        col("store_key").alias("store_id"), lit(True).alias("listed")
    )
    return (
        join_lookup(messages_df, known_stores_df, ["store_id"], "left")
        .groupBy(utc_hour("received_at").alias("hour_start"))
        .agg(
            count("*").alias("n_messages"),
            count_if(col("listed").isNull()).alias("n_unknown_store"),
            count_if(col("sales").isNull()).alias("n_null_sales"),
            count_if(has_invalid_flag()).alias("n_bad_flag"),
            count_if(datediff(utc_date("received_at"), "sale_date") > 1).alias(
                "n_late"
            ),
        )
    )


def track_forecast_errors(
    stream: DataFrame, folder: str, forecasts: DataFrame
) -> StreamJob:
    """Maintain each model's daily forecast error. Affected weeks are recomputed so superseded actuals no longer count."""
    spark = stream.sparkSession
    staged_df = stage_feed(stream).select(
        *STORE_DAY_KEY, "feed_id", "received_at", "sales"
    )
    actuals_table = PartitionedTable(
        spark, f"{folder}/actuals", staged_df.schema, _week_start("sale_date")
    )

    def compute_errors(weeks: list[str]) -> DataFrame:
        messages_df = actuals_table.read_partitions(weeks)
        actuals_df = messages_df.selectExpr(
            "store_key AS store_id", "sale_date AS date", "sales AS actual"
        )
        dates = [
            date.fromisoformat(week_start) + timedelta(offset)
            for week_start in weeks
            for offset in range(7)
        ]
        predictions_df = forecasts.filter(col("date").isin(dates))
        return submissions.daily_errors(
            predictions_df.join(actuals_df, submissions.STORE_DAY_KEYS)
        )

    errors_table = PartitionedTable(
        spark,
        f"{folder}/errors",
        compute_errors([]).schema,
        _week_start("forecast_date"),
    )

    def update_errors(batch_df: DataFrame, _batch_id: int) -> None:
        errors_table.replace_partitions(
            compute_errors(actuals_table.merge(batch_df, _upsert_latest_messages))
        )

    return StreamJob(staged_df, update_errors, errors_table, folder)


def _week_start(date_col: Column | str) -> Column:
    return trunc(date_col, "week")


def _open_message_log(messages_df: DataFrame, folder: str) -> PartitionedTable:
    received_week = _week_start(utc_date("received_at"))
    return PartitionedTable(
        messages_df.sparkSession,
        f"{folder}/messages",
        messages_df.schema,
        received_week,
    )


def _append_new_messages(
    message_log: PartitionedTable,
    batch_df: DataFrame,
    compact_every: int = _COMPACT_EVERY,
) -> list[str]:
    """Append new messages and return the batch's weeks. Duplicates share ``received_at``, and therefore a partition."""
    message_log.recover()
    weeks = message_log.partitions_of(batch_df)
    message_log.append(
        batch_df.distinct().join(
            message_log.read_partitions(weeks), "feed_id", "left_anti"
        )
    )
    message_log.compact(weeks, compact_every)
    return weeks


def _upsert_latest_messages(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    return get_latest_messages(existing_df.unionByName(batch_df))
