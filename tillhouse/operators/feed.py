"""Stage, deduplicate and upsert the sales feed. Each message holds a store-day's cumulative totals, not a delta."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tillhouse.operators.joins import join_lookup
from tillhouse.operators.star import stage_sales

STORE_DAY_KEY = ("store_key", "sale_date")
MESSAGE_ORDER_COLUMNS = ("received_at", "feed_id")


def stage_feed(feed: DataFrame) -> DataFrame:
    """Stage feed messages as sales rows, keeping ``feed_id`` and ``received_at``."""
    return stage_sales(feed, "feed_id", "received_at")


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message per store-day by ``received_at``, breaking ties by the highest ``feed_id``.

    Uses an aggregate instead of a window so that partial aggregation deduplicates versions before the shuffle.
    """
    value_cols = [
        name
        for name in messages.columns
        if name not in STORE_DAY_KEY + MESSAGE_ORDER_COLUMNS
    ]
    latest = messages.groupBy(*STORE_DAY_KEY).agg(
        F.max(struct(*MESSAGE_ORDER_COLUMNS, *value_cols)).alias("winner")
    )
    return latest.select(*STORE_DAY_KEY, "winner.*")


def with_null_feed_columns(snapshot: DataFrame) -> DataFrame:
    """Add null ``feed_id`` and ``received_at`` columns to mark staged snapshot rows as not coming from the feed."""
    return snapshot.withColumns(
        {"feed_id": lit(None).cast("long"), "received_at": lit(None).cast("timestamp")}
    )


def apply_messages(facts: DataFrame, messages: DataFrame) -> DataFrame:
    """Upsert messages into the facts, replacing all rows of each affected store-day with its latest message.

    Facts from earlier messages are included in the deduplication, so duplicate or stale messages have no effect.
    """
    is_from_feed = col("feed_id").isNotNull()
    affected_keys = messages.select(*STORE_DAY_KEY).distinct()
    unchanged = join_lookup(
        facts.filter(~is_from_feed), affected_keys, STORE_DAY_KEY, "left_anti"
    )
    return unchanged.unionByName(
        get_latest_messages(
            facts.filter(is_from_feed).unionByName(messages.select(*facts.columns))
        )
    )
