"""Test that data quality checks shuffle and sort only potentially invalid fact rows. All data is synthetic."""

import pytest
from pyspark.sql.functions import col

from tests.support import collect_sorted_rows
from tillhouse.operators import joins, quality

STATUS_COUNTS = [
    ("bad_flag", 1),
    ("clean", 9890),
    ("repeated_key", 18),
    ("unknown_store", 101),
]


@pytest.fixture
def status_counts(spark, no_broadcasts):
    """Return a callable that counts rows by quality status for 100 stores over 100 days.

    Store 0 is missing from the store dimension, and ten stores have a duplicate row for their first day.
    """
    ids_df = spark.range(0, 10_000, 1, 2).union(spark.range(0, 10, 1, 1))
    facts_df = ids_df.selectExpr(
        "id % 100 store_key",
        "date_from_unix_date(id DIV 100) sale_date",
        "1 open_flag",
        "if(id = 555, 2, 0) promo",
    )
    stores_df = spark.range(1, 100, 1, 1).toDF("store_key")
    return lambda: collect_sorted_rows(
        quality.add_quality_status(facts_df, stores_df).groupBy("status").count()
    )


def test_valid_facts_bypass_shuffle_joins(status_counts, monkeypatch):
    shuffled_counts = []
    original_join = joins.salted_join
    monkeypatch.setattr(
        joins,
        "salted_join",
        lambda *args: shuffled_counts.append(args[0].count()) or original_join(*args),
    )
    assert status_counts() == STATUS_COUNTS
    assert shuffled_counts == [119, 119]


def test_undersized_filter_has_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 2)
    marked_df = joins.mark_possible_matches(
        spark.range(-500, 500), spark.range(-20, 20), ["id"], "maybe"
    )
    flagged_keys = {
        key for (key,) in collect_sorted_rows(marked_df.filter(col("maybe")), "id")
    }
    assert (
        set(range(-20, 20)) < flagged_keys
        and len(flagged_keys) < 500
        and marked_df.count() == 1000
    )
