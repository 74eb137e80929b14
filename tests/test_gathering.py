"""Test that the promotion lift calculation repartitions by store before aggregating. All data is synthetic."""

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.support import get_physical_plan, collect_sorted_rows
from tillhouse.operators import joins, lift


@pytest.fixture
def panel(spark):
    """Return skewed panel data where store 0 has half of the rows and promotions add 30 to sales in every store."""
    store_days_df = spark.range(0, 40_000, 1, 4).selectExpr(
        "if(id % 2 = 0, 0, id % 1000) store_key",
        "int(id % 7 + 1) day_of_week",
        "int(id % 3 = 0) promo",
    )
    return store_days_df.withColumn(
        "sales", expr("store_key + 5 * day_of_week + 30 * promo")
    )


def test_no_partial_aggregation_before_first_shuffle(panel):
    effect_df = lift.promo_effect(panel)
    assert (
        "Aggregate"
        not in get_physical_plan(effect_df).rpartition("Exchange hashpartitioning")[2]
    )
    assert collect_sorted_rows(effect_df, "coef", "n_obs") == [
        (pytest.approx(30), 40_000)
    ]


def test_salting_splits_only_hot_key_across_partitions(panel):
    partition_counts = collect_sorted_rows(
        joins.repartition_with_salt(panel, ["store_key"])
        .groupBy("store_key", spark_partition_id())
        .count()
    )
    assert [store for store, _, _ in partition_counts if store] == list(
        range(1, 1000, 2)
    )
    assert (
        max(count for _, _, count in partition_counts) < 10_000
        and sum(count for _, _, count in partition_counts) == 40_000
    )
