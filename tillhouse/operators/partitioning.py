"""Repartitioning helpers for compute-intensive work on small data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def get_num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_parallelism(
    df: DataFrame, keys: Sequence[str], tasks_per_core: int = 1
) -> DataFrame:
    """Repartition by ``keys`` for compute-intensive work, or return ``df`` unchanged if ``keys`` is empty.

    The partition count is explicit because AQE would otherwise coalesce these partitions based on their byte size.
    """
    spark = df.sparkSession
    n_partitions = max(
        get_num_shuffle_partitions(spark),
        tasks_per_core * spark.sparkContext.defaultParallelism,
    )
    return df.repartition(n_partitions, *keys) if keys else df
