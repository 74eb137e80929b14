"""Partition sizing that keeps the number of rows per task independent of table size.

Spark sizes tasks by compressed bytes. A sales row takes about 5 bytes on disk but 100 in a sort or an
aggregation by store-day, so a task of the default 128 MB would need gigabytes of memory.
"""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillhouse.operators.partitioning import get_num_shuffle_partitions
from tillhouse.sources.folders import StoragePath

TASK_BYTES_SETTING = "spark.tillhouse.maxTaskBytes"
_DEFAULT_TASK_BYTES = "8m"
_SPARK_SIZE_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
}


def configure_partition_sizes(spark: SparkSession, path: str) -> None:
    """Cap the session's scan and shuffle partition sizes for the table at ``path``, keeping any smaller settings."""
    max_task_bytes = parse_byte_size(
        spark.conf.get(TASK_BYTES_SETTING, _DEFAULT_TASK_BYTES)
    )
    for key, default in _SPARK_SIZE_DEFAULTS.items():
        if parse_byte_size(spark.conf.get(key, None) or default) > max_task_bytes:
            spark.conf.set(key, max_task_bytes)
    if (
        num_partitions := math.ceil(StoragePath(spark, path).size() / max_task_bytes)
    ) > get_num_shuffle_partitions(spark):
        spark.conf.set(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", num_partitions
        )


@contextmanager
def setting(spark: SparkSession, key: str, value: int | str) -> Iterator[None]:
    """Temporarily override a session setting for the actions that run inside the block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def parse_byte_size(size: str) -> int:
    """Convert a size string such as '8m' to bytes."""
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
