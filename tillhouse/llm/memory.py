"""Limit executor memory use outside the JVM heap: Arrow batches and idle Python workers."""

import ctypes
import sys

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession, batch_bytes: int = 3 << 20) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit. Results are unaffected.

    Spark's default suits narrow rows. Text batches reach that limit, and the JVM and worker each hold several copies.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, batch_bytes)


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
