"""Split rows into contiguous shards of roughly equal byte size using a distributed prefix sum."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillhouse.llm.documents import spare_name
from tillhouse.operators.partitioning import get_num_shuffle_partitions
from tillhouse.sources.folders import materialize

RECORD_OVERHEAD = 8


def stored_size(text_col: str = "text") -> Column:
    """Return the text's UTF-8 byte length (0 for null) plus the record framing overhead."""
    return coalesce(octet_length(text_col), lit(0)).cast("long") + RECORD_OVERHEAD


def assign_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[str], size: Column
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot`` (the row's consecutive index within its shard) to ``df``.

    Rows are sorted by ``order_by``, nulls last, and their cumulative size is split into equal ranges. Each row is
    assigned by its midpoint, so no shard deviates from the mean size by more than the largest row. A shard can be
    empty if there are few rows or one is very large. Ties and duplicate rows get distinct slots, a null or negative
    size counts as 0, and empty input returns an empty result. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    size_col, hash_col, source_col, part_col, offsets_col, row_num_col = map(
        spare_name, ("size", "tie", "origin", "part", "before", "number")
    )
    # The two tiebreakers let range partitioning split a skewed key, even when its rows are identical.
    sort_keys = [
        *(col(name).asc_nulls_last() for name in order_by),
        hash_col,
        source_col,
    ]
    temp_columns = {
        size_col: greatest(size.cast("long"), lit(0)),
        hash_col: xxhash64(struct("*").cast("string")),
        source_col: spark_partition_id(),
    }
    partitioned = df.withColumns(temp_columns).repartitionByRange(
        get_num_shuffle_partitions(df.sparkSession), *sort_keys
    )
    # Range boundaries are sampled, so materialize to ensure both passes see the same partitions.
    partitioned = materialize(partitioned.withColumn(part_col, spark_partition_id()))

    running_window = (
        Window.partitionBy(part_col)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    twice_midpoint = 2 * (
        col(offsets_col)["bytes"] + F.sum(size_col).over(running_window)
    ) - col(size_col)
    twice_total = 2 * greatest(col(offsets_col)["total"], lit(1))
    shard = call_function(
        "div", twice_midpoint.cast("decimal(27,0)") * num_shards, twice_total
    )
    # Both broadcast tables are small: one row per partition and one row per shard, respectively.
    sharded = partitioned.join(
        broadcast(
            _compute_partition_offsets(partitioned, part_col, size_col, offsets_col)
        ),
        part_col,
    ).withColumns(
        {
            "shard": least(shard, lit(num_shards - 1)).cast("int"),
            row_num_col: col(offsets_col)["rows"] + count("*").over(running_window),
        }
    )
    shard_starts = sharded.groupBy("shard").agg(F.min(row_num_col).alias("slot"))
    return (
        sharded.drop("slot")
        .join(broadcast(shard_starts), "shard")
        .withColumn("slot", col(row_num_col) - col("slot"))
        .drop(size_col, hash_col, source_col, part_col, offsets_col, row_num_col)
    )


def _compute_partition_offsets(
    df: DataFrame, part_col: str, size_col: str, output_col: str
) -> DataFrame:
    """Return each partition's starting byte and row offsets, along with the table's total bytes."""
    totals = df.groupBy(part_col).agg(
        F.sum(size_col).alias("bytes"), count("*").alias("rows")
    )
    running_window = Window.orderBy(part_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = [
        (F.sum(column).over(running_window) - col(column)).alias(column)
        for column in ("bytes", "rows")
    ]
    return totals.select(
        part_col,
        struct(*offsets, F.sum("bytes").over(full_window).alias("total")).alias(
            output_col
        ),
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Reading a shard's files by name gives slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
