"""Parquet tables maintained by jobs, and extracts that preserve row order."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, split_part
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.sources.folders import ScratchDirectory, StoragePath
from tillhouse.sources.sizing import configure_partition_sizes
from tillhouse.sources.tables import create_local_dataframe

_PARTITION_COLUMN = "part"
_STATE, _READY = "_STATE", "ready"
# Spark includes the same UUID in the names of all files from one write.
_WRITE_ID_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")


class ParquetTable:
    """A Parquet table under ``folder`` that reads as empty until it is first written."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.path = f"{folder}/rows"

    def exists(self) -> bool:
        return StoragePath(self.spark, self.path).exists()

    def read(self) -> DataFrame:
        return self._scan(self.schema).select(*self.schema.names)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table."""
        self._writer(df).option("partitionOverwriteMode", "static").parquet(
            self.path, mode="overwrite"
        )

    def _scan(self, schema: StructType) -> DataFrame:
        if self.exists():
            return self.spark.read.schema(schema).parquet(self.path)
        return create_local_dataframe(self.spark, [], schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.select(*self.schema.names).write


class PartitionedTable(ParquetTable):
    """A single-writer table in which updates rewrite only the affected partitions.

    ``partition_expr`` derives a row's partition from its key. It must be non-null and have bounded
    cardinality, such as a calendar period or a hash bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        partition_expr: Column,
    ):
        super().__init__(spark, folder, schema)
        self.partition = partition_expr.cast("string")
        self._staging = StoragePath(spark, f"{folder}/staging")

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df``."""
        return [row[0] for row in df.select(self.partition).distinct().collect()]

    def read_partitions(self, partitions: Sequence[str]) -> DataFrame:
        df = self._scan(
            StructType([*self.schema, StructField(_PARTITION_COLUMN, StringType())])
        )
        return df.filter(col(_PARTITION_COLUMN).isin(list(partitions))).drop(
            _PARTITION_COLUMN
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table, abandoning any interrupted merge."""
        for staging_dir in self._unpublished_stages():
            (staging_dir / _STATE).write_text("abandoned")
        super().replace(df)

    def append(self, df: DataFrame) -> None:
        self._writer(df).parquet(self.path, mode="append")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which must not be derived from this table."""
        self._writer(df).option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> list[str]:
        """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)`` and return their values.

        Spark's partition overwrite is not atomic, so the merged rows are staged first. If the job
        stops while publishing them, the next merge completes the publish and no existing row is lost.
        """
        configure_partition_sizes(self.spark, self.path)
        self.recover()
        updates_df.persist()
        try:
            affected_partitions = self.partitions_of(updates_df)
            write_fn = self._stage_and_publish if self.exists() else self.append
            write_fn(merge_fn(self.read_partitions(affected_partitions), updates_df))
        finally:
            updates_df.unpersist()
        return affected_partitions

    def compact(self, partitions: Sequence[str], max_writes: int) -> None:
        """Compact each of ``partitions`` that contains files from more than ``max_writes`` writes.

        The rows are staged as in ``merge``, so a job that compacts must call ``recover`` before it reads or appends.
        """
        for partition in partitions:
            file_names = StoragePath(
                self.spark, f"{self.path}/{_PARTITION_COLUMN}={partition}"
            ).names()
            if (
                len(
                    {
                        match[1]
                        for name in file_names
                        if (match := _WRITE_ID_PATTERN.match(name))
                    }
                )
                > max_writes
            ):
                self._stage_and_publish(
                    self.read_partitions([partition]).hint("rebalance")
                )

    def recover(self) -> None:
        """Finish publishing any rows staged by an interrupted job."""
        for staging_dir in self._unpublished_stages():
            self._publish(staging_dir)

    def _stage_and_publish(self, df: DataFrame) -> None:
        staging_dir = ScratchDirectory(self.spark, str(self._staging))
        df.write.parquet(str(staging_dir))
        (staging_dir / _STATE).write_text(_READY)
        self._publish(staging_dir)
        staging_dir.remove()

    def _unpublished_stages(self) -> list[StoragePath]:
        staging_dirs = [self._staging / name for name in self._staging.names()]
        return [
            path
            for path in staging_dirs
            if (path / _STATE).exists() and (path / _STATE).read_text() == _READY
        ]

    def _publish(self, staging_dir: StoragePath) -> None:
        self.replace_partitions(
            self.spark.read.schema(self.schema).parquet(str(staging_dir))
        )
        (staging_dir / _STATE).write_text("published")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a partitioned writer that does not shuffle, so a skewed partition is not forced into a single task."""
        return df.select(
            *self.schema.names, self.partition.alias(_PARTITION_COLUMN)
        ).write.partitionBy(_PARTITION_COLUMN)


def write_ordered(
    df: DataFrame, order_by: Sequence[Column | str], folder: str, name: str
) -> None:
    """Write the extract ``name`` as globally sorted files, overwriting any existing extract."""
    df.orderBy(*order_by).write.parquet(f"{folder}/{name}", mode="overwrite")


def read_ordered(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an ordered extract and add each row's 1-based ``position``.

    The position is the row's index in its file plus the row counts of the preceding files, so only
    the file list is sorted in a single partition.
    """
    df = spark.read.parquet(f"{folder}/{name}").select(
        "*", "_metadata.file_name", "_metadata.row_index"
    )
    file_window = Window.orderBy(
        split_part("file_name", lit("-"), lit(2)).cast("long"), "file_name"
    )
    offsets_df = df.groupBy("file_name").agg(
        (F.sum(count("*")).over(file_window) - count("*") + 1).alias("start")
    )
    numbered_df = df.join(offsets_df, "file_name").withColumn(
        "position", col("start") + col("row_index")
    )
    return numbered_df.drop("file_name", "row_index", "start")
