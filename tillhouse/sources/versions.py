"""Versioned tables that never overwrite active data in place, so a failed write causes no data loss."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, rank
from pyspark.sql.types import StructType

from tillhouse.operators.unions import labelled_union
from tillhouse.sources.folders import StoragePath
from tillhouse.sources.tables import create_local_dataframe

_VERSION_FILE = "_VERSION"
_VERSION_COLUMN = "_version"
NO_VERSION = -1


class VersionSlot:
    """A reusable Parquet directory whose data is committed only once its version marker is written."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._marker = StoragePath(spark, f"{path}/{_VERSION_FILE}")
        marker_text = self._marker.read_text() if self._marker.exists() else ""
        self.version = (
            int(marker_text) if re.fullmatch(r"\d+\n", marker_text) else NO_VERSION
        )

    def write(self, df: DataFrame, version: int) -> None:
        self._marker.write_text("")
        df.write.parquet(self.path, mode="overwrite")
        self._marker.write_text(f"{version}\n")
        self.version = version


def get_standby_and_active_slots(spark: SparkSession, folder: str) -> list[VersionSlot]:
    """Return the folder's standby slot (safe to overwrite), followed by its active slot (the latest version)."""
    return sorted(
        (VersionSlot(spark, f"{folder}/{name}") for name in "ab"),
        key=lambda slot: slot.version,
    )


class VersionedTable:
    """A single-writer, merge-on-read table in which each numbered batch replaces only the rows for its keys.

    A batch writes a delta with those keys' new rows, and readers take each key's latest version. After
    ``compact_every`` batches the versions are compacted into a snapshot, which bounds file count and read cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: str,
        compact_every: int = 32,
    ):
        self.spark = spark
        self.folder = folder
        self.key = key
        self.compact_every = compact_every
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def read(self) -> DataFrame:
        return self._latest(self._versions(self._live_slots()))

    def update(
        self,
        batch_id: int,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Upsert ``merge_fn(existing_df, updates_df)`` for the changed keys. Replaying a committed batch is a no-op."""
        slots = self._live_slots()
        if any(slot.version >= batch_id for slot in slots):
            return
        if batch_id - slots[0].version > self.compact_every:
            snapshot_slot = get_standby_and_active_slots(
                self.spark, f"{self.folder}/folded"
            )[0]
            snapshot_slot.write(self.read(), batch_id - 1)
            slots = [snapshot_slot]
        updates_df.persist()
        try:
            changed_keys_df = updates_df.select(
                col(self.key).alias("_changed")
            ).distinct()
            versions_df = self._versions(slots).join(
                changed_keys_df, col(self.key).eqNullSafe(col("_changed")), "left_semi"
            )
            delta_slot = VersionSlot(
                self.spark, f"{self.folder}/recent/{batch_id - slots[0].version}"
            )
            delta_slot.write(
                merge_fn(self._latest(versions_df), updates_df).select(
                    *self.schema.names
                ),
                batch_id,
            )
        finally:
            updates_df.unpersist()

    def _live_slots(self) -> list[VersionSlot]:
        """Return the snapshot slot, which may be unwritten, followed by the deltas committed after it."""
        snapshot_slot = get_standby_and_active_slots(
            self.spark, f"{self.folder}/folded"
        )[1]
        delta_dir = f"{self.folder}/recent"
        delta_slots = [
            VersionSlot(self.spark, f"{delta_dir}/{name}")
            for name in StoragePath(self.spark, delta_dir).names()
        ]
        return [
            snapshot_slot,
            *(slot for slot in delta_slots if slot.version > snapshot_slot.version),
        ]

    def _versions(self, slots: list[VersionSlot]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        dfs_by_version = {
            slot.version: reader.parquet(slot.path)
            for slot in slots
            if slot.version != NO_VERSION
        }
        return labelled_union(
            _VERSION_COLUMN,
            dfs_by_version
            or {NO_VERSION: create_local_dataframe(self.spark, [], self.schema)},
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(self.key).orderBy(desc(_VERSION_COLUMN))
        )
        return (
            versions_df.withColumn("_age", version_rank)
            .filter(col("_age") == 1)
            .select(*self.schema.names)
        )
