"""The warehouse: catalog namespaces whose Parquet tables are stored under one root directory."""

import uuid
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.sources.folders import StoragePath, new_temp_path
from tillhouse.sources.sizing import configure_partition_sizes
from tillhouse.sources.versions import NO_VERSION, get_standby_and_active_slots

_VIEW_SUFFIX = ".sql"


class Layer:
    """A namespace of tables and views, created with exactly the given name on first write."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.spark = spark
        self.name = name
        self.folder = folder

    def qualified(self, name: str) -> str:
        """Return the quoted, qualified name of a table or view for use in SQL."""
        return f"`{self.name}`.`{name}`"

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def kind(self, name: str) -> str:
        """Return the object's catalog type: 'view' or 'table'."""
        return (
            "view"
            if self.spark.catalog.getTable(self.qualified(name)).tableType == "VIEW"
            else "table"
        )

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def replace_table(self, name: str, df: DataFrame) -> None:
        """Replace a table's schema and data. The existing table is unchanged until the write commits."""
        standby_slot, active_slot = get_standby_and_active_slots(
            self.spark, f"{self.folder}/{name}"
        )
        standby_slot.write(df, active_slot.version + 1)
        configure_partition_sizes(self.spark, standby_slot.path)
        if self.has(name) and self.read(name).dtypes == df.dtypes:
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} SET LOCATION {{path}}",
                path=standby_slot.path,
            )
        else:
            self._register_table(name, standby_slot.path, df.schema)

    def refresh_table(self, name: str, df: DataFrame) -> None:
        """Create the table, or replace its data while preserving its schema so that dependent views remain valid."""
        if self.has(name):
            df = df.select(
                *[
                    col(field.name).cast(field.dataType)
                    for field in self.read(name).schema
                ]
            )
        self.replace_table(name, df)

    def define_view(self, name: str, sql: str) -> None:
        """Create or replace a view, and save its SQL alongside the tables for ``attach``."""
        self._register_view(name, sql)
        StoragePath(self.spark, f"{self.folder}/{name}{_VIEW_SUFFIX}").write_text(sql)

    def attach(self) -> None:
        """Register the stored tables and views that are missing from the session's catalog.

        Tables with no committed write are skipped, along with any views that depend on them.
        """
        folder = StoragePath(self.spark, self.folder)
        unregistered_entries = [
            entry
            for entry in folder.names()
            if not self.has(entry.removesuffix(_VIEW_SUFFIX))
        ]
        view_files = [
            entry for entry in unregistered_entries if entry.endswith(_VIEW_SUFFIX)
        ]
        for name in unregistered_entries:
            if (
                name not in view_files
                and (
                    active_slot := get_standby_and_active_slots(
                        self.spark, str(folder / name)
                    )[1]
                ).version
                != NO_VERSION
            ):
                configure_partition_sizes(self.spark, active_slot.path)
                self._register_table(name, active_slot.path)
        for entry in view_files:
            with suppress(AnalysisException):
                self._register_view(
                    entry.removesuffix(_VIEW_SUFFIX), (folder / entry).read_text()
                )

    def _create(self) -> None:
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{self.name}` LOCATION {{folder}}",
            folder=self.folder,
        )

    def _register_table(
        self, name: str, path: str, schema: StructType | None = None
    ) -> None:
        self._create()
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self.spark.catalog.createTable(self.qualified(name), path, "parquet", schema)

    def _register_view(self, name: str, sql: str) -> None:
        self._create()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {sql}")


class Warehouse:
    """The warehouse layers, from ingested upstream files to data marts, and the directories shared by jobs.

    The layers are named ``source``, ``raw``, ``staging`` and ``marts``, with an optional ``prefix``
    that lets several warehouses share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = str(StoragePath(spark, root))
        self.source, self.raw, self.staging, self.marts = (
            Layer(spark, f"{prefix}{layer}", f"{self.root}/{layer}")
            for layer in ("source", "raw", "staging", "marts")
        )
        self.extracts = f"{self.root}/extracts"
        self.artifacts = f"{self.root}/artifacts"
        self.dashboard = f"{self.root}/dashboard"
        self.status = f"{self.root}/status"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse with unique layer names in the shared temporary directory."""
        return cls(
            spark,
            new_temp_path(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def attach(self) -> "Warehouse":
        """Register tables and views stored by an earlier application. Only needed without a persistent metastore."""
        for layer in (self.source, self.raw, self.staging, self.marts):
            layer.attach()
        return self
