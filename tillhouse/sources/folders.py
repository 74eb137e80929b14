"""Checkpointing, scratch directories and file system helpers for storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillhouse-"))
    return f"{configured_dir or sc.getCheckpointDir()}/{sc.applicationId}"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    # New expression IDs avoid ambiguous column references when the result is joined back to its source DataFrame.
    aliased_df = df.toDF(*df.columns)
    checkpointed_df = aliased_df.checkpoint()
    # These shuffle files are no longer needed, but Spark would keep them until the next garbage collection.
    aliased_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed_df


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, which is much faster to read than a checkpoint for large, narrow DataFrames."""
    temp_path = new_temp_path(df.sparkSession, "rows")
    df.write.parquet(temp_path)
    return df.sparkSession.read.schema(df.schema).parquet(temp_path)


@contextmanager
def stored_meanwhile(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` as temporary Parquet files that are deleted when the context exits.

    For large, narrow DataFrames this is more compact and faster than ``materialize``, and it allows column pruning.
    """
    spark = df.sparkSession
    scratch_dir = ScratchDirectory(spark, get_shared_dir(spark))
    try:
        df.write.parquet(str(scratch_dir))
        yield spark.read.schema(df.schema).parquet(str(scratch_dir))
    finally:
        scratch_dir.remove()


class StoragePath:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_committed(self) -> bool:
        """Return whether this directory has the ``_SUCCESS`` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes of this file or directory, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "StoragePath") -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class ScratchDirectory(StoragePath):
    """A uniquely named directory under ``parent_dir``, owned by the current run and therefore safe to delete."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        super().__init__(spark, f"{parent_dir}/{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._path, True)
