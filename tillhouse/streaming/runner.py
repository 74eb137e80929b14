"""Start streaming jobs and replay stored tables through them for backfills and testing."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.folders import ScratchDirectory, new_temp_path, get_shared_dir
from tillhouse.sources.sizing import setting
from tillhouse.sources.stored import ParquetTable
from tillhouse.sources.versions import VersionedTable


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its ``foreachBatch`` function, and the target ``table`` that function updates.

    Spark may reprocess a micro-batch after a restart, so ``apply_batch`` must be idempotent.
    """

    stream: DataFrame
    apply_batch: Callable[[DataFrame, int], None]
    table: ParquetTable | VersionedTable
    folder: str
    output_mode: str = "append"

    def start(self, **trigger) -> StreamingQuery:
        """Start the query, or resume from the checkpoint in ``folder``. The trigger defaults to ``availableNow``."""
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.apply_batch)
            .trigger(**(trigger or {"availableNow": True}))
        )
        return writer.start()


def replay(
    df: DataFrame,
    build_job: Callable[[DataFrame, str], StreamJob],
    batches_per_run: Sequence[int] = (2, 1),
) -> DataFrame:
    """Stream ``df`` through the job created by ``build_job(stream, job_dir)`` and return its target table's contents.

    Rows are distributed round-robin across micro-batches, so most arrive out of order. The job stops
    after each run's batches, then is rebuilt and resumed from its checkpoint for the next run.
    """
    spark = df.sparkSession
    job_dir = new_temp_path(spark, "stream")
    scratch_dir = ScratchDirectory(spark, get_shared_dir(spark))
    staging_dir = scratch_dir / "waiting"
    input_dir = scratch_dir / "inbox"
    batch_index_col = pmod(monotonically_increasing_id(), lit(sum(batches_per_run)))
    # With fewer concurrent file writers, Spark would sort each task's rows by the partition column.
    with setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", sum(batches_per_run) + 1
    ):
        df.withColumn("delivery", batch_index_col).write.partitionBy(
            "delivery"
        ).parquet(str(staging_dir))
    input_dir.make_folder()

    partitions = enumerate(
        name for name in staging_dir.names() if name.startswith("delivery=")
    )
    for num_batches in batches_per_run:
        files_per_batch = 1
        for batch_index, name in islice(partitions, num_batches):
            files_per_batch = max(files_per_batch, len((staging_dir / name).names()))
            (staging_dir / name).move_to(input_dir / str(batch_index))
        reader = spark.readStream.schema(df.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        job = build_job(
            reader.parquet(str(input_dir), recursiveFileLookup=True), job_dir
        )
        job.start().awaitTermination()
    scratch_dir.remove()
    return job.table.read()
