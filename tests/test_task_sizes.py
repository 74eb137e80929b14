"""Tests that per-task data size stays bounded as tables grow. All data is synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from tests import made_up
from tests.support import assert_same_rows, run_sql
from tillhouse.operators import feed, iterative_lift
from tillhouse.operators.partitioning import get_num_shuffle_partitions
from tillhouse.plans import incremental
from tillhouse.queries import (
    modelling,
    modelling_sql,
    streams,
)
from tillhouse.sources.sizing import TASK_BYTES_SETTING, setting
from tillhouse.sources.tables import read_table, table_path
from tillhouse.sources.warehouse import Warehouse

SCAN_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
SHUFFLE_BYTES_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture(scope="module")
def splittable_dir(tmp_path_factory):
    """Write test tables whose sales file has three copies of each row, split across many row groups."""
    data_dir = made_up.write_tables(
        tmp_path_factory.mktemp("splittable"), **made_up.make_edge_case_tables()
    )
    sales = pa.concat_tables([pq.read_table(table_path(data_dir, "store_days"))] * 3)
    pq.write_table(
        sales, table_path(data_dir, "store_days"), row_group_size=len(sales) // 36 + 1
    )
    return data_dir


@pytest.fixture
def small_tasks(spark):
    """Use Spark's default partition sizes with a task size so small that a few thousand rows count as a large table."""
    with (
        setting(spark, TASK_BYTES_SETTING, "12k"),
        setting(spark, SCAN_BYTES_CONF, "128m"),
        setting(spark, SHUFFLE_BYTES_CONF, "64m"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.initialPartitionNum", 2),
    ):
        yield


def max_load_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_read_table_preserves_smaller_configured_partition_size(
    spark, splittable_dir, small_tasks
):
    spark.conf.set(SCAN_BYTES_CONF, "4k")
    read_table(spark, splittable_dir, "store_days")
    assert (spark.conf.get(SCAN_BYTES_CONF), spark.conf.get(SHUFFLE_BYTES_CONF)) == (
        "4k",
        "12288",
    )


def test_sum_over_batches_limits_arrow_batch_size(spark):
    totals = iterative_lift._sum_over_batches(
        spark.range(0, 1024, 1, 1), lambda batch: np.array([len(batch), 1.0])
    )
    assert list(totals) == [1024, 4]
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "10000"


def test_load_clean_facts_checkpoints_only_keys(
    spark, splittable_dir, warehouse, monkeypatch
):
    df_class = type(spark.range(0))
    checkpointed_cols = []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_cols.extend(df.columns) or checkpoint(df),
    )
    tables = [
        read_table(spark, splittable_dir, name)
        for name in ("store_days", "stores", "sales_feed")
    ]
    incremental.load_clean_facts(warehouse, *tables)
    written_count = (
        warehouse.raw.read("sales").count() + warehouse.marts.read("quarantine").count()
    )
    assert written_count == len(run_sql(modelling_sql.MERGED_FACTS, splittable_dir))
    assert "sales" not in checkpointed_cols


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_daily_sales,
        streams.stream_promo_ttest,
        streams.stream_store_summary,
    ],
)
def test_replay_uses_concurrent_writers_to_avoid_sort(
    spark, splittable_dir, monkeypatch, query
):
    max_writers_conf = "spark.sql.maxConcurrentOutputFileWriters"

    def stop_at_first_write(*_):
        raise InterruptedError(spark.conf.get(max_writers_conf))

    monkeypatch.setattr(DataFrameWriter, "parquet", stop_at_first_write)
    with pytest.raises(InterruptedError, match="^4$"):
        query(spark, splittable_dir)
    assert spark.conf.get(max_writers_conf) == "0"


def test_warehouse_reads_use_small_partitions_regardless_of_source(
    spark, warehouse, small_tasks
):
    warehouse.raw.replace_table("sales", spark.range(0, 20_000, 1, 4))
    with setting(spark, "spark.sql.files.minPartitionNum", 1):
        assert max_load_fraction(warehouse.raw.read("sales")) == 0.25
    assert get_num_shuffle_partitions(spark) > 2


def test_attached_warehouse_reads_use_small_partitions(spark, warehouse, request):
    warehouse.raw.replace_table("sales", spark.range(0, 20_000, 1, 4))
    request.getfixturevalue("small_tasks")
    attached_warehouse = Warehouse(
        spark, warehouse.root, f"later_{warehouse.raw.name}_"
    ).attach()
    with setting(spark, "spark.sql.files.minPartitionNum", 1):
        assert max_load_fraction(attached_warehouse.raw.read("sales")) == 0.25
    assert get_num_shuffle_partitions(spark) > 2


def test_merge_sizes_partitions_from_target_table(
    spark, splittable_dir, tmp_path, request
):
    facts = incremental.FactTable(spark, str(tmp_path))
    facts.load_snapshot(modelling.stg_sales(spark, splittable_dir))
    feed_df = feed.stage_feed(read_table(spark, splittable_dir, "sales_feed"))
    request.getfixturevalue("small_tasks")
    facts.apply_feed(feed_df)
    assert (
        spark.conf.get(SCAN_BYTES_CONF) == "12288"
        and get_num_shuffle_partitions(spark) > 2
    )
    assert_same_rows(
        facts.read().drop("received_at"),
        run_sql(modelling_sql.MERGED_FACTS, splittable_dir),
    )
