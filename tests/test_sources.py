"""Check that file, database and table I/O does not lose, duplicate or corrupt data."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc

from tests import made_up
from tests.support import collect_sorted_rows
from tillhouse.plans import ingest
from tillhouse.sources import handover, stored
from tillhouse.sources.folders import get_shared_dir
from tillhouse.sources.stored import PartitionedTable
from tillhouse.sources.tables import FILE_LINES_SCHEMA


@pytest.mark.parametrize(
    "layout, verdicts",
    [
        (handover.SALES_LAYOUT, made_up.SALES_LINES),
        (handover.STORE_LAYOUT, made_up.STORE_LINES),
    ],
)
def test_malformed_lines_get_expected_rejection_reason(spark, layout, verdicts):
    lines = spark.createDataFrame([(line,) for line in verdicts], "line_text string")
    assert (
        dict(
            collect_sorted_rows(
                handover.parse_lines(lines, layout), "line_text", "reason"
            )
        )
        == verdicts
    )


def test_line_numbers_are_contiguous_across_file_blocks(spark, tmp_path, configure):
    for name in ("a", "b"):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 3001))
        )
    configure("spark.sql.files.maxPartitionBytes", "2000")
    lines = handover.read_lines(spark, str(tmp_path))
    assert lines.select("block").distinct().count() > 5
    numbered_lines = collect_sorted_rows(
        handover.add_line_numbers(lines), "line_no", "line_text"
    )
    assert numbered_lines == [
        (line_no, str(line_no)) for line_no in range(1, 3001) for _ in "ab"
    ]


def test_large_file_is_restored_as_part_files_with_headers(spark, tmp_path):
    lines = [made_up.STORE_HEADER] + [f"{store},a,a,1" for store in range(9)]
    archive = spark.createDataFrame(
        [("big.csv", i, line) for i, line in enumerate(lines, 1)], FILE_LINES_SCHEMA
    )
    handover.RestoredFiles(archive, str(tmp_path / "out"), lines_per_piece=4).write()
    parts = [path.read_text().splitlines() for path in sorted(tmp_path.rglob("part-*"))]
    assert parts == [lines[:5], lines[:1] + lines[5:9], lines[:1] + lines[9:]]


def test_seed_overwrites_rows_unless_input_files_are_missing(warehouse, tmp_path):
    sales_path = tmp_path / "sales.csv"
    stores_path = tmp_path / "stores.csv"
    stores_path.write_text(f"{made_up.STORE_HEADER}\n1,a,a,1\n2,a,a,1\n2,a,a,1\n")
    for amount in (10, 20):
        sales_path.write_text(
            f"{made_up.SALES_HEADER}\n1,1,2024-01-01,{amount},2,1,0,0,0\n"
        )
        counts = ingest.seed(warehouse.source, str(sales_path), str(stores_path))
    assert collect_sorted_rows(counts) == [("sales", 1, 0, 1), ("store", 1, 2, 1)]
    rejected = warehouse.source.read("rejected_lines")
    assert collect_sorted_rows(rejected, "line_no", "reason") == [
        (3, "repeated_key"),
        (4, "repeated_key"),
    ]

    sales_path.write_text(made_up.SALES_HEADER)
    (tmp_path / "empty").mkdir()
    for missing_input in ("absent", "empty"):
        with pytest.raises(FileNotFoundError):
            ingest.seed(
                warehouse.source, str(sales_path), str(tmp_path / missing_input)
            )
    assert collect_sorted_rows(warehouse.source.read("sales"), "sales") == [(20,)]


def test_refresh_table_preserves_schema_and_replace_table_overwrites_it(
    spark, warehouse
):
    warehouse.raw.refresh_table("t", spark.sql("SELECT 1 AS a, 2 AS b"))
    warehouse.raw.refresh_table("t", spark.sql("SELECT 4 AS b, 3 AS a"))
    assert collect_sorted_rows(warehouse.raw.read("t")) == [(3, 4)]
    warehouse.raw.replace_table("t", spark.sql("SELECT 'x' AS c"))
    assert [row.asDict() for row in warehouse.raw.read("t").collect()] == [{"c": "x"}]


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def add_missing(kept, changes):
    return kept.union(changes).distinct()


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "id long", col("id") % 3)
    table.replace(spark.range(9))
    files_before = set(table.read().inputFiles())
    assert table.merge(spark.range(10, 11), add_missing) == ["1"]
    assert {
        Path(path).parent.name for path in files_before - set(table.read().inputFiles())
    } == {"part=1"}
    assert collect_sorted_rows(table.read()) == [(i,) for i in (*range(9), 10)]
    assert not list((tmp_path / "staging").iterdir())


@pytest.fixture
def half_merged(spark, tmp_path, monkeypatch):
    """Return a table loaded with ids 0 to 8 whose merge of ids 9 to 11 failed during the partition overwrite."""
    table = PartitionedTable(spark, str(tmp_path), "id long", col("id") % 3)
    table.replace(spark.range(9))
    original_replace_partitions = table.replace_partitions

    def fail_after_partial_write(merged):
        original_replace_partitions(merged.limit(1))
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table, "replace_partitions", fail_after_partial_write)
        table.merge(spark.range(9, 12), add_missing)
    assert table.read().count() < 9
    return table


def test_interrupted_merge_recovers_without_data_loss(spark, half_merged):
    for changes in (spark.range(9, 12), spark.range(12, 13), spark.range(13, 14)):
        half_merged.merge(changes, add_missing)
    assert collect_sorted_rows(half_merged.read()) == [(i,) for i in range(14)]


def test_full_reload_discards_interrupted_merge(spark, half_merged):
    half_merged.replace(spark.range(50, 52))
    half_merged.merge(spark.range(52, 53), add_missing)
    assert collect_sorted_rows(half_merged.read()) == [(50,), (51,), (52,)]


def test_ordered_extract_positions_are_contiguous_across_files(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    stored.write_ordered(spark.range(5000), [desc("id")], str(tmp_path), "ids")
    extract = stored.read_ordered(spark, str(tmp_path), "ids")
    assert len(extract.inputFiles()) > 1
    assert collect_sorted_rows(extract) == [(i, 5000 - i) for i in range(5000)]
