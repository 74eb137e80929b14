"""Test shard assignment against a pure-Python cumulative sum."""

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_checked_rows,
    text,
)
from tests.support import get_physical_plan, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.sharding import assign_shards, stored_size, write_shards


def assert_balanced_shards(rows, n_shards):
    rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    doc_ids = [row["doc_id"] for row in rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    total_size = sum(row["size"] for row in rows)
    cumulative_size = 0
    next_slots = [0] * n_shards
    for row in rows:
        assert row["shard"] == (2 * cumulative_size + row["size"]) * n_shards // (
            2 * total_size
        )
        assert row["slot"] == next_slots[row["shard"]]
        cumulative_size += row["size"]
        next_slots[row["shard"]] += 1


def test_edge_case_rows_and_duplicates_spanning_shards(spark):
    texts = [*EDGE_CASE_TEXTS, *(text(seed, seed % 50) for seed in range(300))]
    input_rows = [
        *enumerate(texts),
        *[(150, text(1, 30))] * 200,
        (150, "tie"),
        (None, "no id"),
        (None, None),
    ]
    docs_df = create_documents_df(spark, input_rows).withColumn("slot", lit("old"))
    sharded_rows = collect_checked_rows(
        assign_shards(docs_df, 7, ["doc_id"], stored_size())
    )
    assert sorted(repr((row["doc_id"], row["text"])) for row in sharded_rows) == sorted(
        map(repr, input_rows)
    )
    assert_balanced_shards(
        [row | {"size": len((row["text"] or "").encode()) + 8} for row in sharded_rows],
        7,
    )


def test_query_uses_no_python_udfs_and_round_trips_through_parquet(
    spark, larger_dir, tmp_path
):
    sharded_df = queries.balanced_shards(spark, larger_dir)
    assert_balanced_shards(sharded_df.toArrow().to_pylist(), queries.SHARDS)
    assert not any(
        keyword in get_physical_plan(sharded_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    columns = ("doc_id", "shard", "slot")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), *columns
    ) == collect_sorted_rows(sharded_df, *columns)


@pytest.mark.parametrize("given, expected", [([], []), ([(1, "a")], [(1, 0)])])
def test_fewer_rows_than_shards(spark, given, expected):
    assert (
        collect_sorted_rows(
            assign_shards(
                create_documents_df(spark, given), 3, ["doc_id"], stored_size()
            ),
            "shard",
            "slot",
        )
        == expected
    )
