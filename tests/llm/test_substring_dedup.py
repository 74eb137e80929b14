"""Test word-window deduplication against a brute-force reference that indexes every window."""

import math

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    random_words,
    collect_checked_rows,
    assert_rows_equal,
    positions_to_spans,
    text,
)
from tests.support import assert_same_rows, run_sql
from tillhouse.llm import queries, queries_sql
from tillhouse.llm.substring_dedup import remove_repeated_windows


def brute_force_window_dedup(rows, size=13):
    tokenized_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (body or "").encode().split())
        for doc_id, body in rows
    ]
    min_rank_by_window = {}
    for _, rank, words in sorted(tokenized_docs, key=lambda row: row[1]):
        for start in range(len(words) - size + 1):
            min_rank_by_window.setdefault(tuple(words[start : start + size]), rank)
    for doc_id, rank, words in tokenized_docs:
        duplicate_starts = [
            start
            for start in range(len(words) - size + 1)
            if min_rank_by_window[tuple(words[start : start + size])] < rank
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(size)
        }
        yield {
            "doc_id": doc_id,
            "text": [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ],
            "n_words": len(words),
            "n_removed": len(removed_positions),
            "removed_spans": positions_to_spans(removed_positions),
        }


@pytest.mark.parametrize("bucket_bytes, partitions", [(2 << 20, 3), (2000, 12)])
def test_edge_case_rows_and_high_frequency_passage(spark, bucket_bytes, partitions):
    passage = text(1, 40)
    base_words = random_words(2, 200)
    long_doc_words = random_words(3, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(long_doc_words),
        "\n\t".join(long_doc_words[20_000:20_050]),
        f"{text(4, 20)} {text(4, 20)}",
    ]
    texts += [text(5, 12), text(5, 12), text(6, 13), text(6, 13), text(6, 13).upper()]
    texts += [f"{text(100 + i, 8)} {passage} {text(900 + i, 8)}" for i in range(400)]
    texts += [apply_random_edits(base_words, seed, 5) for seed in range(10)]
    rows = [
        *enumerate(texts, start=-5),
        (None, passage),
        (900, text(8, 50)),
        (900, text(8, 50)),
        (900, text(8, 60)),
    ]
    actual = collect_checked_rows(
        remove_repeated_windows(
            create_documents_df(spark, rows).repartition(partitions),
            bucket_bytes=bucket_bytes,
        )
    )
    assert_rows_equal(
        [row | {"text": (row["text"] or "").encode().split()} for row in actual],
        list(brute_force_window_dedup(rows)),
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " a b  c "), (2, "x\n\ny a b c\tz"), (3, None)]
    actual = collect_checked_rows(
        remove_repeated_windows(create_documents_df(spark, rows), window=3, minimiser=2)
    )
    assert {row["doc_id"]: row["text"] for row in actual} == {
        1: " a b  c ",
        2: "x\n\ny\tz",
        3: None,
    }


def test_query_matches_sql(spark, sample_dir):
    expected = run_sql(queries_sql.REPEATED_WINDOW_REMOVAL, sample_dir)
    assert_same_rows(queries.repeated_window_removal(spark, sample_dir), expected)


def test_empty_table(spark):
    assert (
        collect_checked_rows(remove_repeated_windows(create_documents_df(spark, [])))
        == []
    )
