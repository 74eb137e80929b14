"""Test benchmark contamination detection against a brute-force search for every window of every benchmark item."""

import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    collect_checked_rows,
    assert_rows_equal,
    positions_to_spans,
    text,
)
from tests.support import assert_same_rows, run_sql
from tillhouse.llm import queries, queries_sql
from tillhouse.llm.decontamination import find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_contamination(rows, items):
    def tokenize(body):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (body or "").encode().lower()
        )

    item_ids_by_window = {}
    for item_id, words in ((item_id, tokenize(body)) for item_id, body in items):
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_window.setdefault(tuple(words[start : start + 13]), set()).add(
                item_id
            )
    for doc_id, body in rows:
        words = tokenize(body)
        hit_positions = set()
        matched_item_ids = set()
        for size in set(map(len, item_ids_by_window)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_window.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids - {None}
        yield {
            "doc_id": doc_id,
            "text": body,
            "n_words": len(words),
            "hit_spans": positions_to_spans(hit_positions),
            "item_ids": sorted(matched_item_ids),
            "n_hit": len(hit_positions),
            "contaminated": bool(hit_positions)
            and 20 * len(hit_positions) >= len(words),
        }


def test_edge_case_rows_and_short_benchmark_items(spark):
    item_words = random_words(1, 40)
    items = [
        (1, " ".join(item_words)),
        (1, text(2, 13)),
        (10, " ".join(item_words[20:])),
        (2, "Two, words"),
        (3, "one"),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (6, "la " * 30),
        (7, text(3, 9)),
        (7, text(3, 9)),
        (None, text(4, 20)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(item_words[:12]),
        " ".join(item_words[5:18]),
        "; ".join(item_words).replace("b", "B"),
        "TWO-words",
    ]
    texts += [
        f"{text(5, 247)} {text(2, 13)}",
        f"{text(5, 248)} {text(2, 13)}",
        text(3, 8),
        text(3, 30),
        text(4, 15),
    ]
    texts += [
        f"{text(6, 30_000)} {' '.join(item_words)}",
        " ".join(item_words[:7]),
        " ".join(item_words[7:14]),
    ]
    rows = [
        *enumerate(texts),
        (None, text(2, 13)),
        *[(900, text(2, 20))] * 2,
        (900, text(9, 20)),
    ]
    result_df = find_contamination(
        create_documents_df(spark, rows),
        create_documents_df(spark, items, BENCHMARK_SCHEMA),
    )
    assert_rows_equal(
        collect_checked_rows(result_df), list(brute_force_contamination(rows, items))
    )


@pytest.mark.parametrize("gram, filter_bytes", [(7, 1 << 16), (2, 8)])
def test_finds_all_windows_with_many_duplicate_ngrams(spark, gram, filter_bytes):
    rng = random.Random(0)
    rows, items = (
        [(i, " ".join(rng.choices("ab", k=size))) for i in range(30)]
        for size in (80, 20)
    )
    docs_df = create_documents_df(spark, rows)
    benchmark_df = create_documents_df(spark, items, BENCHMARK_SCHEMA)
    actual = collect_checked_rows(
        find_contamination(docs_df, benchmark_df, gram=gram, filter_bytes=filter_bytes)
    )
    assert any(row["n_hit"] for row in actual)
    assert_rows_equal(actual, list(brute_force_contamination(rows, items)))


def test_query_matches_sql(spark, larger_dir):
    assert_same_rows(
        queries.benchmark_overlap(spark, larger_dir),
        run_sql(queries_sql.BENCHMARK_OVERLAP, larger_dir),
    )


@pytest.mark.parametrize("rows, items", [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_tables(spark, rows, items):
    result_df = find_contamination(
        create_documents_df(spark, rows),
        create_documents_df(spark, items, BENCHMARK_SCHEMA),
    )
    assert_rows_equal(
        collect_checked_rows(result_df), list(brute_force_contamination(rows, items))
    )
