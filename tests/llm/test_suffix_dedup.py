"""Test suffix arrays against a naive sort, and byte deduplication against a brute-force sliding window."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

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
from tillhouse.llm import queries
from tillhouse.llm.arrays import to_byte_buffer
from tillhouse.llm.suffix_array import build_suffix_arrays
from tillhouse.llm.suffix_dedup import remove_repeated_bytes

STRINGS = st.one_of(st.binary(max_size=40), st.text("ab", max_size=80).map(str.encode))


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(STRINGS, max_size=4), min_size=1, max_size=4))
def test_suffixes_are_sorted_within_each_collection(collections):
    strings = [string for collection in collections for string in collection]
    data, offsets = to_byte_buffer(pa.array(strings, pa.binary()))
    bounds = np.cumsum([0, *map(len, collections)])
    expected = []
    for start, stop in zip(bounds, bounds[1:]):
        suffixes = [
            (strings[i][j:], offsets[i] + j)
            for i in range(start, stop)
            for j in range(len(strings[i]))
        ]
        expected += [position for _, position in sorted(suffixes)]
    assert build_suffix_arrays(data, offsets, bounds).tolist() == expected


def brute_force_byte_dedup(rows, size):
    seen, results = set(), {}
    for doc_id, original in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data, removed = (original or "").encode(), set()
        for start in range(len(data) - size + 1):
            if data[start : start + size] in seen:
                removed.update(
                    range(
                        start + (size - 1) * (start + size - 2 in removed), start + size
                    )
                )
            seen.add(data[start : start + size])
        kept_chars, offset = [], 0
        for character in original or "":
            width = len(character.encode())
            kept_chars += [character] * removed.isdisjoint(
                range(offset, offset + width)
            )
            offset += width
        results[doc_id, original] = {
            "doc_id": doc_id,
            "text": "".join(kept_chars) if removed else original,
            "kept_bytes": bytes(
                byte for offset, byte in enumerate(data) if offset not in removed
            ),
            "n_bytes": len(data),
            "n_removed": len(removed),
            "removed_spans": positions_to_spans(removed),
        }
    return [results[row] for row in rows]


def test_matches_brute_force_on_edge_cases_and_multi_pass_duplicates(spark):
    passage = text(1, 60)
    base_words = random_words(2, 300)
    long_text = text(3, 45_000)
    ascii_text = "".join(random_words(4, 60)).replace("é", "y")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[230_000:260_000],
        f"{text(5, 40)} {text(6, 9)} {text(5, 40)}",
    ]
    texts += [
        f"1{ascii_text[:99]}1",
        f"2{ascii_text[:99]}2",
        f"3{ascii_text[100:200]}3",
        f"4{ascii_text[100:200]}4",
    ]
    texts += [
        ascii_text[200:260],
        ascii_text[260:320],
        ascii_text[200:320],
        f"é{text(7, 30)}é",
        f"ũ{text(7, 30)}è",
    ]
    texts += [f"{text(100 + i, 10)} {passage} {text(400 + i, 10)}" for i in range(150)]
    texts += [apply_random_edits(base_words, seed, 4) for seed in range(10)]
    rows = [
        *enumerate(texts, start=-5),
        (None, passage),
        (900, text(8, 50)),
        (900, text(8, 50)),
        (900, passage),
    ]
    assert_rows_equal(
        collect_checked_rows(
            remove_repeated_bytes(create_documents_df(spark, rows), lane_bytes=8192)
        ),
        brute_force_byte_dedup(rows, 100),
    )


def test_matches_brute_force_with_short_windows_on_binary_alphabet(spark):
    rng = np.random.default_rng(0)
    rows = [(i, "".join(rng.choice(["a", "b"], 60))) for i in range(40)]
    assert_rows_equal(
        collect_checked_rows(
            remove_repeated_bytes(create_documents_df(spark, rows), min_bytes=13)
        ),
        brute_force_byte_dedup(rows, 13),
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [
        (row.doc_id, row.text)
        for row in queries.read_corpus_table(spark, sample_dir, "documents").collect()
    ]
    expected = {
        row["doc_id"]: (row["n_removed"], len(row["removed_spans"]))
        for row in brute_force_byte_dedup(rows, 100)
    }
    actual = queries.repeated_byte_removal(spark, sample_dir).collect()
    assert {row.doc_id: (row.n_removed, row.n_spans) for row in actual} == expected


def test_handles_empty_table_and_rejects_too_small_min_bytes(spark):
    assert (
        collect_checked_rows(remove_repeated_bytes(create_documents_df(spark, [])))
        == []
    )
    with pytest.raises(ValueError):
        remove_repeated_bytes(create_documents_df(spark, []), min_bytes=7)
