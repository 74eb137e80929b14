"""Test near-duplicate grouping against an all-pairs comparison, and Bayesian pruning against its error bound."""

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    random_words,
    collect_checked_rows,
    assert_rows_equal,
    text,
)
from tests.support import assert_same_rows, run_sql
from tillhouse.llm import near_dedup, queries, queries_sql
from tillhouse.llm.components import connected_components
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.near_dedup import group_near_duplicates
from tillhouse.sources.tables import create_local_dataframe


def brute_force_near_duplicates(rows):
    tokenized_docs = [(body or "").encode().lower().split() for _, body in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized_docs
    ]
    groups = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 75 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    for (doc_id, body), shingles, group in zip(rows, shingle_sets, groups):
        min_doc_id = min(
            (rows[i][0] for i in group if rows[i][0] is not None), default=None
        )
        dedup_fields = {
            "n_shingles": len(shingles),
            "component_id": min_doc_id,
            "kept": doc_id == min_doc_id,
        }
        yield {"doc_id": doc_id, "text": body} | dedup_fields


def test_edge_case_rows_transitive_matches_and_shared_passage(spark):
    base_words = random_words(1, 200)
    chain_words = random_words(2, 400)
    threshold_words = random_words(3, 104)
    passage = text(4, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b\nC",
        "a b c",
        "a b c d",
        "É",
        "é",
        text(5, 20_000),
        text(5, 19_000),
    ]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:79]),
        " ".join(threshold_words[-78:]),
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [apply_random_edits(base_words, seed, seed % 9) for seed in range(60)]
    texts += [f"{passage} {text(100 + i, 8 + i)}" for i in range(40)]
    rows = [
        *enumerate(texts[::-1], start=-3),
        (None, text(6, 30)),
        (None, "a b c"),
        *[(900, text(7, 30))] * 2,
        (900, ""),
    ]
    assert_rows_equal(
        collect_checked_rows(group_near_duplicates(create_documents_df(spark, rows))),
        list(brute_force_near_duplicates(rows)),
    )


def test_tiled_comparison_finds_all_edges_without_star_pairs(spark, monkeypatch):
    monkeypatch.setattr(
        near_dedup,
        "_star_pairs",
        lambda _: create_local_dataframe(spark, [], "left long, right long"),
    )
    base_docs = [random_words(seed, 150) for seed in range(3)]
    rows = list(
        enumerate(
            apply_random_edits(base_words, seed, seed % 7)
            for base_words in base_docs
            for seed in range(30)
        )
    )
    assert_rows_equal(
        collect_checked_rows(
            group_near_duplicates(create_documents_df(spark, rows), tile_rows=8)
        ),
        list(brute_force_near_duplicates(rows)),
    )


def test_pruning_bounds_are_tight_under_posterior():
    minhash = MinHash(miss_probability=1e-3)
    for batch, min_matches in enumerate(minhash.fewest_matches, start=1):
        n_hashes, similarity = batch * minhash.batch_size, np.linspace(0.75, 1, 20_001)

        def posterior_tail_probability(matches):
            density = (
                (n_hashes + 1.0)
                * comb(n_hashes, matches)
                * similarity**matches
                * (1 - similarity) ** (n_hashes - matches)
            )
            return np.trapezoid(density, similarity)

        assert (
            posterior_tail_probability(min_matches - 1)
            < 1e-3
            <= posterior_tail_probability(min_matches)
        )


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    minhash, pair_indices = MinHash(), np.arange(500)
    texts = [
        text(seed, n_words)
        for n_words in (104, 79, 44)
        for seed in range(len(pair_indices))
    ]
    signatures = minhash.sketch(pa.array(texts))["signature"]
    assert len(
        minhash.survivors(signatures, pair_indices, pair_indices + len(pair_indices))
    ) == len(pair_indices)
    assert (
        len(
            minhash.survivors(
                signatures, pair_indices, pair_indices + 2 * len(pair_indices)
            )
        )
        == 0
    )
    hash_values = np.frombuffer(b"".join(signatures.to_pylist()), "<u2").reshape(
        3, len(pair_indices), -1
    )
    match_rates = (hash_values[0] == hash_values[1]).mean(axis=1)
    assert abs(match_rates.mean() - 0.75) < 0.005
    assert match_rates.std() < 1.15 * (0.75 * 0.25 / minhash.hashes) ** 0.5
    assert minhash.band_miss_probability < 1.1e-6


def test_connected_components_on_long_chain_and_star_graphs(spark):
    edges = (
        [(i, i + 1) for i in range(60)]
        + [(2000, i) for i in range(1000, 1300)]
        + [(5000, 5000)]
    )
    actual = connected_components(
        create_local_dataframe(spark, edges, "left long, right long").repartition(4), 40
    ).collect()
    components = {
        label: {row.node for row in actual if row.component == label}
        for label in {row.component for row in actual}
    }
    assert sorted(components.values(), key=min) == [
        set(range(61)),
        {2000, *range(1000, 1300)},
        {5000},
    ]
    assert all(label in nodes for label, nodes in components.items())


def test_query_matches_sql(spark, sample_dir):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, sample_dir)
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_empty_table(spark):
    assert (
        collect_checked_rows(group_near_duplicates(create_documents_df(spark, [])))
        == []
    )
