"""Test text statistics against a pure-Python reference, and robust covariance estimation with injected outliers."""

import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    collect_checked_rows,
    text,
)
from tillhouse.llm import queries
from tillhouse.llm.quality import STATISTICS, evaluate_quality
from tillhouse.llm.robust_covariance import chi_square_quantile, fit_mcd
from tillhouse.sources.tables import create_local_dataframe

SCHEMA = "doc_id long, text string, lang string, source string"


def reference_statistics(body):
    words = re.findall(r"[^\x20\x09-\x0D]+", body)
    lines = [line for line in body.split("\n") if line.strip(string.whitespace)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in body),
        "n_upper": sum(map(str.isupper, body)),
        "n_other": sum(
            character in string.digits + string.punctuation for character in body
        ),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + j
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for j in range(3)
            }
        ),
    }


def test_statistics_match_reference_and_filtering_depends_on_source(spark):
    def make_table_text(seed):
        return " | ".join(random_words(seed, 80))

    edge_cases = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a a a a",
        "a b c x a b c\n\n\nx\nx\nx \n",
        f"{text(1, 20_000)} {text(1, 100)}",
    ]
    rows = [(i, text(i, 60 + i), "en", "prose") for i in range(80)]
    rows += [(100 + i, make_table_text(i), "en", "tables") for i in range(70)]
    rows += [(200 + i, text(i, 90), None, None) for i in range(200)]
    rows += [(500 + i, body, "en", "prose") for i, body in enumerate(edge_cases)]
    expected_kept_by_row = {
        (600, make_table_text(0), "en", "prose"): False,
        (600, make_table_text(0), "en", "tables"): True,
        (601, text(1, 90).upper(), None, None): False,
        (602, text(2, 90), "rare", "rare"): True,
        (603, text(3, 90).upper(), None, "rare"): False,
        (604, text(4, 49), "en", "prose"): False,
        (None, text(4, 50), "en", "prose"): True,
    }
    rows += [*expected_kept_by_row, rows[0]]
    actual = collect_checked_rows(
        evaluate_quality(create_documents_df(spark, rows, SCHEMA))
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert {name: row[name] for name in STATISTICS} == reference_statistics(
            row["text"] or ""
        )
        assert row["base_failed"] == (
            row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        )
        input_row = row["doc_id"], row["text"], row["lang"], row["source"]
        assert row["kept"] == expected_kept_by_row.get(
            input_row, not row["base_failed"]
        )


def test_mcd_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 300, 0], [300, 400, 50], [0, 50, 100]])
    inliers = rng.multivariate_normal([10, 20, 30], covariance, 4000)
    outliers = rng.normal([70, -40, 30], 5, (1000, 3))
    points = [("mixed", list(x)) for x in [*inliers, *outliers]] + [
        ("constant", [1.0, 2.0, 3.0])
    ] * 5
    models_df = fit_mcd(
        create_local_dataframe(spark, points, "cohort string, x array<double>"), 3
    )
    models_by_cohort = {row.cohort: row for row in models_df.collect()}
    np.testing.assert_allclose(
        models_by_cohort["mixed"].mean, inliers.mean(axis=0), atol=0.5
    )
    np.testing.assert_allclose(
        np.linalg.inv(np.reshape(models_by_cohort["mixed"].precision, (3, 3))),
        np.cov(inliers.T),
        atol=35,
    )
    np.testing.assert_allclose(
        models_by_cohort["constant"].precision, np.eye(3).ravel(), atol=1e-9
    )


def test_chi_square_quantiles_match_published_tables():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.999, 6) == pytest.approx(22.458, abs=1e-3)


def test_query_agrees_with_held_out_labels(spark, larger_dir):
    labels_df = queries.read_corpus_table(spark, larger_dir, "labels")
    evaluated_df = (
        queries.quality_verdicts(spark, larger_dir)
        .filter(~col("base_failed"))
        .join(labels_df, "doc_id")
    )
    keep_rate_by_label = dict(
        evaluated_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.1


def test_empty_table(spark):
    assert (
        collect_checked_rows(evaluate_quality(create_documents_df(spark, [], SCHEMA)))
        == []
    )
