"""Toxicity scoring with a classifier chain (Read et al. 2011) of logistic regressions.

Categories are predicted in order, and each model uses the earlier categories' probabilities alongside its text
features. Training uses out-of-fold probabilities, because in-sample ones are more accurate than those available at
inference time and later models would overweight them.

Text features are term frequencies per fixed-length passage. Rounding up preserves the signal from a single abusive
word in a very long text, while an incidental term in a long text still carries less weight than a frequent one.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    forall,
    inline_outer,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sort_array,
    xxhash64,
)

from tillhouse.llm.arrays import split_batches, sliding_uint64, mix64, find_runs
from tillhouse.llm.documents import spare_name
from tillhouse.llm.logistic import fit_logistic, sigmoid
from tillhouse.llm.words import WHITESPACE_TABLE, LOWERCASE_NO_PUNCTUATION_TABLE, Words
from tillhouse.sources.folders import materialize

_CHUNK_BYTES = 1 << 20
_STEM_BYTES, _ENDING_BYTES = (4, 6, 8), 2
_PASSAGE_WORDS, _MOST_USES = 200, 4
# Feature value by term frequency per passage. Scaling is sublinear, so each extra occurrence adds less.
_FEATURE_BY_FREQUENCY = np.sqrt(np.linspace(0, 1, _MOST_USES + 1, dtype="f4"))
# Critical value of the likelihood-ratio statistic (G-test) at p = 0.001.
_MIN_EVIDENCE = 10.8
_NO_FOLD = -1


@dataclass(frozen=True)
class CategoryModel:
    """Logistic regression for one category. Weights cover the vocabulary ``columns``, then upstream probabilities."""

    columns: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        columns: np.ndarray,
        term_freqs: np.ndarray,
        upstream_probs: np.ndarray,
        labels: np.ndarray,
        penalty: float,
    ):
        features = np.hstack(
            [_FEATURE_BY_FREQUENCY[term_freqs[:, columns]], upstream_probs], dtype="f4"
        )
        return cls(columns, *fit_logistic(features, labels, penalty))

    def predict(self, term_freqs: np.ndarray, upstream_probs: np.ndarray) -> np.ndarray:
        term_weights, chain_weights = np.split(self.weights, [len(self.columns)])
        text_logits = np.einsum(
            "ij,j->i", _FEATURE_BY_FREQUENCY[term_freqs[:, self.columns]], term_weights
        )
        return sigmoid(text_logits + upstream_probs @ chain_weights + self.intercept)


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted classifier chain: a vocabulary of term hashes and one model per category, in prediction order."""

    vocabulary: np.ndarray
    links: dict[str, CategoryModel]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``p_<category>`` column for each category, scoring the full text without a shuffle.

        Null and empty texts are scored as texts with no in-vocabulary terms.
        """

        @arrow_udf("array<double>")
        def predict_proba(texts: pa.Array) -> pa.Array:
            rows = []
            for term_freqs in _compute_term_frequencies(texts, self.vocabulary):
                probs = np.empty((len(term_freqs), 0))
                for model in self.links.values():
                    probs = np.column_stack([probs, model.predict(term_freqs, probs)])
                rows.extend(probs)
            return pa.array(rows, pa.list_(pa.float64()))

        # Mark the UDF as nondeterministic so that Spark does not evaluate it again for a filter on its result.
        temp_col = spare_name("probabilities")
        scored = docs.withColumn(
            temp_col, predict_proba.asNondeterministic()(make_valid_utf8("text"))
        )
        return scored.withColumns(
            {f"p_{category}": col(temp_col)[i] for i, category in enumerate(self.links)}
        ).drop(temp_col)


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int = 3,
    max_labelled: int = 20_000,
    max_terms: int = 600,
    penalty: float = 0.1,
) -> ClassifierChain:
    """Fit a classifier chain over ``categories``. ``labels`` must have ``doc_id`` and a 0/1 column per category.

    Training uses at most ``max_labelled`` fully labelled documents, sampled by id hash. Conflicting labels resolve
    to 1. Feature selection runs in Spark and picks, from each model's own training rows, the ``max_terms`` terms most
    strongly associated with its category. One byte per selected term and sampled document is then collected to the
    driver to fit the regressions, with L2 regularisation strength ``penalty``. A category with constant labels is
    predicted as that constant. If there are no labels, every probability is 0.
    """
    if folds < 2:
        raise ValueError("folds must be at least 2")
    examples = materialize(
        _sample_training_examples(docs, labels, categories, folds, max_labelled)
    )
    terms = _select_informative_terms(examples, len(categories), folds, max_terms)
    vocabulary = np.unique(
        np.array([term for selected in terms.values() for term in selected], np.int64)
    )
    fold_ids, targets, term_freqs = _build_design_matrix(
        examples, vocabulary, len(categories)
    )

    models = {}
    upstream_probs = np.empty((len(fold_ids), 0))
    for category_idx, category in enumerate(categories):
        out_of_fold_probs = np.zeros(len(fold_ids))
        # Skip out-of-fold predictions for the last category, since no later model uses them.
        for held_out in [*range(folds if category != categories[-1] else 0), _NO_FOLD]:
            columns = np.searchsorted(
                vocabulary, terms.get((category_idx, held_out), [])
            )
            is_train = fold_ids != held_out
            models[category] = CategoryModel.fit(
                columns,
                term_freqs[is_train],
                upstream_probs[is_train],
                targets[is_train, category_idx],
                penalty,
            )
            out_of_fold_probs[~is_train] = models[category].predict(
                term_freqs[~is_train], upstream_probs[~is_train]
            )
        upstream_probs = np.column_stack([upstream_probs, out_of_fold_probs])
    return ClassifierChain(vocabulary, models)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every term, and the word count of each text.

    Terms are lowercased words, their prefixes, and unnormalised word suffixes. Prefixes let a model generalise to
    unseen word forms, and suffixes capture all-caps text and symbols.
    """
    normalised = Words.split(pc.utf8_lower(texts), LOWERCASE_NO_PUNCTUATION_TABLE)
    raw = Words.split(texts, WHITESPACE_TABLE)
    suffixes = _leading_bytes(
        raw, np.maximum(raw.starts[1:] - 1 - _ENDING_BYTES, raw.starts[:-1])
    )
    rows = [np.arange(len(texts)).repeat(words.counts) for words in (normalised, raw)]
    terms = [normalised.hashes, mix64(~suffixes)]
    prefixes = sliding_uint64(normalised.data)[normalised.starts[:-1]]
    for size in _STEM_BYTES:
        long_enough = np.diff(normalised.starts) > size
        rows.append(rows[0][long_enough])
        terms.append(mix64(prefixes[long_enough] << (64 - 8 * size)))
    return np.concatenate(rows), np.concatenate(terms).view(np.int64), normalised.counts


def _leading_bytes(words: Words, starts: np.ndarray) -> np.ndarray:
    """Pack up to eight bytes of each word, beginning at ``starts``, into a uint64."""
    sizes = np.minimum(words.starts[1:] - 1 - starts, 8).astype(np.uint64)
    return sliding_uint64(words.data)[starts] << (64 - 8 * sizes)


def _compute_term_frequencies(
    texts: pa.Array, vocabulary: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a document-term matrix for each batch of texts, with per-passage frequencies rounded up and capped."""
    for batch in split_batches(
        [pa.record_batch({"text": texts})], "text", _CHUNK_BYTES
    ):
        rows, terms, word_counts = _extract_terms(batch["text"])
        columns = pc.index_in(terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
        in_vocabulary = columns >= 0
        flat_indices, counts = np.unique_counts(
            rows[in_vocabulary] * len(vocabulary) + columns[in_vocabulary]
        )
        row_idx, col_idx = np.divmod(flat_indices, len(vocabulary))
        per_passage = -(
            -counts * _PASSAGE_WORDS // np.maximum(word_counts[row_idx], _PASSAGE_WORDS)
        )
        term_freqs = np.zeros((len(batch), len(vocabulary)), np.uint8)
        term_freqs[row_idx, col_idx] = np.minimum(per_passage, _MOST_USES)
        yield term_freqs


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int,
    max_labelled: int,
) -> DataFrame:
    """Sample documents with their ``text``, label array ``truth`` and ``fold``. Identical texts share a fold."""
    targets = array(*(F.max(col(name).cast("boolean")) for name in categories)).alias(
        "truth"
    )
    labelled = labels.groupBy("doc_id").agg(targets).filter(forall("truth", isnotnull))
    labelled = labelled.join(docs.select("doc_id").distinct(), "doc_id")
    sample = materialize(labelled.orderBy(xxhash64("doc_id")).limit(max_labelled))
    texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    texts = texts.groupBy("doc_id", "truth").agg(
        make_valid_utf8(F.max("text")).alias("text")
    )
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    return texts.withColumn("fold", pmod(F.hash("text"), lit(folds))).repartition(
        num_partitions
    )


def _select_informative_terms(
    examples: DataFrame, num_categories: int, folds: int, max_terms: int
) -> dict[tuple[int, int], list[int]]:
    """Return the top terms by likelihood-ratio statistic (G-test), keyed by category index and held-out fold."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _CHUNK_BYTES):
            rows, terms, _ = _extract_terms(batch["text"])
            encoded = pa.array(terms).dictionary_encode()
            pairs = np.sort(
                encoded.indices.to_numpy().astype(np.int64) * len(batch) + rows
            )
            term_idx, row_idx = np.divmod(pairs[find_runs(pairs)[0]], len(batch))
            doc_freqs = {
                name: np.bincount(term_idx, batch[name].to_numpy()[row_idx]).astype(
                    float
                )
                for name in indicators
            }
            yield pa.record_batch({"term": encoded.dictionary} | doc_freqs)

    def log_likelihood_sql(positives: str, total: str) -> str:
        return " + ".join(
            f"if({count} > 0, {count} * ln({count} / {total}), 0)"
            for count in (positives, f"({total} - {positives})")
        )

    def build_g_test(category_idx: int, held_out: int) -> Column:
        train_cols = [
            [f"{prefix}_{fold}" for fold in range(folds) if fold != held_out]
            for prefix in (f"yes{category_idx}", "all")
        ]
        term_positives, term_docs = (f"({' + '.join(names)})" for names in train_cols)
        total_positives, total_docs = (
            f"{sum(totals[name] or 0 for name in names)}d" for names in train_cols
        )
        alt_log_likelihood = f"{log_likelihood_sql(term_positives, term_docs)} + {log_likelihood_sql(f'({total_positives} - {term_positives})', f'({total_docs} - {term_docs})')}"
        g_statistic = f"2 * ({alt_log_likelihood} - ({log_likelihood_sql(total_positives, total_docs)}))"
        return F.expr(
            f"struct({category_idx} AS category, {held_out} AS held_out, {g_statistic} AS evidence)"
        )

    conditions = {"all": "true"} | {
        f"yes{category_idx}": f"truth[{category_idx}]"
        for category_idx in range(num_categories)
    }
    indicators = {
        f"{prefix}_{k}": f"double({condition} AND fold = {k})"
        for prefix, condition in conditions.items()
        for k in range(folds)
    }
    with_indicators = examples.selectExpr(
        "text", *(f"{expr} AS {name}" for name, expr in indicators.items())
    )
    sum_exprs = [F.sum(name).alias(name) for name in indicators]
    totals = with_indicators.agg(*sum_exprs).first()
    counts = with_indicators.mapInArrow(
        count_terms,
        ", ".join(["term long", *(f"{name} double" for name in indicators)]),
    )
    g_tests = [
        build_g_test(category_idx, held_out)
        for category_idx in range(num_categories)
        for held_out in range(_NO_FOLD, folds)
    ]
    rank_window = Window.partitionBy("category", "held_out").orderBy(
        desc("evidence"), "term"
    )
    top_terms = (
        counts.groupBy("term")
        .agg(*sum_exprs)
        .select("term", inline_outer(array(*g_tests)))
        .filter(col("evidence") >= _MIN_EVIDENCE)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= max_terms)
        .groupBy("category", "held_out")
        .agg(sort_array(collect_list("term")))
    )
    return {
        (category, held_out): terms for category, held_out, terms in top_terms.collect()
    }


def _build_design_matrix(
    examples: DataFrame, vocabulary: np.ndarray, num_categories: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the examples' fold ids, labels and term frequencies to the driver, sorted by ``doc_id``."""

    @arrow_udf("binary")
    def pack_term_freqs(texts: pa.Array) -> pa.Array:
        rows = (
            row.tobytes()
            for term_freqs in _compute_term_frequencies(texts, vocabulary)
            for row in term_freqs
        )
        return pa.array([zlib.compress(row, 1) for row in rows], pa.binary())

    table = (
        examples.select(
            "doc_id", "fold", "truth", pack_term_freqs("text").alias("uses")
        )
        .toArrow()
        .sort_by("doc_id")
    )
    term_freqs = np.frombuffer(
        b"".join(map(zlib.decompress, table["uses"].to_pylist())), np.uint8
    )
    targets = np.array(table["truth"].to_pylist(), float).reshape(
        len(table), num_categories
    )
    return (
        table["fold"].to_numpy(),
        targets,
        term_freqs.reshape(len(table), len(vocabulary)),
    )
