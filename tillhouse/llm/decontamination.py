"""Detect benchmark contamination in training text by winnowing (Schleimer, Wilkerson and Aiken 2003).

Each window of words is fingerprinted by its k-gram with the smallest hash. Identical windows select the same k-gram,
so a join on fingerprints finds every window that a document shares with a benchmark item. Each seed match is then
extended word by word in both directions, and counts as a hit if it is at least one window long.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    array_remove,
    arrow_udf,
    col,
    collect_set,
    equal_null,
    inline,
    inline_outer,
    reverse,
    sort_array,
    split,
    zip_with,
)

from tillhouse.llm.arrays import (
    split_batches,
    to_list_array,
    counts_to_offsets,
    find_runs,
    sliding_min,
)
from tillhouse.llm.documents import (
    DOC_KEY,
    DOC_KEY_FIELDS,
    attach,
    select_keyed_text,
    merge_spans,
    null_to_empty_array,
    total_span_length,
)
from tillhouse.llm.hash_filter import HashFilter
from tillhouse.llm.words import LOWERCASE_NO_PUNCTUATION_TABLE, Words, gram_hashes
from tillhouse.sources.folders import materialize

_CHUNK_BYTES = 1 << 20
_SEEDS_FIELD = "seeds array<struct<fingerprint long, window long, position long, before string, gram string, after string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    gram: int = 7,
    max_hit_ratio: float = 0.05,
    filter_bytes: int = 16 << 20,
) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` (word offsets), ``n_hit``, sorted ``item_ids`` and ``contaminated`` to ``docs``.

    Words are compared after removing ASCII punctuation and lowercasing A to Z. A word is a hit if it is part of a
    match with ``window`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or with an entire shorter
    item. A document is contaminated if it has hits and they make up at least ``max_hit_ratio`` of its words.

    Texts and items without words have no hits. Item ids are deduplicated, and an item with a null id produces hits
    but is not listed. ``gram`` and ``filter_bytes`` affect performance only: the hash filter drops fingerprints that
    are absent from the benchmark before the join, and is the only data that is broadcast.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window")
    benchmark_seeds = materialize(_extract_benchmark_seeds(benchmark, window, gram))
    window_sizes = sorted(
        {
            window,
            *(
                row.window
                for row in benchmark_seeds.select("window").distinct().collect()
            ),
        }
    )
    doc_seeds = materialize(
        _extract_document_seeds(
            docs,
            window_sizes,
            gram,
            HashFilter.build(benchmark_seeds, "fingerprint", filter_bytes),
        )
    )
    hits = materialize(
        _extend_seed_matches(
            doc_seeds.select(*DOC_KEY, inline("seeds")), benchmark_seeds
        )
    )

    item_ids_by_doc = hits.groupBy(*DOC_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    threshold = Fraction(str(max_hit_ratio))
    meets_threshold = (
        col("n_hit") * threshold.denominator >= col("n_words") * threshold.numerator
    )
    results = (
        doc_seeds.groupBy(*DOC_KEY)
        .agg(F.max("n_words").alias("n_words"))
        .join(merge_spans(hits, "hit_spans"), DOC_KEY, "left")
        .join(item_ids_by_doc, DOC_KEY, "left")
        .withColumns(
            {name: null_to_empty_array(name) for name in ("hit_spans", "item_ids")}
        )
        .withColumn("n_hit", total_span_length("hit_spans"))
        .withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)
    )
    return attach(docs, materialize(results))


def winnow(words: Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of k-grams with the minimum hash in some window. Ties go to the leftmost."""
    hashes = gram_hashes(words.hashes, gram)
    sort_keys = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    window_minima = sliding_min(sort_keys, window - gram + 1)[words.windows(window)]
    positions = (window_minima[find_runs(window_minima)[0]] & 0xFFFFFFFF).view(np.int64)
    return positions, hashes[positions]


def _extract_benchmark_seeds(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    @arrow_udf(_SEEDS_FIELD.removeprefix("seeds "))
    def extract_seeds(texts: pa.Array) -> pa.Array:
        words = Words.split(texts, LOWERCASE_NO_PUNCTUATION_TABLE)
        fingerprints = []
        item_window_sizes = np.clip(words.counts, 1, window)
        for size in {window, *item_window_sizes.tolist()}:
            positions, hashes = winnow(words, size, min(gram, size))
            mask = item_window_sizes[words.text_of(positions)] == size
            fingerprints.append((size, positions[mask], hashes[mask]))
        return _build_seeds_with_context(words, gram, fingerprints)

    item_seeds = benchmark.select("item_id", extract_seeds("text").alias("seeds"))
    return (
        item_seeds.select("item_id", inline_outer("seeds"))
        .filter(col("window").isNotNull())
        .distinct()
    )


def _extract_document_seeds(
    docs: DataFrame, window_sizes: list[int], gram: int, benchmark_filter: HashFilter
) -> DataFrame:
    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _CHUNK_BYTES):
            words = Words.split(batch["text"], LOWERCASE_NO_PUNCTUATION_TABLE)
            fingerprints = []
            for size in window_sizes:
                positions, hashes = winnow(words, size, min(gram, size))
                mask = benchmark_filter.may_hold(hashes)
                fingerprints.append((size, positions[mask], hashes[mask]))
            word_counts = batch.select(DOC_KEY).append_column(
                "n_words", pa.array(words.counts)
            )
            yield word_counts.append_column(
                "seeds", _build_seeds_with_context(words, gram, fingerprints)
            )

    return select_keyed_text(docs).mapInArrow(
        extract_seeds, f"{DOC_KEY_FIELDS}, n_words long, {_SEEDS_FIELD}"
    )


def _build_seeds_with_context(
    words: Words, gram: int, fingerprints: list[tuple[int, np.ndarray, np.ndarray]]
) -> pa.ListArray:
    """Return each text's fingerprints with enough context on both sides to cover any window containing the k-gram."""
    sizes, positions, hashes = zip(*fingerprints)
    order = np.concatenate(positions).argsort()
    window = np.repeat(sizes, [len(part) for part in positions])[order]
    start = np.concatenate(positions)[order]
    hashes = np.concatenate(hashes)[order]
    text_index = words.text_of(start)
    stop = start + np.minimum(window, gram)
    fields = {
        "fingerprint": hashes.view(np.int64),
        "window": window,
        "position": start - words.offsets[text_index],
        "before": words.phrases(
            np.maximum(stop - window, words.offsets[text_index]), start
        ).view(pa.string()),
        "gram": words.phrases(start, stop).view(pa.string()),
        "after": words.phrases(
            stop, np.minimum(start + window, words.offsets[text_index + 1])
        ).view(pa.string()),
    }
    seed_counts = np.bincount(text_index, minlength=len(words.counts))
    return to_list_array(
        counts_to_offsets(seed_counts),
        pa.StructArray.from_arrays(list(fields.values()), list(fields)),
    )


def _extend_seed_matches(doc_seeds: DataFrame, benchmark_seeds: DataFrame) -> DataFrame:
    """Extend each fingerprint match over adjacent matching words, and keep matches at least one window long."""
    join_keys = ["fingerprint", "window", "gram"]
    contexts = benchmark_seeds.select(
        *join_keys,
        "item_id",
        col("before").alias("item_before"),
        col("after").alias("item_after"),
    )
    left_extension = _common_prefix_length(
        reverse(_words("before")), reverse(_words("item_before"))
    )
    right_extension = _common_prefix_length(_words("after"), _words("item_after"))
    return (
        doc_seeds.join(contexts.distinct(), join_keys)
        .withColumn("start", col("position") - left_extension)
        .withColumn("stop", col("position") + F.size(_words("gram")) + right_extension)
        .filter(col("stop") - col("start") >= col("window"))
        .select(*DOC_KEY, "item_id", "start", "stop")
    )


def _words(phrase_col: str) -> Column:
    return array_remove(split(phrase_col, " "), "")


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two arrays."""
    return (
        array_position(array_append(zip_with(left, right, equal_null), False), False)
        - 1
    )
