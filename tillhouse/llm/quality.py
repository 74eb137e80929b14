"""Flag documents whose text statistics are outliers for their language and source, without Python UDFs."""

import re
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    log,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillhouse.llm.documents import DOC_KEY, attach, key_columns, select_keyed_text
from tillhouse.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_distance,
)
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.folders import materialize

STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_upper",
    "n_other",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]

# Each feature is (numerator, denominator, variance-stabilising transform, scale). The scale is the difference in the
# transformed ratio that is considered negligible, even in a cohort with zero variance.
_FEATURE_SPECS = [
    ("word_chars", "n_words", log, 0.06),
    ("n_symbols", "n_words", sqrt, 0.06),
    ("n_upper", "word_chars", sqrt, 0.06),
    ("n_other", "word_chars", sqrt, 0.06),
    ("n_dup_lines", "n_lines", sqrt, 0.12),
    ("n_repeat_words", "n_words", sqrt, 0.12),
]


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    confidence: float = 0.9999,
    support_fraction: float = 0.75,
    min_cohort_size: int = 60,
) -> DataFrame:
    """Add the ``STATISTICS`` columns, ``base_failed``, ``distance`` and ``kept`` to ``docs``.

    A document fails the base rules, and gets a null distance, if it has no words, fewer than ``min_words``, or more
    than ``max_repeat_percent`` of them repeated. The remaining documents are used to fit a robust mean and covariance
    per ``lang`` and ``source``, treating null as a regular value. A document is kept if its Mahalanobis distance is
    within the ``confidence`` quantile for normally distributed data. The fit tolerates an outlier fraction of up to
    ``1 - support_fraction``. A source with fewer than ``min_cohort_size`` passing documents falls back to its whole
    language, and a language below that size falls back to the corpus.
    """
    source_key = _cohort_key("lang", "source")
    language_key = _cohort_key("lang")
    cohorts = F.array(source_key, language_key, lit("corpus"))
    stats = compute_text_statistics(select_keyed_text(docs, cohorts=cohorts))
    too_short = col("n_words") < max(min_words, 1)
    base_failed = too_short | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    features = F.array(
        *(
            transform(col(num) / col(den)) / scale
            for num, den, transform, scale in _FEATURE_SPECS
        )
    )
    derived_columns = {
        "group": col("cohorts")[0],
        "base_failed": base_failed,
        "x": when(~base_failed, features),
    }
    stats = materialize(stats.distinct().withColumns(derived_columns))

    points = stats.filter(~col("base_failed")).select(
        "group", "x", posexplode("cohorts").alias("level", "cohort")
    )
    group_cohorts = materialize(_select_narrowest_cohorts(points, min_cohort_size))
    training_points = join_lookup(
        points.select("cohort", "x"),
        group_cohorts.select("cohort").distinct(),
        ["cohort"],
    )
    models = fit_mcd(
        materialize(training_points), len(_FEATURE_SPECS), support_fraction
    )

    scored = join_lookup(
        stats, materialize(group_cohorts.join(models, "cohort")), ["group"], "left"
    )
    scored = scored.withColumn(
        "distance", sqrt(F.abs(squared_distance(len(_FEATURE_SPECS))))
    )
    is_inlier = coalesce(
        col("distance") <= chi_square_quantile(confidence, len(_FEATURE_SPECS)) ** 0.5,
        lit(False),
    )
    results = scored.select(
        *DOC_KEY,
        "group",
        *STATISTICS,
        "base_failed",
        "distance",
        is_inlier.alias("kept"),
    )
    return attach(docs, results, key_columns() | {"group": source_key})


def compute_text_statistics(texts: DataFrame) -> DataFrame:
    """Replace ``text``, which must not be null, with its ``STATISTICS``. Words are split on ASCII whitespace.

    ``n_symbols`` counts the characters ``#*$%&|<>``, ``n_upper`` uppercase letters and ``n_other`` ASCII digits and
    punctuation. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any word trigram that occurs more than once in the text.
    """
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"\S"))
    tokenized = texts.withColumns(
        {"words": regexp_extract_all("text", lit(r"\S+"), 0), "lines": lines}
    )
    repeated_positions = flatten(
        F.transform("repeats", lambda pos: sequence(pos, pos + 2))
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_upper": regexp_count("text", lit(r"\p{Lu}")),
        "n_other": regexp_count(
            "text", lit(f"[{re.escape(string.digits + string.punctuation)}]")
        ),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": size(array_distinct(repeated_positions)),
    }
    other_cols = [name for name in texts.columns if name != "text"]
    return _find_repeated_trigrams(tokenized).select(
        *other_cols, *(counts[name].cast("long").alias(name) for name in STATISTICS)
    )


def _find_repeated_trigrams(tokenized: DataFrame) -> DataFrame:
    """Add ``repeats``, the start positions in ``words`` of trigrams that occur more than once.

    Sorting keeps the runtime near linear in the text length. The first sort is over integers with the trigram hash in
    the high bits and its position in the low bits. It leaves few candidates for the second, which compares the words.
    Each array is referenced more than once, which stops the optimiser from inlining its computation into the next loop.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [col("words")[pos], col("words")[pos + 1], col("words")[pos + 2]]

    def find_adjacent_duplicates(array: str, key: Callable[[Column], Column]) -> Column:
        matches_next = F.filter(
            array, lambda value, i: key(value) == key(get(array, i + 1))
        )
        matches_previous = F.filter(
            array, lambda value, i: key(value) == key(get(array, i - 1))
        )
        return concat(matches_next, matches_previous)

    positions = when(size("words") > 2, sequence(lit(0), size("words") - 3)).otherwise(
        F.array()
    )
    hashed = F.transform(
        positions, lambda pos: shiftleft(xxhash64(*get_trigram(pos)), 32).bitwiseOR(pos)
    )
    candidates = array_distinct(
        find_adjacent_duplicates("hashed", lambda value: shiftright(value, 32))
    )
    candidates = F.transform(
        candidates, lambda value: value.bitwiseAND(2**31 - 1).cast("int")
    )
    trigrams = F.transform(
        candidates,
        lambda pos: struct(
            concat_ws(" ", *get_trigram(pos)).alias("triple"), pos.alias("at")
        ),
    )
    return (
        tokenized.withColumn("hashed", sort_array(hashed))
        .withColumn("spelled", sort_array(trigrams))
        .withColumn(
            "repeats",
            find_adjacent_duplicates("spelled", lambda value: value["triple"])["at"],
        )
    )


def _cohort_key(*columns: str) -> Column:
    return to_json(F.array(*(col(name).cast("string") for name in columns)))


def _select_narrowest_cohorts(points: DataFrame, min_cohort_size: int) -> DataFrame:
    """Select the most specific cohort that is large enough for each language and source, defaulting to the corpus."""
    counts = materialize(points.groupBy("group", "level", "cohort").count())
    sizes = materialize(counts.groupBy("cohort").agg(F.sum("count").alias("size")))
    eligible = counts.join(sizes, "cohort").filter(
        (col("size") >= min_cohort_size) | (col("cohort") == "corpus")
    )
    return eligible.groupBy("group").agg(min_by("cohort", "level").alias("cohort"))
