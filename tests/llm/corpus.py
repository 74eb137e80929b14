"""Helpers for building and checking small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.tables import create_local_dataframe

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "rank",
    "variant",
    "start",
    "data",
    "size",
    "count",
    "node",
    "row",
    "x",
    "group",
    "words",
    "a.b",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "a\0b \x1c c d e",
    "É 日本語 😀 " * 30,
    "x" * 5000,
    "la " * 3000,
]


def random_words(seed: int, n_words: int) -> list[str]:
    """Generate mostly unique words from random syllables."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeioué"
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(n_words)
    ]


def text(seed: int, n_words: int) -> str:
    return " ".join(random_words(seed, n_words))


def apply_random_edits(words: list[str], seed: int, n_edits: int) -> str:
    edited_words = list(words)
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        edited_words[position] = f"edit{seed}x{position}"
    return " ".join(edited_words)


def create_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame from ``rows`` and add the ``CONFLICTING_COLUMNS``."""
    return (
        create_local_dataframe(spark, rows, schema)
        .repartition(3)
        .selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))
    )


def collect_checked_rows(df: DataFrame) -> list[dict]:
    """Collect rows without ``CONFLICTING_COLUMNS``, asserting that those are intact and no temporary column leaked."""
    table: pa.Table = df.toArrow()
    assert len(set(table.column_names)) == table.num_columns
    assert all(
        len(name.rpartition("_")[2]) != 12 or name == "contaminated"
        for name in table.column_names
    )
    assert all(
        value == "mine"
        for name in CONFLICTING_COLUMNS
        for value in table[name].to_pylist()
    )
    return table.drop_columns(CONFLICTING_COLUMNS).to_pylist()


def positions_to_spans(positions: set[int]) -> list[dict[str, int]]:
    starts = sorted(p for p in positions if p - 1 not in positions)
    stops = sorted(p + 1 for p in positions if p + 1 not in positions)
    return [{"start": start, "stop": stop} for start, stop in zip(starts, stops)]


def assert_rows_equal(actual: list, expected: list) -> None:
    """Assert that two lists of rows are equal, ignoring order. Matching rows must have the same keys."""
    left, right = (
        [dict(sorted(row.items())) for row in rows] for rows in (actual, expected)
    )
    assert sorted(left, key=repr) == sorted(right, key=repr)
