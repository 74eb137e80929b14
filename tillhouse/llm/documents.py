"""Document keys and helpers for joining per-document results back to the input rows."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    xxhash64,
)

DOC_KEY = ["rank", "variant"]
DOC_KEY_FIELDS = "rank long, variant long"
NULL_ID_RANK = 2**63 - 1


def key_columns() -> dict[str, Column]:
    """Return the document key expressions: the id (nulls last) and a hash to distinguish texts that share an id."""
    return {
        "rank": coalesce(col("doc_id").cast("long"), lit(NULL_ID_RANK)),
        "variant": xxhash64(coalesce("text", lit(""))),
    }


def select_keyed_text(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select the document key, the text (null becomes an empty string) and any ``extra_cols``."""
    columns = {**key_columns(), "text": coalesce("text", lit("")), **extra_cols}
    return docs.select([column.alias(name) for name, column in columns.items()])


def spare_name(label: str) -> str:
    """Generate a unique temporary column name to avoid collisions with the caller's columns."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def attach(
    docs: DataFrame, results: DataFrame, on: Mapping[str, Column] | None = None
) -> DataFrame:
    """Left-join ``results``, which must have at most one row per document, to ``docs``. Unmatched rows get nulls.

    ``on`` maps the join keys of ``results`` to expressions over ``docs``, and defaults to ``key_columns``.
    """
    on = on or key_columns()
    temp_names = {name: spare_name(name) for name in on}
    result_cols = [name for name in results.columns if name not in on]
    keyed_docs = docs.withColumns(
        {temp_names[name]: column for name, column in on.items()}
    ).drop(*result_cols)
    return keyed_docs.join(
        results.withColumnsRenamed(temp_names), list(temp_names.values()), "left"
    ).drop(*temp_names.values())


def filter_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each document in ``keys``. Deduplication reuses the join's shuffle."""
    temp_names = {name: spare_name(name) for name in DOC_KEY}
    keyed_docs = docs.withColumns(
        {temp_names[name]: column for name, column in key_columns().items()}
    )
    join_keys = list(temp_names.values())
    return (
        keyed_docs.join(keys.withColumnsRenamed(temp_names), join_keys, "left_semi")
        .dropDuplicates(join_keys)
        .drop(*join_keys)
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a top-level column."""
    temp_name = spare_name("fields")
    df = df.withColumn(temp_name, struct)
    return df.withColumns(
        {field: col(temp_name)[field] for field in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def merge_spans(spans: DataFrame, output_col: str) -> DataFrame:
    """Merge each document's overlapping or adjacent ``[start, stop)`` spans into a sorted array in ``output_col``."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select(*DOC_KEY, col("start").cast("long"), col("stop").cast("long"))
        .distinct()
        .withColumn("after_gap", col("start") > previous_max_stop)
        .withColumn(
            "span",
            count_if("after_gap").over(
                doc_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*DOC_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list(F.struct("start", "stop"))).alias(output_col))
    )


def total_span_length(spans_col: str) -> Column:
    """Return the total length of an array of spans."""
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )


def null_to_empty_array(array_col: str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(array_col, array())
