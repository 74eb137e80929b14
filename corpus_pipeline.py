"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. All stages except the last preserve their input columns. Null text is treated as empty, empty
input produces empty output, and columns other than ``doc_id`` and ``text`` pass through regardless of their names.
Stages can run standalone, so each one limits the Arrow batch size unless the session already configures it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.memory import limit_arrow_batch_size
from tillhouse.llm.near_dedup import keep_first_of_groups
from tillhouse.llm.packing import pack_pieces
from tillhouse.llm.queries import tokenize_with_checksums, flag_toxic, read_corpus_table
from tillhouse.llm.suffix_dedup import remove_repeated_bytes
from tillhouse.sources.folders import ScratchDirectory, get_shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labels. Keep all if there are no labels."""
    limit_arrow_batch_size(spark)
    return (
        flag_toxic(_wrap_documents(docs), read_corpus_table(spark, sf_dir, "labels"))
        .filter(~col("toxic"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the lowest ``doc_id``. Exact copies of it are dropped too."""
    limit_arrow_batch_size(spark)
    return keep_first_of_groups(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen 100-byte substrings, update ``n_chars``, and drop documents left blank by the removal."""
    limit_arrow_batch_size(spark)
    deduplicated_df = remove_repeated_bytes(_wrap_documents(docs, with_text=False))
    filtered_df = deduplicated_df.filter(
        (col("n_removed") == 0) | col("text").rlike(r"\S")
    )
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField(
            "n_chars",
            when(col("n_removed") > 0, text_length).otherwise(col("row.n_chars")),
        )
    return filtered_df.select(updated_row.alias("row")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    limit_arrow_batch_size(spark)
    flagged_df = find_contamination(
        _wrap_documents(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and its position in a 2,048-token sequence."""
    limit_arrow_batch_size(spark)
    packed_df = pack_pieces(tokenize_with_checksums(docs))
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        output_dir = ScratchDirectory(spark, f"{get_shared_dir(spark)}/{name}")
        result_df.write.parquet(str(output_dir))
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(result_df.schema).parquet(str(output_dir))
        previous_dir = output_dir
    return docs


def _wrap_documents(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Select ``doc_id`` and ``text``, and nest the input row in a struct so operator output cannot overwrite it."""
    row_struct = (
        struct("*")
        if with_text
        else struct("*").withField("text", lit(None).cast("string"))
    )
    return docs.select("doc_id", "text", row_struct.alias("row"))
