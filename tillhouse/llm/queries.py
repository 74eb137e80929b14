"""Queries that apply the corpus operators, with production settings, to the tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.html_text import extract_main_text
from tillhouse.llm.near_dedup import group_near_duplicates
from tillhouse.llm.packing import pack_pieces, tokenize_pieces
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.sharding import assign_shards, stored_size
from tillhouse.llm.substring_dedup import remove_repeated_windows
from tillhouse.llm.suffix_dedup import remove_repeated_bytes
from tillhouse.llm.toxicity import fit_chain
from tillhouse.sources.tables import table_path

SHARDS = 24
TOKENIZER = "byte_bpe_50k.json"
# Label columns in classifier chain order, and the minimum probability at which a text is flagged as toxic.
CATEGORIES = ("quality", "toxic")
TOXICITY_THRESHOLD = 0.5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def flag_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``p_quality``, ``p_toxic`` and ``toxic`` using a classifier chain fitted on the labelled rows of ``docs``."""
    return (
        fit_chain(docs, labels, CATEGORIES)
        .score(docs)
        .withColumn("toxic", col("p_toxic") >= TOXICITY_THRESHOLD)
    )


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise documents into pieces with CRC32 checksums. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    pieces = tokenize_pieces(
        docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains the document."""
    grouped = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, matched item count and digest, and contamination flag."""
    overlap = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    item_columns = size("item_ids").cast("long").alias("n_items"), sha2(
        item_ids, 256
    ).alias("items_sha256")
    return overlap.select("doc_id", "n_words", "n_hit", *item_columns, "contaminated")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents, ordered by id, to 24 shards of roughly equal byte size."""
    checksum = crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")
    doc_sizes = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", stored_size().alias("size"), checksum
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(doc_sizes, SHARDS, ["doc_id"], col("size"))
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and a digest of the remaining bytes."""
    cleaned = remove_repeated_bytes(read_corpus_table(spark, data_dir, "documents"))
    num_spans = size("removed_spans").cast("long")
    digest = sha2("kept_bytes", 256)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        num_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter for its language and source."""
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    return scored.select("doc_id", *stat_columns, "base_failed", "kept", "distance")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    flagged = flag_toxic(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    return flagged.select(
        "doc_id", "toxic", "p_toxic", "p_quality", (~col("toxic")).alias("kept")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id and offset of each document piece, packed into 2,048-token training sequences."""
    packed = pack_pieces(
        tokenize_with_checksums(read_corpus_table(spark, data_dir, "documents")).drop(
            "ids"
        )
    )
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def repeated_window_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents and return word counts and a digest of the remaining words."""
    cleaned = remove_repeated_windows(read_corpus_table(spark, data_dir, "documents"))
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
