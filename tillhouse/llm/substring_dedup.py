"""Deduplicate word windows across documents using super-k-mer partitioning (Deorowicz et al. 2015).

Each window is bucketed by its minimiser, the short word n-gram in it with the smallest hash. Identical windows
therefore share a bucket, and since adjacent windows usually share a minimiser, they are shuffled as a single segment.
Each bucket sorts its windows and compares their bytes, so hash collisions cannot affect the result.

Three measures limit skew from very frequent passages. Each batch of documents is deduplicated before the shuffle.
Windows with a very frequent minimiser are bucketed by their own hash instead. Each bucket is processed in chunks,
retaining only the earliest occurrences between chunks.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length

from tillhouse.llm.arrays import (
    to_byte_buffer,
    split_batches,
    find_consecutive_runs,
    to_list_array,
    mix64,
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
    expand_struct,
)
from tillhouse.llm.hash_filter import HashFilter
from tillhouse.llm.words import WHITESPACE_TABLE, Words, gram_hashes
from tillhouse.operators.partitioning import (
    get_num_shuffle_partitions,
    repartition_for_parallelism,
)
from tillhouse.sources.folders import materialize

_CHUNK_BYTES = 4 << 20
_FILTER_BYTES_PER_BUCKET = 256
_MOST_FILTER_BYTES = 64 << 20
_SAMPLE_FRACTION = 0.01
_SPAN_SCHEMA = f"{DOC_KEY_FIELDS}, start long, stop long"
# A block holds one batch's segments for one bucket. Null ``words`` marks duplicates found before the shuffle.
_BLOCK_SCHEMA = "bucket long, rank array<long>, variant array<long>, start array<int>, size array<int>, words binary"
_SPACE_AND_WORD = re.compile(rb"\s*\S+")


def remove_repeated_windows(
    docs: DataFrame, window: int = 13, **tuning: int
) -> DataFrame:
    """Deduplicate ``text`` and add the original ``n_words``, ``removed_spans`` (in words) and ``n_removed``.

    Words are split on ASCII whitespace and compared exactly. A word and its leading whitespace are removed if it is
    part of ``window`` consecutive words that also occur in a document with a smaller id. Duplicates within a document
    or between rows with the same id are retained. Text with no removals, including null, is returned unchanged.
    ``tuning`` is passed to ``find_repeated_windows``.
    """

    @arrow_udf("text string, n_words long")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        texts = texts.cast(pa.binary()).to_pylist()
        cleaned = [
            _remove_word_spans(text, removed) if removed else text
            for text, removed in zip(texts, spans.to_pylist())
        ]
        counts = pa.array(
            [len(text.split()) if text else 0 for text in texts], pa.int64()
        )
        return pa.StructArray.from_arrays(
            [pa.array(cleaned, pa.binary()).view(pa.string()), counts],
            ["text", "n_words"],
        )

    spans = materialize(
        merge_spans(find_repeated_windows(docs, window, **tuning), "removed_spans")
    )
    annotated = attach(docs, spans).withColumn(
        "removed_spans", null_to_empty_array("removed_spans")
    )
    return expand_struct(annotated, remove_spans("text", "removed_spans")).withColumn(
        "n_removed", total_span_length("removed_spans")
    )


def find_repeated_windows(
    docs: DataFrame, window: int = 13, minimiser: int = 4, bucket_bytes: int = 2 << 20
) -> DataFrame:
    """Return document keys with the possibly overlapping word spans ``[start, stop)`` seen in earlier documents.

    One bucket is used per ``bucket_bytes`` of text. Neither ``bucket_bytes`` nor ``minimiser`` affects the result.
    """
    if not 1 <= minimiser < window:
        raise ValueError("minimiser must be at least 1 and less than window")
    texts = select_keyed_text(docs)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        4 * get_num_shuffle_partitions(docs.sparkSession), total_bytes // bucket_bytes
    )
    hot_keys = _find_frequent_minimisers(texts, window, minimiser, num_buckets)

    def partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _CHUNK_BYTES):
            keys = [batch[name].to_numpy() for name in DOC_KEY]
            segments = _Strings(
                Words.split(batch["text"], WHITESPACE_TABLE),
                *keys,
                np.zeros_like(keys[0]),
                window,
            )
            duplicates, earliest = segments.settle()
            bucket_keys = _compute_minimisers(segments.words, window, minimiser)[
                earliest
            ]
            bucket_keys = np.where(
                hot_keys.may_hold(bucket_keys), segments.hashes[earliest], bucket_keys
            )
            yield segments.pack(
                earliest, (mix64(bucket_keys) % num_buckets).view(np.int64)
            )
            yield segments.pack(
                duplicates,
                segments.variant[segments.words.text_of(duplicates)] % num_buckets,
                with_words=False,
            )

    def find_duplicate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, pending_bytes = [], 0
        for blocks in batches:
            yield _blocks_to_spans(blocks.filter(blocks["words"].is_null()))
            for chunk in split_batches(
                [blocks.filter(blocks["words"].is_valid())], "words", bucket_bytes
            ):
                if pending_bytes > 2 * bucket_bytes:
                    segments = _Strings.unpack(buffer, window)
                    duplicates, earliest = segments.settle()
                    yield segments.spans(duplicates)
                    buffer = [segments.pack(earliest, np.zeros_like(earliest))]
                    pending_bytes = 0
                buffer.append(chunk)
                pending_bytes += chunk.nbytes
        if buffer:
            segments = _Strings.unpack(buffer, window)
            yield segments.spans(segments.settle()[0])

    return (
        repartition_for_parallelism(
            texts.mapInArrow(partition_windows, _BLOCK_SCHEMA), ["bucket"]
        )
        .groupBy("bucket")
        .applyInArrow(find_duplicate_spans, _SPAN_SCHEMA)
    )


def _compute_minimisers(words: Words, window: int, minimiser: int) -> np.ndarray:
    return sliding_min(gram_hashes(words.hashes, minimiser), window - minimiser + 1)


def _find_frequent_minimisers(
    texts: DataFrame, window: int, minimiser: int, num_buckets: int
) -> HashFilter:
    """Build a filter of minimisers that would each fill half a bucket. Sampling error only affects load balancing."""

    def count_minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _CHUNK_BYTES):
            words = Words.split(batch["text"], WHITESPACE_TABLE)
            hashes, counts = np.unique_counts(
                _compute_minimisers(words, window, minimiser)[words.windows(window)]
            )
            yield pa.record_batch(
                {"minimiser": hashes.view(np.int64), "windows": counts}
            )

    sampled = (
        texts.select("text")
        .sample(_SAMPLE_FRACTION, seed=0)
        .mapInArrow(count_minimisers, "minimiser long, windows long")
    )
    totals = materialize(
        sampled.groupBy("minimiser").agg(F.sum("windows").alias("windows"))
    )
    hot_keys = totals.filter(
        col("windows") * 2 * num_buckets
        > (totals.agg(F.sum("windows")).first()[0] or 0)
    )
    return HashFilter.build(
        hot_keys,
        "minimiser",
        min(_FILTER_BYTES_PER_BUCKET * num_buckets, _MOST_FILTER_BYTES),
    )


class _Strings:
    """Document segments, each with its words, its document key and its starting word offset in that document."""

    def __init__(
        self,
        words: Words,
        rank: np.ndarray,
        variant: np.ndarray,
        start: np.ndarray,
        window: int,
    ):
        self.words = words
        self.rank = rank
        self.variant = variant
        self.start = start
        self.window = window
        self.hashes = gram_hashes(words.hashes, window)

    @classmethod
    def unpack(cls, blocks: list[pa.RecordBatch], window: int) -> "_Strings":
        decompress = zstandard.ZstdDecompressor().decompress
        data = b"".join(
            decompress(words)
            for block in blocks
            for words in block["words"].to_pylist()
        )
        rank, variant, start, size = (
            np.concatenate(part) for part in zip(*map(_flatten_blocks, blocks))
        )
        return cls(
            Words(np.frombuffer(data, np.uint8), counts_to_offsets(size)),
            rank,
            variant,
            start,
            window,
        )

    def settle(self) -> tuple[np.ndarray, np.ndarray]:
        """Return start indices of the windows seen in an earlier document among these segments, and of the rest."""
        windows = self.words.windows(self.window)
        # A cheap sort by hash filters out unique windows. The candidates are sorted by their dictionary-encoded bytes.
        by_hash = np.sort((self.hashes[windows] >> 32 << 32) | windows.view(np.uint64))
        counts = find_runs(by_hash >> 32)[1]
        candidates = (by_hash[(counts > 1).repeat(counts)] & 0xFFFFFFFF).view(np.int64)
        codes = (
            self.words.phrases(candidates, candidates + self.window)
            .dictionary_encode()
            .indices.to_numpy()
        )
        keys = [codes, *self._origin(candidates)]
        order = np.lexsort(keys[::-1])
        # Count windows from duplicate rows only once.
        order = order[find_runs(*(key[order] for key in keys))[0]]
        rank, (run_starts, counts) = keys[1][order], find_runs(codes[order])
        is_duplicate = rank > rank[run_starts].repeat(counts)
        is_earliest = np.zeros(len(self.hashes), bool)
        (
            is_earliest[windows],
            is_earliest[candidates],
            is_earliest[candidates[order[~is_duplicate]]],
        ) = (True, False, True)
        return np.sort(candidates[order[is_duplicate]]), np.flatnonzero(is_earliest)

    def pack(
        self, windows: np.ndarray, buckets: np.ndarray, with_words: bool = True
    ) -> pa.RecordBatch:
        """Serialise windows into one block per bucket, merging consecutive windows into a single segment."""
        run_starts, counts = find_consecutive_runs(windows, buckets)
        order = buckets[run_starts].argsort(kind="stable")
        first = windows[run_starts[order]]
        size = counts[order] + self.window - 1
        bucket = buckets[run_starts[order]]
        rank, variant, start = self._origin(first)
        bounds = counts_to_offsets(find_runs(bucket)[1])
        payloads = [None] * (len(bounds) - 1)
        if with_words:
            data, offsets = to_byte_buffer(self.words.phrases(first, first + size))
            compress = zstandard.ZstdCompressor(level=1).compress
            byte_bounds = offsets[bounds].tolist()
            payloads = [
                compress(data[begin:end])
                for begin, end in zip(byte_bounds, byte_bounds[1:])
            ]
        columns = {
            "rank": rank,
            "variant": variant,
            "start": start.astype(np.int32),
            "size": size.astype(np.int32),
        }
        columns = {
            name: to_list_array(bounds, values) for name, values in columns.items()
        }
        return pa.record_batch(
            {
                "bucket": bucket[bounds[:-1]],
                **columns,
                "words": pa.array(payloads, pa.binary()),
            }
        )

    def spans(self, windows: np.ndarray) -> pa.RecordBatch:
        """Return the word spans that ``windows`` cover in their source documents."""
        return _blocks_to_spans(
            self.pack(windows, np.zeros_like(windows), with_words=False)
        )

    def _origin(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        segment = self.words.text_of(words)
        return (
            self.rank[segment],
            self.variant[segment],
            self.start[segment] + words - self.words.offsets[segment],
        )


def _flatten_blocks(blocks: pa.RecordBatch) -> list[np.ndarray]:
    return [
        blocks[name].flatten().to_numpy().astype(np.int64)
        for name in (*DOC_KEY, "start", "size")
    ]


def _blocks_to_spans(blocks: pa.RecordBatch) -> pa.RecordBatch:
    rank, variant, start, size = _flatten_blocks(blocks)
    return pa.record_batch(
        {"rank": rank, "variant": variant, "start": start, "stop": start + size}
    )


def _remove_word_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    words = _SPACE_AND_WORD.findall(text.rstrip())
    for span in spans:
        words[span["start"] : span["stop"]] = [b""] * (span["stop"] - span["start"])
    return b"".join(words).lstrip()
