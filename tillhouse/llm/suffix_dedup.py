"""Exact substring deduplication using suffix arrays (based on Lee et al. 2022).

A corpus-wide suffix array does not fit on one machine, so the windows (all byte strings of the minimum length) are
partitioned such that equal windows are co-located:

1. Each window selects a content-defined substring as its anchor. A window with a unique anchor cannot be a duplicate.
2. Each shared anchor gets an owner: one page of one text that contains it, used as the partition key. Consecutive
   windows with the same owner are shuffled as one excerpt, so duplicated passages stay mostly contiguous.
3. A suffix array over each owner's excerpts makes equal windows adjacent. All but the first occurrence are duplicates.

Skewed owners are salted into buckets (the ``lane`` column). The first occurrences in each salted lane go through
another pass, which uses the whole window as the anchor, until no owner needs salting.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from tillhouse.llm import arrays
from tillhouse.llm.documents import (
    DOC_KEY,
    DOC_KEY_FIELDS,
    attach,
    select_keyed_text,
    merge_spans,
    null_to_empty_array,
    total_span_length,
    spare_name,
)
from tillhouse.llm.suffix_array import build_suffix_arrays
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.partitioning import repartition_for_parallelism
from tillhouse.sources.folders import materialize

_PIECE_KEY = [*DOC_KEY, "start"]
_PIECE_KEY_FIELDS = f"{DOC_KEY_FIELDS}, start long"
_PIECE_WINDOWS = 1 << 18
_EXCERPT_WINDOWS = 4096
_PAGE_WINDOWS = 2048
_SCAN_BYTES, _SORT_BYTES = 1 << 17, 1 << 18


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, lane_bytes: int = 1 << 17
) -> DataFrame:
    """Remove duplicate spans from ``text`` and add ``kept_bytes``, ``n_bytes``, ``removed_spans`` and ``n_removed``.

    A UTF-8 byte is removed if it lies in a window of ``min_bytes`` bytes that also occurs earlier: in a document with
    a smaller id, or at an earlier offset in the same one. Rows with the same id are ordered by text hash. Matches never
    cross document boundaries. ``n_bytes`` is the original length, ``kept_bytes`` holds the exact remaining bytes, and
    ``text`` also drops any character split by a span boundary. Texts with no removals, including nulls, are unchanged.
    """

    @arrow_udf("text string, bytes binary")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept_bytes = texts.cast(pa.binary()).to_pylist()
        decoded = [None] * len(texts)
        for row, removed_spans in enumerate(spans.to_pylist()):
            if removed_spans:
                bounds = [
                    0,
                    *(
                        span[field]
                        for span in removed_spans
                        for field in ("start", "stop")
                    ),
                    None,
                ]
                parts = [
                    kept_bytes[row][start:stop]
                    for start, stop in zip(bounds[::2], bounds[1::2])
                ]
                kept_bytes[row], decoded[row] = b"".join(parts), "".join(
                    part.decode(errors="ignore") for part in parts
                )
        fields = [pa.array(decoded, pa.string()), pa.array(kept_bytes, pa.binary())]
        return pa.StructArray.from_arrays(fields, ["text", "bytes"])

    spans = materialize(
        merge_spans(find_repeated_spans(docs, min_bytes, lane_bytes), "removed_spans")
    )
    # Only send texts that have spans to remove to the Python UDF.
    affected_text = when(col("removed_spans").isNotNull(), col("text"))
    temp_col = spare_name("rest")
    output_cols = {
        "n_bytes": coalesce(octet_length("text"), lit(0)).cast("long"),
        "kept_bytes": coalesce(
            col(temp_col)["bytes"], col("text").cast("binary"), lit(b"")
        ),
        "text": coalesce(col(temp_col)["text"], "text"),
        "removed_spans": null_to_empty_array("removed_spans"),
    }
    cleaned = (
        attach(docs, spans)
        .withColumn(temp_col, remove_spans(affected_text, "removed_spans"))
        .withColumns(output_cols)
        .drop(temp_col)
    )
    return cleaned.withColumn("n_removed", total_span_length("removed_spans"))


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 100, lane_bytes: int = 1 << 17
) -> DataFrame:
    """Return the document key and byte range ``[start, stop)`` of each duplicate span. Spans may overlap.

    ``lane_bytes`` is the size threshold above which an owner is salted. It does not affect the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    pieces = _split_into_pieces(docs, min_bytes)
    duplicate_spans = []
    for iteration in count():
        excerpts = materialize(
            _find_candidate_excerpts(pieces, min_bytes, whole_windows=iteration > 0)
        )
        # Doubling the lane size guarantees termination. Each pass divides the number of copies by the rows per lane.
        num_lanes = ceil(F.sum(F.length("data")) / (lane_bytes << iteration)).alias(
            "ways"
        )
        skewed_owners = materialize(
            excerpts.groupBy("owner").agg(num_lanes).filter(col("ways") > 1)
        )
        salted_key = xxhash64(
            "owner", pmod(xxhash64(lit(iteration), *_PIECE_KEY), "ways")
        )
        salted = join_lookup(excerpts, skewed_owners, ["owner"], "left").select(
            salted_key.alias("lane"),
            col("ways").isNotNull().alias("split"),
            *_PIECE_KEY,
            "data",
        )
        sorted_excerpts = repartition_for_parallelism(
            salted, ["lane"]
        ).sortWithinPartitions("lane", *_PIECE_KEY)
        spans = sorted_excerpts.mapInArrow(
            partial(_detect_duplicates, size=min_bytes),
            f"{_PIECE_KEY_FIELDS}, stop long, data binary",
        )
        spans = materialize(spans)
        duplicate_spans.append(spans.filter(col("data").isNull()).drop("data"))
        if skewed_owners.isEmpty():
            return reduce(DataFrame.union, duplicate_spans)
        pieces = spans.filter(col("data").isNotNull()).drop("stop")


def _split_into_pieces(docs: DataFrame, size: int) -> DataFrame:
    """Split texts into overlapping pieces of bounded length, so that each window lies in exactly one piece."""
    texts = (
        select_keyed_text(docs)
        .select(*DOC_KEY, col("text").cast("binary").alias("data"))
        .filter(F.length("data") >= size)
    )
    starts = sequence(lit(0), F.length("data") - size, lit(_PIECE_WINDOWS))
    piece = substring("data", col("start") + 1, _PIECE_WINDOWS + size - 1)
    return texts.withColumn("start", explode(starts)).select(
        *DOC_KEY, col("start").cast("long"), piece.alias("data")
    )


def _find_candidate_excerpts(
    pieces: DataFrame, size: int, whole_windows: bool
) -> DataFrame:
    """Return the runs of windows whose anchors occur more than once, each with its owner."""
    extract_anchors = partial(_extract_anchors, size=size, whole_windows=whole_windows)
    anchors = pieces.mapInArrow(
        extract_anchors, f"{_PIECE_KEY_FIELDS}, anchor long, first int, windows int"
    )
    page_id = shiftright(xxhash64(*_PIECE_KEY), 1) + floor(col("first") / _PAGE_WINDOWS)
    owners = anchors.groupBy("anchor").agg(
        F.min(page_id).alias("owner"), F.count("*").alias("uses")
    )
    # Materialize the owners so that AQE can apply skew join handling to hot anchors.
    owners = materialize(owners.filter(col("uses") > 1).drop("uses"))
    routed = anchors.join(owners, "anchor").drop("anchor").repartition(*_PIECE_KEY)
    routes = routed.groupBy(*_PIECE_KEY).agg(
        collect_set(struct("first", "windows", "owner")).alias("routes")
    )
    candidates = pieces.dropDuplicates(_PIECE_KEY).join(materialize(routes), _PIECE_KEY)
    return candidates.mapInArrow(
        partial(_extract_excerpts, size=size),
        f"{_PIECE_KEY_FIELDS}, data binary, owner long",
    )


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], size: int, whole_windows: bool
) -> Iterator[pa.RecordBatch]:
    """Emit one row per anchor, with its hash and the run of windows that selected it.

    The anchor starts at the offset of the window's minimum-hash 8-byte substring, modulo ``num_candidates`` (the
    mod-minimiser of Groot Koerkamp and Pibiri 2024). At 100 bytes, 32 windows share a 54-byte anchor on average.
    """
    num_candidates = 1 if whole_windows else (size - 6) // 2
    anchor_length = size - num_candidates + 1
    for batch in arrays.split_batches(batches, "data", _SCAN_BYTES):
        data, offsets = arrays.to_byte_buffer(batch["data"])
        blocks = arrays.sliding_uint64(data)
        windows = arrays.concat_ranges(offsets[:-1], np.diff(offsets) - size + 1)
        sort_keys = (blocks * arrays.GOLDEN_RATIO_64 >> 32 << 32) | np.arange(
            len(data), dtype=np.uint64
        )
        min_positions = (
            arrays.sliding_min(sort_keys, size - 7)[windows] & 0xFFFFFFFF
        ).view(np.int64)
        anchor_starts = (
            min_positions - (min_positions - windows) // num_candidates * num_candidates
        )
        run_starts, counts = arrays.find_runs(anchor_starts)
        anchor_starts = anchor_starts[run_starts]
        hashes = np.zeros(len(run_starts), np.uint64)
        for shift in _uint64_read_offsets(anchor_length):
            hashes = arrays.mix64(hashes + blocks[anchor_starts + shift])
        rows = np.searchsorted(offsets, anchor_starts, "right") - 1
        first = (windows[run_starts] - offsets[rows]).astype(np.int32)
        counts = counts.astype(np.int32)
        columns = {name: batch[name].take(rows) for name in _PIECE_KEY}
        yield pa.record_batch(
            columns
            | {"anchor": hashes.view(np.int64), "first": first, "windows": counts}
        )


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Merge each piece's adjacent window runs that share an owner, and extract their bytes."""
    for batch in arrays.split_batches(batches, "data", _SORT_BYTES):
        rows = np.arange(len(batch)).repeat(batch["routes"].value_lengths().to_numpy())
        first, counts, owners = (
            field.to_numpy().astype(np.int64)
            for field in batch["routes"].flatten().flatten()
        )
        order = np.lexsort([first, rows])
        first = first[order]
        counts = counts[order]
        owners = owners[order]
        run_starts, _ = arrays.find_runs(
            rows,
            owners,
            first - arrays.counts_to_offsets(counts)[:-1],
            first // _EXCERPT_WINDOWS,
        )
        excerpts = _build_span_batch(
            batch,
            rows[run_starts],
            first[run_starts],
            np.add.reduceat(counts, run_starts) + size - 1,
        )
        yield excerpts.drop_columns("stop").append_column(
            "owner", pa.array(owners[run_starts])
        )


def _detect_duplicates(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Emit duplicate spans with null ``data``, and first occurrences in salted lanes with ``data`` for another pass."""
    for batch in _rebatch_by_lane(batches):
        data, offsets = arrays.to_byte_buffer(batch["data"])
        lane_offsets = arrays.counts_to_offsets(
            arrays.find_runs(batch["lane"].to_numpy())[1]
        )
        is_duplicate = _flag_repeated_windows(data, offsets, lane_offsets, size)
        salted_rows = np.flatnonzero(batch["split"].to_numpy(zero_copy_only=False))
        pending = arrays.concat_ranges(
            offsets[salted_rows], np.diff(offsets)[salted_rows] - size + 1
        )
        for windows, with_data in (np.flatnonzero(is_duplicate), False), (
            pending[~is_duplicate[pending]],
            True,
        ):
            run_starts, counts = arrays.find_consecutive_runs(windows)
            rows = np.searchsorted(offsets, windows[run_starts], "right") - 1
            yield _build_span_batch(
                batch,
                rows,
                windows[run_starts] - offsets[rows],
                counts + size - 1,
                with_data,
            )


def _flag_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, lane_offsets: np.ndarray, size: int
) -> np.ndarray:
    """Return a mask of the start positions of windows that also occur earlier in the same lane."""
    window_counts = np.diff(offsets) - size + 1
    mask = np.zeros(len(data), bool)
    mask[arrays.concat_ranges(offsets[:-1], window_counts)] = True
    suffixes = build_suffix_arrays(data, offsets, lane_offsets)
    suffixes = suffixes[mask[suffixes]]
    blocks = arrays.sliding_uint64(data)
    is_run_start = np.zeros(len(suffixes), bool)
    is_run_start[arrays.counts_to_offsets(window_counts)[lane_offsets[:-1]]] = True
    for shift in _uint64_read_offsets(size):
        values = blocks[shift:][suffixes]
        is_run_start[1:] |= values[1:] != values[:-1]
    mask[np.minimum.reduceat(suffixes, np.flatnonzero(is_run_start))] = False
    return mask


def _rebatch_by_lane(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup lane-sorted rows into batches of bounded size without splitting a lane across batches."""
    carryover = []
    for batch in arrays.split_batches(batches, "data", _SORT_BYTES):
        batch = pa.concat_batches([*carryover, batch])
        last_lane_start = arrays.find_runs(batch["lane"].to_numpy())[0][-1]
        carryover = [batch.slice(last_lane_start)]
        if last_lane_start:
            yield batch.slice(0, last_lane_start)
    yield from carryover


def _build_span_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    relative_starts: np.ndarray,
    sizes: np.ndarray,
    with_data: bool = True,
) -> pa.RecordBatch:
    """Build a batch of spans, converting row-relative offsets to document offsets."""
    data, offsets = arrays.to_byte_buffer(batch["data"])
    starts = batch["start"].to_numpy()[rows] + relative_starts
    span_data = (
        arrays.to_binary_array(data, offsets[rows] + relative_starts, sizes)
        if with_data
        else pa.nulls(len(rows), pa.binary())
    )
    keys = {name: batch[name].take(rows) for name in DOC_KEY}
    return pa.record_batch(
        keys | {"start": starts, "stop": starts + sizes, "data": span_data}
    )


def _uint64_read_offsets(length: int) -> list[int]:
    """Return the offsets of the 8-byte reads that cover exactly ``length`` bytes. The last read may overlap."""
    return [*range(0, length - 8, 8), length - 8]
