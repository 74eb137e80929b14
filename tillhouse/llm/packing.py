"""Pack tokenised documents into fixed-capacity training sequences with little padding and no unnecessary splits.

Pieces of equal length are interchangeable, so bin packing is planned on the length histogram, whose size is bounded
by the capacity. Spark then indexes the pieces of each length and joins them to the plan. The result is equivalent to
a single global packing, regardless of how the data is partitioned.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from copy import copy
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.llm.arrays import to_binary_array, split_batches, concat_ranges
from tillhouse.llm.documents import spare_name
from tillhouse.llm.memory import release_memory
from tillhouse.llm.tokens import Encoder
from tillhouse.sources.folders import materialize
from tillhouse.sources.tables import create_local_dataframe

ID_BYTES = 4
_CHUNK_BYTES = 4 << 20


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenise each row, append ``eos_id`` and return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds little-endian 32-bit integers. Only documents longer than ``capacity`` are split: the first piece
    holds the remainder and the rest are full. Null or empty text yields one piece containing only ``eos_id``.
    Duplicate rows in ``docs`` are preserved. Other columns are dropped.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(
        Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Copy the encoder so the worker holds the tokenizer and its word cache only for the duration of the task.
        encoder = copy(encoder_bc.value)
        for batch in split_batches(batches, "text", _CHUNK_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            doc_lengths = np.diff(offsets) + 1
            counts = -(-doc_lengths // capacity)
            row = np.arange(len(batch)).repeat(counts)
            piece = concat_ranges(np.zeros_like(counts), counts)
            stop = doc_lengths[row] - (counts[row] - 1 - piece) * capacity
            start = np.maximum(stop - capacity, 0)
            data = to_binary_array(
                ids.view(np.uint8),
                (offsets[row] + row + start) * ID_BYTES,
                (stop - start) * ID_BYTES,
            )
            columns = {
                "piece": piece.astype(np.int32),
                "start": start,
                "length": stop - start,
                "ids": data,
            }
            yield pa.record_batch({"doc_id": batch["doc_id"].take(row)} | columns)
        del encoder
        release_memory()

    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(make_valid_utf8("text"), lit("")).alias("text"),
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add a zero-based ``sequence_id`` and ``offset`` to ``pieces``, filling each sequence contiguously from 0.

    Only the ``length`` column is read, and it must be between 1 and ``capacity``. Pieces of equal length are assigned
    in input order. Empty input returns an empty result.
    """
    part_col, order_col, base_col, index_col, plan_col = map(
        spare_name, ("block", "arrival", "before", "number", "place")
    )
    temp_columns = {
        part_col: spark_partition_id(),
        order_col: monotonically_increasing_id(),
    }
    staged = materialize(pieces.drop("sequence_id", "offset").withColumns(temp_columns))
    counts = materialize(staged.groupBy("length", part_col).count())
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(counts.groupBy(valid_length).agg(F.sum("count")).collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    # Number rows within input partitions to avoid skew on the most frequent length, that of full pieces.
    base_index = F.sum("count").over(
        Window.partitionBy("length").orderBy(part_col)
    ) - col("count")
    local_index = (
        row_number().over(Window.partitionBy("length", part_col).orderBy(order_col)) - 1
    )
    # A shuffle hash join avoids a second sort of the pieces, which carry their token payloads.
    base_indices = counts.select("length", part_col, base_index.alias(base_col)).hint(
        "shuffle_hash"
    )
    indexed = staged.join(base_indices, ["length", part_col]).withColumn(
        index_col, col(base_col) + local_index
    )

    schema = ", ".join(f"{field} long" for field in Placement._fields)
    plan = create_local_dataframe(
        pieces.sparkSession, plan_packing(histogram, capacity), schema
    )
    plan = plan.select(struct("*").alias(plan_col))
    entry = col(plan_col)
    pos = col(index_col) - entry["first"]
    joined = indexed.join(
        broadcast(plan),
        (col("length") == entry["length"]) & (pos >= 0) & (pos < entry["pieces"]),
    )
    return joined.withColumns(
        {
            "sequence_id": entry["sequence"] + call_function("div", pos, entry["each"]),
            "offset": entry["offset"] + pos % entry["each"] * entry["length"],
        }
    ).drop(part_col, order_col, base_col, index_col, plan_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``length``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            "length",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


class Placement(NamedTuple):
    """Assignment of ``pieces`` equal-length pieces, from index ``first``, to consecutive sequences, ``each`` apiece."""

    length: int
    first: int
    pieces: int
    each: int
    sequence: int
    offset: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan from a length histogram. The plan's size depends on the capacity, not on the counts.

    A sequence fits at most two pieces longer than a third of the capacity. In descending length order, each of these
    is paired with the longest other piece that fits, which gives a maximum matching. The smaller pieces are then
    packed using best-fit decreasing.
    """
    plan = _PackingPlan(histogram, capacity)
    large_lengths = sorted(length for length in histogram if 3 * length > capacity)
    while large_lengths:
        length = large_lengths[-1]
        num_candidates = bisect_left(large_lengths, capacity - length + 1)
        if num_candidates == len(large_lengths) and plan.left[length] == 1:
            num_candidates -= 1
        pattern = Counter([length, *large_lengths[:num_candidates][-1:]])
        plan.open(
            min(
                plan.left[piece_length] // count
                for piece_length, count in pattern.items()
            ),
            pattern,
        )
        for piece_length in pattern:
            if not plan.left[piece_length]:
                large_lengths.remove(piece_length)
    for length in sorted(+plan.left, reverse=True):
        while plan.left[length]:
            plan.best_fit(length)
    return plan.placements


class _PackingPlan:
    """Mutable packing state. Sequences are stored as sorted runs of (free space, first sequence, sequence count)."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.histogram = histogram
        self.capacity = capacity
        self.left = Counter(histogram)
        self.placements = []
        self.gaps = []
        self.opened = 0

    def open(self, num_sequences: int, pattern: Mapping[int, int]) -> None:
        self._fill(self.capacity, self.opened, num_sequences, pattern)
        self.opened += num_sequences

    def best_fit(self, length: int) -> None:
        """Fill one run of sequences. A sequence remains the best fit for a length until that length no longer fits."""
        best_index = bisect_left(self.gaps, (length,))
        if best_index == len(self.gaps):
            per_sequence = min(self.capacity // length, self.left[length])
            self.open(self.left[length] // per_sequence, {length: per_sequence})
            return
        free, first_id, num_sequences = self.gaps.pop(best_index)
        per_sequence = min(free // length, self.left[length])
        num_used = min(num_sequences, self.left[length] // per_sequence)
        self._fill(free, first_id, num_used, {length: per_sequence})
        if num_used < num_sequences:
            insort(self.gaps, (free, first_id + num_used, num_sequences - num_used))

    def _fill(
        self, free: int, first_id: int, num_sequences: int, pattern: Mapping[int, int]
    ) -> None:
        for length, count in pattern.items():
            num_placed = self.histogram[length] - self.left[length]
            self.placements.append(
                Placement(
                    length,
                    num_placed,
                    num_sequences * count,
                    count,
                    first_id,
                    self.capacity - free,
                )
            )
            self.left[length] -= num_sequences * count
            free -= length * count
        insort(self.gaps, (free, first_id, num_sequences))
