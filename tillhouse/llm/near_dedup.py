"""Group near-duplicate documents using MinHash LSH candidates, Bayesian pruning and exact verification.

To avoid work that is quadratic in the size of a bucket (the texts that match on one band), there are two phases:

1. Compare every member with the bucket's most central member. This connects a group of duplicates in linear time.
2. Search buckets that still span multiple components for remaining edges. Members that share too few shingles with
   other components to match are filtered out, which is exact and eliminates buckets caused by a common passage. The
   rest are compared across components, in tiles of bounded size that emit one edge per component merge.
"""

from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import split_batches
from tillhouse.llm.components import connected_components, relabel
from tillhouse.llm.documents import (
    DOC_KEY,
    DOC_KEY_FIELDS,
    NULL_ID_RANK,
    attach,
    select_keyed_text,
    filter_by_keys,
)
from tillhouse.llm.minhash import HASH_BYTES, MinHash
from tillhouse.operators.partitioning import repartition_for_parallelism
from tillhouse.sources.folders import materialize

_CHUNK_BYTES = 1 << 20
_SHINGLES_PER_ROW = 1000
_PAIR_SCHEMA = "left long, right long"


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_rows: int = 256
) -> DataFrame:
    """Group near duplicates, adding ``n_shingles``, ``component_id`` and ``kept`` to ``docs``.

    Texts are split on ASCII whitespace with A to Z lowercased, and a text shorter than a shingle counts as one.
    Similar texts share an edge, and ``component_id`` is the smallest id in a document's connected component, including
    its own. ``kept`` flags the rows with that id, so duplicates of a kept row are all kept. A text without words has
    no edges. A row with a null id is kept only if every id in its group is null.
    """
    component_id = nullif("lowest", lit(NULL_ID_RANK)).alias("component_id")
    results = _find_duplicate_groups(docs, minhash, tile_rows).select(
        *DOC_KEY, col("size").alias("n_shingles"), component_id
    )
    return attach(docs, results).withColumn(
        "kept", col("doc_id").eqNullSafe(col("component_id"))
    )


def keep_first_of_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_rows: int = 256
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` flags as kept, deduplicated and with only the input columns."""
    return filter_by_keys(
        docs,
        _find_duplicate_groups(docs, minhash, tile_rows).filter(
            col("rank") == col("lowest")
        ),
    )


def _find_duplicate_groups(
    docs: DataFrame, minhash: MinHash, tile_rows: int
) -> DataFrame:
    """Return each document's key, its shingle set ``size`` and the ``lowest`` rank in its group.

    Aggregates are materialized before they are joined back, so adaptive query execution can split skewed join keys.
    """
    sketches = materialize(_compute_sketches(docs, minhash))
    shingle_sets = materialize(_deduplicate_shingle_sets(sketches))
    members = materialize(_assign_lsh_buckets(shingle_sets, minhash))
    candidates = shingle_sets.join(members.select("node").distinct(), "node").join(
        select_keyed_text(docs), DOC_KEY
    )
    candidates = candidates.withColumn(
        "text", col("text").cast("binary")
    ).dropDuplicates(DOC_KEY)
    candidates = materialize(candidates.select("node", "signature", "text"))

    initial_labels = connected_components(
        _verify_pairs(
            _prune_pairs(_star_pairs(members), candidates, minhash), candidates, minhash
        )
    )
    eligible_members = _filter_by_overlap(
        _filter_unresolved_buckets(members, initial_labels), candidates, minhash
    )
    cross_component_edges = _find_links_by_tile(
        eligible_members, candidates, minhash, tile_rows
    )
    labels = connected_components(
        cross_component_edges.union(initial_labels.select("node", "component"))
    )

    labelled_sets = shingle_sets.select(
        "set_id", "rank", col("node").alias("component")
    )
    labelled_sets = materialize(relabel(labelled_sets, "component", labels))
    min_ranks = materialize(
        labelled_sets.groupBy("component").agg(F.min("rank").alias("lowest"))
    )
    groups = labelled_sets.join(min_ranks, "component").select("set_id", "lowest")
    results = sketches.drop("signature").distinct().join(groups, "set_id", "left")
    return results.select(*DOC_KEY, "size", coalesce("lowest", "rank").alias("lowest"))


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _CHUNK_BYTES):
            yield pa.record_batch(
                {name: batch[name] for name in DOC_KEY} | minhash.sketch(batch["text"])
            )

    return select_keyed_text(docs).mapInArrow(
        sketch, f"{DOC_KEY_FIELDS}, set_id binary, size long, signature binary"
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Collapse exact duplicates into one node id per non-empty shingle set, keeping the smallest document key."""
    first_doc = F.min(struct(*DOC_KEY, "size", "signature")).alias("first")
    shingle_sets = sketches.filter(col("size") > 0).groupBy("set_id").agg(first_doc)
    return shingle_sets.select(
        monotonically_increasing_id().alias("node"), "set_id", "first.*"
    )


def _assign_lsh_buckets(shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign nodes to LSH buckets and drop singleton buckets. A node's centrality is the total size of its buckets.

    A bucket id is a hash of the band's values, encoded so that ``bucket % minhash.bands`` is the band index.
    """
    band_bytes = minhash.band_size * HASH_BYTES
    n_bands = minhash.bands
    hash_exprs = [
        f"shiftrightunsigned(xxhash64(substring(signature, {b * band_bytes + 1}, {band_bytes})), 2)"
        for b in range(n_bands)
    ]
    bucket_ids = [
        expr(f"{hash_expr} DIV {n_bands} * {n_bands} + {band}")
        for band, hash_expr in enumerate(hash_exprs)
    ]
    members = shingle_sets.select(
        "node", "size", explode(array(*bucket_ids)).alias("bucket")
    )
    bucket_sizes = materialize(
        members.groupBy("bucket")
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") > 1)
    )
    return members.join(bucket_sizes, "bucket").withColumn(
        "centrality", F.sum("crowd").over(Window.partitionBy("node"))
    )


def _star_pairs(members: DataFrame) -> DataFrame:
    centres = materialize(
        members.groupBy("bucket").agg(
            F.max(struct("centrality", "node"))["node"].alias("right")
        )
    )
    pairs = members.select("bucket", col("node").alias("left")).join(centres, "bucket")
    return pairs.filter(col("left") != col("right")).select("left", "right").distinct()


def _join_pair_column(
    pairs: DataFrame, candidates: DataFrame, column: str
) -> DataFrame:
    """Join ``column`` from ``candidates`` to both sides of each pair, as ``left_<column>`` and ``right_<column>``."""
    for side in ("left", "right"):
        pairs = pairs.join(
            candidates.select(
                col("node").alias(side), col(column).alias(f"{side}_{column}")
            ),
            side,
        )
    return pairs


def _prune_pairs(
    pairs: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = pa.concat_arrays(
                [batch["left_signature"], batch["right_signature"]]
            )
            indices = np.arange(len(batch))
            yield batch.select(["left", "right"]).take(
                minhash.survivors(signatures, indices, indices + len(batch))
            )

    return _join_pair_column(pairs, candidates, "signature").mapInArrow(
        prune, _PAIR_SCHEMA
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=2)(minhash.shingles)
        for batch in split_batches(batches, "left_text", _CHUNK_BYTES):
            shingles_per_side = (
                map(get_shingles, batch[side].to_pylist())
                for side in ("left_text", "right_text")
            )
            yield batch.select(["left", "right"]).filter(
                list(map(minhash.are_similar, *shingles_per_side))
            )

    return _join_pair_column(pairs, candidates, "text").mapInArrow(verify, _PAIR_SCHEMA)


def _filter_unresolved_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the members of buckets that still have untested cross-component pairs."""
    labelled_members = members.filter(col("crowd") > 2).select(
        "bucket", "node", "size", col("node").alias("component")
    )
    labelled_members = materialize(relabel(labelled_members, "component", labels))
    return materialize(
        labelled_members.join(
            _summarize_mixed_buckets(labelled_members).select("bucket", "smallest"),
            "bucket",
        )
    )


def _summarize_mixed_buckets(members: DataFrame) -> DataFrame:
    """Return the total load, minimum set size and largest component (with its load) of each multi-component bucket.

    A member's load is ``ceil(size / _SHINGLES_PER_ROW)``, so long texts count as multiple rows.
    """
    load = F.sum(ceil(col("size") / _SHINGLES_PER_ROW)).alias("load")
    component_stats = members.groupBy("bucket", "component").agg(
        load, F.min("size").alias("size")
    )
    largest = F.max(struct("load", "component")).alias("largest")
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.sum("load").alias("load"), F.min("size").alias("smallest"), largest
    )
    return materialize(bucket_stats.filter(col("load") > col("largest.load")))


def _filter_by_overlap(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep members whose ``overlap`` (number of shingles shared with other components) is large enough for a match."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _CHUNK_BYTES):
            shingle_sets = minhash.hashed_sets(batch["text"])
            repeated_nodes = batch.select(["node", "component"]).take(
                np.arange(len(shingle_sets)).repeat([len(s) for s in shingle_sets])
            )
            yield repeated_nodes.append_column(
                "shingle", pa.array(np.concatenate(shingle_sets).view(np.int64))
            )

    texts = (
        members.select("node", "component")
        .distinct()
        .join(candidates.select("node", "text"), "node")
    )
    shingles = materialize(texts).mapInArrow(
        explode_shingles, "node long, component long, shingle long"
    )
    shared_shingles = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("crosses")
    )
    shared_shingles = materialize(shared_shingles.filter("crosses").select("shingle"))
    overlaps = (
        shingles.join(shared_shingles, "shingle")
        .groupBy("node")
        .agg(count("*").alias("overlap"))
    )
    best_case_match_size = greatest("smallest", "overlap")
    return members.join(overlaps, "node").filter(
        minhash.is_enough(col("overlap"), col("size"), best_case_match_size)
    )


def _find_links_by_tile(
    members: DataFrame, candidates: DataFrame, minhash: MinHash, tile_rows: int
) -> DataFrame:
    """Compare members outside a bucket's largest component (the probes) with all members of other components."""

    def assign_tiles(
        df: DataFrame, own_load: Column, other_load: Column, is_probe: bool
    ) -> DataFrame:
        own_block = pmod(xxhash64("node"), ceil(own_load / tile_rows))
        df = df.withColumn(
            "block", explode(sequence(lit(0), ceil(other_load / tile_rows) - 1))
        )
        tile = (
            array("bucket", own_block, "block")
            if is_probe
            else array("bucket", "block", own_block)
        )
        columns = ["node", "component", "size", "overlap", "outside"]
        return df.select(tile.alias("tile"), lit(is_probe).alias("probe"), *columns)

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_tile_pairs(tile, minhash)

    members = materialize(members.drop("smallest"))
    members_with_stats = members.join(_summarize_mixed_buckets(members), "bucket")
    members_with_stats = members_with_stats.withColumn(
        "outside", col("component") != col("largest.component")
    )
    total_load = col("load")
    probe_load = col("load") - col("largest.load")
    tiles = assign_tiles(
        members_with_stats.filter("outside"), probe_load, total_load, True
    ).union(assign_tiles(members_with_stats, total_load, probe_load, False))
    return (
        repartition_for_parallelism(tiles.join(candidates, "node"), ["tile"])
        .groupBy("tile")
        .applyInArrow(verify_tile, _PAIR_SCHEMA)
    )


def _verify_tile_pairs(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Verify the pairs that pass pruning, skipping those whose components were already merged within this tile."""
    columns = ("node", "component", "size", "overlap", "outside", "probe")
    node, component, size, overlap, outside_largest, is_probe = (
        tile[name].to_numpy().copy() for name in columns
    )
    left, right = np.flatnonzero(is_probe)[:, None], np.flatnonzero(~is_probe)[None, :]
    candidate_mask = (component[left] != component[right]) & (
        ~outside_largest[right] | (node[left] < node[right])
    )
    candidate_mask &= minhash.is_enough(
        np.minimum(overlap[left], overlap[right]), size[left], size[right]
    )
    left, right = (
        side.ravel()[index]
        for side, index in zip((left, right), candidate_mask.nonzero())
    )
    signatures = tile["signature"].combine_chunks()
    pair_indices = minhash.survivors(signatures, left, right)
    # A pair appears in every band it matches on, so verify it only in the first.
    band = tile["tile"][0].as_py()[0] % minhash.bands
    pair_indices = pair_indices[
        minhash.first_shared_band(signatures, left[pair_indices], right[pair_indices])
        == band
    ]

    get_shingles = cache(lambda row: minhash.shingles(tile["text"][row].as_py()))
    edges = []
    for left_row, right_row in zip(
        left[pair_indices].tolist(), right[pair_indices].tolist()
    ):
        if component[left_row] != component[right_row] and minhash.are_similar(
            get_shingles(left_row), get_shingles(right_row)
        ):
            component[component == component[left_row]] = component[right_row]
            edges.append((left_row, right_row))
    return pa.table(
        list(node[np.array(edges, int).reshape(-1, 2).T]), ["left", "right"]
    )
