"""Connected components by iterative graph contraction (based on Kiveris et al. 2014)."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, explode, sort_array

from tillhouse.llm.arrays import mix64
from tillhouse.sources.folders import materialize


def connected_components(
    edges_df: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Return ``node`` and ``component`` for each node in the edge list (``left``, ``right``).

    Each component is identified by one of its nodes. In each iteration, every task contracts bounded chunks of edges
    to their roots, using a new pseudorandom node ordering. If a node has several roots, they are connected by edges
    in the next iteration. The edge count never grows, and a node has at most one root per chunk, regardless of its
    degree.
    """
    edges_df = materialize(edges_df.select("left", "right"))
    labels_by_step = []
    while (num_edges := edges_df.count()) or not labels_by_step:
        contract = partial(
            _contract_edges, step=len(labels_by_step), limit=edges_per_task
        )
        local_roots_df = edges_df.coalesce(num_edges // edges_per_task + 1).mapInArrow(
            contract, "node long, root long"
        )
        roots_df = materialize(
            local_roots_df.groupBy("node").agg(
                sort_array(collect_set("root")).alias("roots")
            )
        )
        labels_by_step.append(
            roots_df.select("node", col("roots")[0].alias("component"))
        )
        edges_df = roots_df.select(
            col("roots")[0].alias("left"), explode("roots").alias("right")
        )
        edges_df = edges_df.filter(col("left") != col("right"))
    labels_df = reduce(
        lambda acc, step_df: relabel(step_df, "component", acc),
        reversed(labels_by_step),
    )
    return materialize(labels_df) if len(labels_by_step) > 1 else labels_df


def relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their component IDs. Nodes without a label keep their own ID."""
    lookup_df = labels_df.select(
        col("node").alias(column), col("component").alias("label")
    )
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, coalesce("label", column))
        .drop("label")
    )


def _contract_edges(
    batches: Iterator[pa.RecordBatch], step: int, limit: int
) -> Iterator[pa.RecordBatch]:
    edge_buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        edge_buffer = np.hstack(
            [edge_buffer, [batch["left"].to_numpy(), batch["right"].to_numpy()]]
        )
        while edge_buffer.shape[1] >= limit:
            yield _find_roots(edge_buffer[:, :limit], step)
            edge_buffer = edge_buffer[:, limit:]
    yield _find_roots(edge_buffer, step)


def _find_roots(edges: np.ndarray, step: int) -> pa.RecordBatch:
    """Map each node in ``edges`` to its root: the first node of its component in a hash order seeded by ``step``."""
    nodes, inverse_indices = np.unique_inverse(edges)
    order = mix64(mix64(nodes.view(np.uint64)) + np.uint64(step)).argsort()
    edges = order.argsort()[inverse_indices]
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        edges = parent[edges[:, parent[edges[0]] != parent[edges[1]]]]
    return pa.record_batch({"node": nodes[order], "root": nodes[order[parent]]})
