"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration maps every node to a leader: the lowest-hash node among itself and its neighbours.
This shrinks the graph by a constant factor, so even a long chain takes a logarithmic number of
iterations, and fully contracted components drop out of later ones. Once the edge count is small
enough, a single task solves the remaining graph in memory, avoiding many small final iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from policyrisk.operators.joins import can_be_hot, salted_join
from policyrisk.sources.scratch import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` and its ``component``, given undirected edges ``(a, b)`` between bigint IDs.

    A component is identified by one of its nodes. Nodes with only self-loops are omitted.
    """
    return _contract(_simplify(edges_df), 0, edges_per_task).toDF("node", "component")


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node ID in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _solve_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(list(batches))
    assignments = find_local_components(edges["a"].to_numpy(), edges["b"].to_numpy())
    yield pa.record_batch(list(assignments), names=["node", "leader"])


def _contract(edges_df: DataFrame, iteration: int, edges_per_task: int) -> DataFrame:
    """Merge nodes into their leaders, solve the contracted graph, and propagate its component IDs back."""
    n_edges = edges_df.count()
    if n_edges == 0:
        return edges_df.limit(0)
    if n_edges <= edges_per_task:
        return materialize(
            edges_df.coalesce(1).mapInArrow(_solve_locally, "node long, leader long")
        )

    def relabel(df: DataFrame, columns: list[str], mapping_df: DataFrame) -> DataFrame:
        relabeled_df = df
        for column in columns:
            lookup_df = mapping_df.toDF(column, "_name")
            if can_be_hot(n_edges):
                relabeled_df = salted_join(
                    relabeled_df, lookup_df, [column], "left", census=df
                )
            else:
                relabeled_df = relabeled_df.join(lookup_df, column, "left")
            relabeled_df = relabeled_df.withColumn(
                column, coalesce("_name", column)
            ).select(df.columns)
        return relabeled_df

    leaders_df = materialize(_choose_leaders(edges_df, seed=iteration))
    components_df = _contract(
        _simplify(relabel(edges_df, ["a", "b"], leaders_df)),
        iteration + 1,
        edges_per_task,
    )
    components_df = relabel(leaders_df, ["leader"], components_df)
    return materialize(components_df) if can_be_hot(n_edges) else components_df


def _simplify(edges_df: DataFrame) -> DataFrame:
    canonical_df = edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_df.filter("a <> b").distinct())


def _choose_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    min_hash_node = when(xxhash64(lit(seed), "a") < xxhash64(lit(seed), "b"), col("a"))
    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("node"),
        min_hash_node.otherwise(col("b")).alias("leader"),
    )
    leader = min_by("leader", xxhash64(lit(seed), "leader"))
    return candidates_df.groupBy("node").agg(leader.alias("leader"))
