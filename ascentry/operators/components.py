"""Connected components of a graph given as a DataFrame of edges."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, xxhash64

from ascentry.sources.scratch import materialize

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``node`` and ``component`` for each node linked to another by an edge ``(a, b)``.

    Uses iterative graph contraction. Tasks run union-find on bounded chunks of edges, each node
    is mapped to its lowest-ranked root across chunks, and the edges are rewritten between roots.
    Ranks are rehashed on every iteration, so even a long chain shrinks by a constant fraction
    each time. A component's ID is the ID of one of its nodes.
    """
    edges = materialize(edges.where("a != b"))
    root_mappings = []
    while not root_mappings or not edges.isEmpty():
        roots = materialize(
            _find_local_roots(edges, len(root_mappings), edges_per_chunk)
        )
        root_mappings.append(roots)
        edges = materialize(
            edges.join(roots.toDF("a", "leader_a"), "a")
            .join(roots.toDF("b", "leader_b"), "b")
            .where("leader_a != leader_b")
            .selectExpr(
                "least(leader_a, leader_b) as a", "greatest(leader_a, leader_b) as b"
            )
            .distinct()
        )
    components = root_mappings.pop().toDF("node", "component")
    for roots in reversed(root_mappings):
        joined = roots.join(components.toDF("leader", "component"), "leader", "left")
        components = materialize(
            joined.selectExpr("node", "coalesce(component, leader) as component")
        )
    return components


def _find_local_roots(
    edges: DataFrame, iteration: int, edges_per_chunk: int
) -> DataFrame:
    """Map each ``node`` to its lowest-ranked root (``leader``) across all chunks of edges."""

    def union_find(chunk: pd.DataFrame) -> pd.DataFrame:
        endpoints = pd.concat([chunk.a, chunk.b], ignore_index=True)
        rank_order = np.argsort(np.concatenate([chunk.rank_a, chunk.rank_b]))
        nodes = pd.Index(endpoints.iloc[rank_order].unique())
        edge_indices = nodes.get_indexer(endpoints).reshape(2, -1)
        parent = np.arange(len(nodes))
        while ((roots := parent[edge_indices])[0] != roots[1]).any():
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
        return pd.DataFrame({"node": nodes, "leader": nodes[parent]})

    def union_find_in_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_chunk:
                yield union_find(pd.concat(buffer))
                buffer = []
        if buffer:
            yield union_find(pd.concat(buffer))

    node_type = edges.schema["a"].dataType.simpleString()
    # The rebalance hint co-locates each node's edges but still splits skewed partitions.
    return (
        edges.selectExpr("inline(array(struct(a, b), struct(b as a, a as b)))")
        .hint("rebalance", "a")
        .withColumns(
            {
                f"rank_{endpoint}": xxhash64(endpoint, lit(iteration))
                for endpoint in "ab"
            }
        )
        .mapInPandas(union_find_in_chunks, f"node {node_type}, leader {node_type}")
        .groupBy("node")
        .agg(min_by("leader", xxhash64("leader", lit(iteration))).alias("leader"))
    )
