"""Connected components for graphs of any size, using iterative randomised contraction.

In each iteration, tasks find the local components in their partition of the edges, every node is merged
into the lowest-hash node in any of its local components, and the edges are relabelled accordingly. The hash
(the ``luck`` column) is reseeded each iteration, so any graph loses a constant fraction of its nodes each time
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020). Work is partitioned
by edge rather than by node, so high-degree nodes do not cause skew.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from tillmark.operators.frames import join_skewed
from tillmark.sources.scratch import materialize

# Each task holds its edges in memory; this amounts to a few tens of megabytes.
EDGES_PER_TASK = 250_000


def build_edges_by_shared_value(
    df: DataFrame, node_column: str, keys: Sequence[str]
) -> DataFrame:
    """Build edges (``src``, ``dst``) that connect all nodes sharing the same non-null ``keys``.

    Each node is linked to the smallest node in its group, so n nodes produce n - 1 edges rather than all pairs.
    """
    hubs = df.groupBy(*keys).agg(
        F.min(node_column).alias("src"), F.max(node_column).alias("_highest")
    )
    edges = join_skewed(
        df.select(*keys, col(node_column).alias("dst")),
        hubs.where("src < _highest"),
        keys,
    )
    return edges.where("src < dst").select("src", "dst").distinct()


def _merge_neighbours(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Run one contraction step, returning a ``root`` for each ``node`` in ``edges``."""

    def find_local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not (batches := list(batches)):
            return
        pdf = pd.concat(batches)
        endpoints = pd.DataFrame(
            {
                "node": np.append(pdf["src"], pdf["dst"]),
                "luck": np.append(pdf["src_luck"], pdf["dst_luck"]),
            }
        )
        nodes = endpoints.drop_duplicates("node").sort_values("luck", ignore_index=True)
        src, dst = pd.Index(nodes["node"]).get_indexer(endpoints["node"]).reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root[root] != root).any():
                root = root[root]
        yield nodes.assign(
            root=nodes["node"].to_numpy()[root], luck=nodes["luck"].to_numpy()[root]
        )

    node_type = dict(edges.dtypes)["src"]
    # Nodes with close ids tend to be neighbours, so range partitioning helps keep components within one task.
    partitioned = edges.repartitionByRange(num_partitions, "src", "dst").selectExpr(
        "*", f"xxhash64({seed}, src) AS src_luck", f"xxhash64({seed}, dst) AS dst_luck"
    )
    local_roots = partitioned.mapInPandas(
        find_local_roots, f"node {node_type}, luck bigint, root {node_type}"
    )
    return local_roots.groupBy("node").agg(expr("min(struct(luck, root)).root AS root"))


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = edges.join(roots.toDF(endpoint, f"{endpoint}_root"), endpoint)
    cross_edges = edges.where("src_root <> dst_root")
    return cross_edges.selectExpr(
        "least(src_root, dst_root) AS src", "greatest(src_root, dst_root) AS dst"
    )


def find_component_roots(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in ``edges`` to a ``root``, the representative node of its connected component."""
    root_mappings = []
    while True:
        edges = materialize(edges)
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        root_mappings.append(
            materialize(
                _merge_neighbours(edges, num_partitions, seed=len(root_mappings))
            )
        )
        if num_partitions == 1:
            break
        edges = _contract_edges(edges, root_mappings[-1]).distinct()

    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        resolved = mapping.join(roots.toDF("root", "final_root"), "root", "left")
        roots = materialize(
            resolved.selectExpr("node", "coalesce(final_root, root) AS root")
        )
    return roots


def with_component_aggregates(
    nodes: DataFrame,
    node_column: str,
    edges: DataFrame,
    *aggregates: Column,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add per-component aggregates to each row of ``nodes``. An isolated node forms its own component."""
    roots = find_component_roots(edges, edges_per_task).toDF(node_column, "_root")
    with_roots = nodes.join(roots, node_column, "left").withColumn(
        "_root", coalesce("_root", node_column)
    )
    return join_skewed(
        with_roots, with_roots.groupBy("_root").agg(*aggregates), ["_root"]
    ).drop("_root")
