"""Pairwise comparison within blocks of any size, using matrix products tiled to fit in a single task.

Pairs exist only as entries in a tile's product matrix. Each tile emits one row per matched member, with its
neighbour count in that tile and a single edge that preserves connectivity.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr

from tillmark.operators.frames import join_skewed

EDGE_SCHEMA = "id bigint, linked_to bigint, partners bigint"

# Takes a tile and its left and right row indices, and returns a boolean matrix of matching pairs.
CompareFn = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


def reduce_to_spanning_forest(
    members: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Reduce the edges between rows ``left[i]`` and ``right[i]`` to a spanning forest with schema ``EDGE_SCHEMA``."""
    ids = members["id"].to_numpy()
    copies = members["copies"].to_numpy()
    degrees = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    root = np.arange(len(ids))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    min_ids = ids.copy()
    np.minimum.at(min_ids, root, ids)
    forest = pa.table(
        {"id": ids, "linked_to": min_ids[root], "partners": degrees.astype(np.int64)}
    )
    return forest.filter(degrees > 0)


def find_edges_within_blocks(
    members: DataFrame, num_slices: Column, compare: CompareFn
) -> DataFrame:
    """Return the edges within each block as ``EDGE_SCHEMA`` rows, comparing every pair in exactly one tile.

    ``members`` has columns ``block``, ``id`` and ``copies``, the number of rows that the member represents.
    ``num_slices`` is an aggregate expression for the number of slices per block; a tile is a pair of slices.
    """
    slice_counts = members.groupBy("block").agg(ceil(num_slices).alias("slices"))
    sliced = join_skewed(members, slice_counts, ["block"]).withColumn(
        "slice", expr("pmod(xxhash64(id), slices)")
    )
    replicated = sliced.withColumn("opposite", expr("explode(sequence(0, slices - 1))"))
    tiled = replicated.withColumn(
        "tile", expr("least(slice, opposite) * slices + greatest(slice, opposite)")
    )

    def find_tile_edges(key: tuple, tile: pa.Table) -> pa.Table:
        left_slice, right_slice = divmod(key[1].as_py(), tile["slices"][0].as_py())
        left, right = (
            np.flatnonzero(tile["slice"].to_numpy() == slice_id)
            for slice_id in (left_slice, right_slice)
        )
        matches = compare(tile, left, right)
        rows, columns = np.nonzero(
            np.triu(matches, 1) if left_slice == right_slice else matches
        )
        return reduce_to_spanning_forest(tile, left[rows], right[columns])

    return (
        tiled.drop("opposite")
        .groupBy("block", "tile")
        .applyInArrow(find_tile_edges, EDGE_SCHEMA)
    )


def with_link_counts(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``n_links``: the member's own duplicates (``copies - 1``) plus the rows that its neighbours represent."""
    degrees = edges.groupBy("id").agg(F.sum("partners").alias("partners"))
    joined = members.join(degrees, "id", "left").withColumn(
        "n_links", expr("copies - 1 + coalesce(partners, 0)")
    )
    return joined.drop("partners")
