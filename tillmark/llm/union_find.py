"""Distributed union-find (connected components) using only DataFrame operations.

Each iteration attaches every node to its smallest neighbour, compresses paths by pointer jumping, and relabels
edge endpoints with their roots. Any two iterations at least halve the number of nodes that still have edges. Every
step is a partial aggregate or a join that Spark can split, so high-degree nodes and giant components cause no skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tillmark.operators.frames import join_skewed
from tillmark.sources.scratch import materialize_with_shuffle_cleanup


def _replace_with_parents(
    df: DataFrame, node_col: str, parents: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its parent, if any. ``moved`` flags the rows where a parent was found."""
    joined = join_skewed(
        df, parents.select("node", "root").toDF(node_col, "_parent"), [node_col], "left"
    )
    relabelled = joined.withColumns(
        {node_col: coalesce("_parent", node_col), "moved": col("_parent").isNotNull()}
    )
    return relabelled.drop("_parent")


def _compress_paths(parents: DataFrame) -> DataFrame:
    while True:
        parents = materialize_with_shuffle_cleanup(
            _replace_with_parents(
                _replace_with_parents(parents, "root", parents), "root", parents
            )
        )
        if parents.filter("moved").isEmpty():
            return parents


def find_min_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component. Root nodes are omitted.

    ``edges`` has two columns of the same orderable type. Duplicates, self-loops and edges to null are ignored.
    """
    edges = edges.toDF("one", "other").filter("one <> other")
    roots = None
    while not edges.isEmpty():
        edges_by_node = edges.groupBy(greatest("one", "other").alias("node"))
        parents = _compress_paths(
            edges_by_node.agg(F.min(least("one", "other")).alias("root"))
        )
        roots = (
            parents
            if roots is None
            else materialize_with_shuffle_cleanup(
                _replace_with_parents(roots, "root", parents).unionByName(parents)
            )
        )
        relabelled = _replace_with_parents(
            _replace_with_parents(edges, "one", parents), "other", parents
        )
        edges = materialize_with_shuffle_cleanup(
            relabelled.select("one", "other").filter("one <> other")
        )
    return edges.toDF("node", "root") if roots is None else roots.select("node", "root")


def with_root(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Add a ``root`` column from the result of ``find_min_roots``. An unmatched node is its own root."""
    return join_skewed(df, roots.toDF(node_col, "root"), [node_col], "left").withColumn(
        "root", coalesce("root", node_col)
    )
