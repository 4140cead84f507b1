"""Detect near-duplicate embeddings using random-hyperplane locality-sensitive hashing (LSH).

Each pass computes a signature for every vector, one bit per random hyperplane, and sorts the vectors by it. Similar
vectors share long prefixes, so each is compared with a bounded window of its successors. The verified pairs from all
passes are merged into connected components (Charikar, "Similarity estimation techniques from rounding algorithms",
STOC 2002).

Vectors with the same prefix form a bucket (the ``run`` column). When vectors cluster in one direction, buckets can
exceed the window. The prefix length, and thus the number of passes, is therefore chosen from measured bucket sizes,
and buckets that are still oversized are compared in tiles. Two vectors that meet the threshold and share a prefix in
any pass always end up in the same component, regardless of how the other vectors are distributed.

A cluster of near duplicates can be larger than any window, so exact link counts are computed afterwards with a
tiled matrix multiplication within each component.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    posexplode,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from tillmark.llm.frames import with_position
from tillmark.llm.tiles import (
    EDGE_SCHEMA,
    find_edges_within_blocks,
    reduce_to_spanning_forest,
    with_link_counts,
)
from tillmark.llm.union_find import find_min_roots, with_root
from tillmark.operators.frames import join_skewed, union_all
from tillmark.operators.ranking import first_per_key
from tillmark.sources.scratch import materialize_with_shuffle_cleanup, short_lived

_SIGNATURE_BITS = 63
_WINDOWS_PER_CHUNK = 32
# Each pass shuffles a copy of the vectors, so limit the number of passes per shuffle.
_PASSES_PER_BATCH = 4
# Step between candidate prefix lengths, in bits.
_PREFIX_STEP = 4
# This many tiled comparisons cost about as much as processing one vector in one pass.
_CANDIDATES_PER_PASS = 512


def _min_prefix_bits(num_vectors: int, window: int) -> int:
    """Return the minimum prefix length at which uniformly distributed vectors average at most half a window per bucket."""
    return max(1, math.ceil(math.log2(max(1, 2 * num_vectors) / window)))


def estimate_num_passes(
    num_vectors: int,
    threshold: float,
    window: int,
    recall: float,
    prefix_bits: int | None = None,
) -> int:
    """Estimate the passes needed for a pair at the threshold to collide at least once with probability ``recall``.

    ``prefix_bits`` defaults to the prefix length needed for uniformly distributed vectors.
    """
    prefix_bits = prefix_bits or _min_prefix_bits(num_vectors, window)
    collision_prob = (1 - math.acos(threshold) / math.pi) ** prefix_bits
    return (
        1
        if collision_prob >= recall
        else math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
    )


def _normalise_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to an L2-normalised float64 matrix, scaling first to avoid overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_lsh_signatures(passes: range, seed: int) -> Column:
    """Compute one signature of ``vector`` per pass by packing the signs of its random projections into an integer."""

    @arrow_udf("array<bigint>")
    def hash_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            dims = pc.list_value_length(vectors).to_numpy()
            codes = np.zeros((len(vectors), len(passes)), np.int64)
            for dim in np.unique(dims):
                unit_vectors = _normalise_vectors(vectors.filter(dims == dim))
                for column, pass_id in enumerate(passes):
                    hyperplanes = np.random.default_rng(
                        [seed, pass_id]
                    ).standard_normal((dim, _SIGNATURE_BITS))
                    codes[dims == dim, column] = (unit_vectors @ hyperplanes > 0) @ (
                        1 << np.arange(_SIGNATURE_BITS)
                    )
            yield pa.array(list(codes), pa.list_(pa.int64()))

    return hash_vectors("vector")


def _compute_lsh_codes(vectors_df: DataFrame, passes: range, seed: int) -> DataFrame:
    codes_df = vectors_df.select(
        "id",
        "space",
        posexplode(_compute_lsh_signatures(passes, seed)).alias("pass", "code"),
    )
    return codes_df.withColumn("pass", col("pass") + passes.start)


def _choose_prefix_bits(
    trial_codes_df: DataFrame, passes_by_bits: dict[int, int], window: int
) -> int:
    """Choose the prefix length with the lowest combined pass and tile cost, estimated from the trial codes."""
    candidates_df = trial_codes_df.withColumn(
        "bits", explode(lit(list(passes_by_bits)))
    )
    bucket_sizes_df = candidates_df.groupBy(
        "bits", "pass", "space", expr(f"shiftright(code, {_SIGNATURE_BITS} - bits)")
    ).count()
    cost = expr(
        f"sum(count * (1 + if(count > {window + 1}, 1 + count / {_CANDIDATES_PER_PASS}, 0)))"
    )
    cost_by_bits = dict(bucket_sizes_df.groupBy("bits").agg(cost).collect())
    return min(
        passes_by_bits,
        key=lambda bits: passes_by_bits[bits] * cost_by_bits.get(bits, 0),
    )


def _find_window_edges(
    vectors_df: DataFrame, codes_df: DataFrame, threshold: float, window: int
) -> DataFrame:
    """Find edges with a sliding window over each pass's sorted codes, split into chunks that overlap by one window."""
    chunk_size = _WINDOWS_PER_CHUNK * window
    positions_df = with_position(codes_df, ["pass", "space"], ["code", "id"]).drop(
        "space", "code"
    )
    chunk_ids = expr(
        f"explode(sequence(greatest(position - {window}, 0) div {chunk_size}, position div {chunk_size}))"
    )

    def find_chunk_edges(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("position")
        unit_vectors = _normalise_vectors(chunk["vector"])
        is_similar = np.zeros((len(unit_vectors), window + 1), bool)
        for offset in range(1, min(window, len(unit_vectors) - 1) + 1):
            is_similar[:-offset, offset] = (
                np.einsum("ij,ij->i", unit_vectors[:-offset], unit_vectors[offset:])
                >= threshold
            )
        rows, offsets = np.nonzero(is_similar)
        return reduce_to_spanning_forest(chunk, rows, rows + offsets)

    chunks_df = positions_df.join(vectors_df.drop("digest"), "id").withColumn(
        "stretch", chunk_ids
    )
    edges_df = chunks_df.groupBy("pass", "space", "stretch").applyInArrow(
        find_chunk_edges, EDGE_SCHEMA
    )
    return edges_df.select("id", "linked_to").distinct()


def _get_oversized_run_blocks(
    codes_df: DataFrame, roots_df: DataFrame, prefix_bits: int, window: int
) -> DataFrame:
    """Return ``id`` and ``block`` rows so that every cross-component pair in an oversized bucket shares a block.

    A bucket's largest component needs no internal comparisons. It is split into parts and the remaining vectors are
    replicated to each part, so the cost of a large near-duplicate cluster is linear in its size.
    """
    buckets_df = codes_df.select(
        "id",
        xxhash64(
            "pass", "space", shiftright("code", _SIGNATURE_BITS - prefix_bits)
        ).alias("run"),
    )
    oversized_df = buckets_df.groupBy("run").count().filter(col("count") > window + 1)
    members_df = materialize_with_shuffle_cleanup(
        with_root(
            join_skewed(buckets_df, oversized_df, ["run"], "left_semi"), "id", roots_df
        )
    )

    component_sizes_df = members_df.groupBy("run", "root").count()
    bucket_stats_df = component_sizes_df.groupBy("run").agg(
        expr("max(struct(count, root)).root AS largest"),
        expr("sum(count) - max(count) AS rest"),
        expr(
            f"ceil(max(count) / greatest(sum(count) - max(count), {window})) AS parts"
        ),
    )
    part_ids = expr(
        "explode(if(root = largest, array(pmod(hash(id), parts)), sequence(0, parts - 1)))"
    )
    assignments_df = join_skewed(
        members_df, bucket_stats_df.filter("rest > 0"), ["run"]
    ).withColumn("part", part_ids)
    return assignments_df.select("id", xxhash64("run", "part").alias("block"))


def _find_exact_edges(
    vectors_df: DataFrame, blocks_df: DataFrame, threshold: float, slice_rows: int
) -> DataFrame:
    def compare(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        unit_vectors = _normalise_vectors(tile["vector"])
        return unit_vectors[left] @ unit_vectors[right].T >= threshold

    members_df = blocks_df.join(vectors_df.select("id", "copies", "vector"), "id")
    return find_edges_within_blocks(members_df, count("*") / slice_rows, compare)


def find_embedding_duplicates(
    embeddings: DataFrame,
    *,
    threshold: float = 0.98,
    within: str | None = None,
    key: str = "vec_id",
    vector: str = "embedding",
    window: int = 64,
    recall: float = 0.999,
    seed: int = 0,
    slice_rows: int = 512,
) -> DataFrame:
    """Cluster near duplicates by linking LSH candidates whose float64 cosine similarity is at least ``threshold``.

    Returns one row per vector with its integer ``key``, ``n_links`` (the number of directly linked vectors),
    ``component_id`` (the smallest key in its connected component) and ``kept`` (true for that smallest key). If
    ``within`` is set, only rows with the same non-null value in that column are compared. The number of passes grows
    with the size and density of the data to maintain ``recall`` for an isolated pair at the threshold.
    ``slice_rows`` does not affect the result.

    * Vectors that are null, empty, all zeros, or contain a null or non-finite element are never linked.
    * Vectors of different dimensions aren't compared. Exact duplicates are always linked.
    * Rows are deduplicated by key; if they differ, the one with the lowest digest is used.
    * Rows with a null key are dropped, and empty input produces an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and window >= 1):
        raise ValueError(
            "the threshold and the recall must be between 0 and 1, and the window at least 1"
        )
    label = col(within) if within else lit(0)
    input_df = embeddings.select(col(key).cast("bigint"), label, vector).toDF(
        "id", "label", "vector"
    )
    is_finite_sql = (
        "forall(vector, value -> coalesce(abs(value) < double('inf'), false))"
    )
    is_valid = expr(
        f"label IS NOT NULL AND {is_finite_sql} AND exists(vector, value -> value <> 0)"
    )
    digest = struct(
        *(
            xxhash64(lit(half), "label", "vector").alias(half)
            for half in ("high", "low")
        )
    )
    input_df = input_df.filter("id IS NOT NULL").withColumn(
        "digest", when(is_valid, digest)
    )

    digests_df = materialize_with_shuffle_cleanup(
        first_per_key(
            input_df.select("id", "digest"), ["id"], [asc_nulls_last("digest")]
        )
    )
    representatives_df = (
        digests_df.dropna()
        .groupBy("digest")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    distinct_df = input_df.join(representatives_df, ["id", "digest"]).dropDuplicates(
        ["id", "digest"]
    )
    distinct_df = distinct_df.withColumn(
        "space", concat_ws(" ", size("vector"), col("label").cast("string"))
    )

    with short_lived(embeddings.sparkSession) as materialize_temp:
        vectors_df = materialize_temp(distinct_df.drop("label"))
        max_space_size = (
            vectors_df.groupBy("space").count().agg(F.max("count")).first()[0] or 0
        )
        prefix_lengths = range(
            _min_prefix_bits(max_space_size, window), _SIGNATURE_BITS + 1, _PREFIX_STEP
        )
        passes_by_bits = {
            bits: estimate_num_passes(max_space_size, threshold, window, recall, bits)
            for bits in prefix_lengths
        }
        # The trial uses a different seed, so the prefix choice is independent of which pairs collide in the real passes.
        prefix_bits = _choose_prefix_bits(
            _compute_lsh_codes(vectors_df, range(_PASSES_PER_BATCH), seed + 1),
            passes_by_bits,
            window,
        )
        passes = range(passes_by_bits[prefix_bits])
        code_batches = [
            materialize_temp(
                _compute_lsh_codes(
                    vectors_df, passes[start : start + _PASSES_PER_BATCH], seed
                )
            )
            for start in passes[::_PASSES_PER_BATCH]
        ]
        window_edge_dfs = [
            materialize_temp(
                _find_window_edges(vectors_df, codes_df, threshold, window)
            )
            for codes_df in code_batches
        ]
        roots_df = find_min_roots(union_all(window_edge_dfs))

        block_dfs = (
            materialize_temp(
                _get_oversized_run_blocks(codes_df, roots_df, prefix_bits, window)
            )
            for codes_df in code_batches
        )
        tiled_edge_dfs = (
            _find_exact_edges(vectors_df, blocks_df, threshold, slice_rows)
            for blocks_df in block_dfs
            if not blocks_df.isEmpty()
        )
        if extra_edge_dfs := [
            materialize_temp(edges_df.select("id", "linked_to").distinct())
            for edges_df in tiled_edge_dfs
        ]:
            roots_df = find_min_roots(
                union_all([roots_df.toDF("id", "linked_to"), *extra_edge_dfs])
            )

        components_df = roots_df.union(roots_df.select("root", "root").distinct()).toDF(
            "id", "block"
        )
        link_counts_df = with_link_counts(
            vectors_df,
            _find_exact_edges(vectors_df, components_df, threshold, slice_rows),
        )
        clusters_df = materialize_with_shuffle_cleanup(
            with_root(link_counts_df, "id", roots_df).select(
                "digest", "root", "n_links"
            )
        )

    component_id = coalesce("root", "id")
    return join_skewed(digests_df, clusters_df, ["digest"], "left").select(
        col("id").alias(key),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
    )
