"""Test sorted-projection embedding deduplication against the full cosine similarity matrix."""

import numpy as np

from tests.llm.corpus import reference_component_roots, with_conflicting_columns
from tests.support import assert_rows, make_df, collect_sorted_rows
from tillmark.llm.embedding_dedup import find_embedding_duplicates, estimate_num_passes

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_vectors_at_cosine(rng, vectors, cosine):
    """Return a random unit vector for each input vector, with exactly the given cosine similarity to it."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def make_embeddings_df(spark, vectors, labels):
    return make_df(
        spark,
        EMBEDDING_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )


def test_components_and_degrees_are_exact_for_clusters_larger_than_window(
    spark, many_tasks
):
    rng = np.random.default_rng(8)
    base_vectors = rng.normal(size=(300, 24))
    neighbors = [
        make_vectors_at_cosine(rng, base_vectors[:40], 0.995) * 3,
        make_vectors_at_cosine(rng, base_vectors[40:80], 0.9799),
    ]
    clusters = [
        make_vectors_at_cosine(rng, np.tile(base_vectors[100], (200, 1)), 0.991),
        np.tile(base_vectors[101], (100, 1)),
    ]
    vectors = rng.permutation(np.vstack([base_vectors, *neighbors, *clusters]))
    labels = rng.integers(2, size=len(vectors))

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    roots = reference_component_roots(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    result_df = find_embedding_duplicates(
        make_embeddings_df(spark, vectors, labels),
        within="label",
        window=8,
        slice_rows=30,
    )
    assert_rows(
        result_df,
        [
            (vec_id, int(adjacency[vec_id].sum()), root, root == vec_id)
            for vec_id, root in roots.items()
        ],
    )


def test_meets_target_recall_for_isolated_pairs_at_threshold(spark):
    rng = np.random.default_rng(9)
    base_vectors = rng.normal(size=(2000, 32))
    vectors = np.vstack(
        [base_vectors, make_vectors_at_cosine(rng, base_vectors, 0.98001)]
    )
    result_df = find_embedding_duplicates(
        make_embeddings_df(spark, vectors, np.zeros(len(vectors), int))
    )
    duplicates = collect_sorted_rows(
        result_df.filter("NOT kept"), "vec_id", "component_id"
    )
    assert (
        all(vec_id == root + 2000 for vec_id, root in duplicates)
        and len(duplicates) >= 0.995 * 2000
    )
    assert (
        estimate_num_passes(10**9, 0.98, 64, 0.999)
        > estimate_num_passes(4000, 0.98, 64, 0.999)
        > estimate_num_passes(10**9, 1, 64, 0.999)
    )


def test_finds_isolated_pairs_in_anisotropic_embeddings(spark):
    rng = np.random.default_rng(10)
    base_vectors = make_vectors_at_cosine(rng, np.ones((2500, 64)), 0.95**0.5)
    vectors = np.vstack(
        [base_vectors, make_vectors_at_cosine(rng, base_vectors, 0.981)]
    )
    result_df = find_embedding_duplicates(
        make_embeddings_df(spark, vectors, np.zeros(len(vectors), int))
    )
    roots = dict(collect_sorted_rows(result_df, "vec_id", "component_id"))
    expected_roots = reference_component_roots(
        range(len(vectors)), np.argwhere(vectors @ vectors.T >= 0.98).tolist()
    )
    assert all(
        expected_roots[vec_id] == expected_roots[root] for vec_id, root in roots.items()
    )
    assert (
        sum(roots[vec_id] == roots[vec_id + 2500] for vec_id in range(2500))
        >= 0.995 * 2500
    )


def test_invalid_vectors_and_null_labels_never_match(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    unmatched_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)
    ]
    unmatched_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    duplicate_rows = [
        (30, [1e300, 2e300], 1),
        (31, [1e-300, 2e-300], 1),
        (31, [1e-300, 2e-300], 1),
        (None, [1.0, 2.0], 1),
    ]
    result_df = find_embedding_duplicates(
        with_conflicting_columns(
            make_df(spark, EMBEDDING_SCHEMA, unmatched_rows + duplicate_rows)
        ),
        within="label",
    )
    assert_rows(
        result_df,
        [(vec_id, 0, vec_id, True) for vec_id, _, _ in unmatched_rows]
        + [(30, 1, 30, True), (31, 1, 30, False)],
    )
