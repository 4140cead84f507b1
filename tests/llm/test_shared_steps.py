"""Tests for union-find, distributed row numbering and logistic regression."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import reference_component_roots
from tests.support import assert_rows, make_df, collect_sorted_rows
from tillmark.llm import logistic
from tillmark.llm.frames import bounded_sample, deduplicate_labels, with_position
from tillmark.llm.union_find import find_min_roots


def test_union_find_handles_long_paths_hubs_and_degenerate_edges(spark):
    rng = random.Random(1)
    shuffled = rng.sample(range(100, 160), 60)
    edges = [
        *zip(range(30), range(1, 31)),
        *zip(shuffled, shuffled[1:]),
        *((leaf, 999) for leaf in range(900, 930)),
    ]
    expected = reference_component_roots(
        {node for edge in edges for node in edge}, edges
    )
    actual = find_min_roots(
        make_df(
            spark,
            "a bigint, b bigint",
            [*edges, edges[0], (7, 7), (5000, 5000), (3, None)],
        )
    )
    assert_rows(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )


def test_positions_are_contiguous_when_group_spans_many_partitions(spark, many_tasks):
    rows = [("hot" if i % 3 else None, i // 2) for i in range(300)]
    numbered = with_position(
        make_df(spark, "kind string, value int", rows), ["kind"], ["value"]
    )
    groups = (sorted(row for row in rows if row[0] == kind) for kind in ("hot", None))
    assert_rows(
        numbered,
        [(*row, position) for group in groups for position, row in enumerate(group)],
    )


def test_deduplicate_labels_drops_null_and_conflicting_labels(spark):
    labels = make_df(
        spark,
        "doc_id bigint, toxic int",
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 0)],
    )
    assert_rows(deduplicate_labels(labels, "doc_id", "toxic"), [(1, 1), (4, 0)])


def test_logistic_fit_recovers_odds_from_counts_and_stays_finite():
    features = np.array([[0.0], [0.0], [1.0], [1.0]])
    labels = np.array([0, 1, 0, 1])
    model = logistic.fit(features, labels, np.array([9000.0, 1000, 2000, 8000]))
    assert np.exp(model.of_rows(features[1:3])) == pytest.approx([1 / 9, 4], rel=0.01)
    assert (
        0
        < logistic.fit(features[1:3], np.array([0, 1]), np.array([1e9, 1e9])).slopes[0]
        < 100
    )
    assert logistic.fit(np.zeros((0, 1)), np.zeros(0)) == logistic.LogisticModel(
        0.0, (0.0,)
    )


def test_bounded_sample_downsamples_large_strata_and_preserves_small_strata(spark):
    df = spark.range(20_000).withColumn("kind", col("id") < 50)
    sample_counts = dict(
        collect_sorted_rows(
            bounded_sample(df, ["kind"], lit(1), 1000, seed=0).groupBy("kind").count()
        )
    )
    assert sample_counts[True] == 50 and 900 < sample_counts[False] < 1100
