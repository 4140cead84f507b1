"""Test target allocation and sampling for source mixing."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_rows, make_df, collect_sorted_rows
from tillmark.llm.mixing import mix, with_copies, word_count

SIZED_DOC_SCHEMA = "doc_id bigint, source string, words bigint"


def reference_allocation(sizes, weights, budget):
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        budget_per_weight = (budget - sum(capped.values())) / sum(
            uncapped_weights.values()
        )
        allocations = {
            source: budget_per_weight * weight
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in uncapped_weights
                if allocations[source] > 2 * sizes[source]
            }
        ):
            return capped | allocations
        capped |= newly_capped


def test_sampling_is_deterministic_and_within_one_document_of_each_target(
    spark, many_tasks
):
    rng = random.Random(14)
    sources = ["", "Z", "a", "hot", "é", "￿", "😀", None]
    doc_sources = rng.choices(sources, [1, 3, 5, 30, 2, 8, 4, 1], k=3000)
    rows = [
        (doc_id, source, int(rng.paretovariate(1.5) * 20) - 20)
        for doc_id, source in enumerate(doc_sources)
    ]
    rows += [(None, "a", None), (None, "a", 3), rows[0]]
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size or 0
    targets = reference_allocation(
        sizes, dict(zip(sources, [5, 2, 1] * 3)), 1.5 * sizes.total()
    )

    def collect_sampling_plan(docs, seed=0):
        plan_df = with_copies(docs, (5, 2, 1), col("words"), volume=1.5, seed=seed)
        return collect_sorted_rows(
            plan_df, "doc_id", "source", "size", "source_size", "copies", "target"
        )

    docs = with_conflicting_columns(make_df(spark, SIZED_DOC_SCHEMA, rows))
    plan_rows = collect_sampling_plan(docs)
    sampled_sizes = Counter()
    for _, source, size, source_size, copies, target in plan_rows:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert abs(copies - target / source_size) < 1 and copies <= 2
        sampled_sizes[source] += size * copies
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) < max(
            size or 0 for _, doc_source, size in rows if doc_source == source
        )
    assert len(plan_rows) == len(rows)
    assert (
        collect_sampling_plan(docs.repartition(7))
        == plan_rows
        != collect_sampling_plan(docs, seed=1)
    )


def test_mix_repeats_rows_unchanged_and_leaves_excess_budget_unused(spark):
    rows = [(1, "rare", 5), (2, None, 5), (3, "unlisted", 100), (4, "hollow", 0)]
    docs = with_conflicting_columns(make_df(spark, SIZED_DOC_SCHEMA, rows))
    mixed_df = mix(docs, {"rare": 1, None: 3, "hollow": 1}, col("words"))
    assert mixed_df.columns == docs.columns
    assert_rows(mixed_df.select("doc_id", "size"), [(1, "mine"), (2, "mine")] * 2)


def test_word_count_splits_on_ascii_whitespace(spark):
    expected_counts = {
        None: 0,
        "": 0,
        " \t\n\v\f\r": 0,
        " a b\nc ": 2,
        "x" * 100_000: 1,
        "x " * 100_000: 100_000,
    }
    assert_rows(
        documents(spark, expected_counts).select("doc_id", word_count("text")),
        enumerate(expected_counts.values()),
    )
