"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_near_duplicate,
    generate_text,
    run_reference_sql,
    reference_component_roots,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, collect_sorted_rows
from tillmark.llm import ngram_jaccard, queries
from tillmark.llm.ngram_jaccard import drop_near_duplicates, jaccard_join


def brute_force_jaccard(texts, n, threshold):
    ngram_sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        ngram_sets.append(
            {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} - {()}
        )
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(ngram_sets), 2)
        if left
        and len(left & right)
        >= Fraction(str(threshold)) * (len(left) + len(right) - len(left & right))
    ]
    roots = reference_component_roots(range(len(texts)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (i, len(ngrams), roots[i], degrees[i]) for i, ngrams in enumerate(ngram_sets)
    ]


def generate_edge_case_texts():
    rng = random.Random(2)
    texts = [
        None,
        "",
        " \n\t",
        None,
        "One",
        "one ",
        "one two",
        "ONE\vtwo",
        "Élan",
        "élan",
        "a b",
        "a b",
    ]
    texts += ["ha " * 7, "ha " * 700]
    for length in (8, 12, 25, 40, 60, 90, 140, 300):
        original = generate_text(rng, length)
        texts += [
            make_near_duplicate(rng, original, rng.randint(0, 4)) for _ in range(9)
        ]
        texts += [
            f"{original} {generate_text(rng, length // divisor)}" for divisor in (5, 10)
        ]
    passage, long_text, mutated_text = (
        generate_text(rng, 80),
        generate_text(rng, 30_000),
        generate_text(rng, 100),
    )
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 25))}" for _ in range(50)]
    texts += [
        long_text,
        make_near_duplicate(rng, long_text, 300),
        make_near_duplicate(rng, long_text, 4000),
    ]
    texts += [
        mutated_text := make_near_duplicate(rng, mutated_text, 1) for _ in range(25)
    ]
    texts += [passage] * 90
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("n", "threshold", "slice_rows"), [(3, 0.9, 256), (5, 0.8, 7), (1, 0.5, 40)]
)
def test_components_and_degrees_match_brute_force(
    spark, many_tasks, n, threshold, slice_rows
):
    texts = generate_edge_case_texts()
    result_df = jaccard_join(
        with_conflicting_columns(documents(spark, texts)),
        n=n,
        threshold=threshold,
        slice_rows=slice_rows,
    )
    assert_rows(result_df, brute_force_jaccard(texts, n, threshold))


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g h i j",
        "a b c d e f g h i",
        "k l m n o p q r s",
        "k l m n o p q r",
    ]
    result_df = jaccard_join(documents(spark, texts), n=1, threshold=0.9)
    assert collect_sorted_rows(result_df, "component_id") == [(0,), (0,), (2,), (3,)]


@settings(max_examples=300)
@given(
    st.integers(1, 600),
    st.floats(0, 1),
    st.sampled_from(["0.5", "0.8", "0.9", "1"]),
    st.integers(0, 1000),
)
def test_pairs_at_threshold_share_required_number_of_bands(
    overlap, left_fraction, threshold, seed
):
    threshold = Fraction(threshold)
    num_differences = int(overlap / threshold) - overlap
    ngram_hashes = np.random.default_rng(seed).integers(
        2**64, size=overlap + num_differences, dtype=np.uint64
    )
    num_left_only = round(num_differences * left_fraction)
    band_digests, required_matches = [], []
    for doc_hashes in (
        np.sort(ngram_hashes[: overlap + num_left_only]),
        np.sort(ngram_hashes[num_left_only:]),
    ):
        bounds = ngram_jaccard._allowed_differences(len(doc_hashes), threshold)
        band_digests.append(
            {
                digest
                for bound in bounds
                for digest in ngram_jaccard._compute_band_digests(doc_hashes, bound)
            }
        )
        required_matches.append(ngram_jaccard._min_matching_bands(min(bounds)))
    assert len(band_digests[0] & band_digests[1]) >= max(required_matches)


def test_keeps_one_document_per_cluster_with_null_or_duplicate_ids(spark):
    text = generate_text(random.Random(3), 100)
    rows = [
        (5, text),
        (5, text),
        (9, text + " more"),
        (None, text),
        (None, "alone"),
        (1, None),
        (2, None),
        (3, ""),
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows))
    )
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(5, text), (None, "alone"), (1, None), (2, None), (3, "")],
    )


def test_query_matches_reference_sql(spark, sample_data):
    expected = run_reference_sql(sample_data, "near_duplicate_documents")
    assert_rows(queries.near_duplicate_documents(spark, sample_data), expected)
