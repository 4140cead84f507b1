"""Test the toxicity and quality classifiers on held-out data."""

import random

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    SCHEMAS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, collect_sorted_rows, sample_dir
from tillmark.llm import queries
from tillmark.llm.quality import compute_quality_scores
from tillmark.llm.toxicity import drop_toxic, train_toxicity, with_toxicity
from tillmark.sources.inputs import read_table

# Nonsense words used as placeholders for insults.
INSULTS = ["blorch", "Snargle", "wuxx", "grobnick"]


def generate_toxic_text(rng, num_words):
    words = generate_text(rng, num_words).split() + rng.choices(
        INSULTS, k=2 + num_words // 60
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(10)
    repeated_text = generate_toxic_text(rng, 400)
    toxic = [generate_toxic_text(rng, rng.randint(20, 200)) for _ in range(60)] + [
        f"{repeated_text} {n}" for n in range(40)
    ]
    non_toxic = [generate_text(rng, rng.randint(20, 200)) for _ in range(500)] + [
        None,
        "",
    ]
    labels = make_df(
        spark,
        "doc_id bigint, toxic int",
        [(doc_id, int(doc_id < len(toxic))) for doc_id in range(700)],
    )
    return train_toxicity(
        with_conflicting_columns(documents(spark, toxic + non_toxic)), labels
    )


def test_toxicity_model_classifies_unseen_texts(spark, toxicity_model):
    rng = random.Random(11)
    toxic = [generate_toxic_text(rng, num_words) for num_words in range(10, 400, 10)]
    toxic += [generate_text(rng, 50_000) + " WUXX!" * 200]
    non_toxic = [
        generate_text(rng, num_words) for num_words in (*range(1, 400, 10), 50_000)
    ] + [None, "", "x" * 100_000]
    scores = dict(
        collect_sorted_rows(
            with_toxicity(documents(spark, toxic + non_toxic), toxicity_model),
            "doc_id",
            "score",
        )
    )
    assert [doc_id for doc_id, score in sorted(scores.items()) if score >= 0.7] == list(
        range(len(toxic))
    )
    assert all(0 <= score <= 1 for score in scores.values())


def test_drop_toxic_preserves_non_toxic_rows(spark, toxicity_model):
    rows = [
        (1, "blorch, wuxx and Grobnick", 0.1),
        (2, None, 0.9),
        (2, None, 0.9),
        (None, "bade", 0.9),
    ]
    filtered_df = drop_toxic(
        with_conflicting_columns(
            make_df(spark, "doc_id bigint, text string, score double", rows)
        ),
        toxicity_model,
    )
    assert_rows(
        filtered_df, [(*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in rows[1:]]
    )


def test_flags_nothing_without_toxic_training_examples(spark):
    docs = documents(spark, ["blorch wuxx", "other words"])
    model = train_toxicity(
        docs, make_df(spark, "doc_id bigint, toxic int", [(0, None), (1, 0)])
    )
    assert (
        with_toxicity(docs, model).filter("n_flagged = 0 AND score < 0.5").count() == 2
    )


@pytest.mark.parametrize(
    ("query", "label", "rare", "least_recall"),
    [
        (queries.document_toxicity, "toxic", 1, 0.85),
        (queries.document_quality, "quality", 0, 0.95),
    ],
)
def test_minority_class_precision_and_recall_on_held_out_data(
    spark, query, label, rare, least_recall
):
    data_dir = sample_dir("sf0.1")
    scored_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    outcomes = collect_sorted_rows(scored_df, label, "predicted")
    true_positives = outcomes.count((rare, rare))
    assert true_positives >= least_recall * sum(
        actual == rare for actual, _ in outcomes
    )
    assert true_positives >= 0.97 * sum(predicted == rare for _, predicted in outcomes)


def test_co_training_generalizes_content_view_to_unlabelled_spam_type(spark):
    rng = random.Random(12)

    def generate_document(kind):
        lines = [
            generate_text(rng, rng.randint(10, 30)) for _ in range(rng.randint(4, 9))
        ]
        if kind == "good":
            return {"text": "\n".join(lines), "source": "library"}
        # Both kinds of synthetic spam share a source and consist of a single long line.
        return {
            "text": " ".join(lines).replace(" ", "!! " if kind == "loud" else "# "),
            "source": "farm",
        }

    kinds = ["good", "loud"] * 150 + ["good", "loud", "tagged"] * 200
    docs = make_df(
        spark,
        SCHEMAS["documents"],
        [
            {"doc_id": doc_id} | generate_document(kind)
            for doc_id, kind in enumerate(kinds)
        ],
    )
    labels = make_df(
        spark,
        "doc_id bigint, quality int",
        [(doc_id, int(kinds[doc_id] == "good")) for doc_id in range(300)],
    )

    def mean_tagged_content_score(exchanges):
        scores = collect_sorted_rows(
            compute_quality_scores(docs, labels, exchanges=exchanges),
            "doc_id",
            "content_score",
            "score",
        )
        misclassified_kinds = {
            kinds[doc_id]
            for doc_id, _, score in scores
            if (score >= 0.5) != (kinds[doc_id] == "good")
        }
        assert misclassified_kinds <= (set() if exchanges else {"tagged"})
        return sum(
            content_score
            for doc_id, content_score, _ in scores
            if kinds[doc_id] == "tagged"
        ) / kinds.count("tagged")

    assert (
        mean_tagged_content_score(exchanges=2)
        < 0.1
        < 0.5
        < mean_tagged_content_score(exchanges=0)
    )


def test_edge_case_rows_get_neutral_quality_scores_without_labels(spark):
    rows = [
        {"doc_id": 1},
        {"doc_id": 1},
        {"text": ""},
        {"doc_id": 2, "text": "long " * 200_000, "lang": "en"},
    ]
    scored_df = compute_quality_scores(
        with_conflicting_columns(make_df(spark, SCHEMAS["documents"], rows)),
        make_df(spark, SCHEMAS["labels"]),
    )
    assert_rows(scored_df, [(row.get("doc_id"), 0.5, 0.5, 0.5) for row in rows])
