"""Test automaton-based decontamination against a brute-force sliding-window reference."""

import random
import re

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, get_physical_plan, collect_sorted_rows
from tillmark.llm import queries
from tillmark.llm.decontamination import drop_contaminated, with_contamination

BENCHMARK_SCHEMA = "item_id bigint, question string, answer string"
FIELDS = ("question", "answer")


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items):
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, *fields in items:
        for field_words in filter(None, map(words_of, fields)):
            width = min(13, len(field_words))
            ngrams = {
                tuple(field_words[i : i + width])
                for i in range(len(field_words) - width + 1)
            }
            for start in range(len(words)):
                if tuple(words[start : start + width]) in ngrams:
                    hit_positions.update(range(start, start + width))
                    matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(words),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 1500])
def test_matches_brute_force_with_single_or_multiple_automata(spark, automaton_bytes):
    rng = random.Random(4)
    long_item = generate_text(rng, 40)
    short_item = "Où est 42?"
    items = [
        (10, long_item, short_item),
        (9, long_item[:150], None),
        (9, "x x", ""),
        (None, "no id", "?!"),
    ]
    words = long_item.split()
    texts = [
        None,
        "",
        "...",
        long_item,
        long_item,
        ", ".join(words[3:16]),
        " ".join(words[3:15]),
        "x x x y x",
        "No-ID",
    ]
    texts += ["OÙ est 42", "où\tEST_42", "où est 420"]
    texts += [
        f"{generate_text(rng, 57)} {short_item}",
        f"{generate_text(rng, 58)} où est 42",
    ]
    texts += [f"{generate_text(rng, 40_000)} {long_item}"]
    result_df = with_contamination(
        documents(spark, texts),
        make_df(spark, BENCHMARK_SCHEMA, items),
        fields=FIELDS,
        automaton_bytes=automaton_bytes,
    )
    actual = collect_sorted_rows(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert_rows(
        actual,
        [
            (doc_id, *brute_force_contamination(text, items))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_span_offsets_refer_to_original_text(spark):
    text = "Ünrelated 😀 start.  WHAT is -- the  çapital?! Then more; it is Paris"
    benchmark = make_df(
        spark, BENCHMARK_SCHEMA, [(1, "What is the çapital?", "It is Paris.")]
    )
    (row,) = with_contamination(
        documents(spark, [text]), benchmark, fields=FIELDS
    ).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHAT is -- the  çapital",
        "it is Paris",
    ]


def test_drop_contaminated_preserves_clean_rows_and_evaluates_udf_once(spark):
    rows = [(1, "the answer", 7), (None, "other", 7), (2, None, 7), (2, None, 7)]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string, n_hit int", rows)
    )
    filtered_df = drop_contaminated(
        docs, make_df(spark, "item_id bigint, text string", [(1, "The answer")])
    )
    assert_rows(
        filtered_df, [(*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in rows[1:]]
    )
    assert get_physical_plan(filtered_df.select("*")).count("ArrowEvalPython") == 1


def test_query_matches_reference_sql(spark, sample_data):
    expected = run_reference_sql(sample_data, "benchmark_contamination")
    assert any(expected["contaminated"].to_pylist())
    assert_rows(queries.benchmark_contamination(spark, sample_data), expected)
