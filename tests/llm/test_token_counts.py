"""Test cached token counts against the underlying tokenizer libraries."""

import os
import random
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, collect_sorted_rows
from tillmark.llm import token_counts
from tillmark.llm.token_counts import with_token_counts
from tillmark.sources.outputs import Table

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\x1c",
    "\x85",
    "'s",
    "'",
    "a",
    "Ab",
    "7",
    "é",
    "漢",
    "😀",
    "_",
    "<|endoftext|>",
]


def make_reference_counter(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def counters():
    content = Path(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_TOKENIZER).read_bytes()
    return token_counts._make_token_counter(
        ("tokenizers", content)
    ), make_reference_counter(BYTE_LEVEL_TOKENIZER)


@settings(max_examples=2000)
@given(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
    ).map("".join)
)
def test_per_word_counting_matches_full_text_tokenization(counters, text):
    token_counter, reference_counter = counters
    assert token_counter(text) == reference_counter(text)


@pytest.mark.parametrize(
    "name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_for_every_row(spark, many_tasks, name):
    rows = [
        (1, None),
        (2, ""),
        (None, "Grüße <|endoftext|>  x"),
        *[(3, "same")] * 2,
        (3, "other"),
        (4, "same"),
    ]
    rows.append((5, generate_text(random.Random(13), 50_000)))
    counts_df = with_token_counts(
        with_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows)),
        name,
    )
    assert counts_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_bytes",
        "n_tokens",
    ]
    reference_counter = make_reference_counter(name)
    expected = [
        (doc_id, len((text or "").encode()), reference_counter(text or ""))
        for doc_id, text in rows
    ]
    assert_rows(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)


def test_encodes_only_distinct_cache_misses_and_caches_per_tokenizer(spark, tmp_path):
    cache = Table(spark, tmp_path)

    def count_tokens(texts, name=BYTE_LEVEL_TOKENIZER):
        counts_df = with_token_counts(
            documents(spark, texts), name, cache_dir=str(tmp_path)
        )
        return [
            n_tokens
            for _, n_tokens in collect_sorted_rows(counts_df, "doc_id", "n_tokens")
        ]

    assert count_tokens(["a b", "a b", None, ""]) == [2, 2, 0, 0]
    assert cache.read().count() == 2
    # Overwrite the cache with impossible counts to distinguish cache hits from recomputed values.
    cache.replace(
        cache.read().selectExpr(
            "text_digest", "n_tokens + 100 AS n_tokens", "tokenizer_digest"
        )
    )
    assert count_tokens(["a b", "a b c"]) == [102, 3]
    version = cache.current().number
    assert count_tokens(["a b c"]) == [3] and cache.current().number == version
    assert count_tokens(["a b"], "word_bpe_49k.json") == [2]
    assert cache.read().count() == 4
