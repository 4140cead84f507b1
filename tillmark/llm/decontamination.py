"""Detect benchmark questions and answers in a corpus using an Aho-Corasick automaton.

Each word n-gram of the normalised benchmark text becomes a pattern in an automaton, which scans each normalised
document in a single pass. Matches are mapped to word indices, then to character offsets in the original text.
Matching does not shuffle the documents.
"""

import math
import string
from collections import defaultdict
from collections.abc import Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from tillmark.llm.frames import lower_ascii, pack_columns, unpack_columns, utf8
from tillmark.llm.workers import broadcast_with_init
from tillmark.operators.frames import repartition_if_needed
from tillmark.sources.scratch import materialize_with_shuffle_cleanup

# A word is a sequence of ASCII letters, digits and non-ASCII characters. The Spark regex and the byte translation
# table implement the same rule.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NORMALISATION_TABLE = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for byte in range(256)
).lower()

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
_MATCHES_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(_SPAN_TYPE)),
        ("item_ids", pa.list_(pa.string())),
    ]
)
_MATCHES_DDL = """struct<
    n_words: bigint,
    spans: array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>,
    item_ids: array<string>>"""


def _extract_benchmark_ngrams(
    benchmark: DataFrame, item_col: str, fields: Sequence[str], ngram_size: int
) -> DataFrame:
    texts_df = benchmark.select(
        col(item_col).cast("string"), explode(array(*fields))
    ).toDF("item", "text")
    words_df = texts_df.select(
        "item",
        regexp_extract_all(lower_ascii(col("text")), lit(_WORD_PATTERN), 0).alias(
            "words"
        ),
    )
    starts_df = words_df.filter("size(words) > 0").withColumn(
        "start",
        expr(f"explode(sequence(1, greatest(1, size(words) - {ngram_size} + 1)))"),
    )
    return starts_df.selectExpr(
        f"array_join(slice(words, start, {ngram_size}), ' ') AS pattern", "item"
    ).distinct()


def _build_automaton(windows: list[tuple[str, str | None]]) -> ahocorasick.Automaton:
    """Build an automaton from (n-gram, item ID) pairs.

    Patterns are UTF-8 bytes decoded as Latin-1, padded with spaces so that only whole words match.
    """
    items_by_pattern = defaultdict(list)
    for pattern, item_id in windows:
        items_by_pattern[f" {pattern} ".encode().decode("latin-1")].append(item_id)
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in items_by_pattern.items():
        automaton.add_word(
            pattern, (pattern.count(" ") - 1, frozenset(item_ids) - {None})
        )
    automaton.make_automaton()
    return automaton


def _get_matched_spans(text: bytes, match_mask: np.ndarray) -> list[dict[str, int]]:
    """Return the spans of consecutive matched words, with their character offsets in the original text."""
    in_word = np.frombuffer(text.translate(_NORMALISATION_TABLE), np.uint8) != ord(" ")
    word_starts, word_ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    span_starts, span_ends = (
        np.flatnonzero(np.diff(match_mask, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    offsets = np.array([word_starts[span_starts], word_ends[span_ends - 1]])
    continuation_bytes = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 2)
    offsets -= np.searchsorted(continuation_bytes, offsets)
    return [
        dict(zip(_SPAN_TYPE.names, span))
        for span in np.vstack([span_starts, span_ends, offsets]).T.tolist()
    ]


def _find_matches(
    automaton: ahocorasick.Automaton, text: bytes, previous_matches: dict | None
) -> dict:
    """Find the automaton's matches in ``text`` and merge them with ``previous_matches`` from other automata."""
    words = text.translate(_NORMALISATION_TABLE).split()
    match_mask = np.zeros(len(words), bool)
    item_sets = set()
    if previous_matches:
        item_sets.add(frozenset(previous_matches["item_ids"]))
        for span in previous_matches["spans"]:
            match_mask[span["first_word"] : span["end_word"]] = True
    if len(automaton):
        normalised = b" ".join([b"", *words, b""]).decode("latin-1")
        end_word, cursor = 0, 1
        for end_index, (length, item_ids) in automaton.iter(normalised):
            end_word += normalised.count(" ", cursor, end_index + 1)
            cursor = end_index + 1
            match_mask[end_word - length : end_word] = True
            item_sets.add(item_ids)
    spans = (
        _get_matched_spans(text, match_mask) if item_sets and match_mask.any() else []
    )
    return {
        "n_words": len(words),
        "spans": spans,
        "item_ids": sorted(set().union(*item_sets)),
    }


def _scan_text(windows: DataFrame, text: Column, previous_matches: Column) -> Column:
    get_automaton = broadcast_with_init(
        windows.sparkSession,
        [tuple(row) for row in windows.collect()],
        _build_automaton,
    )

    @arrow_udf(_MATCHES_DDL)
    def scan(texts: pa.Array, previous_matches: pa.Array) -> pa.Array:
        rows = zip(texts.to_numpy(zero_copy_only=False), previous_matches.to_pylist())
        return pa.array(
            [_find_matches(get_automaton(), *row) for row in rows], _MATCHES_TYPE
        )

    return scan(utf8(text), previous_matches)


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    fields: Sequence[str] = ("text",),
    item: str = "item_id",
    text: str = "text",
    window_words: int = 13,
    hit_percent: int = 5,
    automaton_bytes: int = 6 << 20,
) -> DataFrame:
    """Annotate each row of ``docs`` with its n-gram overlap with the ``fields`` (question, answer) of ``benchmark``.

    An n-gram is ``window_words`` consecutive words of a field; a shorter field forms a single n-gram. Matching
    ignores ASCII case and punctuation. Every word within a matching n-gram counts as matched. Adds these columns:

    * ``n_words`` and ``n_hit``: the total and matched word counts.
    * ``contaminated``: true if at least one word, and at least ``hit_percent`` percent of all words, matched.
    * ``item_ids``: the IDs of the benchmark items with a matching n-gram, as sorted strings.
    * ``spans``: the spans of consecutive matched words; ``text[start:end]`` is a span in the original text.

    An automaton uses about 40 times as much memory as its patterns. If the patterns exceed ``automaton_bytes``,
    they are sharded across several automata that scan sequentially, which does not change the result.

    Returns one row per input row, including duplicates, and long texts are not truncated. A null or empty text or
    field has no words. Items with a null ID still match but aren't listed. An empty benchmark matches nothing.
    """
    ngrams_df = materialize_with_shuffle_cleanup(
        _extract_benchmark_ngrams(benchmark, item, fields, window_words)
    )
    total_bytes = ngrams_df.agg(F.sum(octet_length("pattern"))).first()[0] or 1
    num_shards = math.ceil(total_bytes / automaton_bytes)

    packed_df = repartition_if_needed(
        pack_columns(docs, found=lit(None).cast(_MATCHES_DDL))
    )
    for shard_id in range(num_shards):
        shard_df = ngrams_df.filter(
            pmod(xxhash64("pattern", "item"), lit(num_shards)) == shard_id
        )
        matches = _scan_text(shard_df, col("row")[text], col("found"))
        # Wrap the UDF in explode so it runs only once, however many filters and columns reference its result.
        packed_df = (
            materialize_with_shuffle_cleanup(packed_df) if shard_id else packed_df
        ).select("row", explode(array(matches)).alias("found"))

    matched_word_count = expr(
        "aggregate(found.spans, 0L, (total, span) -> total + span.end_word - span.first_word)"
    )
    is_contaminated = expr(f"n_hit > 0 AND 100 * n_hit >= {hit_percent} * n_words")
    counts_df = packed_df.select("row", "found.*", matched_word_count.alias("n_hit"))
    return unpack_columns(
        counts_df, "n_words", "n_hit", "item_ids", "spans", contaminated=is_contaminated
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text", **options
) -> DataFrame:
    """Drop the rows of ``docs`` that ``with_contamination`` flags as contaminated, leaving the rest unchanged."""
    flagged_df = with_contamination(
        pack_columns(docs, text=col(text)), benchmark, **options
    )
    return unpack_columns(flagged_df.filter("NOT contaminated"))
