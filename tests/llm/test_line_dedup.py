"""Test line deduplication against a brute-force pairwise comparison."""

import random
import re
import string
from itertools import combinations

from pyspark.sql import DataFrameWriter

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_near_duplicate,
    generate_text,
    reference_component_roots,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, get_physical_plan, collect_sorted_rows
from tillmark.llm.line_dedup import _compute_minhash_signatures, drop_repeated_lines


def shingles(line):
    return {line[i : i + 8] for i in range(max(1, len(line) - 7))}


def is_similar(left, right):
    return 5 * len(left & right) >= 4 * (len(left) + len(right) - len(left & right))


def brute_force_dedup(texts):
    shingle_sets = {
        line: shingles(line)
        for text in texts
        for line in text.split("\n")
        if line.strip()
    }
    edges = [
        (left, right)
        for left, right in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[left], shingle_sets[right])
    ]
    roots = reference_component_roots(shingle_sets, edges)
    seen_roots = set()
    deduped_texts = []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            if line not in roots or roots[line] not in seen_roots:
                retained_lines.append(line)
            seen_roots.add(roots.get(line))
        deduped_texts.append("\n".join(retained_lines))
    return deduped_texts


def test_matches_brute_force_with_enough_bands_and_uses_no_python_udfs(
    spark, many_tasks, monkeypatch
):
    rng = random.Random(6)
    lines = [
        "",
        "  ",
        "short",
        "short",
        "shorts",
        "=" * 12,
        "=" * 900,
        "漢字" * 30 + "終",
        "漢字" * 20 + "終",
    ]
    for length in (6, 10, 16, 25, 60):
        original = generate_text(rng, length)
        lines += [
            make_near_duplicate(rng, original, rng.randint(0, 4)) for _ in range(30)
        ]
    mutated_line, long_line = generate_text(rng, 30), generate_text(rng, 20_000)
    lines += [
        mutated_line := make_near_duplicate(rng, mutated_line, 1) for _ in range(40)
    ]
    lines += [
        long_line,
        make_near_duplicate(rng, long_line, 100),
        *["All rights reserved."] * 100,
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]

    plans = []
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda writer, df: original_init(writer, df)
        or plans.append(get_physical_plan(df)),
    )
    deduped_df = drop_repeated_lines(
        documents(spark, texts), bands=16, band_size=2, slice_shingles=500
    )
    assert_rows(
        deduped_df.select("doc_id", "text"), enumerate(brute_force_dedup(texts))
    )
    assert not [
        plan
        for plan in [*plans, get_physical_plan(deduped_df)]
        if "Python" in plan or "Arrow" in plan or "Pandas" in plan
    ]


def test_default_bands_have_high_recall_and_no_false_positives(spark):
    rng = random.Random(7)
    pairs = [
        (
            line := generate_text(rng, rng.randint(8, 40)),
            make_near_duplicate(rng, line, 2),
        )
        for _ in range(1200)
    ]
    removed_lines = dict(
        collect_sorted_rows(
            drop_repeated_lines(documents(spark, map("\n".join, pairs))),
            "doc_id",
            "removed_lines",
        )
    )
    similar_ids = {
        doc_id
        for doc_id, (left, right) in enumerate(pairs)
        if is_similar(shingles(left), shingles(right))
    }
    near_duplicate_ids = [
        doc_id for doc_id in similar_ids if pairs[doc_id][0] != pairs[doc_id][1]
    ]
    assert all(
        removed_lines[doc_id] == [] for doc_id in removed_lines.keys() - similar_ids
    )
    assert len(near_duplicate_ids) > 300 and sum(
        removed_lines[doc_id] == [1] for doc_id in near_duplicate_ids
    ) >= 0.98 * len(near_duplicate_ids)


def measure_miss_rate(spark, pairs):
    assert all(is_similar(shingles(left), shingles(right)) for left, right in pairs)
    deduped_df = drop_repeated_lines(documents(spark, map("\n".join, pairs)))
    return deduped_df.where("size(removed_lines) = 0").count() / len(pairs)


def test_default_bands_maintain_recall_on_short_lines(spark):
    rng = random.Random(10)
    lines = [
        "".join(rng.choices(string.ascii_letters, k=length))
        for length in range(12, 41)
        for _ in range(200)
    ]
    assert (
        measure_miss_rate(
            spark, [(line, line[: -(len(shingles(line)) // 5)]) for line in lines]
        )
        <= 0.015
    )


def test_default_bands_maintain_recall_on_multibyte_characters(spark):
    rng = random.Random(11)
    lines = ["".join(rng.choices(string.ascii_letters, k=60)) for _ in range(2000)]
    suffixes = [
        "".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(12)) for _ in lines
    ]
    assert (
        measure_miss_rate(
            spark, [(line, line + suffix) for line, suffix in zip(lines, suffixes)]
        )
        <= 0.015
    )


def test_equal_shingle_sets_have_equal_signatures_regardless_of_line_length(spark):
    cycle = "abcdefghijklmnopqrstuvwxyz0123456789"
    lines = [
        (cycle * 5)[offset % len(cycle) :][: len(cycle) + 7 + offset // 3]
        for offset in range(200)
    ]
    deduped_df = drop_repeated_lines(
        documents(spark, lines), threshold=1.0, bands=1, band_size=32
    )
    assert_rows(
        deduped_df.where("text <> ''").select("doc_id", "text"), [(0, lines[0])]
    )


def test_handles_nulls_empty_text_and_duplicate_rows(spark):
    rows = [
        (None, "a\nb"),
        (4, "b\n\nb\n"),
        (4, "b\n\nb\n"),
        (5, "b"),
        (6, None),
        (7, ""),
    ]
    deduped_df = drop_repeated_lines(
        with_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows))
    )
    assert deduped_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_lines",
        "removed_lines",
    ]
    expected = [
        (None, "a", 2, [1]),
        *[(4, "b\n\n", 4, [2])] * 2,
        (5, "", 1, [0]),
        (6, None, 0, []),
        (7, "", 0, []),
    ]
    assert_rows(
        deduped_df.select("doc_id", "text", "n_lines", "removed_lines"), expected
    )


def test_signature_codegen_stays_within_jit_argument_limit(spark, configure, capsys):
    configure({"spark.sql.adaptive.enabled": "false"})
    _compute_minhash_signatures(
        spark.range(3).selectExpr("id AS line_id", "string(id) AS line"), 8, 8, 4
    ).explain("codegen")
    param_lists = re.findall(r"private void \w+\((.*?)\)", capsys.readouterr().out)
    assert 0 < max(params.count("long ") for params in param_lists) < 40
