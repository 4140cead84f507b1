"""An exact Jaccard self-join on word n-grams, implemented as a blocked sparse matrix product.

Given the document-by-n-gram incidence matrix A, the pairwise overlaps are the entries of A times its transpose.
Nearly all pairs fall below the threshold and can be pruned using bounds derived from the set sizes:

1. Deduplicate identical rows so they are multiplied only once.
2. Two matching rows differ in at most d entries, where d depends on their size. If the columns are split into
   d + k bands (``strips`` in the schema), at least k bands must be identical. Rows with an identical band form a
   block, and rows with fewer than k shared bands are pruned. A frequent n-gram alone never forms a block.
3. An n-gram unique to one row contributes to no overlap. Prune rows with too few other n-grams to reach the
   minimum overlap for their size, which eliminates blocks caused by boilerplate.
4. Multiply each block by its transpose, tile by tile, accumulating overlap counts over column panels.
   Drop pairs below the minimum overlap for their sizes.

No step introduces false negatives. N-grams are compared by 64-bit hashes and whole sets by 128-bit digests.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    shiftrightunsigned,
    xxhash64,
)

from tillmark.llm.frames import broadcast_if_small, pack_columns, unpack_columns
from tillmark.llm.tiles import find_edges_within_blocks, with_link_counts
from tillmark.llm.union_find import find_min_roots, with_root
from tillmark.operators.frames import join_skewed, repartition_if_needed
from tillmark.operators.ranking import first_per_key
from tillmark.sources.scratch import materialize_with_shuffle_cleanup, short_lived

# Per-task memory limits: bytes tokenized at once, entries per tile side, and columns per dense panel.
_BATCH_BYTES = 4 << 20
_SLICE_ENTRIES = 400_000
_PANEL_COLUMNS = 4096

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(29))) * _ODD_MULTIPLIER


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the word count of each text."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = pc.dictionary_encode(token_lists.flatten())
    vocabulary = words.dictionary.cast(pa.binary())
    codes = words.indices.to_numpy()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    non_empty = (pc.binary_length(vocabulary).to_numpy() > 0)[codes]
    return hashes[codes[non_empty]], np.bincount(
        pc.list_parent_indices(token_lists).to_numpy()[non_empty], minlength=len(texts)
    )


def _iter_ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct n-gram hashes of each text, which form its sparse matrix row."""
    batch_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // _BATCH_BYTES
    )
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        word_hashes, word_counts = _hash_words(texts[start:end])
        # Zero-pad each text so that one with fewer than n words yields a single n-gram.
        padded = np.insert(word_hashes, np.repeat(np.cumsum(word_counts), n), 0)
        ngrams = np.zeros(len(padded) - n + 1, np.uint64)
        for offset in range(n):
            ngrams = _mix_hashes(ngrams + padded[offset : offset + len(ngrams)])
        doc_start = 0
        for count in word_counts.tolist():
            doc_ngrams = np.sort(
                ngrams[doc_start : doc_start + max(count - n + 1, min(count, 1))]
            )
            yield np.append(
                doc_ngrams[:1], doc_ngrams[1:][doc_ngrams[1:] != doc_ngrams[:-1]]
            )
            doc_start += count + n


def _allowed_differences(size: int, threshold: Fraction) -> set[int]:
    """Return upper bounds on the symmetric difference with a matching row, one per size class of the smaller row."""
    bounds, class_min = set(), 1
    while class_min <= size:
        class_max = class_min * 3 // 2
        if class_max * threshold.denominator >= size * threshold.numerator:
            bounds.add(
                class_max
                * (threshold.denominator - threshold.numerator)
                // threshold.numerator
            )
        class_min = class_max + 1
    return bounds


def _min_matching_bands(max_differences: int) -> int:
    return 1 + max_differences // 8


def _compute_band_digests(ngrams: np.ndarray, max_differences: int) -> np.ndarray:
    """Return the digests of a row's densest bands.

    Rows within ``max_differences`` of each other share at least ``_min_matching_bands`` digests. Extra bands are
    allocated so the sparsest ones, which would collide across unrelated rows, can be dropped.
    """
    num_selected = max_differences + _min_matching_bands(max_differences)
    num_bands = num_selected + num_selected // 4
    boundaries = np.arange(num_bands, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // num_bands
    )
    offsets = np.append(np.searchsorted(ngrams, boundaries), len(ngrams))
    band_sums = np.diff(np.append(np.uint64(0), np.cumsum(ngrams))[offsets])
    densest_bands = np.argsort(-np.diff(offsets), kind="stable")[:num_selected]
    return (band_sums + _mix_hashes(boundaries + np.uint64(num_bands)))[densest_bands]


def _to_list_array(rows: list[np.ndarray]) -> pa.Array:
    return pa.array([row.view(np.int64) for row in rows], pa.list_(pa.int64()))


def _compute_signatures(texts: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Compute each row's n-gram count, set digest, band digests and minimum number of matching bands."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = []
            digests = []
            min_matches = []
            band_digests = []
            for ngrams in _iter_ngram_sets(batch["text"], n):
                bounds = sorted(_allowed_differences(len(ngrams), threshold))
                sizes.append(len(ngrams))
                digests.append(xxhash.xxh3_128_digest(ngrams))
                min_matches.append(_min_matching_bands(min(bounds, default=0)))
                band_digests.append(
                    np.concatenate(
                        [
                            ngrams[:0],
                            *(_compute_band_digests(ngrams, bound) for bound in bounds),
                        ]
                    )
                )
            columns = {
                "size": sizes,
                "digest": digests,
                "needed": min_matches,
                "strips": _to_list_array(band_digests),
            }
            yield pa.record_batch(
                {"id": batch["id"], "version": batch["version"], **columns}
            )

    schema = "id bigint, version bigint, size bigint, digest binary, needed bigint, strips array<bigint>"
    return repartition_if_needed(texts).mapInArrow(compute_batch_signatures, schema)


def _assign_blocks(band_digests: DataFrame) -> DataFrame:
    """Return the number of ``shared`` bands and the assigned ``blocks`` for each ``id``.

    A block is keyed by the smallest id with that band, so the many bands shared by near-duplicates
    collapse into a few blocks.
    """
    entries = band_digests.select("id", explode("strips").alias("strip"))
    shared_bands = materialize_with_shuffle_cleanup(
        entries.groupBy("strip").count().filter("count > 1").select("strip")
    )
    members = materialize_with_shuffle_cleanup(
        entries.join(shared_bands, "strip", "left_semi")
    )
    assignments = join_skewed(
        members, members.groupBy("strip").agg(F.min("id").alias("block")), ["strip"]
    )
    return assignments.groupBy("id").agg(
        F.count("*").alias("shared"), collect_set("block").alias("blocks")
    )


def _with_ngrams(candidates: DataFrame, texts: DataFrame, n: int) -> DataFrame:
    @arrow_udf("array<bigint>")
    def hash_ngrams(batch: pa.Array) -> pa.Array:
        return _to_list_array(list(_iter_ngram_sets(batch, n)))

    candidate_lookup = broadcast_if_small(candidates, 8 * F.size("blocks"))
    candidate_texts = texts.join(candidate_lookup, ["id", "version"]).dropDuplicates(
        ["id", "version"]
    )
    return candidate_texts.withColumn("grams", hash_ngrams("text")).drop(
        "text", "version"
    )


def _filter_by_min_overlap(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep rows that share enough n-grams with other rows to possibly reach the threshold."""
    entries = candidates.select("id", explode("grams").alias("gram"))
    doc_frequencies = entries.groupBy("gram").agg(
        F.min("id").alias("id"), F.count("*").alias("entries")
    )
    singleton_counts = (
        doc_frequencies.filter("entries = 1")
        .groupBy("id")
        .agg(F.count("*").alias("lone"))
    )
    below_min_overlap = expr(
        f"(size - lone) * {threshold.denominator} < size * {threshold.numerator}"
    )
    return candidates.join(
        materialize_with_shuffle_cleanup(
            singleton_counts.join(candidates, "id")
            .filter(below_min_overlap)
            .select("id")
        ),
        "id",
        "left_anti",
    )


def _count_overlaps(
    matrix: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count pairwise overlaps between two sets of rows of a sparse binary matrix, stored as column lists per row."""
    rows = pc.list_parent_indices(matrix).to_numpy()
    columns = pc.list_flatten(matrix).to_numpy()
    order = np.argsort(columns)
    rows, columns = rows[order], columns[order]
    same_as_previous = np.zeros(len(columns), bool)
    same_as_previous[1:] = columns[1:] == columns[:-1]
    is_shared = same_as_previous | np.roll(same_as_previous, -1)
    rows = rows[is_shared]
    columns = np.cumsum(~same_as_previous[is_shared]) - 1

    overlaps = np.zeros((len(left), len(right)), np.int64)
    width = columns.max(initial=-1) + 1
    for start in range(0, width, _PANEL_COLUMNS):
        panel_slice = slice(*np.searchsorted(columns, [start, start + _PANEL_COLUMNS]))
        panel = np.zeros((len(matrix), min(_PANEL_COLUMNS, width - start)), np.float32)
        panel[rows[panel_slice], columns[panel_slice] - start] = 1
        overlaps += (panel[left] @ panel[right].T).astype(np.int64)
    return overlaps


def _find_edges(
    candidates: DataFrame, threshold: Fraction, slice_rows: int
) -> DataFrame:
    def compare(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sizes = tile["size"].to_numpy()
        overlaps = _count_overlaps(tile["grams"], left, right)
        union_sizes = sizes[left, None] + sizes[right] - overlaps
        # Count a pair only in the first block it shares, to avoid duplicate edges.
        is_first_block = _count_overlaps(tile["earlier_blocks"], left, right) == 0
        return is_first_block & (
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        )

    members = candidates.withColumn("block", explode("blocks")).selectExpr(
        "block",
        "id",
        "copies",
        "size",
        "grams",
        "filter(blocks, other -> other < block) AS earlier_blocks",
    )
    num_slices = greatest(
        F.count("*") / slice_rows,
        F.sum(least("size", lit(_SLICE_ENTRIES))) / _SLICE_ENTRIES,
    )
    return find_edges_within_blocks(members, num_slices, compare)


def jaccard_join(
    docs: DataFrame,
    *,
    n: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
    slice_rows: int = 256,
) -> DataFrame:
    """Match all documents whose sets of ``n``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per document: its integer ``key``, ``n_shingles``, ``component_id`` (the smallest key in its
    connected component) and ``n_links`` (the number of direct matches). Words are split on ASCII whitespace, with
    ASCII letters lowercased. ``slice_rows`` sets the tile size and doesn't affect the result.

    * A text with fewer than ``n`` words is one shingle. Null or blank text has no shingles and never matches.
    * Texts are never truncated, and the threshold is inclusive.
    * Rows with the same key are one document. If their texts differ, the one with the lowest hash is used.
    * Rows with a null key are dropped, and empty input returns an empty result.
    """
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "n must be at least 1, and the threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    spark = docs.sparkSession
    texts = docs.select(
        col(key).cast("bigint"), xxhash64(text), col(text).cast("string")
    )
    texts = texts.toDF("id", "version", "text").filter("id IS NOT NULL")

    with short_lived(spark) as materialize_for_blocking:
        with short_lived(spark) as materialize_for_dedup:
            signatures = materialize_for_dedup(
                _compute_signatures(texts, n, exact_threshold)
            )
            documents = materialize_with_shuffle_cleanup(
                first_per_key(signatures.drop("strips"), ["id"], ["version"])
            )
            digest_groups = documents.filter("size > 0").groupBy(
                "digest", "size", "needed"
            )
            representative_cols = (
                min_by(column, "id").alias(column) for column in ("id", "version")
            )
            distinct_sets = materialize_with_shuffle_cleanup(
                digest_groups.agg(*representative_cols, F.count("*").alias("copies"))
            )
            representative_bands = signatures.select("id", "version", "strips").join(
                distinct_sets, ["id", "version"], "left_semi"
            )
            band_digests = materialize_for_blocking(
                representative_bands.dropDuplicates(["id", "version"])
            )
        candidates = distinct_sets.join(_assign_blocks(band_digests), "id").filter(
            "shared >= needed"
        )
        candidates = materialize_with_shuffle_cleanup(
            candidates.select("id", "version", "copies", "size", "blocks")
        )
    with short_lived(spark) as materialize_for_matching:
        matrix = materialize_for_matching(_with_ngrams(candidates, texts, n))
        edges = materialize_with_shuffle_cleanup(
            _find_edges(
                _filter_by_min_overlap(matrix, exact_threshold),
                exact_threshold,
                slice_rows,
            )
        )

    components = with_root(
        with_link_counts(distinct_sets, edges),
        "id",
        find_min_roots(edges.select("id", "linked_to")),
    )
    return join_skewed(
        documents, components.select("digest", "root", "n_links"), ["digest"], "left"
    ).select(
        col("id").alias(key),
        col("size").alias("n_shingles"),
        coalesce("root", "id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    n: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest key in each ``jaccard_join`` component.

    Null and blank texts are never near-duplicates. Only one row is kept per key. Rows with a null key are
    compared like any other, but rows with a key take precedence.
    """
    surrogate_key = shiftrightunsigned(xxhash64(text), 2) + 2**62
    packed_df = pack_columns(
        docs, id=coalesce(col(key).cast("bigint"), surrogate_key), text=col(text)
    )
    components = jaccard_join(packed_df, n=n, threshold=threshold, key="id")
    deduplicated_df = packed_df.join(
        materialize_with_shuffle_cleanup(
            components.filter("id <> component_id").select("id")
        ),
        "id",
        "left_anti",
    )
    return unpack_columns(
        first_per_key(deduplicated_df, ["id"], [xxhash64(col("row")[text])])
    )
