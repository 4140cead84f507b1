"""Remove exact and near-duplicate lines across a corpus, using only built-in Spark functions.

1. Group identical lines and compute a MinHash signature of each distinct line's shingles. Each signature row
   uses its own permutation of all shingles, so recall is the same for short and long lines.
2. Bucket lines by LSH band. The most frequent line in each bucket is its pivot.
3. Verify each line against its pivots by exact Jaccard similarity. Lines below the threshold are compared with
   all other lines of that pivot, in bounded slices, so no connection within a bucket is lost.
4. Run union-find on the verified edges and keep the first line of each connected component.

Lines and shingles are compared by their 64-bit hashes.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    encode,
    explode,
    expr,
    first,
    least,
    lit,
    ltrim,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from tillmark.llm.frames import broadcast_if_small, pack_columns, unpack_columns
from tillmark.llm.union_find import find_min_roots, with_root
from tillmark.operators.frames import join_skewed
from tillmark.operators.ranking import ascending, first_per_key
from tillmark.sources.scratch import materialize_with_shuffle_cleanup, short_lived

# Each hash is reused for several signature rows, one per byte rotation.
_ROWS_PER_HASH = 8
# Shingles per input row of the aggregation. Chunking avoids most of its hash table lookups.
_CHUNK_SIZE = 32


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its ``number`` within the ``doc`` and its hash as ``line_id``."""
    lines = docs.select(
        "id", "doc", posexplode(split("text", "\n")).alias("number", "line")
    )
    return lines.filter(ltrim("line", lit(" \t\r")) != "").withColumn(
        "line_id", xxhash64("line")
    )


def _minhash_rank_sql(shingle_col: str, signature_row: int) -> str:
    """Build the SQL for a shingle's rank in one signature row: a salted hash rotated by whole bytes."""
    salt, rotation = divmod(signature_row, _ROWS_PER_HASH)
    hash_sql = f"xxhash64({shingle_col} ^ {salt}L)"
    return (
        f"shiftleft({hash_sql}, {8 * rotation}) | shiftrightunsigned({hash_sql}, {64 - 8 * rotation})"
        if rotation
        else hash_sql
    )


def _compute_minhash_signatures(
    lines: DataFrame, shingle_size: int, bands: int, band_size: int
) -> DataFrame:
    """Return each distinct line's occurrence count (``copies``) and one digest column per band.

    Shingles are sliced from fixed-width UTF-32 (four bytes per character) to match those used in verification.
    Both aggregations group by ``line_id``, so they share one shuffle.
    """
    signature_rows = range(bands * band_size)
    utf32_line = encode(first("line"), "UTF-32")
    distinct_lines = lines.groupBy("line_id").agg(
        count("*").alias("copies"), utf32_line.alias("wide")
    )
    with_last_offset = distinct_lines.withColumn(
        "last", expr(f"greatest(1, length(wide) - {4 * shingle_size - 1})")
    )
    chunks = with_last_offset.withColumn(
        "start", expr(f"explode(sequence(1, last, {4 * _CHUNK_SIZE}))")
    )
    # Pad the final chunk by repeating the last shingle, which doesn't affect the minimums.
    hash_cols = {
        f"shingle_{i}": expr(
            f"xxhash64(substring(wide, least(start + {4 * i}, last), {4 * shingle_size}))"
        )
        for i in range(_CHUNK_SIZE)
    }
    hashed_chunks = chunks.withColumns(hash_cols)

    # Spark evaluates a hash once for all signature rows that use it. A column per hash would be too slow.
    rank_exprs = (
        ", ".join(_minhash_rank_sql(name, row) for name in hash_cols)
        for row in signature_rows
    )
    minhashes = [expr(f"min(least({chunk_ranks}))") for chunk_ranks in rank_exprs]
    digests = (
        xxhash64(lit(band), *minhashes[band::bands]).alias(f"band_{band}")
        for band in range(bands)
    )
    return hashed_chunks.groupBy("line_id").agg(
        F.max("copies").alias("copies"), *digests
    )


def _find_bucket_pivots(signatures: DataFrame) -> DataFrame:
    """Pair each ``line_id`` with the ``pivot`` of each of its buckets, excluding self-pairs."""
    bands = array(*signatures.drop("line_id", "copies").columns)
    entries = signatures.select("line_id", "copies", explode(bands).alias("band"))
    shared_bands = materialize_with_shuffle_cleanup(
        entries.groupBy("band").count().filter("count > 1").select("band")
    )
    members = materialize_with_shuffle_cleanup(
        entries.join(broadcast_if_small(shared_bands), "band", "left_semi")
    )
    pivots = first_per_key(members, ["band"], [desc("copies"), "line_id"]).selectExpr(
        "band", "line_id AS pivot"
    )
    return (
        join_skewed(members, pivots, ["band"])
        .filter("line_id <> pivot")
        .select("line_id", "pivot")
        .distinct()
    )


def _hash_shingles(line_col: str, shingle_size: int) -> Column:
    """Hash a line's character shingles, keeping duplicates. A line shorter than ``shingle_size`` is one shingle."""
    starts_sql = f"sequence(1, greatest(1, length(wide) - {4 * shingle_size - 1}), 4)"
    hashes_sql = f"transform({starts_sql}, start -> xxhash64(substring(wide, start, {4 * shingle_size})))"
    # Bind the line as a lambda argument, since a column reference would copy it for every shingle.
    return expr(
        f"transform(array(encode({line_col}, 'UTF-32')), wide -> {hashes_sql})[0]"
    )


def _jaccard_predicate_sql(
    left_size: str, right_size: str, diff_size: str, threshold: Fraction
) -> str:
    """Build a SQL predicate for Jaccard >= ``threshold`` from the sizes of two sets and their symmetric difference."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return f"({diff_size}) * {denominator + numerator}L <= ({left_size} + {right_size}) * {denominator - numerator}L"


def _get_candidate_lines(
    lines: DataFrame, signatures: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return all occurrences of lines that have exact duplicates or share a bucket. Only the latter keep their text."""
    paired_ids = pairs.selectExpr(
        "explode(array(line_id, pivot)) AS line_id", "true AS paired"
    )
    candidate_ids = paired_ids.union(
        signatures.filter("copies > 1").select("line_id", lit(False))
    )
    distinct_ids = broadcast_if_small(
        materialize_with_shuffle_cleanup(
            candidate_ids.groupBy("line_id").agg(F.max("paired").alias("paired"))
        )
    )
    return (
        lines.join(distinct_ids, "line_id")
        .withColumn("line", when(col("paired"), col("line")))
        .drop("paired")
    )


def _compare_to_pivots(
    pairs: DataFrame, candidates: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Add each line's set ``size``, the shingles ``gained`` and ``lost`` versus its pivot, and a ``linked`` match flag.

    If a pivot has only one line, no further comparison is needed, so ``gained`` and ``lost`` are null.
    """
    texts = materialize_with_shuffle_cleanup(
        candidates.select("line_id", "line").dropna().distinct()
    )
    pivots = texts.toDF("pivot", "text").join(
        pairs.groupBy("pivot").agg(expr("count(*) > 1 AS shared")), "pivot"
    )
    # Shingle each pivot once: before the shuffle if several lines need it, otherwise after, as the text is smaller.
    is_shared = col("shared")
    pivot_shingles = array_distinct(_hash_shingles("text", shingle_size))
    pivot_lookup = pivots.withColumns(
        {
            "other": when(is_shared, pivot_shingles),
            "text": when(~is_shared, col("text")),
        }
    )
    joined_df = join_skewed(pairs.join(texts, "line_id"), pivot_lookup, ["pivot"])

    shingled_df = joined_df.withColumns(
        {
            "own": _hash_shingles("line", shingle_size),
            "other": coalesce("other", pivot_shingles),
        }
    )
    diffs = shingled_df.withColumns(
        {"gained": array_except("own", "other"), "lost": array_except("other", "own")}
    )
    size_sql = "size(other) + size(gained) - size(lost)"
    match_sql = _jaccard_predicate_sql(
        size_sql, "size(other)", "size(gained) + size(lost)", threshold
    )
    diff_exprs = (f"if(shared, {name}, NULL) AS {name}" for name in ("gained", "lost"))
    return diffs.selectExpr(
        "line_id", "pivot", f"{size_sql} AS size", *diff_exprs, f"{match_sql} AS linked"
    )


def _find_non_pivot_edges(
    members: DataFrame, threshold: Fraction, slice_shingles: int
) -> DataFrame:
    """Find edges between lines that didn't match their pivot and that pivot's other lines.

    The symmetric difference of two lines equals that of their diffs against the pivot, so these short diffs give
    the exact similarity. Lines that matched the pivot already form one component, so one edge to it is enough.

    Few gained shingles occur in any other line. Their count gives an upper bound on the overlap, so most pairs
    are pruned by size and only the rest need an array intersection.
    """
    members = members.dropna(subset="lost").withColumn(
        "changes", size("gained") + size("lost")
    )
    num_slices = ceil(
        F.sum(least(col("changes") + 8, lit(slice_shingles))) / slice_shingles
    )
    pivot_stats = members.groupBy("pivot").agg(
        num_slices.alias("slices"), expr("NOT every(linked) AS open")
    )
    unresolved_df = join_skewed(
        members, pivot_stats.filter("open").drop("open"), ["pivot"]
    )
    slices = unresolved_df.groupBy(
        "pivot", expr("pmod(xxhash64(line_id), slices)").alias("slice")
    ).agg(
        collect_list(
            struct("line_id", "size", "changes", "gained", "lost", "linked")
        ).alias("others")
    )
    unmatched_df = unresolved_df.filter("NOT linked").withColumn(
        "slice", expr("explode(sequence(0, slices - 1))")
    )

    def build_match_sql(overlap: str) -> str:
        return _jaccard_predicate_sql(
            "size",
            "other.size",
            f"changes + other.changes - 2 * ({overlap})",
            threshold,
        )

    joined_df = join_skewed(unmatched_df, slices, ["pivot", "slice"])
    joined_df = joined_df.withColumn(
        "others",
        expr("filter(others, other -> other.linked OR other.line_id < line_id)"),
    )
    joined_df = joined_df.withColumn(
        "recurring", expr("array_intersect(flatten(others.gained), gained)")
    )
    max_overlap = "least(size(lost), size(other.lost)) + least(size(recurring), size(other.gained))"
    exact_overlap = "size(array_intersect(lost, other.lost)) + size(array_intersect(other.gained, recurring))"
    matches_sql = f"filter(others, other -> {build_match_sql(max_overlap)} AND {build_match_sql(exact_overlap)})"
    match_ids_sql = f"array_distinct(transform({matches_sql}, other -> if(other.linked, pivot, other.line_id)))"
    return joined_df.selectExpr("line_id", f"explode({match_ids_sql}) AS partner")


def _get_removed_lines(candidates: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the line numbers to remove from each ``doc``: all but the first occurrence in each component."""
    occurrences = materialize_with_shuffle_cleanup(
        with_root(candidates, "line_id", roots).select("root", "id", "doc", "number")
    )
    first_occurrences = first_per_key(
        occurrences, ["root"], ascending("id", "doc", "number")
    )
    duplicates = occurrences.join(first_occurrences, ["doc", "number"], "left_anti")
    return duplicates.groupBy("doc").agg(
        sort_array(collect_set("number")).alias("removed_lines")
    )


def drop_repeated_lines(
    docs: DataFrame,
    *,
    shingle: int = 8,
    threshold: float = 0.8,
    bands: int = 8,
    band_size: int = 4,
    key: str = "doc_id",
    text: str = "text",
    slice_shingles: int = 16_384,
) -> DataFrame:
    """Deduplicate the lines of ``text`` across ``docs``, adding ``n_lines`` (the original count) and ``removed_lines``.

    Two lines match when their sets of ``shingle``-character shingles have a Jaccard similarity of at least
    ``threshold``. Each connected component keeps the line with the smallest ``key`` (nulls last), then the lowest
    zero-based line number. There are no false positives. A pair with similarity s is missed with a probability of
    about ``(1 - s ** band_size) ** bands``: by default 1.5% at 0.8, 0.3% at 0.85 and 0.02% at 0.9. Identical lines
    are never missed. ``slice_shingles`` limits how much of a bucket one task holds and doesn't affect the result.

    Lines are split on line feeds and never truncated. A line shorter than a shingle only matches identical lines.
    Blank lines are always kept. Null text stays null and, like empty text, has no lines. Rows with the same key and
    text count as one document and get the same result. Empty input returns an empty result.
    """
    if min(shingle, bands, band_size) < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "sizes must be at least 1, and the threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    packed_df = pack_columns(
        docs, id=col(key), doc=xxhash64(key, text), text=col(text).cast("string")
    )
    lines = _explode_lines(packed_df)

    with short_lived(docs.sparkSession) as materialize_temp:
        signatures = materialize_temp(
            _compute_minhash_signatures(lines, shingle, bands, band_size)
        )
        pairs = materialize_temp(_find_bucket_pivots(signatures))
        candidates = materialize_temp(_get_candidate_lines(lines, signatures, pairs))
        members = materialize_temp(
            _compare_to_pivots(pairs, candidates, shingle, exact_threshold)
        )
        pivot_edges = members.filter("linked").select("line_id", "pivot")
        edges = materialize_temp(
            pivot_edges.union(
                _find_non_pivot_edges(members, exact_threshold, slice_shingles)
            )
        )
        removed_df = materialize_with_shuffle_cleanup(
            _get_removed_lines(candidates, find_min_roots(edges))
        )

    removed_df = broadcast_if_small(removed_df, 4 * size("removed_lines"))
    original_text = col("row")[text].cast("string")
    joined_df = (
        packed_df.select("row", "doc")
        .join(removed_df, "doc", "left")
        .withColumn("lines", split(original_text, "\n"))
    )
    retained_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed_lines), number -> lines[number])"
    )
    return unpack_columns(
        joined_df,
        **{
            text: when(col("removed_lines").isNull(), original_text).otherwise(
                array_join(retained_lines, "\n")
            )
        },
        n_lines=when(original_text != "", size("lines")).otherwise(0).cast("bigint"),
        removed_lines=coalesce("removed_lines", array().cast("array<int>")),
    )
