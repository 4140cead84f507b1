"""URL filtering using explicit rules and a trie of path templates learned from labelled pages.

Each host has a trie whose edges are path segments. Numbers and identifiers are first replaced with
placeholders. At each level, sibling branches and their subtrees are then merged into a wildcard unless their
junk rates differ significantly. A leaf is a template such as ``/tag/*/{n}``. It is blocked when nearly all of
its labelled pages are junk, after smoothing towards the host's junk rate. The trie is built from counts per
normalised path, using aggregations and joins that Spark can split, so it tolerates any skew between hosts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    get,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillmark.llm.frames import lower_ascii, pack_columns, unpack_columns
from tillmark.operators.frames import join_skewed, union_all
from tillmark.sources.scratch import materialize_with_shuffle_cleanup

_IDENTIFIER_PATTERN = (
    r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}+)\b"
)
_MARKUP_PATTERN = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)"
)
_COUNT_COLUMNS = ("urls", "labelled", "junk")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, matching paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as it is written, such as ``example.com/en/``."""
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text from the first ``://`` to a ``/``, ``?`` or ``#``; empty if absent."""
    return lower_ascii(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path without its query string or fragment; empty if absent."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def looks_like_junk(
    html: Column, min_words: int = 20, max_symbols_per_word: float = 0.2
) -> Column:
    """Return a weak junk label for unrated pages: too few visible words, or too many ``!`` and ``|`` per word.

    The label is null when ``html`` is null.
    """
    visible_text = array(regexp_replace(html, _MARKUP_PATTERN, " "))
    counts = transform(
        visible_text,
        lambda text: array(*(regexp_count(text, lit(p)) for p in (r"\S+", "[!|]"))),
    )
    return transform(
        counts, lambda n: (n[0] < min_words) | (n[1] > max_symbols_per_word * n[0])
    )[0]


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    host, path = col("host"), col("path")
    best_rule = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.name), -len(rule.host), rule.verdict != "block"),
    ):
        matches = concat(lit("."), host).endswith(
            lower_ascii(lit(f".{rule.host}"))
        ) & path.startswith(rule.path)
        best_rule = best_rule.when(
            matches,
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
    return best_rule


def _normalise_path(path: Column) -> Column:
    """Split a path into segments, replacing identifiers and numbers with placeholders."""
    normalised = regexp_replace(
        regexp_replace(path, _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return regexp_extract_all(normalised, lit("[^/]+"), 0)


def _sum_counts(
    df: DataFrame, group_keys: Sequence[str], prefix: str = ""
) -> DataFrame:
    return df.groupBy(*group_keys).agg(
        *(F.sum(column).alias(prefix + column) for column in _COUNT_COLUMNS)
    )


def _build_trie_edges(
    segments: DataFrame, node_keys: Sequence[str], min_urls: int, z_threshold: float
) -> DataFrame:
    """Map each ``segment`` under a node to its ``edge`` label: the segment itself or a wildcard."""
    branches = _sum_counts(segments, [*node_keys, "segment"])
    with_totals = join_skewed(
        branches, _sum_counts(branches, node_keys, "all_"), node_keys
    )

    # The z-score of a two-proportion test between a branch and its siblings.
    pooled_rate = try_divide("all_junk", "all_labelled")
    variance = (
        col("labelled")
        * pooled_rate
        * (1 - pooled_rate)
        * (1 - try_divide("labelled", "all_labelled"))
    )
    z = try_divide(F.abs(col("junk") - col("labelled") * pooled_rate), sqrt(variance))
    keep_segment = (col("urls") >= min_urls) & (
        (z >= z_threshold) | (col("urls") == col("all_urls"))
    )
    return with_totals.select(
        *node_keys,
        "segment",
        when(keep_segment, col("segment")).otherwise("*").alias("edge"),
    )


def _extend_templates_one_level(
    shapes: DataFrame, level: int, min_urls: int, z_threshold: float
) -> DataFrame:
    """Append the next segment, or the wildcard it merges into, to each path shape's ``template``."""
    node_keys = ["host", "template"]
    shapes = shapes.withColumn("segment", coalesce(get("shape", level), lit("")))
    edges = _build_trie_edges(
        shapes.filter("segment <> ''"), node_keys, min_urls, z_threshold
    )
    extended = join_skewed(shapes, edges, [*node_keys, "segment"], "left")
    return extended.withColumn("template", concat_ws("/", "template", "edge")).drop(
        "segment", "edge"
    )


def _extend_templates_past_branch(
    shapes: DataFrame, min_urls: int, z_threshold: float
) -> DataFrame:
    """Extend each ``template`` from its ``level`` up to and including the next level where the trie branches.

    The shapes share a node until then, so all those levels are evaluated in one pass, regardless of path length.
    """
    shapes = shapes.withColumns(
        {"id": xxhash64("host", "shape"), "node": xxhash64("host", "template", "level")}
    )
    segments = shapes.select(
        "id",
        "node",
        "level",
        *_COUNT_COLUMNS,
        posexplode("shape").alias("place", "segment"),
    )
    segments = segments.filter("place >= level")
    edges = materialize_with_shuffle_cleanup(
        _build_trie_edges(segments, ["node", "place"], min_urls, z_threshold)
    )
    branch_points = (
        edges.groupBy("node", "place")
        .agg(expr("min(edge) <> max(edge) AS forks"))
        .filter("forks")
    )
    first_branch_points = branch_points.groupBy("node").agg(
        F.min("place").alias("fork")
    )
    selected_edges = join_skewed(edges, first_branch_points, ["node"], "left").filter(
        "fork IS NULL OR place <= fork"
    )

    segment_edges = join_skewed(segments, selected_edges, ["node", "place", "segment"])
    suffixes = segment_edges.groupBy("id").agg(
        expr("sort_array(collect_list(struct(place, edge))).edge AS way")
    )
    updates = {
        "template": concat_ws("/", "template", "way"),
        "level": col("level") + size("way"),
    }
    return shapes.join(suffixes, "id").withColumns(updates).drop("id", "node", "way")


def _extend_templates_to_leaves(
    shapes: DataFrame, level: int, min_urls: int, z_threshold: float
) -> DataFrame:
    """Extend templates from ``level`` while their node has enough URLs and mixed labels. Truncate others with ``**``."""
    node_keys = ["host", "template", "level"]
    finished = []
    should_split = expr(
        f"urls >= {min_urls} AND junk > 0 AND junk < labelled AS splits"
    )
    shapes = shapes.withColumn("level", lit(level))
    while True:
        finished.append(shapes.filter("size(shape) <= level"))
        remaining = shapes.filter("size(shape) > level")
        remaining = materialize_with_shuffle_cleanup(
            join_skewed(
                remaining,
                _sum_counts(remaining, node_keys).select(*node_keys, should_split),
                node_keys,
            )
        )
        finished.append(
            remaining.filter("NOT splits").withColumn(
                "template", concat("template", lit("/**"))
            )
        )
        if (to_split := remaining.filter("splits").drop("splits")).isEmpty():
            return union_all(finished).drop("level", "splits")
        shapes = materialize_with_shuffle_cleanup(
            _extend_templates_past_branch(to_split, min_urls, z_threshold)
        )


def _with_purity(shapes: DataFrame, prior: float, smoothing: float) -> DataFrame:
    leaves = join_skewed(
        _sum_counts(shapes, ["host", "template"]),
        _sum_counts(shapes, ["host"], "host_"),
        ["host"],
    )
    host_junk_rate = (col("host_junk") + smoothing * prior) / (
        col("host_labelled") + smoothing
    )
    purity = (col("junk") + smoothing * host_junk_rate) / (col("labelled") + smoothing)
    scored = join_skewed(
        shapes,
        leaves.select("host", "template", purity.alias("junk_purity")),
        ["host", "template"],
    )
    return scored.select("host", "shape", "template", "junk_purity")


def with_url_verdicts(
    pages: DataFrame,
    is_junk: Column,
    rules: Sequence[Rule] = (),
    *,
    url_column: str = "url",
    block_threshold: float = 0.8,
    prior: float = 0.1,
    smoothing: float = 4.0,
    min_urls: int = 5,
    z_threshold: float = 3.0,
    depth: int = 6,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``junk_purity`` to every row of ``pages``.

    ``is_junk`` is a page's boolean label, or null for unlabelled URLs. The longest match in ``rules`` takes
    precedence; ties go to the longer host, then to a block rule. URLs that match no rule are blocked when their
    template's ``junk_purity`` is at least ``block_threshold``. Purity is the junk rate of the template's labelled
    pages, smoothed towards the host's rate with ``smoothing`` pseudo-counts. The host's rate is smoothed towards
    ``prior`` in the same way.

    A branch keeps its literal segment if it has at least ``min_urls`` URLs and either no siblings or a junk rate
    at least ``z_threshold`` standard errors from theirs. The first ``depth`` segments always get an edge each.
    Beyond that, the trie keeps growing wherever a node has at least ``min_urls`` URLs and mixed labels; otherwise
    the remaining segments collapse into a single ``**``.

    A null URL, or one without ``://``, gets an empty host and path and is classified like any other. Duplicate
    rows are each counted and returned. A host without labels has purity ``prior``. Empty input gives empty output.
    """
    url = col(url_column)
    packed = pack_columns(
        pages, host=extract_host(url), path=extract_path(url), junk=is_junk.cast("int")
    )
    packed = packed.withColumn("shape", _normalise_path(col("path")))

    by_label = packed.groupBy("host", "shape", "junk").agg(count("*").alias("urls"))
    counts = by_label.withColumns(
        {"labelled": expr("nvl2(junk, urls, 0)"), "junk": expr("nvl(junk, 0) * urls")}
    )
    shapes = materialize_with_shuffle_cleanup(
        _sum_counts(counts, ["host", "shape"]).withColumn("template", lit(""))
    )
    max_segments = shapes.agg(F.max(size("shape"))).first()[0] or 0
    for level in range(min(max_segments, depth)):
        shapes = materialize_with_shuffle_cleanup(
            _extend_templates_one_level(shapes, level, min_urls, z_threshold)
        )
    if max_segments > depth:
        shapes = _extend_templates_to_leaves(shapes, depth, min_urls, z_threshold)
    templates = materialize_with_shuffle_cleanup(_with_purity(shapes, prior, smoothing))

    scored = join_skewed(packed.drop("junk"), templates, ["host", "shape"]).withColumn(
        "rule", _match_longest_rule(rules)
    )
    template_verdict = when(col("junk_purity") >= block_threshold, "block").otherwise(
        "allow"
    )
    classified = scored.withColumns(
        {
            "rule": col("rule.name"),
            "verdict": coalesce("rule.verdict", template_verdict),
        }
    )
    return unpack_columns(
        classified, "host", "path", "rule", "verdict", "template", "junk_purity"
    )
