"""Mix sources to target weights using systematic sampling.

All documents in a source have the same expected number of copies: the source's target divided by its size. A random
offset is added to the cumulative sum of expected copies, and a document is emitted once for each integer the sum
crosses. Documents are sorted by size, so a source's sampled size differs from its target by less than its longest
document. The prefix sums are distributed, so sources can be arbitrarily large.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    try_divide,
    when,
    xxhash64,
)

from tillmark.llm.frames import pack_columns, uniform, unpack_columns, with_position
from tillmark.operators.frames import join_null_safe, create_literal_df
from tillmark.sources.scratch import materialize_with_shuffle_cleanup

# A mapping of source to weight, or a sequence cycled over the sources in code point order (nulls last).
Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_literal_df(
            sources.sparkSession, "source string, weight double", rows
        )
        return join_null_safe(sources, weights_df, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    weight_cycle = lit([float(weight) for weight in weights])
    indexed_sources = with_position(sources, [], [asc_nulls_last("source")])
    return indexed_sources.withColumn(
        "weight", weight_cycle[(col("position") % len(weights)).cast("int")]
    ).drop("position")


def _with_target(sources: DataFrame, volume: float, most_copies: float) -> DataFrame:
    """Allocate ``target`` sizes by weight, capping each source and redistributing the excess to the others."""
    max_target = col("source_size") * float(most_copies)
    size_per_weight = 0.0
    while True:
        is_capped = col("weight") * size_per_weight > max_target
        capped_size = F.sum(col("source_size") * is_capped.cast("int"))
        remaining_budget = F.sum("source_size") * float(volume) - capped_size * float(
            most_copies
        )
        next_size_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight * (
            1 + 1e-12
        ):
            return sources.withColumn(
                "target", least(col("weight") * size_per_weight, max_target)
            )
        size_per_weight = next_size_per_weight


def with_copies(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    *,
    volume: float = 1.0,
    most_copies: float = 2.0,
    source: str = "source",
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies`` in the mix.

    A budget of ``volume`` times the total size is allocated to sources by ``weights``. Each target is capped at
    ``most_copies`` times the source's size. The excess is redistributed by weight, or dropped if no source has
    capacity. The result is deterministic for a given ``seed``, regardless of partitioning.

    Null is treated as a regular source. A source that is missing from the weight mapping or has zero size gets a
    target of 0 and no copies. Null or negative sizes count as 0, and those rows are sampled like the rest of their
    source. Duplicate rows count as separate documents. Selection is nondeterministic only among rows with the same
    source, size and key. Empty input returns an empty result.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, volume, most_copies) < 0:
        raise ValueError(
            "weights must be given, and neither they nor the limits may be negative"
        )
    packed_df = pack_columns(
        docs,
        source=col(source).cast("string"),
        size=greatest(size.cast("bigint"), lit(0)),
        luck=xxhash64(lit(seed), key),
    )
    packed_df = with_position(packed_df, ["source"], ["size", "luck"])
    sources = _with_weight(
        packed_df.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    sampling_plan = join_null_safe(
        packed_df,
        _with_target(materialize_with_shuffle_cleanup(sources), volume, most_copies),
        ["source"],
    )

    # Expected copies are constant within a source, so the prefix sum is position * expected_copies.
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0))
    base_copies = floor(expected_copies)
    offset = uniform(lit(seed), "source")
    before, after = (
        floor((col("position") + step) * (expected_copies - base_copies) + offset)
        for step in (0, 1)
    )
    return unpack_columns(
        sampling_plan,
        "size",
        "source_size",
        "target",
        copies=base_copies + least(after - before, lit(1)),
    )


def mix(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    *,
    source: str = "source",
    key: str = "doc_id",
    **options,
) -> DataFrame:
    """Resample ``docs``, emitting each row unchanged as many times as ``with_copies`` specifies."""
    packed_df = pack_columns(docs, source=col(source), id=col(key), size=size)
    sampling_plan = with_copies(packed_df, weights, col("size"), key="id", **options)
    return unpack_columns(
        sampling_plan.withColumn(
            "copy", explode(array_repeat(lit(0), col("copies").cast("int")))
        )
    )
