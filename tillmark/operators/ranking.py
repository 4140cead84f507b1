"""Ranking and top-N operators that avoid shuffling a large group or a whole table to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    lit,
    spark_partition_id,
)

from tillmark.operators.frames import join_null_safe
from tillmark.sources.scratch import materialize


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [asc_nulls_last(column) for column in columns]


def descending(*columns: str) -> list[Column]:
    """Return descending sort expressions with nulls last."""
    return [desc_nulls_last(column) for column in columns]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order``.

    Spark applies the limit before and after the shuffle, so a hot key shuffles only one row per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], column: str, *extra_aggs: Column
) -> DataFrame:
    """Return the rows with the maximum ``column`` per key, or all of a key's rows if every value is null.

    ``extra_aggs`` are computed over all of the key's rows, including older ones, and added as columns. Any
    number of rows can tie, so this uses an aggregate and a join, which Spark can split, instead of a window.
    """
    max_per_key = df.groupBy(*keys).agg(F.max(column).alias(column), *extra_aggs)
    return join_null_safe(df, max_per_key, [*keys, column])


def top_n_rows(
    df: DataFrame, order: Sequence[Column], count: int, place: str = "place"
) -> DataFrame:
    """Return the first ``count`` rows by ``order``, with a 1-based row number in the ``place`` column.

    Each task keeps only its local top rows, so the window processes at most ``count`` rows.
    """
    return (
        df.orderBy(*order)
        .limit(count)
        .withColumn(place, F.row_number().over(Window.orderBy(*order)))
    )


def with_preceding_weight(
    df: DataFrame, order: Sequence[Column], weight: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``weight_before``: the total ``weight`` of the rows in the same group that sort strictly earlier.

    This is a parallel prefix sum. Rows are range-partitioned, and each partition's running total is offset
    by the totals of the preceding partitions. Only those totals, one row per partition and group, go
    through a single window.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn("_range", spark_partition_id())
    )
    range_key = [*by, "_range"]

    offset_window = Window.partitionBy(*by).orderBy("_range")
    totals = partitioned.groupBy(*range_key).agg(F.sum(weight).alias("_total"))
    offsets = totals.select(
        *range_key,
        (F.sum("_total").over(offset_window) - col("_total")).alias("_offset")
    )

    running_window = Window.partitionBy(*range_key).orderBy(*order)
    ties_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    local_sums = partitioned.withColumn(
        "_inside", F.sum(weight).over(running_window) - F.sum(weight).over(ties_window)
    )
    return (
        join_null_safe(local_sums, offsets, range_key)
        .withColumn("weight_before", expr("_offset + _inside"))
        .drop("_range", "_offset", "_inside")
    )


def with_rank(df: DataFrame, order: Sequence[Column], rank_col: str) -> DataFrame:
    """Add each row's global rank. Tied rows share a rank."""
    ranked = with_preceding_weight(df, order, lit(1))
    return ranked.withColumn(rank_col, expr("INT(weight_before + 1)")).drop(
        "weight_before"
    )


def with_size_rank(groups: DataFrame, size_col: str, rank_col: str) -> DataFrame:
    """Rank groups by size, largest first. Tied groups share a rank.

    Most groups tie, so only the distinct sizes are ranked. Groups with n members in total have at most
    about sqrt(2n) distinct sizes.
    """
    size_counts = groups.groupBy(size_col).count()
    cumulative_count = F.sum("count").over(Window.orderBy(*descending(size_col)))
    ranks = size_counts.select(
        size_col, (cumulative_count - col("count") + 1).cast("int").alias(rank_col)
    )
    return join_null_safe(groups, ranks, [size_col])
