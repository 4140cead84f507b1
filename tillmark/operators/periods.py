"""Overlap resolution and range joins for date periods, from ``first_day`` to ``last_day`` inclusive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    collect_set,
    date_add,
    datediff,
    expr,
    unix_date,
)

from tillmark.operators.ranking import first_per_key

BOUND_COLUMNS = ["first_day", "last_day"]

# Range joins bin dates into chunks of 2**4 days, assigned round-robin to 32 slots.
_CHUNK_BITS = 4
_SLOTS = 32


def _split_into_aligned_blocks(periods: DataFrame) -> DataFrame:
    """Split each period into blocks of 2**k days aligned to multiples of 2**k, at most two of each length."""
    exponents_sql = (
        "explode(sequence(0, length(bin(datediff(last_day, first_day) + 1)) - 1))"
    )
    block_range_exprs = {
        "_from": "-shiftright(-unix_date(first_day), _k)",
        "_to": "shiftright(unix_date(last_day) + 1, _k)",
    }
    # Emit the block at either end of the range only if no larger block can cover it.
    edge_blocks_sql = (
        "stack(2, IF(_from & 1 = 1, _from, NULL), IF(_to & 1 = 1, _to - 1, NULL))"
    )
    bound_exprs = {
        "first_day": "shiftleft(_block, _k)",
        "last_day": "shiftleft(_block + 1, _k) - 1",
    }
    return (
        periods.withColumn("_k", expr(exponents_sql))
        .withColumns({name: expr(sql) for name, sql in block_range_exprs.items()})
        .withColumn("_block", expr(edge_blocks_sql))
        .filter("_from < _to AND _block IS NOT NULL")
        .withColumns(
            {
                name: expr(f"date_from_unix_date({sql})")
                for name, sql in bound_exprs.items()
            }
        )
        .select(*periods.columns)
    )


def _split_at_boundaries(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    key_window = Window.partitionBy(*keys)
    starts = collect_set("first_day").over(key_window)
    exclusive_ends = collect_set(date_add("last_day", 1)).over(key_window)
    split_points = expr(
        "sort_array(filter(_cuts, cut -> cut BETWEEN first_day AND date_add(last_day, 1)))"
    )
    intervals = expr(
        """
        explode(transform(slice(_cuts, 2, size(_cuts)),
                          (stop, i) -> named_struct('first_day', _cuts[i], 'last_day', date_sub(stop, 1))))"""
    )
    return (
        blocks.withColumn("_cuts", array_union(starts, exclusive_ends))
        .withColumn("_cuts", split_points)
        .withColumn("_piece", intervals)
        .drop("_cuts", *BOUND_COLUMNS)
        .select("*", "_piece.*")
        .drop("_piece")
    )


def _merge_adjacent_intervals(intervals: DataFrame) -> DataFrame:
    """Merge adjacent intervals that have the same values in all other columns."""
    group_columns = intervals.drop(*BOUND_COLUMNS).columns
    cumulative_days = F.sum(datediff("last_day", "first_day") + 1).over(
        Window.partitionBy(*group_columns).orderBy("first_day")
    )
    runs = intervals.withColumn(
        "_run", unix_date("last_day") - cumulative_days
    ).groupBy(*group_columns, "_run")
    return runs.agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
    ).drop("_run")


def resolve_overlaps(
    periods: DataFrame, keys: Sequence[str], priority_order: Sequence[Column]
) -> DataFrame:
    """Split each key's periods into disjoint intervals, each with the columns of its highest-priority period.

    Periods are first split into aligned blocks of days, as in a segment tree, and deduplicated per block.
    That step is partitioned by block and partially aggregated before the shuffle, so a key may have any number
    of periods. It leaves fewer than two blocks per calendar day for each key, which are resolved in a single
    task. Rows are replicated, so they should be narrow.
    """
    blocks = _split_into_aligned_blocks(periods.filter("first_day <= last_day"))
    intervals = _split_at_boundaries(
        first_per_key(blocks, [*keys, *BOUND_COLUMNS], priority_order), keys
    )
    return _merge_adjacent_intervals(
        first_per_key(intervals, [*keys, "first_day"], priority_order)
    )


def join_periods(
    df: DataFrame, periods: DataFrame, keys: Sequence[str], date_column: str
) -> DataFrame:
    """Left-join each row to the periods that share its key and contain its ``date_column``. Nulls never match.

    The date's slot is part of the join key, which spreads a hot key over many tasks and limits
    comparisons to periods near the row's date. Slots wrap around, so an open-ended period is
    replicated at most once per slot.
    """

    def chunk_index_sql(column: str) -> str:
        return f"shiftright(unix_date({column}), {_CHUNK_BITS})"

    first_chunk = chunk_index_sql("first_day")
    last_chunk = chunk_index_sql("last_day")
    slotted_periods = periods.withColumn(
        "_slot",
        expr(
            f"explode(sequence({first_chunk}, least({last_chunk}, {first_chunk} + {_SLOTS - 1})))"
        ),
    ).withColumnsRenamed({key: f"_period_{key}" for key in keys})
    join_conditions = [
        *(f"{key} = _period_{key}" for key in keys),
        f"pmod({chunk_index_sql(date_column)}, {_SLOTS}) = pmod(_slot, {_SLOTS})",
        f"{date_column} >= first_day AND {date_column} <= last_day",
    ]
    joined = df.join(slotted_periods, expr(" AND ".join(join_conditions)), "left")
    return joined.drop(
        "_slot", "first_day", "last_day", *(f"_period_{key}" for key in keys)
    )
