"""DataFrame utilities shared by the other operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, xxhash64
from pyspark.sql.types import StructType

from tillmark.functions.text import quoted

# Row limit for broadcasting a narrow table (one or two numeric columns) to avoid shuffling a large one.
MAX_BROADCAST_ROWS = 2_000_000


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the rows are embedded in the plan and need no Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(dict(zip(struct_type.names, zip(*rows), strict=True))), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, matching nulls as ``groupBy`` does. Spark can split skewed keys."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(
            f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a standard equi-join that tolerates skewed join keys in ``left``.

    Spark splits a skewed partition across tasks only if both sides come directly from the join's own
    shuffle. A table that was just aggregated by ``keys`` would skip that shuffle, leaving the hot key
    in a single task. A null-safe comparison hashes differently, which forces both sides to be reshuffled.
    """
    return join_null_safe(left, right.dropna(subset=list(keys)), keys, how)


def broadcast_if_few_rows(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow table (one or two numeric columns) unless it exceeds ``MAX_BROADCAST_ROWS``."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def split_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``other`` on ``keys`` and rows that cannot.

    Matching is null-safe, and the keys must have the same types on both sides. If ``other`` exceeds
    ``MAX_BROADCAST_ROWS``, all rows are treated as possible matches.
    """
    if df.isEmpty() or other.count() > MAX_BROADCAST_ROWS:
        return df, df.limit(0)
    hashes = broadcast(other.select(xxhash64(*keys).alias("_hash")))
    condition = xxhash64(*keys) == col("_hash")
    return df.join(hashes, condition, "left_semi"), df.join(
        hashes, condition, "left_anti"
    )


def lookup_rows(df: DataFrame, columns: Sequence[str], /, **filters: Any) -> DataFrame:
    """Select ``columns`` from the rows that match all equality ``filters``, keeping duplicates."""
    for column, value in filters.items():
        df = df.filter(col(column) == value)
    return df.select(*columns)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, since Spark sorts NaN above every number."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return (
        df.withColumns(
            {name: expr(f"nanvl({quoted(name)}, NULL)") for name in float_columns}
        )
        if float_columns
        else df
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types, for example to align join keys. Values that fail to cast become null."""
    return df.withColumns(
        {name: col(quoted(name)).try_cast(dtype) for name, dtype in types.items()}
    )


def repartition_if_needed(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, if it has too few partitions.

    A large input already has enough partitions and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
