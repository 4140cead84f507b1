"""DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    translate,
    try_divide,
    xxhash64,
)

from tillmark.operators.frames import join_null_safe
from tillmark.sources.scratch import materialize_with_shuffle_cleanup

_MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_NARROW_ROW = 64


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so results don't depend on the locale or Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def pack_columns(df: DataFrame, /, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so ``working_cols`` can be added without name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def unpack_columns(
    df: DataFrame, /, *result_cols: str, **computed_cols: Column
) -> DataFrame:
    """Flatten the ``row`` struct and add the given columns, replacing any with the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns |= {name.lower(): col(name) for name in result_cols}
    columns |= {
        name.lower(): column.alias(name) for name, column in computed_cols.items()
    }
    return df.select(*columns.values())


def broadcast_if_small(df: DataFrame, extra_row_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if its estimated size is within the limit."""
    estimated_bytes = (
        df.agg(F.sum(lit(_BYTES_PER_NARROW_ROW) + extra_row_bytes)).first()[0] or 0
    )
    return broadcast(df) if estimated_bytes <= _MAX_BROADCAST_BYTES else df


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, a consecutive zero-based row number within each group. Groups may span partitions.

    Rows are numbered within the range partitions of a global sort. The window runs only over per-partition counts.
    """
    index_cols = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = materialize_with_shuffle_cleanup(
        df.orderBy(*group_cols, *order_by).withColumns(index_cols)
    )
    partition_stats = sorted_df.groupBy(*group_cols, "_range").agg(
        count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    rows_before = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    ) - col("_rows")
    offsets = materialize_with_shuffle_cleanup(
        partition_stats.select(
            *group_cols, "_range", (rows_before - col("_first")).alias("_shift")
        )
    )
    joined_df = join_null_safe(sorted_df, offsets, [*group_cols, "_range"])
    return joined_df.withColumn("position", expr("_serial + _shift")).drop(
        "_range", "_serial", "_shift"
    )


def deduplicate_labels(labels: DataFrame, key: str, label: str) -> DataFrame:
    """Return one ``label`` (0 or 1) per ``id``, dropping nulls and ids with conflicting labels."""
    valid_labels = labels.select(
        col(key).alias("id"), col(label).cast("boolean").cast("int").alias("label")
    ).dropna()
    label_ranges = valid_labels.groupBy("id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")


def bounded_sample(
    df: DataFrame, strata: Sequence[str], cost: Column, budget: int, seed: int
) -> DataFrame:
    """Take a deterministic stratified sample by ``id``, with a total ``cost`` of about ``budget`` per stratum.

    Strata under budget are kept in full. Intended for a small number of strata.
    """
    rates = df.groupBy(*strata).agg(try_divide(lit(budget), F.sum(cost)).alias("_rate"))
    sampled_df = df.join(materialize_with_shuffle_cleanup(rates), list(strata)).filter(
        uniform(lit(seed), "id") < col("_rate")
    )
    return sampled_df.drop("_rate").distinct()
