"""Data quality checks on keys, counts and totals, for use during development and between job stages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr

from tillmark.functions.text import quoted
from tillmark.operators.frames import join_skewed, union_all, nan_to_null


class CheckFailed(RuntimeError):
    """Raised when a job's output fails a data quality check."""


def control_totals(
    df: DataFrame,
    distinct_counts: Mapping[str, Sequence[str]] | None = None,
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row with ``row_count``, the named exact distinct counts and ``sum_<column>`` to two decimals.

    A distinct count may span several columns and ignores combinations containing a null. Each count scans only
    its own columns, which is cheaper than a single aggregate that replicates every wide row once per count.
    """
    df = nan_to_null(df)
    sum_exprs = {
        f"sum_{name}": f"CAST(sum({quoted(name)}) AS DECIMAL(28, 2))"
        for name in sum_columns
    }
    count_exprs = {
        name: f"count(DISTINCT {', '.join(map(quoted, columns))})"
        for name, columns in (distinct_counts or {}).items()
    }
    metric_groups = [
        {"row_count": "count(*)"} | sum_exprs,
        *({name: sql} for name, sql in count_exprs.items()),
    ]
    return compare_stages([], *((df, metrics) for metrics in metric_groups)).select(
        "row_count", *map(quoted, count_exprs | sum_exprs)
    )


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``null_count``, including NaN values, along with the table's ``row_count``."""
    null_count_exprs = (
        f"count_if({quoted(name)} IS NULL) AS {quoted(name)}" for name in columns
    )
    counts = nan_to_null(df).selectExpr("count(*) AS _rows", *null_count_exprs)
    unpivoted = counts.unpivot("_rows", None, "column_name", "null_count")
    return unpivoted.selectExpr("column_name", "null_count", "_rows AS row_count")


def count_rows_per_key(
    df: DataFrame, keys: Sequence[str], **distinct_counts: str
) -> DataFrame:
    """Return ``row_count`` and the named distinct counts of other columns for each candidate key value.

    A row count above 1 means the key isn't unique. A distinct count above 1 means that column
    isn't functionally dependent on the key.
    """
    count_exprs = (
        count_distinct(column).alias(name) for name, column in distinct_counts.items()
    )
    return df.groupBy(*keys).agg(count("*").alias("row_count"), *count_exprs)


def find_unmatched_rows(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` with no matching key in ``other``."""
    return join_skewed(df, other.select(*keys).distinct(), keys, "left_anti")


def compare_stages(
    keys: Sequence[str], *stages: tuple[DataFrame, Mapping[str, str]]
) -> DataFrame:
    """Aggregate several DataFrames by the same keys and combine their metrics into one row per key.

    Each stage is a DataFrame and a mapping of metric names to SQL aggregates. A metric is null for keys
    missing from its stage. Null keys match each other like any other value.
    """
    stage_metrics = union_all(
        df.groupBy(*keys).agg(
            *(expr(f"{sql} AS {quoted(name)}") for name, sql in metrics.items())
        )
        for df, metrics in stages
    )
    metric_names = [quoted(name) for _, metrics in stages for name in metrics]
    return stage_metrics.groupBy(*keys).agg(
        *(expr(f"max({name}) AS {name}") for name in metric_names)
    )


def assert_aggregates_equal(
    step_name: str, before: DataFrame, after: DataFrame, *aggregates: str
) -> None:
    """Raise ``CheckFailed`` if any SQL aggregate, such as ``count(*)``, differs between the two DataFrames."""
    stages = (
        (
            df,
            {
                f"{label}_{index}": aggregate
                for index, aggregate in enumerate(aggregates)
            },
        )
        for label, df in (("before", before), ("after", after))
    )
    (row,) = compare_stages([], *stages).collect()
    for aggregate, before_value, after_value in zip(
        aggregates, row, row[len(aggregates) :]
    ):
        if before_value != after_value:
            raise CheckFailed(
                f"{step_name} changed {aggregate} from {before_value} to {after_value}"
            )
