"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmark.sources.inputs import SCHEMAS, table_path

# Disable automatic broadcast joins and partition coalescing to simulate large tables.
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def sample_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_arrow_table(
    schema: str, rows: Iterable[Mapping[str, Any] | tuple]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts (missing keys are null). Dates, times and decimals may be strings."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    rows = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    assert all(set(row) <= set(arrow_schema.names) for row in rows)

    def build_column(field: pa.Field) -> pa.Array:
        values = [row.get(field.name) for row in rows]
        if pa.types.is_temporal(field.type) or pa.types.is_decimal(field.type):
            return pa.array(
                [None if value is None else str(value) for value in values], pa.string()
            ).cast(field.type)
        return pa.array(values, field.type)

    return pa.table(
        [build_column(field) for field in arrow_schema], schema=arrow_schema
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping[str, Any] | tuple] = ()
) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping[str, Any] | tuple]) -> str:
    """Write the input tables to ``data_dir`` and return its path. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), table_path(data_dir, name)
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return _values_match(list(left.items()), list(right.items()))
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def assert_rows(
    actual: DataFrame | pa.Table | list[tuple],
    expected: DataFrame | pa.Table | Iterable[tuple],
) -> None:
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    actual, expected = (
        (
            collect_sorted_rows(rows)
            if isinstance(rows, DataFrame | pa.Table)
            else sorted(rows, key=_sort_key)
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert left == right or _values_match(left, right), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the result's column names, non-nested types and rows match the SQL query's output."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(actual_field.type)
            or actual_field.type == expected_field.type
        ), f"{actual_field} != {expected_field}"
    assert_rows(actual, expected)


def money(value: float | str) -> Decimal:
    """Convert an amount to a Decimal rounded to two decimal places."""
    return Decimal(str(value)).quantize(Decimal("0.01"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def with_task_failure(df: DataFrame) -> DataFrame:
    """Return ``df`` with an injected task failure to simulate losing the cluster during a write."""
    return df.where("raise_error('the cluster failed' || rand()) IS NULL")


def reference_p_value(t: float, dof: int) -> float:
    """Compute the two-sided p-value by integrating the Student's t density with Simpson's rule."""
    angles = np.linspace(math.atan(abs(t) / math.sqrt(dof)), math.pi / 2, 200_001)
    density = np.abs(np.cos(angles)) ** (dof - 1)
    area = (
        (angles[1] - angles[0])
        / 3
        * (density[:-1:2] + 4 * density[1::2] + density[2::2]).sum()
    )
    return float(
        2
        * area
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
    )
