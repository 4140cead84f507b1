"""Jobs that run user-supplied SQL against input and stored tables."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators.frames import union_all
from tillmark.plans import job, storing_job
from tillmark.plans.defaults import AS_OF, SEASON_END, SEASON_START, YEAR_START
from tillmark.sources import catalog
from tillmark.sources.workspace import Workspace

SKU_TOTALS_SCRIPT = (
    f"""CREATE OR REPLACE TEMPORARY VIEW sold_this_year AS
        SELECT * FROM daily_sales WHERE sale_date >= DATE '{YEAR_START}' AND units > 0""",
    """CREATE OR REPLACE TEMPORARY TABLE sku_store_totals AS
       SELECT sku_id, store_id, sum(units) AS units, sum(amount) AS amount
       FROM sold_this_year GROUP BY sku_id, store_id""",
    """CREATE OR REPLACE TABLE sku_totals AS
       SELECT sku_id, count(store_id) AS store_count, sum(units) AS units,
              CAST(sum(amount) AS DECIMAL(28, 2)) AS amount
       FROM sku_store_totals GROUP BY sku_id""",
)

STORE_SALES_QUERY = """
    SELECT store_id, count(*) AS row_count, sum(amount) AS amount
    FROM daily_sales
    WHERE sale_date >= first_day AND sale_date <= last_day AND units >= min_units
    GROUP BY store_id"""
STORE_SALES_ARGUMENTS = {"first_day": "DATE", "last_day": "DATE", "min_units": "INT"}


def _build_query_arguments(
    first_day: date, last_day: date, min_units: int
) -> dict[str, Any]:
    return {"first_day": first_day, "last_day": last_day, "min_units": min_units}


@storing_job
def sql_script_to_table(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    statements: Sequence[str] = SKU_TOTALS_SCRIPT,
    reads: Sequence[str] = ("daily_sales",),
    table: str = "sku_totals",
    expires: bool = True,
) -> DataFrame:
    """Run SQL statements in order and save the final result as a table, by default with a seven-hour TTL.

    Statements can reference the stored or input tables in ``reads``. ``CREATE OR REPLACE TABLE name AS`` writes a
    table to ``out_dir``; its ``TEMPORARY`` form is session-scoped. If the final statement is a plain query, its
    result is saved as ``table``. The default script aggregates this year's sales by SKU.
    """
    workspace = Workspace(spark, out_dir)

    def save_and_register(name: str, df: DataFrame) -> DataFrame:
        catalog.save_result(
            df, workspace.table(name), catalog.TABLE_TTL if expires else None
        )
        return catalog.register_table(workspace.table(name), name)

    catalog.register_tables(workspace, data_dir, reads)
    return catalog.run_statements(
        spark, statements, keep=save_and_register, result_name=table
    )


@job
def saved_query_call(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    name: str = "store_sales",
    sql: str = STORE_SALES_QUERY,
    arguments: Mapping[str, str] = STORE_SALES_ARGUMENTS,
    reads: Sequence[str] = ("daily_sales",),
    calls: Sequence[Mapping[str, Any]] = (
        _build_query_arguments(YEAR_START, AS_OF, 1),
        _build_query_arguments(SEASON_START, SEASON_END, 5),
    ),
) -> DataFrame:
    """Save a named query with typed parameters and union the results of ``calls``, tagged with ``call_no``.

    The default query aggregates sales by store, filtered by date range and minimum units per row. With ``out_dir``,
    the query is persisted there for ``call_saved_query`` and can read the tables in that directory.
    """
    catalog.store_query(
        Workspace(spark, out_dir), data_dir, name, sql, arguments, reads
    )
    return union_all(
        catalog.call_query(spark, name, **values).selectExpr(
            f"{call_no} AS call_no", "*"
        )
        for call_no, values in enumerate(calls, start=1)
    )


@job
def call_saved_query(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str,
    name: str,
    values: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a query previously saved in ``out_dir`` against the current table data."""
    return catalog.call_stored_query(
        Workspace(spark, out_dir), data_dir, name, values or {}
    )
