"""Catalog helpers for SQL scripts, views, saved queries and table expiration."""

import logging
import re
import time
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.text import quoted
from tillmark.sources.inputs import table_path
from tillmark.sources.outputs import Table
from tillmark.sources.workspace import Workspace

log = logging.getLogger(__name__)

TABLE_TTL = timedelta(hours=7)

# Spark's built-in catalog supports neither temporary tables nor safe table replacement, so both are emulated here.
_CTAS_PATTERN = re.compile(
    r"\s*CREATE\s+OR\s+REPLACE\s+(TEMP(?:ORARY)?\s+)?TABLE\s+(\w+)\s+AS\b",
    re.IGNORECASE,
)

Materializer = Callable[[str, DataFrame], DataFrame]


def _quote_qualified_name(name: str) -> str:
    return ".".join(map(quoted, name.split(".")))


def register_tables(
    workspace: Workspace, data_dir: str | None, tables: Sequence[str]
) -> None:
    """Register stored and input tables as temporary views, refreshing cached inputs to avoid stale reads."""
    for table in tables:
        if data_dir:
            workspace.spark.catalog.refreshByPath(table_path(data_dir, table))
        workspace.read(table, data_dir).createOrReplaceTempView(quoted(table))


def register_table(table: Table, name: str) -> DataFrame:
    """Register a stored table's current version as the view ``name`` and return the view as a DataFrame.

    An unqualified name creates a temporary view. ``database.name`` creates a persistent view in the shared catalog.
    """
    spark = table.spark
    if "." in name:
        union_sql = " UNION ALL ".join(
            f"SELECT * FROM parquet.{quoted(folder)}" for folder in table.folders()
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_qualified_name(name)} AS {union_sql}"
        )
    else:
        table.read().createOrReplaceTempView(quoted(name))
    return spark.table(_quote_qualified_name(name))


def _cache_as_temp_view(name: str, rows: DataFrame) -> DataFrame:
    rows.sparkSession.catalog.dropTempView(name)
    rows.createTempView(name)
    return rows.sparkSession.table(name).cache()


def run_statements(
    spark: SparkSession,
    statements: str | Sequence[str],
    arguments: Mapping[str, Any] | None = None,
    *,
    keep: Materializer | None = None,
    result_name: str | None = None,
) -> DataFrame:
    """Run one or more SQL statements in order, stopping at the first failure.

    ``arguments`` are bound to ``:name`` parameter markers. The final statement's result is returned lazily;
    earlier queries are fully evaluated so that they can serve as assertions.

    With ``keep``, ``CREATE OR REPLACE TABLE name AS query`` calls ``keep(name, rows)``, and its ``TEMPORARY`` form
    caches the rows as a temporary view. If the final statement creates no table, it is saved as ``result_name``.
    """
    statements = [statements] if isinstance(statements, str) else list(statements)
    if not statements:
        raise ValueError("there is no statement to run")
    for statement_no, statement in enumerate(statements, start=1):
        start_time = time.monotonic()
        try:
            ctas = keep and _CTAS_PATTERN.match(statement)
            result = spark.sql(
                statement[ctas.end() :] if ctas else statement,
                args=dict(arguments or {}) or None,
            )
            if ctas:
                temporary, name = ctas.groups()
                result = (_cache_as_temp_view if temporary else keep)(name, result)
            elif statement_no == len(statements):
                result = keep(result_name, result) if keep and result_name else result
            elif not result.isLocal():
                result.write.format("noop").mode("append").save()
        except Exception as exc:
            exc.add_note(f"in statement {statement_no} of {len(statements)}")
            raise
        log.info(
            "statement %d of %d took %.1f s",
            statement_no,
            len(statements),
            time.monotonic() - start_time,
        )
    return result


def save_result(
    result: DataFrame, table: Table, lifetime: timedelta | None = TABLE_TTL
) -> DataFrame:
    """Create or replace ``table`` and record its expiration time. ``lifetime=None`` disables expiration."""
    created_at = datetime.now(UTC)
    expires_at = None if lifetime is None else (created_at + lifetime).isoformat()
    return table.replace(
        result, created_at=created_at.isoformat(), expires_at=expires_at
    )


def has_expired(table: Table, now: datetime | None = None) -> bool:
    """Return whether the table has expired and can be deleted by a retention job."""
    expires_at = table.properties().get("expires_at")
    return expires_at is not None and datetime.fromisoformat(expires_at) <= (
        now or datetime.now(UTC)
    )


def save_query(
    spark: SparkSession,
    name: str,
    sql: str,
    arguments: Mapping[str, str],
    *,
    shared: bool = False,
) -> None:
    """Create or replace a named query as a SQL table function. ``arguments`` maps parameter names to SQL types.

    The function is session-scoped by default. With ``shared``, it is persisted in the current database for all
    sessions and can only read tables that are also in the catalog.
    """
    scope = "" if shared else "TEMPORARY"
    signature = ", ".join(
        f"{quoted(argument)} {sql_type}" for argument, sql_type in arguments.items()
    )
    spark.sql(
        f"CREATE OR REPLACE {scope} FUNCTION {quoted(name)}({signature}) RETURNS TABLE RETURN {sql}"
    )


def call_query(spark: SparkSession, name: str, /, **values: Any) -> DataFrame:
    """Call a saved query. Spark raises an error for missing or unknown arguments."""
    placeholders = ", ".join(f"{quoted(argument)} => ?" for argument in values)
    return spark.sql(
        f"SELECT * FROM {quoted(name)}({placeholders})", args=list(values.values())
    )


def store_query(
    workspace: Workspace,
    data_dir: str | None,
    name: str,
    sql: str,
    arguments: Mapping[str, str],
    tables: Sequence[str],
) -> None:
    """Create or replace a named query in the workspace for use by later processes. Invalid SQL raises an error."""
    register_tables(workspace, data_dir, tables)
    save_query(workspace.spark, name, sql, arguments)
    workspace.query(name).save(
        lambda folder: None, sql=sql, arguments=dict(arguments), reads=list(tables)
    )


def call_stored_query(
    workspace: Workspace, data_dir: str | None, name: str, values: Mapping[str, Any]
) -> DataFrame:
    """Load a named query from the workspace and run it against the current data in its source tables."""
    if not (definition := workspace.query(name).properties()):
        raise FileNotFoundError(
            f"no query named {name} has been saved in {workspace.path}"
        )
    register_tables(workspace, data_dir, definition["reads"])
    save_query(workspace.spark, name, definition["sql"], definition["arguments"])
    return call_query(workspace.spark, name, **values)
