"""Full-table transfer jobs: CSV ingestion and the daily copy and export."""

import logging
import time
from collections.abc import Callable
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators.frames import nan_to_null
from tillmark.plans import storing_job
from tillmark.plans.defaults import AS_OF
from tillmark.sources.csv_files import sanitize_column_names, read_external_csv
from tillmark.sources.outputs import CsvExport, Table
from tillmark.sources.workspace import Workspace

log = logging.getLogger(__name__)

LoadMode = Literal["replace", "append", "fail"]


class DestinationInUseError(FileExistsError):
    """Raised when the destination contains data that this job must not modify."""


def load_table(rows: DataFrame, table: Table, mode: LoadMode = "replace") -> DataFrame:
    """Write rows with sanitized column names and NaN converted to null, and return the table's contents.

    ``mode`` controls how an existing table is handled: replace it, append to it, or fail without modifying it.
    """
    if mode not in ("replace", "append", "fail"):
        raise ValueError(f"unknown mode {mode!r}")
    if mode == "fail" and table.exists():
        raise DestinationInUseError(f"{table.path} exists")
    rows = nan_to_null(rows.toDF(*sanitize_column_names(rows.columns)))
    if mode != "append":
        return table.replace(rows)
    table.append(rows)
    return table.read()


@storing_job
def load_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str,
    table: str,
    mode: LoadMode = "replace",
    schema: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Load the CSV files at ``data_dir`` into a table, sanitizing their column names.

    Without a ``schema``, types are inferred, which requires a second pass. Empty strings are loaded as null.
    """
    df = read_external_csv(spark, data_dir, schema, line_breaks=line_breaks)
    return load_table(df, Workspace(spark, out_dir).table(table), mode)


def copy_table(rows: DataFrame, destination: Table, run: str) -> DataFrame:
    """Write to ``destination`` idempotently for the given run. Raise if it was written by a different run."""
    if not destination.exists():
        return destination.replace(rows, run=run)
    if (existing_run := destination.properties().get("run")) != run:
        raise DestinationInUseError(
            f"{destination.path} was filled by the run {existing_run!r}"
        )
    log.info("%s is already complete", destination.path)
    return destination.read()


def run_with_retries(
    task: Callable[[], DataFrame], retries: int, wait_s: float
) -> DataFrame:
    """Run an idempotent task, retrying on failure. ``DestinationInUseError`` is not retried."""
    for attempt in range(1, retries + 1):
        try:
            return task()
        except DestinationInUseError:
            raise
        except Exception:
            log.exception("attempt %d failed; trying again in %g s", attempt, wait_s)
            time.sleep(wait_s)
    return task()


@storing_job
def daily_copy_export(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    source: str = "anomalies",
    destination: str | None = None,
    export_dir: str | None = None,
    run_date: date = AS_OF,
    retries: int = 5,
    retry_wait_s: float = 10.0,
) -> DataFrame:
    """Copy a table into the workspace, export the copy as CSV, and return the exported rows.

    ``run_date`` is only used to name the run, the default destination table and the subdirectory of ``export_dir``.
    Rerunning for the same date skips completed steps. ``source`` can be an input table or a stored table.
    """
    workspace = Workspace(spark, out_dir)
    run = f"{source}_{run_date:%Y%m%d}"
    table = workspace.table(destination or run)
    export = (
        CsvExport(spark, f"{export_dir}/{run}") if export_dir else workspace.csv(run)
    )
    copy_df = run_with_retries(
        lambda: copy_table(workspace.read(source, data_dir), table, run),
        retries,
        retry_wait_s,
    )
    return run_with_retries(
        lambda: copy_table(copy_df, export, run), retries, retry_wait_s
    )
