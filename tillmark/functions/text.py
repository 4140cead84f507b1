"""Helpers for formatting values as human-readable strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_csv
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

# Placeholders that source systems use for missing values.
NOT_AVAILABLE = ("n/a", "N/A", "NA")

# Base-1024 and base-1000 file size units, covering the full 64-bit range.
BINARY_UNITS = ("B", "KiB", "MiB", "GiB", "TiB", "PiB", "EiB")
METRIC_UNITS = ("B", "kB", "MB", "GB", "TB", "PB", "EB")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_string_sql(expr: str, data_type: DataType) -> str:
    """Return SQL that casts an expression to a string, dropping fractional seconds from timestamps."""
    cast_sql = f"CAST({expr} AS STRING)"
    if isinstance(data_type, TimestampType | TimestampNTZType):
        return f"substring_index({cast_sql}, '.', 1)"
    return cast_sql


def format_bytes(size: str, *, metric: bool = False, decimals: int = 1) -> Column:
    """Format a byte count as a string such as ``1.5 MiB``.

    Uses the smallest unit in which the rounded value is below the base, so the result is never
    ``1024.0 KiB``. Rounding is half-even.
    """
    if decimals not in range(4):
        raise ValueError(f"decimals must be 0 to 3, not {decimals!r}")
    base, units = (1000, METRIC_UNITS) if metric else (1024, BINARY_UNITS)
    when_clauses = []
    for power, unit in enumerate(units):
        scaled_size = f"CAST(bround({size} / {base**power}D, {decimals}) AS DECIMAL(24, {decimals}))"
        when_clauses.append(
            f"WHEN abs({scaled_size}) < {base} THEN concat({scaled_size}, ' {unit}')"
        )
    return F.expr(f"CASE {' '.join(when_clauses)} END")


def format_utc_timestamp(timestamp: str) -> Column:
    """An instant as UTC text such as ``12-31-2022 01:05:09 PM``, whatever the session's time zone."""
    utc = f"timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01')"
    # Unlike date_format, to_csv bypasses the session time zone, where this time could fall in a DST gap.
    return to_csv(struct(F.expr(utc)), {"timestampNTZFormat": "MM-dd-yyyy hh:mm:ss a"})
