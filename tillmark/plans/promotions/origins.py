"""Lineage tracking to detect stale weeks in tables derived from the matched sales.

A merge writes each changed monthly partition to a new directory. Derived tables record their source directories
on commit, so changes can be detected even after missed merges or an interrupted job.
"""

from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillmark import __version__
from tillmark.sources.outputs import Table, partition_by_month, parse_partition_number

Lineage = dict[str, Any]


def build_lineage(matched: Table, *sources: Table, run_id: str = "") -> Lineage | None:
    """Return the lineage to record on a derived table, or None if the matched sales are not partitioned by month."""
    current = matched.current()
    if current.properties["partition"] != partition_by_month("sale_date"):
        return None
    return {
        "months": current.folders,
        "basis": [__version__, run_id, *(table.current().folders for table in sources)],
    }


def build_stale_weeks_filter(table: Table, lineage: Lineage | None) -> Column | None:
    """Return a filter for weeks overlapping a month changed since ``table`` was written; None if all may be stale."""
    previous = table.properties().get("origin")
    if not lineage or not previous or previous["basis"] != lineage["basis"]:
        return None
    months = sorted(
        {
            parse_partition_number(folder)
            for folder in set(previous["months"]) ^ set(lineage["months"])
        }
    )
    return expr(partition_by_month("week_end")).isin(months) | expr(
        partition_by_month("date_sub(week_end, 6)")
    ).isin(months)
