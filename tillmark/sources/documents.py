"""The alert document store, which holds at most one document per user and week.

A store is a function that takes distinct users and a list of weeks and returns the matching documents.
Two implementations are provided: one backed by a bulk export and one backed by a live service.
"""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tillmark.sources.inputs import SCHEMAS

DOCUMENT_KEY = ["alert_week", "user_id"]

DocumentStore = Callable[[DataFrame, Sequence[date]], DataFrame]
Lookup = Callable[[str, str], str | None]


def has_payload() -> Column:
    """Return a predicate matching non-empty payloads, including malformed ones."""
    return expr("payload IS NOT NULL AND payload NOT IN ('', '{}')")


def build_document_keys(users: DataFrame, weeks: Sequence[date]) -> DataFrame:
    """Build a document key for each combination of user and week. ``users`` must be distinct."""
    week_literals = ", ".join(f"'{week.isoformat()}'" for week in weeks)
    return users.selectExpr(f"explode(array({week_literals})) AS alert_week", "user_id")


def create_export_store(export: DataFrame) -> DocumentStore:
    """Create a store backed by a full document export, which may contain duplicates."""

    def get_documents(users: DataFrame, weeks: Sequence[date]) -> DataFrame:
        documents = export.where(
            col("alert_week").isin([week.isoformat() for week in weeks]) & has_payload()
        )
        # Filter by user before deduplicating: with few users, the semi join needs no shuffle.
        return (
            documents.join(users, "user_id", "left_semi")
            .dropDuplicates(DOCUMENT_KEY)
            .select(*export.columns)
        )

    return get_documents


def create_live_store(
    connect: Callable[[], Lookup], *, tasks: int = 32, threads: int = 16
) -> DocumentStore:
    """Create a store that queries a service for each key, with at most ``tasks * threads`` concurrent requests.

    Each task calls ``connect`` once to get a thread-safe ``lookup(user_id, alert_week)``, which returns
    the payload, or None if the document does not exist. A lookup exception fails the task.
    """

    def fetch_payloads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookup = connect()
        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                yield batch.assign(
                    payload=list(
                        pool.map(lookup, batch["user_id"], batch["alert_week"])
                    )
                )

    def get_documents(users: DataFrame, weeks: Sequence[date]) -> DataFrame:
        partitioned_keys = build_document_keys(users, weeks).repartition(
            tasks, *DOCUMENT_KEY
        )
        return partitioned_keys.mapInPandas(
            fetch_payloads, SCHEMAS["alert_documents"]
        ).where(has_payload())

    return get_documents
