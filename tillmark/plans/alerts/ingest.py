"""Jobs that fetch vendor alerts from the document store and load them into a table."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.dates import trailing_weeks
from tillmark.operators import alerts
from tillmark.operators.alerts import ALERT_COLUMNS
from tillmark.operators.quality import find_unmatched_rows
from tillmark.plans import job, storing_job
from tillmark.plans.alerts.documents import parse_stored_documents
from tillmark.plans.defaults import AS_OF, CUTOFF
from tillmark.plans.promotions.matching import MatchedSales
from tillmark.session import run_in_parallel
from tillmark.sources.documents import (
    DOCUMENT_KEY,
    DocumentStore,
    build_document_keys,
    create_export_store,
    has_payload,
)
from tillmark.sources.inputs import read_table
from tillmark.sources.scratch import materialize
from tillmark.sources.workspace import Run, Workspace

ALERT_TABLE = "alerts"


def _users(spark: SparkSession, data_dir: str, matched: DataFrame) -> DataFrame:
    return alerts.active_vendor_users(
        read_table(spark, data_dir, "vendor_users"), matched
    )


@dataclass
class AlertIngest:
    """Pipeline that builds the alert table for the vendors in the ``matched`` sales.

    Each stage reads the previous stage's output files. If set, ``sales`` overrides the matched sales, and
    ``loaded_through`` is the date they are loaded through, if any.
    """

    matched: MatchedSales
    as_of: date
    run_id: str = ""
    store: DocumentStore | None = None
    sales: DataFrame | None = None
    loaded_through: date | None = None

    def __post_init__(self) -> None:
        self.spark, self.data_dir, self.workspace = (
            self.matched.spark,
            self.matched.data_dir,
            self.matched.workspace,
        )

    @cached_property
    def run(self) -> Run:
        """The run context: the inputs and parameters that the stages depend on."""
        sales_version = (
            self.matched.cutoff,
            self.matched.changes.revision(),
            self.loaded_through,
        )
        return Run(
            self.spark,
            self.data_dir,
            self._inputs(),
            self.run_id,
            as_of=self.as_of,
            sales=sales_version,
        )

    def check_inputs(self) -> None:
        """Fail fast if an input table needed by a later stage can't be read."""
        for table in self._inputs():
            read_table(self.spark, self.data_dir, table)

    def users(self) -> DataFrame:
        """Return the users to fetch alerts for, exporting them as CSV."""
        return self.run.stage(self.workspace.csv("active_vendor_users"), self._users)

    def documents(self) -> DataFrame:
        """Return the users' documents for the last 52 weeks, exporting them as CSV."""
        return self.run.stage(
            self.workspace.csv("alert_documents"), lambda: self._download(self.users())
        )

    def alerts(self) -> DataFrame:
        """Build the deduplicated alert table. Malformed documents are written to ``rejected_documents``."""
        table = self.workspace.table(ALERT_TABLE)
        rejects = self.workspace.table("rejected_documents")
        if self.run.finished(table) and self.run.finished(rejects):
            return table.read()
        parsed = materialize(parse_stored_documents(self.documents()))
        flat_alerts, _ = run_in_parallel(
            self.spark,
            lambda: self.run.stage(table, lambda: alerts.flatten(parsed)),
            lambda: self.run.stage(rejects, lambda: alerts.rejected_documents(parsed)),
        )
        return flat_alerts

    def rows(self, *, as_stored: bool = False) -> DataFrame:
        """Return the alerts for read-only jobs, reusing the stored table if it is current or ``as_stored`` is set."""
        table = self.workspace.table(ALERT_TABLE)
        if as_stored or (table.exists() and self.run.finished(table)):
            return table.read().select(*ALERT_COLUMNS)
        return materialize(
            alerts.flatten(
                parse_stored_documents(materialize(self._download(self._users())))
            ).select(*ALERT_COLUMNS)
        )

    def _inputs(self) -> list[str]:
        return [
            "daily_sales",
            "promotions",
            "vendor_users",
            *([] if self.store else ["alert_documents"]),
        ]

    def _users(self) -> DataFrame:
        return _users(self.spark, self.data_dir, self.sales or self.matched.rows())

    def _download(self, users: DataFrame) -> DataFrame:
        store = self.store or create_export_store(
            read_table(self.spark, self.data_dir, "alert_documents")
        )
        return store(users, trailing_weeks(self.as_of))


@storing_job
def active_vendor_users(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Export the portal users of vendors with matched sales as CSV. Alerts are downloaded for these users."""
    users = _users(
        spark, data_dir, MatchedSales(spark, data_dir, cutoff, out_dir).rows()
    )
    return Workspace(spark, out_dir).csv("active_vendor_users").replace(users)


@storing_job
def alert_document_download(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    as_of: date = AS_OF,
    run_id: str = "",
    store: DocumentStore | None = None,
) -> DataFrame:
    """Fetch each active user's raw alert documents for the last 52 weeks and export them as CSV.

    ``store`` is the document store to query and defaults to the export in the data directory. Missing or
    empty documents are skipped, whereas a failed lookup fails the job without publishing output.
    """
    return AlertIngest(
        MatchedSales(spark, data_dir, cutoff, out_dir), as_of, run_id, store
    ).documents()


@storing_job
def alert_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    as_of: date = AS_OF,
    run_id: str = "",
    store: DocumentStore | None = None,
) -> DataFrame:
    """List the users, download and flatten their documents, and create or replace the alert table.

    A rerun with the same ``out_dir`` resumes from the completed stages.
    """
    matched = MatchedSales(spark, data_dir, cutoff, out_dir)
    return AlertIngest(matched, as_of, run_id, store).alerts().select(*ALERT_COLUMNS)


@job
def unambiguous_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    as_of: date = AS_OF,
    stored_alerts: bool = False,
) -> DataFrame:
    """Return the ingested alerts, excluding SKUs with conflicting deviations in any week.

    Reuses the alert table in ``out_dir`` if it is up to date. Set ``stored_alerts`` to use it even if it is stale.
    """
    ingest = AlertIngest(MatchedSales(spark, data_dir, cutoff, out_dir), as_of)
    return alerts.drop_conflicting_alerts(ingest.rows(as_stored=stored_alerts))


@job
def alert_lookup_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    as_of: date = AS_OF,
) -> DataFrame:
    """List the user-week pairs with no document, to help distinguish weeks without alerts from data loss."""
    users = _users(
        spark, data_dir, MatchedSales(spark, data_dir, cutoff, out_dir).rows()
    )
    expected_keys = build_document_keys(users, trailing_weeks(as_of))
    return find_unmatched_rows(
        expected_keys,
        read_table(spark, data_dir, "alert_documents").filter(has_payload()),
        DOCUMENT_KEY,
    )
