"""Jobs that process a full set of alert documents, without filtering by user."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import alerts
from tillmark.operators.alerts import ALERT_COLUMNS
from tillmark.operators.frames import repartition_if_needed
from tillmark.operators.quality import count_rows_per_key
from tillmark.plans import job, storing_job
from tillmark.session import run_in_parallel
from tillmark.sources.csv_files import read_csv
from tillmark.sources.inputs import SCHEMAS, read_table
from tillmark.sources.scratch import materialize
from tillmark.sources.workspace import Workspace


def parse_stored_documents(stored_documents: DataFrame) -> DataFrame:
    """Parse documents read from files, repartitioning to use all cores when there are few files."""
    # Partition by payload so that identical payloads are co-located and decoded once.
    return alerts.parse_documents(repartition_if_needed(stored_documents, "payload"))


def _read_parsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_stored_documents(read_table(spark, data_dir, "alert_documents"))


@storing_job
def alert_flatten(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    documents_csv: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Flatten alert documents from the data directory or a CSV file into one row per distinct alert.

    Exports the alerts as CSV with one column per observed key, and writes malformed documents to the
    ``flat_alert_rejects`` table. If no payload spans multiple lines, disable ``line_breaks`` to read a large
    CSV file in parallel.
    """
    workspace = Workspace(spark, out_dir)
    if documents_csv:
        schema = SCHEMAS["alert_documents"]
        parsed = materialize(
            parse_stored_documents(
                read_csv(
                    spark,
                    documents_csv,
                    schema,
                    keep_empty_text=True,
                    line_breaks=line_breaks,
                )
            )
        )
    else:
        parsed = materialize(_read_parsed_documents(spark, data_dir))
    flat_alerts, _ = run_in_parallel(
        spark,
        lambda: workspace.table("flat_alerts").replace(alerts.flatten(parsed)),
        lambda: workspace.table("flat_alert_rejects").replace(
            alerts.rejected_documents(parsed)
        ),
    )
    workspace.csv("flat_alerts").replace_from_maps(
        alerts.to_string_maps(flat_alerts), alerts.collect_alert_keys(flat_alerts)
    )
    return flat_alerts.select(*ALERT_COLUMNS)


@job
def alert_payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document as 'ok', 'empty' or 'rejected', with its declared and actual alert counts."""
    return alerts.document_statuses(_read_parsed_documents(spark, data_dir))


@job
def alert_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the alert table's columns by profiling which keys occur and how often they are populated."""
    return alerts.profile_alert_keys(
        materialize(_read_parsed_documents(spark, data_dir))
    )


@job
def alert_key_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether week, user and SKU form a unique alert key by counting rows and distinct deviations per key."""
    flat_alerts = alerts.flatten(_read_parsed_documents(spark, data_dir))
    return count_rows_per_key(
        flat_alerts,
        ["alert_week", "user_id", "sku_id"],
        distinct_deviations="deviation_pct",
    )
