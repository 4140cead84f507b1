"""Job entry points for the streaming feeds. Each ingests the Parquet files that arrive in its input table's folder.

Without an ``interval``, a job processes all available data and exits, so it can be scheduled at any frequency.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmark.plans import job
from tillmark.plans.defaults import CUTOFF
from tillmark.sources.inputs import read_table, table_path
from tillmark.sources.workspace import Workspace
from tillmark.streaming import feeds
from tillmark.streaming.batches import read_stream
from tillmark.streaming.feeds import GAME_BUCKETS


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table), table)


@job
def follow_alert_documents(
    spark: SparkSession, data_dir: str, *, out_dir: str, interval: str | None = None
) -> DataFrame:
    """Flatten alert documents into the alert table as they arrive."""
    documents_df = _read_table_stream(spark, data_dir, "alert_documents")
    return feeds.start_alerts_feed(
        documents_df, Workspace(spark, out_dir), interval=interval
    ).result()


@job
def follow_daily_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str,
    cutoff: date = CUTOFF,
    interval: str | None = None
) -> DataFrame:
    """Update weekly promoted and total sales per SKU as sales arrive."""
    sales_df = _read_table_stream(spark, data_dir, "daily_sales")
    promotions_df = read_table(spark, data_dir, "promotions")
    return feeds.start_weekly_sales_feed(
        sales_df,
        promotions_df,
        Workspace(spark, out_dir),
        cutoff=cutoff,
        interval=interval,
    ).result()


@job
def follow_assortment(
    spark: SparkSession, data_dir: str, *, out_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain the latest price and status for each SKU and store as assortment updates arrive."""
    assortment_df = _read_table_stream(spark, data_dir, "assortment")
    return feeds.start_prices_feed(
        assortment_df, Workspace(spark, out_dir), interval=interval
    ).result()


@job
def follow_tracking(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str,
    buckets: int = GAME_BUCKETS,
    interval: str | None = None
) -> DataFrame:
    """Update each player's motion features as samples arrive, handling out-of-order and duplicate samples."""
    samples_df = _read_table_stream(spark, data_dir, "tracking")
    return feeds.start_motion_features_feed(
        samples_df, Workspace(spark, out_dir), buckets=buckets, interval=interval
    ).result()
