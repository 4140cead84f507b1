"""The four streaming feeds. Each starts a query that maintains a workspace table and returns a handle to both."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tillmark.operators import alerts, promotions, tracking
from tillmark.operators.assortment import LATEST_PRICES_SQL, get_latest_prices
from tillmark.operators.frames import join_skewed
from tillmark.operators.tracking import TRAJECTORY_KEY
from tillmark.plans.defaults import CUTOFF
from tillmark.session import run_in_parallel
from tillmark.sources.outputs import Table, partition_by_hash, partition_by_month
from tillmark.sources.scratch import materialize
from tillmark.sources.workspace import Workspace
from tillmark.streaming.batches import MicroBatch, start

# The bucket count is fixed when the table is created. Samples come from the few games in progress,
# so each batch rewrites only a few buckets.
GAME_BUCKETS = 4096


class Feed(NamedTuple):
    """A running streaming query and the name of the workspace table that it maintains."""

    query: StreamingQuery
    workspace: Workspace
    name: str

    @property
    def table(self) -> Table:
        """The feed's target table."""
        return self.workspace.stored(self.name)

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table's current rows."""
        self.query.awaitTermination()
        return self.workspace.read(self.name)


def start_alerts_feed(
    documents_df: DataFrame, workspace: Workspace, *, interval: str | None = None
) -> Feed:
    """Append alerts from incoming documents to ``live_alerts``, deduplicating repeated deliveries.

    Unparseable documents go to ``live_alert_rejects``. Spark's state store holds a digest of every
    alert and reject, so deduplication never has to read the target tables.
    """
    table = workspace.table("live_alerts", partition_by_month("alert_week"))
    rejects_table = workspace.table("live_alert_rejects")

    exploded_df = alerts.explode_alerts(
        alerts.parse_documents(documents_df), with_rejects=True
    )
    deduped_df = exploded_df.withColumn(
        "digest", expr("unhex(sha2(to_json(struct(*)), 256))")
    ).dropDuplicates(["digest"])

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.rows.persist()
        try:
            valid_df = batch_df.filter("rejected IS NULL").drop("rejected", "digest")
            batch.append(table, valid_df, current_rows=alerts.DISTINCT_ALERTS_SQL)
            batch.append(
                rejects_table,
                batch_df.filter("rejected IS NOT NULL").select("rejected.*"),
            )
        finally:
            batch_df.unpersist()

    return Feed(
        start(deduped_df, table, process_batch, interval), workspace, "live_alerts"
    )


def start_weekly_sales_feed(
    sales_df: DataFrame,
    promotions_df: DataFrame,
    workspace: Workspace,
    *,
    cutoff: date = CUTOFF,
    interval: str | None = None,
) -> Feed:
    """Incrementally aggregate total and promoted sales by SKU and week into ``live_weekly_sales``.

    ``promotions_df`` is the static promotions table, which is read once when the feed starts.
    """
    table = workspace.table("live_weekly_sales", partition_by_month("week_end"))
    eligible_promotions_df = promotions.exclude_deleted(
        promotions.filter_eligible_promotions(promotions_df, cutoff)
    )
    timeline_df = materialize(promotions.promotion_timeline(eligible_promotions_df))

    def merge_weekly_totals(
        existing_df: DataFrame, incoming_df: DataFrame
    ) -> DataFrame:
        key_columns = ["sku_id", "week_end"]
        sum_exprs = (
            F.sum(column).alias(column)
            for column in incoming_df.columns
            if column not in key_columns
        )
        return (
            existing_df.unionByName(incoming_df).groupBy(*key_columns).agg(*sum_exprs)
        )

    def process_batch(batch: MicroBatch) -> None:
        enriched_df = promotions.attach_promotions(
            promotions.filter_valid_sales(batch.rows, cutoff), timeline_df
        )
        batch.upsert(
            table, promotions.aggregate_weekly_sales(enriched_df), merge_weekly_totals
        )

    return Feed(
        start(sales_df, table, process_batch, interval), workspace, "live_weekly_sales"
    )


def start_prices_feed(
    assortment_df: DataFrame, workspace: Workspace, *, interval: str | None = None
) -> Feed:
    """Maintain the latest price and status for each SKU and store in ``live_prices``.

    Each batch's latest rows are appended, and the rows that they supersede are dropped during compaction;
    until then ``Workspace.read`` filters them out. A late-arriving older row has no effect.
    Rows with a null key or update timestamp go to ``live_price_rejects``.
    """
    table = workspace.table("live_prices")
    rejects_table = workspace.table("live_price_rejects")
    is_valid = expr(
        "sku_id IS NOT NULL AND store_id IS NOT NULL AND updated_ts IS NOT NULL"
    )

    def process_batch(batch: MicroBatch) -> None:
        run_in_parallel(
            workspace.spark,
            lambda: batch.append(
                table,
                get_latest_prices(batch.rows.filter(is_valid)),
                current_rows=LATEST_PRICES_SQL,
            ),
            lambda: batch.append(rejects_table, batch.rows.filter(~is_valid)),
        )

    return Feed(
        start(assortment_df, table, process_batch, interval), workspace, "live_prices"
    )


def start_motion_features_feed(
    samples_df: DataFrame,
    workspace: Workspace,
    *,
    buckets: int = GAME_BUCKETS,
    interval: str | None = None,
) -> Feed:
    """Maintain the 18 motion features for each sample in ``live_motion_features``.

    The features include the raw measurements, so the trajectories affected by a batch are recomputed
    from the table and the batch. This lets a late-arriving sample correct the features of the next two samples.
    """
    table = workspace.table(
        "live_motion_features",
        partition_by_hash(["substring_index(play, '_', 1)"], buckets),
    )

    def recompute_features(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        affected_keys_df = incoming_df.select(*TRAJECTORY_KEY).distinct()
        history_df = join_skewed(
            existing_df, affected_keys_df, TRAJECTORY_KEY, "left_semi"
        )
        unchanged_df = join_skewed(
            existing_df, affected_keys_df, TRAJECTORY_KEY, "left_anti"
        )
        return unchanged_df.unionByName(
            tracking.build_motion_features(history_df.unionByName(incoming_df))
        )

    def process_batch(batch: MicroBatch) -> None:
        feature_exprs = (
            name if name in tracking.MOTION_COLUMNS else f"DOUBLE(NULL) AS {name}"
            for name in tracking.MOTION_FEATURES
        )
        batch.upsert(
            table,
            batch.rows.selectExpr(*tracking.SAMPLE_KEY, *feature_exprs),
            recompute_features,
        )

    return Feed(
        start(samples_df, table, process_batch, interval),
        workspace,
        "live_motion_features",
    )
