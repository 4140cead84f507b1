"""Jobs that join alerts to sales and promotions to identify the alerts explained by a promotion."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillmark.operators import promo_effect
from tillmark.operators.alerts import drop_conflicting_alerts
from tillmark.operators.frames import broadcast_if_few_rows
from tillmark.operators.promotions import DAY_KEY
from tillmark.plans import job, storing_job
from tillmark.plans.alerts.ingest import ALERT_TABLE, AlertIngest
from tillmark.plans.defaults import AS_OF, CUTOFF
from tillmark.plans.promotions.daily_merge import merge_loads
from tillmark.plans.promotions.matching import MATCHED_TABLE, MatchedSales
from tillmark.plans.promotions.origins import (
    Lineage,
    build_lineage,
    build_stale_weeks_filter,
)
from tillmark.plans.promotions.totals import Totals, stage_with_totals, get_totals
from tillmark.session import run_in_parallel
from tillmark.sources.documents import DocumentStore
from tillmark.sources.inputs import read_table
from tillmark.sources.outputs import Table
from tillmark.sources.scratch import materialize
from tillmark.sources.workspace import Run, Workspace

CORRELATION_TABLE = "sku_promo_correlation"
COMBINED_TABLE = "sales_promo_alerts"
WEEKLY_TABLE = "promo_alert_effect"


def _refresh_rows(
    table: Table,
    origin: Lineage | None,
    build: Callable[[Column], DataFrame],
    correlations: DataFrame | None = None,
) -> DataFrame:
    """Return the full refreshed contents of ``table``. ``build`` computes the rows that match a week filter.

    Existing rows are reused for weeks whose sales are unchanged, and updated with ``correlations`` if provided.
    """
    if (is_stale := build_stale_weeks_filter(table, origin)) is None:
        return build(lit(True))
    unchanged = table.read().filter(~is_stale)
    if correlations is not None:
        unchanged = promo_effect.with_updated_correlations(
            unchanged, broadcast_if_few_rows(correlations)
        )
    return build(is_stale).unionByName(unchanged)


def update_combined_tables(
    workspace: Workspace, run_id: str = "", ingest: Callable[[], object] = lambda: None
) -> DataFrame:
    """Refresh the coverage, correlation and combined tables from the stored matched sales and alerts.

    ``ingest`` runs concurrently to write the alerts if they are not stored yet.
    """
    matched = workspace.table(MATCHED_TABLE)
    alerts = workspace.table(ALERT_TABLE)
    sales = matched.read()
    stage = Run.following(matched, run_id=run_id).stage

    def write_coverage() -> DataFrame:
        table = workspace.table("weekly_promo_coverage")
        lineage = build_lineage(matched, run_id=run_id)
        refreshed = _refresh_rows(
            table,
            lineage,
            lambda is_stale: promo_effect.compute_weekly_coverage(
                sales.filter(is_stale)
            ),
        )
        return stage(table, lambda: refreshed, origin=lineage)

    coverage, correlations, _ = run_in_parallel(
        workspace.spark,
        write_coverage,
        lambda: stage(
            workspace.table(CORRELATION_TABLE),
            lambda: promo_effect.compute_sku_correlation(sales),
        ),
        ingest,
    )

    def build_combined(is_stale: Column) -> DataFrame:
        valid_alerts = drop_conflicting_alerts(alerts.read())
        sku_correlations = broadcast_if_few_rows(correlations)
        return promo_effect.combine(
            sales.filter(is_stale),
            coverage.filter(is_stale),
            valid_alerts,
            sku_correlations,
        )

    combined = workspace.table(COMBINED_TABLE)
    lineage = build_lineage(matched, alerts, run_id=run_id)
    return stage_with_totals(
        Run.following(matched, alerts, run_id=run_id),
        combined,
        lambda: _refresh_rows(combined, lineage, build_combined, correlations),
        expected=lambda: get_totals(matched),
        origin=lineage,
    )


def update_weekly_table(workspace: Workspace, run_id: str = "") -> DataFrame:
    """Refresh the weekly table from the combined table."""
    combined = workspace.table(COMBINED_TABLE)
    table = workspace.table(WEEKLY_TABLE)
    lineage = combined.properties().get("origin")

    def get_amount_totals() -> Totals:
        return {
            name: total
            for name, total in get_totals(combined).items()
            if name != "row_count"
        }

    def build() -> DataFrame:
        sales = combined.read()
        correlations = workspace.table(CORRELATION_TABLE).read()
        return _refresh_rows(
            table,
            lineage,
            lambda is_stale: promo_effect.compute_weekly_effect(sales.filter(is_stale)),
            correlations,
        )

    return stage_with_totals(
        Run.following(combined, run_id=run_id),
        table,
        build,
        get_amount_totals,
        origin=lineage,
    )


def _build_combined_from_inputs(
    ingest: AlertIngest, *, stored_alerts: bool = False
) -> DataFrame:
    """Write all stages through the combined table and return that table."""
    if not stored_alerts:
        ingest.check_inputs()
    if ingest.loaded_through is None:
        ingest.matched.store(ingest.run_id)
    else:
        merge_loads(ingest.matched, ingest.loaded_through)
    ingest.sales = ingest.matched.table.read()
    return update_combined_tables(
        ingest.workspace, ingest.run_id, *([] if stored_alerts else [ingest.alerts])
    )


@storing_job
def promo_alert_effect(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    as_of: date = AS_OF,
    run_id: str = "",
    loaded_through: date | None = None,
    store: DocumentStore | None = None,
    stored_alerts: bool = False,
) -> DataFrame:
    """Classify each SKU and week by promotion and alert status, from raw sales, promotions and alert documents.

    An alert in a promotion week is unlikely to be a true anomaly, especially if the SKU's sales correlate with
    promotions. Writes the matched sales, coverage, correlation, alert, combined and weekly tables. A rerun
    with the same ``out_dir`` resumes from the completed tables; a new ``run_id`` forces a full rebuild.

    Alerts are read from the export in ``data_dir``, from a live ``store``, or, with ``stored_alerts``, from a table
    previously downloaded to ``out_dir``. If ``loaded_through`` is set, sales are merged only up to that load date,
    which prepares the tables for nightly refreshes.
    """
    matched = MatchedSales(spark, data_dir, cutoff, out_dir)
    _build_combined_from_inputs(
        AlertIngest(matched, as_of, run_id, store, loaded_through=loaded_through),
        stored_alerts=stored_alerts,
    )
    return update_weekly_table(matched.workspace, run_id)


@storing_job
def sales_promo_alert_table(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    as_of: date = AS_OF,
    run_id: str = "",
) -> DataFrame:
    """Write a denormalized table of daily sales with promotion, weekly coverage, alert flag and correlation.

    The stored table includes every matched sales column; only the keys and main metrics are returned.
    """
    combined = _build_combined_from_inputs(
        AlertIngest(MatchedSales(spark, data_dir, cutoff, out_dir), as_of, run_id)
    )
    sales_columns = [
        "week_end",
        "vendor_id",
        "amount",
        "return_amount",
        "promo_id",
        "promo_flag",
    ]
    coverage_columns = [
        "distinct_promos",
        "total_stores",
        "promoted_stores",
        "promo_store_ratio",
    ]
    return combined.select(
        *DAY_KEY, *sales_columns, *coverage_columns, "alert_flag", "correlation"
    )


@storing_job
def promo_stage_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    as_of: date = AS_OF,
    run_id: str = "",
) -> DataFrame:
    """Reconcile row counts and amounts per SKU across the stored stages, accounting for dropped rows.

    Given the ``out_dir`` and arguments of a completed analysis, this reads its tables without rebuilding them.
    """
    matched = MatchedSales(spark, data_dir, cutoff, out_dir)
    combined = _build_combined_from_inputs(AlertIngest(matched, as_of, run_id))
    sales = read_table(spark, data_dir, "daily_sales")
    weekly = update_weekly_table(matched.workspace, run_id)
    return promo_effect.reconcile_stages(
        sales, cutoff, matched.table.read(), combined, weekly
    )


@job
def alerts_explained_by_promotions(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    as_of: date = AS_OF,
    stored_alerts: bool = False,
) -> DataFrame:
    """Compute each SKU's share of alert weeks with a promotion, alongside the baseline share over all its weeks.

    Uses the alert table in ``out_dir`` if it is up to date, or regardless of its lineage if ``stored_alerts`` is set.
    """
    columns = [
        "sku_id",
        "store_id",
        "week_end",
        "vendor_id",
        "amount",
        "return_amount",
        "promo_id",
        "promo_flag",
    ]
    source = MatchedSales(spark, data_dir, cutoff, out_dir)
    matched = materialize(source.rows().select(*columns))
    alerts = drop_conflicting_alerts(
        AlertIngest(source, as_of, sales=matched).rows(as_stored=stored_alerts)
    )
    coverage = promo_effect.compute_weekly_coverage(matched)
    correlations = promo_effect.compute_sku_correlation(matched)
    combined = promo_effect.combine(
        promo_effect.aggregate_weekly_totals(matched), coverage, alerts, correlations
    )
    return promo_effect.explained_alerts(promo_effect.compute_weekly_effect(combined))


@storing_job
def sku_promo_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Write each SKU's correlation between daily sales and promotion status; null if either is constant."""
    correlations = promo_effect.compute_sku_correlation(
        MatchedSales(spark, data_dir, cutoff, out_dir).rows()
    )
    return Workspace(spark, out_dir).table(CORRELATION_TABLE).replace(correlations)


@job
def weekly_promo_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Compute the promotion count and the share of selling stores with a promotion, per SKU and week."""
    return promo_effect.compute_weekly_coverage(
        MatchedSales(spark, data_dir, cutoff, out_dir).keys()
    )
