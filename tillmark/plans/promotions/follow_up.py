"""Downstream jobs that use the tables written by the promotion analysis."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.dates import trailing_weeks
from tillmark.operators.alerts import drop_conflicting_alerts
from tillmark.operators.promo_effect import attribute_alerts
from tillmark.plans import storing_job
from tillmark.plans.alerts.ingest import ALERT_TABLE, AlertIngest
from tillmark.plans.defaults import AS_OF, CUTOFF
from tillmark.plans.promotions import effect
from tillmark.plans.promotions.daily_merge import (
    FIRST_LOAD_DATE,
    ONE_DAY,
    merge_loads,
    get_nightly_load_dates,
)
from tillmark.plans.promotions.effect import COMBINED_TABLE, WEEKLY_TABLE
from tillmark.plans.promotions.matching import MATCHED_TABLE, MatchedSales
from tillmark.sources import catalog
from tillmark.sources.workspace import Workspace

AUDIT_QUERY = "weekly_stage_totals"
WEEKLY_STAGE_TOTALS_SQL = f"""
    SELECT stage, week_end, count(*) AS row_count, count(DISTINCT sku_id) AS sku_count,
           CAST(sum(amount) AS DECIMAL(28, 2)) AS amount
    FROM (
        SELECT 'matched' AS stage, week_end, sku_id, amount FROM {MATCHED_TABLE}
        UNION ALL SELECT 'alerts', alert_week, sku_id, NULL FROM {ALERT_TABLE}
        UNION ALL SELECT 'combined', week_end, sku_id, amount FROM {COMBINED_TABLE}
        UNION ALL SELECT 'weekly', week_end, sku_id, amount FROM {WEEKLY_TABLE})
    WHERE week_end >= first_week AND week_end <= last_week
    GROUP BY stage, week_end"""


@storing_job
def refresh_promo_effect(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str,
    load_date: date,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Propagate one nightly sales load through to the weekly table, using the stored alerts.

    The load is merged into the matched sales without rematching history or reading alert documents. Downstream
    tables are recomputed for the affected months. Other weeks only have their correlations updated,
    because a single late-arriving sale changes its SKU's correlation in every week.
    """
    matched = MatchedSales(spark, data_dir, cutoff, out_dir)
    merge_loads(matched, load_date)
    effect.update_combined_tables(matched.workspace)
    return effect.update_weekly_table(matched.workspace)


@storing_job
def promo_effect_nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    first_load: date = FIRST_LOAD_DATE,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run the analysis as of the day before ``first_load``, then run one nightly refresh per load."""
    out_dir = Workspace(spark, out_dir).path
    prev_day = first_load - ONE_DAY
    weekly = effect.promo_alert_effect(
        spark,
        data_dir,
        out_dir=out_dir,
        cutoff=cutoff,
        as_of=prev_day,
        loaded_through=prev_day,
    )
    for load_date in get_nightly_load_dates(first_load, as_of):
        weekly = refresh_promo_effect(
            spark, data_dir, out_dir=out_dir, load_date=load_date, cutoff=cutoff
        )
    return weekly


@storing_job
def alert_promotion_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    as_of: date = AS_OF,
    alert_table: str = ALERT_TABLE,
) -> DataFrame:
    """Attribute alerts to promotions and write the result to ``explained_alerts``.

    Reads the matched sales and ``alert_table`` in ``out_dir`` without refreshing them. Alerts may come from a download
    or a feed. The matched sales and the default alert table are built first only if they are missing.
    """
    matched = MatchedSales(spark, data_dir, cutoff, out_dir)
    workspace = matched.workspace
    sales = matched.table.read() if matched.table.exists() else matched.store()
    if alert_table == ALERT_TABLE and not workspace.table(alert_table).exists():
        AlertIngest(matched, as_of, sales=sales).alerts()
    attributed_alerts = attribute_alerts(
        drop_conflicting_alerts(workspace.read(alert_table)), sales
    )
    return workspace.table("explained_alerts").replace(attributed_alerts)


@storing_job
def stored_table_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    as_of: date = AS_OF,
    first_week: date = min(trailing_weeks(AS_OF)),
    last_week: date = AS_OF + timedelta(days=6 - AS_OF.weekday()),
) -> DataFrame:
    """Run the analysis, save a query for weekly totals per stage, and execute it in a new session.

    Other processes can get the same result from ``call_saved_query`` with the name ``weekly_stage_totals``.
    """
    workspace = Workspace(spark, out_dir)
    params = {"first_week": first_week, "last_week": last_week}
    effect.promo_alert_effect(
        spark, data_dir, out_dir=workspace.path, cutoff=cutoff, as_of=as_of
    )
    stages = [MATCHED_TABLE, ALERT_TABLE, COMBINED_TABLE, WEEKLY_TABLE]
    catalog.store_query(
        workspace,
        None,
        AUDIT_QUERY,
        WEEKLY_STAGE_TOTALS_SQL,
        dict.fromkeys(params, "DATE"),
        stages,
    )
    return catalog.call_stored_query(
        Workspace(spark.newSession(), workspace.path), None, AUDIT_QUERY, params
    )
