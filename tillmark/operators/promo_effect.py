"""Measure the effect of promotions on sales and whether they explain alerts.

``matched`` is always the result of ``promotions.match_sales``: one row per day, SKU and store.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr, try_divide

from tillmark.functions.statistics import correlation
from tillmark.operators.frames import join_skewed
from tillmark.operators.promotions import (
    DAY_KEY,
    SKU_STORE_KEY,
    has_amount_or_return,
    filter_sales_after,
)
from tillmark.operators.quality import compare_stages
from tillmark.operators.ranking import ascending, descending, first_per_key

SKU_WEEK_KEY = ["sku_id", "week_end"]

# Classification labels for a SKU-week.
PROMO_AND_ALERT = "PROMO ALERT"
PROMO_ONLY = "PROMO"
ALERT_ONLY = "ALERT"
NO_PROMO_OR_ALERT = "NO PROMO ALERT"


def compute_sku_correlation(matched: DataFrame) -> DataFrame:
    """Compute the correlation between the promotion flag and daily store sales amount for each SKU."""
    observations = matched.selectExpr(
        "sku_id", "DOUBLE(promo_flag) AS promo_flag", "DOUBLE(amount) AS amount"
    )
    return observations.groupBy("sku_id").agg(
        count("amount").alias("points"),
        correlation("promo_flag", "amount").alias("correlation"),
    )


def compute_weekly_coverage(matched: DataFrame) -> DataFrame:
    """Compute the promotion count and the share of selling stores that ran a promotion, per SKU and week.

    The promoted store count and share are null, not 0, for weeks without a promotion.
    """
    # Three distinct counts would triple the rows. Unpivoting adds a second row only for the few promoted sales.
    unpivoted = matched.filter("sku_id IS NOT NULL").selectExpr(
        *SKU_WEEK_KEY,
        "promo_flag",
        "stack(2, true, store_id, false, promo_id) AS (is_store, id)",
    )
    grouped_by_id = unpivoted.filter("is_store OR id IS NOT NULL").groupBy(
        *SKU_WEEK_KEY, "is_store", "id"
    )
    counts = (
        grouped_by_id.agg(F.max("promo_flag").alias("promoted"))
        .groupBy(*SKU_WEEK_KEY)
        .agg(
            expr("count_if(NOT is_store) AS distinct_promos"),
            expr("count_if(is_store AND id IS NOT NULL) AS total_stores"),
            expr("nullif(count_if(is_store AND promoted = 1), 0) AS promoted_stores"),
        )
    )
    return counts.withColumn(
        "promo_store_ratio", try_divide("promoted_stores", "total_stores")
    )


def combine(
    matched: DataFrame, coverage: DataFrame, alerts: DataFrame, correlations: DataFrame
) -> DataFrame:
    """Enrich matched sales with weekly coverage, an alert flag (1 or null) and the SKU's correlation.

    These are combined per SKU and week first, so the daily rows go through a single join with no fan-out.
    """
    alert_flags = alerts.selectExpr(
        "sku_id", "alert_week AS week_end", "1 AS alert_flag"
    ).distinct()
    sku_correlations = correlations.select("sku_id", "correlation")
    weekly_metrics = coverage.join(alert_flags, SKU_WEEK_KEY, "left").join(
        sku_correlations, "sku_id", "left"
    )
    return join_skewed(matched, weekly_metrics, SKU_WEEK_KEY, "left")


def with_updated_correlations(rows: DataFrame, correlations: DataFrame) -> DataFrame:
    """Replace ``correlation`` in the combined or weekly table with each SKU's current value."""
    updated = rows.drop("correlation").join(
        correlations.select("sku_id", "correlation"), "sku_id", "left"
    )
    return updated.select(*rows.columns)


def aggregate_weekly_totals(
    rows: DataFrame, max_columns: Sequence[str] = ("promo_flag",)
) -> DataFrame:
    """Sum sales and return amounts per SKU and week, and take the maximum of each of ``max_columns``."""
    return rows.groupBy(*SKU_WEEK_KEY).agg(
        *(expr(f"sum({column}) AS {column}") for column in ("amount", "return_amount")),
        *(expr(f"max({column}) AS {column}") for column in max_columns),
    )


def compute_weekly_effect(combined: DataFrame) -> DataFrame:
    """Aggregate the combined table per SKU and week, and classify each week by its promotion and alert flags.

    If any row is promoted, the whole week's amount counts as ``promo_sales``. ``alert_sales`` is null without an alert.
    """
    max_columns = [
        "total_stores",
        "promoted_stores",
        "promo_store_ratio",
        "alert_flag",
        "promo_flag",
        "correlation",
    ]
    return aggregate_weekly_totals(combined, max_columns).selectExpr(
        "*",
        f"""CASE WHEN promo_flag = 1 THEN IF(alert_flag = 1, '{PROMO_AND_ALERT}', '{PROMO_ONLY}')
                 ELSE IF(alert_flag = 1, '{ALERT_ONLY}', '{NO_PROMO_OR_ALERT}') END AS week_class""",
        "CAST(promo_flag * amount AS DECIMAL(28, 2)) AS promo_sales",
        "CAST(alert_flag * amount AS DECIMAL(28, 2)) AS alert_sales",
    )


def explained_alerts(weekly: DataFrame) -> DataFrame:
    """Count each SKU's weeks by class and compute the share of its alert weeks that had a promotion."""
    grouped_by_sku = weekly.filter("sku_id IS NOT NULL").groupBy("sku_id")
    return grouped_by_sku.agg(
        expr(f"count_if(week_class = '{PROMO_AND_ALERT}') AS promo_alert_weeks"),
        expr(f"count_if(week_class = '{PROMO_ONLY}') AS promo_only_weeks"),
        expr(f"count_if(week_class = '{ALERT_ONLY}') AS alert_only_weeks"),
        expr(f"count_if(week_class = '{NO_PROMO_OR_ALERT}') AS plain_weeks"),
        expr("avg(promo_flag) FILTER (WHERE alert_flag = 1) AS explained_share"),
        expr("avg(promo_flag) AS promo_week_share"),
        expr("max(correlation) AS correlation"),
    )


def attribute_alerts(alerts: DataFrame, matched: DataFrame) -> DataFrame:
    """Return total sales and the top-selling promotion per alerted SKU and week, breaking ties by lowest id."""
    keys = ["alert_week", "sku_id"]
    weekly_alerts = (
        alerts.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            count_distinct("user_id").alias("user_count"),
            F.max("deviation_pct").alias("deviation_pct"),
        )
    )
    sales = matched.withColumnRenamed("week_end", "alert_week")
    totals = sales.groupBy(*keys).agg(F.sum("amount").alias("amount"))
    promo_totals = (
        sales.filter("promo_id IS NOT NULL")
        .groupBy(*keys, "promo_id")
        .agg(
            F.min("promo_name").alias("promo_name"),
            F.max("markdown_pct").alias("markdown_pct"),
            count_distinct("store_id").alias("promo_stores"),
            F.sum("amount").alias("promo_amount"),
        )
    )
    top_promotions = first_per_key(
        promo_totals, keys, descending("promo_amount") + ascending("promo_id")
    )
    return weekly_alerts.join(totals, keys, "left").join(top_promotions, keys, "left")


def reconcile_stages(
    sales: DataFrame,
    cutoff: date,
    matched: DataFrame,
    combined: DataFrame,
    weekly: DataFrame,
) -> DataFrame:
    """Reconcile row counts and amounts per SKU across stages, accounting for rows dropped during matching.

    ``collapsed_rows`` counts rows removed as duplicates of the same day and store. ``deleted_rows`` counts
    daily rows covered only by deleted promotions.
    """
    daily_totals = (
        filter_sales_after(sales, cutoff)
        .groupBy(*DAY_KEY)
        .agg(
            count("*").alias("all_rows"),
            count_if(has_amount_or_return()).alias("valid"),
            F.sum("amount").alias("amount"),
        )
    )
    source_metrics = {
        "source_rows": "sum(all_rows)",
        "valid_rows": "sum(valid)",
        "valid_days": "count_if(valid > 0)",
        "source_amount": "CAST(sum(amount) AS DECIMAL(28, 2))",
    }
    stage_metrics = compare_stages(
        ["sku_id"],
        (daily_totals, source_metrics),
        (matched, {"matched_rows": "count(*)", "matched_amount": "sum(amount)"}),
        (combined, {"combined_rows": "count(*)"}),
        (weekly, {"weekly_amount": "CAST(sum(amount) AS DECIMAL(28, 2))"}),
    )
    return stage_metrics.fillna(0, ["matched_rows", "combined_rows"]).selectExpr(
        "sku_id",
        "source_rows",
        "valid_rows",
        "valid_rows - valid_days AS collapsed_rows",
        "valid_days - matched_rows AS deleted_rows",
        "matched_rows",
        "combined_rows",
        "source_amount",
        "matched_amount",
        "weekly_amount",
        "combined_rows = matched_rows AND weekly_amount <=> matched_amount AS consistent",
    )


def summarize_promoted_sales(matched: DataFrame) -> DataFrame:
    """Return a one-row summary of the promoted share of sales and the SKUs sold both on and off promotion."""
    # Grouping sets aggregate by SKU and by store in one pass. Overall totals come from the SKU rows.
    subtotals = matched.groupingSets([["sku_id"], ["store_id"]], *SKU_STORE_KEY).agg(
        expr("grouping(sku_id) = 0 AS per_sku"),
        expr("count(*) AS all_rows"),
        expr("sum(promo_flag) AS promoted"),
        expr("sum(markdown_pct) AS markdown_total"),
        expr("count(markdown_pct) AS markdowns"),
    )
    totals = subtotals.selectExpr(
        "coalesce(sum(all_rows) FILTER (WHERE per_sku), 0) AS row_count",
        "count(sku_id) AS sku_count",
        "count(store_id) AS store_count",
        "coalesce(sum(promoted) FILTER (WHERE per_sku), 0) AS promoted_rows",
        "count(sku_id) FILTER (WHERE promoted > 0) AS promoted_skus",
        "sum(markdown_total) FILTER (WHERE per_sku) AS markdown_total",
        "sum(markdowns) FILTER (WHERE per_sku) AS markdowns",
        "count(sku_id) FILTER (WHERE promoted > 0 AND promoted < all_rows) AS mixed_skus",
    )
    return totals.selectExpr(
        "* EXCEPT (markdown_total, markdowns, mixed_skus)",
        "try_divide(promoted_rows, row_count) AS promoted_share",
        "try_divide(markdown_total, markdowns) AS mean_markdown_pct",
        "mixed_skus",
        "try_divide(mixed_skus, sku_count) AS mixed_share",
    )


def compute_lift(matched: DataFrame) -> DataFrame:
    """Compute each promotion's sales lift over a baseline of the same SKUs and stores on unpromoted days."""
    sales_by_promo = (
        matched.filter("amount IS NOT NULL")
        .groupBy(*SKU_STORE_KEY, "promo_id")
        .agg(count("*").alias("days"), F.sum("amount").alias("amount"))
    )
    # Each SKU and store has one matched row per day, so the window partition size is bounded by the date range.
    unpromoted_mean = expr("max(DOUBLE(IF(promo_id IS NULL, amount, NULL)) / days)")
    sales_with_baseline = sales_by_promo.withColumn(
        "baseline", unpromoted_mean.over(Window.partitionBy(*SKU_STORE_KEY))
    )
    totals = (
        sales_with_baseline.filter("promo_id IS NOT NULL")
        .groupBy("promo_id")
        .agg(
            expr("sum(days) AS promoted_rows"),
            expr("sum(IF(baseline IS NULL, 0, days)) AS compared_rows"),
            expr(
                "CAST(sum(amount) FILTER (WHERE baseline IS NOT NULL) AS DECIMAL(28, 2)) AS promo_amount"
            ),
            expr("sum(days * baseline) AS baseline_amount"),
        )
    )
    return totals.selectExpr(
        "*", "IF(baseline_amount > 1e-9, promo_amount / baseline_amount, NULL) AS lift"
    )
