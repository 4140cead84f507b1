"""Match daily sales to the applicable promotion.

Promotions for the same SKU and store may overlap. Joining sales to all of them and deduplicating afterwards
would fan out and sort the largest table. Instead, overlaps are resolved once on the promotions side, producing
a timeline of non-overlapping periods, so each sale matches at most one period.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tillmark.functions.dates import week_ending
from tillmark.operators.frames import join_null_safe, split_by_keys, nan_to_null
from tillmark.operators.periods import BOUND_COLUMNS, join_periods, resolve_overlaps
from tillmark.operators.products import with_descriptions
from tillmark.operators.ranking import ascending, descending, first_per_key

SKU_STORE_KEY = ["sku_id", "store_id"]
DAY_KEY = ["sale_date", *SKU_STORE_KEY]
SALE_COLUMNS = ["vendor_id", "amount", "units", "return_amount", "return_units"]
PROMOTION_COLUMNS = [
    "promo_id",
    "promo_price",
    "promo_name",
    "promo_type",
    "short_desc",
    "long_desc",
    "begin_ts",
    "end_ts",
    "markdown_amount",
    "markdown_pct",
    "effective_price",
    "effective_begin_ts",
    "effective_end_ts",
    "updated_ts",
    "clearance",
    "deleted",
    "deleted_date",
]
MATCHED_COLUMNS = [
    *DAY_KEY,
    "week_end",
    "description",
    *SALE_COLUMNS,
    *PROMOTION_COLUMNS,
    "promo_flag",
]
PROMOTION_KEY = ["promo_id", *SKU_STORE_KEY]


def has_amount_or_return() -> Column:
    """Return a predicate for sales rows with a non-null amount (including zero) or a non-zero return."""
    return expr("amount IS NOT NULL OR return_amount <> 0")


def filter_sales_after(sales: DataFrame, cutoff: date) -> DataFrame:
    """Return sales dated after ``cutoff``."""
    return sales.filter(f"sale_date > DATE '{cutoff}'")


def filter_valid_sales(sales: DataFrame, cutoff: date) -> DataFrame:
    """Return sales after ``cutoff`` that have an amount or a non-zero return."""
    return (
        filter_sales_after(sales, cutoff)
        .filter(has_amount_or_return())
        .select(*DAY_KEY, *SALE_COLUMNS)
    )


def filter_eligible_promotions(promotions: DataFrame, cutoff: date) -> DataFrame:
    """Return promotions that have an id and begin after ``cutoff``. Earlier ones are excluded even if still active."""
    return promotions.filter(
        f"promo_id IS NOT NULL AND begin_ts >= date_add(DATE '{cutoff}', 1)"
    )


def exclude_deleted(promotions: DataFrame) -> DataFrame:
    """Filter out promotions that were soft-deleted at the source."""
    return promotions.filter("deleted IS NOT TRUE")


def revised_promotions(promotions: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes``, replacing all rows of a changed key with the change that has the highest ``change_id``."""
    latest_changes = first_per_key(
        changes, PROMOTION_KEY, descending("change_id")
    ).select(*promotions.columns)
    return join_null_safe(
        promotions, latest_changes.select(*PROMOTION_KEY), PROMOTION_KEY, "left_anti"
    ).unionByName(latest_changes)


def with_covered_days(promotions: DataFrame) -> DataFrame:
    """Add ``first_day`` and ``last_day``, dropping promotions with a null join key or boundary timestamp.

    A promotion covers the days whose midnight falls between its planned start and the earlier of its planned
    and effective ends, so one that starts at 09:00 does not cover that day.
    """
    has_required_fields = " AND ".join(
        f"{name} IS NOT NULL"
        for name in (*SKU_STORE_KEY, "begin_ts", "end_ts", "effective_end_ts")
    )
    return promotions.filter(has_required_fields).selectExpr(
        "*",
        "date_add(DATE(begin_ts - INTERVAL 1 MICROSECOND), 1) AS first_day",
        "DATE(least(end_ts, effective_end_ts)) AS last_day",
    )


def filter_covered_sales(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return sales covered by at least one promotion, without adding or removing duplicates."""
    periods = with_covered_days(promotions).select(*SKU_STORE_KEY, *BOUND_COLUMNS)
    covered_periods = resolve_overlaps(
        periods, SKU_STORE_KEY, ascending("last_day")
    ).withColumn("_covered", lit(True))
    return (
        join_periods(sales, covered_periods, SKU_STORE_KEY, "sale_date")
        .filter("_covered")
        .drop("_covered")
    )


def promotion_timeline(promotions: DataFrame, *, details: bool = False) -> DataFrame:
    """Build non-overlapping promotion periods per SKU and store, from ``first_day`` to ``last_day``.

    Overlaps are resolved by highest markdown, then lowest id, then the remaining columns in name order.
    ``withdrawn`` flags periods covered only by deleted promotions.

    Includes the selected promotion's ``promo_id`` and ``markdown_pct``, or all its columns if ``details`` is set.
    """
    periods = nan_to_null(with_covered_days(promotions)).withColumn(
        "withdrawn", expr("deleted IS TRUE")
    )
    priority_columns = ["withdrawn", "markdown_pct", "promo_id"]
    priority_order = (
        ascending("withdrawn") + descending("markdown_pct") + ascending("promo_id")
    )
    if not details:
        return resolve_overlaps(
            periods.select(*SKU_STORE_KEY, *BOUND_COLUMNS, *priority_columns),
            SKU_STORE_KEY,
            priority_order,
        )

    # Columns sorting before the first text column determine the bounds, so text only breaks ties between equal periods.
    # Resolve overlaps without the text columns, then join back on the original bounds to recover the full row.
    detail_columns = sorted(set(PROMOTION_COLUMNS) - set(priority_columns))
    narrow_columns = detail_columns[: detail_columns.index("long_desc")]
    periods = periods.selectExpr(
        "*", "first_day AS own_first_day", "last_day AS own_last_day"
    )
    period_key = [*SKU_STORE_KEY, "own_first_day", "own_last_day"]
    narrow_periods = periods.select(
        *period_key, *BOUND_COLUMNS, *priority_columns, *narrow_columns
    )
    resolved = resolve_overlaps(
        narrow_periods, SKU_STORE_KEY, priority_order + ascending(*narrow_columns)
    ).select(*period_key, *BOUND_COLUMNS)
    detail_rows = first_per_key(
        periods.select(*period_key, *priority_columns, *detail_columns),
        period_key,
        priority_order + ascending(*detail_columns),
    )
    return resolved.join(detail_rows, period_key).drop("own_first_day", "own_last_day")


def build_enriched_timeline(promotions: DataFrame, products: DataFrame) -> DataFrame:
    """Build the timeline with all promotion columns and each SKU's current description."""
    return with_descriptions(promotion_timeline(promotions, details=True), products)


def attach_promotions(sales: DataFrame, timeline: DataFrame) -> DataFrame:
    """Add ``week_end``, the matching promotion's columns and ``promo_flag`` to each sales row.

    Sales in a ``withdrawn`` period are dropped because they were neither promoted nor sold at the regular price.
    To keep every sale, apply ``exclude_deleted`` to the promotions before building the timeline.
    """
    matched = join_periods(sales, timeline, SKU_STORE_KEY, "sale_date").filter(
        "withdrawn IS NOT TRUE"
    )
    derived_columns = {
        "week_end": week_ending("sale_date"),
        "promo_flag": expr("INT(promo_id IS NOT NULL)"),
    }
    return matched.drop("withdrawn").withColumns(derived_columns)


def deduplicate_daily_sales(sales: DataFrame) -> DataFrame:
    """Keep one row per day, SKU and store, preferring the lowest vendor id, then the lowest amounts and units.

    The matching promotion depends only on this key, so it can be attached before or after
    deduplication with the same result.
    """
    return first_per_key(
        sales,
        DAY_KEY,
        ascending("vendor_id", "amount", "return_amount", "return_units", "units"),
    )


def match_sales(sales: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return one row per day, SKU and store, with the applicable promotion.

    Deduplicating first leaves one row per day for each SKU and store, so the join has no hot keys.
    """
    matched = attach_promotions(deduplicate_daily_sales(sales), timeline)
    available_columns = set(matched.columns)
    return matched.selectExpr(
        *(column for column in MATCHED_COLUMNS if column in available_columns)
    )


def match_promoted_sales(sales: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return the promoted rows of ``match_sales``, filtering first to avoid sorting the many unpromoted rows."""
    return deduplicate_daily_sales(
        attach_promotions(sales, timeline).filter("promo_id IS NOT NULL")
    )


def merge_matched(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    """Merge two sets of matched sales, giving the same result as matching all their rows in one batch."""
    overlapping, unchanged = split_by_keys(stored, loaded, DAY_KEY)
    return deduplicate_daily_sales(overlapping.unionByName(loaded)).unionByName(
        unchanged
    )


def aggregate_weekly_sales(enriched_sales: DataFrame) -> DataFrame:
    """Aggregate total and promoted row counts and amounts per SKU and week. Results are additive across batches."""
    return enriched_sales.groupBy("sku_id", "week_end").agg(
        expr("count(*) AS row_count"),
        expr("count_if(promo_flag = 1) AS promoted_rows"),
        expr("coalesce(sum(amount), 0) AS amount"),
        expr(
            "coalesce(sum(amount) FILTER (WHERE promo_flag = 1), 0) AS promoted_amount"
        ),
    )
