"""Incremental merges of sales loads and promotion changes into the matched sales table.

Merges update the same table that the other promotion jobs read, rewriting only the affected monthly partitions.
Each merge is idempotent and is committed together with the table's load date watermark and promotion revision.
Older loads are treated as immutable: corrections arrive as restated rows in a later load.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from tillmark.operators import promotions
from tillmark.operators.frames import (
    join_skewed,
    join_null_safe,
    split_by_keys,
    union_all,
)
from tillmark.operators.promotions import DAY_KEY, SKU_STORE_KEY
from tillmark.plans import storing_job
from tillmark.plans.defaults import AS_OF, CUTOFF
from tillmark.plans.promotions.matching import MATCHED_TABLE, MatchedSales
from tillmark.sources.inputs import read_table
from tillmark.sources.scratch import materialize

ONE_DAY = timedelta(days=1)
FIRST_LOAD_DATE = AS_OF - 2 * ONE_DAY


def get_nightly_load_dates(first_load: date, as_of: date) -> list[date]:
    """Return the load date of each nightly merge. The last, ``date.max``, covers ``as_of`` and all later loads."""
    return [
        first_load + offset * ONE_DAY for offset in range((as_of - first_load).days)
    ] + [date.max]


def _replace_days(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``stored`` on ``DAY_KEY``. Key-only rows (null ``promo_flag``) act as deletes."""
    unchanged = join_null_safe(stored, changes.select(*DAY_KEY), DAY_KEY, "left_anti")
    return unchanged.unionByName(changes.filter("promo_flag IS NOT NULL"))


def apply_promotion_revisions(matched: MatchedSales) -> None:
    """Rematch the sales currently or previously covered by promotions that changed since the last merge."""
    properties = matched.table.properties()
    revision = matched.changes.revision()
    if properties["basis"] != matched.basis():
        raise ValueError(
            f"{matched.table.path} was built from other promotions, other products or another cutoff. "
            "Rebuild it with sales_with_promotions, or deliver revised promotions as changes."
        )
    if properties["revision"] == revision:
        return
    state = matched.state_after(matched.merged_through())
    changed = matched.changes.changed_between(properties["revision"], revision)
    changed = promotions.filter_eligible_promotions(changed, matched.cutoff)
    changed = materialize(
        changed.select(*SKU_STORE_KEY, "begin_ts", "end_ts", "effective_end_ts")
    )

    # Read sales from the source, since those covered only by deleted promotions are missing from the table.
    start_date = changed.agg(F.min(to_date("begin_ts"))).first()[0] or date.max
    history = matched.loads(date.min, matched.merged_through()).filter(
        f"sale_date >= DATE '{start_date}'"
    )
    affected_sales = materialize(promotions.filter_covered_sales(history, changed))
    candidates = join_skewed(
        matched.offers(),
        changed.select(*SKU_STORE_KEY).distinct(),
        SKU_STORE_KEY,
        "left_semi",
    )
    changes = union_all(
        [
            matched.match(affected_sales, candidates),
            affected_sales.select(*DAY_KEY).distinct(),
        ]
    )
    matched.workspace.stored(MATCHED_TABLE).upsert(changes, _replace_days, **state)


def merge_loads(matched: MatchedSales, load_date: date) -> None:
    """Merge the sales load for ``load_date`` and any earlier loads that were missed.

    If the table is not yet set up for incremental merges, build it from all loads up to that date.
    """
    if not (watermark := matched.merged_through()):
        matched.store_for_merging(load_date)
        return
    apply_promotion_revisions(matched)
    state = matched.state_after(max(load_date, watermark))
    # Reprocess the last merged load in case it was incomplete at the time.
    sales = matched.loads(min(load_date, watermark), load_date)
    timeline, _ = split_by_keys(matched.stored_timeline(state), sales, SKU_STORE_KEY)
    matched.monthly.upsert(
        promotions.match_sales(sales, timeline), promotions.merge_matched, **state
    )


def merge_changes(matched: MatchedSales, load: DataFrame) -> None:
    """Merge a load of promotion changes. It is logged first, so the next merge can complete an interrupted run."""
    if not matched.merged_through():
        matched.store_for_merging(date.max)
    matched.changes.add(load)
    apply_promotion_revisions(matched)


@storing_job
def merge_sales_load(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str,
    load_date: date,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Merge one nightly sales load into the matched sales table and return the updated table."""
    matched = MatchedSales(spark, data_dir, cutoff, out_dir)
    merge_loads(matched, load_date)
    return matched.table.read()


@storing_job
def sales_promo_daily_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    first_load: date = FIRST_LOAD_DATE,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the matched sales from the loads before ``first_load``, then merge each daily load in order.

    The final merge covers the ``as_of`` load and all later loads.
    """
    matched = MatchedSales(spark, data_dir, cutoff, out_dir)
    for load_date in (first_load - ONE_DAY, *get_nightly_load_dates(first_load, as_of)):
        merge_loads(matched, load_date)
    columns = [
        "week_end",
        "vendor_id",
        "amount",
        "units",
        "promo_id",
        "markdown_pct",
        "promo_flag",
    ]
    return matched.table.read().select(*DAY_KEY, *columns)


@storing_job
def merge_promotion_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str,
    load_no: int,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Apply one load of updated, deleted, restored and new promotions to the matched sales table.

    For each promotion, SKU and store, the highest ``change_id`` takes precedence regardless of arrival order.
    A sale may gain, change or lose its promotion, and is excluded while only deleted promotions cover it.
    """
    matched = MatchedSales(spark, data_dir, cutoff, out_dir)
    merge_changes(
        matched,
        read_table(spark, data_dir, "promotion_changes").filter(
            col("load_no") == load_no
        ),
    )
    return matched.table.read()


@storing_job
def sales_promo_revision_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    first_load_no: int = 1,
    last_load_no: int = 3,
) -> DataFrame:
    """Write the matched sales, then merge the promotion changes one load at a time.

    Load numbers are clamped to ``[first_load_no, last_load_no]``, so out-of-range loads merge with the first or last.
    """
    matched = MatchedSales(spark, data_dir, cutoff, out_dir)
    changes = read_table(spark, data_dir, "promotion_changes")
    for load_no in range(first_load_no, last_load_no + 1):
        merge_changes(
            matched,
            changes.filter(
                f"least(greatest(load_no, {first_load_no}), {last_load_no}) = {load_no}"
            ),
        )
    return matched.table.read()
