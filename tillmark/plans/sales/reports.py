"""Daily sales reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.dates import within_days
from tillmark.operators import sales, statistics
from tillmark.operators.assortment import filter_active_on
from tillmark.operators.profiling import compute_date_gaps
from tillmark.operators.promotions import filter_sales_after
from tillmark.operators.quality import compare_stages
from tillmark.operators.ranking import ascending, descending, top_n_rows
from tillmark.plans import job
from tillmark.plans.defaults import AS_OF, SEASON_END, SEASON_START, YEAR_START
from tillmark.sources.inputs import read_table

_QUARTER_START = date(AS_OF.year, AS_OF.month - (AS_OF.month - 1) % 3, 1)


def _read_season_sales(
    spark: SparkSession, data_dir: str, first_day: date, last_day: date
) -> DataFrame:
    return read_table(spark, data_dir, "daily_sales").filter(
        within_days("sale_date", first_day, last_day)
    )


@job
def table_date_grain(
    spark: SparkSession, data_dir: str, *, after: date = _QUARTER_START
) -> DataFrame:
    """List recent sale dates and all inventory run dates to show whether their grain is daily or weekly."""
    sales_df = filter_sales_after(read_table(spark, data_dir, "daily_sales"), after)
    inventory_df = read_table(spark, data_dir, "assortment")
    dates = sales_df.selectExpr("'sales'", "sale_date").union(
        inventory_df.selectExpr("'inventory'", "DATE(run_ts)")
    )
    return compute_date_gaps(dates.toDF("source", "calendar_date"))


@job
def sold_since(
    spark: SparkSession, data_dir: str, *, first_day: date = YEAR_START
) -> DataFrame:
    """Select sales rows with at least one unit sold on or after ``first_day``."""
    return sales.filter_sold_since(
        read_table(spark, data_dir, "daily_sales"), first_day
    )


@job
def sku_counts(spark: SparkSession, data_dir: str, *, as_of: date = AS_OF) -> DataFrame:
    """Return distinct counts of SKUs sold year to date, promoted in any year-to-date run, and active on ``as_of``."""
    year_start = as_of.replace(month=1, day=1)
    assortment = read_table(spark, data_dir, "assortment")
    subsets = {
        "sold_skus": sales.filter_sold_since(
            _read_season_sales(spark, data_dir, year_start, as_of), year_start
        ),
        "promoted_skus": assortment.filter(
            within_days("run_ts", year_start, as_of)
        ).filter("assorted AND promoted"),
        "active_skus": filter_active_on(assortment, as_of),
    }
    return compare_stages(
        [], *((df, {name: "count(DISTINCT sku_id)"}) for name, df in subsets.items())
    )


@job
def sales_variability(
    spark: SparkSession, data_dir: str, *, after: date = YEAR_START, count: int = 10
) -> DataFrame:
    """Find the SKUs with the highest variance in units per day and store."""
    return sales.top_skus_by_variance(
        filter_sales_after(read_table(spark, data_dir, "daily_sales"), after), count
    )


@job
def net_gross_sales(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Sum sales net and gross of returns for the past month, and for that calendar month across all years."""
    return sales.compute_net_and_gross_sales(
        read_table(spark, data_dir, "daily_sales"), as_of
    )


@job
def parent_vendor_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = SEASON_START.year,
    top: int | None = None,
) -> DataFrame:
    """Rank parent vendors by net sales in a year, optionally limited to ``top``. Unmapped sales get a null parent."""
    vendors = read_table(spark, data_dir, "vendor_users")
    ranked = sales.rank_parent_vendors(
        read_table(spark, data_dir, "daily_sales"), vendors, year
    )
    return ranked if top is None else ranked.filter(f"sales_rank <= {top}")


@job
def yoy_by_sku(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = SEASON_START,
    last_day: date = SEASON_END,
    top: int | None = None,
) -> DataFrame:
    """Compute a season's year-over-year unit growth by SKU, optionally limited to the ``top`` fastest growing."""
    sku_growth = sales.unit_growth_by_sku(
        _read_season_sales(spark, data_dir, first_day, last_day)
    )
    return (
        sku_growth
        if top is None
        else top_n_rows(sku_growth, descending("growth") + ascending("sku_id"), top)
    )


@job
def yoy_by_category(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = SEASON_START,
    last_day: date = SEASON_END,
) -> DataFrame:
    """Compute a season's year-over-year sales growth by each SKU's latest category."""
    products = read_table(spark, data_dir, "products")
    return sales.sales_growth_by_category(
        _read_season_sales(spark, data_dir, first_day, last_day), products
    )


@job
def yoy_by_market(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = SEASON_START,
    last_day: date = SEASON_END,
) -> DataFrame:
    """Compute a season's year-over-year sales growth by store market."""
    stores = read_table(spark, data_dir, "stores")
    return sales.sales_growth_by_market(
        _read_season_sales(spark, data_dir, first_day, last_day), stores
    )


@job
def approx_sku_sales_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each SKU's sales amount per day and store, with at most 0.05% rank error."""
    return statistics.approx_quantiles(
        read_table(spark, data_dir, "daily_sales"), "amount", by=["sku_id"]
    )


@job
def approx_skus_by_store_level(
    spark: SparkSession, data_dir: str, *, first_day: date = YEAR_START
) -> DataFrame:
    """Estimate the number of distinct SKUs sold in each store, market and division."""
    sales_df = sales.filter_sold_since(
        read_table(spark, data_dir, "daily_sales"), first_day
    )
    return sales.approx_skus_by_level(sales_df, read_table(spark, data_dir, "stores"))
