"""Reports on daily sales.

Returns are stored as negative values and ``amount`` is net of returns. Sales are always pre-aggregated
by the join key before they are joined to a dimension table.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from tillmark.functions.dates import in_year, previous_month, within_days
from tillmark.functions.numbers import growth
from tillmark.functions.statistics import integer_variance
from tillmark.operators.products import get_latest_categories
from tillmark.operators.profiling import SKETCH_BITS
from tillmark.operators.ranking import ascending, descending, top_n_rows, with_rank

_GROSS_SALES_SQL = "amount - return_amount"


def _cast_to_money(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(28, 2))"


def filter_sold_since(sales: DataFrame, start_date: date) -> DataFrame:
    """Return the rows on or after ``start_date`` with at least one unit sold."""
    return sales.filter(f"sale_date >= DATE '{start_date}' AND units > 0")


def top_skus_by_variance(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the SKUs with the highest sample variance of units across their sales rows."""
    variances = sales.groupBy("sku_id").agg(
        integer_variance("units").alias("units_variance")
    )
    return top_n_rows(
        variances, descending("units_variance") + ascending("sku_id"), count
    )


def top_stores_by_sku_count(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the stores that sell the most distinct SKUs."""
    stores = (
        sales.dropna(subset="store_id")
        .groupBy("store_id")
        .agg(count_distinct("sku_id").alias("sku_count"))
    )
    return top_n_rows(stores, descending("sku_count") + ascending("store_id"), count)


def compute_net_and_gross_sales(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute net and gross sales for the month before ``as_of``, and for that calendar month across all years."""
    start_date, end_date = previous_month(as_of)
    month_sales = sales.filter(f"month(sale_date) = {start_date.month}")
    period_filters = {"previous_month": "is_latest", "month_number": "true"}
    totals_sql = ", ".join(
        f"""struct('{period}' AS period,
                   {_cast_to_money(f"sum(amount) FILTER (WHERE {condition})")} AS net_sales,
                   {_cast_to_money(f"sum({_GROSS_SALES_SQL}) FILTER (WHERE {condition})")} AS gross_sales)"""
        for period, condition in period_filters.items()
    )
    flagged = month_sales.withColumn(
        "is_latest", within_days("sale_date", start_date, end_date)
    )
    return flagged.selectExpr(f"array({totals_sql}) AS totals").selectExpr(
        "inline(totals)"
    )


def rank_parent_vendors(sales: DataFrame, vendors: DataFrame, year: int) -> DataFrame:
    """Return all parent vendors with their net and gross sales for a year, ranked by net sales.

    A vendor listed under two parents, or with two spellings, is counted once per listing.
    """
    vendor_totals = (
        sales.filter(in_year("sale_date", year))
        .groupBy("vendor_id")
        .agg(F.expr("sum(amount) AS net"), F.expr(f"sum({_GROSS_SALES_SQL}) AS gross"))
    )
    listings = vendors.select(
        "parent_id", "parent_name", "vendor_id", "vendor_name"
    ).distinct()
    parent_totals = (
        vendor_totals.join(listings, "vendor_id", "left")
        .groupBy("parent_id", "parent_name")
        .agg(
            F.expr(f"{_cast_to_money('sum(net)')} AS net_sales"),
            F.expr(f"{_cast_to_money('sum(gross)')} AS gross_sales"),
        )
    )
    return with_rank(parent_totals, descending("net_sales"), "sales_rank")


def unit_growth_by_sku(sales: DataFrame) -> DataFrame:
    """Compute year-over-year unit growth per SKU from ``units`` and ``ly_units`` on the same rows."""
    totals = sales.groupBy("sku_id").agg(
        F.sum("units").alias("this_year_units"),
        F.sum("ly_units").alias("last_year_units"),
    )
    change = F.expr("this_year_units - last_year_units")
    return totals.withColumns(
        {"unit_change": change, "growth": growth("this_year_units", "last_year_units")}
    )


def _sales_growth(sales: DataFrame, join_key: str, dimension: DataFrame) -> DataFrame:
    """Compute year-over-year sales growth per group.

    ``dimension`` holds the join key, the grouping columns and the number of ``versions`` of each key-group pair.
    """
    per_key = sales.groupBy(join_key).agg(
        F.sum("amount").alias("this_year"), F.sum("ly_amount").alias("last_year")
    )
    totals = (
        per_key.join(dimension, join_key, "left")
        .groupBy(*dimension.drop(join_key, "versions").columns)
        .agg(
            *(
                F.expr(
                    f"{_cast_to_money(f'sum({year} * coalesce(versions, 1))')} AS {year}_sales"
                )
                for year in ("this_year", "last_year")
            )
        )
    )
    return totals.withColumn("growth", growth("this_year_sales", "last_year_sales"))


def sales_growth_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute year-over-year sales growth by each SKU's latest category.

    If several product versions tie for latest, the sale is counted once per version.
    """
    return _sales_growth(sales, "sku_id", get_latest_categories(products))


def sales_growth_by_market(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute year-over-year sales growth by store market."""
    return _sales_growth(
        sales,
        "store_id",
        stores.selectExpr("store_id", "market_id", "market_name", "1 AS versions"),
    )


def approx_skus_by_level(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Estimate the distinct SKU count in ``sales`` for every store, market and division.

    One HyperLogLog sketch is built per store and merged for the higher levels, so sales are scanned once.
    """
    store_sketches = (
        sales.dropna(subset="sku_id")
        .groupBy("store_id")
        .agg(
            F.count("*").alias("row_count"),
            hll_sketch_agg("sku_id", SKETCH_BITS).alias("sketch"),
        )
    )
    nodes = store_sketches.join(stores, "store_id", "left").selectExpr(
        "stack(3, 'store', store_id, 'market', market_id, 'division', division_id) AS (level_name, node_id)",
        "row_count",
        "sketch",
    )
    return nodes.groupBy("level_name", "node_id").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_skus"),
    )
