"""Reports on assortment, pricing and inventory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import assortment
from tillmark.plans import job
from tillmark.plans.defaults import AS_OF
from tillmark.sources.inputs import read_table


def _read_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assortment")


@job
def sku_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the channels that each SKU has been sold through."""
    return _read_assortment(spark, data_dir).select("sku_id", "channel").distinct()


@job
def sku_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each SKU's historical statuses, such as active or seasonal, including spelling variants."""
    return (
        _read_assortment(spark, data_dir)
        .select("sku_id", "created_date", "status")
        .distinct()
    )


@job
def active_assortment(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return a deduplicated snapshot of the active assortment on a given date."""
    return assortment.filter_active_on(
        _read_assortment(spark, data_dir), as_of
    ).distinct()


@job
def current_sku_vendors(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """List the vendors that currently supply each SKU in each store."""
    snapshot = assortment.filter_updated_on(_read_assortment(spark, data_dir), as_of)
    return snapshot.select("sku_id", "store_id", "vendor_id", "dept_id").distinct()


@job
def current_price_spread(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Report each active SKU's current price range and whether its price is the same in all stores."""
    return assortment.price_spread(
        assortment.filter_active_on(_read_assortment(spark, data_dir), as_of)
    )


@job
def regional_pricing(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Classify each active SKU as priced at the chain, division, market or store level."""
    snapshot = assortment.filter_active_on(_read_assortment(spark, data_dir), as_of)
    return assortment.pricing_scope(snapshot, read_table(spark, data_dir, "stores"))


@job
def most_expensive_skus(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, count: int = 10
) -> DataFrame:
    """Find the most expensive active SKUs, ranked by their maximum price across stores."""
    return assortment.top_skus_by_price(
        assortment.filter_active_on(_read_assortment(spark, data_dir), as_of), count
    )


@job
def current_msrp(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the list prices in effect, and check that each SKU has only one per store."""
    return assortment.list_prices_on(_read_assortment(spark, data_dir), as_of)


@job
def active_promotions(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """List the active promotions and their prices for a given run date, and count the promoted SKUs."""
    return assortment.promotions_on(_read_assortment(spark, data_dir), as_of)


@job
def order_to_stock_ratio(
    spark: SparkSession, data_dir: str, *, year: int = AS_OF.year
) -> DataFrame:
    """Compute each SKU's mean ratio of units on order to units on hand over a year."""
    return assortment.order_to_stock(_read_assortment(spark, data_dir), year)
