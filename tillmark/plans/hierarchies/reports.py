"""Reports on the product, store and vendor hierarchies."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import hierarchies, products
from tillmark.operators.components import EDGES_PER_TASK
from tillmark.operators.frames import lookup_rows, union_all
from tillmark.plans import job
from tillmark.sources.inputs import read_table

_HIERARCHIES = {
    "product": ("products", hierarchies.PRODUCT_LEVELS),
    "store": ("stores", hierarchies.STORE_LEVELS),
    "vendor": ("vendor_users", hierarchies.VENDOR_LEVELS),
}


@job
def hierarchy_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the levels of the product, store and vendor hierarchies with their member counts."""
    return union_all(
        hierarchies.level_sizes(read_table(spark, data_dir, table), name, levels)
        for name, (table, levels) in _HIERARCHIES.items()
    )


@job
def hierarchy_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parent-child links in all three hierarchies. Roll-ups double-count a member with two parents."""
    return union_all(
        hierarchies.level_links(read_table(spark, data_dir, table), name, levels)
        for name, (table, levels) in _HIERARCHIES.items()
    )


@job
def stores_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stores per market, including closed stores, and rank the markets by size."""
    return hierarchies.market_sizes(read_table(spark, data_dir, "stores"))


@job
def city_market_lookup(
    spark: SparkSession, data_dir: str, *, city: str | None = None
) -> DataFrame:
    """Look up the market of each store in ``city``, which defaults to the city with the most stores."""
    stores = read_table(spark, data_dir, "stores")
    target_city = hierarchies.largest_city(stores) if city is None else city
    return lookup_rows(stores, ["city", "market_id", "market_name"], city=target_city)


@job
def vendors_per_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vendors per parent vendor and flag the parent with the most."""
    return hierarchies.parent_sizes(read_table(spark, data_dir, "vendor_users"))


@job
def office_market_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buying office as a hierarchy node, with its division and a JSON array of its markets."""
    return hierarchies.office_nodes(read_table(spark, data_dir, "stores"))


@job
def latest_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each SKU, including ties, and check that it maps to a single category."""
    return products.get_latest_versions(read_table(spark, data_dir, "products"))


@job
def newest_sku_per_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKU count and the latest SKU for each product description."""
    return products.get_latest_per_description(read_table(spark, data_dir, "products"))


@job
def sku_identity_groups(
    spark: SparkSession, data_dir: str, *, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Group SKUs that identify the same product, so its history can be tracked across renumbering."""
    return products.group_renumbered_skus(
        read_table(spark, data_dir, "products"), edges_per_task
    )
