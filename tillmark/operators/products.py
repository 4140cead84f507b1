"""Operators for the product catalogue, which has one row per SKU version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from tillmark.functions.text import NOT_AVAILABLE
from tillmark.operators.components import (
    EDGES_PER_TASK,
    build_edges_by_shared_value,
    with_component_aggregates,
)
from tillmark.operators.frames import join_skewed, join_null_safe
from tillmark.operators.ranking import (
    ascending,
    descending,
    first_per_key,
    latest_per_key,
)


def with_descriptions(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the ``description`` from each SKU's latest version, breaking ties by ascending description."""
    latest_products = first_per_key(
        products, ["sku_id"], descending("created_date") + ascending("description")
    )
    return join_skewed(
        df, latest_products.select("sku_id", "description"), ["sku_id"], "left"
    )


def get_latest_versions(products: DataFrame) -> DataFrame:
    """Return the latest rows for each SKU, with their row count and distinct category count.

    A ``latest_categories`` value above 1 means category reports count the SKU's sales more than once.
    """
    counts_by_date = products.groupBy("sku_id", "created_date").agg(
        count("*").alias("latest_rows"),
        count_distinct("category_id").alias("latest_categories"),
    )
    latest_counts = first_per_key(
        counts_by_date, ["sku_id"], descending("created_date")
    )
    versions = products.select(
        "sku_id", "description", "created_date", "category_id", "category_name"
    )
    return join_null_safe(versions, latest_counts, ["sku_id", "created_date"])


def get_latest_categories(products: DataFrame) -> DataFrame:
    """Return the categories in each SKU's latest rows, with the row count for each in ``versions``."""
    latest_versions = latest_per_key(products, ["sku_id"], "created_date")
    return latest_versions.groupBy("sku_id", "category_id", "category_name").agg(
        count("*").alias("versions")
    )


def get_latest_per_description(products: DataFrame) -> DataFrame:
    """Return the latest rows for each description, with the number of SKUs that have ever used it."""
    versions = products.select("description", "sku_id", "created_date")
    return latest_per_key(
        versions,
        ["description"],
        "created_date",
        count_distinct("sku_id").alias("sku_count"),
    )


def group_renumbered_skus(
    products: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Group renumbered SKUs of the same product using connected components over shared descriptions.

    The group id is its lowest SKU id. The current SKU has the latest version, with ties broken by lowest id.
    """
    described_products = products.filter(~col("description").isin("", *NOT_AVAILABLE))
    edges = build_edges_by_shared_value(described_products, "sku_id", ["description"])
    skus = products.groupBy("sku_id").agg(F.max("created_date").alias("created_date"))
    return with_component_aggregates(
        skus,
        "sku_id",
        edges,
        F.min("sku_id").alias("group_id"),
        count("*").alias("group_size"),
        expr("max_by(sku_id, struct(created_date, ~sku_id)) AS current_sku_id"),
        edges_per_task=edges_per_task,
    ).drop("created_date")
