"""Product, store and vendor hierarchies, each stored as one column per level."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_set,
    count,
    count_distinct,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
)

from tillmark.operators.frames import join_skewed
from tillmark.operators.ranking import ascending, descending, with_size_rank

# Level columns of each hierarchy, ordered from leaf to root.
PRODUCT_LEVELS = (
    "sku_id",
    "sub_subclass_id",
    "subclass_id",
    "category_id",
    "class_id",
    "merch_dept_id",
    "dept_id",
)
STORE_LEVELS = ("store_id", "market_id", "district_id", "region_id", "division_id")
VENDOR_LEVELS = ("vendor_id", "parent_id")

# Labels that mapping tools expect for the buying office level and its parent and child levels.
DIVISION_LABEL = "Division2"
OFFICE_LABEL = "Buying_Office"
MARKET_LABEL = "Market"


def level_sizes(df: DataFrame, hierarchy: str, levels: Sequence[str]) -> DataFrame:
    """Return one row per level with its distinct member count and null count."""
    size_structs_sql = ", ".join(
        f"""struct({level_no} AS level_no, '{level}' AS level_name,
                   count(DISTINCT {level}) AS members, count_if({level} IS NULL) AS null_rows)"""
        for level_no, level in enumerate(levels, start=1)
    )
    sizes = df.selectExpr(f"array({size_structs_sql}) AS sizes")
    return sizes.select(lit(hierarchy).alias("hierarchy"), inline("sizes"))


def level_links(df: DataFrame, hierarchy: str, levels: Sequence[str]) -> DataFrame:
    """Return the distinct child-to-parent edges, with each member's parent count in ``parents``."""
    stack_args = ", ".join(
        f"'{child}', {child}, '{parent}', {parent}"
        for child, parent in pairwise(levels)
    )
    edges = df.selectExpr(
        f"'{hierarchy}' AS hierarchy",
        f"stack({len(levels) - 1}, {stack_args}) AS (level_name, member_id, parent_level, parent_id)",
    )
    edges = edges.dropna().distinct()
    member_key = ["level_name", "member_id"]
    return join_skewed(
        edges, edges.groupBy(*member_key).agg(count("*").alias("parents")), member_key
    )


def market_sizes(stores: DataFrame) -> DataFrame:
    """Count the stores in each market and rank the markets by that count."""
    markets = stores.groupBy("market_id", "market_name").agg(
        count_distinct("store_id").alias("store_count")
    )
    return with_size_rank(markets, "store_count", "size_rank")


def largest_city(stores: DataFrame) -> Column:
    """Return a scalar subquery for the city with the most stores, breaking ties alphabetically."""
    cities = stores.dropna(subset="city").groupBy("city").count()
    return cities.selectExpr("min_by(city, struct(-count, city))").scalar()


def parent_sizes(vendors: DataFrame) -> DataFrame:
    """Count vendors per parent. ``is_largest`` flags the parent with the most, breaking ties by lowest id."""
    parent_key = ["parent_id", "parent_name"]
    parents = vendors.groupBy(*parent_key).agg(
        count_distinct("vendor_id").alias("vendor_count")
    )
    largest = parents.orderBy(
        *descending("vendor_count"), *ascending(*parent_key)
    ).limit(1)
    return parents.withColumn(
        "is_largest",
        struct(*parent_key).eqNullSafe(largest.select(struct(*parent_key)).scalar()),
    )


def office_nodes(stores: DataFrame) -> DataFrame:
    """Return each buying office with its parent division and a sorted JSON array of its child markets.

    An office listed under two divisions or names produces two rows.
    """
    offices = stores.groupBy("office_id", "division_name", "office_name").agg(
        to_json(sort_array(collect_set("market_name"))).alias("children")
    )
    return offices.selectExpr(
        "office_id",
        f"'{DIVISION_LABEL}' AS parent_level",
        "division_name AS parent_value",
        f"'{OFFICE_LABEL}' AS current_level",
        "office_name AS current_value",
        f"'{MARKET_LABEL}' AS child_level",
        "children",
    )
