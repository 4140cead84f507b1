"""Queries over assortment snapshots, which hold prices and stock with one row per SKU, store and nightly run."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, expr, try_divide

from tillmark.functions.dates import in_year, on_day
from tillmark.operators.frames import join_null_safe
from tillmark.operators.promotions import SKU_STORE_KEY
from tillmark.operators.ranking import ascending, descending, top_n_rows

PRICE_COLUMNS = [*SKU_STORE_KEY, "status", "price", "msrp", "run_ts", "updated_ts"]

# The ordering breaks all ties. Spark applies the window group limit both before and after the shuffle.
LATEST_PRICES_SQL = """
    SELECT * EXCEPT (place)
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY sku_id, store_id
            ORDER BY updated_ts DESC, run_ts DESC, price DESC, msrp DESC, status NULLS LAST) AS place
        FROM {rows})
    WHERE place = 1"""


def _in_effect_sql(day: date) -> str:
    return f"begin_date <= DATE '{day}' AND end_date >= DATE '{day}'"


def filter_updated_on(assortment: DataFrame, day: date) -> DataFrame:
    """Return the rows last updated on ``day``."""
    return assortment.filter(on_day("updated_ts", day))


def filter_active_on(assortment: DataFrame, day: date) -> DataFrame:
    """Return the rows updated on ``day`` whose status is exactly 'ACTIVE'."""
    return filter_updated_on(assortment, day).filter("status = 'ACTIVE'")


def price_spread(assortment: DataFrame) -> DataFrame:
    """Compute each SKU's store count, price range and whether its price ``varies``."""
    spread = assortment.groupBy("sku_id").agg(
        count_distinct("store_id").alias("store_count"),
        count_distinct("price").alias("distinct_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return spread.selectExpr("*", "distinct_prices > 1 AS varies")


def pricing_scope(assortment: DataFrame, stores: DataFrame) -> DataFrame:
    """Find the highest level at which each SKU has a uniform price: 'chain', 'division', 'market' or 'store'.

    Only prices in stores with a known market and division are compared.
    """
    store_hierarchy = stores.select("store_id", "division_id", "market_id").dropna()
    price_ranges = assortment.dropna(subset=["sku_id", "price"]).join(
        store_hierarchy, "store_id"
    )
    price_ranges = price_ranges.selectExpr(
        "*", "price AS min_price", "price AS max_price", "0 AS varying_levels"
    )
    # A price that varies at one level also varies at all higher levels, so the count identifies the lowest one.
    for level_keys in (["division_id", "market_id"], ["division_id"], []):
        price_ranges = price_ranges.groupBy("sku_id", *level_keys).agg(
            expr("min(min_price) AS min_price"),
            expr("max(max_price) AS max_price"),
            expr(
                "max(varying_levels) + INT(min(min_price) < max(max_price)) AS varying_levels"
            ),
        )
    scope_sql = (
        "elt(varying_levels + 1, 'chain', 'division', 'market', 'store') AS priced_by"
    )
    return price_ranges.selectExpr("sku_id", scope_sql, "min_price", "max_price")


def top_skus_by_price(assortment: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top SKUs by their maximum price across stores."""
    prices = assortment.groupBy("sku_id").agg(F.max("price").alias("price"))
    return top_n_rows(prices, descending("price") + ascending("sku_id"), limit)


def list_prices_on(assortment: DataFrame, day: date) -> DataFrame:
    """Return the distinct list prices updated and in effect on ``day``. ``versions`` above 1 indicates a conflict."""
    current = filter_updated_on(assortment, day).filter(
        f"msrp IS NOT NULL AND {_in_effect_sql(day)}"
    )
    prices = current.select(*SKU_STORE_KEY, "msrp", "begin_date", "end_date").distinct()
    return join_null_safe(
        prices,
        prices.groupBy(*SKU_STORE_KEY).agg(count("*").alias("versions")),
        SKU_STORE_KEY,
    )


def promotions_on(assortment: DataFrame, day: date) -> DataFrame:
    """Return the assorted, promoted rows in effect in the run for ``day``, with their distinct SKU count."""
    active = assortment.filter(on_day("run_ts", day)).filter(
        f"assorted AND promoted AND {_in_effect_sql(day)}"
    )
    details = active.selectExpr(
        *SKU_STORE_KEY,
        "status",
        "strategy",
        "price AS sale_price",
        "previous_price",
        "begin_date",
        "end_date",
    )
    return details.withColumn(
        "promoted_skus", active.selectExpr("count(DISTINCT sku_id)").scalar()
    )


def order_to_stock(assortment: DataFrame, year: int) -> DataFrame:
    """Compute each SKU's mean on-order to on-hand ratio over a year's runs, ignoring rows with zero stock."""
    runs = assortment.filter(in_year("run_ts", year)).withColumn(
        "ratio", try_divide("on_order", "on_hand")
    )
    return runs.groupBy("sku_id").agg(
        avg("ratio").alias("mean_ratio"), count("ratio").alias("ratio_rows")
    )


def get_latest_prices(assortment: DataFrame) -> DataFrame:
    """Return the latest price and status for each SKU and store."""
    return assortment.sparkSession.sql(
        LATEST_PRICES_SQL, rows=assortment.select(*PRICE_COLUMNS)
    )
