"""Attribute a SKU's weekly anomaly to the stores that caused it.

The anomaly table has two grains: 'SKU' for the whole chain and 'STORE' for individual stores. A
store contributes to a SKU's anomaly when it deviates in the same direction in the same week.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillmark.operators.frames import join_skewed, nan_to_null

ANOMALY_KEY = ["week_end", "week_index", "sku_id"]
_ANOMALY_DIRECTION_KEY = [*ANOMALY_KEY, "increase"]


def _split_anomalies_by_level(
    anomalies: DataFrame, min_weeks: int
) -> tuple[DataFrame, DataFrame]:
    """Return the SKU anomalies that have lasted at least ``min_weeks``, and all store anomalies."""
    anomalies = nan_to_null(anomalies)
    sku_anomalies = anomalies.filter(
        f"grain = 'SKU' AND consecutive_count >= {min_weeks}"
    )
    store_anomalies = anomalies.filter("grain = 'STORE'")
    return (
        sku_anomalies.selectExpr(
            *_ANOMALY_DIRECTION_KEY,
            "units AS sku_units",
            "deviation AS sku_deviation",
            "consecutive_count",
        ),
        store_anomalies.selectExpr(
            *_ANOMALY_DIRECTION_KEY,
            "store_id",
            "units AS store_units",
            "deviation AS store_deviation",
        ),
    )


def _aggregate_store_deviations(
    sku_anomalies: DataFrame, store_anomalies: DataFrame, *group_keys: str
) -> DataFrame:
    """Sum store ``deviation`` by anomaly and ``group_keys`` over all SKU-store row pairs, without generating them."""
    sku_counts = sku_anomalies.groupBy(*_ANOMALY_DIRECTION_KEY).count()
    store_totals = store_anomalies.groupBy(*_ANOMALY_DIRECTION_KEY, *group_keys).agg(
        F.sum("store_deviation").alias("deviation")
    )
    weighted = join_skewed(store_totals, sku_counts, _ANOMALY_DIRECTION_KEY)
    return weighted.groupBy(*ANOMALY_KEY, *group_keys).agg(
        expr("sum(count * deviation) AS deviation")
    )


def store_contributions(anomalies: DataFrame, min_weeks: int = 2) -> DataFrame:
    """Compute each contributing store's percentage of the total store deviation for each sustained anomaly.

    The total is aggregated and joined to the small set of SKU anomalies. A window would put all of an
    anomaly's store rows in a single task.
    """
    sku_anomalies, store_anomalies = _split_anomalies_by_level(anomalies, min_weeks)
    with_totals = join_skewed(
        sku_anomalies,
        _aggregate_store_deviations(sku_anomalies, store_anomalies),
        ANOMALY_KEY,
    )
    return store_anomalies.join(with_totals, _ANOMALY_DIRECTION_KEY).selectExpr(
        *ANOMALY_KEY,
        "store_id",
        "sku_units",
        "store_units",
        "sku_deviation",
        "store_deviation",
        "nanvl(try_divide(100 * store_deviation, deviation), NULL) AS contribution_pct",
        "consecutive_count",
    )


def with_store_coordinates(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the ``lon`` and ``lat`` of each row's store."""
    coordinates = nan_to_null(stores.select("store_id", "lon", "lat"))
    return df.join(coordinates, "store_id", "left").select(*df.columns, "lon", "lat")


def promoted_contributions(
    anomalies: DataFrame, promoted_sales: DataFrame, min_weeks: int = 2
) -> DataFrame:
    """For each sustained anomaly, count the stores with promoted sales that week and their share of the deviation.

    ``promoted_sales`` has a ``week_end``, ``sku_id`` and ``store_id`` for every promoted sale.
    """
    join_keys = ["week_end", "sku_id", "store_id"]
    promotion_flags = promoted_sales.selectExpr(
        *join_keys, "true AS promoted"
    ).distinct()
    stores = _aggregate_store_deviations(
        *_split_anomalies_by_level(anomalies, min_weeks), "store_id"
    ).join(promotion_flags, join_keys, "left")
    promoted_deviation = "coalesce(sum(deviation) FILTER (WHERE promoted), 0)"
    return stores.groupBy(*ANOMALY_KEY).agg(
        expr("count(store_id) AS store_count"),
        expr("count(promoted) AS promoted_stores"),
        # A decline with no promoted stores yields -0.0; adding 0 normalises it to 0.0.
        expr(
            f"nanvl(try_divide(100 * {promoted_deviation}, sum(deviation)), NULL) + 0 AS promoted_pct"
        ),
    )
