"""Jobs that attribute SKU anomalies to stores and promotions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import anomalies
from tillmark.plans import job, storing_job
from tillmark.plans.defaults import CUTOFF
from tillmark.plans.promotions.matching import MatchedSales
from tillmark.sources.inputs import read_table
from tillmark.sources.workspace import Workspace


@storing_job
def store_anomaly_contribution(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    min_weeks: int = 2,
    view: str = "store_anomaly_shares",
) -> DataFrame:
    """Compute each store's share of a persistent SKU anomaly and write the shares with store coordinates.

    Also registers the shares, without coordinates, as the temporary view named by ``view``.
    """
    shares = anomalies.store_contributions(
        read_table(spark, data_dir, "anomalies"), min_weeks
    )
    shares.createOrReplaceTempView(view)
    shares_with_coordinates = anomalies.with_store_coordinates(
        shares, read_table(spark, data_dir, "stores")
    )
    return (
        Workspace(spark, out_dir)
        .table("store_anomaly_contribution")
        .replace(shares_with_coordinates)
    )


@job
def anomalies_explained_by_promotions(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    min_weeks: int = 2,
) -> DataFrame:
    """Compute how much of each persistent SKU anomaly comes from stores that ran a promotion that week."""
    promoted = (
        MatchedSales(spark, data_dir, cutoff, out_dir)
        .keys()
        .filter("promo_id IS NOT NULL")
    )
    return anomalies.promoted_contributions(
        read_table(spark, data_dir, "anomalies"), promoted, min_weeks
    )
