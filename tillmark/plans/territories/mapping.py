"""Jobs that assign census tracts to store and buying office territories."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import territories
from tillmark.operators.components import EDGES_PER_TASK
from tillmark.plans import job
from tillmark.sources.inputs import read_table


def _read_tracts_and_stores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "tracts"), read_table(spark, data_dir, "stores")


@job
def nearest_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each census tract's nearest open store and its distance, using an exact search with no radius limit."""
    return territories.find_nearest_stores(*_read_tracts_and_stores(spark, data_dir))


@job
def store_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each tract's geometry to the buying office, division and markets of its nearest open store."""
    return territories.build_territory_map(*_read_tracts_and_stores(spark, data_dir))


@job
def territory_contiguous_areas(
    spark: SparkSession, data_dir: str, *, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Split each buying office's territory into connected components to find disconnected tracts."""
    return territories.find_contiguous_areas(
        *_read_tracts_and_stores(spark, data_dir), edges_per_task
    )
