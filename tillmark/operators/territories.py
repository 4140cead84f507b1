"""Sales territories: each census tract is assigned to the buying office of its nearest open store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from tillmark.functions.geo import has_finite_coordinates, extract_polygons
from tillmark.operators.components import (
    EDGES_PER_TASK,
    build_edges_by_shared_value,
    with_component_aggregates,
)
from tillmark.operators.hierarchies import office_nodes
from tillmark.operators.nearest import find_nearest_site
from tillmark.sources.scratch import materialize

CLOSED_DIVISION = "CLOSED STORES"
SEGMENT_COLUMNS = ["low_lon", "low_lat", "high_lon", "high_lat"]


def _assign_tracts_to_stores(tracts: DataFrame, stores: DataFrame) -> DataFrame:
    # This filter also drops stores with a null status, since they aren't known to be open.
    open_stores = stores.filter(col("status_division") != CLOSED_DIVISION)
    return find_nearest_site(tracts, "tract_id", open_stores, "store_id")


def _assign_offices(tracts: DataFrame, stores: DataFrame) -> DataFrame:
    """Map each tract to its ``office_id``, dropping tracts without one."""
    store_offices = stores.select("store_id", "office_id").dropna()
    return (
        _assign_tracts_to_stores(tracts, stores)
        .join(store_offices, "store_id")
        .select("tract_id", "office_id")
    )


def find_nearest_stores(tracts: DataFrame, stores: DataFrame) -> DataFrame:
    """Return every tract with its nearest open store and ``distance_m``, or nulls if either side has no coordinates."""
    return tracts.select("tract_id").join(
        _assign_tracts_to_stores(tracts, stores), "tract_id", "left"
    )


def build_territory_map(tracts: DataFrame, stores: DataFrame) -> DataFrame:
    """Return every tract's polygons with the hierarchy node of its buying office.

    ``outline`` is by far the largest column, so it is excluded from the nearest-store search and joined last.
    """
    nodes = office_nodes(stores)
    outlines = tracts.select("tract_id", extract_polygons().alias("outline"))
    tract_nodes = _assign_offices(tracts, stores).join(nodes, "office_id")
    return outlines.join(tract_nodes, "tract_id", "left").select(
        "tract_id", *nodes.columns, "outline"
    )


def extract_border_segments(tracts: DataFrame) -> DataFrame:
    """Split each tract's boundary into line segments, with the lower endpoint first regardless of winding order."""
    rings = tracts.select(
        "tract_id", explode(extract_polygons()).alias("rings")
    ).select("tract_id", explode("rings").alias("ring"))
    segments = rings.filter("size(ring) > 1").selectExpr(
        "tract_id",
        "inline(arrays_zip(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring)))) AS (a, b)",
    )
    valid = segments.filter(
        has_finite_coordinates("a.lon", "a.lat")
        & has_finite_coordinates("b.lon", "b.lat")
    ).filter("a <> b")
    endpoints = valid.selectExpr(
        "tract_id", "least(a, b) AS low", "greatest(a, b) AS high"
    )
    return endpoints.select("tract_id", "low.*", "high.*").toDF(
        "tract_id", *SEGMENT_COLUMNS
    )


def find_contiguous_areas(
    tracts: DataFrame, stores: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Split each office's territory into connected components of tracts that share a border, not just a corner.

    An area's ID is its minimum ``tract_id``. A tract with no office or no polygon forms its own area.
    """
    tract_offices = materialize(_assign_offices(tracts, stores))
    borders = extract_border_segments(tracts).join(tract_offices, "tract_id")
    edges = build_edges_by_shared_value(
        borders, "tract_id", [*SEGMENT_COLUMNS, "office_id"]
    )
    return with_component_aggregates(
        tracts.select("tract_id").join(tract_offices, "tract_id", "left"),
        "tract_id",
        edges,
        F.min("tract_id").alias("area_id"),
        count("*").alias("area_tracts"),
        edges_per_task=edges_per_task,
    )
