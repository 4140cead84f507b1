"""Exact nearest-neighbour join on the sphere, for any number of points and sites.

Sites are indexed in a hierarchical grid over their unit vectors. Each cell stores the bounding box of
its sites and one representative site. Each point traverses the grid levels through equi-joins, pruning
cells whose bounding box lies outside its search radius (``reach``), the distance to the nearest site
found so far. Only a few candidate cells per point remain at each level, regardless of how the sites
cluster or how far away the point is. The number of levels is logarithmic in the number of sites.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, collect_list, count, explode, expr, lit

from tillmark.functions.geo import great_circle_m, has_finite_coordinates, unit_vector
from tillmark.operators.ranking import first_per_key

# Level 0 is a single cell. Each level subdivides every axis by four, down to cells a millimetre wide.
_MAX_GRID_LEVEL = 17
_MAX_TOP_CELLS = 32
_MAX_SITES_PER_CELL = 16
# The search uses chord distances on the unit sphere, with a rounding tolerance of about six millimetres.
_DIAMETER = 2.0
_EPSILON = "1e-9"


def _grid_cell(level: int | str) -> Column:
    fields = (
        f"'{axis}', floor(({axis} + 1) / 2.001D * shiftleft(1L, 2 * {level}))"
        for axis in "xyz"
    )
    return expr(f"named_struct({', '.join(fields)})")


def _euclidean_norm_sql(components: Iterable[str]) -> str:
    return f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"


def _choose_grid_levels(sites: DataFrame) -> range:
    """Return the levels from the finest within ``_MAX_TOP_CELLS`` to the coarsest within ``_MAX_SITES_PER_CELL``."""
    site_levels = sites.withColumn(
        "level", expr(f"explode(sequence(0, {_MAX_GRID_LEVEL}))")
    )
    sites_per_cell = site_levels.groupBy("level", _grid_cell("level")).count()
    level_stats = (
        sites_per_cell.groupBy("level")
        .agg(count("*").alias("cells"), F.max("count").alias("fullest"))
        .collect()
    )
    top_level = max(
        (row.level for row in level_stats if row.cells <= _MAX_TOP_CELLS), default=0
    )
    last_overfull_level = max(
        (row.level for row in level_stats if row.fullest > _MAX_SITES_PER_CELL),
        default=-1,
    )
    return range(
        top_level, min(max(top_level, last_overfull_level + 1), _MAX_GRID_LEVEL) + 1
    )


def _build_bounding_boxes(sites: DataFrame, site_id: str, level: int) -> DataFrame:
    """Build one bounding ``box`` per non-empty cell, keyed by its parent ``cell`` (up to 4 x 4 x 4 children each)."""
    box_fields_sql = ", ".join(
        f"min({axis}) AS low_{axis}, max({axis}) AS high_{axis}, min_by({axis}, {site_id}) AS {axis}"
        for axis in "xyz"
    )
    indexed_sites = sites.withColumns(
        {"cell": _grid_cell(max(level - 1, 0)), "own_cell": _grid_cell(level)}
    )
    return (
        indexed_sites.groupBy("cell", "own_cell")
        .agg(expr(f"struct(own_cell, {box_fields_sql}) AS box"))
        .drop("own_cell")
    )


def _prune_candidate_cells(candidates: DataFrame, point_id: str) -> DataFrame:
    """Filter (point, ``box``) rows to those whose ``cell`` may contain the point's nearest site."""
    site_distance_sql = _euclidean_norm_sql(f"box.{axis} - {axis}" for axis in "xyz")
    box_distance_sql = _euclidean_norm_sql(
        f"greatest(box.low_{axis} - {axis}, {axis} - box.high_{axis}, 0D)"
        for axis in "xyz"
    )
    within_radius = f"gap <= reach + {_EPSILON}"
    column_exprs = {
        "cell": "box.own_cell",
        "gap": box_distance_sql,
        "reach": f"least(reach, {site_distance_sql})",
    }
    distances = candidates.withColumns(
        {name: expr(sql) for name, sql in column_exprs.items()}
    ).drop("box")
    min_radius = F.min("reach").over(Window.partitionBy(point_id))
    return (
        distances.filter(within_radius)
        .withColumn("reach", min_radius)
        .filter(within_radius)
    )


def find_nearest_site(
    points: DataFrame, point_id: str, sites: DataFrame, site_id: str
) -> DataFrame:
    """Return the nearest site's id and ``distance_m`` for each point, breaking ties by lowest site id.

    Both DataFrames must have ``lon`` and ``lat`` columns and unique ids. Points and sites without finite
    coordinates are dropped. The result is empty if there are no sites.
    """
    sites = (
        sites.filter(has_finite_coordinates())
        .groupBy("lon", "lat")
        .agg(F.min(site_id).alias(site_id))
    )
    sites = sites.withColumns(unit_vector())
    top_level, *finer_levels = levels = _choose_grid_levels(sites)

    # Repartition before exploding the top-level cells so that only one row per point is shuffled.
    valid_points = (
        points.filter(has_finite_coordinates())
        .select(point_id, "lon", "lat")
        .repartition(point_id)
    )
    valid_points = valid_points.withColumns(unit_vector() | {"reach": lit(_DIAMETER)})
    top_boxes = (
        _build_bounding_boxes(sites, site_id, top_level)
        .agg(collect_list("box"))
        .scalar()
    )
    candidates = _prune_candidate_cells(
        valid_points.withColumn("box", explode(top_boxes)), point_id
    )
    for level in finer_levels:
        candidates = _prune_candidate_cells(
            candidates.join(_build_bounding_boxes(sites, site_id, level), "cell"),
            point_id,
        )

    leaf_sites = sites.select(_grid_cell(levels[-1]), site_id, "lon", "lat").toDF(
        "cell", site_id, "site_lon", "site_lat"
    )
    distance = great_circle_m("lon", "lat", "site_lon", "site_lat").alias("distance_m")
    distances = candidates.join(leaf_sites, "cell").select(point_id, site_id, distance)
    # Round distances to the micrometre so that floating-point error in the trigonometry doesn't decide ties.
    return first_per_key(
        distances, [point_id], [expr("rint(distance_m * 1e6)"), asc(site_id)]
    )
