"""Geospatial expressions for points and polygons on a spherical Earth. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_M = 6_371_008.8


def has_finite_coordinates(lon: str = "lon", lat: str = "lat") -> Column:
    """Check whether both coordinates are finite numbers."""
    return expr(f"abs({lon}) < DOUBLE('Infinity') AND abs({lat}) < DOUBLE('Infinity')")


def great_circle_m(lon1: str, lat1: str, lon2: str, lat2: str) -> Column:
    """Compute the great-circle distance between two points in metres, using the haversine formula."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return expr(
        f"{2 * EARTH_RADIUS_M}D * asin(sqrt(IF({haversine} > 1, 1D, abs({haversine}))))"
    )


def unit_vector(lon: str = "lon", lat: str = "lat") -> dict[str, Column]:
    """Convert a point to x, y and z on the unit sphere, avoiding special cases at the poles and the antimeridian."""
    return {
        "x": expr(f"cos(radians({lat})) * cos(radians({lon}))"),
        "y": expr(f"cos(radians({lat})) * sin(radians({lon}))"),
        "z": expr(f"sin(radians({lat}))"),
    }


def extract_polygons(shapes: str = "shapes") -> Column:
    """Return the rings of each polygon in ``shapes``, skipping lines, points and null entries."""
    return expr(
        f"transform(filter({shapes}, shape -> shape.dim = 2), shape -> shape.rings)"
    )
