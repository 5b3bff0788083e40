"""Exact nearest-neighbour search on the globe, using only equi-joins.

Positions are indexed in a 3D grid at several scales, each with cells four times as wide as the
last. If a site lies in one of the 27 cells around a point, it is less than 2 * sqrt(3) cell widths
away, so the nearest site must lie in the 27 cells around the point at the next scale. Unlike a
latitude/longitude grid, a Cartesian grid needs no special handling at the poles or the date line.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.geo import to_cartesian_miles, haversine_miles
from turnout.functions.numbers import finite_or_null

# Cells at scale s are 0.5 * 4 ** s miles wide. At the largest scale a cell is wider than the earth.
_MIN_CELL_MILES = 0.5
_MAX_SCALE = 7
_AXES = ("x", "y", "z")
_CELL_KEYS = ["scale", *_AXES]


def find_nearest_site(points: DataFrame, sites: DataFrame, site_id: str) -> DataFrame:
    """Return the nearest site and its distance in ``miles`` for each distinct point.

    Both inputs need ``lat`` and ``lng`` columns. Ties are broken by the smallest site id. Rows
    with a null or non-finite coordinate are ignored on both sides.
    """
    site_cells = _assign_grid_cells(
        _explode_scales(sites.select(site_id, "lat", "lng"))
    )
    for axis in _AXES:
        adjacent = F.sequence(F.col(axis) - 1, F.col(axis) + 1)
        site_cells = site_cells.withColumn(axis, F.explode(adjacent))
    site_cells = site_cells.withColumnsRenamed({"lat": "site_lat", "lng": "site_lng"})

    search_scales = (
        _assign_grid_cells(_explode_scales(points.select("lat", "lng")))
        .join(site_cells.select(*_CELL_KEYS).distinct(), _CELL_KEYS, "semi")
        .groupBy("lat", "lng")
        .agg(F.least(F.min("scale") + 1, F.lit(_MAX_SCALE)).alias("scale"))
    )
    miles = haversine_miles("lat", "lng", "site_lat", "site_lng").alias("miles")
    return (
        _assign_grid_cells(search_scales)
        .join(site_cells, _CELL_KEYS)
        .groupBy("lat", "lng")
        .agg(F.min(F.struct(miles, site_id)).alias("nearest"))
        .select("lat", "lng", "nearest.*")
    )


def _explode_scales(positions: DataFrame) -> DataFrame:
    valid = positions.filter(
        finite_or_null("lat").isNotNull() & finite_or_null("lng").isNotNull()
    ).distinct()
    return valid.withColumn("scale", F.explode(F.sequence(F.lit(0), F.lit(_MAX_SCALE))))


def _assign_grid_cells(positions: DataFrame) -> DataFrame:
    cell_width = F.pow(4.0, "scale") * _MIN_CELL_MILES
    coordinates = zip(_AXES, to_cartesian_miles("lat", "lng"), strict=True)
    return positions.withColumns(
        {axis: F.floor(miles / cell_width) for axis, miles in coordinates}
    )
