"""Point-in-polygon spatial join, implemented as an equi-join on grid cells.

Each polygon is indexed by a few cells of a grid scaled to its size. Cells are horizontal strips
that store only the edges in their latitude range, so each point is tested against few edges.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.session import materialise

_CELL_KEY = ["_height", "_column", "_strip"]
_STRIPS_PER_CELL_WIDTH = 8
_MIN_CELL_DEGREES = 2.0**-20
_INSIDE, _ON_BORDER, _OUTSIDE = 1, 0, -1


def join_points_to_areas(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Join points to the areas that contain them, returning the non-geometry columns of both.

    Points have a ``longitude`` and a ``latitude``. Areas have a ``shape``: a list of polygons, each
    a list of rings of ``struct<lon, lat>``, with the exterior ring first and then any holes.
    Coordinates are treated as planar degrees. A point must lie strictly inside an exterior ring and
    strictly outside its holes. A shape containing a null matches no points. The non-geometry
    columns must uniquely identify the rows of each table.
    """
    cells = materialise(_explode_to_cells(areas))
    cell_heights = cells.agg(
        F.collect_set("_height")
    ).scalar()  # at most 30 distinct heights
    lon, lat = F.col("longitude"), F.col("latitude")
    point_cells = (
        points.withColumn("_heights", cell_heights)
        .withColumn("_height", F.explode("_heights"))
        .withColumns({"_column": _column_index(lon), "_strip": _strip_index(lat)})
    )
    ring_checks = F.transform(
        "_rings",
        lambda edges, i: _ray_cast(edges, lon, lat)
        == F.when(i == 0, _INSIDE).otherwise(_OUTSIDE),
    )
    is_inside = lon.between(F.col("_west"), F.col("_east")) & F.array_min(ring_checks)
    output_columns = (
        points.drop("longitude", "latitude").columns + areas.drop("shape").columns
    )
    return (
        lookup(point_cells, cells, _CELL_KEY)
        .filter(is_inside)
        .select(*output_columns)
        .distinct()
    )


def _explode_to_cells(areas: DataFrame) -> DataFrame:
    """Explode each polygon into one row per grid cell its bounding box intersects (at most 18)."""
    vertices = F.flatten(F.flatten("shape"))
    is_valid = F.forall(
        vertices, lambda vertex: F.abs(vertex["lon"] + vertex["lat"]) < math.inf
    )
    polygons = (
        areas.filter(is_valid).withColumn("_rings", F.explode("shape")).drop("shape")
    )

    exterior = F.get("_rings", 0)
    with_bounds = polygons.filter(F.size(exterior) > 2).withColumns(
        {
            "_west": F.greatest(F.array_min(exterior["lon"]), F.lit(-180.0)),
            "_east": F.least(F.array_max(exterior["lon"]), F.lit(180.0)),
            "_south": F.greatest(F.array_min(exterior["lat"]), F.lit(-90.0)),
            "_north": F.least(F.array_max(exterior["lat"]), F.lit(90.0)),
            "_rings": F.transform("_rings", _ring_edges),
        }
    )
    west, east, south, north = map(F.col, ("_west", "_east", "_south", "_north"))
    extent = F.greatest(east - west, north - south, F.lit(_MIN_CELL_DEGREES))

    def crosses_strip(edge: Column) -> Column:
        bottom = F.col("_strip") * F.col("_height")
        top = (F.col("_strip") + 1) * F.col("_height")
        return (edge["low"]["lat"] <= top) & (edge["high"]["lat"] >= bottom)

    return (
        with_bounds.filter((west <= east) & (south <= north))
        .withColumn(
            "_height", F.pow(2.0, F.ceil(F.log2(extent))) / _STRIPS_PER_CELL_WIDTH
        )
        .withColumn(
            "_strip", F.explode(F.sequence(_strip_index(south), _strip_index(north)))
        )
        .withColumn(
            "_rings",
            F.transform("_rings", lambda edges: F.filter(edges, crosses_strip)),
        )
        .withColumn(
            "_column", F.explode(F.sequence(_column_index(west), _column_index(east)))
        )
    )


def _column_index(longitude: Column) -> Column:
    return F.floor(longitude / (F.col("_height") * _STRIPS_PER_CELL_WIDTH))


def _strip_index(latitude: Column) -> Column:
    return F.floor(latitude / F.col("_height"))


def _ring_edges(ring: Column) -> Column:
    """Return a ring's edges, oriented south to north so shared borders evaluate consistently."""

    def build_edge(start: Column, index: Column) -> Column:
        end = ring[(index + 1) % F.size(ring)]
        forward = F.struct(start.alias("low"), end.alias("high"))
        reverse = F.struct(end.alias("low"), start.alias("high"))
        return F.when(start["lat"] <= end["lat"], forward).otherwise(reverse)

    return F.transform(ring, build_edge)


def _ray_cast(edges: Column, lon: Column, lat: Column) -> Column:
    """Classify a point as inside, outside or on the border of a ring by casting a ray east.

    Each edge crossing toggles between inside and outside. An on-border result is final.
    """

    def update_location(location: Column, edge: Column) -> Column:
        x1, y1, x2, y2 = (
            edge[end][axis] for end in ("low", "high") for axis in ("lon", "lat")
        )
        cross = (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1)
        return (
            F.when(~lat.between(y1, y2), location)
            .when(
                (cross == 0) & lon.between(F.least(x1, x2), F.greatest(x1, x2)),
                _ON_BORDER,
            )
            .when((cross > 0) & (lat < y2), -location)
            .otherwise(location)
        )

    return F.aggregate(edges, F.lit(_OUTSIDE), update_location)
