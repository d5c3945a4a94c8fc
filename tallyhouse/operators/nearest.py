"""Exact nearest-neighbour search on the Earth's surface without a cross join.

Points are sorted along a Z-order curve, and the closer of a point's two neighbours on the curve
bounds its search radius. Only the Earth-centred (ECEF) grid cubes within that radius are searched,
using a cube size scaled to the radius. A point has a large radius only if it is alone in a large
Z-order cell, so each point is a candidate in only a few searches per cube size, regardless of skew.

Input rows have a unique ``id``, a ``kind`` and a ``point``, all non-null. Only points of the same
kind can be neighbours. Distance ties are broken by the smallest id.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import ellipsoid, geodesy
from tallyhouse.operators.changes import union_all
from tallyhouse.operators.joins import lookup
from tallyhouse.session import materialise

_AXES = ("x", "y", "z")
_GRID_CELL_COLUMNS = ["kind", "scale", "cube_x", "cube_y", "cube_z"]
_CELL_GROWTH_FACTOR = 4.0
# The chord to the nearest point by surface distance is at most this multiple of the shortest chord.
_CHORD_TOLERANCE_FACTOR = (ellipsoid.EQUATOR_RADIUS / ellipsoid.POLAR_RADIUS) ** 2
_FLOAT_TOLERANCE_METRES = 1e-7
_Z_ORDER_BITS = 20


def find_nearest_neighbours(points: DataFrame) -> DataFrame:
    """Return each point's ``id``, ``kind``, nearest ``neighbour`` and the ``distance`` to it.

    The last two are null if there is no other point of the same kind.
    """
    sites = _build_sites(points)
    nearest_sites = _find_nearest_sites(sites.filter(F.col("occupants") == 1), sites)
    return union_all([nearest_sites, *_pair_coincident_points(points, sites)])


def find_closest_pair(points: DataFrame) -> DataFrame:
    """Return the first ``find_nearest_neighbours`` pair by distance and then ids, if any."""
    sites = _build_sites(points)
    min_radius, max_point_count = sites.agg(F.min("reach"), F.max("occupants")).first()
    if max_point_count == 1:
        pairs = _find_nearest_sites(
            sites.withColumn("reach", F.lit(min_radius)), sites
        ).dropna(subset="neighbour")
    else:
        pairs, _ = _pair_coincident_points(points, sites)
    return pairs.orderBy("distance", "id", "neighbour").limit(1)


def _build_sites(points: DataFrame) -> DataFrame:
    """Deduplicate points into sites, keeping the smallest id, and compute each search radius."""
    sites = (
        points.groupBy("kind", "point")
        .agg(F.min("id").alias("id"), F.count("*").alias("occupants"))
        .withColumns(geodesy.to_ecef(F.col("point")))
        .withColumns(_z_order_keys())
    )
    z_keys = ["curve", "fine_curve"]
    partitioned = sites.repartitionByRange("kind", *z_keys).withColumn(
        "part", F.spark_partition_id()
    )
    window = Window.partitionBy("part", "kind").orderBy(*z_keys)
    prev_distance = _chord_distance({axis: F.lag(axis).over(window) for axis in _AXES})
    next_distance = _chord_distance({axis: F.lead(axis).over(window) for axis in _AXES})
    min_distance = F.least(
        prev_distance, next_distance, F.lit(2 * ellipsoid.EQUATOR_RADIUS)
    )
    search_radius = min_distance * _CHORD_TOLERANCE_FACTOR + _FLOAT_TOLERANCE_METRES
    return materialise(
        partitioned.withColumn("reach", search_radius).drop("part", *z_keys)
    )


def _z_order_keys() -> dict[str, Column]:
    """Interleave the coordinate bits into a coarse and a fine Z-order sort key."""
    cells = [
        (F.col(axis) / ellipsoid.EQUATOR_RADIUS + 1) / 2 * 2**_Z_ORDER_BITS
        for axis in _AXES
    ]

    def interleave(coords: list[Column]) -> Column:
        # Parsing binary digits as octal inserts two zero bits between adjacent bits.
        x, y, z = (
            F.conv(F.bin(F.floor(coord)), 8, 10).cast("bigint") for coord in coords
        )
        return 4 * x + 2 * y + z

    cell_offsets = [cell % 1 * 2**_Z_ORDER_BITS for cell in cells]
    return {"curve": interleave(cells), "fine_curve": interleave(cell_offsets)}


def _chord_distance(other: dict[str, Column]) -> Column:
    return F.sqrt(sum((F.col(axis) - other[axis]) ** 2 for axis in _AXES))


def _find_nearest_sites(queries: DataFrame, sites: DataFrame) -> DataFrame:
    """Find the nearest other site within each query site's search radius.

    Each query site also matches itself, so it stays in the result even without a neighbour.
    """
    queries = queries.withColumn(
        "scale", F.ceil(F.log(_CELL_GROWTH_FACTOR, 2 * F.col("reach")))
    )
    scales = queries.agg(F.collect_set("scale")).scalar()  # at most 25 distinct scales
    cell_size = F.pow(F.lit(_CELL_GROWTH_FACTOR), "scale")
    for axis in _AXES:
        low, high = (
            F.floor((F.col(axis) + sign * F.col("reach")) / cell_size)
            for sign in (-1, 1)
        )
        queries = queries.withColumn(f"cube_{axis}", F.explode(F.sequence(low, high)))
    targets = (
        sites.withColumn("scales", scales)
        .withColumn("scale", F.explode("scales"))
        .withColumns(
            {f"cube_{axis}": F.floor(F.col(axis) / cell_size) for axis in _AXES}
        )
        .select(
            *_GRID_CELL_COLUMNS,
            *(F.col(name).alias(f"other_{name}") for name in ("id", "point", *_AXES)),
        )
    )
    in_radius = _chord_distance(
        {axis: F.col(f"other_{axis}") for axis in _AXES}
    ) <= F.col("reach")
    matches = lookup(targets, queries, _GRID_CELL_COLUMNS).filter(in_radius)
    candidate = F.struct("distance", F.col("other_id").alias("neighbour"))
    return (
        matches.withColumn(
            "distance", geodesy.distance(F.col("point"), F.col("other_point"))
        )
        .groupBy("id", "kind")
        .agg(F.min(F.when(F.col("other_id") != F.col("id"), candidate)).alias("best"))
        .select("id", "kind", "best.neighbour", "best.distance")
    )


def _pair_coincident_points(
    points: DataFrame, sites: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Pair points at one site: the smallest id with the next, and the rest with the smallest."""
    shared = sites.filter(F.col("occupants") > 1).select(
        "kind", "point", F.col("id").alias("first")
    )
    duplicates = lookup(points, shared, ["kind", "point"]).filter(
        F.col("id") != F.col("first")
    )
    min_id_pairs = duplicates.groupBy("first", "kind").agg(F.min("id"))
    return tuple(
        pairs.toDF("id", "kind", "neighbour").withColumn("distance", F.lit(0.0))
        for pairs in (min_id_pairs, duplicates.select("id", "kind", "first"))
    )
