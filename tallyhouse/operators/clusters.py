"""Single-linkage clustering of points with a distance threshold, the hop distance.

Space is partitioned into an Earth-centred grid of cubes small enough that all points in a cube are
within one hop of each other. The problem then reduces to finding which nearby cubes are linked.
Bounding boxes prune most candidate pairs, one representative point per cube confirms many links,
and sparse pairs are compared point by point. Dense pairs that are still in different clusters are
subdivided into finer cubes and checked again, so dense regions never need an all-pairs comparison.

A *box* summarises a cube: its grid index ``cube``, its number of ``points``, a representative point
``witness`` and its bounds. A *pair* has two boxes, ``a`` and ``b``, and their top-level cube ids.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import geodesy
from tallyhouse.operators.changes import union_all
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup, materialise_with_stats
from tallyhouse.session import materialise

_AXES = ("x", "y", "z")
_LINK_KEY = ["cube_a", "cube_b"]
# The unit of distance is the side length of a top-level cube, whose diagonal is one hop.
_HOP_DISTANCE = math.sqrt(3)
_SPLITS_PER_AXIS = 4
# Distances may exceed the threshold by this much, which guarantees that subdivision terminates.
_TOLERANCE = _HOP_DISTANCE * 1e-7


def cluster_by_distance(
    points: DataFrame, max_distance_metres: float, max_point_pairs: int = 256
) -> DataFrame:
    """Return each ``id`` with a ``cluster`` string that uniquely identifies its cluster.

    Args:
        points: Rows with an ``id`` and a non-null ``point``.
        max_distance_metres: Maximum distance between linked points, up to tens of kilometres.
        max_point_pairs: Cube pairs with more point pairs than this are subdivided, not compared.
    """
    side = geodesy.arc_to_chord_length(max_distance_metres) / _HOP_DISTANCE
    position = geodesy.to_ecef(F.col("point"))
    grid_points = materialise(
        points.select("id", *((position[a] / side).alias(a) for a in _AXES))
    )
    point_cubes = grid_points.select("id", _cube_index(0).cast("string").alias("cube"))
    clusters = _cluster_cubes(grid_points, max_point_pairs)
    return _with_cluster(point_cubes, "cube", "cluster", clusters).select(
        "id", "cluster"
    )


def _cluster_cubes(grid_points: DataFrame, max_point_pairs: int) -> DataFrame:
    """Return the id and cluster of each top-level cube that is linked to another."""
    boxes_in_range = _euclidean_norm(_axis_gap(axis) for axis in _AXES) <= _HOP_DISTANCE
    is_confirmed = _is_within_hop(F.col("a.witness"), F.col("b.witness"))
    is_sparse = F.col("a.points") <= max_point_pairs / F.col("b.points")

    depth, pairs, prior_edges = (
        0,
        _find_candidate_pairs(_bounding_boxes(grid_points, 0)),
        [],
    )
    while True:
        candidates = materialise(pairs.filter(boxes_in_range))
        confirmed, unconfirmed = candidates.filter(is_confirmed), candidates.filter(
            ~is_confirmed
        )
        sparse_matches = _filter_pairs_within_hop(
            unconfirmed.filter(is_sparse), grid_points, depth
        )
        edges = union_all(
            df.select(*_LINK_KEY) for df in (confirmed, sparse_matches, *prior_edges)
        )
        clusters = materialise_with_stats(connected_components(edges))

        dense_pairs = _filter_unmerged_pairs(unconfirmed.filter(~is_sparse), clusters)
        if dense_pairs.isEmpty():
            return clusters
        grid_points = materialise(
            _filter_points_in_pairs(dense_pairs, grid_points, depth)
        )
        depth += 1
        pairs, prior_edges = _subdivide_pairs(
            dense_pairs, _bounding_boxes(grid_points, depth)
        ), [clusters.toDF(*_LINK_KEY)]


def _cube_index(depth: int) -> Column:
    """Return the grid index of a point's cube after ``depth`` subdivisions."""
    return F.struct(
        *(F.floor(F.col(a) * float(_SPLITS_PER_AXIS) ** depth).alias(a) for a in _AXES)
    )


def _bounding_boxes(grid_points: DataFrame, depth: int) -> DataFrame:
    """Return the ``box`` of each non-empty cube, with its parent cube's index as ``within``."""
    box = F.struct(
        "cube",
        F.count("*").alias("points"),
        F.min(F.struct(*_AXES)).alias("witness"),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )
    cubes = grid_points.withColumns(
        {"within": _cube_index(depth - 1), "cube": _cube_index(depth)}
    )
    return cubes.groupBy("within", "cube").agg(box.alias("box")).drop("cube")


def _find_candidate_pairs(boxes: DataFrame) -> DataFrame:
    """Pair each box with the higher-indexed boxes whose parent cubes are within one hop of it."""
    expanded = boxes.select(F.col("box").alias("a"))
    for axis in _AXES:
        bounds = (
            F.col(f"a.low_{axis}") - _HOP_DISTANCE,
            F.col(f"a.high_{axis}") + _HOP_DISTANCE,
        )
        parent_indices = F.sequence(
            *(F.floor(bound / _SPLITS_PER_AXIS) for bound in bounds)
        )
        expanded = expanded.withColumn(axis, F.explode(parent_indices))
    cube_ids = (
        F.col(f"{box}.cube").cast("string").alias(f"cube_{box}") for box in ("a", "b")
    )
    return (
        expanded.select(F.struct(*_AXES).alias("within"), "a")
        .join(boxes.toDF("within", "b"), "within")
        .filter(F.col("a.cube") < F.col("b.cube"))
        .select(*cube_ids, "a", "b")
    )


def _subdivide_pairs(pairs: DataFrame, child_boxes: DataFrame) -> DataFrame:
    """Replace each pair with all pairs of child boxes from its two cubes."""
    return (
        pairs.select(
            *_LINK_KEY,
            F.col("a.cube").alias("around_a"),
            F.col("b.cube").alias("around_b"),
        )
        .join(child_boxes.toDF("around_a", "a"), "around_a")
        .join(child_boxes.toDF("around_b", "b"), "around_b")
        .select(*_LINK_KEY, "a", "b")
    )


def _filter_pairs_within_hop(
    pairs: DataFrame, grid_points: DataFrame, depth: int
) -> DataFrame:
    """Return each pair once for every point in ``a`` that is within one hop of a point in ``b``."""
    points = _filter_points_in_pairs(pairs, grid_points, depth).select(
        "within", F.struct(*_AXES)
    )
    starts = points.toDF("start_cube", "start")
    ends = points.toDF("end_cube", "end")
    is_match = (F.col("b.cube") == F.col("end_cube")) & _is_within_hop(
        F.col("start"), F.col("end")
    )
    return pairs.join(starts, F.col("a.cube") == F.col("start_cube")).join(
        ends, is_match, "left_semi"
    )


def _filter_points_in_pairs(
    pairs: DataFrame, grid_points: DataFrame, depth: int
) -> DataFrame:
    """Keep the points whose cube appears in any pair, adding the cube's index as ``within``."""
    cubes = pairs.select(
        F.explode(F.array("a.cube", "b.cube")).alias("within")
    ).distinct()
    return lookup(
        grid_points.withColumn("within", _cube_index(depth)),
        cubes,
        "within",
        "left_semi",
    )


def _filter_unmerged_pairs(pairs: DataFrame, clusters: DataFrame) -> DataFrame:
    for box in ("a", "b"):
        pairs = _with_cluster(pairs, f"cube_{box}", f"cluster_{box}", clusters)
    return pairs.filter(F.col("cluster_a") != F.col("cluster_b"))


def _with_cluster(
    df: DataFrame, cube_col: str, output_col: str, clusters: DataFrame
) -> DataFrame:
    """Add ``output_col`` with the cluster of ``cube_col``. An unlinked cube is its own cluster."""
    joined = lookup(df, clusters.toDF(cube_col, output_col), cube_col, "left")
    return joined.withColumn(output_col, F.coalesce(output_col, cube_col))


def _is_within_hop(start: Column, end: Column) -> Column:
    return (
        _euclidean_norm(start[axis] - end[axis] for axis in _AXES)
        <= _HOP_DISTANCE + _TOLERANCE
    )


def _axis_gap(axis: str) -> Column:
    """Return the distance between a pair's bounding boxes along one axis."""
    a = F.col("a")
    b = F.col("b")
    low = f"low_{axis}"
    high = f"high_{axis}"
    return F.greatest(b[low] - a[high], a[low] - b[high], F.lit(0.0))


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return F.sqrt(sum(component * component for component in components))
