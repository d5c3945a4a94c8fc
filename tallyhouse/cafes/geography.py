"""Geospatial analysis of cafés: nearest competitors, clustering and district assignment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cafes.normalise import type_label
from tallyhouse.functions import geodesy
from tallyhouse.operators import nearest
from tallyhouse.operators.clusters import cluster_by_distance
from tallyhouse.operators.containment import join_points_to_areas
from tallyhouse.operators.joins import lookup, materialise_with_stats
from tallyhouse.session import materialise

MAX_NEIGHBOUR_DISTANCE_METRES = 100.0


def closest_pair(cafes: DataFrame) -> DataFrame:
    """Return the closest pair of cafés of the same type, if there is one."""
    pair = nearest.find_closest_pair(_to_points(cafes)).toDF(
        "name1", "cafe_type", "name2", "distance_m"
    )
    return pair.select("name1", "name2", type_label(), "distance_m")


def find_nearest_competitors(cafes: DataFrame) -> DataFrame:
    """Return each café's nearest neighbour of the same type, with no distance limit."""
    neighbours = nearest.find_nearest_neighbours(materialise(_to_points(cafes)))
    return neighbours.toDF("cafe_name", "cafe_type", "rival_name", "distance_m")


def cluster_cafes(
    cafes: DataFrame, max_distance_metres: float = MAX_NEIGHBOUR_DISTANCE_METRES
) -> DataFrame:
    """Cluster nearby cafés of any type transitively, labelling each cluster by its minimum name."""
    members = materialise_with_stats(
        cluster_by_distance(_to_points(cafes), max_distance_metres)
    )
    clusters = members.groupBy("cluster").agg(
        F.min("id").alias("cluster_name"), F.count("*").alias("cluster_size")
    )
    labelled = lookup(members, clusters, "cluster")
    return labelled.select(
        F.col("id").alias("cafe_name"), "cluster_name", "cluster_size"
    )


def assign_districts(cafes: DataFrame, districts: DataFrame) -> DataFrame:
    """Return each café with every district that contains it, or with nulls if none does."""
    cafes = materialise_with_stats(cafes)
    return cafes.select("cafe_name").join(
        _spatial_join_districts(cafes, districts), "cafe_name", "left"
    )


def count_cafes_per_district(cafes: DataFrame, districts: DataFrame) -> DataFrame:
    """Count cafés per district name, including districts with none."""
    matches = _spatial_join_districts(cafes, districts).select(
        "district_name", F.lit(1).alias("cafes")
    )
    zero_counts = districts.select("district_name", F.lit(0).alias("cafes"))
    return (
        matches.unionByName(zero_counts)
        .groupBy("district_name")
        .agg(F.sum("cafes").alias("cafes"))
    )


def district_extremes(cafes: DataFrame, districts: DataFrame) -> DataFrame:
    """Return the district names with the most and the fewest cafés; one row if they are the same.

    The district with the most comes first. Ties are broken by name, ascending with nulls last.
    """
    name = F.col("district_name")
    count = F.col("cafes")
    most, fewest = (
        F.min_by(F.struct(name, count), F.struct(sort_key, name.isNull(), name))
        for sort_key in (-count, count)
    )
    extremes = count_cafes_per_district(cafes, districts).agg(
        F.array(most, fewest).alias("both")
    )
    return extremes.select(F.inline(F.array_distinct(F.array_compact("both"))))


def _to_points(cafes: DataFrame) -> DataFrame:
    point = geodesy.point(F.col("longitude"), F.col("latitude"))
    return cafes.select("cafe_name", "cafe_type", point).toDF("id", "kind", "point")


def _spatial_join_districts(cafes: DataFrame, districts: DataFrame) -> DataFrame:
    areas = districts.select(
        "district_id", "district_name", F.col("district_geom").alias("shape")
    )
    return join_points_to_areas(
        cafes.select("cafe_name", "longitude", "latitude"), areas
    )
