"""Geographic coordinates and distances. A point is a ``struct<lon, lat>`` in degrees."""

import math

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ellipsoid

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(ellipsoid)


def point(longitude: Column, latitude: Column) -> Column:
    """Build a point, normalising the longitude at the poles and the antimeridian."""
    lon = (
        F.when(F.abs(latitude) == 90, 0.0)
        .when(longitude == 180, -180.0)
        .otherwise(longitude)
    )
    return F.struct(lon.alias("lon"), latitude.alias("lat"))


def to_ecef(position: Column) -> dict[str, Column]:
    """Return a point's Earth-centred, Earth-fixed (ECEF) ``x``, ``y`` and ``z`` in metres."""
    lon = F.radians(position["lon"])
    reduced_lat = F.atan((1 - ellipsoid.FLATTENING) * F.tan(F.radians(position["lat"])))
    return {
        "x": ellipsoid.EQUATOR_RADIUS * F.cos(reduced_lat) * F.cos(lon),
        "y": ellipsoid.EQUATOR_RADIUS * F.cos(reduced_lat) * F.sin(lon),
        "z": ellipsoid.POLAR_RADIUS * F.sin(reduced_lat),
    }


def arc_to_chord_length(metres: float) -> float:
    """Convert a surface distance to a chord length. Valid up to a few tens of kilometres."""
    return ellipsoid.MEAN_DIAMETER * math.sin(metres / ellipsoid.MEAN_DIAMETER)


def distance(start: Column, end: Column) -> Column:
    """Return the geodesic distance in metres between two points on the WGS84 ellipsoid.

    There is no closed form, so this uses NumPy in a pandas UDF. Prefilter pairs with ``to_ecef``.
    """

    @F.pandas_udf("double")
    def distance_udf(
        lon1: pd.Series, lat1: pd.Series, lon2: pd.Series, lat2: pd.Series
    ) -> pd.Series:
        return pd.Series(
            ellipsoid.geodesic_distance_metres(
                *(coord.to_numpy() for coord in (lon1, lat1, lon2, lat2))
            )
        )

    return distance_udf(start["lon"], start["lat"], end["lon"], end["lat"])
