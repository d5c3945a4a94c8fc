"""The length of shortest paths on the WGS84 ellipsoid, for arrays of points inside a task.

Long paths use Vincenty's series (1975). With the ends arranged as in Karney (2013), the longitude
that a path reaches rises steadily with its heading. So the heading can be found by bisection, which
unlike the usual iteration also works between nearly opposite points.
"""

import numpy as np

# The defining constants of WGS84.
EQUATOR_RADIUS = 6_378_137.0
FLATTENING = 1 / 298.257223563

POLAR_RADIUS = EQUATOR_RADIUS * (1 - FLATTENING)
MEAN_DIAMETER = 2 * (2 * EQUATOR_RADIUS + POLAR_RADIUS) / 3

# Up to this chord, bending it over the mean sphere is within 0.1 mm of the true distance.
_SHORT_CHORD = 10_000.0
_BISECTIONS = 36


def geodesic_distance_metres(
    lon1: np.ndarray, lat1: np.ndarray, lon2: np.ndarray, lat2: np.ndarray
) -> np.ndarray:
    """Measure between points given in degrees, to within a millimetre."""
    first, second = (
        np.arctan((1 - FLATTENING) * np.tan(np.radians(lat))) for lat in (lat1, lat2)
    )
    span = np.abs(lon2 - lon1)
    east = np.radians(np.minimum(span, 360 - span))

    chord = _chord_length(first, second, east)
    result = MEAN_DIAMETER * np.arcsin(np.minimum(chord, _SHORT_CHORD) / MEAN_DIAMETER)
    far = chord > _SHORT_CHORD
    result[far] = _long_geodesic_distance(first[far], second[far], east[far])
    return result


def _chord_length(
    first: np.ndarray, second: np.ndarray, east: np.ndarray
) -> np.ndarray:
    """Return the straight line between two reduced latitudes that lie ``east`` radians apart."""
    middle = (first + second) / 2
    meridian_radius = np.hypot(
        EQUATOR_RADIUS * np.sin(middle), POLAR_RADIUS * np.cos(middle)
    )
    parallel_radius = EQUATOR_RADIUS * np.sqrt(np.cos(first) * np.cos(second))
    northward = meridian_radius * np.sin((second - first) / 2)
    return 2 * np.hypot(northward, parallel_radius * np.sin(east / 2))


def _long_geodesic_distance(
    first: np.ndarray, second: np.ndarray, east: np.ndarray
) -> np.ndarray:
    # Mirroring and swapping the ends puts the start in the south, and nearer its pole than the end.
    start = -np.maximum(np.abs(first), np.abs(second))
    end = -np.sign(first * second) * np.minimum(np.abs(first), np.abs(second))

    heading = np.full_like(east, np.pi / 2)
    for halvings in range(2, _BISECTIONS):
        reached, _ = _trace_geodesic(start, end, heading)
        heading += np.sign(east - reached) * np.pi / 2**halvings
    reached, length = _trace_geodesic(start, end, heading)
    # The longitude still missing is covered along the end's parallel, as is all of the equator.
    return length + EQUATOR_RADIUS * np.sin(heading) * np.cos(start) * (east - reached)


def _trace_geodesic(
    start: np.ndarray, end: np.ndarray, heading: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the longitude and the length at which a path crosses the end's latitude northward."""
    sin_start, sin_end = np.sin(start), np.sin(end)
    sideways = np.sin(heading) * np.cos(start)
    start_north = np.cos(heading) * np.cos(start)
    end_north = np.sqrt(start_north**2 + (sin_start - sin_end) * (sin_start + sin_end))

    # The path as a great circle on the auxiliary sphere, measured from the equator.
    start_arc = np.arctan2(sin_start, start_north)
    end_arc = np.arctan2(sin_end, end_north)
    start_east = np.arctan2(sideways * sin_start, start_north)
    end_east = np.arctan2(sideways * sin_end, end_north)
    arc, tilt = end_arc - start_arc, 1 - sideways**2
    wave1, wave2, wave3 = (
        np.sin(n * arc) * np.cos(n * (start_arc + end_arc)) for n in (1, 2, 3)
    )

    c = FLATTENING / 16 * tilt * (4 + FLATTENING * (4 - 3 * tilt))
    lag = FLATTENING * sideways * (1 - c) * (arc + c * wave1 + c**2 / 2 * wave2)
    k = 1 - 2 / (np.sqrt(1 + tilt * ((EQUATOR_RADIUS / POLAR_RADIUS) ** 2 - 1)) + 1)
    ripple = (k - 3 / 8 * k**3) * wave1 + k**2 / 8 * wave2 + k**3 / 24 * wave3
    return end_east - start_east - lag, POLAR_RADIUS * (1 + k**2 / 4) / (1 - k) * (
        arc - ripple
    )
