"""Test the spatial jobs against brute-force pairwise comparisons."""

import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pytest

from tallyhouse.cafes import audits, insights, queries
from tallyhouse.cafes.normalise import TYPE_LABELS
from tallyhouse.cafes.queries_sql import NORMALISED
from tests.support import awkward, brute_force
from tests.support.datasets import assert_same_rows, check_concurrently, write_dataset

REPORT_DATE = date(2023, 1, 1)
# The reference Vincenty implementation fails to converge only beyond this distance.
NEAR_ANTIPODAL_DISTANCE_METRES = 19_900_000


def report(name, kind, lon, lat, day=REPORT_DATE):
    return day, name, kind, None, None, None, lon, lat


@pytest.fixture(scope="module")
def places(datasets, spread, tmp_path_factory):
    """Return the shared datasets plus one with clusters from millimetres to kilometres wide."""
    rng, points = random.Random(11), []
    cluster_specs = [
        (0, 1e-8),
        (0.000899, 1e-8),
        (0.001797, 1e-7),
        (0.003, 2e-4),
        (0.02, 1e-2),
    ]
    for centre_lon, stddev in cluster_specs:
        points += [
            (centre_lon + rng.gauss(0, stddev), rng.gauss(0, stddev))
            for _ in range(120)
        ]
    points += [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(60)]
    points += [
        (rng.uniform(-180, 180), 90 - rng.uniform(1e-6, 1e-3)) for _ in range(40)
    ]
    cafe_types = ["bar", "pizzeria"]
    rows = [
        report(f"c{n}", rng.choice(cafe_types), *point)
        for n, point in enumerate(points)
    ]
    tables = {"cafe_reports": rows, "districts": awkward.DISTRICTS}
    return [
        *datasets,
        write_dataset(spread, tmp_path_factory.mktemp("crowds"), tables, files=2),
    ]


def get_cafes_and_distances(data):
    cafes = data.rows(f"{NORMALISED} FROM cafes ORDER BY cafe_name")
    lons, lats = (
        np.array([cafe[axis] for cafe in cafes]) for axis in ("longitude", "latitude")
    )
    distances = [
        brute_force.vincenty_distances(cafe.longitude, cafe.latitude, lons, lats)
        for cafe in cafes
    ]
    return cafes, np.nan_to_num(
        np.array(distances), nan=NEAR_ANTIPODAL_DISTANCE_METRES
    ).round(7)


def get_competitor_distances(data):
    """Return {cafe name: {competitor name: distance in metres}} for cafes of the same type."""
    cafes, distances = get_cafes_and_distances(data)
    return {
        cafe.cafe_name: {
            other.cafe_name: distance
            for other, distance in zip(cafes, row)
            if other is not cafe and other.cafe_type == cafe.cafe_type
        }
        for cafe, row in zip(cafes, distances)
    }


def test_nearest_competitor_matches_brute_force(places):
    def check(data):
        expected = get_competitor_distances(data)
        rows = data.run(queries.nearest_rival).collect()
        assert sorted(row.cafe_name for row in rows) == sorted(expected)
        for name, _, competitor, distance in rows:
            distances = expected[name]
            if not distances:
                assert competitor is None and distance is None
                continue
            min_distance = pytest.approx(min(distances.values()), rel=1e-8, abs=2e-7)
            assert (
                distances[competitor] == min_distance
                and min(distance, NEAR_ANTIPODAL_DISTANCE_METRES) == min_distance
            )
            if distance == 0:
                assert competitor == min(
                    other for other in distances if distances[other] == 0
                )

    check_concurrently(places, check)


def test_closest_pair_matches_brute_force(places):
    def check(data):
        pairs = [
            (d, a, b)
            for a, distances in get_competitor_distances(data).items()
            for b, d in distances.items()
        ]
        rows = data.run(queries.closest_pair).collect()
        assert [(round(r.distance_m, 7), r.name1, r.name2) for r in rows] == sorted(
            pairs
        )[:1]

    check_concurrently(places, check)


def test_distance_ties_are_broken_by_name(given):
    longitudes = {"b": 10.0, "c": 10.25, "a": 10.5}
    data = given(
        cafe_reports=[
            report(name, "bar", lon, 50.0) for name, lon in longitudes.items()
        ]
    )
    nearest = {
        row.cafe_name: row.rival_name
        for row in data.run(queries.nearest_rival).collect()
    }
    assert nearest == {"a": "c", "b": "c", "c": "a"}
    assert data.run(queries.closest_pair).first()[:3] == ("a", "c", TYPE_LABELS["bar"])


def test_clusters_match_brute_force(places):
    def check(data):
        cafes, distances = get_cafes_and_distances(data)
        names = [cafe.cafe_name for cafe in cafes]
        edges = ((names[a], names[b]) for a, b in np.argwhere(distances <= 100))
        components = brute_force.groups(names, edges)
        expected = [
            (name, min(members), len(members)) for name, members in components.items()
        ]
        assert_same_rows(data.run(queries.clusters).collect(), expected)

    check_concurrently(places, check)


@pytest.mark.parametrize(("gap_metres", "clusters"), [(99.99, 1), (100.01, 2)])
def test_dense_clusters_respect_distance_threshold_within_one_centimetre(
    given, gap_metres, clusters
):
    # Use diagonal lines of points, whose bounding boxes are much closer than the lines themselves.
    axis_offset = gap_metres / math.sqrt(2)
    points = [
        (n / 50 + shift, n / 50 - shift)
        for shift in (0, axis_offset)
        for n in range(1500)
    ]
    rows = [
        report(f"c{index}", "bar", east / 111_319.4908, north / 110_574.2758)
        for index, (east, north) in enumerate(points)
    ]
    cluster_names_df = (
        given(cafe_reports=rows).run(queries.clusters).select("cluster_name")
    )
    assert cluster_names_df.distinct().count() == clusters


def test_district_assignments_counts_and_extremes_match_brute_force(places):
    def check(data):
        districts = data.rows("FROM districts")
        expected = []
        counts = Counter({district.district_name: 0 for district in districts})
        district_bounds = [
            (district, min(lats), max(lats))
            for district in districts
            if (lats := brute_force.latitudes(district.district_geom))
        ]
        for cafe in data.rows(f"{NORMALISED} FROM cafes"):
            matches = [
                district[:2]
                for district, min_lat, max_lat in district_bounds
                if min_lat < cafe.latitude < max_lat
                and brute_force.contains(
                    district.district_geom, cafe.longitude, cafe.latitude
                )
            ]
            counts.update(name for _, name in matches)
            expected += [
                (cafe.cafe_name, *district) for district in matches or [(None, None)]
            ]
        assert_same_rows(data.run(queries.districts).collect(), expected)
        assert_same_rows(data.run(insights.district_counts).collect(), counts.items())

        by_name = sorted(counts.items(), key=lambda entry: (entry[0] is None, entry[0]))
        extremes = {
            agg(by_name, key=lambda entry: entry[1]) for agg in (max, min) if by_name
        }
        assert_same_rows(data.run(queries.district_extremes).collect(), extremes)

    check_concurrently(places, check)


def test_moved_cafes_measures_distance_from_first_to_last_position(given):
    positions = [
        ("moved", 0.0, 1),
        ("moved", 7.0, 2),
        ("moved", 1.0, 3),
        ("still", 5.0, 1),
    ]
    rows = [
        report(name, "bar", lon, 0.0, date(2023, 1, day))
        for name, lon, day in positions
    ]
    data = given(cafe_reports=rows)
    assert dict(data.run(audits.moved_cafes).collect()) == {
        "moved": pytest.approx(111_319.4908)
    }
