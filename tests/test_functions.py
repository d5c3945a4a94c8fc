import json
import math
import random
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import (
    arithmetic,
    dates,
    geodesy,
    identifiers,
    strict_json,
    verbatim_json,
)
from tests.support import brute_force


@pytest.fixture
def evaluate(spark):
    """Apply a column function to each row of arguments and return the results in order."""

    def run(function, schema, rows):
        df = spark.createDataFrame(
            [r if isinstance(r, tuple) else (r,) for r in rows], schema
        )
        return [
            row[0] for row in df.select(function(*map(F.col, df.columns))).collect()
        ]

    return run


def test_ratio_is_rounded_once_with_ties_away_from_zero(evaluate):
    cases = {
        (100, 20_001): "0.00",
        (1, 200): "0.01",
        (-1, 200): "-0.01",
        (2, -3): "-0.67",
    }
    divide_and_round = partial(arithmetic.rounded_ratio, places=2)
    results = evaluate(divide_and_round, "a int, b int", [*cases, (1, 0)])
    assert results == [*map(Decimal, cases.values()), None]


def test_scaling_is_exact_beyond_double_precision(evaluate):
    cases = {
        (1050, 3): 1082,
        (-1050, 3): -1082,
        (2**62 + 1, 0): 2**62 + 1,
        (5, None): None,
    }
    assert evaluate(arithmetic.scale_by_percent, "a bigint, b int", cases) == [
        *cases.values()
    ]


def test_parse_iso_day_accepts_only_valid_iso_dates(evaluate):
    texts = ["2024-02-29", "2023-02-29", "2024-2-29", "2024-02-29 ", "2024-02-29\n"]
    texts += ["0000-01-01", ""]
    assert evaluate(dates.parse_iso_day, "a string", texts) == [
        date(2024, 2, 29),
        *[None] * 6,
    ]


def test_parse_day_first_accepts_optional_time(evaluate):
    results = evaluate(
        dates.parse_day_first, "a string", ["05.03.2020", "05.03.2020 18-30-09"]
    )
    assert results == [datetime(2020, 3, 5), datetime(2020, 3, 5, 18, 30, 9)]


def test_whole_years_truncates_toward_zero(evaluate):
    cases = {
        (date(2000, 2, 29), date(2023, 2, 28)): 22,
        (date(2000, 2, 29), date(2023, 3, 1)): 23,
        (date(2024, 12, 30), date(2023, 12, 31)): 0,
        (date(2024, 12, 31), date(2023, 12, 31)): -1,
    }
    assert evaluate(dates.whole_years, "a date, b date", cases) == [*cases.values()]


def test_strict_and_lenient_uuid_parsers_accept_different_formats(evaluate):
    uuid = "0123abcd-0000-4000-8000-00000000000f"
    texts = [uuid.upper(), f"{{{uuid}}}", uuid.replace("-", ""), f"{uuid}\n", uuid[1:]]
    assert evaluate(identifiers.strict_uuid, "a string", texts) == [
        uuid,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(identifiers.lenient_uuid, "a string", texts) == [
        uuid,
        uuid,
        uuid,
        None,
        None,
    ]


def test_json_validation_matches_strict_reference_parser(evaluate):
    # Fuzz the parsers with synthetic documents corrupted by random edits.
    valid_json = [
        '{"a": [1, -2.50e+3, "x\\"y\\\\", true], "b": {"c": null}}',
        "[0, 10]",
        '"t"',
        "12",
    ]
    rng = random.Random(7)
    texts = ["{1: 2}", "[1],[2]", "[1]]", "NaN", "null", " {} ", "", "[01]"]
    for _ in range(4000):
        chars = list(rng.choice(valid_json))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choice(
                [*"\"\\{}[]:,-+.0e1' \t\n/|", ""]
            )
        texts.append("".join(chars))
    documents = list(map(brute_force.load_json, texts))

    def get_validity_flags(text):
        nodes = strict_json.parse(text, "string"), verbatim_json.parse(text)
        parsed_struct = strict_json.parse(text, "struct<a: variant>")
        return F.array(*(result.isNotNull() for result in (*nodes, parsed_struct)))

    for text, document, flags in zip(
        texts, documents, evaluate(get_validity_flags, "a string", texts)
    ):
        is_object = isinstance(document, dict)
        assert flags == [document not in (..., None), is_object, is_object], text


@pytest.mark.parametrize(
    ("read", "cases"),
    [
        (
            strict_json.as_text,
            {'"12"': "12", '"\\u044f"': "я", '""': "", "12": None, "[]": None},
        ),
        (
            strict_json.as_int,
            {"-2147483648": -(2**31), "2147483648": None, "8.0": None},
        ),
        (strict_json.as_bigint, {"-0": 0, "1e1": None, '"1"': None, str(2**63): None}),
        (
            strict_json.as_money,
            {"1.005": Decimal("1.01"), "1005e-3": Decimal("1.01"), "0e99": 0},
        ),
        (
            strict_json.as_money,
            {"1e12": None, "1e999": None, '"1"': None, "true": None},
        ),
    ],
)
def test_json_scalars_are_read_without_type_coercion(evaluate, read, cases):
    results = evaluate(
        lambda text: read(strict_json.parse(text, "variant")), "a string", cases
    )
    assert results == [*cases.values()]


def test_duplicate_json_keys_use_last_value(evaluate):
    def parse_field(text):
        return strict_json.as_int(strict_json.parse(text, "struct<a: variant>")["a"])

    texts = [
        '{"a": 1, "\\u0061": 2}',
        '{"a": 1, "a": null}',
        '{"a": 3, "b": {"c": 1, "c": 2}}',
    ]
    assert evaluate(parse_field, "a string", texts) == [2, None, 3]


def test_large_json_is_parsed_without_truncation(evaluate):
    document = json.dumps(
        {"long": '"\\' * 200_000} | {str(n): n for n in range(50_000)}
    )

    def count_members(text):
        return F.size(verbatim_json.object_members(verbatim_json.parse(text)))

    assert evaluate(count_members, "a string", [document]) == [50_001]


def compute_distances(spark, pairs):
    df = spark.createDataFrame(pairs, "x1 double, y1 double, x2 double, y2 double")
    endpoints = (
        geodesy.point(F.col(f"x{suffix}"), F.col(f"y{suffix}")) for suffix in "12"
    )
    return [row[0] for row in df.select(geodesy.distance(*endpoints)).collect()]


def test_distances_match_published_values(spark):
    cases = {
        (0.0, 0.0, 1.0, 0.0): 111_319.4908,
        (179.5, 0.0, -179.5, 0.0): 111_319.4908,
        (0.0, 0.0, 179.0, 0.0): 111_319.49079327 * 179,
        (0.0, 0.0, 180.0, 0.0): 20_003_931.4586,
        (5.0, 90.0, 77.0, -90.0): 20_003_931.4586,
        (10.0, 40.0, -170.0, -40.0): 20_003_931.4586,
        (0.0, -30.0, 179.8, 29.9): 19_989_832.8276,
        (12.0, 90.0, -100.0, 90.0): 0,
        (180.0, 3.0, -180.0, 3.0): 0,
    }
    assert compute_distances(spark, list(cases)) == pytest.approx(
        [*cases.values()], abs=1e-3
    )


def test_distances_match_vincenty_at_every_scale(spark):
    rng, pairs = random.Random(3), []
    for _ in range(2000):
        lon = rng.uniform(-180, 180)
        span = 10 ** rng.uniform(-7, 2.3)
        random_lats = rng.uniform(-90, 90), rng.uniform(-90, 90)
        lat = rng.choice([*random_lats, rng.gauss(0, 1e-5), 0.0, 89.99])
        dlon = rng.uniform(-span, span)
        dlat = rng.choice([rng.uniform(-span, span), 0.0])
        pairs.append(
            (
                lon,
                lat,
                (lon + dlon + 180) % 360 - 180,
                max(-90.0, min(90.0, lat + dlat)),
            )
        )
    for (x1, y1, x2, y2), actual in zip(pairs, compute_distances(spark, pairs)):
        expected = float(
            brute_force.vincenty_distances(x1, y1, np.array(x2), np.array(y2))
        )
        if not math.isnan(expected):
            assert abs(actual - expected) <= min(1e-3, 1e-8 * (1 + expected)), (
                x1,
                y1,
                x2,
                y2,
            )
