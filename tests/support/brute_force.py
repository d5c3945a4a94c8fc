"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

import json
import math
import re
from collections.abc import Hashable, Iterable
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import pairwise

import numpy as np

_A, _F = 6_378_137.0, 1 / 298.257223563
_B = _A * (1 - _F)


class JsonNumber(str):
    """A JSON number preserved as its source text."""


def round_half_away(value: Fraction) -> int:
    return int(value + (Fraction(1, 2) if value >= 0 else Fraction(-1, 2)))


def load_json(text: str | None, **options) -> object:
    """Parse strict JSON, or return ``Ellipsis`` if the text is missing or invalid."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant, **options)
    except (TypeError, ValueError):
        return ...


def iso_day(text: object) -> date:
    if not isinstance(text, str) or not re.fullmatch(r"\d{4}-\d\d-\d\d", text):
        raise ValueError(text)
    return date.fromisoformat(text)


def menu_dishes(menu: str | None) -> list[tuple[str, str, str | None]]:
    document = load_json(menu, parse_int=JsonNumber, parse_float=JsonNumber)
    return [
        (category, dish, str(price) if isinstance(price, str) else None)
        for category, dishes in (document.items() if isinstance(document, dict) else ())
        for dish, price in (dishes.items() if isinstance(dishes, dict) else ())
    ]


def parse_csv_sale(record: str | None) -> tuple | None:
    """Parse a CSV sale record into its nine values, or return ``None`` if it is invalid."""

    def make_int_parser(bits: int):
        def parse(text: str) -> int:
            limit = 2 ** (bits - 1)
            if not re.fullmatch(r"-?\d+", text) or not -limit <= int(text) < limit:
                raise ValueError(text)
            return int(text)

        return parse

    def make_decimal_parser(limit: int):
        def parse(text: str) -> Decimal:
            if not re.fullmatch(r"-?\d+(\.\d+)?", text):
                raise ValueError(text)
            value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if abs(value) >= limit:
                raise ValueError(text)
            return value

        return parse

    def parse_str(text: str) -> str:
        if len(text) > 30:
            raise ValueError(text)
        return text

    parse_fuel = make_decimal_parser(100)
    parse_price = make_decimal_parser(10**7)
    parsers = (
        make_int_parser(64),
        parse_str,
        parse_fuel,
        parse_price,
        iso_day,
        parse_str,
        parse_str,
        make_int_parser(16),
        parse_str,
    )
    try:
        pairs = zip(parsers, _split_csv_fields(record or ""), strict=True)
        values = tuple(None if text is None else parse(text) for parse, text in pairs)
    except ValueError:
        return None
    return None if values[0] is None else values


def _split_csv_fields(record: str) -> list[str | None]:
    fields = []
    text = ""
    had_quote = False
    in_quotes = False
    previous = ""
    for character in record + ",":
        if character == '"':
            text += '"' if previous == '"' and not in_quotes else ""
            in_quotes, had_quote = not in_quotes, True
        elif character == "," and not in_quotes:
            fields.append(None if text == "null" and not had_quote else text)
            text, had_quote = "", False
        else:
            text += character
        previous = character
    if in_quotes:
        raise ValueError(record)
    return fields


def vincenty_distances(
    lon: float, lat: float, lons: np.ndarray, lats: np.ndarray
) -> np.ndarray:
    """Compute Vincenty distances from one point to many; nearly antipodal points give NaN."""
    u1, u2 = (np.arctan((1 - _F) * np.tan(np.radians(value))) for value in (lat, lats))
    delta_lon = np.radians((lons - lon + 180) % 360 - 180)
    lam = delta_lon
    for _ in range(40):
        sin_sigma = np.hypot(
            np.cos(u2) * np.sin(lam),
            np.cos(u1) * np.sin(u2) - np.sin(u1) * np.cos(u2) * np.cos(lam),
        )
        cos_sigma = np.sin(u1) * np.sin(u2) + np.cos(u1) * np.cos(u2) * np.cos(lam)
        sigma = np.arctan2(sin_sigma, cos_sigma)
        sin_alpha = (
            np.cos(u1) * np.cos(u2) * np.sin(lam) / np.maximum(sin_sigma, 1e-300)
        )
        cos_sq_alpha = 1 - sin_alpha**2
        cos_2sm = cos_sigma - 2 * np.sin(u1) * np.sin(u2) / np.maximum(
            cos_sq_alpha, 1e-30
        )
        c = _F / 16 * cos_sq_alpha * (4 + _F * (4 - 3 * cos_sq_alpha))
        series = sigma + c * sin_sigma * (
            cos_2sm + c * cos_sigma * (2 * cos_2sm**2 - 1)
        )
        prev_lam = lam
        lam = delta_lon + (1 - c) * _F * sin_alpha * series
    u_sq = cos_sq_alpha * (_A**2 - _B**2) / _B**2
    a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    term3 = b / 6 * cos_2sm * (4 * sin_sigma**2 - 3) * (4 * cos_2sm**2 - 3)
    delta_sigma = (
        b * sin_sigma * (cos_2sm + b / 4 * (cos_sigma * (2 * cos_2sm**2 - 1) - term3))
    )
    return np.where(
        np.abs(lam - prev_lam) < 1e-12, _B * a * (sigma - delta_sigma), math.nan
    )


def groups(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted((components[src], components[dst]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    frozen = {id(component): frozenset(component) for component in components.values()}
    return {node: frozen[id(component)] for node, component in components.items()}


def latitudes(shape: list | None) -> list[float]:
    """Return a shape's vertex latitudes, or an empty list if the shape contains any null."""
    if "None" in repr(shape):
        return []
    return [vertex["lat"] for rings in shape for ring in rings for vertex in ring]


def contains(shape: list, lon: float, lat: float) -> bool:
    """Return whether a point is strictly inside a null-free shape, using exact winding numbers."""
    return any(
        _winding_number(rings[0], lon, lat) not in (0, None)
        and all(_winding_number(hole, lon, lat) == 0 for hole in rings[1:])
        for rings in shape
        if rings
    )


def _winding_number(ring: list[dict], lon: float, lat: float) -> int | None:
    """Return a ring's winding number around a point, or ``None`` if the point is on the ring."""
    winding = 0
    for start, end in pairwise(ring):
        if min(start["lat"], end["lat"]) <= lat <= max(start["lat"], end["lat"]):
            x1, x2 = (
                Fraction(vertex["lon"]) - Fraction(lon) for vertex in (start, end)
            )
            y1, y2 = (
                Fraction(vertex["lat"]) - Fraction(lat) for vertex in (start, end)
            )
            cross = x1 * y2 - x2 * y1
            if cross == 0 and x1 * x2 <= 0:
                return None
            winding += (y1 <= 0 < y2 and cross > 0) - (y2 <= 0 < y1 and cross < 0)
    return winding
