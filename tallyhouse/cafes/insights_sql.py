"""Reference DuckDB SQL for the additional café analytics, used to verify results in tests."""

from tallyhouse.cafes.queries_sql import NORMALISED
from tallyhouse.functions.duckdb_sql import rounded_mean_amount

TYPE_COUNTS = f"""{NORMALISED}
SELECT type_label, count(*) AS cafes FROM cafes GROUP BY type_no, type_label ORDER BY type_no
"""

DIRECTORY = f"""{NORMALISED}
SELECT cafe_name AS "Название заведения", type_label AS "Тип заведения", longitude AS "Долгота",
    latitude AS "Широта"
FROM cafes
"""

_MENU_DISHES = f"""{NORMALISED},
offers AS (
    SELECT cafe_name, member.key AS category, last(member.value ORDER BY member.id) AS offer
    FROM cafes, json_each(try_cast(menu AS JSON)) AS member
    WHERE json_type(try_cast(menu AS JSON)) = 'OBJECT' GROUP BY ALL
),
menu_dishes AS (
    SELECT cafe_name, category, member.key AS dish,
        try_cast(last(member.value ORDER BY member.id) ->> '$' AS DECIMAL(14, 2)) AS price
    FROM offers, json_each(offer) AS member WHERE json_type(offer) = 'OBJECT' GROUP BY ALL
)"""

MENU_CATEGORIES = f"""{_MENU_DISHES}
SELECT category, count(DISTINCT cafe_name) AS cafes, count(*) AS dishes
FROM menu_dishes GROUP BY ALL
"""

CATEGORY_PRICES = f"""{_MENU_DISHES}
SELECT category, {rounded_mean_amount("price", "DECIMAL(14, 2)")} AS price_avg,
    count(*) - count(price) AS unpriced
FROM menu_dishes GROUP BY ALL
"""
