"""Reference DuckDB SQL for the café audits, used to verify results in tests."""

from tallyhouse.cafes.normalise import TYPE_LABELS
from tallyhouse.cafes.queries_sql import NORMALISED

RULE_VIOLATIONS = f"""
SELECT cafe_name, broken.column_name, broken.rule, count(*) AS reports
FROM (
    SELECT cafe_name, unnest([
        ('cafe_name', 'not_null', cafe_name IS NULL),
        ('report_date', 'not_null', report_date IS NULL),
        ('cafe_type', 'not_null', cafe_type IS NULL),
        ('longitude', 'not_null', longitude IS NULL),
        ('latitude', 'not_null', latitude IS NULL),
        ('cafe_type', 'enum', cafe_type NOT IN {tuple(TYPE_LABELS)}),
        ('longitude', 'range', abs(longitude) > 180),
        ('latitude', 'range', abs(latitude) > 90)
    ]::STRUCT(column_name VARCHAR, rule VARCHAR, applies BOOLEAN)[]) AS broken
    FROM cafe_reports
)
WHERE broken.applies GROUP BY ALL
"""

UNKNOWN_TYPES = f"""
SELECT cafe_type, count(DISTINCT cafe_name) AS cafes, count(*) AS reports
FROM cafe_reports WHERE cafe_type NOT IN {tuple(TYPE_LABELS)} GROUP BY ALL
"""

SHARED_ADDRESSES = f"""{NORMALISED}
SELECT if(abs(latitude) = 90, 0, if(longitude = 180, -180, longitude)) AS lon, latitude AS lat,
    count(*) AS cafes, min(cafe_name) AS first_name
FROM cafes GROUP BY ALL HAVING count(*) > 1
"""
