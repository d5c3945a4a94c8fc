"""Reference DuckDB SQL for the café queries, used to verify results in tests."""

from tallyhouse.functions.duckdb_sql import rounded_mean_amount

NORMALISED = """
WITH types(type_no, cafe_type, type_label) AS (
    VALUES (1, 'coffee_shop', 'Кофейня'), (2, 'restaurant', 'Ресторан'), (3, 'bar', 'Бар'),
        (4, 'pizzeria', 'Пиццерия')
),
reports AS (
    SELECT * FROM cafe_reports JOIN types USING (cafe_type)
    WHERE cafe_name IS NOT NULL AND report_date IS NOT NULL
        AND abs(longitude) <= 180 AND abs(latitude) <= 90
    QUALIFY count(DISTINCT (cafe_type, longitude, latitude)) OVER (PARTITION BY cafe_name) = 1
),
cafes AS (
    SELECT sha256('restaurant:' || cafe_name)[:32]::UUID::VARCHAR AS restaurant_uuid,
        cafe_name, cafe_type, longitude, latitude,
        first(menu ORDER BY report_date DESC, menu DESC) FILTER (menu IS NOT NULL) AS menu,
        type_no, type_label
    FROM reports GROUP BY ALL
),
checks AS (
    SELECT cafe_name, report_date, max(avg_check) AS avg_check
    FROM reports WHERE avg_check IS NOT NULL GROUP BY ALL
),
managed AS (SELECT * FROM reports WHERE manager IS NOT NULL AND manager_phone IS NOT NULL),
managers AS (SELECT min(manager) AS manager, manager_phone FROM managed GROUP BY manager_phone)"""

RESTAURANTS = f"{NORMALISED} SELECT * EXCLUDE (type_no, type_label) FROM cafes"

SALES_FACT = f"""{NORMALISED}
SELECT restaurant_uuid, cafe_name, cafe_type, report_date, avg_check
FROM cafes JOIN checks USING (cafe_name)
"""

MANAGERS = f"""{NORMALISED}
SELECT sha256('manager:' || manager_phone)[:32]::UUID::VARCHAR AS manager_uuid, * FROM managers
"""

MANAGER_TENURE = f"""{NORMALISED}
SELECT cafe_name, manager_phone, managers.manager, min(report_date) AS start_date,
    max(report_date) AS end_date
FROM managed JOIN managers USING (manager_phone) GROUP BY ALL
"""

FULL_RUN = f"""{NORMALISED}
SELECT 'restaurants' AS table_name, count(*) AS row_count FROM cafes
UNION ALL SELECT 'managers', count(*) FROM managers
UNION ALL SELECT 'work_dates', count(DISTINCT (cafe_name, manager_phone)) FROM managed
UNION ALL SELECT 'daily_checks', count(*) FROM checks
UNION ALL SELECT 'quarantine', count(*) - (SELECT count(*) FROM reports) FROM cafe_reports
"""

KEY_CONFLICTS = """
SELECT * FROM (
    SELECT 'cafe_name' AS rule, cafe_name AS key_text, NULL::DATE AS key_date,
        count(DISTINCT (cafe_type, longitude, latitude)) AS copies
    FROM cafe_reports GROUP BY cafe_name
    UNION ALL
    SELECT 'manager_phone', manager_phone, NULL, count(DISTINCT [manager])
    FROM cafe_reports GROUP BY manager_phone
    UNION ALL
    SELECT 'cafe_day', cafe_name, report_date, count(*)
    FROM cafe_reports WHERE report_date IS NOT NULL GROUP BY cafe_name, report_date
)
WHERE key_text IS NOT NULL AND copies > 1
"""

TOP_BY_TYPE = f"""{NORMALISED},
means AS (
    SELECT cafe_name, type_no, type_label, {rounded_mean_amount("avg_check", "DECIMAL(6, 2)")} AS mean
    FROM cafes LEFT JOIN checks USING (cafe_name) GROUP BY ALL
),
winners AS (
    SELECT *,
        row_number() OVER (PARTITION BY type_no ORDER BY mean DESC NULLS FIRST, cafe_name) AS place
    FROM means QUALIFY place <= 3
)
SELECT (row_number() OVER (ORDER BY type_no, place))::INTEGER AS row_no, type_label,
    place::INTEGER AS place, cafe_name, mean AS avg_check
FROM winners
"""

YEARLY_CHANGE = f"""{NORMALISED},
means AS (
    SELECT cafe_name, year(report_date)::INTEGER AS check_year, type_label,
        {rounded_mean_amount("avg_check", "DECIMAL(6, 2)")} AS avg_check
    FROM cafes JOIN checks USING (cafe_name) WHERE year(report_date) <> 2023 GROUP BY 1, 2, 3
)
SELECT this.*, earlier.avg_check AS previous_check,
    ((this.avg_check - earlier.avg_check) * 100)::DOUBLE / nullif(earlier.avg_check, 0)::DOUBLE
        AS change_pct
FROM means AS this ASOF LEFT JOIN means AS earlier
    ON this.cafe_name = earlier.cafe_name AND this.check_year > earlier.check_year
"""

MANAGER_TURNOVER = f"""{NORMALISED}
SELECT (row_number() OVER (ORDER BY managers DESC, cafe_name))::INTEGER AS place, *
FROM (SELECT cafe_name, count(DISTINCT manager_phone) AS managers FROM managed GROUP BY ALL)
QUALIFY place <= 3
"""

LARGEST_MENU = f"""{NORMALISED},
offers AS (
    SELECT cafe_name, arg_max(member.value, member.id) AS offer
    FROM cafes, json_each(try_cast(menu AS JSON)) AS member
    WHERE cafe_type = 'pizzeria' AND member.key = 'Пицца' GROUP BY cafe_name
)
SELECT cafe_name, list_unique(json_keys(offer))::BIGINT AS pizzas
FROM offers QUALIFY pizzas = max(pizzas) OVER () AND pizzas > 0
"""
