"""Reference DuckDB SQL for the food delivery audits, used to compute expected results in tests."""

from tallyhouse.food.queries_sql import MIGRATE_USERS, USERS

MIGRATION_DRY_RUN = f"""
SELECT city_id, outcome, count(*) AS users, min(birth_date) AS earliest_birth,
    max(birth_date) AS latest_birth
FROM ({MIGRATE_USERS}) GROUP BY ALL
"""

RESPELLED_USER_IDS = """
SELECT DISTINCT written, try_cast(digits AS UUID)::VARCHAR AS user_id
FROM (SELECT user_id AS written, translate(user_id, '-{}', '') AS digits FROM app_users)
WHERE regexp_full_match(digits, '[0-9a-fA-F]{32}') AND written <> user_id
"""

RECOVERABLE_BIRTH_DATES = """
SELECT user_id, birth_date, try_strptime(birth_date, '%d.%m.%Y')::DATE AS recovered
FROM app_users WHERE birth_date LIKE '__.__.____' AND recovered IS NOT NULL
"""

ORDERS_OF_UNKNOWN_USERS = f"""
SELECT user_id, order_id FROM food_orders ANTI JOIN {USERS} USING (user_id)
WHERE user_id IS NOT NULL
"""

INCONSISTENT_COSTS = """
SELECT order_id, total_cost, discount, final_cost FROM food_orders
WHERE total_cost <= 0 OR discount < 0 OR discount > total_cost OR final_cost < 0
    OR final_cost + coalesce(discount, 0) <> total_cost
"""

CLEAN_STATUS_LOG = "SELECT * FROM order_statuses GROUP BY ALL"

ORDER_ENDINGS = """
SELECT order_id, max(status_dt) FILTER (status_id = 5) AS delivered_dt,
    max(status_dt) FILTER (status_id = 6) AS cancelled_dt
FROM order_statuses WHERE order_id IS NOT NULL
GROUP BY order_id HAVING bool_or(status_id BETWEEN 5 AND 6)
"""

DAILY_ERRORS = """
SELECT event_dt::DATE AS event_day, count(*) AS events, count(DISTINCT visitor_uuid) AS visitors
FROM user_logs WHERE starts_with(event_name, 'error') GROUP BY ALL
"""
