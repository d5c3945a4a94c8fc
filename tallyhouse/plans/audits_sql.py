"""DuckDB reference queries for the cross-table audits, used as expected results in tests."""

from tallyhouse.food.queries_sql import ORDER_LINES, USERS
from tallyhouse.sources.tables import SCHEMAS

TABLE_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in SCHEMAS
)

REPEATED_IDS = f"""
WITH ids(key_name, key_text) AS (
    SELECT 'user_id', user_id FROM {USERS}
    UNION ALL SELECT 'payment_id', payment_id::VARCHAR FROM order_statuses
    UNION ALL SELECT 'call_id', call_id::VARCHAR FROM write_calls
    UNION ALL SELECT 'log_id', log_id::VARCHAR FROM user_logs
)
SELECT key_name, key_text, count(key_text) AS copies FROM ids GROUP BY ALL HAVING copies > 1
"""

ORPHAN_KEYS = f"""
WITH children(link, missing_key) AS (
    SELECT 'log_employee', employee_id FROM work_logs ANTI JOIN employees USING (employee_id)
    UNION ALL
    SELECT 'log_project', project_id FROM work_logs ANTI JOIN projects USING (project_id)
    UNION ALL
    SELECT 'status_order', order_id::VARCHAR
    FROM order_statuses ANTI JOIN food_orders USING (order_id)
    UNION ALL
    SELECT 'line_dish', item FROM {ORDER_LINES} ANTI JOIN dishes ON item = dish_id
    UNION ALL
    SELECT 'order_city', city_id::VARCHAR FROM food_orders ANTI JOIN districts USING (city_id)
)
SELECT link, missing_key, count(*) AS child_rows
FROM children WHERE missing_key IS NOT NULL GROUP BY ALL
"""
