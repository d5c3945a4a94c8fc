"""DuckDB reference queries that the tests use to verify each stream's final output."""

from tallyhouse.cafes import queries_sql as cafes_sql
from tallyhouse.food import queries_sql as food_sql
from tallyhouse.staff import queries_sql as staff_sql

LOG_WORK = staff_sql.LOG_WORK

RATE_HISTORY = f"""
SELECT call_id, employee_id, rate, called_at::DATE AS from_date FROM ({staff_sql.VALID_SAVES})
"""

UPDATE_RATES = f"""{staff_sql.RATE_STEPS}
SELECT employee_id, last(rate ORDER BY step) AS rate, max(step) AS changes
FROM history WHERE step > 0 GROUP BY employee_id
"""

# Payment ids are excluded because they depend on micro-batch boundaries.
ADD_PAYMENTS = f"SELECT * EXCLUDE (payment_id) FROM ({food_sql.ADD_PAYMENTS})"

ORDER_STATUS = """
SELECT order_id, last(status_id ORDER BY status_dt, status_id) AS status_id,
    max(status_dt) AS status_dt, bool_or(status_id = 2) AS is_paid
FROM order_statuses WHERE COLUMNS(['order_id', 'status_id', 'status_dt']) IS NOT NULL
GROUP BY order_id
"""

CITY_SALES = """
SELECT order_dt::DATE AS order_day, city_id, count(*) AS order_count,
    sum(final_cost)::DECIMAL(24, 2) AS sales_sum
FROM food_orders WHERE order_dt IS NOT NULL GROUP BY ALL
"""

LOG_INGEST = """
SELECT event_dt::DATE AS event_day, count(DISTINCT log_id) AS events,
    count(DISTINCT visitor_uuid) AS visitors
FROM user_logs GROUP BY ALL
"""

VISITOR_LOOKUP = """
SELECT visitor_uuid,
    row_number() OVER (PARTITION BY visitor_uuid ORDER BY event_dt NULLS LAST, log_id) AS event_no,
    log_id, event_name, event_dt
FROM (SELECT DISTINCT * FROM user_logs)
WHERE visitor_uuid IN (SELECT visitor_uuid FROM user_logs WHERE event_dt > TIMESTAMP '2023-12-31')
"""

CAFE_REPORTS = cafes_sql.YEARLY_CHANGE
