"""DuckDB reference queries used to test the order lookups."""

from tallyhouse.food.queries_sql import APPEND_ORDERS

_ORDER_COLUMNS = "order_id, order_dt, user_id, final_cost"
_STATUS_SUBQUERY = "(SELECT max(status_id) FROM order_statuses WHERE order_id = found.order_id) AS status_id"

ORDER_LOOKUPS = f"""
WITH added AS (SELECT {_ORDER_COLUMNS} FROM ({APPEND_ORDERS})),
orders AS (SELECT {_ORDER_COLUMNS} FROM food_orders UNION ALL FROM added),
found AS (
    SELECT 'by_id' AS lookup, * FROM orders
    WHERE order_id IN (153, (SELECT max(order_id) FROM orders))
    UNION ALL
    SELECT 'by_time', * FROM orders WHERE order_dt > TIMESTAMP '2023-12-31'
    UNION ALL
    SELECT 'by_user', * FROM orders WHERE user_id IN (SELECT user_id FROM added)
)
SELECT *, {_STATUS_SUBQUERY} FROM found
"""

ORDERS_BY_TIME = f"""
SELECT {_ORDER_COLUMNS}, {_STATUS_SUBQUERY} FROM food_orders AS found WHERE order_dt > TIMESTAMP '2023-12-31'
"""
