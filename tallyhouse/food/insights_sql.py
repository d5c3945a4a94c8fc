"""DuckDB reference queries used to test the order and customer analytics."""

from tallyhouse.food.queries_sql import (
    AGED_ORDERS,
    SALES_LEDGER,
    SHARES,
    STATUS_NAMES,
    USERS,
)
from tallyhouse.functions.duckdb_sql import rounded_mean_amount, rounded

_MONTH = "date_trunc('month', order_dt)::DATE AS order_month"

ORDERS_BY_HOUR = """
SELECT hour, count(order_id) AS orders
FROM range(24) AS hours(hour) LEFT JOIN food_orders ON hour = hour(order_dt) GROUP BY ALL
"""

STATUS_FUNNEL = f"""
SELECT status_id, status_name, count(DISTINCT order_id) AS orders
FROM {STATUS_NAMES} LEFT JOIN order_statuses USING (status_id) GROUP BY ALL
"""

EVENT_COUNTS = """
SELECT event_name, user_id IS NOT NULL AS signed_in, count(*) AS row_count
FROM user_logs GROUP BY 1, 2
"""

LARGEST_ORDERS = """
SELECT order_id, user_id, final_cost,
    (row_number() OVER (ORDER BY final_cost DESC NULLS LAST, order_id))::INTEGER AS place
FROM food_orders QUALIFY place <= 10
"""

MEAN_ORDER_COST = f"""
SELECT city_id, device_type, {rounded_mean_amount("final_cost", "DECIMAL(14, 2)")} AS cost_avg
FROM food_orders GROUP BY ALL
"""

DISCOUNT_LEVELS = f"""
SELECT {rounded("discount::DECIMAL(30, 2) * 10000", "total_cost * 100")}::BIGINT
        AS discount_percent,
    count(*) AS orders
FROM food_orders GROUP BY ALL
"""

DAILY_TAKINGS = f"""
SELECT sale_dt::DATE AS sale_day, count(*) AS payments, sum(payment_sum) AS takings
FROM ({SALES_LEDGER}) GROUP BY ALL
"""

MONTHLY_CITY_SALES = f"""
SELECT city_id, {_MONTH}, count(*) AS order_count, sum(final_cost) AS sales_sum
FROM food_orders WHERE order_dt IS NOT NULL GROUP BY ALL
"""

SALES_GROWTH = f"""
SELECT *, sales_sum - lag(sales_sum) OVER (PARTITION BY city_id ORDER BY order_month) AS growth
FROM ({MONTHLY_CITY_SALES})
"""

MONTHLY_CUSTOMERS = f"""
SELECT city_id, {_MONTH}, count(DISTINCT user_id) AS customers
FROM food_orders WHERE order_dt IS NOT NULL GROUP BY ALL
"""

AGE_PYRAMID = f"""
SELECT gender, year(age(DATE '2023-12-31', birth_date))::INTEGER AS age, count(*) AS users
FROM {USERS} GROUP BY ALL
"""

KNOWN_USER_IDS = f"""
SELECT user_id FROM {USERS} UNION SELECT user_id FROM food_orders
UNION SELECT user_id FROM user_logs EXCEPT SELECT NULL
"""

ORDERING_USERS = (
    f"SELECT * EXCLUDE (outcome) FROM {USERS} SEMI JOIN food_orders USING (user_id)"
)

ORDER_SEQUENCE = """
SELECT user_id, order_id, order_dt,
    row_number() OVER (PARTITION BY user_id ORDER BY order_dt, order_id) AS order_no
FROM food_orders WHERE user_id IS NOT NULL AND order_dt IS NOT NULL
"""

LATEST_ORDERS = """
SELECT user_id, order_id, order_dt, final_cost FROM food_orders
WHERE user_id IS NOT NULL QUALIFY order_dt = max(order_dt) OVER (PARTITION BY user_id)
"""

ORDER_HISTORY = "SELECT * EXCLUDE (order_items) FROM food_orders"

PREFERENCES_FROM_SQL = f"""{AGED_ORDERS}
SELECT order_day, '18-100' AS age_band, {SHARES}
FROM aged_orders LEFT JOIN dishes ON item = dish_id
WHERE today = DATE '2023-12-31' AND years >= 18 GROUP BY order_day
"""
