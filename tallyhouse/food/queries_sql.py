"""DuckDB SQL reference implementations of the delivery queries, used to verify results in tests."""

from tallyhouse.food.queries import WATCHED_SURNAMES
from tallyhouse.functions.duckdb_sql import parse_iso_date, rounded, select_typed_calls

ORDER_LINES = "(SELECT *, unnest(order_items, recursive := true) FROM food_orders)"
PRICE_ENTRIES = "(SELECT *, unnest(prices, recursive := true) FROM dishes)"

STATUS_NAMES = """(
    VALUES (1, 'created'), (2, 'paid'), (3, 'cooking'), (4, 'on_the_way'), (5, 'delivered'),
        (6, 'cancelled')
) AS status_names(status_id, status_name)"""

MIGRATE_USERS = f"""
SELECT id AS user_id, first_name, last_name, city_id, gender, born AS birth_date,
    CASE
        WHEN raw.user_id IS NOT NULL AND id IS NULL THEN 'bad_user_id'
        WHEN raw.birth_date IS NOT NULL AND born IS NULL THEN 'bad_birth_date'
        ELSE 'migrated'
    END AS outcome
FROM (
    SELECT *, regexp_extract(translate(user_id, '-{{}}', ''), '^[0-9a-fA-F]{{32}}$') AS digits,
        try_cast(digits AS UUID)::VARCHAR AS id, {parse_iso_date("birth_date")} AS born
    FROM app_users
) AS raw
"""

USERS = f"(SELECT * FROM ({MIGRATE_USERS}) WHERE outcome = 'migrated')"

USERS_BY_SURNAME = f"""
SELECT user_id, first_name FROM {USERS} WHERE last_name IN {WATCHED_SURNAMES}
ORDER BY user_id DESC NULLS FIRST, first_name NULLS FIRST
"""

BIRTHDAYS = f"""
SELECT * EXCLUDE (birth_date, outcome) FROM {USERS} WHERE strftime(birth_date, '%m-%d') = '12-31'
"""

BORN_NEAR_DATE = f"""
SELECT user_id, city_id, (DATE '2023-12-31' - birth_date)::INTEGER AS days_since_birth
FROM {USERS} WHERE birth_date BETWEEN DATE '2023-12-28' AND DATE '2024-01-03'
"""

_ORDER_CALLS = select_typed_calls(
    "add_order",
    user_id="uuid",
    device_type="text",
    city_id="bigint",
    total_cost="money",
    discount="money",
    final_cost="money",
)

APPEND_ORDERS = f"""
SELECT (SELECT coalesce(max(order_id), 0) FROM food_orders) + row_number() OVER (ORDER BY call_id)
        AS order_id,
    called_at AS order_dt, * EXCLUDE (call_id, called_at, well_formed)
FROM ({_ORDER_CALLS}) WHERE well_formed
"""

ADD_PAYMENTS = f"""
SELECT (SELECT coalesce(max(payment_id), 0) FROM order_statuses)
        + row_number() OVER (ORDER BY call_id) AS payment_id,
    call_id, order_id, payment_sum, 2 AS status_id, called_at AS status_dt
FROM ({select_typed_calls("add_payment", order_id="bigint", payment_sum="money")}) WHERE well_formed
"""

ORDER_TIME = "SELECT order_id, order_dt FROM food_orders WHERE order_id = 153"

ORDERS_OF_EXTRACT_DAY = (
    "SELECT order_id FROM food_orders WHERE order_dt > TIMESTAMP '2023-12-31'"
)

USER_ORDER_COUNT = """
SELECT user_id, count(*) AS order_count FROM food_orders WHERE user_id IS NOT NULL GROUP BY ALL
"""

CITY_RANKING = """
SELECT (row_number() OVER (ORDER BY sales_sum DESC NULLS FIRST, city_name NULLS LAST))::INTEGER
    AS place, *
FROM (
    SELECT city_name, sum(final_cost)::DECIMAL(24, 2) AS sales_sum
    FROM food_orders JOIN (SELECT DISTINCT city_id, city_name FROM districts) USING (city_id)
    WHERE order_dt::DATE = DATE '2021-01-01' GROUP BY ALL
)
"""

STATUS_LATEST = f"""
SELECT user_id, order_id, order_dt, final_cost, status_name
FROM (SELECT * FROM order_statuses QUALIFY status_dt = max(status_dt) OVER (PARTITION BY order_id))
JOIN food_orders USING (order_id) JOIN {STATUS_NAMES} USING (status_id)
"""

_HIGHEST = (
    "(SELECT order_id, max(status_id) AS status_id FROM order_statuses GROUP BY ALL)"
)

STATUS_HIGHEST = f"""
SELECT user_id, order_id, order_dt, final_cost, status_name
FROM {_HIGHEST} JOIN food_orders USING (order_id) JOIN {STATUS_NAMES} USING (status_id)
"""

UNPAID_STATUS_ROWS = """
SELECT city_id, count(never_paid.order_id) AS status_rows
FROM food_orders LEFT JOIN (
    SELECT order_id FROM order_statuses
    QUALIFY count(*) FILTER (status_id = 2) OVER (PARTITION BY order_id) = 0
) AS never_paid ON food_orders.order_id = never_paid.order_id
GROUP BY city_id
"""

UNPAID_ORDERS = f"""
SELECT city_id, count(*) FILTER (status_id < 2) AS unpaid_orders
FROM food_orders LEFT JOIN {_HIGHEST} USING (order_id) GROUP BY city_id
"""

SHORTCUT_DIFFERENCES = """
SELECT order_id, first(status_id ORDER BY status_dt DESC, status_id) AS latest_status,
    max(status_id) AS highest_status, bool_and(status_id <> 2) AS never_paid,
    latest_status <> highest_status AS status_differs,
    never_paid AND highest_status >= 2 AS unpaid_differs
FROM order_statuses WHERE COLUMNS(['order_id', 'status_id', 'status_dt']) IS NOT NULL
GROUP BY order_id HAVING status_differs OR unpaid_differs
"""

PAYMENTS = """(
    SELECT DISTINCT payment_id, order_id, payment_sum FROM order_statuses
    WHERE payment_id IS NOT NULL
)"""

SALES_LEDGER = f"""
SELECT payment_id, order_id, user_id, sale_dt, payment_sum
FROM {PAYMENTS} LEFT JOIN food_orders USING (order_id) LEFT JOIN (
    SELECT order_id, min(status_dt) AS sale_dt FROM order_statuses WHERE status_id = 2 GROUP BY ALL
) USING (order_id)
"""

PAYMENT_RANGE = f"""
SELECT city_id, max(payment_sum) AS max_payment, min(payment_sum) AS min_payment
FROM food_orders LEFT JOIN {PAYMENTS} USING (order_id) GROUP BY city_id
"""

DISHES_BY_PREFIX = (
    "SELECT dish_id, dish_name FROM dishes WHERE starts_with(dish_name, 'salat')"
)

PARTNERS = """
SELECT DISTINCT city_name, partner_id, partner_chain AS partner_name
FROM dishes JOIN districts USING (city_id) WHERE partner_type = 'Пекарня'
"""

BESTSELLERS_BY_ITEM = f"""
SELECT dish_id, dish_name, total::BIGINT AS orders_quantity
FROM dishes JOIN (
    SELECT item, sum(quantity) AS total FROM {ORDER_LINES} GROUP BY item
    QUALIFY total * count(*) OVER () > sum(total) OVER ()
) ON dish_id = item
ORDER BY total DESC, dish_id
"""

BESTSELLERS_BY_NAME = f"""
SELECT dish_name, sum(orders_quantity)::BIGINT AS orders_quantity
FROM ({BESTSELLERS_BY_ITEM}) GROUP BY dish_name ORDER BY 2 DESC, 1 NULLS FIRST
"""

RESTAURANT_AVG_PRICE = f"""
SELECT rest_code, sum(price)::DOUBLE / count(price) AS price_avg
FROM (
    SELECT DISTINCT rest_id AS rest_code FROM dishes
    WHERE regexp_full_match(rest_id, '[0-9a-f]{{32}}')
)
LEFT JOIN {PRICE_ENTRIES} ON contains(rest_id, rest_code)
    AND DATE '2023-12-31' BETWEEN date_begin::DATE AND coalesce(date_end::DATE, DATE 'infinity')
GROUP BY rest_code
"""

EXPENSIVE_SHARE = f"""
SELECT count(*) FILTER (price > 1000) / nullif(count(*), 0) AS expensive_share
FROM {PRICE_ENTRIES} WHERE date_end IS NULL
"""

CATEGORY_PRICES = f"""
SELECT *, (row_number() OVER (ORDER BY price_avg NULLS LAST, label))::INTEGER AS row_no
FROM (
    SELECT label, sum(price)::DOUBLE / count(price) AS price_avg
    FROM (
        VALUES (1, 'average price with fish'), (2, 'average price with meat'),
            (3, 'average price of spicy food')
    ) AS categories(flag, label)
    LEFT JOIN {PRICE_ENTRIES} ON date_end IS NULL AND [fish, meat, spicy][flag] = 1
    GROUP BY label
)
"""

ORDER_REPRICING = f"""
WITH lines AS (
    SELECT order_id, quantity * (
        SELECT first(price ORDER BY date_begin DESC, price DESC) FROM {PRICE_ENTRIES}
        WHERE dish_id = item AND price IS NOT NULL AND order_dt::DATE
            BETWEEN date_begin::DATE AND coalesce(date_end::DATE, DATE 'infinity')
    ) AS amount
    FROM {ORDER_LINES}
)
SELECT food_orders.order_id, count(amount) AS priced_lines,
    count(lines.order_id) - count(amount) AS unpriced_lines,
    sum(amount)::DECIMAL(38, 2) AS listed_total,
    (total_cost - listed_total)::DECIMAL(38, 2) AS difference
FROM food_orders LEFT JOIN lines ON food_orders.order_id = lines.order_id
GROUP BY food_orders.order_id, total_cost
"""

AGED_ORDERS = f"""
WITH aged_orders AS (
    SELECT today, order_dt::DATE AS order_day, year(age(today, birth_date)) AS years,
        unnest(list_append(order_items, NULL)).item AS item
    FROM {USERS} JOIN food_orders USING (user_id)
    JOIN (VALUES (DATE '2023-12-30'), (DATE '2023-12-31')) AS days(today) ON order_dt::DATE < today
    WHERE years BETWEEN 0 AND 99
)"""

SHARES = ", ".join(
    f"{rounded(f'100 * sum({flag})', 'count(dish_id)')}::INTEGER AS {flag}"
    for flag in ("spicy", "fish", "meat")
)

BAND_PREFERENCES = f"""{AGED_ORDERS}
SELECT order_day, '0-100' AS age_band, {SHARES}
FROM aged_orders LEFT JOIN dishes ON item = dish_id
WHERE today = DATE '2023-12-31' GROUP BY order_day
"""

_SUMMARIES = f"""{AGED_ORDERS},
summaries AS (
    SELECT today, order_day,
        ['0-20', '0-20', '20-30', '30-40', '40-100'][least(years // 10, 4) + 1] AS age_band,
        {SHARES}
    FROM aged_orders LEFT JOIN dishes ON item = dish_id GROUP BY 1, 2, 3
),
earlier AS (SELECT * EXCLUDE (today) FROM summaries WHERE today = DATE '2023-12-30'),
later AS (SELECT * EXCLUDE (today) FROM summaries WHERE today = DATE '2023-12-31')"""

PREFERENCES_BY_AGE = f"{_SUMMARIES} SELECT * FROM later"

PREFERENCES_REFRESH = f"""{_SUMMARIES}
SELECT order_day, age_band,
    if((order_day, age_band) IN (SELECT (order_day, age_band) FROM earlier), 'changed', 'added')
        AS change,
    spicy, fish, meat
FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT order_day, age_band, 'removed', NULL, NULL, NULL
FROM earlier ANTI JOIN later USING (order_day, age_band)
"""

LOGS_BY_QUARTER = """
SELECT year(event_dt)::INTEGER AS log_year, quarter(event_dt)::INTEGER AS log_quarter,
    count(*) AS row_count, count(DISTINCT visitor_uuid) AS visitors, min(event_dt) AS first_dt,
    max(event_dt) AS last_dt
FROM user_logs GROUP BY ALL
"""

PERIOD_TRAFFIC = """
SELECT event_dt::DATE AS event_day, count(*) AS events, count(DISTINCT visitor_uuid) AS visitors
FROM (SELECT DISTINCT * FROM user_logs) WHERE year(event_dt) = 2023 GROUP BY ALL
"""

VISITOR_EVENTS = """
SELECT visitor_uuid,
    row_number() OVER (PARTITION BY visitor_uuid ORDER BY event_dt NULLS LAST, log_id) AS event_no,
    event_name, event_dt
FROM user_logs
WHERE visitor_uuid = (SELECT max(visitor_uuid) FROM user_logs) OR visitor_uuid = (
    SELECT visitor_uuid FROM user_logs GROUP BY visitor_uuid
    ORDER BY count(visitor_uuid) DESC, visitor_uuid LIMIT 1
)
"""

LOG_SLIMMING = """
SELECT date_trunc('month', event_dt)::DATE AS log_month, count(*) AS row_count,
    count(*) FILTER (log_date IS DISTINCT FROM event_dt::DATE) AS date_mismatches,
    count(visitor_uuid) FILTER (user_id IS NULL) AS only_visitor,
    count(user_id) FILTER (visitor_uuid IS NULL) AS only_user
FROM (SELECT DISTINCT * FROM user_logs) GROUP BY ALL
"""

LOGS_SINCE_MIDNIGHT = "SELECT * FROM user_logs WHERE event_dt > TIMESTAMP '2023-12-31'"

LOGS_AFTER_TODAY = "SELECT * FROM user_logs WHERE event_dt >= TIMESTAMP '2024-01-01'"

FULL_RUN = f"""
WITH new_payments AS ({ADD_PAYMENTS}),
all_orders AS (FROM food_orders UNION ALL BY NAME FROM ({APPEND_ORDERS})),
log AS (FROM order_statuses UNION ALL BY NAME FROM new_payments)
SELECT city_id, count(*) AS order_count,
    count(*) FILTER (order_id IN (SELECT order_id FROM log WHERE status_id = 2)) AS paid_orders,
    count(*) FILTER (highest < 2) AS unpaid_orders, sum(final_cost)::DECIMAL(24, 2) AS sales_sum,
    max(high) AS max_payment, min(low) AS min_payment
FROM all_orders
LEFT JOIN (SELECT order_id, max(status_id) AS highest FROM log GROUP BY ALL) USING (order_id)
LEFT JOIN (
    SELECT order_id, max(payment_sum) AS high, min(payment_sum) AS low
    FROM log WHERE payment_id IS NOT NULL GROUP BY ALL
) USING (order_id)
GROUP BY city_id
"""

PAYMENT_RECONCILE = f"""
WITH paid AS (
    SELECT order_id, count(*) AS number, sum(payment_sum) AS total,
        bool_or(payment_sum IS NULL) AS has_gap
    FROM (FROM {PAYMENTS} UNION ALL BY NAME FROM ({ADD_PAYMENTS})) GROUP BY order_id
)
SELECT order_id, coalesce(number, 0) AS payments, coalesce(total, 0)::DECIMAL(24, 2) AS paid_sum,
    final_cost, (paid_sum - final_cost)::DECIMAL(25, 2) AS balance,
    CASE
        WHEN food_orders.order_id IS NULL THEN 'unknown_order' WHEN number IS NULL THEN 'unpaid'
        WHEN final_cost IS NULL OR has_gap THEN 'unclear' WHEN balance = 0 THEN 'settled'
        WHEN balance > 0 THEN 'overpaid' ELSE 'underpaid'
    END AS outcome
FROM food_orders FULL JOIN paid USING (order_id)
"""

VISIT_FUNNEL = """
WITH marked AS (
    SELECT *, coalesce(event_dt > lag(event_dt) OVER trail + INTERVAL 30 MINUTE, true) AS begins
    FROM (SELECT DISTINCT * FROM user_logs WHERE visitor_uuid NOTNULL AND event_dt NOTNULL)
    WINDOW trail AS (PARTITION BY visitor_uuid ORDER BY event_dt, log_id)
), numbered AS (
    SELECT *,
        sum(begins::INTEGER) OVER (PARTITION BY visitor_uuid ORDER BY event_dt, log_id) AS nth,
        list_position(['open_dish', 'add_to_cart', 'checkout', 'pay'], event_name) AS step
    FROM marked
), visits AS (
    SELECT visitor_uuid, min(event_dt) AS start_dt, max(event_dt) AS end_dt, count(*) AS events,
        last(user_id ORDER BY event_dt, log_id) FILTER (user_id IS NOT NULL) AS user_id,
        string_agg(step, '' ORDER BY event_dt, log_id) AS path
    FROM numbered GROUP BY visitor_uuid, nth
)
SELECT * EXCLUDE (path),
    CASE
        WHEN path LIKE '%1%2%3%4%' THEN 4 WHEN path LIKE '%1%2%3%' THEN 3
        WHEN path LIKE '%1%2%' THEN 2 WHEN path LIKE '%1%' THEN 1 ELSE 0
    END AS funnel_step
FROM visits
"""
