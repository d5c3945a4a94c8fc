"""Reference DuckDB SQL for the assortment queries, used to compute expected results in tests."""

from tallyhouse.food.queries_sql import ORDER_LINES, PRICE_ENTRIES

PRICE_TABLE = f"SELECT dish_id, price, date_begin, date_end FROM {PRICE_ENTRIES}"

_YEAR_END_PRICES = f"""
WITH year_end_prices AS (
    SELECT year(day) AS list_year, dish_id, last(price ORDER BY date_begin, price) AS price
    FROM {PRICE_ENTRIES} JOIN (VALUES (DATE '2022-12-31'), (DATE '2023-12-31')) AS days(day)
        ON day BETWEEN date_begin::DATE AND coalesce(date_end::DATE, DATE 'infinity')
    WHERE price IS NOT NULL GROUP BY day, dish_id
)"""

PRICE_LIST = f"{_YEAR_END_PRICES} SELECT dish_id, price FROM year_end_prices WHERE list_year = 2023"

PRICE_CHANGES = f"""{_YEAR_END_PRICES}
SELECT dish_id, max(price) FILTER (list_year = 2022) AS old_price,
    max(price) FILTER (list_year = 2023) AS new_price
FROM year_end_prices GROUP BY dish_id HAVING old_price IS DISTINCT FROM new_price
"""

PARTNER_PRICE_SPANS = f"""
SELECT partner_id, min(price) AS lowest_price, max(price) AS highest_price,
    min(date_begin) AS first_change, max(date_begin) AS last_change
FROM {PRICE_ENTRIES} GROUP BY ALL
"""

CHAINS = """
SELECT sha256('chain:' || partner_chain)[:32]::UUID::VARCHAR AS chain_uuid, partner_chain,
    count(DISTINCT partner_id) AS partners, count(*) AS dishes
FROM dishes WHERE partner_chain IS NOT NULL GROUP BY ALL
"""

KEYED_ORDER_LINES = """
SELECT row_number() OVER (ORDER BY order_id, position) AS line_id, *
FROM (
    SELECT order_id, generate_subscripts(order_items, 1)::INTEGER - 1 AS position,
        unnest(order_items, recursive := true)
    FROM food_orders
)
"""

MONTHLY_DEMAND = f"""
SELECT date_trunc('month', order_dt)::DATE AS order_month, item AS dish_id,
    sum(quantity)::BIGINT AS quantity
FROM {ORDER_LINES} WHERE item IS NOT NULL GROUP BY ALL
"""

CITY_FAVOURITES = f"""
SELECT *, (row_number() OVER (
    PARTITION BY city_id ORDER BY quantity DESC NULLS LAST, dish_id
))::INTEGER AS place
FROM (
    SELECT city_id, item AS dish_id, sum(quantity)::BIGINT AS quantity
    FROM {ORDER_LINES} WHERE item IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 3
"""

UNORDERED_DISHES = f"""
SELECT dish_id, dish_name, partner_id
FROM dishes ANTI JOIN {ORDER_LINES} ON dish_id = item AND order_dt >= TIMESTAMP '2022-12-31'
"""

DEMAND_BY_PARTNER_TYPE = f"""
SELECT city_name, partner_type, sum(quantity)::BIGINT AS quantity
FROM {ORDER_LINES} JOIN (SELECT DISTINCT city_id, city_name FROM districts) USING (city_id)
JOIN dishes ON item = dish_id GROUP BY ALL
"""

PARTNER_LEAGUE = f"""
SELECT row_number() OVER (ORDER BY quantity DESC NULLS LAST, partner_id) AS place, *
FROM (
    SELECT partner_id, sum(quantity)::BIGINT AS quantity
    FROM {ORDER_LINES} JOIN dishes ON item = dish_id WHERE partner_id IS NOT NULL GROUP BY ALL
)
"""
