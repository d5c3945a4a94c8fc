"""The age-band summary as a SQL table-valued function, which Spark inlines into the query plan."""

from pyspark.sql import DataFrame

# REBALANCE separates the members aggregation from the join, so Spark can split a skewed user_id.
BAND_PREFERENCES = """
CREATE OR REPLACE TEMPORARY FUNCTION band_preferences(from_age INT, to_age INT, today DATE)
RETURNS TABLE (order_day DATE, age_band STRING, spicy INT, fish INT, meat INT)
RETURN
    WITH aged AS (
        SELECT user_id, (
            (year(today) - year(birth_date)) * 10000 + (month(today) - month(birth_date)) * 100
            + day(today) - day(birth_date)
        ) DIV 10000 AS years
        FROM delivery_users
    ), members AS (
        SELECT /*+ REBALANCE */ user_id, count(*) AS user_rows
        FROM aged WHERE years >= from_age AND years < to_age GROUP BY user_id
    ), past AS (
        SELECT user_id, CAST(order_dt AS DATE) AS order_day, order_items.item AS items
        FROM delivery_orders WHERE order_dt < CAST(today AS TIMESTAMP_NTZ)
    ), ordered AS (
        SELECT order_day, item, sum(user_rows) AS lines
        FROM past JOIN members USING (user_id)
        LATERAL VIEW OUTER explode(items) AS item
        GROUP BY order_day, item
    ), totals AS (
        SELECT order_day,
            CAST(sum(lines) FILTER (WHERE dish_id IS NOT NULL) AS DECIMAL(18)) AS known,
            sum(spicy * lines) AS spicy, sum(fish * lines) AS fish, sum(meat * lines) AS meat
        FROM ordered LEFT JOIN delivery_dishes ON item = dish_id
        GROUP BY order_day
    )
    SELECT order_day, from_age || '-' || to_age, CAST(round(100 * spicy / known) AS INT),
        CAST(round(100 * fish / known) AS INT), CAST(round(100 * meat / known) AS INT)
    FROM totals
"""


def register(users: DataFrame, orders: DataFrame, dishes: DataFrame) -> None:
    """Register the views and SQL function in the inputs' session. ``users`` must be migrated."""
    users.createOrReplaceTempView("delivery_users")
    orders.createOrReplaceTempView("delivery_orders")
    dishes.createOrReplaceTempView("delivery_dishes")
    users.sparkSession.sql(BAND_PREFERENCES)
