"""Dish price queries. Each dish has a price history; a null ``date_end`` marks a current price."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import float_ratio
from tallyhouse.functions.dates import date_or_today, is_valid_on
from tallyhouse.operators.joins import lookup

EXPENSIVE_PRICE_THRESHOLD = Decimal("1000.00")

# Maps each dish flag to its label in the category report.
CATEGORY_LABELS = {
    "fish": "average price with fish",
    "meat": "average price with meat",
    "spicy": "average price of spicy food",
}

# A zero-width lookahead finds every substring of 32 hex digits, including overlapping ones.
_RESTAURANT_CODE_PATTERN = "(?=([0-9a-f]{32}))"


def explode_price_entries(dishes: DataFrame) -> DataFrame:
    """Return one row per dish and price entry, with ``price``, ``date_begin`` and ``date_end``."""
    entries = dishes.withColumn("entry", F.explode("prices"))
    return entries.select("*", "entry.*").drop("prices", "entry")


def get_current_prices(dishes: DataFrame) -> DataFrame:
    """Return the exploded price entries whose ``date_end`` is null."""
    return explode_price_entries(dishes).filter(F.col("date_end").isNull())


def price_on(prices: Column, day: Column) -> Column:
    """Return the price valid on ``day``, preferring the latest start, then the highest price."""
    candidates = F.transform(
        _valid_entries(prices, day),
        lambda entry: F.struct(entry["date_begin"], entry["price"].alias("price")),
    )
    return F.array_max(candidates)["price"]


def expensive_share(
    dishes: DataFrame, threshold: Decimal = EXPENSIVE_PRICE_THRESHOLD
) -> DataFrame:
    """Return the fraction of current price entries above ``threshold``."""
    share = float_ratio(F.count_if(F.col("price") > threshold), F.count("*"))
    return get_current_prices(dishes).agg(share.alias("expensive_share"))


def get_category_mean_prices(dishes: DataFrame) -> DataFrame:
    """Return the mean current price of each of the three overlapping categories in one scan."""
    prices = {
        label: F.when(F.col(flag) == 1, F.col("price"))
        for flag, label in CATEGORY_LABELS.items()
    }
    mean_prices = get_current_prices(dishes).agg(
        *(
            float_ratio(F.sum(price), F.count(price)).alias(label)
            for label, price in prices.items()
        )
    )
    window = Window.orderBy(F.col("price_avg").asc_nulls_last(), "label")
    unpivoted = mean_prices.unpivot([], None, "label", "price_avg")
    return unpivoted.withColumn("row_no", F.row_number().over(window))


def get_restaurant_mean_prices(
    dishes: DataFrame, today: date | None = None
) -> DataFrame:
    """Return the mean of the prices valid today for each restaurant code.

    A code is a ``rest_id`` of exactly 32 hex digits. A dish counts towards every code contained in
    its own ``rest_id``. Extracting candidate codes avoids a substring join.
    """
    valid_entries = _valid_entries(F.col("prices"), date_or_today(today))
    price_totals = (
        dishes.select("rest_id", F.explode_outer(valid_entries["price"]).alias("price"))
        .groupBy("rest_id")
        .agg(F.sum("price").alias("total"), F.count("price").alias("prices"))
    )
    candidate_codes = F.array_distinct(
        F.regexp_extract_all("rest_id", F.lit(_RESTAURANT_CODE_PATTERN))
    )
    return (
        price_totals.withColumn("rest_code", F.explode(candidate_codes))
        .groupBy("rest_code")
        .agg(
            float_ratio(F.sum("total"), F.sum("prices")).alias("price_avg"),
            F.bool_or(F.col("rest_id") == F.col("rest_code")).alias("is_code"),
        )
        .filter("is_code")
        .drop("is_code")
    )


def reprice_orders(orders: DataFrame, dishes: DataFrame) -> DataFrame:
    """Compare each order's total cost with the sum of its lines priced as of the order date."""
    order_lines = orders.select(
        "order_id",
        "total_cost",
        F.col("order_dt").cast("date").alias("day"),
        F.posexplode_outer("order_items").alias("line_no", "line"),
    ).withColumn("dish_id", F.col("line.item"))
    line_amount = price_on(F.col("prices"), F.col("day")) * F.col("line.quantity")
    listed_total = F.sum("amount")
    money_type = "decimal(38,2)"
    return (
        lookup(order_lines, dishes.select("dish_id", "prices"), "dish_id", "left")
        .withColumn("amount", line_amount)
        .groupBy("order_id", "total_cost")
        .agg(
            F.count("amount").alias("priced_lines"),
            (F.count("line_no") - F.count("amount")).alias("unpriced_lines"),
            listed_total.cast(money_type).alias("listed_total"),
            (F.col("total_cost") - listed_total).cast(money_type).alias("difference"),
        )
        .drop("total_cost")
    )


def _valid_entries(prices: Column, day: Column) -> Column:
    return F.filter(
        prices,
        lambda e: e["price"].isNotNull()
        & is_valid_on(e["date_begin"], e["date_end"], day),
    )
