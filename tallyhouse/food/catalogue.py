"""Dish and partner lookups, and bestseller rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.food.orders import explode_order_lines
from tallyhouse.operators.joins import lookup

# A sketch of this size overestimates a count by less than 0.025% of all order lines.
_MAX_TRACKED_ITEMS = 10_000
# Given that error bound, this threshold keeps every item at or above 0.2% and none below 0.15%.
_MIN_FREQUENT_SHARE = 0.0018
_SKETCHES_PER_MERGE = 256


def filter_by_name_prefix(dishes: DataFrame, prefix: str) -> DataFrame:
    """Return the dishes whose name starts with ``prefix`` (case-sensitive)."""
    return dishes.filter(F.col("dish_name").startswith(prefix)).select(
        "dish_id", "dish_name"
    )


def partners(dishes: DataFrame, cities: DataFrame, partner_type: str) -> DataFrame:
    """Return the distinct partners of the given type in each of the given cities."""
    matching_dishes = dishes.filter(F.col("partner_type") == partner_type)
    dish_partners = matching_dishes.select(
        "city_id", "partner_id", F.col("partner_chain").alias("partner_name")
    )
    partners_with_city = lookup(dish_partners, cities, "city_id")
    return partners_with_city.select(
        "city_name", "partner_id", "partner_name"
    ).distinct()


def find_bestsellers(orders: DataFrame, dishes: DataFrame) -> DataFrame:
    """Return the dishes whose ordered quantity is above the mean of all ordered items."""
    quantity = F.col("orders_quantity")
    item_totals = (
        explode_order_lines(orders)
        .groupBy("item")
        .agg(F.sum("quantity").alias("orders_quantity"))
    )
    # An integer exceeds the mean if and only if it exceeds the floor of the mean.
    total_quantity = F.sum(quantity.cast("decimal(20,0)"))
    item_count = F.nullif(F.count("*"), F.lit(0))
    floored_mean = item_totals.select(
        F.call_function(
            "div", total_quantity - F.pmod(total_quantity, item_count), item_count
        )
    )
    above_mean = item_totals.filter(quantity > floored_mean.scalar())
    # Dish ids are never null, but plain equality would push a null filter down to the orders scan,
    # preventing Spark from reusing that scan for the mean.
    bestsellers = dishes.join(above_mean, F.col("dish_id").eqNullSafe(F.col("item")))
    return bestsellers.select("dish_id", "dish_name", quantity)


def rank_bestsellers_by_item(orders: DataFrame, dishes: DataFrame) -> DataFrame:
    """Return the ``find_bestsellers`` result sorted by descending quantity."""
    return find_bestsellers(orders, dishes).orderBy(
        F.col("orders_quantity").desc(), "dish_id"
    )


def rank_bestsellers_by_name(orders: DataFrame, dishes: DataFrame) -> DataFrame:
    """Aggregate the ``find_bestsellers`` result by dish name and sort by descending quantity."""
    total_quantity = F.sum("orders_quantity").alias("orders_quantity")
    totals_by_name = (
        find_bestsellers(orders, dishes).groupBy("dish_name").agg(total_quantity)
    )
    return totals_by_name.orderBy(F.col("orders_quantity").desc(), "dish_name")


def estimate_frequent_items(orders: DataFrame) -> DataFrame:
    """Estimate which items appear on at least 0.2% of all order lines, and their line counts.

    Each task builds a fixed-size frequent-items sketch, so only sketches are shuffled. They are
    merged in two stages so that no single task receives them all.
    """
    top_k = int(1 / _MIN_FREQUENT_SHARE) * 2
    sketches = (
        explode_order_lines(orders)
        .filter(F.col("item").isNotNull())
        .withColumn("merge", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy("merge")
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {_MAX_TRACKED_ITEMS})").alias(
                "sketch"
            ),
            F.count("*").alias("lines"),
        )
    )
    # Without a grouping key, Spark fails on the empty sketch of a task that has no rows.
    merged_sketch = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_ITEMS})").alias("sketch"),
        F.sum("lines").alias("all_lines"),
    )
    estimates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    item_counts = merged_sketch.select(
        estimates.alias("item", "line_count"), "all_lines"
    )
    return item_counts.filter(
        F.col("line_count") >= _MIN_FREQUENT_SHARE * F.col("all_lines")
    )
