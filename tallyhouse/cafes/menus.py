"""Queries over menus, which are nested JSON objects (category, dish, price) with dynamic keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import strict_json, verbatim_json
from tallyhouse.operators.ranking import filter_max_rows, get_top_n_per_group

PIZZERIA = "pizzeria"
# Menu category key for pizzas.
PIZZA = "Пицца"


def menu_problems(restaurants: DataFrame) -> DataFrame:
    """Return the cafés whose menu is missing or not valid JSON, with that ``problem``."""
    menu = F.col("menu")
    problem = (
        F.when(menu.isNull(), "missing").otherwise("not valid JSON").alias("problem")
    )
    # The JSON document "null" is valid, although it parses to SQL NULL.
    is_valid_json = strict_json.parse(menu, "string").isNotNull() | F.trim(
        menu
    ).eqNullSafe("null")
    return restaurants.filter(~is_valid_json).select("cafe_name", problem)


def dishes(restaurants: DataFrame) -> DataFrame:
    """Flatten menus to one row per ``cafe_name``, ``category`` and ``dish``, with ``price_text``.

    The price is the value of a JSON string or the verbatim text of a number, and otherwise null.
    Invalid menus and categories that are not JSON objects produce no rows.
    """
    menu_entries = verbatim_json.object_members(verbatim_json.parse(F.col("menu")))
    categories = restaurants.select(
        "cafe_name", F.inline(menu_entries).alias("category", "offer")
    )
    dish_entries = verbatim_json.object_members(F.col("offer"))
    exploded = categories.select(
        "cafe_name", "category", F.inline(dish_entries).alias("dish", "price")
    )
    return exploded.withColumn(
        "price_text", verbatim_json.scalar_text(F.col("price"))
    ).drop("price")


def largest_menu(
    restaurants: DataFrame, cafe_type: str = PIZZERIA, category: str = PIZZA
) -> DataFrame:
    """Return the cafés of ``cafe_type`` with the most dishes in ``category``, including ties."""
    menu_items = _filter_dishes(restaurants, cafe_type, category)
    return filter_max_rows(
        menu_items.groupBy("cafe_name").agg(F.count("*").alias("pizzas")), "pizzas"
    )


def priciest_dish(
    restaurants: DataFrame,
    cafe_type: str = PIZZERIA,
    category: str = PIZZA,
    numeric: bool = False,
) -> DataFrame:
    """Return the highest-priced dish in ``category`` for each café of ``cafe_type``.

    Prices sort lexicographically with nulls first, so 900 ranks above 1000. With ``numeric`` they
    sort as numbers, with null and non-numeric prices last. Ties are broken by dish name, ascending.
    """
    price_text = F.col("price_text")
    price_order = (
        price_text.try_cast("double").desc_nulls_last()
        if numeric
        else price_text.desc_nulls_first()
    )
    menu_items = _filter_dishes(restaurants, cafe_type, category)
    return get_top_n_per_group(
        menu_items, ["cafe_name"], [price_order, "dish"], 1
    ).drop("place")


def _filter_dishes(restaurants: DataFrame, cafe_type: str, category: str) -> DataFrame:
    matching_cafes = restaurants.filter(F.col("cafe_type") == cafe_type)
    return dishes(matching_cafes).filter(F.col("category") == category)
