"""Queries on dishes, price lists and partners, using raw tables or the orders in ``store``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.food import orders, prices
from tallyhouse.food.books import Books
from tallyhouse.functions.dates import start_of_day
from tallyhouse.functions.identifiers import deterministic_uuid
from tallyhouse.operators.changes import snapshot_diff
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.operators.ranking import get_top_n_per_group
from tallyhouse.sources.namespace import Namespace, Table
from tallyhouse.sources.tables import EXTRACT_DATE, read_table

DISH_PRICES = Table(
    "dish_prices",
    "dish_id string, price decimal(14,2), date_begin timestamp_ntz, date_end timestamp_ntz",
)

_YEAR_BEFORE = EXTRACT_DATE.replace(year=EXTRACT_DATE.year - 1)


def price_table(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the typed dish price table, creating it from the nested price entries if absent."""
    namespace = Namespace(spark, store)
    namespace.create(
        rows={DISH_PRICES: prices.explode_price_entries(_dishes(spark, data_dir))}
    )
    return namespace.read(DISH_PRICES)


def price_list(
    spark: SparkSession, data_dir: str, day: date = EXTRACT_DATE
) -> DataFrame:
    """Return the price of each dish available on the given day."""
    price = prices.price_on(F.col("prices"), F.lit(day)).alias("price")
    return _dishes(spark, data_dir).select("dish_id", price).dropna()


def price_changes(
    spark: SparkSession,
    data_dir: str,
    earlier: date = _YEAR_BEFORE,
    later: date = EXTRACT_DATE,
) -> DataFrame:
    """Compare the price lists of two days; a null price means the dish was unavailable."""
    snapshots = (price_list(spark, data_dir, day) for day in (earlier, later))
    changes = snapshot_diff(*snapshots, key=["dish_id"]).select(
        "dish_id", "old.price", "new.price"
    )
    return changes.toDF("dish_id", "old_price", "new_price")


def partner_price_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's all-time price range and first and last price change times."""
    return (
        prices.explode_price_entries(_dishes(spark, data_dir))
        .groupBy("partner_id")
        .agg(
            F.min("price").alias("lowest_price"),
            F.max("price").alias("highest_price"),
            F.min("date_begin").alias("first_change"),
            F.max("date_begin").alias("last_change"),
        )
    )


def chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the partner chain dimension, deriving stable UUIDs from names as chains have no id."""
    chain_counts = (
        _dishes(spark, data_dir)
        .filter(F.col("partner_chain").isNotNull())
        .groupBy("partner_chain")
        .agg(
            F.count_distinct("partner_id").alias("partners"),
            F.count("*").alias("dishes"),
        )
    )
    return chain_counts.select(
        deterministic_uuid("chain", F.col("partner_chain")).alias("chain_uuid"), "*"
    )


def keyed_order_lines(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Explode nested order lines into rows with consecutive surrogate keys."""
    exploded_items = F.posexplode("order_items").alias("position", "line")
    lines = Books.at(spark, data_dir, store).orders.select("order_id", exploded_items)
    sort_keys = ["order_id", "position"]
    return add_row_numbers(lines.select(*sort_keys, "line.*"), "line_id", sort_keys)


def monthly_demand(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Sum the ordered quantity of each item per month."""
    month = F.trunc(F.col("order_dt").cast("date"), "month")
    orders_with_month = Books.at(spark, data_dir, store).orders.withColumn(
        "order_month", month
    )
    return _sum_quantities(orders_with_month, "order_month")


def city_favourites(
    spark: SparkSession, data_dir: str, places: int = 3, store: str | None = None
) -> DataFrame:
    """List the most ordered items in each city."""
    quantities = _sum_quantities(Books.at(spark, data_dir, store).orders, "city_id")
    sort_keys = [F.col("quantity").desc_nulls_last(), "dish_id"]
    return get_top_n_per_group(quantities, ["city_id"], sort_keys, places)


def unordered_dishes(
    spark: SparkSession,
    data_dir: str,
    since: date = _YEAR_BEFORE,
    store: str | None = None,
) -> DataFrame:
    """List the dishes with no orders since the given day, as candidates for delisting."""
    dishes = _dishes(spark, data_dir).select("dish_id", "dish_name", "partner_id")
    orders_df = Books.at(spark, data_dir, store).orders
    recent_orders = orders_df.filter(F.col("order_dt") >= start_of_day(F.lit(since)))
    return dishes.join(_sum_quantities(recent_orders), "dish_id", "left_anti")


def demand_by_partner_type(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Sum the ordered quantity by city name and partner type."""
    partner_types = _dishes(spark, data_dir).select("dish_id", "partner_type")
    total_quantity = F.sum("quantity").alias("quantity")
    return (
        _sum_quantities(Books.at(spark, data_dir, store).orders, "city_id")
        .join(partner_types, "dish_id")
        .groupBy("city_id", "partner_type")
        .agg(total_quantity)
        .join(
            orders.get_distinct_cities(read_table(spark, data_dir, "districts")),
            "city_id",
        )
        .groupBy("city_name", "partner_type")
        .agg(total_quantity)
    )


def partner_league(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Rank all partners with orders by the quantity they sold."""
    dish_partners = _dishes(spark, data_dir).select("dish_id", "partner_id").dropna()
    partner_totals = (
        _sum_quantities(Books.at(spark, data_dir, store).orders)
        .join(dish_partners, "dish_id")
        .groupBy("partner_id")
        .agg(F.sum("quantity").alias("quantity"))
    )
    return add_row_numbers(
        partner_totals, "place", [F.col("quantity").desc_nulls_last(), "partner_id"]
    )


def _dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dishes")


def _sum_quantities(orders_df: DataFrame, *group_by: str) -> DataFrame:
    """Pre-aggregate quantities by group and ``dish_id`` so popular dishes do not skew joins."""
    lines = orders.explode_order_lines(orders_df, *group_by).filter(
        F.col("item").isNotNull()
    )
    dish_id = F.col("item").alias("dish_id")
    return lines.groupBy(*group_by, dish_id).agg(F.sum("quantity").alias("quantity"))
