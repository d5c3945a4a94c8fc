"""Order ingestion, order counts and sales rankings.

Stored orders are bucketed by order id, like their statuses. Two copies without order lines serve
lookups by time and by user. Every append adds sorted files to all three tables in one release.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import strict_json
from tallyhouse.functions.dates import date_or_today, start_of_day
from tallyhouse.functions.identifiers import strict_uuid
from tallyhouse.operators.constraints import Constraints, enforce
from tallyhouse.operators.joins import materialise_with_stats
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.session import materialise
from tallyhouse.sources import calls
from tallyhouse.sources.bucketed import BucketedTable
from tallyhouse.sources.dated import DatePartitionedTable
from tallyhouse.sources.lookup_copy import LookupCopy
from tallyhouse.sources.namespace import Namespace, Reader
from tallyhouse.sources.tables import SCHEMAS

_ORDER_HEADER_SCHEMA = """
    order_id bigint, order_dt timestamp_ntz, user_id string, device_type string, city_id bigint,
    total_cost decimal(14,2), discount decimal(14,2), final_cost decimal(14,2)"""

ORDERS = BucketedTable(
    "orders",
    f"{SCHEMAS['food_orders']}, call_id bigint",
    serial="order_id",
    defaults={"order_items": None, "call_id": None},
    order_by=("order_id",),
    is_even=True,
)
ORDERS_BY_TIME = DatePartitionedTable(
    "orders_by_time", _ORDER_HEADER_SCHEMA, order_by=("order_dt",)
)
ORDERS_BY_USER = LookupCopy(
    "orders_by_user", _ORDER_HEADER_SCHEMA, order_by=("user_id", "order_dt")
)
ORDER_TABLES = (ORDERS, ORDERS_BY_TIME, ORDERS_BY_USER)

_ORDER_ARGUMENTS = {
    "user_id": lambda value: strict_uuid(strict_json.as_text(value)),
    "device_type": strict_json.as_text,
    "city_id": strict_json.as_bigint,
    "total_cost": strict_json.as_money,
    "discount": strict_json.as_money,
    "final_cost": strict_json.as_money,
}


def ensure_tables(namespace: Namespace, orders: DataFrame) -> None:
    """Create and seed missing order tables, replacing any lookup copy built from raw orders."""
    if ORDERS not in namespace:
        namespace.drop(ORDERS_BY_USER)
    namespace.create(*calls.CALL_TABLES, rows=dict.fromkeys(ORDER_TABLES, orders))


def ensure_orders_by_user(
    namespace: Namespace, raw_orders: DataFrame, refresh: bool = False
) -> None:
    """Create ``ORDERS_BY_USER`` from the raw orders if it does not exist.

    If the store has no orders table, ``refresh`` appends the raw orders missing from the copy.
    """
    if ORDERS_BY_USER not in namespace:
        namespace.create(rows={ORDERS_BY_USER: raw_orders})
    elif refresh and ORDERS not in namespace:
        new_orders = raw_orders.join(
            namespace.read(ORDERS_BY_USER), "order_id", "left_anti"
        )
        namespace.publish(
            ORDERS_BY_USER.append(
                materialise_with_stats(ORDERS_BY_USER.conform(new_orders))
            )
        )


def add_orders(namespace: Namespace, write_calls: DataFrame) -> None:
    """Append orders from pending ``add_order`` calls, with consecutive ids in ``call_id`` order."""
    pending_calls = calls.get_pending(namespace, write_calls, "add_order")
    parsed_calls = materialise(calls.parse_arguments(pending_calls, _ORDER_ARGUMENTS))
    first_id = namespace.next_key(ORDERS)
    orders = (
        calls.accepted(parsed_calls)
        .drop("args")
        .withColumnRenamed("called_at", "order_dt")
    )
    orders_with_ids = add_row_numbers(orders, "order_id", ["call_id"], first_id)

    def validate_new_ids(read: Reader) -> None:
        is_new = F.col("order_id").isNull() | (F.col("order_id") >= first_id)
        primary_key = Constraints.primary_key(ORDERS, "order_id")
        enforce([primary_key], lambda table: read(table).filter(is_new))

    appends = (table.append(orders_with_ids) for table in ORDER_TABLES)
    namespace.publish(
        *appends,
        *calls.build_acknowledgement_writes(parsed_calls),
        check=validate_new_ids,
    )


def read_added_orders(namespace: Namespace) -> DataFrame:
    """Return the stored orders created by ``add_order`` calls."""
    return (
        namespace.read(ORDERS)
        .filter(F.col("call_id").isNotNull())
        .drop("order_items", "call_id")
    )


def explode_order_lines(orders: DataFrame, *cols: str) -> DataFrame:
    """Return one row per order line, with ``cols`` and the line's ``item`` and ``quantity``."""
    return orders.select(*cols, F.explode("order_items").alias("line")).select(
        *cols, "line.*"
    )


def get_distinct_cities(districts: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``city_id`` and ``city_name``."""
    return districts.select("city_id", "city_name").distinct()


def get_orders_since_midnight(
    orders: DataFrame, today: date | None = None
) -> DataFrame:
    """Return the ids of orders placed after the start of ``today`` (default: the current date)."""
    return orders.filter(F.col("order_dt") > start_of_day(date_or_today(today))).select(
        "order_id"
    )


def count_orders_per_user(orders: DataFrame) -> DataFrame:
    """Count orders per user, excluding null user ids."""
    orders_with_user = orders.filter(F.col("user_id").isNotNull())
    return orders_with_user.groupBy("user_id").agg(F.count("*").alias("order_count"))


def rank_cities_by_sales(orders: DataFrame, districts: DataFrame) -> DataFrame:
    """Rank city names by total sales, highest first."""
    city_sales = (
        orders.groupBy("city_id")
        .agg(F.sum("final_cost").alias("sales"))
        .join(get_distinct_cities(districts), "city_id")
        .groupBy("city_name")
        .agg(F.sum("sales").cast("decimal(24,2)").alias("sales_sum"))
    )
    # An unpartitioned window is safe here because there is only one row per city.
    window = Window.orderBy(
        F.desc_nulls_first("sales_sum"), F.asc_nulls_last("city_name")
    )
    return city_sales.select(F.row_number().over(window).alias("place"), "*")
