"""Order lookups by id, time or user, returning each order with the highest status it reached.

If ``store`` contains orders, lookups include all appended rows and prune files that cannot
contain a match. Otherwise they filter the raw tables.
"""

from collections.abc import Sequence
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.food import orders, payments, statuses
from tallyhouse.food.books import Books
from tallyhouse.operators.changes import union_all
from tallyhouse.operators.joins import materialise_with_stats
from tallyhouse.plans.row_counts import count_stored_rows
from tallyhouse.sources import bucketed
from tallyhouse.sources.namespace import Namespace
from tallyhouse.sources.tables import EXTRACT_DATE, read_table

_FOUND = ["order_id", "order_dt", "user_id", "final_cost"]
_LAST_MIDNIGHT = datetime.combine(EXTRACT_DATE, time())


def order_lookups(
    spark: SparkSession,
    data_dir: str,
    order_ids: Sequence[int] = (153,),
    after: datetime = _LAST_MIDNIGHT,
    store: str | None = None,
) -> DataFrame:
    """Append new orders to the store, then run each type of lookup over all orders.

    ``by_id`` matches ``order_ids`` and the highest order id, ``by_time`` matches orders placed
    strictly later than ``after``, and ``by_user`` matches all orders of users who have an
    appended order.
    """
    namespace = Namespace(spark, store)
    orders.ensure_tables(namespace, read_table(spark, data_dir, "food_orders"))
    payments.open_tables(namespace, read_table(spark, data_dir, "order_statuses"))
    orders.add_orders(namespace, read_table(spark, data_dir, "write_calls"))

    books = Books(spark, data_dir, namespace)
    max_order_id = namespace.next_key(orders.ORDERS) - 1
    lookups = {
        "by_id": books.orders_with_ids([*order_ids, max_order_id]),
        "by_time": _get_orders_after(books, after),
        "by_user": orders.ORDERS_BY_USER.matching(
            namespace, orders.read_added_orders(namespace)
        ),
    }
    labelled = (
        df.select(F.lit(name).alias("lookup"), *_FOUND) for name, df in lookups.items()
    )
    return _with_status(books, union_all(labelled))


def orders_by_id(
    spark: SparkSession,
    data_dir: str,
    order_ids: Sequence[int] = (),
    store: str | None = None,
) -> DataFrame:
    """Return the orders with the given ids."""
    books = Books.at(spark, data_dir, store)
    return _with_status(books, books.orders_with_ids(order_ids).select(*_FOUND))


def orders_by_time(
    spark: SparkSession,
    data_dir: str,
    after: datetime = _LAST_MIDNIGHT,
    store: str | None = None,
) -> DataFrame:
    """Return the orders placed strictly after the given timestamp."""
    books = Books.at(spark, data_dir, store)
    return _with_status(books, _get_orders_after(books, after).select(*_FOUND))


def orders_by_user(
    spark: SparkSession,
    data_dir: str,
    user_ids: Sequence[str] = (),
    store: str | None = None,
) -> DataFrame:
    """Return all orders placed by the given users."""
    books = Books.at(spark, data_dir, store)
    return _with_status(books, books.orders_of(user_ids).select(*_FOUND))


def rebucket_orders(spark: SparkSession, store: str, buckets: int = 1024) -> DataFrame:
    """Rebucket orders, statuses and payments as the store grows, and return their row counts."""
    namespace = Namespace(spark, store)
    tables = [
        t
        for t in (orders.ORDERS, payments.STATUSES, payments.PAYMENTS)
        if t in namespace
    ]
    if not tables:
        raise LookupError(f"there are no orders or statuses in {store}")
    bucketed.rebucket(namespace, tables, buckets)
    return count_stored_rows(namespace, tables)


def _get_orders_after(books: Books, after: datetime) -> DataFrame:
    start = F.lit(after.isoformat()).cast("timestamp_ntz")
    return books.orders_from(start).filter(F.col("order_dt") > start)


def _with_status(books: Books, matched_orders: DataFrame) -> DataFrame:
    matched_orders = materialise_with_stats(matched_orders)
    return statuses.with_max_status_id(
        matched_orders, books.statuses_of(matched_orders)
    )
