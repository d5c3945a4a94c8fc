"""Table access for the delivery service's reports, backed by raw or currently stored data."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.food.orders import ORDERS, ORDERS_BY_TIME, ORDERS_BY_USER
from tallyhouse.food.payments import (
    PAYMENTS,
    STATUSES,
    get_dated_raw_payments,
    get_dated_stored_payments,
    extract_payments,
)
from tallyhouse.food.site_log import LOG, QUARTER_COLUMNS, read_quarters
from tallyhouse.food.users import USERS, migrated
from tallyhouse.operators.joins import lookup, materialise_with_stats
from tallyhouse.sources.namespace import Namespace
from tallyhouse.sources.tables import read_table


class Books:
    """A snapshot of the tables in ``namespace``, falling back to raw data for missing tables.

    Stored orders, statuses and payments are co-bucketed, so they join without a shuffle. Lookups
    prune stored tables to the relevant buckets or months and apply a plain filter to raw tables.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, namespace: Namespace | None
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._service = namespace
        self._stored = namespace or ()

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str, store: str | None) -> "Books":
        """Open the current release of ``store``, or only the raw tables if ``store`` is None."""
        return cls(spark, data_dir, None if store is None else Namespace(spark, store))

    @cached_property
    def orders(self) -> DataFrame:
        """One row per order, with its nested order lines."""
        if ORDERS in self._stored:
            return ORDERS.read(self._service).drop("call_id")
        return read_table(self._spark, self._data_dir, "food_orders")

    @cached_property
    def statuses(self) -> DataFrame:
        """One row per status change."""
        if STATUSES in self._stored:
            return STATUSES.read(self._service)
        return read_table(self._spark, self._data_dir, "order_statuses")

    @cached_property
    def payments(self) -> DataFrame:
        """One row per payment; raw payments may contain duplicates."""
        if PAYMENTS in self._stored:
            return PAYMENTS.read(self._service)
        return extract_payments(self.statuses)

    @cached_property
    def sales_ledger(self) -> DataFrame:
        """One row per payment, with the order's user and first payment time."""
        ledger = self.dated_payments(self.orders.select("order_id", "user_id"))
        return ledger.select(
            "payment_id", "order_id", "user_id", "sale_dt", "payment_sum"
        )

    @cached_property
    def users(self) -> DataFrame:
        """The users whose ids and birth dates parse successfully."""
        if USERS in self._stored:
            return self._service.read(USERS)
        return migrated(read_table(self._spark, self._data_dir, "app_users"))

    @cached_property
    def events(self) -> DataFrame:
        """The site event log."""
        if LOG in self._stored:
            return self._service.read(LOG).drop(*QUARTER_COLUMNS)
        return read_table(self._spark, self._data_dir, "user_logs")

    def dated_payments(self, *order_details: DataFrame) -> DataFrame:
        """Return deduplicated payments with ``sale_dt``, joined to the given per-order tables."""
        if PAYMENTS in self._stored:
            return get_dated_stored_payments(self._service, *order_details)
        return get_dated_raw_payments(self.statuses, *order_details)

    def recent_events(self, day: Column) -> DataFrame:
        """Return the site log, pruning stored quarters before the one containing a constant day."""
        return read_quarters(self._service, day) if LOG in self._stored else self.events

    def orders_with_ids(self, order_ids: Sequence[int]) -> DataFrame:
        """Look up a small number of orders by id."""
        if ORDERS in self._stored:
            return ORDERS.fetch(self._service, order_ids)
        return self.orders.filter(F.col("order_id").isin(*order_ids))

    def orders_from(self, start: Column, end: Column | None = None) -> DataFrame:
        """Look up the orders in the time range ``[start, end)``; the bounds must be constants."""
        order_time = F.col("order_dt")
        is_in_range = (
            (order_time >= start)
            if end is None
            else (order_time >= start) & (order_time < end)
        )
        if ORDERS in self._stored:
            return ORDERS_BY_TIME.between(self._service, start, end).filter(is_in_range)
        return self.orders.filter(is_in_range)

    def orders_of(self, user_ids: Sequence[str]) -> DataFrame:
        """Look up all orders for a small number of users."""
        if ORDERS in self._stored:
            return ORDERS_BY_USER.fetch(self._service, user_ids)
        return self.orders.filter(F.col("user_id").isin(*user_ids))

    def statuses_of(self, orders: DataFrame) -> DataFrame:
        """Look up the status rows for any number of orders."""
        if STATUSES in self._stored:
            return STATUSES.matching(self._service, orders)
        return lookup(
            self.statuses,
            materialise_with_stats(orders.select("order_id")),
            "order_id",
            "left_semi",
        )
