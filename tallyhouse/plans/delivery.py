"""Food delivery pipeline: initialise tables, apply new orders and payments, and build reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.food import orders, payments, preferences, statuses, users
from tallyhouse.food.books import Books
from tallyhouse.sources.namespace import Namespace, Table
from tallyhouse.sources.tables import read_table

CITY_OVERVIEW = Table(
    "report_city_overview",
    """city_id bigint, order_count bigint, paid_orders bigint, unpaid_orders bigint,
    sales_sum decimal(24,2), max_payment decimal(14,2), min_payment decimal(14,2)""",
)


def run(namespace: Namespace, data_dir: str, today: date) -> DataFrame:
    """Update the stored tables from ``data_dir``, and return the published city overview.

    Each stage is atomic and idempotent, so the job is safe to rerun after a failure.
    """

    def read_raw(name: str) -> DataFrame:
        return read_table(namespace.spark, data_dir, name)

    users.migrate(namespace, read_raw("app_users"))
    orders.ensure_tables(namespace, read_raw("food_orders"))
    payments.open_tables(namespace, read_raw("order_statuses"))
    orders.add_orders(namespace, read_raw("write_calls"))
    payments.add_payments(namespace, read_raw("write_calls"))

    books = Books(namespace.spark, data_dir, namespace)
    reports = {
        "status_latest": statuses.latest_status(books.orders, books.statuses),
        "unpaid_status_rows": statuses.unpaid_status_rows(books.orders, books.statuses),
        "unpaid_orders": statuses.unpaid_orders(books.orders, books.statuses),
        "payment_range": payments.get_range_per_city(books.payments, books.orders),
        "user_order_count": orders.count_orders_per_user(books.orders),
        "sales_ledger": books.sales_ledger,
    }
    sources = preferences.Sources(
        namespace.read(users.USERS), books.orders, read_raw("dishes")
    )
    namespace.publish(
        *(Table(f"report_{name}").replace(df) for name, df in reports.items()),
        preferences.PREFERENCES.replace(preferences.summarise(sources, today)),
        CITY_OVERVIEW.replace(build_city_overview(books)),
    )
    return namespace.read(CITY_OVERVIEW)


def build_city_overview(books: Books) -> DataFrame:
    """Aggregate total, paid and unpaid order counts, sales, and min and max payments per city."""
    status_flags = books.statuses.groupBy("order_id").agg(
        statuses.ever_paid().alias("is_paid"),
        (F.max("status_id") < statuses.PAID).alias("is_stuck"),
    )
    return (
        books.orders.join(status_flags, "order_id", "left")
        .join(payments.get_range_per_order(books.payments), "order_id", "left")
        .groupBy("city_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if("is_paid").alias("paid_orders"),
            F.count_if("is_stuck").alias("unpaid_orders"),
            F.sum("final_cost").alias("sales_sum"),
            F.max("high").alias("max_payment"),
            F.min("low").alias("min_payment"),
        )
    )
