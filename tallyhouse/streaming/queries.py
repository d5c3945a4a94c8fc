"""Entry points that read a raw table as a stream and return the table that it maintains.

Each processes the available files and stops, or keeps running with ``every`` as its trigger
interval. Rerunning on the same ``store`` resumes from the checkpoint and processes only new files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cafes.books import StoredCafeSource
from tallyhouse.cafes.reports import yearly_change
from tallyhouse.food import payments, site_log, visitors
from tallyhouse.sources.namespace import Namespace
from tallyhouse.sources.tables import EXTRACT_DATE, read_table, stream_table
from tallyhouse.staff.tables import ENTRY_OUTCOMES
from tallyhouse.streaming import cafes, food, staff


def log_work(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Validate incoming timesheet entries against the project table."""
    namespace = Namespace(spark, store)
    calls = stream_table(spark, data_dir, "write_calls")
    projects = read_table(spark, data_dir, "projects")
    staff.validate_entries(namespace, calls, projects, every).awaitTermination()
    return namespace.read(ENTRY_OUTCOMES)


def rate_history(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append a history row for every employee insert or update as it arrives."""
    namespace = Namespace(spark, store)
    calls = stream_table(spark, data_dir, "write_calls")
    staff.record_saved_rates(namespace, calls, every).awaitTermination()
    return namespace.read(staff.SAVED_RATES)


def update_rates(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain current rates from percentage changes that may be late or duplicated."""
    namespace = Namespace(spark, store)
    calls = stream_table(spark, data_dir, "write_calls")
    employees = read_table(spark, data_dir, "employees")
    staff.track_rates(namespace, calls, employees, every).awaitTermination()
    return staff.get_current_rates(namespace)


def add_payments(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Record payments as they arrive, writing the status and the payment exactly once."""
    namespace = Namespace(spark, store)
    calls = stream_table(spark, data_dir, "write_calls")
    payments.open_tables(namespace, read_table(spark, data_dir, "order_statuses"))
    food.record_payments(namespace, calls, every).awaitTermination()
    added_payments = payments.read_added_payments(namespace)
    return added_payments.select("call_id", *added_payments.drop("call_id").columns)


def order_status(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of each order's current status and paid flag."""
    namespace = Namespace(spark, store)
    status_log = stream_table(spark, data_dir, "order_statuses")
    food.track_statuses(namespace, status_log, every).awaitTermination()
    return namespace.read(food.CURRENT_STATUS).drop("shelf")


def city_sales(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily sales totals per city."""
    namespace = Namespace(spark, store)
    orders = stream_table(spark, data_dir, "food_orders")
    food.track_city_sales(namespace, orders, every).awaitTermination()
    return namespace.read(food.CITY_SALES)


def log_ingest(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest deduplicated site events into the quarterly log and return daily traffic counts."""
    namespace = Namespace(spark, store)
    logs = stream_table(spark, data_dir, "user_logs")
    food.ingest_log(namespace, logs, every).awaitTermination()
    return site_log.aggregate_daily_traffic(namespace.read(site_log.LOG))


def visitor_lookup(
    spark: SparkSession,
    data_dir: str,
    today: date = EXTRACT_DATE,
    store: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the by-visitor log and return all events of visitors seen since midnight.

    Each batch is committed atomically to the quarterly log and its by-visitor copy. While the
    stream runs, ``food visitor-events`` on the same store sees every committed batch.
    """
    namespace = Namespace(spark, store)
    logs = stream_table(spark, data_dir, "user_logs")
    food.ingest_log(namespace, logs, every, by_visitor=True).awaitTermination()
    recent_events = site_log.filter_since_midnight(
        site_log.read_quarters(namespace, F.lit(today)), today
    )
    return visitors.sequence_visitor_events(
        site_log.LOG_BY_VISITOR.matching(namespace, recent_events)
    )


def cafe_reports(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the café tables as daily reports arrive, and return each café's yearly change.

    While the stream runs, the café reports on the same store see every committed batch.
    """
    namespace = Namespace(spark, store)
    daily_reports = stream_table(spark, data_dir, "cafe_reports")
    cafes.ingest_reports(namespace, daily_reports, every).awaitTermination()
    source = StoredCafeSource(namespace)
    return yearly_change(source.cafes(), source.check_totals(), source.key)
