"""Pre-payroll data quality checks on timesheets and pending calls in a directory of raw tables.

If ``store`` is given, the checks use its work log and exclude calls it has already processed.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_or_today
from tallyhouse.sources import calls
from tallyhouse.sources.namespace import Namespace
from tallyhouse.sources.tables import EXTRACT_DATE, read_table
from tallyhouse.staff import arguments, payroll, rates, tables, timesheets

_ENTRY = ["work_log_id", "employee_id", "project_id", "work_date", "work_hours"]


def column_completeness(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count each project's entries and their non-null employee, date and hours values."""
    columns = "employee_id", "work_date", "work_hours"
    non_null_counts = (F.count(name).alias(f"with_{name}") for name in columns)
    by_project = _read_work_logs(spark, data_dir, store).groupBy("project_id")
    return by_project.agg(F.count("*").alias("entries"), *non_null_counts)


def incomplete_entries(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find entries whose hours cannot be paid because the employee, date or a flag is null."""
    required_columns = ("employee_id", "work_date", "required_review", "is_paid")
    first_missing = F.coalesce(
        *(F.when(F.col(name).isNull(), name) for name in required_columns)
    )
    unpaid = _read_work_logs(spark, data_dir, store).filter(
        ~F.col("is_paid").eqNullSafe(True)
    )
    entries = unpaid.select(*_ENTRY, first_missing.alias("missing"))
    return entries.filter(
        F.col("work_hours").isNotNull() & F.col("missing").isNotNull()
    )


def review_queue(
    spark: SparkSession,
    data_dir: str,
    first_day: date = payroll.FIRST_DAY,
    last_day: date = payroll.LAST_DAY,
    store: str | None = None,
) -> DataFrame:
    """List the unpaid entries in a pay period that are pending review."""
    needs_review = F.col("required_review") & ~F.col("is_paid")
    logs = _read_work_logs(spark, data_dir, store)
    return logs.filter(
        F.col("work_date").between(first_day, last_day) & needs_review
    ).select(*_ENTRY)


def future_entries(
    spark: SparkSession,
    data_dir: str,
    today: date | None = EXTRACT_DATE,
    store: str | None = None,
) -> DataFrame:
    """List future-dated entries; ``today=None`` means the current date."""
    logs = _read_work_logs(spark, data_dir, store)
    return logs.filter(F.col("work_date") > date_or_today(today)).select(*_ENTRY)


def late_entries(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """List entries created more than a week after the work date, with the days overdue."""
    due_date = F.date_add("work_date", timesheets.REVIEW_DAYS)
    days_overdue = F.datediff(F.col("created_at").cast("date"), due_date).alias(
        "days_overdue"
    )
    entries = _read_work_logs(spark, data_dir, store).select(*_ENTRY, days_overdue)
    return entries.filter(F.col("days_overdue") > 0)


def overbooked_days(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find the days on which an employee logged more than 24 hours in total."""
    group_keys = ["employee_id", "work_date"]
    return (
        _read_work_logs(spark, data_dir, store)
        .dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(F.sum("work_hours").alias("hours"), F.count("*").alias("entries"))
        .filter(F.col("hours") > timesheets.MAX_HOURS)
    )


def requested_rate_changes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """List the percentage changes requested by valid calls, without applying them."""
    steps = rates.build_percent_steps(
        _read_pending_calls(spark, data_dir, store, arguments.UPDATE_RATES)
    )
    return steps.select(
        "call_id", "position", "employee_id", F.col("amount").alias("percent")
    )


def repeated_closings(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find projects with more than one distinct ``close_project`` call."""
    return (
        _read_pending_calls(spark, data_dir, store, arguments.CLOSE_PROJECT)
        .groupBy("project_id")
        .agg(F.count("*").alias("calls"), F.min("call_id").alias("first_call"))
        .filter(F.col("project_id").isNotNull() & (F.col("calls") > 1))
    )


def _read_work_logs(spark: SparkSession, data_dir: str, store: str | None) -> DataFrame:
    return tables.read_current(spark, data_dir, store, tables.WORK_LOGS)[0]


def _read_pending_calls(
    spark: SparkSession, data_dir: str, store: str | None, kind: str
) -> DataFrame:
    write_calls = read_table(spark, data_dir, "write_calls")
    if store is not None and calls.HANDLED_CALLS in (
        namespace := Namespace(spark, store)
    ):
        write_calls = calls.get_pending(namespace, write_calls, kind)
    return arguments.read_distinct(write_calls, kind)
