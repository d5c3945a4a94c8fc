"""Analytical queries on employees, projects and hours, over raw data or the current ``store``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import rounded_mean
from tallyhouse.operators.joins import lookup
from tallyhouse.staff import payroll, routines, timesheets
from tallyhouse.staff.tables import EMPLOYEES, PROJECTS, WORK_LOGS, read_current


def rate_list(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """List employees by rate in descending order, nulls first."""
    sort_order = (
        F.col("rate").desc_nulls_first(),
        F.col("full_name").asc_nulls_last(),
        "employee_id",
    )
    return (
        _read_employees(spark, data_dir, store)
        .drop("email", "step")
        .orderBy(*sort_order)
    )


def below_mean_rates(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """List employees with a below-mean rate, which indexation favours, and their shortfall."""
    employees = _read_employees(spark, data_dir, store)
    mean_rate = employees.select(rounded_mean(F.col("rate")).cast("bigint")).scalar()
    shortfalls = employees.select(
        "employee_id", "rate", (mean_rate - F.col("rate")).alias("shortfall")
    )
    return shortfalls.filter(F.col("shortfall") > 0)


def rates_after_raise(
    spark: SparkSession, data_dir: str, percent: int = 3, store: str | None = None
) -> DataFrame:
    """Calculate each rate after a uniform raise, using the ``scale_by_percent`` SQL function."""
    employees = _read_employees(spark, data_dir, store)
    spark.sql(routines.SCALE_BY_PERCENT)
    raised_rate = F.call_function("scale_by_percent", F.col("rate"), F.lit(percent))
    return employees.select("employee_id", "rate", raised_rate.alias("raised_rate"))


def mailing_list(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Format each employee with an email as a ``Name <address>`` pay slip recipient."""
    with_email = _read_employees(spark, data_dir, store).filter(
        F.col("email").isNotNull()
    )
    recipient = F.concat_ws(" ", "full_name", F.concat(F.lit("<"), "email", F.lit(">")))
    return with_email.select("employee_id", recipient.alias("recipient"))


def mail_domains(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count employees per email domain, to detect pay slips that would go to external addresses."""
    domain = F.split_part("email", F.lit("@"), F.lit(2)).alias("domain")
    employees = _read_employees(spark, data_dir, store)
    return employees.groupBy(domain).agg(F.count("*").alias("employees"))


def working_spans(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each employee's first and last work date; both are null if there are no entries."""
    logs, employees = read_current(spark, data_dir, store, WORK_LOGS, EMPLOYEES)
    date_ranges = logs.groupBy("employee_id").agg(
        F.min("work_date").alias("first_day"), F.max("work_date").alias("last_day")
    )
    return employees.select("employee_id", "full_name").join(
        date_ranges, "employee_id", "left"
    )


def unpaid_hours(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Sum each employee's unpaid hours across all dates, split into payable and pending review."""
    hours = F.col("work_hours")
    needs_review = F.col("required_review")
    unpaid = _read_work_logs(spark, data_dir, store).filter(~F.col("is_paid"))
    return unpaid.groupBy("employee_id").agg(
        F.sum(F.when(~needs_review, hours)).alias("payable_hours"),
        F.sum(F.when(needs_review, hours)).alias("held_hours"),
    )


def monthly_overtime(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each month's worker count, number of workers with overtime and overtime hours."""
    employee_overtime = (
        _read_work_logs(spark, data_dir, store)
        .dropna(subset=["employee_id", "work_date"])
        .groupBy(F.trunc("work_date", "month").alias("work_month"), "employee_id")
        .agg(
            F.greatest(F.sum("work_hours") - payroll.NORMAL_HOURS, F.lit(0)).alias(
                "extra"
            )
        )
    )
    return employee_overtime.groupBy("work_month").agg(
        F.count("*").alias("workers"),
        F.count_if(F.col("extra") > 0).alias("workers_over"),
        F.sum("extra").alias("overtime_hours"),
    )


def project_budgets(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compare each project's estimated and logged hours, and compute its cost at current rates."""
    logs, employees, projects = read_current(
        spark, data_dir, store, WORK_LOGS, EMPLOYEES, PROJECTS
    )
    rates = employees.select("employee_id", "rate")
    project_totals = (
        lookup(timesheets.sum_hours_per_worker(logs), rates, "employee_id", "left")
        .groupBy("project_id")
        .agg(
            F.sum("hours").alias("hours"),
            F.sum(F.col("hours") * F.col("rate")).alias("cost"),
        )
    )
    hours_left = F.col("estimated_time") - F.coalesce("hours", F.lit(0))
    return projects.join(project_totals, "project_id", "left").withColumn(
        "hours_left", hours_left
    )


def _read_work_logs(spark: SparkSession, data_dir: str, store: str | None) -> DataFrame:
    return read_current(spark, data_dir, store, WORK_LOGS)[0]


def _read_employees(spark: SparkSession, data_dir: str, store: str | None) -> DataFrame:
    return read_current(spark, data_dir, store, EMPLOYEES)[0]
