"""Payroll calculation, work log archiving, status summaries and per-project worker rankings.

Hours are aggregated per employee before any join. Entries with a missing or unknown employee are
grouped under a null ``employee_id``.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.changes import update_rows
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import get_top_n_per_group
from tallyhouse.sources.namespace import Namespace, Write
from tallyhouse.staff.tables import EMPLOYEES, PAID_ARCHIVE, PAY_SLIPS, WORK_LOGS

# Hours above NORMAL_HOURS earn OVERTIME_MULTIPLIER times the rate in addition to regular pay.
NORMAL_HOURS = 160
OVERTIME_MULTIPLIER = Decimal("1.25")
MAX_LISTED_WORKERS = 3
# Default pay period for the entry points.
FIRST_DAY = date(2023, 10, 1)
LAST_DAY = date(2023, 11, 1)

# Tracks the loads of the stored work log whose paid entries have all been archived.
_ARCHIVED_LOADS_PROPERTY = f"loads in {PAID_ARCHIVE.name}"


def payroll(
    work_logs: DataFrame,
    employees: DataFrame,
    first_day: date,
    last_day: date,
    overtime_premium: Decimal = OVERTIME_MULTIPLIER,
) -> DataFrame:
    """Calculate pay at current rates for the unpaid, unflagged hours in an inclusive date range."""
    logged_hours = (
        work_logs.filter(_is_due(first_day, last_day))
        .groupBy(F.col("employee_id").alias("logged_id"))
        .agg(F.sum("work_hours").alias("hours"))
    )
    employee_hours = (
        logged_hours.join(employees, F.col("logged_id") == F.col("employee_id"), "left")
        .groupBy("employee_id", "full_name", "rate")
        .agg(F.sum("hours").alias("worked_hours"))
    )
    hours, rate = F.col("worked_hours"), F.col("rate")
    overtime = F.greatest(hours - NORMAL_HOURS, F.lit(0))
    salary = hours * rate + F.round(overtime * rate * overtime_premium).cast("bigint")
    return employee_hours.select(
        "employee_id", "full_name", hours, salary.alias("salary")
    )


def build_payout_writes(
    namespace: Namespace, first_day: date, last_day: date
) -> list[Write]:
    """Build the writes that append a period's pay slips and mark the matching entries as paid.

    An entry stays unpaid if its hours are null or it has no known employee with a rate.
    Only the monthly partitions covering the period are read and rewritten.
    """
    months = WORK_LOGS.periods_between(namespace, F.lit(first_day), F.lit(last_day))
    logs = namespace.read(WORK_LOGS, months)
    employees = namespace.read(EMPLOYEES)
    pay_slips = payroll(logs, employees, first_day, last_day).dropna(subset="salary")
    with_rates = lookup(
        logs, employees.select("employee_id", "rate"), "employee_id", "left"
    )
    has_rate_and_hours = F.col("rate").isNotNull() & F.col("work_hours").isNotNull()
    updated_logs = update_rows(
        with_rates,
        _is_due(first_day, last_day) & has_rate_and_hours,
        {"is_paid": F.lit(True)},
    )
    period_columns = {"first_day": F.lit(first_day), "last_day": F.lit(last_day)}
    return [
        PAY_SLIPS.append(pay_slips.withColumns(period_columns)),
        WORK_LOGS.replace_partitions(updated_logs, months),
    ]


def archive_paid(namespace: Namespace, raw_logs: DataFrame) -> None:
    """Append paid entries that are not yet in the archive.

    Reads the stored work log if it exists, comparing only the monthly partitions that changed since
    the last run. Otherwise falls back to ``raw_logs``.
    """
    namespace.create(PAID_ARCHIVE)
    logs, months = raw_logs, None
    if WORK_LOGS in namespace:
        months = namespace.partitions(
            WORK_LOGS, ignoring=set(namespace.marks.get(_ARCHIVED_LOADS_PROPERTY, ()))
        )
        logs = namespace.read(WORK_LOGS, months)
    unarchived = logs.filter("is_paid").join(
        namespace.read(PAID_ARCHIVE, months), "work_log_id", "left_anti"
    )
    namespace.publish(
        PAID_ARCHIVE.append(unarchived),
        marks={_ARCHIVED_LOADS_PROPERTY: namespace.loads(WORK_LOGS)},
    )


def is_pending_review() -> Column:
    """Return a predicate for entries flagged for review whose ``is_paid`` is false or null."""
    return F.col("required_review") & ~F.col("is_paid").eqNullSafe(True)


def summarise_hours_by_state(work_logs: DataFrame, employees: DataFrame) -> DataFrame:
    """Aggregate entry counts and hours by employee and ``state``.

    The first matching state applies: ``archived`` if paid, ``review`` if flagged, ``payable`` if a
    payout covering its date would pay it, otherwise ``blocked`` by a missing value. Entries created
    by calls are also counted in ``new_entries``.
    """
    is_complete = F.col("work_date").isNotNull() & F.col("work_hours").isNotNull()
    state = (
        F.when(F.col("is_paid"), "archived")
        .when(F.col("required_review"), "review")
        .when(_is_open() & is_complete, "payable")
        .otherwise("blocked")
    )
    state_totals = work_logs.groupBy("employee_id", state.alias("state")).agg(
        F.count("*").alias("entries"),
        F.count("call_id").alias("new_entries"),
        F.coalesce(F.sum("work_hours"), F.lit(0)).alias("hours"),
    )
    with_rates = state_totals.join(
        employees.select("employee_id", "rate"), "employee_id", "left"
    )
    payable_without_rate = (F.col("state") == "payable") & F.col("rate").isNull()
    reclassified = update_rows(
        with_rates, payable_without_rate, {"state": F.lit("blocked")}
    )
    totals = (F.sum(name).alias(name) for name in ("entries", "new_entries", "hours"))
    return reclassified.groupBy("employee_id", "state").agg(*totals)


def project_workers(
    work_logs: DataFrame,
    employees: DataFrame,
    project_id: str | None = None,
    places: int = MAX_LISTED_WORKERS,
    most_hours: bool = False,
) -> DataFrame:
    """Return the top ``places`` workers for one project, or for every project by default.

    Workers are ranked by hours ascending, or descending if ``most_hours`` is set. Ties go to the
    worker with more entries.
    """
    project_col = F.col("project_id")
    logged_hours = (
        work_logs.filter(
            project_col.isNotNull() if project_id is None else project_col == project_id
        )
        .groupBy(project_col, F.col("employee_id").alias("logged_id"))
        .agg(F.sum("work_hours").alias("hours"), F.count("*").alias("entries"))
    )
    employee_names = employees.select(
        F.col("employee_id").alias("logged_id"), "employee_id", "full_name"
    )
    workers = (
        lookup(logged_hours, employee_names, "logged_id", "left")
        .groupBy(project_col, "employee_id", "full_name")
        .agg(F.sum("hours").alias("hours_count"), F.sum("entries").alias("entries"))
    )
    hours = F.col("hours_count")
    sort_order = [
        hours.desc_nulls_last() if most_hours else hours.asc_nulls_last(),
        F.col("entries").desc(),
        F.col("employee_id").asc_nulls_last(),
    ]
    ranked = get_top_n_per_group(workers, ["project_id"], sort_order, places)
    return ranked.select(
        project_col, "place", "employee_id", "full_name", hours, "entries"
    )


def _is_open() -> Column:
    return ~F.col("is_paid") & ~F.col("required_review")


def _is_due(first_day: date, last_day: date) -> Column:
    return _is_open() & F.col("work_date").between(first_day, last_day)
