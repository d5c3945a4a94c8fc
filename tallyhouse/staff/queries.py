"""Entry points for staff queries, each reading a directory of raw tables.

Queries that modify tables write to copies in the namespace at ``store``, by default a new temporary
directory. Reruns against the same store apply only new calls. Reports and previews given a
``store`` read its tables, so they reflect everything published there.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.changes import select_new_rows
from tallyhouse.operators.joins import materialise_with_stats
from tallyhouse.plans import period_close as period_close_job
from tallyhouse.plans import timesheet_cycle as timesheet_cycle_job
from tallyhouse.sources.calls import HANDLED_CALLS
from tallyhouse.sources.namespace import Namespace, read_current_tables
from tallyhouse.sources.tables import EXTRACT_DATE, read_table
from tallyhouse.staff import (
    arguments,
    preview,
    rate_periods,
    rates,
    routines,
    tables,
    timesheets,
)
from tallyhouse.staff import payroll as pay


def update_rates(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Apply batches of percentage changes to hourly rates in order, enforcing the rate floor."""
    namespace = _open_rate_namespace(spark, data_dir, store)
    namespace.publish(
        *rates.build_update_writes(namespace, _read_calls(spark, data_dir))
    )
    old_rates = read_table(spark, data_dir, "employees").select("employee_id", "rate")
    return (
        old_rates.join(
            namespace.read(tables.EMPLOYEES).select("employee_id", "rate"),
            "employee_id",
        )
        .toDF("employee_id", "old_rate", "new_rate")
        .join(
            rates.count_changes(namespace, arguments.UPDATE_RATES),
            "employee_id",
            "left",
        )
        .fillna({"changes": 0})
    )


def rate_history(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Update the rate history: one initial row per employee and one row per percentage change."""
    namespace = _open_rate_namespace(spark, data_dir, store)
    namespace.publish(
        *rates.build_update_writes(namespace, _read_calls(spark, data_dir))
    )
    return namespace.read(tables.RATE_HISTORY).drop("call_id", "call_name")


def seed_history(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Seed the rate history with one initial row per employee."""
    namespace = _open_rate_namespace(spark, data_dir, store)
    return namespace.read(tables.RATE_HISTORY).drop("call_id", "call_name")


def rate_replay(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Replay percentage changes and company-wide indexations together."""
    namespace = _open_rate_namespace(spark, data_dir, store)
    namespace.publish(
        *rates.build_update_and_indexation_writes(
            namespace, _read_calls(spark, data_dir)
        )
    )
    employees = namespace.read(tables.EMPLOYEES)
    return employees.select("employee_id", "rate", F.col("step").alias("changes"))


def index_salaries(
    spark: SparkSession,
    data_dir: str,
    percent: int = 2,
    today: date = EXTRACT_DATE,
    run_id: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Raise all rates by ``percent``, plus two percentage points for rates below the mean.

    Idempotent per ``run_id``, which defaults to the ISO date of ``today``.
    """
    namespace = _open_rate_namespace(spark, data_dir, store)
    run_id = run_id or today.isoformat()
    rates.index_salaries(namespace, percent, run_id, today)
    indexed_rates = namespace.read(tables.INDEXATIONS).filter(F.col("run_id") == run_id)
    old_rate = F.col("old_rate").cast("int")
    new_rate = F.col("rate").alias("new_rate")
    return indexed_rates.select("employee_id", old_rate, "raise_percent", new_rate)


def save_employees(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert new hires and edits, and label each employee as inserted, updated or kept."""
    namespace = _open_rate_namespace(spark, data_dir, store)
    namespace.publish(*rates.build_save_writes(namespace, _read_calls(spark, data_dir)))
    raw_employees = read_table(spark, data_dir, "employees")
    existing_ids = raw_employees.select("employee_id", F.lit(True).alias("known"))
    origin = (
        F.when(F.col("known").isNull(), "inserted")
        .when(F.col("changes") > 0, "updated")
        .otherwise("kept")
    )
    return (
        namespace.read(tables.EMPLOYEES)
        .join(existing_ids, "employee_id", "left")
        .join(
            rates.count_changes(namespace, arguments.SAVE_EMPLOYEE),
            "employee_id",
            "left",
        )
        .withColumns({"rate": F.col("rate").cast("int"), "origin": origin})
        .drop("step", "known", "changes")
    )


def change_preview(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Preview pending employee edits as before and after values, without writing them."""
    state, pending_calls = _read_state_and_pending_calls(spark, data_dir, store)
    return rates.preview_saves(state.employees.drop("step"), pending_calls)


def call_preview(
    spark: SparkSession,
    data_dir: str,
    full_rows: bool = False,
    store: str | None = None,
) -> DataFrame:
    """Dry-run each pending call in isolation, showing values or ``full_rows`` before and after."""
    preview_fn = preview.row_changes if full_rows else preview.value_changes
    return preview_fn(*_read_state_and_pending_calls(spark, data_dir, store))


def log_work(
    spark: SparkSession,
    data_dir: str,
    review_stale: bool = False,
    store: str | None = None,
) -> DataFrame:
    """Validate timesheet entries, flag those that need review and append the accepted ones."""
    namespace = _open_timesheet_namespace(spark, data_dir, store)
    namespace.publish(
        *timesheets.build_entry_writes(
            namespace, _read_calls(spark, data_dir), review_stale
        )
    )
    return namespace.read(tables.ENTRY_OUTCOMES)


def close_projects(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Close projects and distribute 75% of their unused hours as bonus entries."""
    namespace = _open_timesheet_namespace(spark, data_dir, store)
    namespace.publish(
        *timesheets.build_closing_writes(namespace, _read_calls(spark, data_dir))
    )
    return timesheets.build_closing_report(namespace)


def timesheet_replay(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Replay entries and project closings in order, so each call sees earlier calls' effects."""
    namespace = _open_timesheet_namespace(spark, data_dir, store)
    namespace.publish(
        *timesheets.replay_writes(namespace, _read_calls(spark, data_dir))
    )
    return timesheets.build_project_report(namespace)


def period_close(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 1, 31),
    store: str | None = None,
) -> DataFrame:
    """Apply all five staff call types, publish the tables together and run the payroll."""
    namespace = _open_timesheet_namespace(spark, data_dir, store)
    rates.initialise_tables(namespace, read_table(spark, data_dir, "employees"))
    return period_close_job.run(
        namespace, _read_calls(spark, data_dir), first_day, last_day
    )


def payroll(
    spark: SparkSession,
    data_dir: str,
    first_day: date = pay.FIRST_DAY,
    last_day: date = pay.LAST_DAY,
    overtime_premium: Decimal = pay.OVERTIME_MULTIPLIER,
    store: str | None = None,
) -> DataFrame:
    """Compute pay for a period from unpaid, unflagged hours, including overtime."""
    logs, employees = _read_logs_and_employees(spark, data_dir, store)
    return pay.payroll(logs, employees, first_day, last_day, overtime_premium)


def mark_paid(
    spark: SparkSession,
    data_dir: str,
    first_day: date = pay.FIRST_DAY,
    last_day: date = pay.LAST_DAY,
    store: str | None = None,
) -> DataFrame:
    """Store a period's pay slips and mark their entries as paid to prevent duplicate payment."""
    namespace = _open_timesheet_namespace(spark, data_dir, store)
    rates.initialise_tables(namespace, read_table(spark, data_dir, "employees"))
    namespace.publish(*pay.build_payout_writes(namespace, first_day, last_day))
    return namespace.read(tables.WORK_LOGS).drop("call_id", "is_bonus")


def archive_paid(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Append unarchived paid entries to the archive and return the full archive."""
    namespace = Namespace(spark, store)
    pay.archive_paid(namespace, read_table(spark, data_dir, "work_logs"))
    return namespace.read(tables.PAID_ARCHIVE)


def timesheet_cycle(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 12, 1),
    last_day: date = date(2023, 12, 31),
    store: str | None = None,
) -> DataFrame:
    """Log new entries, run a period's payroll, archive paid entries and report hours by state."""
    return timesheet_cycle_job.run(
        Namespace(spark, store), data_dir, first_day, last_day
    )


def historic_cost(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute each project's cost using the rates effective on each work date.

    New rate changes and entries are applied first. The rate validity periods are published
    together with the costs.
    """
    namespace = _open_timesheet_namespace(spark, data_dir, store)
    write_calls = _read_calls(spark, data_dir)
    rates.initialise_tables(namespace, read_table(spark, data_dir, "employees"))
    rate_writes = rates.build_update_writes(namespace, write_calls)
    namespace.publish(
        *rate_writes, *timesheets.build_entry_writes(namespace, write_calls)
    )
    periods = materialise_with_stats(
        rate_periods.build_from_history(namespace.read(tables.RATE_HISTORY))
    )
    costs = rate_periods.project_costs(namespace.read(tables.WORK_LOGS), periods)
    namespace.publish(
        tables.RATE_PERIODS.replace(periods), tables.PROJECT_COSTS.replace(costs)
    )
    return namespace.read(tables.PROJECT_COSTS)


def rates_on(
    spark: SparkSession,
    data_dir: str,
    day: date = EXTRACT_DATE,
    store: str | None = None,
) -> DataFrame:
    """Return each employee's rate and validity period as of ``day``; null if not yet employed."""
    raw_employees = read_table(spark, data_dir, "employees")
    employees, history = read_current_tables(
        spark,
        store,
        (tables.EMPLOYEES, raw_employees),
        (tables.RATE_HISTORY, rates.build_initial_history(raw_employees)),
    )
    effective_rates = rate_periods.get_rates_as_of(
        rate_periods.build_from_history(history), F.lit(day)
    )
    return employees.select("employee_id").join(effective_rates, "employee_id", "left")


def project_workers(
    spark: SparkSession,
    data_dir: str,
    project_id: str | None = None,
    most_hours: bool = False,
    store: str | None = None,
) -> DataFrame:
    """Rank workers by hours, then entry count, and return three for one project or for each."""
    logs, employees = _read_logs_and_employees(spark, data_dir, store)
    return pay.project_workers(logs, employees, project_id, most_hours=most_hours)


def cost_of_raise(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2023, 9, 1),
    last_month: date = date(2023, 12, 1),
    percent: int = 3,
    store: str | None = None,
) -> DataFrame:
    """Register the SQL routines and use them to compute the monthly cost of a raise."""
    routines.register(*_read_logs_and_employees(spark, data_dir, store))
    return routines.compute_raise_cost(spark, first_month, last_month, percent)


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "write_calls")


def _read_logs_and_employees(
    spark: SparkSession, data_dir: str, store: str | None
) -> list[DataFrame]:
    return tables.read_current(
        spark, data_dir, store, tables.WORK_LOGS, tables.EMPLOYEES
    )


def _read_state_and_pending_calls(
    spark: SparkSession, data_dir: str, store: str | None
) -> tuple[preview.StaffState, DataFrame]:
    state_tables = (tables.EMPLOYEES, tables.PROJECTS, tables.WORK_LOGS)
    write_calls = _read_calls(spark, data_dir)
    table_fallbacks = [
        (table, read_table(spark, data_dir, table.name)) for table in state_tables
    ]
    *state, handled_calls = read_current_tables(
        spark, store, *table_fallbacks, (HANDLED_CALLS, write_calls.limit(0))
    )
    return preview.StaffState(*state), select_new_rows(
        write_calls, handled_calls, "call_id"
    )


def _open_rate_namespace(
    spark: SparkSession, data_dir: str, store: str | None
) -> Namespace:
    namespace = Namespace(spark, store)
    rates.initialise_tables(namespace, read_table(spark, data_dir, "employees"))
    return namespace


def _open_timesheet_namespace(
    spark: SparkSession, data_dir: str, store: str | None
) -> Namespace:
    namespace = Namespace(spark, store)
    projects, logs = (
        read_table(spark, data_dir, name) for name in ("projects", "work_logs")
    )
    timesheets.open_tables(namespace, projects, logs)
    return namespace
