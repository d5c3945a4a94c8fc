"""Period close pipeline: apply staff write calls, publish tables atomically, and run payroll."""

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.session import run_concurrently
from tallyhouse.sources.namespace import Namespace, Table
from tallyhouse.staff import payroll, rates, timesheets
from tallyhouse.staff.tables import EMPLOYEES, WORK_LOGS


def run(
    namespace: Namespace, write_calls: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Apply all pending staff write calls, then publish and return the payroll for a period.

    Rate calls and timesheet calls never read each other's tables, so the two groups are replayed
    concurrently. Employees, history, projects and logs are published in one atomic commit, so a
    rerun after a failure repeats either all of that work or none of it.
    """
    rate_writes, timesheet_writes = run_concurrently(
        namespace.spark,
        lambda replay_writes: replay_writes(namespace, write_calls),
        [rates.replay_writes, timesheets.replay_writes],
    )
    namespace.publish(*rate_writes, *timesheet_writes)

    payroll_table = Table(f"payroll_{first_day:%Y%m%d}_{last_day:%Y%m%d}")
    pay = payroll.payroll(
        namespace.read(WORK_LOGS), namespace.read(EMPLOYEES), first_day, last_day
    )
    namespace.publish(payroll_table.replace(pay))
    return namespace.read(payroll_table)
