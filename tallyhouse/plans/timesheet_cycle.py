"""Timesheet pipeline: load new entries, run payroll, archive paid logs, and queue reviews."""

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.sources.namespace import Namespace
from tallyhouse.sources.tables import read_table
from tallyhouse.staff import payroll, rates, timesheets
from tallyhouse.staff.tables import EMPLOYEES, REVIEW_QUEUE, WORK_LOGS


def run(
    namespace: Namespace, data_dir: str, first_day: date, last_day: date
) -> DataFrame:
    """Run all stages against one namespace, and return each employee's hours by state.

    Each stage reads the output of the previous one. Stages are atomic and idempotent, so the job
    is safe to rerun after a failure.
    """

    def read_raw(name: str) -> DataFrame:
        return read_table(namespace.spark, data_dir, name)

    timesheets.open_tables(namespace, read_raw("projects"), read_raw("work_logs"))
    rates.initialise_tables(namespace, read_raw("employees"))
    namespace.publish(
        *timesheets.build_entry_writes(namespace, read_raw("write_calls"))
    )
    namespace.publish(*payroll.build_payout_writes(namespace, first_day, last_day))
    payroll.archive_paid(namespace, read_raw("work_logs"))

    logs = namespace.read(WORK_LOGS)
    namespace.publish(REVIEW_QUEUE.replace(logs.filter(payroll.is_pending_review())))
    return payroll.summarise_hours_by_state(logs, namespace.read(EMPLOYEES))
