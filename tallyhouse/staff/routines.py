"""Staff calculations exposed as SQL UDFs. Spark inlines these functions into the query plan."""

from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.changes import union_all
from tallyhouse.staff.payroll import (
    NORMAL_HOURS,
    OVERTIME_MULTIPLIER,
    MAX_LISTED_WORKERS,
)

SCALE_BY_PERCENT = """
CREATE OR REPLACE TEMPORARY FUNCTION scale_by_percent(amount BIGINT, percent INT)
RETURNS BIGINT
RETURN CAST(round(CAST(amount AS DECIMAL(20, 0)) * (100 + percent) * 0.01) AS BIGINT)
"""

PAYROLL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION payroll(first_day DATE, last_day DATE)
RETURNS TABLE (employee_id STRING, full_name STRING, worked_hours BIGINT, salary BIGINT)
RETURN
    WITH logged AS (
        SELECT employee_id AS logged_id, sum(work_hours) AS hours
        FROM staff_work_logs
        WHERE work_date >= first_day AND work_date <= last_day
            AND NOT (is_paid OR required_review)
        GROUP BY employee_id
    ), worked AS (
        SELECT employee_id, full_name, rate, sum(hours) AS hours
        FROM logged LEFT JOIN staff_employees ON logged_id = employee_id
        GROUP BY employee_id, full_name, rate
    )
    SELECT employee_id, full_name, hours, CAST(
        hours * rate + round(greatest(hours - {NORMAL_HOURS}, 0) * rate * {OVERTIME_MULTIPLIER})
        AS BIGINT)
    FROM worked
"""

PROJECT_WORKERS = f"""
CREATE OR REPLACE TEMPORARY FUNCTION project_workers(project STRING)
RETURNS TABLE (employee_id STRING, full_name STRING, hours_count BIGINT, entries BIGINT)
RETURN
    WITH logged AS (
        SELECT employee_id AS logged_id, sum(work_hours) AS hours, count(*) AS log_rows
        FROM staff_work_logs
        WHERE project_id = project
        GROUP BY employee_id
    )
    SELECT employee_id, full_name, sum(hours) AS hours_count, sum(log_rows) AS entries
    FROM logged LEFT JOIN staff_employees ON logged_id = employee_id
    GROUP BY employee_id, full_name
    ORDER BY hours_count NULLS LAST, entries DESC, employee_id NULLS LAST
    LIMIT {MAX_LISTED_WORKERS}
"""

_PAYROLL_WITH_RAISE = """
SELECT :first_day AS pay_month, employee_id, worked_hours, salary,
    scale_by_percent(salary, :percent) AS raised_salary
FROM payroll(:first_day, :last_day)
"""


def register(work_logs: DataFrame, employees: DataFrame) -> None:
    """Register the SQL UDFs, and the temporary views they read, in the DataFrames' session."""
    work_logs.createOrReplaceTempView("staff_work_logs")
    employees.createOrReplaceTempView("staff_employees")
    for definition in (SCALE_BY_PERCENT, PAYROLL, PROJECT_WORKERS):
        work_logs.sparkSession.sql(definition)


def compute_raise_cost(
    spark: SparkSession, first_month: date, last_month: date, percent: int
) -> DataFrame:
    """Compute monthly pay with and without a raise, using the registered SQL UDFs."""
    return union_all(
        spark.sql(
            _PAYROLL_WITH_RAISE,
            {"first_day": first_day, "last_day": last_day, "percent": percent},
        )
        for first_day, last_day in _iter_month_ranges(first_month, last_month)
    )


def _iter_month_ranges(
    first_month: date, last_month: date
) -> Iterator[tuple[date, date]]:
    month_start = first_month.replace(day=1)
    while month_start <= last_month:
        next_month_start = (month_start + timedelta(days=31)).replace(day=1)
        yield month_start, next_month_start - timedelta(days=1)
        month_start = next_month_start
