"""Dry runs of staff calls. Each call is evaluated independently against the unmodified tables.

Nothing is written. Calls that the real jobs would reject as malformed or overflowing are excluded.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import scale_by_percent_decimal
from tallyhouse.operators.changes import union_all
from tallyhouse.operators.joins import lookup, materialise_with_stats
from tallyhouse.session import materialise, get_shuffle_partitions
from tallyhouse.sources import calls
from tallyhouse.staff import arguments, rate_chain, rates, timesheets
from tallyhouse.staff.tables import EMPLOYEES, PROJECTS, RATE_HISTORY, WORK_LOGS

_CALL_COLUMNS = ["call_id", "call_name"]
_EMPLOYEE_COLUMNS = ["employee_id", "full_name", "email", "rate"]
_ENTRY_COLUMNS = [
    "employee_id",
    "project_id",
    "work_date",
    "work_hours",
    "required_review",
]


class StaffState(NamedTuple):
    """Snapshot of the tables that calls are evaluated against."""

    employees: DataFrame
    projects: DataFrame
    work_logs: DataFrame


def value_changes(state: StaffState, write_calls: DataFrame) -> DataFrame:
    """Return one row per call and existing target, even if its value is unchanged.

    The value is an employee's rate for percentage changes and indexations, and a project's logged
    hours for timesheet entries and closings.
    """
    projects = materialise_with_stats(
        timesheets.add_bonus_hours(state.projects, _get_worker_hours(state)).fillna(
            {"hours": 0}
        )
    )
    hours = F.col("hours")

    def build_hours_changes(project_calls: DataFrame, added_hours: Column) -> DataFrame:
        matched = lookup(project_calls, projects, "project_id")
        return _format_value_changes(
            matched, "project_id", hours, hours + F.coalesce(added_hours, F.lit(0))
        )

    entries = _get_validated_entries(state, write_calls).select(
        *_CALL_COLUMNS, "project_id", "outcome", "work_hours"
    )
    closings = _read_valid_calls(write_calls, arguments.CLOSE_PROJECT)
    rate_changes = _rate_changes(state, write_calls)
    return union_all(
        [
            _format_value_changes(
                rate_changes, "employee_id", F.col("rate"), F.col("new_rate")
            ),
            build_hours_changes(
                entries, F.when(F.col("outcome") == "accepted", F.col("work_hours"))
            ),
            build_hours_changes(closings, F.col("workers") * F.col("bonus_hours")),
        ]
    )


def row_changes(state: StaffState, write_calls: DataFrame) -> DataFrame:
    """Return every row that a call of any kind would write, as JSON ``before`` and ``after``.

    For inserted rows, ``before`` is null and the generated key is omitted.
    """
    return union_all(
        [
            *_preview_employee_changes(state, write_calls),
            *_preview_project_changes(state, write_calls),
        ]
    )


def _preview_employee_changes(
    state: StaffState, write_calls: DataFrame
) -> list[DataFrame]:
    employee_row = F.struct(*_EMPLOYEE_COLUMNS)
    rate_changes = _rate_changes(state, write_calls).withColumns(
        {
            "before": employee_row,
            "after": employee_row.withField("rate", F.col("new_rate")),
        }
    )
    save_calls = _read_valid_calls(write_calls, arguments.SAVE_EMPLOYEE).withColumn(
        "after", employee_row
    )
    existing = state.employees.select("employee_id", employee_row.alias("before"))
    upserts = lookup(save_calls, existing, "employee_id", "left").withColumn(
        "from_date", _call_date()
    )
    columns = [*_CALL_COLUMNS, "employee_id", "from_date", "before", "after"]
    changes = materialise(
        union_all(df.select(columns) for df in (rate_changes, upserts))
    )
    history_row = F.struct(
        "employee_id", F.col("after.rate").alias("rate"), "from_date"
    )
    return [
        _format_row_changes(
            changes, EMPLOYEES.name, "employee_id", F.col("after"), F.col("before")
        ),
        _format_row_changes(changes, RATE_HISTORY.name, "employee_id", history_row),
    ]


def _preview_project_changes(
    state: StaffState, write_calls: DataFrame
) -> list[DataFrame]:
    worker_hours = materialise_with_stats(_get_worker_hours(state))
    projects = materialise_with_stats(
        timesheets.add_bonus_hours(state.projects, worker_hours)
    )
    closings = lookup(
        _read_valid_calls(write_calls, arguments.CLOSE_PROJECT), projects, "project_id"
    )
    closings = materialise(closings.filter(~F.col("is_active").eqNullSafe(False)))
    closings_with_bonus = closings.dropna(subset="bonus_hours").drop("hours")
    bonus_entries = lookup(
        worker_hours.dropna(subset="employee_id"), closings_with_bonus, "project_id"
    ).withColumns(
        {
            "work_date": _call_date(),
            "work_hours": F.col("bonus_hours"),
            "required_review": F.lit(False),
        }
    )
    accepted_entries = calls.accepted(_get_validated_entries(state, write_calls))
    project_row = F.struct(*PROJECTS.columns)
    closed_project_row = project_row.withField("is_active", F.lit(False))
    entry_row = F.struct(
        *_ENTRY_COLUMNS,
        F.lit(False).alias("is_paid"),
        F.col("called_at").alias("created_at")
    )
    return [
        _format_row_changes(
            closings, PROJECTS.name, "project_id", closed_project_row, project_row
        ),
        _format_row_changes(bonus_entries, WORK_LOGS.name, "project_id", entry_row),
        _format_row_changes(accepted_entries, WORK_LOGS.name, "project_id", entry_row),
    ]


def _rate_changes(state: StaffState, write_calls: DataFrame) -> DataFrame:
    """Return the employees affected by each call, with their ``new_rate``."""
    employees = state.employees.withColumn("rate", F.col("rate").cast("bigint")).select(
        *_EMPLOYEE_COLUMNS
    )
    previews = _preview_rate_updates(employees, write_calls), _preview_indexations(
        employees, write_calls
    )
    columns = [*_CALL_COLUMNS, "from_date", *_EMPLOYEE_COLUMNS, "new_rate"]
    changes = materialise(union_all(df.select(columns) for df in previews))
    overflowing = changes.filter(F.col("new_rate") == rate_chain.OVERFLOW).select(
        "call_id"
    )
    return lookup(
        changes, materialise_with_stats(overflowing.distinct()), "call_id", "left_anti"
    )


def _preview_rate_updates(employees: DataFrame, write_calls: DataFrame) -> DataFrame:
    steps = rates.build_percent_steps(
        _read_valid_calls(write_calls, arguments.UPDATE_RATES)
    )
    grouped_steps = steps.groupBy("call_id", "from_date", "employee_id").agg(
        rate_chain.collect_steps()
    )
    new_rate = rate_chain.fold(F.col("rate"), F.col("steps"))
    result_columns = {"call_name": F.lit(arguments.UPDATE_RATES), "new_rate": new_rate}
    return lookup(grouped_steps, employees, "employee_id").withColumns(result_columns)


def _preview_indexations(employees: DataFrame, write_calls: DataFrame) -> DataFrame:
    """Apply each indexation to all employees by replicating it across employee hash buckets."""
    num_buckets = get_shuffle_partitions(employees.sparkSession)
    rate = F.col("rate")
    indexations = _read_valid_calls(write_calls, arguments.INDEX_SALARIES).withColumns(
        {
            "from_date": _call_date(),
            "block": F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1))),
        }
    )
    stats = employees.agg(*rate_chain.rate_stats(rate)).first()
    scaled_rate = scale_by_percent_decimal(
        rate, rates.indexation_percent(F.col("percent"), stats)
    ).try_cast("bigint")
    new_rate = F.when(
        rate.isNotNull(), F.coalesce(scaled_rate, F.lit(rate_chain.OVERFLOW))
    )
    bucketed_employees = employees.withColumn(
        "block", F.pmod(F.hash("employee_id"), num_buckets)
    )
    return bucketed_employees.join(indexations, "block").withColumn(
        "new_rate", new_rate
    )


def _get_validated_entries(state: StaffState, write_calls: DataFrame) -> DataFrame:
    entries = _read_valid_calls(write_calls, arguments.LOG_WORK)
    return timesheets.vet_entries(entries, timesheets.with_no_closings(state.projects))


def _get_worker_hours(state: StaffState) -> DataFrame:
    return timesheets.sum_hours_per_worker(state.work_logs)


def _read_valid_calls(write_calls: DataFrame, kind: str) -> DataFrame:
    return materialise(
        calls.accepted(arguments.read_distinct(write_calls, kind)).drop("args")
    )


def _format_value_changes(
    df: DataFrame, key: str, old_value: Column, new_value: Column
) -> DataFrame:
    changes = df.select(
        *_CALL_COLUMNS, key, old_value.cast("bigint"), new_value.cast("bigint")
    )
    return changes.toDF(*_CALL_COLUMNS, "row_id", "old_value", "new_value")


def _format_row_changes(
    df: DataFrame,
    table_name: str,
    key: str,
    after: Column,
    before: Column | None = None,
) -> DataFrame:
    before_json = F.lit(None).cast("string") if before is None else _to_json(before)
    changes = df.select(
        *_CALL_COLUMNS, F.lit(table_name), key, before_json, _to_json(after)
    )
    return changes.toDF(*_CALL_COLUMNS, "table_name", "row_id", "before", "after")


def _to_json(row: Column) -> Column:
    return F.to_json(row, {"ignoreNullFields": "false"})


def _call_date() -> Column:
    return F.col("called_at").cast("date")
