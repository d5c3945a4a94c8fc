"""Timesheet entries and project closings.

Calls on different projects are independent, and only a project's first closing takes effect.
Replaying the calls in order therefore reduces to comparing each call with that closing.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import rounded_ratio
from tallyhouse.operators.changes import update_rows
from tallyhouse.operators.joins import lookup, materialise_with_stats
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.sources import calls
from tallyhouse.sources.namespace import Namespace, Write
from tallyhouse.staff import arguments
from tallyhouse.staff.arguments import CLOSE_PROJECT, FULL_REPLAY, LOG_WORK
from tallyhouse.staff.tables import (
    CLOSING_OUTCOMES,
    ENTRY_OUTCOMES,
    PROJECTS,
    WORK_LOGS,
)

# Valid range of hours for a single entry, inclusive.
MIN_HOURS, MAX_HOURS = 1, 24
# An entry is flagged for review if it exceeds REVIEW_HOURS or is at most REVIEW_DAYS days old.
REVIEW_HOURS, REVIEW_DAYS = 16, 7
# Fraction of a project's unspent hours split among its workers, and the cap per worker.
BONUS_SHARE, MAX_BONUS_HOURS = Decimal("0.75"), 16

_WORK_COLUMNS = ["employee_id", "project_id", "work_date", "work_hours"]
_LOG_COLUMNS = [*_WORK_COLUMNS, "required_review", "is_bonus", "call_id", "called_at"]


def open_tables(office: Namespace, projects: DataFrame, work_logs: DataFrame) -> None:
    """Create any missing timesheet tables, seeding the projects and work logs."""
    seeds = {PROJECTS: projects, WORK_LOGS: work_logs}
    office.create(ENTRY_OUTCOMES, CLOSING_OUTCOMES, *calls.CALL_TABLES, rows=seeds)


def build_entry_writes(
    office: Namespace, write_calls: DataFrame, review_stale: bool = False
) -> list[Write]:
    """Return the writes that apply the pending ``log_work`` calls."""
    pending = arguments.read_pending(office, write_calls, LOG_WORK)
    entries = materialise_with_stats(
        vet_entries(pending, with_no_closings(office.read(PROJECTS)), review_stale)
    )
    log_write = _build_log_write(office, _get_accepted_logs(entries))
    return [
        log_write,
        ENTRY_OUTCOMES.append(entries),
        *calls.build_acknowledgement_writes(entries),
    ]


def build_closing_writes(office: Namespace, write_calls: DataFrame) -> list[Write]:
    """Return the writes that apply the pending ``close_project`` calls."""
    pending = arguments.read_pending(office, write_calls, CLOSE_PROJECT)
    projects = materialise_with_stats(
        _with_first_closing(office.read(PROJECTS), pending)
    )
    closings = _validate_closings(pending, projects)
    return [
        _build_log_write(office, _allocate_bonuses(projects, office.read(WORK_LOGS))),
        _build_project_write(projects),
        CLOSING_OUTCOMES.append(closings),
        *calls.build_acknowledgement_writes(closings),
    ]


def replay_writes(office: Namespace, write_calls: DataFrame) -> list[Write]:
    """Return the writes that apply the pending calls of both types in ``call_id`` order."""
    call_names = LOG_WORK, CLOSE_PROJECT
    entries, closings = arguments.read_pending_by_kind(
        office, write_calls, *call_names, job=FULL_REPLAY
    )
    projects = materialise_with_stats(
        _with_first_closing(office.read(PROJECTS), closings)
    )
    entries = materialise_with_stats(vet_entries(entries, projects))
    closings = _validate_closings(closings, projects)
    accepted_logs = _get_accepted_logs(entries)
    all_logs = office.read(WORK_LOGS).unionByName(
        accepted_logs, allowMissingColumns=True
    )
    return [
        _build_log_write(
            office, accepted_logs.unionByName(_allocate_bonuses(projects, all_logs))
        ),
        _build_project_write(projects),
        ENTRY_OUTCOMES.append(entries),
        CLOSING_OUTCOMES.append(closings),
        *calls.build_acknowledgement_writes(entries, closings),
    ]


def with_no_closings(projects: DataFrame) -> DataFrame:
    """Add a null ``closed_by`` column for ``vet_entries`` when there are no closing calls."""
    return projects.withColumn("closed_by", F.lit(None).cast("bigint"))


def vet_entries(
    entries: DataFrame, projects: DataFrame, review_stale: bool = False
) -> DataFrame:
    """Validate entries, adding ``outcome`` and, for accepted entries, ``required_review``.

    ``projects.closed_by`` is the id of the call, if any, that closes the project. Unknown projects
    and nulls pass validation. Long, recent and future-dated entries are flagged for review; with
    ``review_stale``, old entries are flagged instead of recent ones.
    """
    project_states = projects.select("project_id", "is_active", "closed_by")
    closed_projects = project_states.filter(_was_closed() | _is_closing())
    hours = F.col("work_hours")
    work_date = F.col("work_date")
    call_date = F.col("called_at").cast("date")
    outcome = (
        F.when(F.col("reason").isNotNull(), "malformed")
        .when(~hours.between(MIN_HOURS, MAX_HOURS), "invalid_hours")
        .when(_was_closed() | (F.col("closed_by") < F.col("call_id")), "project_closed")
        .otherwise("accepted")
    )
    is_recent = work_date >= F.date_sub(call_date, REVIEW_DAYS)
    date_needs_review = (
        (~is_recent | (work_date > call_date)) if review_stale else is_recent
    )
    needs_review = (hours > REVIEW_HOURS) | date_needs_review
    review_flag = F.when(
        F.col("outcome") == "accepted", F.coalesce(needs_review, F.lit(False))
    )
    validated = lookup(entries, closed_projects, "project_id", "left").withColumn(
        "outcome", outcome
    )
    return _reject_unless(validated, "accepted").withColumn(
        "required_review", review_flag
    )


def sum_hours_per_worker(logs: DataFrame) -> DataFrame:
    """Return the total ``hours`` per project and employee."""
    return logs.groupBy("project_id", "employee_id").agg(
        F.sum("work_hours").alias("hours")
    )


def add_bonus_hours(projects: DataFrame, worker_hours: DataFrame) -> DataFrame:
    """Add each project's ``hours`` and ``workers``, aggregated from ``sum_hours_per_worker``.

    ``bonus_hours`` is the bonus each worker would earn if the project closed, or null for no bonus.
    """
    totals = worker_hours.groupBy("project_id").agg(
        F.sum("hours").alias("hours"), F.count("employee_id").alias("workers")
    )
    saved_hours = F.col("estimated_time") - F.col("hours")
    worker_count = F.col("workers")
    share = F.least(
        rounded_ratio(saved_hours * BONUS_SHARE, worker_count), F.lit(MAX_BONUS_HOURS)
    )
    is_eligible = (
        ~_was_closed() & (worker_count > 0) & (F.col("hours") != 0) & (saved_hours > 0)
    )
    bonus = F.when(is_eligible, share.cast("int"))
    return projects.join(totals, "project_id", "left").withColumn("bonus_hours", bonus)


def build_closing_report(office: Namespace) -> DataFrame:
    """Return each processed closing with its outcome and any bonus awarded to each worker."""
    bonus_logs = office.read(WORK_LOGS).filter("is_bonus")
    bonus_hours = F.col("work_hours").alias("bonus_hours")
    bonuses = bonus_logs.select("call_id", "employee_id", "work_date", bonus_hours)
    outcomes = office.read(CLOSING_OUTCOMES)
    without_bonus = outcomes.join(
        bonuses.select("call_id").distinct(), "call_id", "left_anti"
    )
    return without_bonus.unionByName(
        lookup(bonuses, outcomes, "call_id"), allowMissingColumns=True
    )


def build_project_report(office: Namespace) -> DataFrame:
    """Return each project's accepted and rejected entry counts, bonus hours and total hours."""
    is_bonus = F.col("is_bonus")
    hours = F.col("work_hours")
    hour_totals = (
        office.read(WORK_LOGS)
        .groupBy("project_id")
        .agg(
            F.sum(F.when(is_bonus, hours)).alias("bonus_hours"),
            F.sum(hours).alias("total_hours"),
        )
    )
    is_accepted = F.col("outcome") == "accepted"
    entry_counts = (
        office.read(ENTRY_OUTCOMES)
        .groupBy("project_id")
        .agg(
            F.count_if(is_accepted).alias("accepted"),
            F.count_if(~is_accepted).alias("refused"),
        )
    )
    projects = office.read(PROJECTS).select("project_id", "is_active")
    return (
        projects.join(entry_counts, "project_id", "left")
        .join(hour_totals, "project_id", "left")
        .fillna(0)
    )


def _was_closed() -> Column:
    return F.col("is_active").eqNullSafe(False)


def _is_closing() -> Column:
    return F.col("closed_by").isNotNull()


def _with_first_closing(projects: DataFrame, closings: DataFrame) -> DataFrame:
    """Add ``closed_by`` and ``closed_at`` from the first call that closes each project."""
    first_closings = closings.groupBy("project_id").agg(
        F.min("call_id").alias("closed_by"),
        F.min_by("called_at", "call_id").alias("closed_at"),
    )
    joined = projects.join(first_closings, "project_id", "left")
    return joined.withColumn("closed_by", F.when(~_was_closed(), F.col("closed_by")))


def _validate_closings(closings: DataFrame, projects: DataFrame) -> DataFrame:
    outcome = (
        F.when(F.col("closed_by") == F.col("call_id"), "closed")
        .when(_was_closed() | _is_closing(), "already_closed")
        .otherwise("unknown")
    )
    validated = lookup(closings, projects, "project_id", "left").withColumn(
        "outcome", outcome
    )
    return _reject_unless(validated, "closed")


def _reject_unless(validated: DataFrame, success_outcome: str) -> DataFrame:
    rejection_reason = F.when(F.col("outcome") != success_outcome, F.col("outcome"))
    return validated.withColumn("reason", F.coalesce("reason", rejection_reason))


def _allocate_bonuses(projects: DataFrame, logs: DataFrame) -> DataFrame:
    """Build bonus log rows from the hours saved on each closing project, including zero bonuses."""
    closing_projects = projects.filter(_is_closing())
    worker_hours = materialise_with_stats(
        lookup(sum_hours_per_worker(logs), closing_projects, "project_id", "left_semi")
    )
    project_bonuses = (
        add_bonus_hours(closing_projects, worker_hours)
        .dropna(subset="bonus_hours")
        .select(
            "project_id",
            F.col("bonus_hours").alias("work_hours"),
            F.col("closed_at").cast("date").alias("work_date"),
            F.col("closed_at").alias("called_at"),
            F.col("closed_by").alias("call_id"),
        )
    )
    worker_bonuses = lookup(
        worker_hours.dropna(subset="employee_id"),
        materialise_with_stats(project_bonuses),
        "project_id",
    )
    flags = {"required_review": F.lit(False), "is_bonus": F.lit(True)}
    return worker_bonuses.withColumns(flags).select(*_LOG_COLUMNS)


def _get_accepted_logs(entries: DataFrame) -> DataFrame:
    return (
        calls.accepted(entries)
        .withColumn("is_bonus", F.lit(False))
        .select(*_LOG_COLUMNS)
    )


def _build_log_write(office: Namespace, logs: DataFrame) -> Write:
    new_logs = logs.withColumnRenamed("called_at", "created_at")
    return WORK_LOGS.append(
        add_row_numbers(new_logs, "work_log_id", start=office.next_key(WORK_LOGS))
    )


def _build_project_write(projects: DataFrame) -> Write:
    return PROJECTS.replace(
        update_rows(projects, _is_closing(), {"is_active": F.lit(False)})
    )
