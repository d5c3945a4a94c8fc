"""Parsers for the five staff call types. Each adds typed arguments and a rejection ``reason``."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import strict_json
from tallyhouse.functions.dates import parse_iso_day
from tallyhouse.functions.identifiers import strict_uuid
from tallyhouse.session import materialise, run_concurrently
from tallyhouse.sources import calls
from tallyhouse.sources.namespace import Namespace

UPDATE_RATES = "update_rates"
INDEX_SALARIES = "index_salaries"
SAVE_EMPLOYEE = "save_employee"
LOG_WORK = "log_work"
CLOSE_PROJECT = "close_project"

# The job types that can apply calls of a given kind to a store. A single-kind job applies them on
# top of the stored state. A replay interleaves several kinds, so it needs exclusive ownership of
# them. A stream maintains its own tables.
SINGLE_JOB = "job for that kind alone"
STREAM = "stream"
RATE_REPLAY = "replay of changes and indexations"
FULL_REPLAY = "replay of all related calls"

# Maximum absolute rate change, in percent.
MAX_CHANGE_PERCENT = 999
# Extra percentage points that an indexation applies to rates below the mean.
LOW_RATE_EXTRA_PERCENT = 2


def read_rate_updates(rows: DataFrame) -> DataFrame:
    """Parse ``changes``, an array of ``employee_id`` and ``percent`` structs.

    A single invalid element rejects the whole call.
    """
    parsed = calls.parse_json_document(
        rows, "array<struct<employee_id: variant, rate_change: variant>>"
    )
    elements = F.col("document")
    parse_percent = _make_percent_parser(MAX_CHANGE_PERCENT)

    def has_invalid_percent(element: Column) -> Column:
        percent = element["rate_change"]
        return strict_json.is_present(percent) & parse_percent(percent).isNull()

    def parse_change(element: Column) -> Column:
        employee_id = _parse_lenient_id(element["employee_id"])
        percent = parse_percent(element["rate_change"])
        return F.struct(employee_id.alias("employee_id"), percent.alias("percent"))

    reason = F.coalesce(
        F.when(
            elements.isNull() | F.exists(elements, F.isnull),
            "not a JSON array of objects",
        ),
        F.when(F.exists(elements, has_invalid_percent), "bad rate_change"),
    )
    changes = F.transform(elements, parse_change).alias("changes")
    return parsed.select(*rows.columns, changes, reason.alias("reason"))


def read_indexations(rows: DataFrame) -> DataFrame:
    """Parse the required ``percent`` argument."""
    parsed = calls.parse_arguments(
        rows,
        {"percent": _make_percent_parser(MAX_CHANGE_PERCENT - LOW_RATE_EXTRA_PERCENT)},
    )
    return _require_field(parsed, "percent")


def read_employee_saves(rows: DataFrame) -> DataFrame:
    """Parse ``employee_id`` (a required UUID), ``full_name``, ``email`` and ``rate``."""
    field_parsers = {
        "employee_id": lambda value: strict_uuid(strict_json.as_text(value)),
        "full_name": strict_json.as_text,
        "email": strict_json.as_text,
        "rate": strict_json.as_int,
    }
    return _require_field(calls.parse_arguments(rows, field_parsers), "employee_id")


def read_work_entries(rows: DataFrame) -> DataFrame:
    """Parse ``employee_id``, ``project_id``, ``work_date`` and ``work_hours``."""
    field_parsers = {
        "employee_id": _parse_lenient_id,
        "project_id": _parse_lenient_id,
        "work_date": lambda value: parse_iso_day(strict_json.as_text(value)),
        "work_hours": strict_json.as_int,
    }
    return calls.parse_arguments(rows, field_parsers)


def read_project_closings(rows: DataFrame) -> DataFrame:
    """Parse ``project_id``."""
    return calls.parse_arguments(rows, {"project_id": _parse_lenient_id})


_READERS = {
    UPDATE_RATES: read_rate_updates,
    INDEX_SALARIES: read_indexations,
    SAVE_EMPLOYEE: read_employee_saves,
    LOG_WORK: read_work_entries,
    CLOSE_PROJECT: read_project_closings,
}


def read_distinct(write_calls: DataFrame, kind: str) -> DataFrame:
    """Parse the calls of one kind, dropping duplicate deliveries."""
    return _READERS[kind](calls.filter_by_name(write_calls, kind).distinct())


def read_pending(
    office: Namespace, write_calls: DataFrame, kind: str, job: str = SINGLE_JOB
) -> DataFrame:
    """Parse the pending calls of one kind and materialise them for reuse across writes.

    Fails if the store has already processed this kind with a job type incompatible with ``job``.
    """
    office.claim(
        f"{kind} calls", job, (RATE_REPLAY, FULL_REPLAY) if job == SINGLE_JOB else ()
    )
    return materialise(_READERS[kind](calls.get_pending(office, write_calls, kind)))


def read_pending_by_kind(
    office: Namespace, write_calls: DataFrame, *kinds: str, job: str
) -> list[DataFrame]:
    """Run ``read_pending`` concurrently and return one DataFrame per kind."""
    read_kind = partial(read_pending, office, write_calls, job=job)
    return run_concurrently(office.spark, read_kind, kinds)


def _parse_lenient_id(value: Column) -> Column:
    return F.lower(strict_json.as_text(value))


def _make_percent_parser(limit: int) -> Callable[[Column], Column]:
    def parse_percent(value: Column) -> Column:
        percent = strict_json.as_int(value)
        return F.when(percent.between(-limit, limit), percent)

    return parse_percent


def _require_field(df: DataFrame, field: str) -> DataFrame:
    missing_reason = F.when(F.col(field).isNull(), f"no {field}")
    return df.withColumn("reason", F.coalesce("reason", missing_reason))
