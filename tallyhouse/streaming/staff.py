"""Streaming jobs for staff calls. Each micro-batch skips calls that were already processed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.changes import union_all
from tallyhouse.operators.joins import lookup, materialise_with_stats
from tallyhouse.operators.ranking import get_top_n_per_group
from tallyhouse.session import materialise
from tallyhouse.sources import calls
from tallyhouse.sources.namespace import Namespace, Table, Write
from tallyhouse.staff import arguments, overflow, rates, timesheets
from tallyhouse.staff.arguments import LOG_WORK, SAVE_EMPLOYEE, STREAM, UPDATE_RATES
from tallyhouse.staff.rate_chain import apply_steps
from tallyhouse.staff.tables import ENTRY_OUTCOMES
from tallyhouse.streaming import runner

SAVED_RATES = Table(
    "saved_rates", "call_id bigint, employee_id string, rate int, from_date date"
)
RATE_STEPS = Table(
    "rate_steps",
    "employee_id string, call_id bigint, position int, from_date date, is_set boolean, amount int",
)
# Each batch appends its changed rates under a new ``version``; the highest version is current.
RATE_VERSIONS = Table(
    "rate_versions",
    "employee_id string, rate bigint, step bigint, version bigint",
    serial="version",
)
# Undo log: the state before each applied step, used to replay a rate chain after a late call.
RATE_UNDO = Table("rate_undo", f"{RATE_VERSIONS.schema}, call_id bigint")
# Stored separately from rejected calls, because a late call can change whether a call overflows.
OVERFLOWED_CALLS = Table(
    "overflowed_calls",
    "call_id bigint, reason string",
    defaults={"reason": overflow.REJECTION_REASON},
)


def validate_entries(
    namespace: Namespace,
    write_calls: DataFrame,
    projects: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Validate timesheet entries against a static project table, writing to ``ENTRY_OUTCOMES``."""
    tables = ENTRY_OUTCOMES, *calls.CALL_TABLES
    namespace.create(*tables)

    def apply_batch(batch: DataFrame, _: int) -> None:
        pending = arguments.read_pending(namespace, batch, LOG_WORK, STREAM)
        entries = timesheets.vet_entries(pending, timesheets.with_no_closings(projects))
        namespace.publish(
            ENTRY_OUTCOMES.append(entries), *calls.build_acknowledgement_writes(entries)
        )

    stream = calls.filter_by_name(write_calls, LOG_WORK)
    return runner.start(namespace, LOG_WORK, stream, apply_batch, every, tables)


def record_saved_rates(
    namespace: Namespace, write_calls: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append a row to ``SAVED_RATES`` for every employee insert or update."""
    tables = SAVED_RATES, *calls.CALL_TABLES
    namespace.create(*tables)

    def apply_batch(batch: DataFrame, _: int) -> None:
        upserts = arguments.read_pending(namespace, batch, SAVE_EMPLOYEE, STREAM)
        history = calls.accepted(upserts).withColumn(
            "from_date", F.col("called_at").cast("date")
        )
        namespace.publish(
            SAVED_RATES.append(history), *calls.build_acknowledgement_writes(upserts)
        )

    stream = calls.filter_by_name(write_calls, SAVE_EMPLOYEE)
    return runner.start(namespace, SAVE_EMPLOYEE, stream, apply_batch, every, tables)


def track_rates(
    namespace: Namespace,
    write_calls: DataFrame,
    employees: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Apply percentage rate changes in ``call_id`` order, regardless of arrival order.

    Rate writes are append-only, and a batch replays history only from its earliest new call. Read
    the result with ``get_current_rates``.
    """
    tables = RATE_STEPS, RATE_VERSIONS, RATE_UNDO, *calls.CALL_TABLES
    namespace.create(*tables, OVERFLOWED_CALLS)

    def apply_batch(batch: DataFrame, _: int) -> None:
        updates = arguments.read_pending(namespace, batch, UPDATE_RATES, STREAM)
        min_call_id = updates.agg(F.min("call_id")).first()[0]
        if min_call_id is not None:
            writes = _build_rate_writes(
                namespace, employees, rates.build_percent_steps(updates), min_call_id
            )
            namespace.publish(*writes, *calls.build_acknowledgement_writes(updates))

    stream = calls.filter_by_name(write_calls, UPDATE_RATES)
    compaction_filters = {RATE_VERSIONS: _get_latest_versions}
    return runner.start(
        namespace, UPDATE_RATES, stream, apply_batch, every, tables, compaction_filters
    )


def get_current_rates(namespace: Namespace) -> DataFrame:
    """Return the ``rate`` and number of ``changes`` for each employee the stream has updated."""
    latest = _get_latest_versions(namespace.read(RATE_VERSIONS)).filter(
        F.col("step") > 0
    )
    return latest.select("employee_id", "rate", F.col("step").alias("changes"))


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return get_top_n_per_group(versions, ["employee_id"], [F.desc("version")], 1)


def _build_rate_writes(
    namespace: Namespace, employees: DataFrame, new_steps: DataFrame, min_call_id: int
) -> list[Write]:
    """Return writes that replay rate chains from ``min_call_id`` for employees in ``new_steps``."""
    in_replay_range = F.col("call_id") >= min_call_id
    replay_steps = new_steps.unionByName(
        namespace.read(RATE_STEPS).filter(in_replay_range)
    )
    overflowed = namespace.read(OVERFLOWED_CALLS)
    writes = [RATE_STEPS.append(new_steps)]
    chains = apply_steps(
        _get_rates_before(namespace, employees, new_steps, min_call_id), replay_steps
    )
    if chains.refused is not None or not overflowed.filter(in_replay_range).isEmpty():
        # Rejecting a call affects every employee in it, so replay all chains in the range.
        chains = apply_steps(
            _get_rates_before(namespace, employees, replay_steps, min_call_id),
            replay_steps,
        )
        overflow_dfs = [
            overflowed.filter(~in_replay_range).select("call_id"),
            chains.refused,
        ]
        writes.append(
            OVERFLOWED_CALLS.replace(
                union_all(df for df in overflow_dfs if df is not None)
            )
        )
    version = {"version": F.lit(namespace.next_key(RATE_VERSIONS))}
    previous_state = {"rate": F.col("old_rate"), "step": F.col("step") - 1}
    return [
        *writes,
        RATE_VERSIONS.append(chains.closing().withColumns(version)),
        RATE_UNDO.append(chains.history().withColumns(previous_state | version)),
    ]


def _get_rates_before(
    namespace: Namespace, employees: DataFrame, steps: DataFrame, min_call_id: int
) -> DataFrame:
    """Return the rate state just before ``min_call_id`` for each employee in ``steps``.

    Use the undo record of the employee's first step at or after that call, falling back to their
    current state and then their initial state.
    """
    undo_records = namespace.read(RATE_UNDO).filter(F.col("call_id") >= min_call_id)
    initial_rates = employees.select("employee_id", "rate", F.lit(0).alias("step"))
    states = (
        undo_records.join(namespace.read(OVERFLOWED_CALLS), "call_id", "left_anti")
        .unionByName(namespace.read(RATE_VERSIONS), allowMissingColumns=True)
        .unionByName(initial_rates, allowMissingColumns=True)
    )
    matched_states = lookup(
        states,
        materialise_with_stats(steps.select("employee_id").distinct()),
        "employee_id",
        "left_semi",
    )
    order_by = [F.asc_nulls_last("call_id"), F.desc_nulls_last("version"), "step"]
    return materialise(
        get_top_n_per_group(matched_states, ["employee_id"], order_by, 1)
    )
