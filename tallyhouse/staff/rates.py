"""Jobs that update employees. Every update appends a history row, even if the rate is unchanged."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import scale_by_percent_decimal
from tallyhouse.functions.dates import date_or_today
from tallyhouse.operators.changes import snapshot_diff, union_all, upsert
from tallyhouse.operators.joins import lookup, materialise_with_stats
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.operators.ranking import get_top_n_per_group
from tallyhouse.session import ScratchTable
from tallyhouse.sources import calls
from tallyhouse.sources.namespace import Namespace, Write
from tallyhouse.staff import arguments, overflow
from tallyhouse.staff.arguments import INDEX_SALARIES, SAVE_EMPLOYEE, UPDATE_RATES
from tallyhouse.staff.rate_chain import RateChains, apply_steps, rate_stats
from tallyhouse.staff.tables import EMPLOYEES, INDEXATIONS, RATE_HISTORY

# Effective date for rates that predate history tracking.
HISTORY_START = date(2020, 12, 26)

_EMPLOYEE_COLUMNS = ["employee_id", "full_name", "email", "rate"]
# Sentinel step for an employee who is hired by a later call and has no history row until then.
_NOT_HIRED = -1
_HISTORY_COLUMNS = ["employee_id", "step", "rate", "from_date", "call_id", "call_name"]


def initialise_tables(office: Namespace, employees: DataFrame) -> None:
    """Create and seed the employee and rate history tables if they do not already exist."""
    seeds = {EMPLOYEES: employees}
    if RATE_HISTORY not in office:
        seeds[RATE_HISTORY] = add_row_numbers(
            build_initial_history(employees), "history_id"
        )
    office.create(*calls.CALL_TABLES, rows=seeds)


def build_initial_history(employees: DataFrame) -> DataFrame:
    """Return the initial rate history row for each employee."""
    initial_columns = {"step": F.lit(0), "from_date": F.lit(HISTORY_START)}
    return employees.select("employee_id", "rate").withColumns(initial_columns)


def build_update_writes(office: Namespace, write_calls: DataFrame) -> list[Write]:
    """Return the writes that apply pending ``update_rates`` calls in order."""
    updates = arguments.read_pending(office, write_calls, UPDATE_RATES)
    return _replay_calls(
        office, office.read(EMPLOYEES), build_percent_steps(updates), [updates]
    )


def build_update_and_indexation_writes(
    office: Namespace, write_calls: DataFrame
) -> list[Write]:
    """Like ``build_update_writes``, but interleave the ``index_salaries`` calls in call order."""
    call_names = UPDATE_RATES, INDEX_SALARIES
    validated_calls = arguments.read_pending_by_kind(
        office, write_calls, *call_names, job=arguments.RATE_REPLAY
    )
    steps = build_percent_steps(validated_calls[0])
    indexations = _iter_indexations(validated_calls[1])
    return _replay_calls(
        office, office.read(EMPLOYEES), steps, validated_calls, indexations
    )


def build_save_writes(office: Namespace, write_calls: DataFrame) -> list[Write]:
    """Return the writes that apply pending ``save_employee`` calls in order."""
    saves = arguments.read_pending(office, write_calls, SAVE_EMPLOYEE)
    return _replay_calls(
        office,
        _build_roster(office.read(EMPLOYEES), saves),
        _build_set_rate_steps(saves),
        [saves],
    )


def replay_writes(office: Namespace, write_calls: DataFrame) -> list[Write]:
    """Return the writes that apply pending update, indexation and save calls in order."""
    call_names = UPDATE_RATES, INDEX_SALARIES, SAVE_EMPLOYEE
    validated_calls = arguments.read_pending_by_kind(
        office, write_calls, *call_names, job=arguments.FULL_REPLAY
    )
    updates, indexations, saves = validated_calls
    roster = _build_roster(office.read(EMPLOYEES), saves)
    steps = _build_set_rate_steps(saves).unionByName(
        _drop_pre_hire_steps(build_percent_steps(updates), roster)
    )
    return _replay_calls(
        office,
        roster,
        materialise_with_stats(steps),
        validated_calls,
        _iter_indexations(indexations),
    )


def index_salaries(
    office: Namespace, percent: int, run_id: str, effective_date: date | None = None
) -> None:
    """Raise all rates by ``percent``, plus an extra percentage for rates below the mean.

    Idempotent per ``run_id``. Reusing a ``run_id`` with another percentage raises ``ValueError``.
    """
    idempotency_key = f"indexation {run_id}"
    if idempotency_key in office.marks:
        if office.marks[idempotency_key] != percent:
            raise ValueError(
                f"{idempotency_key} was by {office.marks[idempotency_key]}%; give this one another run id"
            )
        return
    employees = office.read(EMPLOYEES)
    indexed_rates = _apply_indexation(
        employees, percent, employees.agg(*rate_stats(F.col("rate"))).first()
    )
    if indexed_rates is None:
        raise OverflowError(
            f"{idempotency_key} would set a {overflow.REJECTION_REASON}"
        )
    audit_columns = {
        "from_date": date_or_today(effective_date),
        "call_name": F.lit(INDEX_SALARIES),
    }
    indexed_rates = indexed_rates.withColumns(
        {"run_id": F.lit(run_id), **audit_columns}
    )
    writes = (
        EMPLOYEES.replace(indexed_rates),
        INDEXATIONS.append(indexed_rates),
        _build_history_write(office, indexed_rates),
    )
    office.publish(*writes, marks={idempotency_key: percent})


def indexation_percent(percent: Column, stats: Mapping[str, object]) -> Column:
    """Return the raise percentage for each ``rate``, given the ``rate_stats`` of all rates."""
    total = int(stats["total"] or 0)
    count = stats["count"] or 1
    mean = (2 * abs(total) + count) // (2 * count) * (-1 if total < 0 else 1)
    return F.when(
        F.col("rate") < mean, percent + arguments.LOW_RATE_EXTRA_PERCENT
    ).otherwise(percent)


def count_changes(office: Namespace, call_name: str) -> DataFrame:
    """Count each employee's history rows for ``call_name`` in a ``changes`` column."""
    history = calls.filter_by_name(office.read(RATE_HISTORY), call_name)
    return history.groupBy("employee_id").agg(F.count("*").alias("changes"))


def preview_saves(employees: DataFrame, write_calls: DataFrame) -> DataFrame:
    """Return old and new values for employees the save calls would change, without writing."""
    saves = arguments.read_employee_saves(
        calls.filter_by_name(write_calls, SAVE_EMPLOYEE)
    )
    changed_employees = snapshot_diff(
        employees, _get_latest_saves(saves), ["employee_id"]
    ).dropna(subset="new")
    change_type = F.when(F.col("old").isNull(), "inserted").otherwise("updated")
    value_columns = [
        F.col(f"{version}.{column}").alias(f"{version}_{label}")
        for column, label in (
            ("full_name", "name"),
            ("email", "email"),
            ("rate", "rate"),
        )
        for version in ("old", "new")
    ]
    return changed_employees.select(
        "employee_id", change_type.alias("change"), *value_columns
    )


def build_percent_steps(updates: DataFrame) -> DataFrame:
    """Explode accepted ``update_rates`` calls into steps, one per element with an employee ID."""
    changes = F.posexplode("changes").alias("position", "change")
    elements = calls.accepted(updates).select("*", changes)
    employee_changes = elements.select("*", "change.employee_id").dropna(
        subset="employee_id"
    )
    return _as_steps(employee_changes, is_set=False, amount=F.col("change.percent"))


def _build_set_rate_steps(saves: DataFrame) -> DataFrame:
    accepted_saves = calls.accepted(saves).withColumn("position", F.lit(0))
    return _as_steps(accepted_saves, is_set=True, amount=F.col("rate"))


def _as_steps(df: DataFrame, is_set: bool, amount: Column) -> DataFrame:
    from_date = F.col("called_at").cast("date").alias("from_date")
    is_set_column = F.lit(is_set).alias("is_set")
    key_columns = ["employee_id", "call_id", "position"]
    return df.select(*key_columns, from_date, is_set_column, amount.alias("amount"))


def _build_roster(employees: DataFrame, saves: DataFrame) -> DataFrame:
    """Return all employees with their final name and email and their initial ``rate`` and ``step``.

    ``hired_by`` is the ID of a new employee's first save call, and null for existing employees.
    """
    first_saves = (
        calls.accepted(saves)
        .groupBy("employee_id")
        .agg(F.min("call_id").alias("first"))
    )
    details = upsert(
        employees.select(*_EMPLOYEE_COLUMNS), _get_latest_saves(saves), "employee_id"
    ).drop("rate")
    return materialise_with_stats(
        details.join(
            employees.select("employee_id", "rate", "step"), "employee_id", "left"
        )
        .join(first_saves, "employee_id", "left")
        .withColumn("hired_by", F.when(F.col("step").isNull(), F.col("first")))
        .fillna({"step": _NOT_HIRED})
    )


def _drop_pre_hire_steps(steps: DataFrame, roster: DataFrame) -> DataFrame:
    """Drop steps for new employees that precede the call that hires them."""
    hires = roster.select("employee_id", "hired_by").dropna()
    is_employed = F.col("hired_by").isNull() | (F.col("call_id") > F.col("hired_by"))
    return (
        lookup(steps, hires, "employee_id", "left").filter(is_employed).drop("hired_by")
    )


def _iter_indexations(indexations: DataFrame) -> Iterable[Row]:
    accepted_calls = calls.accepted(indexations).withColumn(
        "day", F.col("called_at").cast("date")
    )
    return (
        accepted_calls.select("call_id", "percent", "day")
        .orderBy("call_id")
        .toLocalIterator()
    )


def _replay_calls(
    office: Namespace,
    roster: DataFrame,
    steps: DataFrame,
    validated_calls: list[DataFrame],
    indexations: Iterable[Row] = (),
) -> list[Write]:
    """Return the writes that update employees and history and acknowledge ``validated_calls``.

    An indexation depends on the mean rate after all preceding calls, so steps are applied in
    batches between indexations, with one pass over the employees per indexation.
    """
    history, rejected_calls = ScratchTable(), []

    def apply_batch(opening_rates: DataFrame, batch_filter: Column) -> RateChains:
        chains = apply_steps(opening_rates, steps.filter(batch_filter))
        if chains.refused is not None:
            rejected_calls.append(chains.refused)
        return chains

    rates, is_pending = roster, F.lit(True)
    for call_id, percent, effective_date in indexations:
        chains = apply_batch(rates, is_pending & (F.col("call_id") < call_id))
        rates = chains.closing()
        is_pending = F.col("call_id") > call_id
        batch_history = _build_step_history(chains)
        if (indexed_rates := _apply_indexation(rates, percent, chains.figures)) is None:
            rejected_calls.append(
                office.spark.range(call_id, call_id + 1).toDF("call_id")
            )
        else:
            audit_columns = F.lit(effective_date), F.lit(call_id), F.lit(INDEX_SALARIES)
            hired_employees = indexed_rates.filter(F.col("step") != _NOT_HIRED)
            rates = indexed_rates
            batch_history = batch_history.union(
                hired_employees.select("employee_id", "step", "rate", *audit_columns)
            )
        history.add(batch_history)
    chains = apply_batch(rates, is_pending)
    history.add(_build_step_history(chains))
    if rejected_calls:
        validated_calls = [
            calls.reject_calls(df, union_all(rejected_calls), overflow.REJECTION_REASON)
            for df in validated_calls
        ]
    return [
        EMPLOYEES.replace(
            roster.drop("rate", "step").join(chains.closing(), "employee_id")
        ),
        _build_history_write(office, history.read()),
        *calls.build_acknowledgement_writes(*validated_calls),
    ]


def _build_step_history(chains: RateChains) -> DataFrame:
    call_name = F.when(F.col("is_set"), SAVE_EMPLOYEE).otherwise(UPDATE_RATES)
    return chains.history().withColumn("call_name", call_name).select(*_HISTORY_COLUMNS)


def _apply_indexation(
    rates: DataFrame, percent: int, stats: Mapping[str, object]
) -> DataFrame | None:
    """Return the rates after an indexation, or ``None`` if any rate would overflow."""
    rate = F.col("rate")
    step = F.col("step")
    raise_percent = indexation_percent(F.lit(percent), stats)
    indexed_rates = rates.withColumns(
        {
            "old_rate": rate,
            "raise_percent": raise_percent,
            "rate": scale_by_percent_decimal(rate, raise_percent).try_cast("bigint"),
            "step": F.when(step == _NOT_HIRED, step).otherwise(step + 1),
        }
    )
    max_abs_rate = max(abs(stats[name] or 0) for name in ("lowest", "highest"))
    cannot_overflow = (
        max_abs_rate * (101 + abs(percent) + arguments.LOW_RATE_EXTRA_PERCENT)
        < 100 * 2**63
    )
    overflowed_rates = indexed_rates.filter(
        rate.isNull() & F.col("old_rate").isNotNull()
    )
    return indexed_rates if cannot_overflow or overflowed_rates.isEmpty() else None


def _get_latest_saves(saves: DataFrame) -> DataFrame:
    latest_saves = get_top_n_per_group(
        calls.accepted(saves), ["employee_id"], [F.desc("call_id")], 1
    )
    return latest_saves.select(*_EMPLOYEE_COLUMNS)


def _build_history_write(office: Namespace, new_history: DataFrame) -> Write:
    next_id = office.next_key(RATE_HISTORY)
    return RATE_HISTORY.append(
        add_row_numbers(new_history, "history_id", ["employee_id", "step"], next_id)
    )
