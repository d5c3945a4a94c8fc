"""Tests for the staff jobs. All people and calls are synthetic test data."""

import json
import random
from collections import Counter
from copy import deepcopy
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import accumulate
from pathlib import Path

import pytest

from tallyhouse.plans import ad_hoc
from tallyhouse.session import ScratchTable
from tallyhouse.sources.calls import REJECTED_CALLS
from tallyhouse.sources.namespace import Namespace
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.staff import audits, payroll, queries, rate_chain, routines, tables
from tallyhouse.staff.rate_chain import apply_steps
from tallyhouse.streaming import queries as streams
from tallyhouse.streaming.staff import RATE_STEPS
from tests.support.datasets import (
    add_file,
    assert_same_rows,
    check_concurrently,
    executed_plan,
)
from tests.support.office import ReferenceStaffModel

NOW = datetime(2024, 1, 10, 9)
RATE_CALLS = ["update_rates", "index_salaries", "save_employee"]
TIMESHEET_CALLS = ["log_work", "close_project"]
ANA, BEN = (f"00000000-0000-0000-0000-00000000000{letter}" for letter in "ab")
COUNTED_OUTCOMES = ("accepted", "refused", "bonus")


def make_call(call_id, name, arguments):
    return call_id, NOW, name, json.dumps(arguments)


def update(call_id, *changes):
    elements = [
        {"employee_id": id_, "rate_change": percent} for id_, percent in changes
    ]
    return make_call(call_id, "update_rates", elements)


def entry(work_log_id, employee, hours, project="p"):
    return work_log_id, employee, project, date(2023, 10, 2), hours, False, False


def assert_rate_tables_match(namespace, model):
    employees = namespace.read(tables.EMPLOYEES).drop("step").collect()
    assert_same_rows(
        employees, [(id_, *details) for id_, details in model.employees.items()]
    )
    history = namespace.read(tables.RATE_HISTORY).orderBy("history_id").collect()
    assert [row.history_id for row in history] == list(range(1, len(history) + 1))
    steps = {id_: [] for id_ in model.history}
    for row in history:
        assert row.step == len(steps[row.employee_id])
        steps[row.employee_id].append((row.rate, row.from_date))
    assert steps == model.history


def assert_timesheet_tables_match(namespace, model):
    projects = [(id_, *state) for id_, state in model.projects.items()]
    assert_same_rows(namespace.read(tables.PROJECTS).collect(), projects)
    logs = namespace.read(tables.WORK_LOGS).collect()
    assert_same_rows((row[1:7] for row in logs), model.logs)
    assert len({row.work_log_id for row in logs}) == len(logs)


def test_rate_replay_matches_sequential_model(datasets, tmp_path):
    def check(data):
        model = ReferenceStaffModel(data, ["update_rates", "index_salaries"])
        store = str(tmp_path / data.folder.name)
        expected = [
            (id_, steps[-1][0], len(steps) - 1) for id_, steps in model.history.items()
        ]
        assert_same_rows(data.run(queries.rate_replay, store=store).collect(), expected)
        assert_rate_tables_match(Namespace(data.spark, store), model)

    check_concurrently(datasets, check)


def test_timesheet_replay_matches_sequential_model(datasets, tmp_path):
    def check(data):
        model = ReferenceStaffModel(data, TIMESHEET_CALLS)
        store = str(tmp_path / data.folder.name)
        hours = Counter()
        for _, project, _, work_hours, *_ in model.logs:
            hours[project] += work_hours or 0
        expected = [
            (
                id_,
                is_active,
                *(model.tally[id_, outcome] for outcome in COUNTED_OUTCOMES),
                hours[id_],
            )
            for id_, (is_active, _) in model.projects.items()
        ]
        assert_same_rows(
            data.run(queries.timesheet_replay, store=store).collect(), expected
        )
        assert_timesheet_tables_match(Namespace(data.spark, store), model)

    check_concurrently(datasets, check)


def test_period_close_applies_calls_exactly_once_after_restart(
    awkward, store, stop_at_release
):
    period = {"first_day": date(2023, 12, 1), "last_day": date(2024, 1, 31)}
    stop_at_release(3, after=True)
    with pytest.raises(InterruptedError):
        awkward.run(queries.period_close, store=store, **period)
    pay_slips = awkward.run(queries.period_close, store=store, **period).collect()

    model = ReferenceStaffModel(awkward, RATE_CALLS + TIMESHEET_CALLS)
    namespace = Namespace(awkward.spark, store)
    assert_rate_tables_match(namespace, model)
    assert_timesheet_tables_match(namespace, model)
    logs_df = namespace.read(tables.WORK_LOGS)
    employees_df = namespace.read(tables.EMPLOYEES)
    expected_df = payroll.payroll(logs_df, employees_df, **period)
    assert pay_slips
    assert_same_rows(pay_slips, expected_df.collect())


def test_failure_before_commit_leaves_tables_unchanged(given, store, stop_at_release):
    changes = [
        {"employee_id": "E", "rate_change": -100},
        {"employee_id": "e", "rate_change": 50},
    ]
    invalid_changes = [*changes, {"rate_change": 1000}]
    calls = [
        make_call(1, "update_rates", changes),
        make_call(2, "update_rates", invalid_changes),
    ]
    data = given(
        employees=[("e", "Ana", None, 1000)],
        projects=[],
        work_logs=[],
        write_calls=calls,
    )
    stop_at_release(2)
    with pytest.raises(InterruptedError):
        data.run(queries.update_rates, store=store)
    assert_rate_tables_match(
        Namespace(data.spark, store), ReferenceStaffModel(data, [])
    )

    assert data.run(queries.update_rates, store=store).collect() == [
        ("e", 1000, 750, 2)
    ]
    rejected_df = Namespace(data.spark, store).read(REJECTED_CALLS)
    assert rejected_df.select("call_id", "reason").collect() == [(2, "bad rate_change")]


def test_long_chains_are_folded_in_blocks(spark):
    rng = random.Random(2)
    random_steps = [(False, rng.randrange(-40, 40)) for _ in range(1500)]
    chains = {
        "wandering": random_steps,
        "idle": [(False, 7), *[(False, 0)] * 1500],
        "drifting": [(False, 1), (False, 0)] * 500,
        "lost and set": [
            (False, None),
            *random_steps[:1000],
            (True, 90_000),
            *random_steps[:400],
        ],
        "short": random_steps[:3],
        "untouched": [],
    }

    def apply_rate_step(rate, step):
        is_absolute, amount = step
        if is_absolute or amount is None:
            return amount
        return None if rate is None else max((rate * (100 + amount) + 50) // 100, 500)

    rows = [
        (id_, index // 9, index % 9, None, *step)
        for id_, steps in chains.items()
        for index, step in enumerate(steps)
    ]
    opening_rows = [(id_, 1000, 4) for id_ in chains]
    opening_df = spark.createDataFrame(opening_rows, ["employee_id", "rate", "step"])
    steps_df = spark.createDataFrame(rng.sample(rows, len(rows)), RATE_STEPS.schema)
    result = apply_steps(opening_df, steps_df, block_size=300)

    expected = {
        id_: list(accumulate(chains[id_], apply_rate_step, initial=1000))
        for id_ in chains
    }
    history = [
        (id_, step, rate)
        for id_, rates in expected.items()
        for step, rate in enumerate(rates[1:], 5)
    ]
    assert_same_rows((row[:3] for row in result.history().collect()), history)
    closing_rows = [(id_, rates[-1], 3 + len(rates)) for id_, rates in expected.items()]
    assert_same_rows(result.closing().collect(), closing_rows)


def test_non_converging_chain_needs_few_folds_per_block(spark, monkeypatch):
    row_counts = []
    fold_blocks = rate_chain._fold_blocks
    num_blocks = 10

    def spy_fold_blocks(df):
        row_counts.append(df.count())
        return fold_blocks(df)

    monkeypatch.setattr(rate_chain, "_fold_blocks", spy_fold_blocks)
    opening_df = spark.createDataFrame(
        [("e", 1000, 0)], ["employee_id", "rate", "step"]
    )
    steps = [("e", call_id, 0, None, False, 100) for call_id in range(2 * num_blocks)]
    chains = apply_steps(
        opening_df, spark.createDataFrame(steps, RATE_STEPS.schema), block_size=2
    )
    assert chains.closing().collect() == [("e", 1000 * 4**num_blocks, 2 * num_blocks)]
    assert row_counts == [num_blocks, num_blocks - 1, num_blocks - 2] + [1] * (
        num_blocks - 3
    )


def test_plan_size_does_not_grow_with_indexation_count(given, monkeypatch):
    plan_sizes, original_add = [], ScratchTable.add

    def spy_add(table, df):
        plan_sizes.append(executed_plan(df).count("\n"))
        return original_add(table, df)

    monkeypatch.setattr(ScratchTable, "add", spy_add)
    calls = [
        make_call(call_id, "index_salaries", {"percent": 1}) for call_id in range(50)
    ]
    data = given(
        employees=[("e", None, None, 1000)],
        projects=[],
        work_logs=[],
        write_calls=calls,
    )
    expected = ReferenceStaffModel(data, RATE_CALLS).employees["e"][2]
    assert data.run(queries.rate_replay).collect() == [("e", expected, 50)]
    assert max(plan_sizes[-10:]) <= max(plan_sizes[:10])


def test_overflows_are_resolved_in_blocks_for_affected_employees_only(
    spark, monkeypatch
):
    block_call_counts = []
    original_settle = rate_chain._settle

    def spy_settle(blocks, heads, fold_blocks):
        if "calls" in blocks.columns:
            block_call_counts.append(
                {(x.employee_id, x.block): len(x.calls) for x in blocks.collect()}
            )
        return original_settle(blocks, heads, fold_blocks)

    monkeypatch.setattr(rate_chain, "_settle", spy_settle)
    rates = {"busy": 1000, "a": 2**62, "b": 2**62}
    changes = {call_id: [("busy", 0), ("b", 0)] for call_id in range(7)} | {
        # This call spans two of b's blocks. Without its rate decrease, call 8 also overflows.
        7: [("b", 0), ("b", -50), ("a", 100), ("a", -90), ("stranger", 1)],
        8: [("b", 100), ("a", 50)],
        # This call overflows only while call 8 is assumed to be accepted.
        9: [("a", 50)],
    }
    steps = [
        (id_, call_id, position, None, False, percent)
        for call_id, elements in changes.items()
        for position, (id_, percent) in enumerate(elements)
    ]
    opening_rows = [(id_, rate, 0) for id_, rate in rates.items()]
    chains = apply_steps(
        spark.createDataFrame(opening_rows, ["employee_id", "rate", "step"]),
        spark.createDataFrame(steps, RATE_STEPS.schema),
        block_size=4,
    )
    assert_same_rows(chains.refused.collect(), [(7,), (8,)])
    closing_rows = [("busy", 1000, 7), ("a", 3 * 2**61, 1), ("b", 2**62, 7)]
    assert_same_rows(chains.closing().collect(), closing_rows)
    assert block_call_counts == [
        {("a", 0): 3},
        {("b", 0): 4, ("b", 1): 4, ("b", 2): 1},
        {("a", 0): 3},
    ]


def test_overflowing_call_is_rejected_atomically_and_later_calls_apply(given, store):
    calls = [
        update(1, *[("a", 900)] * 15, *[("b", 900)] * 15),
        # Without this call's rate decrease, call 3 also overflows, but call 4 does not.
        update(2, ("a", 900), ("b", -90), ("c", 10)),
        update(3, ("b", 900), ("a", 800)),
        update(4, ("a", 100), ("c", 50)),
        make_call(5, "index_salaries", {"percent": 500}),
        make_call(6, "index_salaries", {"percent": 100}),
    ]
    employees = [(id_, None, None, 1000) for id_ in "abc"]
    data = given(employees=employees, projects=[], work_logs=[], write_calls=calls)
    replayed = sorted(data.run(queries.rate_replay, store=store).collect())
    assert replayed == [("a", 4 * 10**18, 17), ("b", 202 * 10**16, 16), ("c", 3030, 2)]
    namespace = Namespace(data.spark, store)
    assert_rate_tables_match(namespace, ReferenceStaffModel(data, RATE_CALLS))
    rejected = namespace.read(REJECTED_CALLS).select("call_id", "reason").collect()
    assert sorted(rejected) == [
        (call_id, "rate beyond bigint") for call_id in (2, 3, 5)
    ]


def test_rate_jobs_share_a_store(given, store):
    calls = [
        update(1, (ANA, 10), (ANA, 10)),
        make_call(2, "save_employee", {"employee_id": BEN, "rate": 700}),
    ]
    data = given(
        employees=[(ANA, None, None, 1000), (BEN, None, None, 2000)], write_calls=calls
    )
    data.run(queries.index_salaries, store=store)
    updated = data.run(queries.update_rates, store=store).collect()
    assert sorted(updated) == [(ANA, 1000, 1258, 2), (BEN, 2000, 2040, 0)]
    saved = (
        data.run(queries.save_employees, store=store).select("rate", "origin").collect()
    )
    assert sorted(saved) == [(700, "updated"), (1258, "kept")]

    with pytest.raises(ValueError, match="was by 2%"):
        data.run(queries.index_salaries, percent=10, store=store)
    indexed = data.run(
        queries.index_salaries, percent=10, run_id="second", store=store
    ).collect()
    assert sorted(indexed) == [(ANA, 1258, 10, 1384), (BEN, 700, 12, 784)]
    with pytest.raises(ValueError, match="gets its update_rates calls from"):
        data.run(queries.rate_replay, store=store)


def test_batch_job_rejects_store_owned_by_stream(given, store):
    data = given(
        projects=[],
        work_logs=[],
        write_calls=[make_call(1, "log_work", {"work_hours": 3})],
    )
    data.run(streams.log_work, store=store)
    with pytest.raises(ValueError, match="gets its log_work calls from the stream"):
        data.run(queries.log_work, store=store)


def test_payroll_reads_committed_writes_and_pays_entries_once(given, store):
    log_args = {
        "employee_id": "a",
        "project_id": "p",
        "work_date": "2023-10-03",
        "work_hours": 2,
    }
    data = given(
        employees=[("a", None, None, 1000), ("no rate",)],
        **dict.fromkeys(SCHEMAS.keys() - {"employees", "work_logs", "write_calls"}, ()),
        work_logs=[entry(1, "a", 8), entry(2, "no rate", 5), entry(3, "unknown", 3)],
        write_calls=[update(1, ("a", 50)), make_call(2, "log_work", log_args)],
    )
    data.run(queries.update_rates, store=store)
    data.run(queries.log_work, store=store)
    unpayable = [("no rate", None, 5, None), (None, None, 3, None)]
    slip = ("a", None, 10, 15_000)
    assert_same_rows(
        data.run(queries.payroll, store=store).collect(), [slip, *unpayable]
    )
    assert (
        data.run(queries.project_workers, store=store)
        .filter("place = 3")
        .first()
        .hours_count
        == 10
    )
    statement = "SELECT sum(salary) FROM payroll(DATE '2023-10-01', DATE '2023-10-31')"
    assert data.run(ad_hoc.sql, statement=statement, store=store).first()[0] == 15_000

    for _ in range(2):
        logs = data.run(queries.mark_paid, store=store).orderBy("work_log_id").collect()
        assert [row.is_paid for row in logs] == [True, False, False, True]
    assert [
        row[2:] for row in Namespace(data.spark, store).read(tables.PAY_SLIPS).collect()
    ] == [slip]
    assert_same_rows(data.run(queries.payroll, store=store).collect(), unpayable)


def test_paid_entries_are_archived_once_and_not_flagged_incomplete(given, store):
    data = given(work_logs=[(*entry(1, None, 8)[:-1], True), entry(2, None, 8)])
    assert [
        row.work_log_id for row in data.run(audits.incomplete_entries).collect()
    ] == [2]
    data.run(queries.archive_paid, store=store)
    add_file(data.folder, "work_logs", [(*entry(3, "a", 8)[:-1], True)])
    data.run(queries.archive_paid, store=store)
    archive = Namespace(data.spark, store).read(tables.PAID_ARCHIVE).collect()
    assert sorted(row.work_log_id for row in archive) == [1, 3]


def test_preview_matches_each_call_applied_in_isolation(awkward, empty):
    def sum_hours(model, project):
        return sum(row[3] or 0 for row in model.logs if row[1] == project)

    def check(data):
        initial_model = ReferenceStaffModel(data, [])
        expected = []
        call_names = ("update_rates", "index_salaries", *TIMESHEET_CALLS)
        for call in data.rows(
            f"SELECT DISTINCT * FROM write_calls WHERE call_name IN {call_names}"
        ):
            model = deepcopy(initial_model)
            call_key = (call.call_id, call.call_name)
            if not model.handle(call):
                continue
            for id_, steps in model.history.items():
                expected += [(*call_key, id_, steps[0][0], steps[-1][0])] * (
                    len(steps) > 1
                )
            if call.call_name in TIMESHEET_CALLS:
                id_ = (json.loads(call.args).get("project_id") or "").lower()
                expected += [
                    (
                        *call_key,
                        id_,
                        sum_hours(initial_model, id_),
                        sum_hours(model, id_),
                    )
                ] * (id_ in model.projects)
        assert_same_rows(data.run(queries.call_preview).collect(), expected)

    check_concurrently([awkward, empty], check)


def test_preview_reads_stored_state_without_modifying_it(given, store):
    data = given(
        employees=[(ANA, "Ana", None, 1000)],
        projects=[("p", True, 12)],
        work_logs=[entry(1, ANA, 8)],
        write_calls=[update(1, (ANA, 100))],
    )
    data.run(queries.update_rates, store=store)
    pending_calls = [
        update(2, (ANA, 10)),
        make_call(3, "save_employee", {"employee_id": BEN, "rate": 700}),
        make_call(4, "log_work", {"project_id": "p", "work_hours": 1}),
        make_call(5, "close_project", {"project_id": "p"}),
    ]
    add_file(data.folder, "write_calls", pending_calls)
    files_before = sorted(Path(store).rglob("*"))

    preview_rows = (
        data.run(queries.call_preview, store=store).drop("call_name").collect()
    )
    assert sorted(preview_rows) == [
        (2, ANA, 2000, 2200),
        (4, "p", 8, 9),
        (5, "p", 8, 11),
    ]
    column_by_table = {
        "employees": "rate",
        "rate_history": "rate",
        "projects": "is_active",
        "work_logs": "work_hours",
    }
    rows = [
        (
            call_id,
            table,
            *(state and json.loads(state)[column_by_table[table]] for state in states),
        )
        for call_id, _, table, _, *states in data.run(
            queries.call_preview, full_rows=True, store=store
        ).collect()
    ]
    assert sorted(rows) == [
        (2, "employees", 2000, 2200),
        (2, "rate_history", None, 2200),
        (3, "employees", None, 700),
        (3, "rate_history", None, 700),
        (4, "work_logs", None, 1),
        (5, "projects", True, False),
        (5, "work_logs", None, 3),
    ]
    assert sorted(Path(store).rglob("*")) == files_before


def test_indexation_favours_low_rates_and_is_idempotent(given, store):
    data = given(
        employees=[(str(rate), None, None, rate) for rate in (500, 1000, 1500)]
    )
    for _ in range(2):
        indexed = data.run(queries.index_salaries, store=store).collect()
        assert sorted(row.new_rate for row in indexed) == [520, 1020, 1530]
    namespace = Namespace(data.spark, store)
    assert sorted(row.rate for row in namespace.read(tables.EMPLOYEES).collect()) == [
        520,
        1020,
        1530,
    ]
    assert namespace.read(tables.RATE_HISTORY).count() == 6


def test_bonuses_are_rounded_capped_and_paid_once(given, store):
    hours = {"rounded": 90, "capped": 20, "zero": 99, "spent": 100}
    members = [(project, worker) for project in hours for worker in "ab"]
    data = given(
        projects=[(project, None, 100) for project in hours],
        work_logs=[
            entry(n, w, hours[p] if w == "a" else 0, p)
            for n, (p, w) in enumerate(members)
        ],
        write_calls=[
            make_call(n, "close_project", {"project_id": p})
            for n, p in enumerate(hours)
        ],
    )
    for _ in range(2):
        bonus_df = data.run(queries.close_projects, store=store).select(
            "project_id", "bonus_hours"
        )
        expected = [("rounded", 4), ("capped", 16), ("zero", 0)] * 2 + [("spent", None)]
        assert_same_rows(bonus_df.collect(), expected)


@pytest.mark.parametrize(
    ("review_stale", "flags"),
    [(False, [False, True, True, True]), (True, [True, False, False, True])],
)
def test_entries_are_flagged_for_review_by_work_date(given, review_stale, flags):
    days = [(NOW.date() + timedelta(offset)).isoformat() for offset in (-8, -7, 0, 1)]
    calls = [
        make_call(n, "log_work", {"work_date": day, "work_hours": 3})
        for n, day in enumerate(days)
    ]
    data = given(projects=[], work_logs=[], write_calls=calls)
    outcomes = (
        data.run(queries.log_work, review_stale=review_stale)
        .orderBy("call_id")
        .collect()
    )
    assert [row.required_review for row in outcomes] == flags


def test_overtime_premium_is_added_to_base_rate(given):
    data = given(
        employees=[("a", None, None, 1000), ("b", None, None, 1000)],
        work_logs=[entry(1, "a", 160), entry(2, "b", 170)],
    )
    assert sorted(row.salary for row in data.run(queries.payroll).collect()) == [
        160_000,
        182_500,
    ]
    low_premium_slips = data.run(
        queries.payroll, overtime_premium=Decimal("0.25")
    ).collect()
    assert sorted(row.salary for row in low_premium_slips) == [160_000, 172_500]


def test_project_workers_are_ranked_ascending_or_descending(given):
    hours = {"a": 5, "b": 10, "c": 20, "d": 40}
    logs = [entry(n, worker, hours[worker]) for n, worker in enumerate(hours)]
    logs.append(entry(9, "a", 1, "q"))
    data = given(employees=[(worker,) for worker in hours], work_logs=logs)
    for most_hours, expected in ((False, [5, 10, 20]), (True, [40, 20, 10])):
        ranked_df = data.run(
            queries.project_workers, project_id="p", most_hours=most_hours
        )
        assert [
            row.hours_count for row in ranked_df.orderBy("place").collect()
        ] == expected


def test_sql_routines_match_dataframe_jobs(awkward):
    routines.register(awkward.table("work_logs"), awkward.table("employees"))
    payroll_df = awkward.spark.sql(
        "SELECT * FROM payroll(DATE '2023-10-01', DATE '2023-11-01')"
    )
    assert_same_rows(payroll_df.collect(), awkward.run(queries.payroll).collect())
    project = awkward.value("SELECT mode(project_id) FROM work_logs")
    workers_df = awkward.run(queries.project_workers, project_id=project).drop(
        "project_id", "place"
    )
    sql_workers_df = awkward.spark.sql("SELECT * FROM project_workers(?)", [project])
    assert_same_rows(sql_workers_df.collect(), workers_df.collect())
