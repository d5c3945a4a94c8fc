"""Tests for staff jobs that read each other's stored tables. All people and calls are synthetic."""

import json
from datetime import date, datetime, timedelta
from itertools import groupby, pairwise

import pytest

from tallyhouse.sources.calls import REJECTED_CALLS
from tallyhouse.sources.namespace import Namespace
from tallyhouse.staff import audits, insights, queries, tables
from tests.support.datasets import (
    add_file,
    assert_same_rows,
    corrupted,
    list_data_files,
)

NOVEMBER = date(2023, 11, 6)
DECEMBER = date(2023, 12, 4)


def make_january_date(day):
    return date(2024, 1, day)


def make_log_work_call(call_id, day, hours, employee="ANA", project="open"):
    entry = {"employee_id": employee, "project_id": project, "work_date": str(day)}
    return (
        call_id,
        datetime(2024, 1, 10),
        "log_work",
        json.dumps(entry | {"work_hours": hours}),
    )


def change(call_id, day, percent, employee="ana"):
    elements = [{"employee_id": employee, "rate_change": percent}]
    return call_id, datetime(2024, 1, day, 9), "update_rates", json.dumps(elements)


@pytest.fixture
def office(given):
    return given(
        employees=[("ana", "Ana", None, 1000), ("ben", "Ben", None, None)],
        projects=[("open", True), ("closed", False)],
        work_logs=[
            (1, "ana", "open", NOVEMBER, 1, True, True),
            (2, "ana", "open", NOVEMBER, 2, False, False),
            (3, "ana", "open", DECEMBER, 4, False, False),
            (4, "ana", "open", DECEMBER, 8, True, None),
            (5, "ana", "open", DECEMBER, None, False, False),
            (6, "ana", None, None, 3, False, False),
            (7, "ben", "open", DECEMBER, 5, False, False),
            (8, None, "open", DECEMBER, 6, False, False),
        ],
        write_calls=[
            *[
                make_log_work_call(1, DECEMBER, 10),
                make_log_work_call(2, DECEMBER, 17),
                make_log_work_call(3, make_january_date(3), 7),
            ]
            * 2,
            make_log_work_call(4, DECEMBER, 25),
            make_log_work_call(5, DECEMBER, 1, project="closed"),
        ],
    )


@pytest.mark.parametrize(
    ("release", "after"), [(3, True), (4, False), (4, True), (5, True)]
)
def test_cycle_logs_pays_and_archives_exactly_once(
    office, store, stop_at_release, release, after
):
    stop_at_release(release, after)
    with pytest.raises(InterruptedError):
        office.run(queries.timesheet_cycle, store=store)
    assert_same_rows(
        office.run(queries.timesheet_cycle, store=store).collect(),
        [
            ("ana", "archived", 3, 1, 1 + 4 + 10),
            ("ana", "review", 3, 2, 8 + 17 + 7),
            ("ana", "payable", 1, 0, 2),
            ("ana", "blocked", 2, 0, 3),
            ("ben", "blocked", 1, 0, 5),
            (None, "blocked", 1, 0, 6),
        ],
    )

    def read_rows(table, *columns):
        return Namespace(office.spark, store).read(table).select(*columns).collect()

    assert read_rows(tables.PAY_SLIPS, "full_name", "worked_hours", "salary") == [
        ("Ana", 14, 14_000)
    ]
    assert sorted(read_rows(tables.PAID_ARCHIVE, "work_hours")) == [(1,), (4,), (10,)]
    assert sorted(read_rows(tables.REVIEW_QUEUE, "work_hours")) == [(7,), (8,), (17,)]
    assert sorted(read_rows(tables.WORK_LOGS, "work_log_id")) == [
        (n,) for n in range(1, 12)
    ]
    assert sorted(read_rows(REJECTED_CALLS, "reason")) == [
        ("invalid_hours",),
        ("project_closed",),
    ]


def test_next_cycle_prunes_other_months_and_audits_read_all_partitions(office, store):
    def run_query(entry_point, *columns, **options):
        return sorted(
            office.run(entry_point, store=store, **options).select(*columns).collect()
        )

    office.run(queries.timesheet_cycle, store=store)
    data_files = list_data_files(store, tables.WORK_LOGS, tables.PAID_ARCHIVE)
    with corrupted(path for path in data_files if path.parent.name != "period=202311"):
        office.run(
            queries.mark_paid, first_day=NOVEMBER, last_day=NOVEMBER, store=store
        )
        archive_df = office.run(queries.archive_paid, store=store)
    assert sorted(row.work_hours for row in archive_df.collect()) == [1, 2, 4, 10]

    period = {"first_day": DECEMBER, "last_day": make_january_date(31)}
    assert run_query(audits.review_queue, "work_hours", **period) == [(7,), (17,)]
    assert run_query(audits.future_entries, "work_hours") == [(7,)]
    assert run_query(audits.overbooked_days, "*") == [("ana", DECEMBER, 39, 5)]
    assert ("ana", 3, 24) in office.run(insights.unpaid_hours, store=store).collect()

    add_file(office.folder, "write_calls", [change(6, 11, 50)])
    assert run_query(audits.requested_rate_changes, "call_id") == [(6,)]
    office.run(queries.update_rates, store=store)
    assert run_query(audits.requested_rate_changes, "call_id") == []
    assert ("ana", "Ana", 1500) in office.run(insights.rate_list, store=store).collect()


def test_historic_cost_uses_rate_as_of_work_date(office, store):
    changes = [
        change(6, 3, 100),
        change(7, 3, 50),
        change(8, 5, None),
        change(9, 4, 10, "ben"),
    ]
    days = [
        date(2020, 12, 25),
        date(2020, 12, 26),
        make_january_date(2),
        make_january_date(4),
        make_january_date(5),
    ]
    entries = [
        make_log_work_call(10 + n, day, 1, project="new") for n, day in enumerate(days)
    ]
    add_file(office.folder, "write_calls", changes + entries)
    for _ in range(2):
        assert_same_rows(
            office.run(queries.historic_cost, store=store).collect(),
            [
                ("open", 42 * 1000 + 7 * 3000, 3),
                ("new", 2 * 1000 + 3000, 2),
                (None, 0, 1),
            ],
        )
    periods = sorted(
        Namespace(office.spark, store).read(tables.RATE_PERIODS).collect(), key=str
    )
    assert periods[:3] == [
        ("ana", 1000, days[1], make_january_date(2)),
        ("ana", 3000, make_january_date(3), make_january_date(4)),
        ("ana", None, make_january_date(5), None),
    ]
    for day, rate in (
        (days[0], None),
        (make_january_date(2), 1000),
        (make_january_date(3), 3000),
        (make_january_date(9), None),
    ):
        rates_df = office.run(queries.rates_on, day=day, store=store).select(
            "employee_id", "rate"
        )
        assert dict(rates_df.collect()) == {"ana": rate, "ben": None}


def test_rate_periods_have_no_gaps_and_end_at_the_current_rate(awkward, store):
    awkward.run(queries.historic_cost, store=store)
    namespace = Namespace(awkward.spark, store)
    rows = (
        namespace.read(tables.RATE_PERIODS)
        .orderBy("employee_id", "first_day")
        .collect()
    )
    latest_periods = {}
    for employee, periods in groupby(rows, lambda row: row.employee_id):
        *_, latest_periods[employee] = periods = list(periods)
        assert all(
            a.last_day + timedelta(1) == b.first_day for a, b in pairwise(periods)
        )
    expected = {
        row.employee_id: (row.rate, None)
        for row in namespace.read(tables.EMPLOYEES).collect()
    }
    assert {
        id_: (row.rate, row.last_day) for id_, row in latest_periods.items()
    } == expected
    assert len(rows) > len(latest_periods)
