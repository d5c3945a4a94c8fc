"""Test that streams match batch results regardless of arrival order, batching and restarts."""

import json
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import UUID

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import cli
from tallyhouse.cafes import normalise
from tallyhouse.food import site_log
from tallyhouse.sources.calls import HANDLED_CALLS
from tallyhouse.sources.namespace import Namespace
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming import compaction, food, queries, queries_sql, runner, staff
from tests.support.awkward import EdgeCaseTableGenerator
from tests.support.datasets import add_file, corrupted, write_dataset

OUTPUT_TABLE_BY_QUERY = {
    queries.order_status: "order_statuses",
    queries.city_sales: "food_orders",
    queries.log_ingest: "user_logs",
    queries.visitor_lookup: "user_logs",
    queries.cafe_reports: "cafe_reports",
}


def update(call_id, changes):
    elements = [
        {"employee_id": id_, "rate_change": percent} for id_, percent in changes
    ]
    return call_id, datetime(2024, 1, 1), "update_rates", json.dumps(elements)


def count_rows_written(store, table):
    return sum(
        pq.read_metadata(x).num_rows for x in Path(store, table.name).rglob("*.parquet")
    )


def prepend_conflicting_cafes(spark, folder, batches):
    """Move all rows for cafes with conflicting reports into the first batch.

    The stream keeps a stored cafe despite later conflicts, so conflicts must arrive early
    for it to drop the cafe as a full rebuild does.
    """
    full_data = write_dataset(spark, folder, {"cafe_reports": sum(batches, [])})
    conflicting = {
        name
        for (name,) in normalise.find_conflicting_names(
            full_data.table("cafe_reports")
        ).collect()
    }
    first, *later = batches
    moved = [row for rows in later for row in rows if row[1] in conflicting]
    return [
        first + moved,
        *([row for row in rows if row[1] not in conflicting] for rows in later),
    ]


@pytest.mark.parametrize("entry_point", cli.get_entry_points(queries))
def test_stream_matches_batch_despite_late_rows_duplicates_and_restarts(
    spark, tmp_path, given, store, stop_at_release, entry_point
):
    tables = EdgeCaseTableGenerator(seed=2).all()
    source_table = OUTPUT_TABLE_BY_QUERY.get(entry_point, "write_calls")
    null_sort_key = date.min if entry_point is queries.cafe_reports else 0
    # The first and last batches are in order, but random rows from both go to the middle batch.
    rows = sorted(tables[source_table], key=lambda row: row[0] or null_sort_key)
    rng = random.Random(4)
    batches = [[], [], []]
    for index, row in enumerate(rows):
        batches[1 if rng.random() < 0.2 else 2 * (index > len(rows) / 2)].append(row)
    if entry_point is queries.cafe_reports:
        batches = prepend_conflicting_cafes(spark, tmp_path / "whole", batches)
    data = given(**tables | {source_table: batches[0]})
    data.run(entry_point, store=store)

    for batch, after_commit in zip(batches[1:], (True, False)):
        add_file(data.folder, source_table, batch)
        stop_at_release(1, after=after_commit)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            data.run(entry_point, store=store)
        result = data.run(entry_point, store=store)

    data.assert_matches(result, getattr(queries_sql, entry_point.__name__.upper()))
    if entry_point is queries.add_payments:
        ids = [row.payment_id for row in result.collect()]
        assert len(set(ids)) == len(ids)
        assert min(ids) > data.value("SELECT max(payment_id) FROM order_statuses")


def test_status_batch_does_not_rewrite_files_of_other_order_ranges(given, store):
    def run_and_list_files():
        data.run(queries.order_status, store=store)
        return set(Namespace(data.spark, store).read(food.CURRENT_STATUS).inputFiles())

    data = given(order_statuses=[(1, 1, datetime(2021, 1, 1))])
    files_before = run_and_list_files()
    add_file(
        data.folder,
        "order_statuses",
        [(n << 28, 1, datetime(2023, 1, 1)) for n in (-1, 1)],
    )
    assert files_before < run_and_list_files()


def test_small_late_rate_batches_write_only_changed_rows(given, store):
    ids = [str(number) for number in range(200)]
    bulk_update = update(1, [(id_, 100) for id_ in ids])
    data = given(
        employees=[(id_, None, None, 500) for id_ in ids], write_calls=[bulk_update]
    )
    data.run(queries.update_rates, store=store)
    for call_id, percent in ((9, 100), (5, -90), (7, 50)):
        add_file(data.folder, "write_calls", [update(call_id, [("0", percent)])])
        result = data.run(queries.update_rates, store=store)
    assert sorted(result.collect())[:2] == [("0", 1500, 4), ("1", 1000, 1)]
    assert count_rows_written(store, staff.RATE_VERSIONS) == 200 + 3
    assert count_rows_written(store, staff.RATE_UNDO) == 200 + 1 + 2 + 2


def test_rate_stream_compaction_keeps_only_latest_version(given, store, monkeypatch):
    monkeypatch.setattr(runner, "_BATCHES_PER_MERGE", 1)
    data = given(
        employees=[("a", None, None, 500)], write_calls=[update(1, [("a", 100)])]
    )
    data.run(queries.update_rates, store=store)
    add_file(data.folder, "write_calls", [update(2, [("a", 100)])])
    assert data.run(queries.update_rates, store=store).collect() == [("a", 2000, 2)]
    assert Namespace(data.spark, store).read(staff.RATE_VERSIONS).count() == 1


def test_overflow_does_not_fail_stream_and_late_rate_decrease_resolves_it(given, store):
    calls = [update(1, [("a", 900)] * 15), update(3, [("a", 900), ("b", 10)])]
    data = given(employees=[(id_, None, None, 1000) for id_ in "ab"], write_calls=calls)
    assert data.run(queries.update_rates, store=store).collect() == [("a", 10**18, 15)]
    rejected_df = Namespace(data.spark, store).read(staff.OVERFLOWED_CALLS)
    assert rejected_df.collect() == [(3, "rate beyond bigint")]

    add_file(data.folder, "write_calls", [update(2, [("a", -50)])])
    result = data.run(queries.update_rates, store=store).collect()
    assert sorted(result) == [("a", 5 * 10**18, 17), ("b", 1100, 1)]
    assert Namespace(data.spark, store).read(staff.OVERFLOWED_CALLS).isEmpty()


def test_log_batches_are_compacted_without_rewriting_old_files(given, store):
    def make_event(log_id):
        return log_id, "v", None, None, datetime(2023, 1, 1)

    data = given(user_logs=[make_event(n) for n in range(100, 1100)])
    data.run(queries.log_ingest, store=store)
    for n in range(10):
        add_file(
            data.folder,
            "user_logs",
            [make_event(n), make_event(2000 + n), make_event(100)],
        )
    namespace = Namespace(data.spark, store)
    logs_df = stream_table(data.spark, str(data.folder), "user_logs", files_per_batch=1)
    food.ingest_log(namespace, logs_df).awaitTermination()
    assert namespace.read(site_log.LOG).count() == 1020
    assert len(namespace.read(site_log.LOG).inputFiles()) == 4
    assert count_rows_written(store, site_log.LOG) == 1020 + 16


@pytest.mark.parametrize(
    ("entry_point", "call_name", "arguments"),
    [
        (queries.log_work, "log_work", {"work_hours": 8}),
        (
            queries.rate_history,
            "save_employee",
            {"employee_id": str(UUID(int=1)), "rate": 900},
        ),
        (queries.add_payments, "add_payment", {"order_id": 1, "payment_sum": 5}),
        (queries.visitor_lookup, None, None),
    ],
)
def test_compacting_batch_does_not_read_old_large_loads(
    given, store, monkeypatch, entry_point, call_name, arguments
):
    monkeypatch.setattr(runner, "_BATCHES_PER_MERGE", 2)
    monkeypatch.setattr(compaction, "_LARGE_LOAD", 20)
    source_table = OUTPUT_TABLE_BY_QUERY.get(entry_point, "write_calls")

    def ingest_batch(ids, time):
        details = (
            (time, call_name, json.dumps(arguments))
            if call_name
            else ("v", None, None, time)
        )
        add_file(data.folder, source_table, [(id_, *details) for id_ in ids])
        return data.run(entry_point, store=store)

    data = given(projects=[], order_statuses=[(1, 1)])
    for start_id in (0, 20, 40):
        ingest_batch(range(start_id, start_id + 20), datetime(2022, 1, 1))
    with corrupted(Path(store).rglob("*.parquet")):
        ingest_batch([60], datetime(2024, 1, 1))
        result = ingest_batch([60, 61], datetime(2024, 1, 1))
    assert result.count() == 62
    namespace = Namespace(data.spark, store)
    assert (
        len(namespace.loads(HANDLED_CALLS if call_name else site_log.LOG_BY_VISITOR))
        == 3 + 1
    )


def test_running_stream_processes_new_files_in_micro_batches(given, store):
    def make_order(order_id):
        return order_id, datetime(2023, 1, 1), None, None, 7, None, None, Decimal(10)

    data = given(food_orders=[make_order(1)])
    orders_df = stream_table(
        data.spark, str(data.folder), "food_orders", files_per_batch=1
    )
    stream = food.track_city_sales(
        Namespace(data.spark, store), orders_df, every="1 second"
    )
    try:
        stream.processAllAvailable()
        for order_id in (2, 3):
            add_file(data.folder, "food_orders", [make_order(order_id)])
        stream.processAllAvailable()
    finally:
        stream.stop()
    totals = Namespace(data.spark, store).read(food.CITY_SALES).collect()
    assert totals == [(date(2023, 1, 1), 7, 3, 30)]
