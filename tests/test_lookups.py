"""Keyed lookups on stored orders and site events. All users and orders are synthetic test data."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from uuid import UUID

import pytest

from tallyhouse.food import (
    insights,
    lookups,
    monthly_sales,
    orders,
    payments,
    queries,
    queries_sql,
)
from tallyhouse.food.site_log import LOG, LOG_BY_VISITOR, load_quarters
from tallyhouse.plans import audits
from tallyhouse.sources import bucketed
from tallyhouse.sources.calls import REJECTED_CALLS
from tallyhouse.sources.namespace import Namespace
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.staff import queries as staff
from tallyhouse.streaming import queries as streams
from tests.support.datasets import (
    add_file,
    assert_same_rows,
    corrupted,
    list_data_files,
    final_plan,
    find_shuffled_scans,
    read_column_values,
)

MIDNIGHT = datetime(2023, 12, 31)
JUNE = datetime(2023, 6, 1)
NEW_YEAR = datetime(2024, 1, 1, 9)
ANA, BEN = str(UUID(int=10)), str(UUID(int=11))


def make_order(order_id, timestamp, user_id, cost=10):
    return order_id, timestamp, user_id, None, 7, None, None, Decimal(cost)


def add_order(call_id, user_id, timestamp=NEW_YEAR):
    return (
        call_id,
        timestamp,
        "add_order",
        json.dumps({"user_id": user_id, "city_id": 7, "final_cost": 5}),
    )


def event(log_id, visitor, timestamp):
    return log_id, visitor, None, f"event {log_id}", timestamp, None


def get_files_without_values(paths, column, *values):
    """Return the files in buckets or period partitions that contain none of the given values."""

    def get_partition_or_bucket(path):
        return (
            path.parent.name
            if "load_id" not in path.parent.name
            else path.name.split("_")[-1]
        )

    matching = {
        get_partition_or_bucket(path)
        for path in paths
        if set(values) & set(read_column_values(path, column))
    }
    return [path for path in paths if get_partition_or_bucket(path) not in matching]


@pytest.fixture
def shop(given):
    """Ana has order 1 and a pending order request, Ben two orders around midnight, others one each."""
    order_rows = [
        make_order(1, JUNE, ANA),
        make_order(2, MIDNIGHT, BEN),
        make_order(3, None, None),
    ]
    order_rows += [make_order(4, MIDNIGHT + timedelta(microseconds=1), BEN)]
    order_rows += [
        make_order(n, datetime(2022, n % 12 + 1, 1), f"user {n}") for n in range(5, 160)
    ]
    status_rows = [(1, 5, JUNE), (1, 3, MIDNIGHT), (1, None, JUNE), (160, 1, NEW_YEAR)]
    status_rows += [(n, 2, JUNE) for n in range(5, 160)]
    requests = [
        add_order(2, None),
        add_order(1, ANA.upper()),
        add_order(3, "not a uuid"),
    ]
    return given(
        food_orders=order_rows, order_statuses=status_rows, write_calls=requests * 2
    )


@pytest.mark.parametrize("after", [False, True])
def test_append_updates_all_three_lookups_atomically_and_exactly_once(
    shop, store, stop_at_release, after
):
    stop_at_release(3, after)
    with pytest.raises(InterruptedError):
        shop.run(lookups.order_lookups, store=store)
    namespace = Namespace(shop.spark, store)
    assert {namespace.read(table).count() for table in orders.ORDER_TABLES} == {
        161 if after else 159
    }
    assert_same_rows(
        shop.run(lookups.order_lookups, store=store).collect(),
        [
            ("by_id", 153, datetime(2022, 10, 1), "user 153", 10, 2),
            ("by_id", 161, NEW_YEAR, None, 5, None),
            ("by_time", 4, MIDNIGHT + timedelta(microseconds=1), BEN, 10, None),
            ("by_time", 160, NEW_YEAR, ANA, 5, 1),
            ("by_time", 161, NEW_YEAR, None, 5, None),
            ("by_user", 1, JUNE, ANA, 10, 5),
            ("by_user", 160, NEW_YEAR, ANA, 5, 1),
        ],
    )
    rejected_df = Namespace(shop.spark, store).read(REJECTED_CALLS)
    assert rejected_df.select("call_id", "reason").collect() == [(3, "bad user_id")]


def test_lookups_include_appended_orders_and_prune_unrelated_files(shop, store):
    def collect_sorted(entry_point, *columns, **options):
        return sorted(
            shop.run(entry_point, store=store, **options).select(*columns).collect()
        )

    def corrupt_files_except(table, column, *values):
        other_table_files = list_data_files(
            store, *orders.ORDER_TABLES
        ) - list_data_files(store, table)
        other_status_files = get_files_without_values(
            list_data_files(store, payments.STATUSES), "order_id", 1, 160
        )
        return corrupted(
            [
                *other_table_files,
                *other_status_files,
                *get_files_without_values(
                    list_data_files(store, table), column, *values
                ),
            ]
        )

    shop.run(lookups.order_lookups, store=store)
    for table in orders.ORDER_TABLES:
        assert (
            sum(
                len(read_column_values(path, "order_id"))
                for path in list_data_files(store, table)
            )
            == 161
        )
    status_id_columns = ["order_id", "status_id"]
    status_name_columns = ["order_id", "status_name"]
    with corrupt_files_except(orders.ORDERS, "order_id", 1, 160):
        assert collect_sorted(
            lookups.orders_by_id, *status_id_columns, order_ids=[1, 160]
        ) == [(1, 5), (160, 1)]
        assert collect_sorted(queries.order_time, "order_dt", order_id=160) == [
            (NEW_YEAR,)
        ]
    with corrupt_files_except(orders.ORDERS_BY_TIME, "order_id", 160):
        assert collect_sorted(queries.orders_today, "*", today=NEW_YEAR.date()) == [
            (160,),
            (161,),
        ]
    with corrupt_files_except(orders.ORDERS_BY_USER, "user_id", ANA):
        assert collect_sorted(
            lookups.orders_by_user, *status_id_columns, user_ids=[ANA]
        ) == [(1, 5), (160, 1)]
        assert collect_sorted(insights.order_history, "order_id", user_id=ANA) == [
            (1,),
            (160,),
        ]
        assert collect_sorted(queries.user_order_count, "*", user_id=ANA) == [(ANA, 2)]
        expected_statuses = {
            queries.status_latest: "cooking",
            queries.status_highest: "delivered",
        }
        for entry_point, status_name in expected_statuses.items():
            assert collect_sorted(entry_point, *status_name_columns, user_id=ANA) == [
                (1, status_name),
                (160, "created"),
            ]


def test_stored_orders_take_precedence_over_copy_of_raw_orders(shop, store):
    shop.run(insights.order_history, store=store)
    add_file(shop.folder, "food_orders", [make_order(200, JUNE, ANA)])
    shop.run(queries.append_orders, store=store)
    for refresh in (False, True):
        history_df = shop.run(
            insights.order_history, user_id=ANA, refresh=refresh, store=store
        )
        assert sorted(row.order_id for row in history_df.collect()) == [1, 200, 201]


def test_stored_orders_and_statuses_join_without_shuffle_and_match_sql(awkward, store):
    reports = [
        queries.status_latest,
        queries.status_highest,
        queries.unpaid_orders,
        queries.unpaid_status_rows,
        queries.shortcut_differences,
        queries.payment_range,
        queries.sales_ledger,
    ]
    namespace = Namespace(awkward.spark, store)
    orders.ensure_tables(namespace, awkward.table("food_orders"))
    payments.open_tables(namespace, awkward.table("order_statuses"))
    for report in reports:
        reference_sql = getattr(queries_sql, report.__name__.upper())
        awkward.assert_matches(awkward.run(report, store=store), reference_sql)
    orders.add_orders(namespace, awkward.table("write_calls"))
    payments.add_payments(namespace, awkward.table("write_calls"))
    for report in reports:
        assert "hashpartitioning(order_id" in final_plan(awkward.run(report))
        plan = final_plan(awkward.run(report, store=store))
        assert "hashpartitioning(order_id" not in plan and "Broadcast" not in plan


def test_reconciling_a_store_shuffles_only_the_requests(awkward, store):
    namespace = Namespace(awkward.spark, store)
    orders.ensure_tables(namespace, awkward.table("food_orders"))
    payments.open_tables(namespace, awkward.table("order_statuses"))
    payments.add_payments(
        namespace, awkward.table("write_calls").filter("call_id % 2 = 0")
    )
    result_df = awkward.run(queries.payment_reconcile, store=store)
    awkward.assert_matches(result_df, queries_sql.PAYMENT_RECONCILE)
    shuffled_scans = "".join(find_shuffled_scans(final_plan(result_df)))
    assert "write_calls" in shuffled_scans
    assert "payment_sum" not in shuffled_scans and "final_cost" not in shuffled_scans


def test_sales_ledger_salts_skewed_order_id(given, spread, store, monkeypatch):
    payment_rows = [
        (1 if n < 30_000 else n, 2, JUNE, n, Decimal(n)) for n in range(30_100)
    ]
    dataset = given(food_orders=[make_order(1, JUNE, ANA)], order_statuses=payment_rows)
    payments.open_tables(
        Namespace(dataset.spark, store), dataset.table("order_statuses")
    )
    monkeypatch.setattr(bucketed, "_BUCKET_BYTES", 1000)
    ledger_df = queries.sales_ledger(spread, str(dataset.folder), store)
    dataset.assert_matches(ledger_df, queries_sql.SALES_LEDGER)
    assert "_salt" in final_plan(ledger_df)


def test_writes_referencing_missing_parents_are_reported_as_orphans(given, tmp_path):
    work_log = {
        "employee_id": ANA,
        "project_id": BEN,
        "work_date": "2024-01-01",
        "work_hours": 8,
    }
    requests = [
        (1, NEW_YEAR, "add_order", json.dumps({"user_id": ANA})),
        (2, NEW_YEAR, "add_payment", '{"order_id": 1, "payment_sum": 5}'),
        (3, NEW_YEAR, "add_payment", '{"order_id": 2, "payment_sum": 5}'),
        (4, NEW_YEAR, "log_work", json.dumps(work_log)),
    ]
    dataset = given(
        **dict.fromkeys(SCHEMAS, ()) | {"employees": [(ANA,)], "write_calls": requests}
    )
    stores = {name: str(tmp_path / name) for name in ("staff_store", "food_store")}
    dataset.run(queries.append_orders, store=stores["food_store"])
    dataset.run(queries.add_payments, store=stores["food_store"])
    dataset.run(staff.log_work, store=stores["staff_store"])
    assert dataset.run(audits.orphan_keys).collect() == []
    orphans = dataset.run(audits.orphan_keys, **stores).collect()
    assert sorted(orphans) == [("log_project", BEN, 1), ("status_order", "2", 1)]


def test_refresh_reads_only_months_with_new_orders(shop, store):
    def refresh_monthly_sales():
        rows = shop.run(
            insights.monthly_city_sales, refresh=True, store=store
        ).collect()
        return {row.order_month: row[2:] for row in rows if row.order_month.year > 2022}

    june = date(2023, 6, 1)
    december = date(2023, 12, 1)
    january = date(2024, 1, 1)
    assert refresh_monthly_sales() == {june: (1, 10), december: (2, 20)}
    shop.run(queries.append_orders, store=store)
    assert refresh_monthly_sales() == {
        june: (1, 10),
        december: (2, 20),
        january: (2, 10),
    }
    add_file(shop.folder, "write_calls", [add_order(4, BEN, JUNE)])
    shop.run(queries.append_orders, store=store)
    all_files = list_data_files(store, *orders.ORDER_TABLES)
    for skipped_files in (
        [path for path in all_files if path.parent.name != "period=202306"],
        all_files,
    ):
        with corrupted(skipped_files):
            assert refresh_monthly_sales() == {
                june: (2, 15),
                december: (2, 20),
                january: (2, 10),
            }


def test_refresh_matches_rebuild_and_report_totals_agree_after_full_run(usual, store):
    orders.ensure_tables(Namespace(usual.spark, store), usual.table("food_orders"))
    initial_rows = usual.run(insights.monthly_city_sales, store=store).collect()
    total_orders = sum(
        row.order_count for row in usual.run(queries.full_run, store=store).collect()
    )
    refreshed_rows = usual.run(
        insights.monthly_city_sales, refresh=True, store=store
    ).collect()
    stored_orders_df = Namespace(usual.spark, store).read(orders.ORDERS)
    assert_same_rows(
        refreshed_rows, monthly_sales.summarise(stored_orders_df).collect()
    )
    assert (
        len(refreshed_rows) > len(initial_rows)
        and total_orders > usual.table("food_orders").count()
    )
    assert usual.run(insights.order_history, store=store).count() == total_orders
    discount_rows = usual.run(insights.discount_levels, store=store).collect()
    assert sum(row.orders for row in discount_rows) == total_orders


def test_visitor_lookup_includes_each_micro_batch_and_scans_its_bucket_once(
    given, store
):
    other_events = [event(n, f"visitor {n}", JUNE) for n in range(10, 100)]
    dataset = given(
        user_logs=[event(1, "v", JUNE), event(2, "v", NEW_YEAR), *other_events]
    )
    dataset.run(streams.log_ingest, store=store)
    assert dataset.run(queries.visitor_events, visitor="v", store=store).count() == 2
    add_file(
        dataset.folder,
        "user_logs",
        [event(2, "v", NEW_YEAR), event(100, "v", MIDNIGHT)],
    )
    existing_files = list_data_files(store, LOG_BY_VISITOR)
    dataset.run(streams.log_ingest, store=store)
    (new_file,) = list_data_files(store, LOG_BY_VISITOR) - existing_files
    assert read_column_values(new_file, "log_id") == [100]

    with corrupted(
        [
            *list_data_files(store, LOG),
            *get_files_without_values(existing_files, "visitor_uuid", "v"),
        ]
    ):
        events_df = dataset.run(queries.visitor_events, visitor="v", store=store)
        assert final_plan(events_df).count("FileScan") == 1
        assert [row.event_name[6:] for row in sorted(events_df.collect())] == [
            "1",
            "100",
            "2",
        ]
    with pytest.raises(ValueError, match="from the stream"):
        dataset.run(queries.visitor_events, refresh=True, store=store)


def test_visitor_table_matches_log_regardless_of_load_order(given, store):
    def verify_and_get_log_ids():
        namespace = Namespace(dataset.spark, store)
        assert_same_rows(
            *(
                namespace.read(table).select("log_id").collect()
                for table in (LOG, visitor_table)
            )
        )
        return sorted(row.log_id for row in namespace.read(visitor_table).collect())

    dataset = given(user_logs=[event(1, "v", JUNE), event(2, None, None)])
    visitor_table = LOG_BY_VISITOR
    dataset.run(queries.visitor_events, store=store)
    add_file(
        dataset.folder, "user_logs", [event(1, "v", JUNE), event(3, "v", MIDNIGHT)]
    )
    assert (
        dataset.run(
            queries.visitor_events, visitor="v", refresh=True, store=store
        ).count()
        == 3
    )
    dataset.run(queries.logs_by_quarter, store=store)
    assert verify_and_get_log_ids() == [1, 1, 2, 3]
    add_file(dataset.folder, "user_logs", [event(4, "v", JUNE)])
    batch_df = dataset.table("user_logs").filter("log_id > 1")
    load_quarters(Namespace(dataset.spark, store), batch_df, reload=[(2023, 2)])
    assert verify_and_get_log_ids() == [2, 3, 4]
    dataset.run(streams.visitor_lookup, store=store)
    assert verify_and_get_log_ids() == [1, 2, 3, 4]


def test_recent_event_queries_read_only_current_and_later_quarters(given, store):
    timestamps = [
        None,
        datetime(1970, 1, 1),
        JUNE,
        MIDNIGHT,
        MIDNIGHT + timedelta(hours=1),
        NEW_YEAR,
    ]
    dataset = given(
        user_logs=[event(n, "v", timestamp) for n, timestamp in enumerate(timestamps)]
        * 2
    )
    dataset.run(streams.log_ingest, store=store)
    with corrupted(
        path
        for path in list_data_files(store, LOG)
        if max(read_column_values(path, "log_id")) < 3
    ):
        recent_events = dataset.run(queries.logs_since_midnight, store=store).collect()
        assert sorted(recent_events) == [event(n, "v", timestamps[n]) for n in (4, 5)]
        assert (
            dataset.run(queries.logs_after_today, store=store).collect()
            == sorted(recent_events)[1:]
        )
    with corrupted(list_data_files(store, LOG)):
        assert dataset.run(
            queries.logs_since_midnight, today=None, store=store
        ).isEmpty()
