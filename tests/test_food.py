"""Tests for the food delivery jobs. All users and orders are synthetic."""

from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.food import (
    insights,
    orders,
    payments,
    preferences,
    queries,
    queries_sql,
    site_log,
    users,
    visitors,
    visits,
)
from tallyhouse.sources.calls import REJECTED_CALLS
from tallyhouse.sources.namespace import Namespace, Table
from tests.support import brute_force
from tests.support.datasets import (
    add_file,
    assert_same_rows,
    check_concurrently,
    count_scans,
    executed_plan,
)

NOON = datetime(2023, 12, 31, 12)


def test_unmigrated_users_preserve_raw_values(given, store):
    raw_rows = [
        ("broken", "Аня", None, 1, "f", "1990-01-01"),
        (None, "Оля", None, 1, "f", "31.12.1990"),
    ]
    data = given(app_users=raw_rows)
    data.run(queries.migrate_users, store=store)
    failed = Namespace(data.spark, store).read(users.UNMIGRATED_USERS).collect()
    assert_same_rows(
        failed, [(*raw_rows[0], "bad_user_id"), (*raw_rows[1], "bad_birth_date")]
    )


def test_born_near_date_ignores_year_only_in_anniversary_mode(given):
    data = given(app_users=[(None, None, None, 1, None, "1990-01-02")])
    assert data.run(queries.born_near_date).collect() == []
    assert data.run(queries.born_near_date, anniversary=True).collect() == [
        (None, 1, -2)
    ]


def test_today_defaults_to_the_current_date(given):
    now = datetime.now()
    data = given(
        food_orders=[(1, now - timedelta(days=3)), (2, now + timedelta(days=2))]
    )
    assert data.run(queries.orders_today).collect() == [(2,)]


def test_status_and_unpaid_report_variants_differ(given):
    status_log = [(1, 3, NOON), (1, 1, NOON + timedelta(hours=1))]
    data = given(food_orders=[(1, NOON, "u", None, 7)], order_statuses=status_log)
    assert data.run(queries.status_latest).first().status_name == "created"
    assert data.run(queries.status_highest).first().status_name == "cooking"
    assert data.run(queries.unpaid_status_rows).collect() == [(7, 2)]
    assert data.run(queries.unpaid_orders).collect() == [(7, 0)]


@pytest.mark.parametrize(
    ("entry_point", "column"),
    [
        (queries.birthdays, "city_id"),
        (queries.user_order_count, "user_id"),
        (queries.status_latest, "user_id"),
        (queries.status_highest, "user_id"),
        (queries.unpaid_status_rows, "city_id"),
        (queries.unpaid_orders, "city_id"),
        (queries.payment_range, "city_id"),
        (queries.partners, "city_name"),
        (queries.restaurant_avg_price, "rest_code"),
    ],
)
def test_key_filter_returns_matching_subset_of_full_result(usual, entry_point, column):
    all_rows = usual.run(entry_point).collect()
    value = min(row[column] for row in all_rows if row[column] is not None)
    filtered_rows = usual.run(entry_point, **{column: value}).collect()
    assert_same_rows(filtered_rows, [row for row in all_rows if row[column] == value])


@pytest.mark.parametrize(
    ("entry_point", "pushed"),
    [
        (queries.order_time, "EqualTo(order_id,153)"),
        (queries.orders_today, "GreaterThan(order_dt,"),
        (queries.logs_after_today, "GreaterThanOrEqual(event_dt,"),
        (queries.city_ranking, "LessThan(order_dt,"),
        (queries.dishes_by_prefix, "StringStartsWith(dish_name,"),
    ],
)
def test_filters_are_pushed_down_to_scan(usual, entry_point, pushed):
    assert pushed in executed_plan(usual.run(entry_point))


@pytest.mark.parametrize("entry_point", [queries.status_latest, queries.sales_ledger])
def test_scans_large_status_log_once_and_prunes_order_items(awkward, entry_point):
    assert count_scans(awkward, entry_point, "order_statuses") == 1
    assert "order_items" not in executed_plan(awkward.run(entry_point))


def test_avoids_redundant_order_scans(awkward):
    assert count_scans(awkward, insights.daily_takings, "food_orders") == 0
    assert count_scans(awkward, insights.preferences_from_sql, "food_orders") == 1


def test_preferences_are_sorted_when_requested(usual):
    keys = [
        row[:2]
        for row in usual.run(queries.preferences_by_age, in_order=True).collect()
    ]
    assert len(keys) > 100 and keys == sorted(keys)


def test_bestsellers_plan_reuses_exchange(usual):
    result_df = usual.run(queries.bestsellers_by_item)
    result_df.collect()
    assert "ReusedExchange" in executed_plan(result_df)


def test_append_orders_is_idempotent_and_preserves_existing_orders(usual, store):
    for _ in range(2):
        appended_df = usual.run(queries.append_orders, store=store)
        usual.assert_matches(appended_df, queries_sql.APPEND_ORDERS)
    namespace = Namespace(usual.spark, store)
    existing_df = (
        namespace.read(orders.ORDERS).filter("call_id IS NULL").drop("call_id")
    )
    assert sorted(existing_df.collect()) == sorted(usual.table("food_orders").collect())
    call_count = (
        usual.table("write_calls").filter("call_name = 'add_order'").distinct().count()
    )
    assert (
        orders.read_added_orders(namespace).count()
        + namespace.read(REJECTED_CALLS).count()
        == call_count
    )


def test_add_payments_is_atomic_and_idempotent(usual, store, stop_at_release):
    def count_added_rows():
        namespace = Namespace(usual.spark, store)
        tables = payments.STATUSES, payments.PAYMENTS
        return [
            namespace.read(table).filter("call_id IS NOT NULL").count()
            for table in tables
        ]

    stop_at_release(2)
    with pytest.raises(InterruptedError):
        usual.run(queries.add_payments, store=store)
    assert count_added_rows() == [0, 0]
    for _ in range(2):
        usual.run(queries.add_payments, store=store)
    assert count_added_rows() == [len(usual.rows(queries_sql.ADD_PAYMENTS))] * 2


def test_reports_include_orders_and_payments_added_to_store(given, store):
    requests = [
        (1, NOON, "add_order", '{"city_id": 7, "final_cost": 5}'),
        (2, NOON, "add_payment", '{"order_id": 1, "payment_sum": 30}'),
    ]
    order = 1, NOON, "u", None, 7, None, None, Decimal(30)
    created_status = 1, 1, NOON - timedelta(hours=1)
    data = given(
        food_orders=[order], order_statuses=[created_status], write_calls=requests
    )
    assert data.run(queries.unpaid_orders, store=store).collect() == [(7, 1)]
    data.run(queries.append_orders, store=store)
    data.run(queries.add_payments, store=store)
    for entry_point, expected in {
        queries.unpaid_orders: [(7, 0)],
        queries.unpaid_status_rows: [(7, 0)],
        queries.status_latest: [("u", 1, NOON, 30, "paid")],
        queries.payment_range: [(7, 30, 30)],
        queries.sales_ledger: [(1, 1, "u", NOON, 30)],
        insights.daily_takings: [(NOON.date(), 1, 30)],
        queries.payment_reconcile: [
            (1, 1, 30, 30, 0, "settled"),
            (2, 0, 0, 5, -5, "unpaid"),
        ],
    }.items():
        assert sorted(data.run(entry_point, store=store).collect()) == expected


def test_payment_reconciliation_classifies_each_outcome(given):
    costs = {1: 30, 2: 30, 3: 30, 4: 30, 5: None, 6: 30}
    order_rows = [
        (n, NOON, *[None] * 5, cost and Decimal(cost)) for n, cost in costs.items()
    ]
    amounts = [
        (1, 10),
        (1, 20),
        (2, 10),
        (3, 30),
        (5, 30),
        (6, 30),
        (6, None),
        (9, 7),
        (None, 8),
    ]
    paid = [
        (order_id, 2, NOON, n, x and Decimal(x))
        for n, (order_id, x) in enumerate(amounts)
    ]
    overpayment = 1, NOON, "add_payment", '{"order_id": 3, "payment_sum": 30}'
    data = given(
        food_orders=order_rows,
        order_statuses=paid + paid[:1],
        write_calls=[overpayment] * 2,
    )
    assert_same_rows(
        data.run(queries.payment_reconcile).collect(),
        [
            (1, 2, 30, 30, 0, "settled"),
            (2, 1, 10, 30, -20, "underpaid"),
            (3, 2, 60, 30, 30, "overpaid"),
            (4, 0, 0, 30, -30, "unpaid"),
            (5, 1, 30, None, None, "unclear"),
            (6, 2, 30, 30, 0, "unclear"),
            (9, 1, 7, None, None, "unknown_order"),
            (None, 1, 8, None, None, "unknown_order"),
        ],
    )


def test_full_run_recovers_from_interruption_and_persists_reports(
    usual, store, stop_at_release
):
    stop_at_release(4, after=True)
    with pytest.raises(InterruptedError):
        usual.run(queries.full_run, store=store)
    usual.assert_matches(usual.run(queries.full_run, store=store), queries_sql.FULL_RUN)
    namespace = Namespace(usual.spark, store)
    usual.assert_matches(
        namespace.read(preferences.PREFERENCES), queries_sql.PREFERENCES_BY_AGE
    )
    for report in (queries.status_latest, queries.unpaid_orders, queries.sales_ledger):
        stored_df = namespace.read(Table(f"report_{report.__name__}"))
        assert_same_rows(stored_df.collect(), usual.run(report, store=store).collect())


def test_stored_monthly_sales_change_only_on_refresh(given, store):
    data = given(food_orders=[(1, NOON)])
    data.run(insights.monthly_city_sales, store=store)
    add_file(data.folder, "food_orders", [(2, NOON)])
    assert data.run(insights.monthly_city_sales, store=store).first().order_count == 1
    assert (
        data.run(insights.monthly_city_sales, refresh=True, store=store)
        .first()
        .order_count
        == 2
    )


def test_preferences_refresh_matches_full_recompute(awkward, store):
    assert not awkward.run(queries.preferences_refresh, store=store).isEmpty()
    assert awkward.run(queries.preferences_refresh, store=store).isEmpty()
    stored_df = Namespace(awkward.spark, store).read(preferences.PREFERENCES)
    awkward.assert_matches(stored_df, queries_sql.PREFERENCES_BY_AGE)


def test_quarter_partitions_are_overwritten_and_read_independently(usual, store):
    namespace = Namespace(usual.spark, store)
    logs_df = usual.table("user_logs")
    in_q2 = "event_dt >= TIMESTAMP '2023-04-01' AND event_dt < TIMESTAMP '2023-07-01'"
    site_log.load_quarters(namespace, logs_df)
    site_log.load_quarters(
        namespace, logs_df.filter(f"{in_q2} AND event_name = 'pay'"), [(2023, 2)]
    )
    expected_sql = f"FROM user_logs WHERE ({in_q2}) IS NOT TRUE OR event_name = 'pay'"
    usual.assert_matches(namespace.read(site_log.LOG), expected_sql)

    # Corrupt all other quarters so the read succeeds only with partition pruning.
    for path in Path(store).rglob("*.parquet"):
        if "log_year=2023/log_quarter=2" not in str(path):
            path.write_bytes(b"not Parquet")
    q2_df = site_log.read_period(namespace, date(2023, 4, 1), date(2023, 6, 30))
    usual.assert_matches(q2_df, f"FROM user_logs WHERE {in_q2} AND event_name = 'pay'")


def test_late_arriving_rows_do_not_overwrite_their_partition(given, store):
    def make_event(log_id, month):
        return log_id, "v", None, None, datetime(2023, month, 1)

    data = given(
        user_logs=[
            make_event(1, 8),
            make_event(1, 8),
            make_event(2, 10),
            make_event(3, 9),
        ]
    )
    namespace = Namespace(data.spark, store)
    site_log.load_quarters(namespace, data.table("user_logs"))
    add_file(data.folder, "user_logs", [make_event(4, 11), make_event(5, 9), (6,)])
    for _ in range(2):
        site_log.load_quarters(
            namespace, data.table("user_logs").filter("log_id > 2"), [(2023, 4)]
        )
        assert sorted(row.log_id for row in namespace.read(site_log.LOG).collect()) == [
            1,
            1,
            3,
            4,
            5,
            6,
        ]


def test_traffic_deduplicates_events_and_includes_new_rows_on_refresh(given, store):
    data = given(user_logs=[(1, "v", None, None, NOON)] * 2)
    assert data.run(queries.period_traffic, store=store).first().events == 1
    add_file(data.folder, "user_logs", [(2, "v", None, None, NOON)])
    assert (
        data.run(queries.period_traffic, refresh=True, store=store).first().events == 2
    )


@pytest.mark.parametrize(
    ("entry_point", "option", "copy", "table"),
    [
        (queries.visitor_events, "visitor", site_log.LOG_BY_VISITOR, "user_logs"),
        (insights.order_history, "user_id", orders.ORDERS_BY_USER, "food_orders"),
    ],
)
def test_lookup_reads_one_sorted_bucket_and_reflects_refresh(
    given, store, entry_point, option, copy, table
):
    def make_row(row_id, key):
        return (row_id, key) if table == "user_logs" else (row_id, NOON, key)

    def count_matches(**options):
        return len(
            data.run(entry_point, store=store, **{option: "é7"}, **options).collect()
        )

    data = given(
        **{"user_logs": [], table: [make_row(n, f"é{n % 100}") for n in range(300)]}
    )
    data.run(queries.logs_by_quarter, store=store)
    assert count_matches() == 3
    add_file(data.folder, table, [make_row(300, "é7")])
    assert (count_matches(), count_matches(refresh=True)) == (3, 4)

    keys_by_file = {}
    for path in Path(store, copy.name).rglob("*.parquet"):
        keys_by_file[path] = pq.ParquetFile(path).read()[copy.key].to_pylist()
        assert keys_by_file[path] == sorted(keys_by_file[path])
    (bucket,) = {
        path.parent.name for path in keys_by_file if "é7" in keys_by_file[path]
    }
    # Corrupt all other buckets so the read succeeds only with bucket pruning.
    other_files = [path for path in keys_by_file if path.parent.name != bucket]
    for path in other_files:
        path.write_bytes(b"not Parquet")
    assert len(other_files) > 8 and count_matches() == 4


def test_visitor_events_are_numbered_consecutively_across_slices(given):
    times = [
        datetime(1969, 12, 31, 23),
        NOON,
        NOON,
        NOON + timedelta(hours=1),
        None,
        None,
    ]
    ids = [9, 2, 3, 1, 5, 2**40]
    data = given(
        user_logs=[(id_, "v", None, str(n), times[n]) for n, id_ in enumerate(ids)]
    )
    events = visitors.sequence_visitor_events(data.table("user_logs")).collect()
    assert sorted(row[1:4] for row in events) == [
        (n + 1, ids[n], str(n)) for n in range(6)
    ]


def test_visit_funnel_splits_on_gaps_over_30_minutes_and_enforces_step_order(
    given, store
):
    event_names = ["pay", "open_dish", "checkout", "add_to_cart", "checkout", "pay"]
    times = [
        NOON + timedelta(minutes=30 * n + 7, microseconds=n // 5) for n in range(6)
    ]
    logs = [
        (n, "v", "u" if n == 1 else None, event_names[n], times[n]) for n in range(6)
    ]
    data = given(user_logs=logs * 2)
    assert sorted(data.run(queries.visit_funnel, store=store).collect()) == [
        ("v", times[0], times[4], 5, "u", 3),
        ("v", times[5], times[5], 1, None, 0),
    ]
    counts = Namespace(data.spark, store).read(visits.QUARTER_FUNNEL).collect()
    assert sorted(counts) == [(2023, 4, 0, 1), (2023, 4, 3, 1)]


@pytest.mark.parametrize("pause", [timedelta(0), timedelta(minutes=20)])
def test_funnel_step_matches_sequential_reference_for_all_six_event_sequences(
    given, pause
):
    funnel = ["open_dish", "add_to_cart", "checkout", "pay"]
    logs = []
    expected = []
    for event_names in product(funnel, repeat=6):
        visitor, step = " ".join(event_names), 0
        for index, name in enumerate(event_names):
            logs.append((len(logs), visitor, None, name, NOON + index * pause))
            step += funnel[step : step + 1] == [name]
        expected.append((visitor, step))
    sessions_df = visits.sessionize_events(given(user_logs=logs).table("user_logs"))
    assert_same_rows(
        sessions_df.select("visitor_uuid", "funnel_step").collect(), expected
    )


def test_visitor_identities_match_brute_force_connected_components(datasets):
    def check(data):
        pairs = data.rows(
            "SELECT visitor_uuid, user_id FROM user_logs WHERE visitor_uuid NOTNULL"
        )
        edges = [(("v", v), ("v", v) if u is None else ("u", u)) for v, u in pairs]
        expected = []
        nodes = {node for edge in edges for node in edge}
        for component in set(brute_force.groups(nodes, edges).values()):
            visitor_ids = [
                node_id for node_type, node_id in component if node_type == "v"
            ]
            summary = (
                min(visitor_ids),
                len(visitor_ids),
                len(component) - len(visitor_ids),
            )
            expected += [(visitor_id, *summary) for visitor_id in visitor_ids]
        assert_same_rows(data.run(queries.visitor_identities).collect(), expected)

    check_concurrently(datasets, check)


def test_approximate_audience_counts_are_within_tolerance(datasets):
    exact_sql = """
        SELECT year(event_dt) AS y, quarter(event_dt) AS q, count(*), count(DISTINCT visitor_uuid),
            count(DISTINCT user_id)
        FROM user_logs WHERE event_dt IS NOT NULL GROUP BY ROLLUP (y, q)"""

    def check(data):
        actual = {
            row[:3]: row[3:] for row in data.run(queries.quarter_visitors).collect()
        }
        expected = {
            row[:3]: pytest.approx(row[3:], rel=0.03, abs=1)
            for row in data.rows(exact_sql)
        }
        assert actual == expected

    check_concurrently(datasets, check)


def test_payment_quantiles_are_observed_values_within_rank_tolerance(datasets):
    exact_sql = f"""
        SELECT city_id, list(payment_sum ORDER BY payment_sum)
        FROM {queries_sql.PAYMENTS} JOIN food_orders USING (order_id)
        WHERE payment_sum IS NOT NULL GROUP BY city_id"""

    def check(data):
        amounts_by_city = dict(data.rows(exact_sql))
        rows = data.run(queries.payment_quantiles).collect()
        assert dict(row[:2] for row in rows) == {
            city: len(amounts) for city, amounts in amounts_by_city.items()
        }
        for city, count, *estimates in rows:
            for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
                min_rank = bisect_left(amounts_by_city[city], estimate) + 1
                max_rank = bisect_right(amounts_by_city[city], estimate)
                tolerance = 0.001 * count + 1
                assert (
                    min_rank <= max_rank
                    and min_rank - tolerance <= quantile * count <= max_rank + tolerance
                )

    check_concurrently(datasets, check)


def test_finds_frequent_dishes_when_cardinality_exceeds_sketch_capacity(
    datasets, given
):
    items = [f"rare {n}" for n in range(90_000)]
    items += [
        f"common {frequency}"
        for frequency in range(100, 300, 4)
        for _ in range(frequency)
    ]
    lines = [
        {"item": item} for item in np.random.default_rng(1).permutation(items).tolist()
    ]
    high_cardinality_data = given(
        food_orders=[(n, *[None] * 7, lines[n::500]) for n in range(500)]
    )
    exact_sql = f"SELECT item, count(*) FROM {queries_sql.ORDER_LINES} WHERE item NOTNULL GROUP BY 1"

    def check(data):
        counts = dict(data.rows(exact_sql))
        rows = data.run(queries.frequent_dishes).collect()
        total = sum(counts.values())
        frequent_items = {
            item for item, count in counts.items() if count >= 0.002 * total
        }
        assert frequent_items <= {row.item for row in rows}
        for item, estimate, reported_total in rows:
            assert reported_total == total and counts[item] >= 0.0015 * total
            assert abs(estimate - counts[item]) <= 0.0005 * total

    check_concurrently([*datasets, high_cardinality_data], check)


def test_unpaid_risk_ranks_held_out_orders(datasets, usual):
    holdout_sql = """
        SELECT order_id, count(status_id) FILTER (status_id = 2) = 0 AS unpaid
        FROM food_orders LEFT JOIN order_statuses USING (order_id)
        WHERE order_dt >= TIMESTAMP '2023-07-01' GROUP BY order_id"""

    def check(data):
        scored_df = data.run(queries.unpaid_risks)
        data.assert_matches(scored_df.filter(F.col("risk").between(0, 1)), holdout_sql)
        if data is usual:
            rows = scored_df.collect()
            unpaid_scores = [row.risk for row in rows if row.unpaid]
            paid_scores = [row.risk for row in rows if not row.unpaid]
            assert (
                np.sign(np.subtract.outer(unpaid_scores, paid_scores)).mean() + 1
            ) / 2 > 0.68

    check_concurrently(datasets, check)


def test_holdout_statuses_do_not_leak_into_risk_scores(given):
    train_time = datetime(2023, 1, 1)
    order_rows = [
        (n, train_time if n < 30 else NOON, f"u{n % 3}", "app", n % 2)
        for n in range(40)
    ]
    data = given(
        food_orders=order_rows,
        order_statuses=[(n, 2, train_time) for n in range(30) if n % 3],
    )
    before = data.run(queries.unpaid_risks).orderBy("order_id").collect()
    add_file(data.folder, "order_statuses", [(n, 2, NOON) for n in range(30, 40)])
    after = data.run(queries.unpaid_risks).orderBy("order_id").collect()
    assert [row.unpaid for row in before + after] == [True] * 10 + [False] * 10
    assert [row.risk for row in after] == pytest.approx([row.risk for row in before])
