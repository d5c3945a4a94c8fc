"""Tests for incremental loads of daily reports. All cafes, managers and phones are fictional."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyhouse.cafes import (
    follow_up,
    insights,
    normalise,
    queries,
    queries_sql,
    tables,
)
from tallyhouse.plans import cafe_chain
from tallyhouse.session import run_concurrently
from tallyhouse.sources.namespace import Namespace
from tallyhouse.streaming import queries as streams
from tests.support.datasets import (
    add_file,
    assert_same_rows,
    corrupted,
    list_data_files,
    write_dataset,
)

MARCH = date(2021, 3, 1)
APRIL = date(2021, 4, 1)
MAY = date(2021, 5, 1)
NEXT_MAY = date(2022, 5, 1)
ANA, BEN = ("Ana", "555-01"), ("Ben", "555-02")
DISTRICTS = [(1, "Centre", 7, "Lindau", [[[(0, 0), (3, 0), (3, 3), (0, 3), (0, 0)]]])]
ALL_TABLES = (*tables.CHAIN_TABLES, tables.QUARANTINE)


def report(
    name, day, check=None, manager=(None, None), menu=None, kind="pizzeria", east=1.0
):
    return day, name, kind, check and Decimal(check), *manager, east, 1.0, menu


def pizzas(*names):
    return '{"Пицца": {%s}}' % ", ".join(f'"{name}": 500' for name in names)


@pytest.fixture
def delivery(spark, tmp_path):
    def write_delivery(name, *reports):
        rows_by_table = {"cafe_reports": reports, "districts": DISTRICTS}
        return write_dataset(spark, tmp_path / name, rows_by_table)

    return write_delivery


def take(store, data):
    chain = Namespace(data.spark, store)
    follow_up.ingest_delivery(chain, data.folder.name, data.table("cafe_reports"))
    return chain


def test_all_reports_reflect_incremental_load(spark, delivery, store):
    first = delivery(
        "first",
        report("A", APRIL, 100, ("ana", ANA[1]), pizzas("plain")),
        report("A", MAY, 200),
        report("B", MAY, 400, BEN, pizzas("old"), east=2.0),
    )
    second = delivery(
        "second",
        report("A", MARCH, None, ANA, pizzas("late", "and", "outdated")),
        report("A", APRIL, 50),
        report("A", MAY, 300),
        report("A", NEXT_MAY, 260, BEN),
        report("B", NEXT_MAY, None, BEN, pizzas("new", "newer"), east=2.0),
        report("C", NEXT_MAY, 900, east=2.5),
    )
    cafe_chain.publish_tables(Namespace(spark, store), first.table("cafe_reports"))
    counts = dict(second.run(queries.daily_load, store=store).collect())
    assert [counts[table.name] for table in ALL_TABLES] == [3, 2, 3, 5, 0]

    label = normalise.TYPE_LABELS["pizzeria"]
    expected = {
        (queries.top_by_type, "place cafe_name avg_check"): [
            (1, "C", 900),
            (2, "B", 400),
            (3, "A", 220),
        ],
        (queries.yearly_change, "cafe_name check_year change_pct"): [
            ("A", 2021, None),
            ("A", 2022, 30),
            ("B", 2021, None),
            ("C", 2022, None),
        ],
        (queries.manager_tenure, "cafe_name manager start_date end_date"): [
            ("A", "Ana", MARCH, APRIL),
            ("A", "Ben", NEXT_MAY, NEXT_MAY),
            ("B", "Ben", MAY, NEXT_MAY),
        ],
        (queries.sales_fact, "avg_check"): [(100,), (300,), (260,), (400,), (900,)],
        (queries.managers, "manager manager_phone"): [ANA, BEN],
        (queries.manager_turnover, "*"): [(1, "A", 2), (2, "B", 1)],
        (queries.restaurants, "cafe_name"): [("A",), ("B",), ("C",)],
        (queries.menu_dishes, "cafe_name dish"): [
            ("A", "plain"),
            ("B", "new"),
            ("B", "newer"),
        ],
        (queries.largest_menu, "*"): [("B", 2)],
        (queries.priciest_dish, "cafe_name dish"): [("A", "plain"), ("B", "new")],
        (queries.closest_pair, "name1 name2"): [("B", "C")],
        (queries.nearest_rival, "cafe_name rival_name"): [
            ("A", "B"),
            ("B", "C"),
            ("C", "B"),
        ],
        (queries.clusters, "cluster_name"): [("A",), ("B",), ("C",)],
        (queries.districts, "cafe_name district_id"): [("A", 1), ("B", 1), ("C", 1)],
        (queries.district_extremes, "*"): [("Centre", 3)],
        (insights.type_counts, "*"): [(label, 3)],
        (insights.menu_categories, "*"): [("Пицца", 2, 3)],
    }

    def check_report(case):
        entry_point, columns = case
        result_df = first.run(entry_point, store=store).select(*columns.split())
        assert_same_rows(result_df.collect(), expected[case])

    run_concurrently(spark, check_report, expected)


def test_out_of_order_deliveries_match_full_rebuild(awkward, store):
    raw_df = awkward.table("cafe_reports")
    rebuilt = Namespace(awkward.spark)
    cafe_chain.publish_tables(rebuilt, raw_df)
    # Put all rows for conflicting names in the first delivery, so that none of them is ever stored.
    conflicts = [name for (name,) in normalise.find_conflicting_names(raw_df).collect()]
    batch_col = F.when(F.col("cafe_name").isin(conflicts), 0).otherwise(
        F.pmod(F.hash("*"), 3)
    )
    chain = Namespace(awkward.spark, store)
    for batch in range(3):
        batch_df = (
            raw_df.withColumn("part", batch_col)
            .filter(F.col("part") == batch)
            .drop("part")
        )
        follow_up.ingest_delivery(chain, str(batch), batch_df)
    assert (
        conflicts
        and min(row.reports for row in chain.read(tables.DELIVERIES).collect()) > 0
    )
    for table in (*ALL_TABLES, tables.CHECK_TOTALS):
        assert_same_rows(chain.read(table).collect(), rebuilt.read(table).collect())


def test_stored_cafe_is_kept_on_conflict_and_rejected_name_stays_excluded(
    delivery, store
):
    conflicting_reports = report("B", MAY), report("B", MAY, east=2.0)
    take(store, delivery("first", report("A", MAY, 1), *conflicting_reports))
    later = delivery(
        "later",
        report("A", MAY, 9, kind="bar"),
        report("A", APRIL, 2),
        report("A", None, 3),
        report("B", APRIL, 4),
        report("C", APRIL, 5),
        report("C", APRIL, 6, kind="bar"),
    )
    chain = take(store, later)
    assert chain.read(tables.RESTAURANTS).select("cafe_name").collect() == [("A",)]
    assert_same_rows(
        chain.read(tables.DAILY_CHECKS).select("avg_check").collect(), [(1,), (2,)]
    )
    assert dict(
        chain.read(tables.QUARANTINE).select("avg_check", "reason").collect()
    ) == {
        9: follow_up.STORED_CONFLICT_REASON,
        3: "report_date: not_null",
        **dict.fromkeys([None, 4, 5, 6], normalise.ATTRIBUTE_CONFLICT_REASON),
    }
    assert_same_rows(
        chain.read(tables.DELIVERIES).collect(), [("first", 3, 2), ("later", 6, 5)]
    )


def test_ingestion_and_reports_skip_unaffected_month_partitions(delivery, store):
    take(store, delivery("first", report("A", MARCH, 1), report("A", MAY, 2)))
    march_files = [
        path
        for path in list_data_files(store, tables.DAILY_CHECKS)
        if "=202103" in str(path)
    ]
    with corrupted(march_files):
        take(store, delivery("second", report("A", MAY, 3), report("A", NEXT_MAY, 4)))
        empty = delivery("nothing")
        chain = take(store, empty)
        assert empty.run(queries.top_by_type, store=store).first().avg_check == Decimal(
            "2.67"
        )
    checks_df = chain.read(tables.DAILY_CHECKS).drop("restaurant_uuid")
    assert_same_rows(checks_df.collect(), [(MARCH, 1), (MAY, 3), (NEXT_MAY, 4)])


@pytest.mark.parametrize("after", [False, True])
def test_interrupted_delivery_is_ingested_exactly_once(
    delivery, store, stop_at_release, after
):
    data = delivery("only", report("A", MAY, 1), report(None, MAY), report(None, MAY))
    stop_at_release(2, after)
    with pytest.raises(InterruptedError):
        take(store, data)
    chain = take(store, data)
    assert [chain.read(table).count() for table in ALL_TABLES] == [1, 0, 0, 1, 2]


def test_deliveries_can_be_reingested_after_rebuild(delivery, store):
    first = delivery("first", report("A", MAY))
    second = delivery("second", report("B", MAY))
    cafe_chain.publish_tables(take(store, second), first.table("cafe_reports"))
    assert first.run(insights.directory, store=store).count() == 1
    assert take(store, second).read(tables.RESTAURANTS).count() == 2


def test_initial_load_matches_full_run(usual):
    usual.assert_matches(usual.run(queries.daily_load), queries_sql.FULL_RUN)


def test_rejects_store_with_missing_tables(delivery, store):
    data = delivery("only", report("A", MAY, 1))
    data.run(queries.restaurants, store=store)
    with pytest.raises(ValueError, match="only some of the café tables"):
        take(store, data)


def test_stream_resumes_after_failure_and_ingests_late_reports(
    delivery, store, stop_at_release
):
    data = delivery("stream", report("A", NEXT_MAY, 150), report("A", None))
    stop_at_release(2, after=True)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        data.run(streams.cafe_reports, store=store)
    add_file(data.folder, "cafe_reports", [report("A", MAY, 100)])
    changes_df = data.run(streams.cafe_reports, store=store).select(
        "check_year", "change_pct"
    )
    assert dict(changes_df.collect()) == {2021: None, 2022: 50}
    assert Namespace(data.spark, store).read(tables.QUARANTINE).count() == 1
