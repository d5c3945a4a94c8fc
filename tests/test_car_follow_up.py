"""Tests for incremental loads of car sales. All names and phone numbers are fictional."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.cars import insights, normalise, queries, queries_sql, tables
from tallyhouse.plans import car_shop
from tallyhouse.sources.calls import REJECTED_CALLS
from tallyhouse.sources.namespace import Namespace, Table
from tests.support import brute_force
from tests.support.datasets import assert_same_rows, check_concurrently, write_dataset

FIRST_SALE = (
    1,
    "Orion Q, red",
    None,
    Decimal(5),
    date(2020, 1, 1),
    "Ana Lee",
    "+1",
    0,
    "Westland",
)


def deliveries(*records, first_id=1):
    return [
        (n, datetime(2024, 1, 1), "copy_car_sale", x)
        for n, x in enumerate(records, first_id)
    ]


def test_incremental_load_matches_full_load(datasets, tmp_path):
    def check(data):
        store_dir = tmp_path / data.folder.name
        calls = data.rows(
            "SELECT DISTINCT * FROM write_calls WHERE call_name = 'copy_car_sale'"
        )
        records = filter(
            None, (brute_force.parse_csv_sale(call.args) for call in calls)
        )
        all_rows = {"car_sales_raw": [*data.rows("FROM car_sales_raw"), *records]}
        combined = write_dataset(data.spark, store_dir / "together", all_rows)
        before, after = (
            Counter(row.brand for row in x.rows(queries_sql.SALES_FACT))
            for x in (data, combined)
        )
        result = data.run(queries.incremental_load, store=str(store_dir)).collect()
        assert_same_rows(
            result, [(brand, before[brand], after[brand]) for brand in after]
        )

        shop = Namespace(data.spark, f"{store_dir}/shop")
        brands_df = shop.read(tables.BRANDS).join(
            shop.read(tables.COUNTRIES), "origin_key"
        )
        for df, sql in [
            (normalise.read_denormalised_sales(shop), queries_sql.SALES_FACT),
            (shop.read(tables.COUNTRIES), queries_sql.COUNTRIES),
            (brands_df, f"SELECT brand, origin FROM ({queries_sql.BRANDS})"),
            (shop.read(tables.MODELS).join(brands_df, "brand_key"), queries_sql.MODELS),
            (shop.read(tables.COLOURS), queries_sql.COLOURS),
            (shop.read(tables.CUSTOMERS), queries_sql.CUSTOMERS),
            (shop.read(Table("report_brand_year_price")), queries_sql.BRAND_YEAR_PRICE),
        ]:
            combined.assert_matches(df, sql)

    check_concurrently(datasets, check)


def test_new_customers_and_fuel_values_fan_out_existing_sales_and_preserve_keys(
    given, store, tmp_path, stop_at_release
):
    def read_snapshot():
        shop = Namespace(data.spark, f"{store}/shop")
        all_tables = *tables.SHOP_TABLES, tables.QUARANTINE, REJECTED_CALLS
        return {table: set(shop.read(table).collect()) for table in all_tables}

    duplicate = '2,"Orion Q, red",null,5,2020-01-01,Dr. Ana Lee,+1,0,Westland'
    data = given(car_sales_raw=[FIRST_SALE], write_calls=deliveries(duplicate))
    assert data.run(queries.incremental_load, store=store).collect() == [
        ("Orion", 1, 1)
    ]
    before = read_snapshot()

    calls = deliveries(
        '3,"Vega X, blue",6.5,7,2021-01-01,Ben Ray,+1,0,null',
        '4,"Orion Q, blue",4.5,9,2022-01-01,Cy Fox,+2,0,Eastland',
        '5,"Orion Q, red",null,null,2022-01-01,Cy Fox,+2,0,null',
        "cut off",
        first_id=2,
    )
    delivery_dir = str(
        write_dataset(data.spark, tmp_path / "later", {"write_calls": calls}).folder
    )
    for is_after in (False, True):
        stop_at_release(1, is_after)
        with pytest.raises(InterruptedError):
            data.run(queries.incremental_load, delivery_dir=delivery_dir, store=store)
        assert (read_snapshot() == before) != is_after
    after = read_snapshot()
    result = data.run(
        queries.incremental_load, delivery_dir=delivery_dir, store=store
    ).collect()
    # The first sale now joins to two customers and two fuel values; Cy's joins to both fuel values.
    assert (
        sorted(result) == [("Orion", 1, 2 * 2 + 2), ("Vega", 0, 2)]
        and read_snapshot() == after
    )

    assert all(
        before[table] < after[table] for table in before if table is not tables.BRANDS
    )
    origins = dict(after[tables.COUNTRIES])
    brands = {
        (key, brand, origins[origin]) for key, brand, origin in after[tables.BRANDS]
    }
    assert brands == {(1, "Orion", "Eastland"), (2, "Vega", "Germany")}
    assert [row.reason for row in after[tables.QUARANTINE]] == ["price: not_null"]
    assert [row.args for row in after[REJECTED_CALLS]] == ["cut off"]
    with pytest.raises(ValueError, match="from the follow-up loads"):
        car_shop.publish_tables(
            Namespace(data.spark, f"{store}/shop"), data.table("car_sales_raw")
        )


def test_reports_from_store_reflect_incremental_load_without_raw_data(
    given, store, tmp_path
):
    calls = deliveries(
        '2,"Orion Q, blue",null,9,2020-03-01,Ben Ray,+1,10,Westland',
        '3,"Vega X, red",6.5,7,2021-01-01,Cy Fox,+2,0,null',
    )
    data = given(car_sales_raw=[FIRST_SALE], write_calls=calls)
    data.run(queries.incremental_load, store=store)

    def run_report(entry_point, **options):
        return entry_point(
            data.spark, str(tmp_path / "absent"), store=store, **options
        ).collect()

    shared = "+1", "Orion Q, Orion Q"
    for entry_point, expected in {
        queries.null_share: [(2, 50)],
        queries.brand_year_price: [("Orion", 2020, 7), ("Vega", 2021, 7)],
        queries.by_customer: [
            ("Ana Lee", *shared),
            ("Ben Ray", *shared),
            ("Cy Fox", "+2", "Vega X"),
        ],
        queries.origin_price_range: [("Westland", 10, 5), ("Germany", 7, 7)],
        queries.phone_prefix_count: [(2,)],
        insights.monthly_volume: [(2020, 1, 1, 5), (2020, 3, 1, 9), (2021, 1, 1, 7)],
        insights.brand_ranking: [(2020, "Orion", 2, 1), (2021, "Vega", 1, 1)],
        insights.model_colours: [("Orion", "Q", "blue, red"), ("Vega", "X", "red")],
        insights.discount_bands: [
            ("Orion", "none", 1),
            ("Orion", "small", 1),
            ("Vega", "none", 1),
        ],
        insights.cost_of_discounts: [(2020, 14, 1), (2021, 7, 0)],
    }.items():
        assert_same_rows(run_report(entry_point), expected)
    assert run_report(queries.monthly_price, year=2020) == [
        (1, 2020, 5),
        (3, 2020, 9),
        (None,) * 3,
    ]
