"""Tests for the car sales jobs. All names and phone numbers are fictional."""

import math
from datetime import date
from decimal import Decimal
from statistics import mean

import pytest

from tallyhouse.cars import insights, normalise, parsing, queries, queries_sql, tables
from tallyhouse.operators.constraints import ConstraintError
from tallyhouse.sources.calls import REJECTED_CALLS
from tallyhouse.sources.namespace import Namespace, Table
from tallyhouse.sources.strict_csv import write_csv
from tests.support import brute_force
from tests.support.datasets import assert_same_rows, check_concurrently, count_scans

HEADER = "sale_id,auto,gasoline_consumption,price,sale_date,person,phone,discount,brand_origin"


def make_sale(
    sale_id,
    auto="Orion Q, red",
    person="Ana Lee",
    day=date(2022, 1, 5),
    origin="Östland",
):
    return sale_id, auto, None, Decimal(100 + sale_id), day, person, "+1-555", 0, origin


def write_sales_csv(output_dir, *records):
    output_dir.mkdir()
    (output_dir / "sales.csv").write_text("\n".join([HEADER, *records]) + "\n")
    return str(output_dir)


def test_parses_car_and_customer_fields(given):
    data = given(
        car_sales_raw=[
            make_sale(1, "Orion Model Q, dark red", "Dr. Ana Lee PhD", origin=None)
        ]
    )
    parsed = parsing.parse_sales(data.table("car_sales_raw")).first()
    assert parsed[-6:] == ("Orion", "Model Q", "dark red", "Ana", "Lee", "Germany")


def test_empty_months_collapse_to_one_row_unless_gaps_are_filled(given):
    data = given(car_sales_raw=[make_sale(1), make_sale(2, day=date(2022, 3, 1))])
    collapsed = data.run(queries.monthly_price).collect()
    assert collapsed == [(1, 2022, 101), (3, 2022, 102), (None, None, None)]
    filled = data.run(queries.monthly_price, fill_gaps=True).collect()
    assert filled == [
        (month, 2022, {1: 101, 3: 102}.get(month)) for month in range(1, 13)
    ]


def test_csv_calls_are_staged_or_quarantined(datasets, tmp_path):
    def check(data):
        store = str(tmp_path / data.folder.name)
        calls = data.rows(
            "SELECT DISTINCT * FROM write_calls WHERE call_name = 'copy_car_sale'"
        )
        parsed = {call: brute_force.parse_csv_sale(call.args) for call in calls}
        expected = [
            (call.call_id, bool(row), *(row or [None] * 9))
            for call, row in parsed.items()
        ]
        for _ in range(2):
            assert_same_rows(
                data.run(queries.csv_check, store=store).collect(), expected
            )
        rejected_df = (
            Namespace(data.spark, store).read(REJECTED_CALLS).dropna(subset="reason")
        )
        invalid_calls = [call for call in calls if not parsed[call]]
        assert_same_rows(rejected_df.drop("reason").collect(), invalid_calls)

    check_concurrently(datasets, check)


def test_csv_load_is_atomic_and_idempotent(spark, store, tmp_path):
    first, second = (
        f'{n},"Orion Q, red",null,5,2020-01-01,Ana,+1,0,null' for n in (1, 2)
    )
    invalid_record = first.replace(",5,", ",x,")
    valid_dir = write_sales_csv(tmp_path / "good", first)
    queries.csv_load(spark, valid_dir, store)
    with pytest.raises(Exception, match="bad price"):
        queries.csv_load(
            spark, write_sales_csv(tmp_path / "bad", second, invalid_record), store
        )
    with pytest.raises(ConstraintError, match="sale_id: unique"):
        queries.csv_load(
            spark, write_sales_csv(tmp_path / "twice", second, second), store
        )
    assert [
        row.sale_id for row in queries.csv_load(spark, valid_dir, store).collect()
    ] == [1]


def test_csv_load_accepts_long_strings_and_rejects_modified_sale(
    spark, store, tmp_path
):
    record = f'1,"Orion Q, red",null,5,2020-01-01,{"Ana " * 20},+1,0,null'
    queries.csv_load(spark, write_sales_csv(tmp_path / "first", record), store)
    with pytest.raises(ConstraintError, match="sale_id: unique"):
        queries.csv_load(
            spark,
            write_sales_csv(tmp_path / "changed", record.replace(",5,", ",6,")),
            store,
        )
    (staged,) = Namespace(spark, store).read(tables.STAGED_SALES).collect()
    assert (staged.price, staged.person) == (5, "Ana " * 20)


def test_resent_sales_are_deduplicated(given):
    def make_priced_sale(sale_id, price, discount):
        return (
            *make_sale(sale_id)[:3],
            Decimal(price),
            date(2022, 1, 5),
            "Ana",
            "+1",
            discount,
        )

    data = given(
        car_sales_raw=[
            make_priced_sale(1, 150, 0),
            make_priced_sale(2, 50, 50),
            make_priced_sale(3, 50, 50),
        ]
    )
    assert data.run(insights.monthly_volume).collect() == [(2022, 1, 2, 200)]
    assert data.run(insights.brand_ranking).collect() == [(2022, "Orion", 2, 1)]
    assert data.run(insights.cost_of_discounts).collect() == [(2022, 200, 50)]
    assert data.run(insights.bargains).collect() == [(2, "Orion", "Q", 2022, 50, 100)]
    bands = data.run(insights.discount_bands).collect()
    assert sorted(bands) == [("Orion", "large", 1), ("Orion", "none", 1)]


def test_customers_can_be_sorted_by_name(awkward):
    names = [
        row.person for row in awkward.run(queries.by_customer, in_order=True).collect()
    ]
    assert len(names) > 3 and names == sorted(names)


def test_fully_discounted_sale_is_reported_and_excluded_from_price_range(given, store):
    free_sale = *make_sale(2)[:7], 100, "Östland"
    data = given(car_sales_raw=[make_sale(1), free_sale])
    assert data.run(queries.origin_price_range, store=store).collect() == [
        ("Östland", 101, 101)
    ]
    assert Namespace(data.spark, store).read(tables.FULLY_DISCOUNTED).collect() == [
        free_sale
    ]


@pytest.mark.parametrize(
    "entry_point", [queries.brand_year_price, queries.monthly_price]
)
def test_large_sales_table_is_scanned_once(awkward, entry_point):
    assert count_scans(awkward, entry_point, "car_sales_raw") == 1


def test_customer_merge_preserves_existing_keys(awkward, store):
    shop = Namespace(awkward.spark, store)
    parsed_df = parsing.parse_sales(awkward.table("car_sales_raw"))
    snapshots = []
    for batch, sales_df in enumerate(
        [parsed_df.filter("phone = '+1'"), parsed_df, parsed_df], 1
    ):
        normalise.merge_customers(shop, sales_df, batch)
        snapshots.append(shop.read(tables.CUSTOMERS).orderBy("customer_key").collect())
    assert 0 < len(snapshots[0]) < len(snapshots[1])
    assert snapshots[0] == snapshots[1][: len(snapshots[0])]
    assert snapshots[1] == snapshots[2]


def test_full_run_recovers_from_interruption_and_reports_match_sql(
    awkward, store, tmp_path, stop_at_release
):
    delivery_dir = str(tmp_path / "delivery")
    write_csv(awkward.table("car_sales_raw"), delivery_dir)
    stop_at_release(3)
    with pytest.raises(InterruptedError):
        queries.full_run(awkward.spark, delivery_dir, store)
    counts = dict(queries.full_run(awkward.spark, delivery_dir, store).collect())

    raw, shop = (
        Namespace(awkward.spark, f"{store}/{name}") for name in ("raw", "shop")
    )
    awkward.assert_matches(raw.read(tables.STAGED_SALES), "FROM car_sales_raw")
    assert counts["sales"] == len(awkward.rows(queries_sql.SALES_FACT))
    rejected_sql = (
        f"{queries_sql.NORMALISED} FROM car_sales_raw ANTI JOIN parsed USING (sale_id)"
    )
    awkward.assert_matches(
        shop.read(tables.QUARANTINE).dropna(subset="reason"), rejected_sql
    )
    for name, sql in {
        "null_share": queries_sql.NULL_SHARE,
        "brand_year_price": queries_sql.BRAND_YEAR_PRICE,
        "monthly_price": queries_sql.MONTHLY_PRICE,
        "cars_by_customer": queries_sql.BY_CUSTOMER,
        "origin_price_range": queries_sql.ORIGIN_PRICE_RANGE,
        "phone_prefix_count": queries_sql.PHONE_PREFIX_COUNT,
    }.items():
        awkward.assert_matches(shop.read(Table(f"report_{name}")), sql)


def test_price_model_beats_mean_baseline_on_held_out_sales(usual):
    def mape(pairs):
        return mean(
            abs(predicted - float(price)) / float(price) for price, predicted in pairs
        )

    rows = usual.run(queries.price_estimates).collect()
    baseline_sql = "SELECT avg(price) FROM car_sales_raw WHERE year(sale_date) < 2023"
    baseline = usual.value(baseline_sql)
    assert len(rows) >= 300
    assert (
        mape(row[1:] for row in rows) < mape((row.price, baseline) for row in rows) / 3
    )


def test_price_estimates_are_positive_for_any_input(datasets):
    holdout_sql = """
        SELECT sale_id, price FROM car_sales_raw
        WHERE auto IS NOT NULL AND year(sale_date) >= 2023
            AND price > 0 AND discount BETWEEN 0 AND 99"""

    def check(data):
        estimates_df = data.run(queries.price_estimates)
        data.assert_matches(estimates_df, holdout_sql)
        assert all(0 < row.predicted_price < math.inf for row in estimates_df.collect())

    check_concurrently(datasets, check)


def test_price_estimates_have_no_target_leakage(given):
    test_date = date(2023, 6, 1)
    unseen = make_sale(3, "Unseen X, red", day=test_date)
    sales = [
        make_sale(1),
        make_sale(2, day=test_date),
        make_sale(9000, day=test_date),
        unseen,
    ]
    estimates = given(car_sales_raw=sales).run(queries.price_estimates).collect()
    assert [row.predicted_price for row in estimates] == pytest.approx([101] * 3)
