"""Compare entry points with their DuckDB reference SQL on typical, edge-case and empty tables."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse import cli
from tallyhouse.cafes import insights as cafe_insights
from tallyhouse.cars import queries as cars
from tallyhouse.food import queries as food
from tallyhouse.staff import insights as staff_insights
from tallyhouse.staff import queries as staff
from tallyhouse.streaming import queries as streams
from tests.support.datasets import assert_same_rows, executed_plan, get_reference_sql

CASES = [
    pytest.param(entry_point, id=f"{area}-{entry_point.__name__}")
    for area, modules in cli.AREAS.items()
    for module in modules
    for entry_point in cli.get_entry_points(module)
    if get_reference_sql(entry_point)
]

# Surrogate keys, which the SQL cannot predict. The first column listed must be consecutive.
GENERATED_KEYS = {
    cars.countries: ["origin_key"],
    cars.brands: ["brand_key", "origin_key"],
    cars.models: ["model_key"],
    cars.colours: ["colour_key"],
    cars.customers: ["customer_key"],
    cars.customers_merge: ["customer_key"],
    cars.sales_fact: ["sale_key"],
    staff.seed_history: ["history_id"],
    staff.rate_history: ["history_id"],
    streams.add_payments: ["payment_id"],
}

ORDERED_QUERIES = {
    cars.brand_year_price,
    cafe_insights.type_counts,
    staff_insights.rate_list,
    food.users_by_surname,
    food.bestsellers_by_item,
    food.bestsellers_by_name,
}


def compare(data, entry_point):
    key_columns = GENERATED_KEYS.get(entry_point, [])
    result_df = data.run(entry_point)
    rows, (columns, expected) = result_df.collect(), data.ask(
        get_reference_sql(entry_point)
    )
    assert [name for name in result_df.columns if name not in key_columns] == columns
    assert_same_rows(([row[name] for name in columns] for row in rows), expected)
    if entry_point in ORDERED_QUERIES:
        assert rows == expected
    if key_columns and rows:
        key_values = sorted(row[key_columns[0]] for row in rows)
        first_key = key_values[0] if entry_point is streams.add_payments else 1
        assert key_values == list(range(first_key, first_key + len(rows)))
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert slow_operator not in executed_plan(result_df)


@pytest.fixture(scope="module")
def comparisons(request, datasets):
    """Start all selected comparisons concurrently, since small Spark jobs are mostly idle."""
    tests = (item for item in request.session.items if item.module is request.module)
    entry_points = [test.callspec.params["entry_point"] for test in tests]
    with ThreadPoolExecutor(os.cpu_count()) as pool:
        yield {
            e: [pool.submit(compare, data, e) for data in datasets]
            for e in entry_points
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("entry_point", CASES)
def test_entry_point_matches_sql(comparisons, entry_point):
    for future in comparisons[entry_point]:
        future.result()
