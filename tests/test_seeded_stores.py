"""Check that jobs return the same results from a seeded store as from the raw tables."""

import inspect
import os
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse import cli
from tallyhouse.food import orders, payments, site_log, users
from tallyhouse.plans import cafe_chain, car_shop
from tallyhouse.sources.namespace import Namespace
from tallyhouse.staff import rates, timesheets
from tests.support.datasets import get_reference_sql

ENTRY_POINT_CASES = [
    pytest.param(entry_point, id=f"{area}-{entry_point.__name__}")
    for area in ("cars", "cafes", "staff", "food")
    for module in cli.AREAS[area]
    for entry_point in cli.get_entry_points(module)
    if get_reference_sql(entry_point)
    and "store" in inspect.signature(entry_point).parameters
]


@pytest.fixture(scope="module")
def comparisons(request, awkward, tmp_path_factory):
    """Run the selected tests' comparisons concurrently, each on its own copy of a seeded store."""
    root = tmp_path_factory.mktemp("stores")
    read_raw_table = awkward.table
    namespace = Namespace(awkward.spark, str(root / "seeded"))
    car_shop.publish_tables(
        Namespace(awkward.spark, f"{namespace.root}/shop"),
        read_raw_table("car_sales_raw"),
    )
    cafe_chain.publish_tables(namespace, read_raw_table("cafe_reports"))
    rates.initialise_tables(namespace, read_raw_table("employees"))
    timesheets.open_tables(
        namespace, read_raw_table("projects"), read_raw_table("work_logs")
    )
    users.migrate(namespace, read_raw_table("app_users"))
    orders.ensure_tables(namespace, read_raw_table("food_orders"))
    payments.open_tables(namespace, read_raw_table("order_statuses"))
    site_log.load_quarters(namespace, read_raw_table("user_logs"))

    def assert_matches_sql(index, entry_point):
        store = shutil.copytree(namespace.root, root / str(index))
        awkward.assert_matches(
            awkward.run(entry_point, store=str(store)), get_reference_sql(entry_point)
        )

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    entry_points = [test.callspec.params["entry_point"] for test in selected_tests]
    with ThreadPoolExecutor(os.cpu_count()) as pool:
        yield {
            job: pool.submit(assert_matches_sql, index, job)
            for index, job in enumerate(entry_points)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("entry_point", ENTRY_POINT_CASES)
def test_entry_point_matches_sql_on_a_seeded_store(comparisons, entry_point):
    comparisons[entry_point].result()
