from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.cafes import menus, queries, queries_sql, tables
from tallyhouse.plans import cafe_chain
from tallyhouse.sources.namespace import Namespace
from tests.support import brute_force
from tests.support.datasets import add_file, assert_same_rows, check_concurrently


def report(name, year=2021, check=None, kind="bar", menu=None):
    return (
        date(year, 1, 1),
        name,
        kind,
        check and Decimal(check),
        None,
        None,
        1.0,
        1.0,
        menu,
    )


def test_menus_match_strict_json_parser(datasets, tmp_path):
    def check(data):
        cafes = data.rows(queries_sql.RESTAURANTS)
        dishes = []
        priciest = []
        for cafe in cafes:
            menu_items = sorted(brute_force.menu_dishes(cafe.menu))
            cafe_dishes = [(cafe.cafe_name, *dish) for dish in menu_items]
            dishes += cafe_dishes
            pizzas = [dish for dish in cafe_dishes if dish[1] == menus.PIZZA]
            if pizzas and cafe.cafe_type == "pizzeria":
                priciest.append(
                    max(pizzas, key=lambda dish: (dish[3] is None, dish[3] or ""))
                )
        assert_same_rows(data.run(queries.menu_dishes).collect(), dishes)
        assert_same_rows(data.run(queries.priciest_dish).collect(), priciest)

        store = str(tmp_path / data.folder.name)
        data.run(queries.restaurants, store=store)
        expected_problems = [
            (cafe.cafe_name, "missing" if cafe.menu is None else "not valid JSON")
            for cafe in cafes
            if brute_force.load_json(cafe.menu) is ...
        ]
        problems_df = Namespace(data.spark, store).read(tables.MENU_PROBLEMS)
        assert_same_rows(problems_df.collect(), expected_problems)

    check_concurrently(datasets, check)


def test_prices_compare_as_strings_unless_numeric_is_set(given):
    menu = '{"Пицца": {"small": 900, "large": 1000}}'
    data = given(cafe_reports=[report("A", kind="pizzeria", menu=menu)])
    assert data.run(queries.priciest_dish).first().dish == "small"
    assert data.run(queries.priciest_dish, numeric=True).first().dish == "large"


def test_cafe_with_null_avg_check_ranks_first(given):
    checks = {"A": 700, "B": 900, "C": None, "D": 800}
    data = given(
        cafe_reports=[report(name, check=check) for name, check in checks.items()]
    )
    assert [row.cafe_name for row in data.run(queries.top_by_type).collect()] == [
        "C",
        "B",
        "D",
    ]


def test_materialised_yearly_change_updates_only_on_refresh(given, store):
    checks = {2021: 100, 2022: 110, 2023: 500}
    data = given(
        cafe_reports=[report("A", year, check) for year, check in checks.items()]
    )

    def get_yearly_changes(**options):
        result_df = data.run(
            queries.yearly_change, store=store, russian_headings=True, **options
        )
        return dict(result_df.select("Год", "Изменение среднего чека в %").collect())

    assert get_yearly_changes() == {2021: None, 2022: 10}
    add_file(data.folder, "cafe_reports", [report("A", 2024, 121)])
    assert get_yearly_changes() == {2021: None, 2022: 10}
    assert get_yearly_changes(refresh=True) == {2021: None, 2022: 10, 2024: 10}


def test_full_run_recovers_from_interruption_and_can_be_reset(
    usual, store, stop_at_release
):
    stop_at_release(1, after=True)
    with pytest.raises(InterruptedError):
        usual.run(queries.full_run, store=store, reset=True)
    usual.assert_matches(usual.run(queries.full_run, store=store), queries_sql.FULL_RUN)

    chain = Namespace(usual.spark, store)
    for table in tables.REPORTS:
        expected_df = usual.run(getattr(queries, table.name.removeprefix("report_")))
        assert_same_rows(chain.read(table).collect(), expected_df.collect())

    for _ in range(2):
        cafe_chain.reset(chain)
    reopened = Namespace(usual.spark, store)
    assert not any(
        table in reopened for table in (*tables.CHAIN_TABLES, *tables.REPORTS)
    )
