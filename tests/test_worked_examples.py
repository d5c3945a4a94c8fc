"""Test reports against hand-calculated expected rows. All people and orders are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from uuid import UUID

import pytest

from tallyhouse.cafes import audits as cafe_audits
from tallyhouse.cafes import insights as cafes
from tallyhouse.cars import audits as car_audits
from tallyhouse.cars import insights as cars
from tallyhouse.food import assortment
from tallyhouse.food import audits as food_audits
from tallyhouse.food import insights as food
from tallyhouse.staff import audits
from tallyhouse.staff import insights as staff
from tests.support.datasets import assert_same_rows, final_plan, write_dataset

MAY = datetime(2023, 5, 1)
JULY = datetime(2023, 7, 1)
DAY, LATER = date(2023, 10, 2), date(2024, 1, 1)


def test_staff_reports(given):
    entries = [
        (1, "a", "p", DAY, 100, False, False, datetime(2023, 10, 9, 23)),
        (2, "a", "p", DAY, 70, True, False, datetime(2023, 10, 12)),
        (3, "b", "p", DAY, 24, False, True),
        (4, None, "p", LATER, 6, False, False),
    ]
    data = given(
        employees=[
            ("a", "Ana", "a@example.org", 500),
            ("b", None, "b@example.org", 650),
            ("c",),
        ],
        projects=[("p", True, 190), ("q", True, 40)],
        work_logs=entries,
    )
    for entry_point, expected in {
        audits.column_completeness: [("p", 4, 3, 4, 4)],
        audits.incomplete_entries: [(*entries[3][:5], "employee_id")],
        audits.future_entries: [entries[3][:5]],
        audits.late_entries: [(*entries[1][:5], 3)],
        audits.overbooked_days: [("a", DAY, 170, 2)],
        staff.below_mean_rates: [("a", 500, 75)],
        staff.rates_after_raise: [("a", 500, 515), ("b", 650, 670), ("c", None, None)],
        staff.mailing_list: [("a", "Ana <a@example.org>"), ("b", "<b@example.org>")],
        staff.mail_domains: [("example.org", 2), (None, 1)],
        staff.working_spans: [
            ("a", "Ana", DAY, DAY),
            ("b", None, DAY, DAY),
            ("c", *[None] * 3),
        ],
        staff.unpaid_hours: [("a", 100, 70), (None, 6, None)],
        staff.monthly_overtime: [(date(2023, 10, 1), 2, 1, 10)],
        staff.project_budgets: [
            ("p", True, 190, 200, 170 * 500 + 24 * 650, -10),
            ("q", True, 40, None, None, 40),
        ],
    }.items():
        assert_same_rows(data.run(entry_point).collect(), expected)


def test_food_delivery_reports(given):
    def make_order(order_id, time, user, total, discount, *line_items):
        costs = map(Decimal, (total, discount, total - discount))
        return order_id, time, user, "web", 7, *costs, [*line_items]

    def make_dish(dish_id, partner_id, partner_type):
        return dish_id, dish_id.title(), None, 0, 0, 0, partner_id, None, partner_type

    may, july = MAY.date(), JULY.date()
    payment = 1, 2, MAY, 1, Decimal(20)
    data = given(
        food_orders=[
            make_order(1, MAY, "u", 40, 5, ("soup", 1), ("soup", 2)),
            make_order(2, JULY, "u", 10, 0, ("tea", 4), ("gone", 9)),
            make_order(3, JULY, "u", 11, 0),
        ],
        order_statuses=[payment, payment, (1, 2, JULY, 2, Decimal(15)), (2, 1, JULY)],
        dishes=[
            make_dish("soup", 1, "inn"),
            make_dish("tea", 2, "bar"),
            make_dish("pie", 2, "bar"),
        ],
        districts=[(1, "North", 7, "Lindau"), (2, "South", 7, "Lindau")],
    )
    for entry_point, expected in {
        food.orders_by_hour: [(hour, 0 if hour else 3) for hour in range(24)],
        food.mean_order_cost: [(7, "web", Decimal("18.67"))],
        food.discount_levels: [(13, 1), (0, 2)],
        food.daily_takings: [(may, 2, 35)],
        food.sales_growth: [(7, may, 1, 35, None), (7, july, 2, 21, -14)],
        food.monthly_customers: [(7, may, 1), (7, july, 1)],
        food.order_sequence: [("u", 1, MAY, 1), ("u", 2, JULY, 2), ("u", 3, JULY, 3)],
        food.latest_orders: [("u", 2, JULY, 10), ("u", 3, JULY, 11)],
        assortment.monthly_demand: [
            (may, "soup", 3),
            (july, "tea", 4),
            (july, "gone", 9),
        ],
        assortment.unordered_dishes: [("pie", "Pie", 2)],
        assortment.demand_by_partner_type: [("Lindau", "inn", 3), ("Lindau", "bar", 4)],
        assortment.partner_league: [(1, 2, 4), (2, 1, 3)],
    }.items():
        assert_same_rows(data.run(entry_point).collect(), expected)


def test_food_delivery_audits(given):
    ana, ben = str(UUID(int=10)), str(UUID(int=11))
    delivered = (1, 5, MAY, None, None)
    cancelled = (1, 6, JULY, None, None)
    data = given(
        app_users=[
            (ana.upper(), None, None, 7, None, "1990-01-02"),
            (ben, None, None, 7, None, "03.04.1991"),
        ],
        food_orders=[
            (1, MAY, ana, "web", 7, Decimal(10), None, Decimal(10)),
            (2, MAY, ben, "web", 7, Decimal(10), Decimal(2), Decimal(9)),
        ],
        order_statuses=[delivered, delivered, cancelled, (2, 1, MAY)],
    )
    for entry_point, expected in {
        food_audits.respelled_user_ids: [(ana.upper(), ana)],
        food_audits.recoverable_birth_dates: [(ben, "03.04.1991", date(1991, 4, 3))],
        food_audits.orders_of_unknown_users: [(ben, 2)],
        food_audits.inconsistent_costs: [(2, 10, 2, 9)],
        food_audits.clean_status_log: [delivered, cancelled, (2, 1, MAY, None, None)],
        food_audits.order_endings: [(1, MAY, JULY)],
    }.items():
        assert_same_rows(data.run(entry_point).collect(), expected)


def test_car_sales_reports(given):
    red_rio = "Kia Rio, red"
    blue_rio = "Kia Rio, blue"
    red_soul = "KIA Soul EV, red"
    duplicate_sale = (
        red_rio,
        Decimal(5),
        Decimal(900),
        MAY.date(),
        "Ana Bell",
        "555x12",
        10,
        "Korea",
    )
    data = given(
        car_sales_raw=[
            (1, *duplicate_sale),
            (2, *duplicate_sale),
            (
                3,
                blue_rio,
                Decimal(5),
                Decimal(300),
                MAY.date(),
                "Ben Cole",
                "556",
                50,
                "Korea",
            ),
            (4, red_soul, None, Decimal(500), JULY.date(), "Dr. Cy Dunn", "557", 0),
            (
                5,
                "Kia without a comma",
                None,
                Decimal(1),
                JULY.date(),
                "Di Eng",
                "558",
                0,
            ),
        ]
    )
    for entry_point, expected in {
        car_audits.parsed_descriptions: [
            (red_rio, "Kia", "Rio", "red", 2),
            (blue_rio, "Kia", "Rio", "blue", 1),
            (red_soul, "KIA", "Soul EV", "red", 1),
        ],
        car_audits.brand_spellings: [("kia", 2, 4)],
        car_audits.assumed_origins: [("Kia", "Korea", 3, 0), ("KIA", "Germany", 1, 1)],
        car_audits.phone_extensions: [("555x12", "555", "12")],
        car_audits.resent_sales: [(2, 1)],
        cars.monthly_volume: [(2023, 5, 2, 1200), (2023, 7, 1, 500)],
        cars.brand_ranking: [(2023, "Kia", 2, 1), (2023, "KIA", 1, 2)],
        cars.model_colours: [("Kia", "Rio", "blue, red"), ("KIA", "Soul EV", "red")],
        cars.discount_bands: [
            ("Kia", "small", 1),
            ("Kia", "large", 1),
            ("KIA", "none", 1),
        ],
        cars.cost_of_discounts: [(2023, 1700, 100 + 300)],
        cars.bargains: [(3, "Kia", "Rio", 2023, 300, 600)],
    }.items():
        assert_same_rows(data.run(entry_point).collect(), expected)


def test_cafe_reports(given):
    def make_report(name, cafe_type, longitude, latitude, menu=None, day=DAY):
        return day, name, cafe_type, None, None, None, longitude, latitude, menu

    def make_square(west):
        return [[[(west, 0), (west + 2, 0), (west + 2, 2), (west, 2), (west, 0)]]]

    bar, pizzeria = "Бар", "Пиццерия"
    data = given(
        cafe_reports=[
            make_report("A", "bar", 1, 1, '{"Tea": {"green": 10, "black": "15.01"}}'),
            make_report(
                "B", "pizzeria", 1, 1, '{"Tea": {"mint": "ask"}, "Cake": {"plum": 7}}'
            ),
            make_report("C", "bar", 5, 5),
            make_report("Van", "bar", 0, 0),
            make_report("Van", "bar", 1, 0, day=LATER),
            make_report("X", "pub", 1, 95),
        ],
        districts=[
            (1, "West", 7, "Lindau", make_square(0)),
            (2, "East", 7, "Lindau", make_square(10)),
        ],
    )
    for entry_point, expected in {
        cafe_audits.rule_violations: [
            ("X", "cafe_type", "enum", 1),
            ("X", "latitude", "range", 1),
        ],
        cafe_audits.unknown_types: [("pub", 1, 1)],
        cafe_audits.shared_addresses: [(1, 1, 2, "A")],
        cafes.type_counts: [(bar, 2), (pizzeria, 1)],
        cafes.directory: [("A", bar, 1, 1), ("B", pizzeria, 1, 1), ("C", bar, 5, 5)],
        cafes.district_counts: [("West", 2), ("East", 0)],
        cafes.menu_categories: [("Tea", 2, 3), ("Cake", 1, 1)],
        cafes.category_prices: [("Tea", Decimal("12.51"), 1), ("Cake", 7, 0)],
    }.items():
        assert_same_rows(data.run(entry_point).collect(), expected)
    metres_per_degree_at_equator = pytest.approx(111_319.491, abs=0.001)
    assert data.run(cafe_audits.moved_cafes).collect() == [
        ("Van", metres_per_degree_at_equator)
    ]


def test_sql_routine_uses_skew_join_for_hot_user_key(spark, tmp_path):
    session = spark.newSession()
    hot_user_id = str(UUID(int=1))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100")
    line_items = [[("hot", 1)], [("mild", 1)], [("mild", 1)], [("mild", 1)]]
    tables = {
        "app_users": [(hot_user_id, None, None, 7, None, "1990-01-01")],
        "food_orders": [
            (n, MAY, hot_user_id, *[None] * 5, line_items[n % 4]) for n in range(4000)
        ],
        "dishes": [("hot", None, None, 1, 0, 1), ("mild", None, None, 0, 0, 1)],
    }
    result = write_dataset(session, tmp_path, tables, files=4).run(
        food.preferences_from_sql
    )
    assert result.collect() == [(MAY.date(), "18-100", 25, 0, 100)]
    skew_joins = [
        line for line in final_plan(result).splitlines() if "skew=true" in line
    ]
    assert any("[user_id" in line for line in skew_joins)
