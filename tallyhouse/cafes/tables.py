"""Table definitions and constraints for the cafe chain."""

from tallyhouse.operators.constraints import Constraints
from tallyhouse.sources.dated import DatePartitionedTable
from tallyhouse.sources.namespace import Table
from tallyhouse.sources.tables import SCHEMAS

RESTAURANTS = Table(
    "restaurants",
    """restaurant_uuid string, cafe_name string, cafe_type string, longitude double,
    latitude double, menu string, menu_date date""",
)
MANAGERS = Table(
    "managers", "manager_uuid string, manager string, manager_phone string"
)
WORK_DATES = Table(
    "work_dates",
    "restaurant_uuid string, manager_uuid string, start_date date, end_date date",
)
DAILY_CHECKS = DatePartitionedTable(
    "daily_checks",
    "restaurant_uuid string, report_date date, avg_check decimal(6,2)",
    order_by=("report_date",),
)
CHECK_TOTALS = Table(
    "check_totals",
    "restaurant_uuid string, check_year int, total decimal(16,2), days bigint",
)
QUARANTINE = Table("quarantine", f"{SCHEMAS['cafe_reports']}, reason string")
DELIVERIES = Table("deliveries", "delivery string, reports bigint, quarantined bigint")
MENU_PROBLEMS = Table("menu_problems", "cafe_name string, problem string")

CHAIN_TABLES = (RESTAURANTS, MANAGERS, WORK_DATES, DAILY_CHECKS)

TOP_BY_TYPE = Table("report_top_by_type")
YEARLY_CHANGE = Table("report_yearly_change")
MANAGER_TURNOVER = Table("report_manager_turnover")
LARGEST_MENU = Table("report_largest_menu")
PRICIEST_DISH = Table("report_priciest_dish")
CLOSEST_PAIR = Table("report_closest_pair")
DISTRICT_EXTREMES = Table("report_district_extremes")

REPORTS = (
    TOP_BY_TYPE,
    YEARLY_CHANGE,
    MANAGER_TURNOVER,
    LARGEST_MENU,
    PRICIEST_DISH,
    CLOSEST_PAIR,
    DISTRICT_EXTREMES,
)

_RESTAURANT_FOREIGN_KEY = {"restaurant_uuid": (RESTAURANTS, "restaurant_uuid")}

SALES_CONSTRAINTS = (
    Constraints(
        RESTAURANTS,
        unique=[["restaurant_uuid"], ["cafe_name"]],
        nullable=["menu", "menu_date"],
    ),
    Constraints(
        DAILY_CHECKS,
        unique=[["restaurant_uuid", "report_date"]],
        parents=_RESTAURANT_FOREIGN_KEY,
    ),
)
CHAIN_CONSTRAINTS = (
    *SALES_CONSTRAINTS,
    Constraints(MANAGERS, unique=[["manager_uuid"], ["manager_phone"]]),
    Constraints(
        WORK_DATES,
        unique=[["restaurant_uuid", "manager_uuid"]],
        parents={**_RESTAURANT_FOREIGN_KEY, "manager_uuid": (MANAGERS, "manager_uuid")},
    ),
)
