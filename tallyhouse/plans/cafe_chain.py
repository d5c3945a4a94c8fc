"""Cafe chain pipeline: load daily reports into four validated tables and build seven reports."""

from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.cafes import follow_up, geography, menus, normalise, reports, tables
from tallyhouse.operators.constraints import enforce
from tallyhouse.plans.row_counts import count_stored_rows
from tallyhouse.session import run_concurrently
from tallyhouse.sources.namespace import Namespace, Write


def run(
    namespace: Namespace, daily_reports: DataFrame, districts: DataFrame
) -> DataFrame:
    """Rebuild the chain's tables and reports, and return the stored row counts.

    Each stage replaces its tables atomically, so the job is safe to rerun after a failure.
    """
    publish_tables(namespace, daily_reports)
    return _refresh_reports_and_count_rows(namespace, districts)


def run_incremental_load(
    namespace: Namespace,
    delivery_name: str,
    daily_reports: DataFrame,
    districts: DataFrame,
) -> DataFrame:
    """Ingest a named delivery, refresh the reports, and return the stored row counts.

    Ingestion is atomic, and a rerun refreshes the reports even if the delivery is already loaded.
    """
    follow_up.ingest_delivery(namespace, delivery_name, daily_reports)
    return _refresh_reports_and_count_rows(namespace, districts)


def reset(namespace: Namespace) -> None:
    """Drop the chain's tables and all derived tables, if they exist."""
    log_tables = tables.QUARANTINE, tables.DELIVERIES, tables.MENU_PROBLEMS
    namespace.drop(
        *tables.CHAIN_TABLES, tables.CHECK_TOTALS, *log_tables, *tables.REPORTS
    )


def publish_tables(namespace: Namespace, daily_reports: DataFrame) -> None:
    """Normalise the daily reports, and publish the tables if they meet their constraints.

    This discards all incremental deliveries and clears their log, so they can be ingested again.
    """
    conflicting_names = normalise.find_conflicting_names(daily_reports)
    log = tables.DELIVERIES
    truncate_writes = (
        [log.replace(namespace.read(log).limit(0))] if log in namespace else []
    )
    namespace.publish(
        *truncate_writes,
        *normalise.build_sales_writes(daily_reports, conflicting_names),
        *normalise.build_manager_writes(daily_reports, conflicting_names),
        tables.QUARANTINE.replace(
            normalise.get_rejected_reports(daily_reports, conflicting_names)
        ),
        check=partial(enforce, tables.CHAIN_CONSTRAINTS),
    )


def build_report_writes(namespace: Namespace, districts: DataFrame) -> list[Write]:
    """Build the writes for the seven reports and the menu audit from the stored tables."""
    cafes = namespace.read(tables.RESTAURANTS)
    totals = namespace.read(tables.CHECK_TOTALS)
    work_dates = namespace.read(tables.WORK_DATES)
    key = "restaurant_uuid"
    builders = {
        tables.TOP_BY_TYPE: partial(reports.top_by_type, cafes, totals, key),
        tables.YEARLY_CHANGE: partial(reports.yearly_change, cafes, totals, key),
        tables.MANAGER_TURNOVER: partial(
            reports.manager_turnover, cafes, work_dates, key
        ),
        tables.LARGEST_MENU: partial(menus.largest_menu, cafes),
        tables.PRICIEST_DISH: partial(menus.priciest_dish, cafes),
        tables.CLOSEST_PAIR: partial(geography.closest_pair, cafes),
        tables.DISTRICT_EXTREMES: partial(
            geography.district_extremes, cafes, districts
        ),
        tables.MENU_PROBLEMS: partial(menus.menu_problems, cafes),
    }
    # Build concurrently because some report builders trigger Spark jobs eagerly.
    return run_concurrently(
        namespace.spark, lambda table: table.replace(builders[table]()), builders
    )


def _refresh_reports_and_count_rows(
    namespace: Namespace, districts: DataFrame
) -> DataFrame:
    namespace.publish(*build_report_writes(namespace, districts))
    return count_stored_rows(namespace, [*tables.CHAIN_TABLES, tables.QUARANTINE])
