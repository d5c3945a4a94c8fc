"""Normalise the raw daily reports into cafés, managers and daily checks.

A café is identified by name, and its valid reports must all have the same type and location. Names
with conflicting values are dropped with all their reports, since the correct version is unknown.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cafes.tables import (
    CHECK_TOTALS,
    DAILY_CHECKS,
    MANAGERS,
    RESTAURANTS,
    WORK_DATES,
)
from tallyhouse.functions.enums import ordinal_to_label, label_to_ordinal
from tallyhouse.functions.identifiers import deterministic_uuid
from tallyhouse.operators.changes import union_all
from tallyhouse.operators.constraints import (
    RowRule,
    first_violated_rule,
    passes_all_rules,
    not_null,
    find_duplicate_keys,
    value_rule,
)
from tallyhouse.operators.joins import lookup, materialise_with_stats
from tallyhouse.sources.namespace import Write

# Display label for each café type. Insertion order defines the sort order.
TYPE_LABELS = {
    "coffee_shop": "Кофейня",
    "restaurant": "Ресторан",
    "bar": "Бар",
    "pizzeria": "Пиццерия",
}

CAFE_ATTRIBUTES = ("cafe_type", "longitude", "latitude")
ATTRIBUTE_CONFLICT_REASON = "cafe_name: type or position varies"


def type_sort_order() -> Column:
    """Return the ordinal of ``cafe_type`` in the declared sort order."""
    return label_to_ordinal(F.col("cafe_type"), TYPE_LABELS)


def type_label() -> Column:
    """Return the display label for ``cafe_type``."""
    return ordinal_to_label(type_sort_order(), TYPE_LABELS.values()).alias("type_label")


def report_rules() -> list[RowRule]:
    """Return the row-level validation rules for raw reports."""
    return [
        *not_null(["cafe_name", "report_date", *CAFE_ATTRIBUTES]),
        value_rule("cafe_type", "enum", F.col("cafe_type").isin(*TYPE_LABELS)),
        value_rule("longitude", "range", F.col("longitude").between(-180, 180)),
        value_rule("latitude", "range", F.col("latitude").between(-90, 90)),
    ]


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Keep the reports that pass all ``report_rules``."""
    return reports.filter(passes_all_rules(report_rules()))


def cafes(reports: DataFrame) -> DataFrame:
    """Return each café's ``cafe_name``, ``cafe_type``, ``longitude`` and ``latitude``."""
    return _aggregate_by_name(reports).filter("agree").drop("agree")


def with_menus(cafes: DataFrame, reports: DataFrame) -> DataFrame:
    """Add each café's latest ``menu`` and ``menu_date``, if any. Break ties by max menu text."""
    latest = F.max(F.struct("report_date", "menu"))
    menus = (
        filter_valid_reports(reports)
        .filter(F.col("menu").isNotNull())
        .groupBy("cafe_name")
        .agg(latest["menu"].alias("menu"), latest["report_date"].alias("menu_date"))
    )
    return cafes.join(menus, "cafe_name", "left")


def restaurants(reports: DataFrame) -> DataFrame:
    """Build the restaurant dimension."""
    return with_menus(cafes(reports), reports).select(_restaurant_uuid(), "*")


def daily_checks(reports: DataFrame) -> DataFrame:
    """Return the maximum ``avg_check`` per café name and date."""
    checks = filter_valid_reports(reports).filter(F.col("avg_check").isNotNull())
    return checks.groupBy("cafe_name", "report_date").agg(
        F.max("avg_check").alias("avg_check")
    )


def build_keyed_checks(reports: DataFrame) -> DataFrame:
    """Return the ``daily_checks`` with the ``restaurant_uuid`` surrogate key."""
    return daily_checks(reports).select(_restaurant_uuid(), "*")


def check_totals(checks: DataFrame, key_col: str = "restaurant_uuid") -> DataFrame:
    """Return the sum (``total``) and count (``days``) of daily checks per café and year."""
    grouped = checks.groupBy(key_col, F.year("report_date").alias("check_year"))
    return grouped.agg(F.sum("avg_check").alias("total"), F.count("*").alias("days"))


def cafes_with_checks(reports: DataFrame, agg_expr: Column) -> DataFrame:
    """Return the ``cafes`` with an aggregate of their ``daily_checks``, in a single scan."""
    grouped = reports.groupBy("cafe_name", "report_date", *CAFE_ATTRIBUTES)
    checks = grouped.agg(F.max("avg_check").alias("avg_check"))
    return _aggregate_by_name(checks, agg_expr).filter("agree").drop("agree")


def stints(reports: DataFrame) -> DataFrame:
    """Return the tenure dates and minimum ``manager`` name per café name and manager phone."""
    with_manager = filter_valid_reports(reports).dropna(
        subset=["manager", "manager_phone"]
    )
    # min() on a string forces a sort aggregate, so pre-aggregate the dates to reduce its input.
    name_variants = with_manager.groupBy("cafe_name", "manager_phone", "manager").agg(
        F.min("report_date").alias("start_date"), F.max("report_date").alias("end_date")
    )
    return name_variants.groupBy("cafe_name", "manager_phone").agg(
        F.min("manager").alias("manager"),
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
    )


def managers(tenures: DataFrame) -> DataFrame:
    """Build the manager dimension, deduplicating by phone number and keeping the minimum name."""
    deduplicated = tenures.groupBy("manager_phone").agg(
        F.min("manager").alias("manager")
    )
    return deduplicated.select(_manager_uuid(), "manager", "manager_phone")


def work_dates(tenures: DataFrame) -> DataFrame:
    """Add the ``restaurant_uuid`` and ``manager_uuid`` surrogate keys to ``tenures``."""
    return tenures.select(_restaurant_uuid(), _manager_uuid(), "*")


def find_conflicting_names(reports: DataFrame) -> DataFrame:
    """Return the café names with conflicting attributes, materialised for use in ``lookup``."""
    return materialise_with_stats(
        _aggregate_by_name(reports).filter(~F.col("agree")).select("cafe_name")
    )


def drop_menus_and_conflicts(
    reports: DataFrame, conflicting_names: DataFrame
) -> DataFrame:
    """Drop the ``menu`` column and all reports for cafés in ``conflicting_names``."""
    return lookup(reports.drop("menu"), conflicting_names, "cafe_name", "left_anti")


def build_sales_writes(reports: DataFrame, conflicting_names: DataFrame) -> list[Write]:
    """Build the writes that overwrite the restaurant, daily check and check total tables."""
    checks = materialise_with_stats(
        build_keyed_checks(drop_menus_and_conflicts(reports, conflicting_names)).drop(
            "cafe_name"
        )
    )
    return [
        RESTAURANTS.replace(restaurants(reports)),
        DAILY_CHECKS.replace(checks),
        CHECK_TOTALS.replace(check_totals(checks)),
    ]


def build_manager_writes(
    reports: DataFrame, conflicting_names: DataFrame
) -> list[Write]:
    """Build the writes that overwrite the manager and work date tables."""
    tenures = materialise_with_stats(
        stints(drop_menus_and_conflicts(reports, conflicting_names))
    )
    return [
        MANAGERS.replace(managers(tenures)),
        WORK_DATES.replace(work_dates(tenures)),
    ]


def get_rejected_reports(reports: DataFrame, conflicting_names: DataFrame) -> DataFrame:
    """Return the reports that are invalid or have a conflicting name, with the first ``reason``."""
    conflicts = conflicting_names.withColumn(
        "conflict", F.lit(ATTRIBUTE_CONFLICT_REASON)
    )
    reason = F.coalesce(first_violated_rule(report_rules()), "conflict").alias("reason")
    validated = lookup(reports, conflicts, "cafe_name", "left").select(
        *reports.columns, reason
    )
    return validated.filter(F.col("reason").isNotNull())


def find_key_conflicts(reports: DataFrame) -> DataFrame:
    """Find values that would violate a unique key, in both valid and invalid raw reports.

    These are café names with multiple types or locations, phone numbers with multiple manager
    names, and duplicate reports for the same café and date.
    """
    cafe_variants = reports.select("cafe_name", *CAFE_ATTRIBUTES).distinct()
    manager_variants = reports.select("manager_phone", "manager").distinct()
    null_date = F.lit(None).cast("date")
    duplicates_by_rule = {
        "cafe_name": find_duplicate_keys(cafe_variants, ["cafe_name"]).select(
            "cafe_name", null_date, "copies"
        ),
        "manager_phone": find_duplicate_keys(
            manager_variants, ["manager_phone"]
        ).select("manager_phone", null_date, "copies"),
        "cafe_day": find_duplicate_keys(reports, ["cafe_name", "report_date"]),
    }
    return union_all(
        duplicates.select(F.lit(rule), "*").toDF(
            "rule", "key_text", "key_date", "copies"
        )
        for rule, duplicates in duplicates_by_rule.items()
    )


def _aggregate_by_name(reports: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate attributes and ``agg_exprs`` by name; ``agree`` flags consistent attributes."""
    # Encode the type as an ordinal so Spark can use a hash aggregate instead of a sort aggregate.
    encoded = filter_valid_reports(reports).withColumn("cafe_type", type_sort_order())
    is_consistent = F.struct(*map(F.min, CAFE_ATTRIBUTES)) == F.struct(
        *map(F.max, CAFE_ATTRIBUTES)
    )
    return (
        encoded.groupBy("cafe_name")
        .agg(
            *(F.min(attr).alias(attr) for attr in CAFE_ATTRIBUTES),
            is_consistent.alias("agree"),
            *agg_exprs
        )
        .withColumn("cafe_type", ordinal_to_label(F.col("cafe_type"), TYPE_LABELS))
    )


def _restaurant_uuid() -> Column:
    return deterministic_uuid("restaurant", F.col("cafe_name")).alias("restaurant_uuid")


def _manager_uuid() -> Column:
    return deterministic_uuid("manager", F.col("manager_phone")).alias("manager_uuid")
