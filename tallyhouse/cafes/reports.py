"""Reports on average checks and managers.

Each report aggregates its facts before joining them to the cafes. ``on`` is the join key: the UUID
for stored tables, or the cafe name for raw reports that were never normalised. Checks are passed as
yearly ``totals``, which the store keeps up to date, so no report has to scan the daily rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.cafes.normalise import type_label, type_sort_order
from tallyhouse.functions.arithmetic import float_ratio, rounded_ratio
from tallyhouse.operators.ranking import get_top_n_per_group, get_top_n

TOP_N = 3
EXCLUDED_YEAR = 2023


def top_by_type(
    cafes: DataFrame, totals: DataFrame, on: str, places: int = TOP_N
) -> DataFrame:
    """Compute each cafe's average check and rank the cafes with ``get_top_cafes_by_type``."""
    return get_top_cafes_by_type(with_mean_checks(cafes, totals, on), places)


def with_mean_checks(cafes: DataFrame, totals: DataFrame, on: str) -> DataFrame:
    """Add an ``avg_check`` column, which is null for cafes with no checks."""
    avg_checks = totals.groupBy(on).agg(_mean(F.sum("total"), F.sum("days")))
    return cafes.join(avg_checks, on, "left")


def get_top_cafes_by_type(avg_checks: DataFrame, places: int = TOP_N) -> DataFrame:
    """Return the top cafes of each type by average check, numbered by type and then rank.

    Averages are rounded to two decimal places before ranking, and cafes with no checks rank first.
    """
    order_by = [F.col("avg_check").desc_nulls_first(), "cafe_name"]
    top_cafes = get_top_n_per_group(avg_checks, ["cafe_type"], order_by, places)
    row_no = F.row_number().over(Window.orderBy(type_sort_order(), "place"))
    return top_cafes.select(
        row_no.alias("row_no"), type_label(), "place", "cafe_name", "avg_check"
    )


def yearly_change(
    cafes: DataFrame, totals: DataFrame, on: str, skipped_year: int = EXCLUDED_YEAR
) -> DataFrame:
    """Return each cafe's yearly average check and its change from the previous year with data."""
    yearly_totals = totals.filter(F.col("check_year") != skipped_year)
    avg_checks = yearly_totals.select(
        on, "check_year", _mean(F.col("total"), F.col("days"))
    )
    current = F.col("avg_check")
    previous = F.col("previous_check")
    lagged_check = F.lag(current).over(Window.partitionBy(on).orderBy("check_year"))
    change_pct = float_ratio((current - previous) * 100, previous).alias("change_pct")
    joined = avg_checks.withColumn("previous_check", lagged_check).join(cafes, on)
    return joined.select(
        "cafe_name", "check_year", type_label(), current, previous, change_pct
    )


def manager_turnover(
    cafes: DataFrame, stints: DataFrame, on: str, places: int = TOP_N
) -> DataFrame:
    """Return the cafes that had the most managers. ``stints`` has one row per cafe and manager."""
    manager_counts = (
        stints.groupBy(on).agg(F.count("*").alias("managers")).join(cafes, on)
    )
    ranked = get_top_n(manager_counts, [F.col("managers").desc(), "cafe_name"], places)
    return ranked.select("place", "cafe_name", "managers")


def mean_check() -> Column:
    """Return an aggregate expression for the mean ``avg_check``, rounded to two decimal places."""
    return _mean(F.sum("avg_check"), F.count("avg_check"))


def _mean(total: Column, day_count: Column) -> Column:
    return rounded_ratio(total, day_count, 2).cast("decimal(6,2)").alias("avg_check")
