"""Derive rate validity periods from the rate history and use them to compute project costs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import is_valid_on
from tallyhouse.operators.joins import lookup, materialise_with_stats


def build_from_history(history: DataFrame) -> DataFrame:
    """Build contiguous, non-overlapping rate periods bounded by ``first_day`` and ``last_day``.

    Only the last change of each day is kept, and an employee's latest period is open-ended. Changes
    are aggregated by day first, which limits each window partition to one row per calendar day.
    """
    grouped_by_day = history.groupBy(
        "employee_id", F.col("from_date").alias("first_day")
    )
    next_first_day = F.lead("first_day").over(
        Window.partitionBy("employee_id").orderBy("first_day")
    )
    daily_rates = grouped_by_day.agg(F.max_by("rate", "step").alias("rate"))
    return daily_rates.select(
        "employee_id", "rate", "first_day", (next_first_day - 1).alias("last_day")
    )


def get_rates_as_of(periods: DataFrame, as_of_date: Column) -> DataFrame:
    """Return the rate period effective on ``as_of_date`` for each employee who has one."""
    return periods.filter(
        is_valid_on(F.col("first_day"), F.col("last_day"), as_of_date)
    )


def project_costs(work_logs: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute each project's cost using the rates effective on each work date.

    ``uncosted`` counts the entries that have no hours or no rate for their employee and date.
    """
    join_keys = ["employee_id", "work_date"]
    daily_totals = materialise_with_stats(
        work_logs.groupBy(*join_keys, "project_id").agg(
            F.sum("work_hours").alias("hours"),
            F.count("*").alias("entries"),
            F.count("work_hours").alias("with_hours"),
        )
    )
    daily_rates = materialise_with_stats(
        _join_rates_as_of(daily_totals.select(*join_keys).dropna().distinct(), periods)
    )
    rate = F.col("rate")
    cost = F.sum(F.col("hours").cast("decimal(19,0)") * rate)
    uncosted_count = F.sum(
        F.col("entries") - F.when(rate.isNull(), 0).otherwise(F.col("with_hours"))
    )
    return (
        lookup(daily_totals, daily_rates, join_keys, "left")
        .groupBy("project_id")
        .agg(F.coalesce(cost, F.lit(0)).alias("cost"), uncosted_count.alias("uncosted"))
    )


def _join_rates_as_of(work_dates: DataFrame, periods: DataFrame) -> DataFrame:
    """As-of join each ``employee_id`` and ``work_date`` to the rate effective on that date.

    Unions the dates with the period starts and forward-fills the rate per employee. A range join
    would compare each of an employee's dates with each of their periods.
    """
    period_starts = periods.select(
        "employee_id",
        F.col("first_day").alias("work_date"),
        F.struct("rate").alias("period"),
    )
    window = Window.partitionBy("employee_id").orderBy("work_date", F.isnull("period"))
    effective_period = F.last("period", True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = work_dates.unionByName(period_starts, allowMissingColumns=True).withColumn(
        "rate", effective_period["rate"]
    )
    return filled.filter(F.col("period").isNull()).drop("period")
