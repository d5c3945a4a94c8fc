"""The daily share of spicy, fish and meat order lines for each age band."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import rounded_percent
from tallyhouse.functions.dates import date_or_today, start_of_day, whole_years
from tallyhouse.operators.changes import snapshot_diff
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.namespace import Namespace, Table

# Age band boundaries: each band includes its lower bound and excludes its upper bound.
AGE_LIMITS = (0, 20, 30, 40, 100)
FLAGS = ("spicy", "fish", "meat")

PREFERENCES = Table(
    "preferences_by_age",
    "order_day date, age_band string, spicy int, fish int, meat int",
)

_KEY_COLUMNS = ["order_day", "age_band"]


class Sources(NamedTuple):
    """Input tables for the summary. ``users`` holds the migrated users."""

    users: DataFrame
    orders: DataFrame
    dishes: DataFrame


def summarise(
    sources: Sources, today: date | None = None, age_limits: Sequence[int] = AGE_LIMITS
) -> DataFrame:
    """Return the rounded percentage of lines with each flag, per age band and day before today.

    Ages are calculated as of ``today``, not the order date. Each order line counts once per
    matching user row, regardless of quantity. All bands are computed in one pass over the orders.
    """
    as_of_date = date_or_today(today)
    age = whole_years(F.col("birth_date"), as_of_date)
    bounds = pairwise(age_limits)
    band_exprs = (
        F.when(age.between(low, high - 1), f"{low}-{high}") for low, high in bounds
    )
    user_bands = (
        sources.users.select("user_id", F.coalesce(*band_exprs).alias("age_band"))
        .groupBy("user_id", "age_band")
        .agg(F.count("*").alias("user_rows"))
        .dropna()
    )
    past_orders = sources.orders.filter(
        F.col("order_dt") < start_of_day(as_of_date)
    ).select(
        "user_id",
        F.col("order_dt").cast("date").alias("order_day"),
        F.col("order_items.item").alias("items"),
    )
    # Pre-aggregate to one row per dish, day and band so popular dishes do not skew the join.
    line_counts = (
        lookup(past_orders, user_bands, "user_id")
        .withColumn("dish_id", F.explode_outer("items"))
        .groupBy(*_KEY_COLUMNS, "dish_id")
        .agg(F.sum("user_rows").alias("lines"))
    )
    dishes = sources.dishes.select("dish_id", *FLAGS, F.lit(1).alias("known"))
    matched_line_count = F.sum(F.col("known") * F.col("lines"))
    shares = (
        rounded_percent(F.sum(F.col(flag) * F.col("lines")), matched_line_count).alias(
            flag
        )
        for flag in FLAGS
    )
    return (
        line_counts.join(dishes, "dish_id", "left").groupBy(*_KEY_COLUMNS).agg(*shares)
    )


def refresh(
    namespace: Namespace,
    sources: Sources,
    today: date | None = None,
    age_limits: Sequence[int] = AGE_LIMITS,
) -> DataFrame:
    """Rebuild the stored summary as of ``today`` and return the diff, labelled by ``change``.

    A birthday can move all of a user's past orders to another band, and orders may arrive late, so
    any day can change. The summary is therefore fully recomputed and replaced.
    """
    namespace.create(PREFERENCES)
    previous_snapshot = namespace.read(PREFERENCES)
    namespace.publish(PREFERENCES.replace(summarise(sources, today, age_limits)))
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    diff = snapshot_diff(previous_snapshot, namespace.read(PREFERENCES), _KEY_COLUMNS)
    return diff.select(*_KEY_COLUMNS, change_type.alias("change"), "new.*")
