"""Sessionize the site log into visits and compute the purchase funnel step each one reaches.

Events are bucketed into time slots the length of the session gap, so a visitor's events in one slot
always belong to the same visit. The window that detects visits runs only on per-slot aggregates.
These also provide the first and last funnel steps, and a second pass over the events finds the two
middle steps. This avoids skew: no task sorts or collects all events of a high-volume visitor.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.session import materialise
from tallyhouse.sources.namespace import Namespace, Table

# Inactivity longer than this ends a visit.
SESSION_GAP = timedelta(minutes=30)
# Purchase funnel events, in order.
OPEN_DISH = "open_dish"
ADD_TO_CART = "add_to_cart"
CHECKOUT = "checkout"
PAY = "pay"

VISITS = Table(
    "visits",
    """visitor_uuid string, start_dt timestamp_ntz, end_dt timestamp_ntz, events bigint,
    user_id string, funnel_step int""",
)
QUARTER_FUNNEL = Table(
    "quarter_funnel",
    "visit_year int, visit_quarter int, funnel_step int, visits bigint",
)

_SLOT_KEY = ["visitor_uuid", "slot"]
_VISIT_KEY = ["visitor_uuid", "start_dt"]


def publish_visits(namespace: Namespace, logs: DataFrame) -> None:
    """Publish the visits together with visit counts by quarter and funnel step."""
    visits = materialise(sessionize_events(logs))
    quarter = F.year("start_dt").alias("visit_year"), F.quarter("start_dt").alias(
        "visit_quarter"
    )
    counts = visits.groupBy(*quarter, "funnel_step").agg(F.count("*").alias("visits"))
    namespace.publish(VISITS.replace(visits), QUARTER_FUNNEL.replace(counts))


def sessionize_events(logs: DataFrame) -> DataFrame:
    """Build ``VISITS`` rows, ignoring duplicates and events with a null visitor or timestamp."""
    elapsed = F.col("event_dt") - F.expr("TIMESTAMP_NTZ '0001-01-01'")
    slot = F.call_function("div", elapsed, F.lit(SESSION_GAP))
    valid_logs = logs.dropna(subset=["visitor_uuid", "event_dt"])
    events = valid_logs.withColumns(
        {"slot": slot, "place": F.struct("event_dt", "log_id")}
    )
    slots = materialise(_aggregate_slots(events))
    visits = slots.groupBy(*_VISIT_KEY).agg(
        F.max("end_dt").alias("end_dt"),
        F.sum("events").alias("events"),
        F.max("signed")["user_id"].alias("user_id"),
        (F.count("opened") > 0).cast("int").alias("begun"),
    )
    with_steps = visits.join(_compute_funnel_steps(events, slots), _VISIT_KEY, "left")
    return VISITS.conform(
        with_steps.withColumn("funnel_step", F.coalesce("funnel_step", "begun"))
    )


def _aggregate_slots(events: DataFrame) -> DataFrame:
    """Aggregate events by slot and add the visit's start, first ``opened`` and last ``paid``."""
    visitor_window = Window.partitionBy("visitor_uuid").orderBy("slot")
    visit_window = Window.partitionBy(*_VISIT_KEY)
    is_same_visit = (
        F.col("first_dt") - F.lag("end_dt").over(visitor_window) <= SESSION_GAP
    )
    signed_in_event = F.when(F.col("user_id").isNotNull(), F.struct("place", "user_id"))
    return (
        events.groupBy(*_SLOT_KEY)
        .agg(
            F.min("event_dt").alias("first_dt"),
            F.max("event_dt").alias("end_dt"),
            F.count_distinct("log_id").alias("events"),
            F.max(signed_in_event).alias("signed"),
            F.min(_event_position(OPEN_DISH)).alias("opened"),
            F.max(_event_position(PAY)).alias("paid"),
        )
        .withColumn(
            "start_dt", F.when(~is_same_visit.eqNullSafe(True), F.col("first_dt"))
        )
        .withColumn("start_dt", F.max("start_dt").over(visitor_window))
        .withColumns(
            {
                "opened": F.min("opened").over(visit_window),
                "paid": F.max("paid").over(visit_window),
            }
        )
    )


def _compute_funnel_steps(events: DataFrame, slots: DataFrame) -> DataFrame:
    """Compute ``funnel_step`` for visits with an add-to-cart event after opening a dish.

    It is enough to match the early steps as early as possible and the late steps as late as
    possible. All four occur in order if the first add-to-cart after the first dish view precedes
    the last checkout before the last payment.
    """
    position = F.col("place")
    mid_funnel_events = events.filter(F.col("event_name").isin(ADD_TO_CART, CHECKOUT))
    funnel_bounds = slots.dropna(subset="opened").select(
        *_SLOT_KEY, "start_dt", "opened", "paid"
    )
    first_cart_add = F.min(
        F.when(position > F.col("opened"), _event_position(ADD_TO_CART))
    )
    step = (
        F.when(
            first_cart_add
            < F.max(F.when(position < F.col("paid"), _event_position(CHECKOUT))),
            4,
        )
        .when(first_cart_add < F.max(_event_position(CHECKOUT)), 3)
        .when(first_cart_add.isNotNull(), 2)
    )
    joined = lookup(
        mid_funnel_events.select(*_SLOT_KEY, "event_name", "place"),
        funnel_bounds,
        _SLOT_KEY,
    )
    return joined.groupBy(*_VISIT_KEY).agg(step.alias("funnel_step"))


def _event_position(event_name: str) -> Column:
    return F.when(F.col("event_name") == event_name, F.col("place"))
