"""Order statuses derived from the status change log.

"Current status" and "unpaid" each have two definitions in use: one based on the status history, and
an approximation based on the maximum status id. They differ when statuses regress or skip payment.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.enums import ordinal_to_label
from tallyhouse.operators.changes import repeat_rows

# Status names in id order, starting at 1.
STATUS_NAMES = ("created", "paid", "cooking", "on_the_way", "delivered", "cancelled")
PAID, DELIVERED, CANCELLED = 2, 5, 6

_ORDER_COLUMNS = ["user_id", "order_id", "order_dt", "final_cost"]


def select_complete_rows(statuses: DataFrame) -> DataFrame:
    """Select the order id, status id and timestamp, dropping rows where any of them is null."""
    return statuses.select("order_id", "status_id", "status_dt").dropna()


def ever_paid() -> Column:
    """Return an aggregate expression that is true if any row has the paid status."""
    return F.bool_or(F.col("status_id").eqNullSafe(PAID))


def latest_status(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Join each order to its latest status rows, keeping ties and dropping unknown status ids."""
    dated_statuses = statuses.filter(F.col("status_dt").isNotNull())
    status_counts = dated_statuses.groupBy("order_id", "status_dt", "status_id").count()
    # Spark drops all but each order's latest rows before the window's shuffle.
    rank = F.rank().over(Window.partitionBy("order_id").orderBy(F.desc("status_dt")))
    latest = _with_status_name(
        status_counts.withColumn("place", rank).filter(F.col("place") == 1)
    )
    return repeat_rows(orders.join(latest, "order_id"), "count").select(
        *_ORDER_COLUMNS, "status_name"
    )


def highest_status(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return each order with its highest status, dropping orders where that id is unknown."""
    return orders.join(
        _with_status_name(_get_max_status_ids(statuses)), "order_id"
    ).select(*_ORDER_COLUMNS, "status_name")


def with_max_status_id(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add each order's maximum ``status_id``, or null if it has none."""
    return orders.join(_get_max_status_ids(statuses), "order_id", "left").select(
        *orders.columns, "status_id"
    )


def unpaid_status_rows(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Count the status rows of orders that were never paid, per city."""
    unpaid_row_count = F.when(~ever_paid(), F.count("*")).alias("status_rows")
    return _sum_per_city(
        orders,
        statuses.groupBy("order_id").agg(unpaid_row_count).dropna(),
        "status_rows",
    )


def unpaid_orders(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Count the orders whose maximum status id is below ``PAID``, per city."""
    unpaid = _get_max_status_ids(statuses).filter(F.col("status_id") < PAID)
    return _sum_per_city(
        orders, unpaid.withColumn("unpaid_orders", F.lit(1)), "unpaid_orders"
    )


def find_max_status_mismatches(statuses: DataFrame) -> DataFrame:
    """Return orders whose maximum status id disagrees with their latest status or payment state."""
    # Bitwise NOT reverses the sort order, so timestamp ties resolve to the smallest status id.
    latest_record = F.max(
        F.struct("status_dt", F.bitwise_not("status_id").alias("reversed"))
    )
    latest = F.col("latest_status")
    highest = F.col("highest_status")
    return (
        select_complete_rows(statuses)
        .groupBy("order_id")
        .agg(
            F.bitwise_not(latest_record["reversed"]).alias("latest_status"),
            F.max("status_id").alias("highest_status"),
            (~ever_paid()).alias("never_paid"),
        )
        .withColumn("status_differs", latest != highest)
        .withColumn("unpaid_differs", F.col("never_paid") & (highest >= PAID))
        .filter(F.col("status_differs") | F.col("unpaid_differs"))
    )


def _with_status_name(statuses: DataFrame) -> DataFrame:
    valid_rows = statuses.filter(F.col("status_id").between(1, len(STATUS_NAMES)))
    return valid_rows.withColumn(
        "status_name", ordinal_to_label(F.col("status_id"), STATUS_NAMES)
    )


def _get_max_status_ids(statuses: DataFrame) -> DataFrame:
    return statuses.groupBy("order_id").agg(F.max("status_id").alias("status_id"))


def _sum_per_city(
    orders: DataFrame, order_metrics: DataFrame, column: str
) -> DataFrame:
    total = F.coalesce(F.sum(column), F.lit(0)).alias(column)
    return orders.join(order_metrics, "order_id", "left").groupBy("city_id").agg(total)
