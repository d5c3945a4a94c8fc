"""A materialised summary of monthly sales per city, refreshed incrementally by month."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.food.orders import ORDERS_BY_TIME
from tallyhouse.sources.namespace import Namespace, Table

MONTHLY_SALES = Table("monthly_city_sales")

# Metadata key that tracks which order loads have been aggregated into the summary.
_AGGREGATED_LOADS_KEY = f"loads in {MONTHLY_SALES.name}"


def group_by_city_and_month(orders: DataFrame) -> GroupedData:
    """Group orders with a non-null ``order_dt`` by ``city_id`` and ``order_month``."""
    month = F.trunc(F.col("order_dt").cast("date"), "month").alias("order_month")
    return orders.filter(F.col("order_dt").isNotNull()).groupBy("city_id", month)


def summarise(orders: DataFrame) -> DataFrame:
    """Return the order count and total sales per city and month."""
    aggregates = F.count("*").alias("order_count"), F.sum("final_cost").alias(
        "sales_sum"
    )
    return group_by_city_and_month(orders).agg(*aggregates)


def refresh(namespace: Namespace, raw_orders: DataFrame) -> None:
    """Refresh the summary from the stored orders, falling back to ``raw_orders`` if there are none.

    Release metadata identifies the monthly partitions with new orders since the last refresh.
    Only those are read and re-aggregated, which gives the same result as a full rebuild.
    """
    if ORDERS_BY_TIME not in namespace:
        namespace.publish(MONTHLY_SALES.replace(summarise(raw_orders)))
        return
    aggregated_loads = set(
        namespace.marks.get(_AGGREGATED_LOADS_KEY, ())
        if MONTHLY_SALES in namespace
        else ()
    )
    changed_partitions = namespace.partitions(
        ORDERS_BY_TIME, ignoring=aggregated_loads
    ) - {(None,)}
    summary = summarise(namespace.read(ORDERS_BY_TIME, changed_partitions))
    if aggregated_loads:
        is_stale = ORDERS_BY_TIME.period_of(F.col("order_month")).isin(
            *(x for (x,) in changed_partitions)
        )
        summary = summary.unionByName(namespace.read(MONTHLY_SALES).filter(~is_stale))
    metadata = {_AGGREGATED_LOADS_KEY: namespace.loads(ORDERS_BY_TIME)}
    namespace.publish(
        MONTHLY_SALES.replace(MONTHLY_SALES.even_out(summary)), marks=metadata
    )
