"""Streaming jobs for the delivery service: payments, order statuses, orders and site events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.food import payments, site_log, statuses
from tallyhouse.sources import calls
from tallyhouse.sources.namespace import Namespace, Table
from tallyhouse.streaming import runner

CURRENT_STATUS = Table(
    "current_status",
    "order_id bigint, status_id int, status_dt timestamp_ntz, is_paid boolean, shelf bigint",
    partition_by=("shelf",),
)
CITY_SALES = Table(
    "city_sales",
    "order_day date, city_id bigint, order_count bigint, sales_sum decimal(24,2)",
)

# Each ``shelf`` partition covers a range of 2**20 order ids, regardless of the total order count.
ORDER_PARTITION_BITS = 20


def record_payments(
    namespace: Namespace, write_calls: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply incoming ``add_payment`` calls to the tables created by ``payments.open_tables``."""

    def apply_batch(batch: DataFrame, _: int) -> None:
        payments.add_payments(namespace, batch)

    stream = calls.filter_by_name(write_calls, payments.ADD_PAYMENT)
    tables = payments.STATUSES, payments.PAYMENTS, *calls.CALL_TABLES
    return runner.start(
        namespace, payments.ADD_PAYMENT, stream, apply_batch, every, tables
    )


def track_statuses(
    namespace: Namespace, status_log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each order's latest status and paid flag into ``CURRENT_STATUS``.

    Both are max aggregates, so late, duplicate and replayed rows are safe. Each batch reads and
    overwrites only the partitions that contain its orders.
    """
    namespace.create(CURRENT_STATUS)
    partition_key = F.shiftright("order_id", ORDER_PARTITION_BITS)
    stream = statuses.select_complete_rows(status_log).withColumns(
        {"is_paid": F.col("status_id") == statuses.PAID, "shelf": partition_key}
    )

    def apply_batch(batch: DataFrame, _: int) -> None:
        partitions = batch.select("shelf").distinct().collect()
        merged = (
            namespace.read(CURRENT_STATUS, partitions)
            .unionByName(batch)
            .groupBy("shelf", "order_id")
            .agg(
                F.max(F.struct("status_dt", "status_id")).alias("latest"),
                F.max("is_paid").alias("is_paid"),
            )
            .select("shelf", "order_id", "latest.*", "is_paid")
            .hint("rebalance", "shelf")
        )
        namespace.publish(CURRENT_STATUS.replace_partitions(merged, partitions))

    return runner.start(namespace, CURRENT_STATUS.name, stream, apply_batch, every)


def track_city_sales(
    namespace: Namespace, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each city's daily order count and sales total in ``CITY_SALES``.

    The batch id is committed with the totals so that a replayed batch is not double-counted.
    """
    namespace.create(CITY_SALES)
    last_batch_property = f"{CITY_SALES.name} batch"
    stream = orders.filter(F.col("order_dt").isNotNull()).select(
        F.col("order_dt").cast("date").alias("order_day"),
        "city_id",
        F.lit(1).alias("order_count"),
        F.col("final_cost").alias("sales_sum"),
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > namespace.marks.get(last_batch_property, -1):
            totals = (F.sum(name).alias(name) for name in ("order_count", "sales_sum"))
            grouped = (
                namespace.read(CITY_SALES)
                .unionByName(batch)
                .groupBy("order_day", "city_id")
            )
            namespace.publish(
                CITY_SALES.replace(grouped.agg(*totals)),
                marks={last_batch_property: batch_id},
            )

    return runner.start(namespace, CITY_SALES.name, stream, apply_batch, every)


def ingest_log(
    namespace: Namespace,
    logs: DataFrame,
    every: str | None = None,
    by_visitor: bool = False,
) -> StreamingQuery:
    """Append site events to the quarterly log, deduplicating on ``log_id``.

    If the by-visitor copy exists, it receives the same rows in the same commit. With
    ``by_visitor``, a missing copy is first backfilled from the stored log.
    """
    site_log.prepare_for_streaming(namespace)
    if by_visitor:
        namespace.create(rows={site_log.LOG_BY_VISITOR: namespace.read(site_log.LOG)})
    tables = [
        table for table in (site_log.LOG, site_log.LOG_BY_VISITOR) if table in namespace
    ]

    def apply_batch(batch: DataFrame, _: int) -> None:
        site_log.ingest(namespace, batch)

    return runner.start(namespace, site_log.LOG.name, logs, apply_batch, every, tables)
