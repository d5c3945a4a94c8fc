"""Quarter-partitioned storage and partition-pruned reads for the site log, the largest table.

Once the visitor lookup copy exists, every change to the log is applied to it in the same release.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_or_today, start_of_day
from tallyhouse.operators.changes import select_new_rows
from tallyhouse.operators.joins import materialise_with_stats
from tallyhouse.session import evaluate_constants
from tallyhouse.sources.lookup_copy import LookupCopy
from tallyhouse.sources.namespace import Namespace, Partition, Table
from tallyhouse.sources.tables import SCHEMAS

QUARTER_COLUMNS = ("log_year", "log_quarter")

LOG = Table(
    "site_log",
    f"{SCHEMAS['user_logs']}, log_year int, log_quarter int",
    partition_by=QUARTER_COLUMNS,
    options={"parquet.block.size": str(32 * 2**20)},
)
LOG_BY_VISITOR = LookupCopy(
    "site_log_by_visitor", SCHEMAS["user_logs"], order_by=("visitor_uuid", "event_dt")
)
SLIM_LOG = Table(
    "slim_site_log",
    "visitor_uuid string, user_id string, event_name string, event_dt timestamp_ntz",
)

# Batch loads keep duplicate events, so they must not write to a log that a stream deduplicates.
_BATCH_LOADS, _STREAM = "batch loads", "stream"


def with_quarter(logs: DataFrame) -> DataFrame:
    """Add the calendar year and quarter of each event; both are null if ``event_dt`` is null."""
    return logs.withColumns(
        {"log_year": F.year("event_dt"), "log_quarter": F.quarter("event_dt")}
    )


def load_quarters(
    namespace: Namespace, logs: DataFrame, reload: Collection[tuple[int, int]] = ()
) -> None:
    """Load a batch of log rows into quarterly partitions.

    Partitions in ``reload``, given as (year, quarter), are overwritten. Other partitions keep their
    existing rows and have only the missing ones appended, so the load is idempotent and handles
    late-arriving rows.
    """
    namespace.claim(LOG.name, _BATCH_LOADS)
    incoming = with_quarter(logs)
    if namespace.loads(LOG):
        # Ids increase over time, so Parquet statistics let Spark skip files older than the batch.
        may_overlap = F.col("log_id") >= logs.select(F.min("log_id")).scalar()
        existing = namespace.read(
            LOG, _collect_quarter_partitions(incoming) - set(reload)
        ).filter(may_overlap)
        incoming = LOG.even_out(incoming.exceptAll(existing))
    _publish(namespace, incoming, reload)


def prepare_for_streaming(namespace: Namespace) -> None:
    """Create the log table if it does not exist, and reserve it for writes by ``ingest``."""
    namespace.claim(LOG.name, _STREAM, may_follow=[_BATCH_LOADS])
    namespace.create(LOG)


def ingest(namespace: Namespace, logs: DataFrame) -> None:
    """Append events whose ``log_id`` is not yet stored, checking only the batch's partitions."""
    incoming = with_quarter(logs)
    existing = namespace.read(
        LOG, _collect_quarter_partitions(incoming) if namespace.loads(LOG) else []
    )
    _publish(namespace, LOG.even_out(select_new_rows(incoming, existing, "log_id")))


def sync_log_by_visitor(namespace: Namespace, raw_logs: DataFrame) -> None:
    """Add missing raw rows to the visitor lookup copy, via the stored log if it exists."""
    if LOG in namespace:
        load_quarters(namespace, raw_logs)
    else:
        missing = materialise_with_stats(
            raw_logs.exceptAll(namespace.read(LOG_BY_VISITOR))
        )
        namespace.publish(LOG_BY_VISITOR.append(missing))


def read_quarters(
    namespace: Namespace, start: Column, end: Column | None = None
) -> DataFrame:
    """Read whole quarters from ``start`` through the optional ``end``; both must be constants."""
    bounds = [start] if end is None else [start, end]
    lower, *upper = evaluate_constants(
        namespace.spark, *(F.struct(F.year(x), F.quarter(x)) for x in bounds)
    )
    non_null_partitions = namespace.partitions(LOG) - {(None, None)}
    selected_partitions = (
        quarter
        for quarter in non_null_partitions
        if lower <= quarter <= min(upper, default=quarter)
    )
    return namespace.read(LOG, selected_partitions).drop(*QUARTER_COLUMNS)


def read_period(namespace: Namespace, first_day: date, last_day: date) -> DataFrame:
    """Return the stored events in an inclusive date range, scanning only matching partitions."""
    start = start_of_day(F.lit(first_day))
    end = start_of_day(F.lit(last_day + timedelta(days=1)))
    event_dt = F.col("event_dt")
    return read_quarters(namespace, start, F.lit(last_day)).filter(
        (event_dt >= start) & (event_dt < end)
    )


def summarise_quarters(stored_logs: DataFrame) -> DataFrame:
    """Return the row count, distinct visitor count and time range of each stored quarter."""
    return stored_logs.groupBy(*QUARTER_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("visitor_uuid").alias("visitors"),
        F.min("event_dt").alias("first_dt"),
        F.max("event_dt").alias("last_dt"),
    )


def aggregate_daily_traffic(logs: DataFrame) -> DataFrame:
    """Count events and distinct visitors per day."""
    return logs.groupBy(F.col("event_dt").cast("date").alias("event_day")).agg(
        F.count("*").alias("events"), F.count_distinct("visitor_uuid").alias("visitors")
    )


def filter_since_midnight(logs: DataFrame, today: date | None = None) -> DataFrame:
    """Return the events strictly after the start of today, including later days."""
    return logs.filter(F.col("event_dt") > start_of_day(date_or_today(today)))


def filter_future_events(logs: DataFrame, today: date | None = None) -> DataFrame:
    """Return the events dated tomorrow or later, which indicate clock skew."""
    return logs.filter(
        F.col("event_dt") >= start_of_day(F.date_add(date_or_today(today), 1))
    )


def write_slim_log(namespace: Namespace, logs: DataFrame) -> None:
    """Deduplicate the events and store them without ``log_id`` and ``log_date``."""
    namespace.publish(SLIM_LOG.replace(logs.distinct()))


def count_redundant_column_mismatches(logs: DataFrame) -> DataFrame:
    """Count the events whose seemingly redundant columns disagree, per month."""
    has_visitor = F.col("visitor_uuid").isNotNull()
    has_user = F.col("user_id").isNotNull()
    event_date = F.col("event_dt").cast("date")
    mismatch_flags = {
        "date_mismatches": ~F.col("log_date").eqNullSafe(event_date),
        "only_visitor": has_visitor & ~has_user,
        "only_user": has_user & ~has_visitor,
    }
    # Rows that share an id are exact duplicates, so the id and these flags suffice to deduplicate.
    month = F.trunc(event_date, "month").alias("log_month")
    events = logs.withColumns(mismatch_flags).select("log_id", month, *mismatch_flags)
    counts = (F.count_if(name).alias(name) for name in mismatch_flags)
    return (
        events.distinct()
        .groupBy("log_month")
        .agg(F.count("*").alias("row_count"), *counts)
    )


def _collect_quarter_partitions(logs: DataFrame) -> set[Partition]:
    return set(logs.select(*QUARTER_COLUMNS).distinct().collect())


def _publish(
    namespace: Namespace, logs: DataFrame, reload: Collection[Partition] = ()
) -> None:
    """Write ``logs``, overwriting the partitions in ``reload``, and sync the lookup copy."""
    lookup_writes = []
    if LOG_BY_VISITOR in namespace:
        logs = materialise_with_stats(logs)
        if namespace.loads(LOG) and not reload:
            lookup_writes.append(LOG_BY_VISITOR.append(logs))
        else:
            # Rebuild the copy: it may hold overwritten rows, or raw rows never loaded into the log.
            retained = logs.limit(0)
            if LOG in namespace:
                retained = namespace.read(LOG, namespace.partitions(LOG) - set(reload))
            lookup_writes.append(LOG_BY_VISITOR.replace(retained.unionByName(logs)))
    namespace.publish(LOG.replace_partitions(logs, reload), *lookup_writes)
