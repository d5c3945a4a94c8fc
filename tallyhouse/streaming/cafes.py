"""Streaming ingestion of the café chain's daily reports."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.cafes import follow_up, tables
from tallyhouse.sources.namespace import Namespace
from tallyhouse.streaming import runner


def ingest_reports(
    namespace: Namespace, daily_reports: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest each micro-batch as a delivery keyed by batch id, so that replays are idempotent."""
    follow_up.ensure_tables(namespace)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        follow_up.ingest_delivery(namespace, f"stream batch {batch_id}", batch)

    log_tables = tables.QUARANTINE, tables.DELIVERIES
    return runner.start(
        namespace, "cafe_reports", daily_reports, apply_batch, every, log_tables
    )
