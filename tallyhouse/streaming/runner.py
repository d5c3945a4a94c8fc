"""Runner for streaming queries that write to a namespace."""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.namespace import Namespace, Table
from tallyhouse.streaming.compaction import (
    compact_small_loads,
    initialise_compaction_state,
)

_BATCHES_PER_MERGE = 8


def start(
    namespace: Namespace,
    name: str,
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    tables_to_compact: Collection[Table] = (),
    keep: Mapping[Table, Callable[[DataFrame], DataFrame]] | None = None,
) -> StreamingQuery:
    """Run ``apply_batch`` on each micro-batch of ``stream``, resuming from the checkpoint.

    The checkpoint is stored under ``name`` in the namespace, so it is moved and copied with the
    tables. Spark may replay the last batch after a restart, so ``apply_batch`` must be idempotent.

    Args:
        every: Trigger interval for polling new files, such as ``"1 minute"``. If omitted, the
            stream processes the available files and stops.
        tables_to_compact: Tables whose small loads are compacted every few batches.
        keep: Per-table functions that select the rows to retain during compaction, for tables in
            which later rows supersede earlier ones.
    """

    def apply_and_compact(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, batch_id)
        if batch_id and batch_id % _BATCHES_PER_MERGE == 0:
            for table in tables_to_compact:
                compact_small_loads(namespace, table, (keep or {}).get(table))

    for table in tables_to_compact:
        initialise_compaction_state(namespace, table)
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        stream.writeStream.foreachBatch(apply_and_compact)
        .option("checkpointLocation", f"{namespace.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
