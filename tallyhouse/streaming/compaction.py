"""Compaction of the small loads a stream writes, so that reads do not slow down with each batch.

A stream keeps compaction state for each table: the number of loads already inspected, and the row
counts of those that are still small. Compaction therefore reads only new loads and the ones it
rewrites, regardless of table size. The state determines what is compacted and when, never the
table's contents, so it is safe for another job to rewrite the table between compactions.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.sources.namespace import LOAD_ID_COLUMN, Namespace, Table

# Loads with at least this many rows are not compacted.
_LARGE_LOAD = 2**24


def initialise_compaction_state(namespace: Namespace, table: Table) -> None:
    """Exclude loads that predate the stream's first run from compaction."""
    namespace.marks.setdefault(
        _compaction_property(table), {"seen": len(namespace.loads(table)), "small": {}}
    )


def compact_small_loads(
    namespace: Namespace,
    table: Table,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Compact a table's small loads into one, optionally filtering their rows with ``keep``.

    To limit write amplification, compaction stops at the largest load that is no bigger than all
    smaller loads combined. Each remaining load exceeds all smaller ones combined, so few remain.
    """
    loads = namespace.loads(table)
    row_counts = _find_small_loads(namespace, table)
    loads_by_size = sorted(row_counts, key=row_counts.get)
    cumulative_rows = 0
    num_to_compact = 0
    for rank, load in enumerate(loads_by_size, 1):
        cumulative_rows += row_counts[load]
        if 2 * row_counts[load] <= cumulative_rows:
            num_to_compact = rank
    to_compact = loads_by_size[:num_to_compact]
    remaining = loads_by_size[num_to_compact:]
    properties = {
        _compaction_property(table): {
            "seen": len(loads) - num_to_compact,
            "small": {x: row_counts[x] for x in remaining},
        }
    }
    if to_compact:
        df = namespace.read_loads(table, to_compact).drop(LOAD_ID_COLUMN)
        namespace.publish(
            table.merge_loads(keep(df) if keep else df, to_compact), marks=properties
        )
    elif not properties.items() <= namespace.marks.items():
        namespace.publish(marks=properties)


def _find_small_loads(namespace: Namespace, table: Table) -> dict[str, int]:
    """Return the row count of each small load, scanning only loads not yet inspected."""
    loads = namespace.loads(table)
    state = namespace.marks.get(_compaction_property(table), {"seen": 0, "small": {}})
    new_counts = (
        namespace.read_loads(table, loads[state["seen"] :])
        .groupBy(LOAD_ID_COLUMN)
        .count()
    )
    row_counts = state["small"] | dict(new_counts.collect())
    return {
        load: row_counts[load]
        for load in loads
        if row_counts.get(load, _LARGE_LOAD) < _LARGE_LOAD
    }


def _compaction_property(table: Table) -> str:
    return f"unmerged loads of {table.name}"
