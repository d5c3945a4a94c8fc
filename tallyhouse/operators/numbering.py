"""Sequential keys and running totals without a window over an entire table or group.

Rows are range-partitioned and checkpointed, so their positions are stable even if an executor is
lost. Each partition is then offset by the cumulative total of the preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import checkpoint

Ordering = Sequence[Column | str]


def index_in_partition() -> Column:
    """Return a row's index in its partition: the low 33 bits of ``monotonically_increasing_id``."""
    return F.monotonically_increasing_id().bitwiseAND(2**33 - 1)


def sort_with_salt(df: DataFrame, order_by: Ordering) -> DataFrame:
    """Sort with the source partition id as a tie-breaker to avoid skew from duplicate sort keys."""
    salted = df.withColumn("_source", F.spark_partition_id())
    return salted.orderBy(*order_by, "_source").drop("_source")


def add_row_numbers(
    df: DataFrame, name: str, order_by: Ordering = (), start: int = 1
) -> DataFrame:
    """Prepend a column ``name`` of unique, consecutive row numbers beginning at ``start``.

    Without ``order_by`` the order is arbitrary and the rows are not shuffled.
    """
    indexed = _add_partition_positions(df, order_by)
    sizes = dict(indexed.groupBy("_part").count().collect())  # one row per partition
    preceding_sizes = (
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))
    )
    offsets_csv = ",".join(map(str, accumulate(preceding_sizes, initial=start)))
    offsets = F.split(F.lit(offsets_csv), ",").cast(
        "array<bigint>"
    )  # constant-folded to a literal
    return indexed.select(
        (offsets[F.col("_part")] + F.col("_index")).alias(name), *df.columns
    )


def add_running_total(
    df: DataFrame,
    name: str,
    amount: Column,
    group_by: Sequence[str],
    order_by: Ordering,
) -> DataFrame:
    """Add a column ``name`` with the running total of a non-null ``amount`` within each group.

    A large group is spread over many tasks. Only the first group in a partition can start in an
    earlier partition, so the broadcast table of offsets has at most one row per partition.
    """
    with_amount = df.withColumns({"_group": F.struct(*group_by), "_amount": amount})
    indexed = _add_partition_positions(with_amount, [*group_by, *order_by])
    keys = ["_group", "_part"]
    group_window = Window.partitionBy("_group").orderBy("_part")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        indexed.groupBy(*keys)
        .agg(F.sum("_amount").alias("_amount"))
        .select(*keys, F.sum("_amount").over(preceding_window).alias("_carried"))
        .filter(F.col("_carried").isNotNull())
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy("_index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum("_amount").over(window) + F.coalesce("_carried", F.lit(0))
    return indexed.join(F.broadcast(offsets), keys, "left").select(
        *df.columns, total.alias(name)
    )


def add_group_row_numbers(
    df: DataFrame, name: str, group_by: Sequence[str], order_by: Ordering
) -> DataFrame:
    """Add a column ``name`` of 1-based row numbers per group, scaling to groups of any size."""
    return add_running_total(df, name, F.lit(1), group_by, order_by)


def _add_partition_positions(df: DataFrame, order_by: Ordering) -> DataFrame:
    positions = {"_part": F.spark_partition_id(), "_index": index_in_partition()}
    return checkpoint(
        (sort_with_salt(df, order_by) if order_by else df).withColumns(positions)
    )
