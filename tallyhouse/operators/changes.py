"""Operators for applying changes to a table and diffing snapshots."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_REPEATS_PER_BATCH = 1 << 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (must be >= 1) without building an array of that size."""
    batch_starts = F.sequence(F.lit(1), F.col(count_col), F.lit(_REPEATS_PER_BATCH))
    batch_end = F.least(F.col("_first") + _REPEATS_PER_BATCH - 1, F.col(count_col))
    batches = df.withColumn("_first", F.explode(batch_starts))
    return batches.withColumn(
        count_col, F.explode(F.sequence("_first", batch_end))
    ).drop("_first", count_col)


def update_rows(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Set ``values`` on rows matching ``condition``. All expressions read the pre-update row."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Replace target rows that match a source row on ``key``, and insert the other source rows."""
    return target.join(source, key, "left_anti").unionByName(
        source.select(*target.columns)
    )


def select_new_rows(
    source: DataFrame, target: DataFrame, sequence_col: str
) -> DataFrame:
    """Return the deduplicated source rows whose ``sequence_col`` value is not yet in the target.

    Sequence numbers increase over time, so Parquet statistics skip all but the latest target files.
    """
    min_sequence = source.select(F.min(sequence_col)).scalar()
    recent_keys = target.select(sequence_col).filter(
        F.col(sequence_col) >= min_sequence
    )
    return source.distinct().join(recent_keys, sequence_col, "left_anti")


def snapshot_diff(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Diff two snapshots of a table on its unique, non-null key, using null-safe equality.

    Returns the key and the ``old`` and ``new`` structs of each changed row. ``old`` is null
    for an inserted row and ``new`` is null for a deleted row.
    """
    values = F.struct(*(name for name in before.columns if name not in key))
    old = before.select(*key, values.alias("old"))
    new = after.select(*key, values.alias("new"))
    return old.join(new, list(key), "full").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
