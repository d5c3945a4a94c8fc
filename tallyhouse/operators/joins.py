"""Skew-aware joins from a large fact table to a dimension table of any size."""

from collections.abc import Sequence
from math import ceil
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import materialise, get_shuffle_partitions

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# Any key outside the 200 most frequent accounts for less than 0.5% of the rows.
_MAX_HOT_KEYS = 200
# Salted keys hash to arbitrary partitions, so an even spread needs several salts per partition.
_SALTS_PER_PARTITION = 4


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: JoinType = "inner",
    made_of: Sequence[DataFrame] = (),
) -> DataFrame:
    """Equi-join ``facts`` to ``dimension``, broadcasting or salting to avoid hot-key skew.

    A dimension within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast. Otherwise, one pass
    counts the fact rows per join key. Keys that exceed half an average partition are salted in
    proportion to their count, and only their dimension rows are replicated. Without hot keys this
    is a plain join. The salt hashes every fact column, so drop unneeded wide columns first.

    Args:
        made_of: The source tables, if the dimension is a one-to-one join of them. The sum of their
            sizes is a much tighter bound than Spark's size estimate for a join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if _can_broadcast(made_of or [dimension]):
        return facts.join(F.broadcast(dimension), keys, how)

    key_hash = F.xxhash64(
        *(F.col(key).cast(facts.schema[key].dataType) for key in keys)
    )
    hot_keys = _salt_counts(facts, key_hash)
    if not hot_keys:
        return facts.join(dimension, keys, how)

    salts_by_hash = F.expr(
        f"map({', '.join(f'{key}L, {n}' for key, n in hot_keys.items())})"
    )
    num_salts = F.coalesce(F.try_element_at(salts_by_hash, key_hash), F.lit(1))
    # Unlike a random salt, this is stable across retries. The partition id spreads duplicate rows.
    salt = F.when(
        num_salts > 1, F.pmod(F.hash(F.spark_partition_id(), "*"), num_salts)
    ).otherwise(0)
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        facts.withColumn("_salt", salt)
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def materialise_with_stats(rows: DataFrame) -> DataFrame:
    """Prepare a derived table for reuse or for ``lookup``, which picks a join strategy by size.

    Spark overestimates the size of aggregates and joins. Unless the estimate is already within the
    broadcast threshold, the rows are materialised to get accurate size statistics.
    """
    return rows if _can_broadcast([rows]) else materialise(rows)


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, which is close for scans and an overestimate otherwise."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _salt_counts(facts: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map the hash of each hot key to the number of salts that it needs."""
    counts = facts.select(key_hash.alias("hash")).rollup("hash").count()
    top_counts = dict(
        counts.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS + 1).collect()
    )
    partition_size = top_counts.pop(None, 0) / get_shuffle_partitions(
        facts.sparkSession
    )
    return {
        key: min(count, ceil(_SALTS_PER_PARTITION * count / partition_size))
        for key, count in top_counts.items()
        if count > max(partition_size / 2, 1)
    }


def _can_broadcast(tables: Sequence[DataFrame]) -> bool:
    sql_conf = tables[0].sparkSession._jsparkSession.sessionState().conf()
    return sum(map(estimated_bytes, tables)) <= sql_conf.autoBroadcastJoinThreshold()
