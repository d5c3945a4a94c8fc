"""Table copies optimised for key lookups and kept in sync with appends to the source table.

Each load of a copy is a *sorted run*: its rows are partitioned by a hash bucket of the key and
sorted by key. An append only adds files to the affected buckets and rewrites nothing. A lookup
lists and scans one directory per run, using Parquet statistics to skip the pages of other keys.

Each run's bucket count is a power of two based on its size. With ``n`` buckets, the IDs range from
``n`` to ``2n - 1``, so the directory name determines which keys it can contain. A copy that starts
empty therefore never needs a layout migration: compacted runs simply get more buckets.
"""

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import estimated_bytes, lookup, materialise_with_stats
from tallyhouse.sources.namespace import Properties, Namespace, Table

_LEAST_BUCKETS = 16
_BUCKET_ROWS = 2**24
_ROW_GROUPS = {"parquet.block.size": str(32 * 2**20)}


@dataclass(frozen=True, eq=False)
class LookupCopy(Table):
    """A lookup copy definition. The key is the first ``order_by`` column and must be a string."""

    partition_by: tuple[str, ...] = ("bucket",)
    options: Mapping[str, str] = field(default_factory=_ROW_GROUPS.copy)

    @property
    def key(self) -> str:
        return self.order_by[0]

    def fetch(self, namespace: Namespace, keys: Sequence[str]) -> DataFrame:
        """Return the rows for a small set of keys."""
        hashes = [zlib.crc32(key.encode()) for key in keys]
        buckets = {
            (_bucket_id(h, count),)
            for h in hashes
            for count in self._bucket_counts(namespace)
        }
        return namespace.read(self, buckets).filter(F.col(self.key).isin(*keys))

    def matching(self, namespace: Namespace, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``keys_df``, which may be arbitrarily large.

        Only the matching bucket IDs are collected to the driver, and only those buckets are read.
        """
        distinct_keys = materialise_with_stats(
            keys_df.select(self.key).dropna().distinct()
        )
        bucket_exprs = (
            _bucket_id(F.crc32(self.key), count)
            for count in self._bucket_counts(namespace)
        )
        buckets = (
            distinct_keys.select(F.explode(F.array(*bucket_exprs))).distinct().collect()
        )
        return lookup(
            namespace.read(self, buckets), distinct_keys, self.key, "left_semi"
        )

    def even_out(self, rows: DataFrame) -> DataFrame:
        return rows

    def arrange(self, rows: DataFrame, marks: Properties) -> DataFrame:
        """Add the ``bucket`` column and rebalance on it. AQE splits buckets skewed by a hot key."""
        # The size in bytes is an upper bound on the row count, so small inputs can skip the count.
        is_small = estimated_bytes(rows) <= _LEAST_BUCKETS * _BUCKET_ROWS
        full_buckets = 0 if is_small else rows.count() // _BUCKET_ROWS
        num_buckets = max(_LEAST_BUCKETS, 1 << full_buckets.bit_length())
        with_bucket = rows.withColumn(
            "bucket", _bucket_id(F.crc32(self.key), num_buckets)
        )
        return with_bucket.hint("rebalance", "bucket")

    def _bucket_counts(self, namespace: Namespace) -> set[int]:
        """Return the distinct bucket counts of the stored runs. Null keys have no bucket."""
        return {
            1 << bucket.bit_length() - 1
            for (bucket,) in namespace.partitions(self)
            if bucket
        }


def _bucket_id(key_hash: Column | int, count: int) -> Column | int:
    return key_hash % count + count
