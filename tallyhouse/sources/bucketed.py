"""Hash-bucketed tables that can be joined and aggregated on the bucket key without a shuffle.

Spark gets bucketing metadata only from its catalog, whereas a namespace tracks live files in its
release manifest. Each read and write therefore uses a temporary external table over exactly the
relevant directories and drops it immediately. Dropping an external table deletes no files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import estimated_bytes, lookup, materialise_with_stats
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.files import Folder
from tallyhouse.sources.namespace import LOAD_ID_COLUMN, Properties, Namespace, Table

_LEAST_BUCKETS = 8
_BUCKET_BYTES = 2**27
# A bucket is skewed if it exceeds both the mean and the target bucket size by this factor.
_CROWDED = 2
# Maximum number of keys in an IN filter, which enables bucket pruning and page skipping.
_LISTED_KEYS = 1000


@dataclass(frozen=True, eq=False)
class BucketedTable(Table):
    """A table bucketed by its first ``order_by`` column; each load adds sorted files.

    The first load with this key sets the bucket count for all tables in the namespace that share
    the key. The count scales with the load's size, up to ``spark.sql.shuffle.partitions``.

    Attributes:
        is_even: Whether every key has at most a few rows. If so, input whose partitioning already
            matches the buckets is written without a shuffle.
    """

    is_even: bool = False

    @property
    def key(self) -> str:
        return self.order_by[0]

    def read(self, namespace: Namespace) -> DataFrame:
        """Return all rows, partitioned by key.

        If a hot key skews a bucket, fall back to a non-bucketed scan, so that the key's rows are
        spread across tasks and can be partially aggregated before a shuffle.
        """
        df = read_bucketed_tables(namespace, [self])
        return namespace.read(self) if self._is_crowded(namespace, df) else df

    def extended(self, namespace: Namespace, *detail_dfs: DataFrame) -> DataFrame:
        """Left-join tables with one row per key, using a bucketed join or, if skewed, salting."""
        df = read_bucketed_tables(namespace, [self])
        join_fn = DataFrame.join
        if self._is_crowded(namespace, df):
            df, join_fn = namespace.read(self), lookup
        for detail_df in detail_dfs:
            df = join_fn(df, detail_df, self.key, "left")
        return df

    def buckets(self, namespace: Namespace) -> int:
        """Return the bucket count. The table must have been loaded at least once."""
        return namespace.marks[bucket_count_property(self.name)]

    def fetch(self, namespace: Namespace, keys: Sequence) -> DataFrame:
        """Return the rows for a small set of keys, scanning only their buckets."""
        return read_bucketed_tables(namespace, [self]).filter(
            F.col(self.key).isin(*keys)
        )

    def matching(self, namespace: Namespace, keys_df: DataFrame) -> DataFrame:
        """Return rows whose key is in ``keys_df``, via ``fetch`` for few keys, else a semi join."""
        distinct_keys = keys_df.select(self.key).dropna().distinct()
        if len(key_rows := distinct_keys.take(_LISTED_KEYS + 1)) <= _LISTED_KEYS:
            return self.fetch(namespace, [key for (key,) in key_rows])
        return lookup(
            self.read(namespace),
            materialise_with_stats(distinct_keys),
            self.key,
            "left_semi",
        )

    def even_out(self, rows: DataFrame) -> DataFrame:
        return rows

    def arrange(self, rows: DataFrame, marks: Properties) -> DataFrame:
        """Repartition so that each task writes whole buckets, or part of a skewed bucket."""
        size_based_count = max(_LEAST_BUCKETS, estimated_bytes(rows) // _BUCKET_BYTES)
        capped_count = min(size_based_count, get_shuffle_partitions(rows.sparkSession))
        shared_count = marks.setdefault(bucket_count_property(self.key), capped_count)
        num_buckets = marks.setdefault(bucket_count_property(self.name), shared_count)
        if self.is_even:
            return rows.repartition(num_buckets, self.key)
        return rows.hint("rebalance", num_buckets, self.key)

    def save(self, rows: DataFrame, folder: str, marks: Properties) -> None:
        writer = rows.write.bucketBy(marks[bucket_count_property(self.name)], self.key)
        path = Folder(rows.sparkSession, folder).qualified()
        with _temp_table_name(rows.sparkSession) as name:
            writer.sortBy(*self.order_by).saveAsTable(
                name, "parquet", path=path, **self.options
            )

    def _is_crowded(self, namespace: Namespace, rows: DataFrame) -> bool:
        """Detect bucket skew from file sizes, without opening the files."""
        if self.is_even or estimated_bytes(rows) <= _CROWDED * _BUCKET_BYTES:
            return False
        files = namespace.spark.read.format("binaryFile").load(
            _folders(namespace, [self])
        )
        bucket_id = F.regexp_extract("path", r"_(\d+)\.[^/]*$", 1)
        bucket_sizes = files.groupBy(bucket_id).agg(F.sum("length").alias("size"))
        max_bytes, total_bytes = bucket_sizes.agg(F.max("size"), F.sum("size")).first()
        return max_bytes > _CROWDED * max(
            total_bytes / self.buckets(namespace), _BUCKET_BYTES
        )


def bucket_count_property(table_or_key: str) -> str:
    """Return the property name for a table's bucket count, or a key's default for new tables."""
    return f"buckets of {table_or_key}"


def read_bucketed_tables(
    namespace: Namespace, tables: Sequence[BucketedTable]
) -> DataFrame:
    """Read tables with the same schema and bucketing in one scan. A union would lose bucketing."""
    non_empty = [table for table in tables if namespace.loads(table)]
    first = tables[0]
    if not non_empty:
        return namespace.read(first)
    (count,) = {table.buckets(namespace) for table in non_empty}
    with _temp_table_name(namespace.spark) as name:
        statement = f"""
            CREATE TABLE {name} ({first.schema}) USING parquet
            CLUSTERED BY ({first.key}) SORTED BY ({", ".join(first.order_by)}) INTO {count} BUCKETS
            LOCATION :folders"""
        namespace.spark.sql(statement, {"folders": _folders(namespace, non_empty)})
        return namespace.spark.table(name)


def rebucket(namespace: Namespace, tables: Sequence[BucketedTable], count: int) -> None:
    """Atomically rewrite tables that have outgrown their buckets into ``count`` buckets."""
    properties = {
        bucket_count_property(name): count for t in tables for name in (t.name, t.key)
    }
    namespace.publish(
        *(table.replace(namespace.read(table)) for table in tables), marks=properties
    )


def _folders(namespace: Namespace, tables: Sequence[BucketedTable]) -> str:
    """Return a single glob pattern matching all load directories of ``tables``."""
    paths = (
        f"{t.name}/{LOAD_ID_COLUMN}={load_id}"
        for t in tables
        for load_id in namespace.loads(t)
    )
    return (
        f"{Folder(namespace.spark, namespace.root).qualified()}/{{{','.join(paths)}}}"
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"tallyhouse_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
