"""Tests for read pruning and append behaviour in bucketed and date-partitioned tables."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.session import checkpoint
from tallyhouse.sources import bucketed, lookup_copy
from tallyhouse.sources.bucketed import BucketedTable
from tallyhouse.sources.dated import DatePartitionedTable
from tallyhouse.sources.lookup_copy import LookupCopy
from tallyhouse.sources.namespace import Namespace, Table
from tests.support.datasets import (
    corrupted,
    list_data_files,
    final_plan,
    read_column_values,
)

LOOKUP_COPY = LookupCopy("copy", "id bigint, name string", order_by=("name", "id"))
DATED_TABLE = DatePartitionedTable("diary", "id bigint, day date", order_by=("day",))
LEFT, RIGHT = (
    BucketedTable(name, "key bigint, id bigint", order_by=("key",)) for name in "lr"
)


def make_named_rows(spark, start, stop, name_expr="concat('é', id % 50)"):
    return spark.range(start, stop).selectExpr("id", f"{name_expr} AS name")


def make_keyed_rows(spark, start, stop, key_expr="id % 100"):
    return spark.range(start, stop).selectExpr(f"{key_expr} AS key", "id")


def ids(df):
    return sorted(row.id for row in df.collect())


def test_append_writes_one_sorted_file_per_affected_bucket(spark, store):
    namespace = Namespace(spark, store)
    namespace.publish(LOOKUP_COPY.append(make_named_rows(spark, 0, 200)))
    existing_files = list_data_files(store, LOOKUP_COPY)
    with corrupted(existing_files):
        namespace.publish(
            LOOKUP_COPY.append(
                make_named_rows(spark, 200, 203, "'é7'").orderBy(F.desc("id"))
            )
        )
    (new_file,) = list_data_files(store, LOOKUP_COPY) - existing_files
    assert read_column_values(new_file, "id") == [200, 201, 202]
    fetched_df = LOOKUP_COPY.fetch(namespace, ["é7", "nobody"])
    assert (
        ids(fetched_df) == [7, 57, 107, 157, 200, 201, 202]
        and fetched_df.columns == LOOKUP_COPY.columns
    )
    assert len(LOOKUP_COPY.fetch(namespace, ["é7"]).inputFiles()) == 2


def test_lookups_span_mixed_bucket_counts_and_compaction_increases_buckets(
    spread, store, monkeypatch
):
    monkeypatch.setattr(lookup_copy, "_LEAST_BUCKETS", 2)
    monkeypatch.setattr(lookup_copy, "_BUCKET_ROWS", 10)
    namespace = Namespace(spread, store)
    expected = [n for n in range(120) if n % 50 in (3, 4)]
    for start, stop in ((0, 10), (10, 45), (45, 120)):
        namespace.publish(LOOKUP_COPY.append(make_named_rows(spread, start, stop)))
    for bucket_counts in ({2, 4, 8}, {16}):
        buckets = [bucket for (bucket,) in namespace.partitions(LOOKUP_COPY)]
        assert {2 ** (bucket.bit_length() - 1) for bucket in buckets} == bucket_counts
        fetched_df = LOOKUP_COPY.fetch(namespace, ["é3", "é4"])
        keys_df = make_named_rows(spread, 3, 5)
        assert len(fetched_df.inputFiles()) <= 2 * len(bucket_counts)
        assert (
            ids(fetched_df) == ids(LOOKUP_COPY.matching(namespace, keys_df)) == expected
        )
        namespace.compact(LOOKUP_COPY)


def test_null_keys_are_stored_but_never_match_and_empty_copy_is_queryable(spark, store):
    namespace = Namespace(spark, store)
    null_keys_df = make_named_rows(spark, 0, 2, "string(NULL)")
    namespace.create(LOOKUP_COPY)
    for _ in range(2):
        assert (
            LOOKUP_COPY.fetch(namespace, [""]).isEmpty()
            and LOOKUP_COPY.fetch(namespace, []).isEmpty()
        )
        assert LOOKUP_COPY.matching(
            namespace, null_keys_df.union(make_named_rows(spark, 0, 2))
        ).isEmpty()
        namespace.publish(LOOKUP_COPY.append(null_keys_df))
    assert ids(namespace.read(LOOKUP_COPY)) == [0, 0, 1, 1]


@pytest.mark.parametrize("table", [LOOKUP_COPY, DATED_TABLE, LEFT])
def test_hot_key_is_written_by_multiple_tasks(spark, store, table):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    constant_columns = {
        "name": F.lit("hot"),
        "day": F.lit(date(2023, 1, 1)),
        "key": F.lit(1),
    }
    skewed_df = checkpoint(session.range(0, 50_000, 1, 8).withColumns(constant_columns))
    Namespace(session, store).publish(table.append(skewed_df))
    row_counts = [
        len(read_column_values(path, "id")) for path in list_data_files(store, table)
    ]
    assert sum(row_counts) == 50_000 and max(row_counts) < 10_000


def test_date_partitioned_table_reads_only_requested_partitions(spread, store):
    days = [
        None,
        date(1, 1, 1),
        date(2023, 11, 30),
        date(2023, 12, 1),
        date(2024, 2, 29),
    ]
    namespace = Namespace(spread, store)
    df = spread.createDataFrame(enumerate(days), DATED_TABLE.schema)
    namespace.publish(DATED_TABLE.append(df))
    assert sorted(namespace.read(DATED_TABLE).collect()) == list(enumerate(days))
    assert ids(DATED_TABLE.around(namespace, df.filter("id IN (0, 4)"))) == [0, 4]
    with corrupted(
        path
        for path in list_data_files(store, DATED_TABLE)
        if read_column_values(path, "id") < [3]
    ):
        assert ids(DATED_TABLE.between(namespace, F.lit(date(2023, 12, 31)))) == [3, 4]
        assert ids(
            DATED_TABLE.between(namespace, F.lit(days[3]), F.lit(date(2024, 1, 31)))
        ) == [3]


def test_unpartitioned_table_is_rejected_until_compacted(spark, store):
    namespace = Namespace(spark, store)
    df = spark.createDataFrame([(1, date(2023, 1, 1))], DATED_TABLE.schema)
    namespace.publish(Table(DATED_TABLE.name).append(df))
    with pytest.raises(ValueError, match="another layout"):
        DATED_TABLE.around(namespace, df)
    namespace.compact(DATED_TABLE)
    assert ids(DATED_TABLE.around(namespace, df)) == [1]


def test_bucketed_join_avoids_shuffle_after_appends_and_rewrites(spread, store):
    def run_shuffle_free_join():
        counts_df = RIGHT.read(namespace).groupBy("key").count()
        joined_df = LEFT.read(namespace).join(counts_df, "key")
        assert "Exchange" not in final_plan(joined_df)
        return (
            sum(row["count"] for row in joined_df.collect()),
            joined_df.rdd.getNumPartitions(),
        )

    namespace = Namespace(spread, store)
    namespace.publish(
        LEFT.append(make_keyed_rows(spread, 0, 100)),
        RIGHT.append(make_keyed_rows(spread, 0, 300)),
    )
    # A session with different parallelism must reuse the stored bucket count.
    other_namespace = Namespace(spread.newSession(), store)
    other_namespace.publish(
        RIGHT.append(make_keyed_rows(other_namespace.spark, 300, 310))
    )
    namespace = Namespace(spread, store)
    assert run_shuffle_free_join() == (310, 3)
    namespace.compact(RIGHT)
    assert run_shuffle_free_join() == (310, 3)
    bucketed.rebucket(namespace, [LEFT, RIGHT], 5)
    assert run_shuffle_free_join() == (310, 5)
    assert not [table for table in spread.catalog.listTables() if not table.isTemporary]


def test_interrupted_rebucket_preserves_existing_buckets(spark, store, stop_at_release):
    namespace = Namespace(spark, store)
    namespace.publish(LEFT.append(make_keyed_rows(spark, 0, 100)))
    stop_at_release(1)
    with pytest.raises(InterruptedError):
        bucketed.rebucket(namespace, [LEFT], 5)
    assert ids(LEFT.fetch(namespace, [1, 2, 3])) == [1, 2, 3]


def test_matching_prunes_buckets_for_few_keys_and_joins_for_many(
    spark, store, monkeypatch
):
    namespace = Namespace(spark, store)
    keys_df = make_keyed_rows(spark, 0, 3, "nullif(id * 7, 0)")
    namespace.publish(
        LEFT.append(make_keyed_rows(spark, 0, 200, "nullif(id % 100, 0)"))
    )
    with corrupted(
        path
        for path in list_data_files(store, LEFT)
        if not {7, 14} & set(read_column_values(path, "key"))
    ):
        assert ids(LEFT.matching(namespace, keys_df)) == [7, 14, 107, 114]
    monkeypatch.setattr(bucketed, "_LISTED_KEYS", 1)
    assert ids(LEFT.matching(namespace, keys_df)) == [7, 14, 107, 114]


def test_skewed_bucket_falls_back_to_shuffle(spark, store, monkeypatch):
    namespace = Namespace(spark, store)
    hot_key_df = make_keyed_rows(spark, 0, 30_000, "if(id % 3 = 0, 0, id)")
    namespace.publish(
        LEFT.append(make_keyed_rows(spark, 0, 30_000, "id")), RIGHT.append(hot_key_df)
    )
    monkeypatch.setattr(bucketed, "_BUCKET_BYTES", 100)
    uniform_df, skewed_df = (
        table.read(namespace).groupBy("key").count() for table in (LEFT, RIGHT)
    )
    assert "Exchange" not in final_plan(uniform_df)
    assert re.search("Exchange.*partial_count", final_plan(skewed_df), re.DOTALL)
    assert dict(skewed_df.collect())[0] == 10_000
