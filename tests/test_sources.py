import json
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse import session
from tallyhouse.sources import strict_csv
from tallyhouse.sources.namespace import Namespace, Table
from tallyhouse.streaming.compaction import (
    compact_small_loads,
    initialise_compaction_state,
)
from tests.support.datasets import assert_same_rows, corrupted, list_data_files

NOTES_TABLE = Table(
    "notes", "id bigint, text string", serial="id", defaults={"text": "blank"}
)
PARTITIONED_TABLE = Table("tallies", "id bigint, shelf int", partition_by=("shelf",))
CSV_LAYOUT = strict_csv.RecordLayout(
    "id int, text string, price decimal(4,2), day date"
)


def ids(namespace, table):
    return sorted(row.id for row in namespace.read(table).collect())


def test_tables_are_created_once_with_types_and_defaults(spark, store):
    namespace = Namespace(spark, store)
    namespace.create(
        PARTITIONED_TABLE,
        rows={NOTES_TABLE: spark.range(2).select(F.col("id").cast("int"))},
    )
    namespace.create(rows={NOTES_TABLE: spark.range(9)})
    reopened = Namespace(spark, store)
    assert reopened.read(NOTES_TABLE).dtypes == [("id", "bigint"), ("text", "string")]
    assert_same_rows(reopened.read(NOTES_TABLE).collect(), [(0, "blank"), (1, "blank")])
    assert reopened.read(PARTITIONED_TABLE).isEmpty()


def test_serial_key_is_not_reset_by_overwrite(spark, store):
    namespace = Namespace(spark, store)
    namespace.create(NOTES_TABLE)
    assert namespace.next_key(NOTES_TABLE) == 1
    namespace.publish(NOTES_TABLE.append(spark.range(8)))
    namespace.publish(NOTES_TABLE.replace(spark.range(0)))
    assert Namespace(spark, store).next_key(NOTES_TABLE) == 8


def test_publish_commits_nothing_if_any_write_fails(spark, store):
    namespace = Namespace(spark, store)
    namespace.create(NOTES_TABLE, PARTITIONED_TABLE)
    failing_df = spark.range(3).withColumn("shelf", F.raise_error("broken").cast("int"))
    with pytest.raises(Exception, match="broken"):
        namespace.publish(
            NOTES_TABLE.append(spark.range(3)), PARTITIONED_TABLE.append(failing_df)
        )
    assert ids(Namespace(spark, store), NOTES_TABLE) == []


def test_readers_have_snapshot_isolation_and_stale_writers_fail(spark, store):
    writer = Namespace(spark, store)
    writer.publish(NOTES_TABLE.replace(spark.range(1)))
    stale_namespace = Namespace(spark, store)
    writer.publish(NOTES_TABLE.replace(spark.range(2)))
    assert ids(stale_namespace, NOTES_TABLE) == [0]
    with pytest.raises(FileExistsError):
        stale_namespace.publish(NOTES_TABLE.append(spark.range(5)))
    assert ids(Namespace(spark, store), NOTES_TABLE) == [0, 1]


def test_compaction_preserves_rows_and_leaves_old_directories_unreferenced(
    spark, store
):
    namespace = Namespace(spark, store)
    for start in (0, 3):
        df = spark.range(start, start + 3).withColumn("shelf", F.col("id") % 2)
        namespace.publish(PARTITIONED_TABLE.append(df))
    assert namespace.unused_folders() == []
    namespace.compact(PARTITIONED_TABLE)
    assert ids(namespace, PARTITIONED_TABLE) == list(range(6))
    assert len(namespace.unused_folders()) == 2


def test_append_creates_one_release_without_rewriting_data(spark, store):
    namespace = Namespace(spark, store)
    for row_id in range(9):
        namespace.publish(NOTES_TABLE.append(spark.range(row_id, row_id + 1, 1, 1)))
    assert len(list(Path(store, "_releases").glob("*.json"))) == 9
    assert namespace.unused_folders() == []


def test_release_manifest_with_load_sizes_is_readable(spark, store):
    Namespace(spark, store).publish(NOTES_TABLE.append(spark.range(2)))
    (path,) = Path(store, "_releases").glob("*.json")
    manifest = json.loads(path.read_text()) | {"release": 2}
    manifest["tables"]["notes"]["load_sizes"] = {}
    path.with_stem(f"{2:012d}").write_text(json.dumps(manifest))
    assert ids(Namespace(spark, store), NOTES_TABLE) == [0, 1]


def test_compaction_merges_small_loads_and_skips_large_load(spark, store):
    namespace = Namespace(spark, store)
    namespace.publish(NOTES_TABLE.append(spark.range(100, 1000, 1, 1)))
    (large_file,) = namespace.read(NOTES_TABLE).inputFiles()
    for row_id in range(17):
        namespace.publish(NOTES_TABLE.append(spark.range(row_id, row_id + 1, 1, 1)))
        compact_small_loads(namespace, NOTES_TABLE)
        files = namespace.read(NOTES_TABLE).inputFiles()
        assert large_file in files and len(files) <= 9
    assert ids(namespace, NOTES_TABLE) == [*range(17), *range(100, 1000)]


def test_compaction_does_not_read_files_written_before_stream_start(spark, store):
    namespace = Namespace(spark, store)
    namespace.publish(NOTES_TABLE.append(spark.range(1)))
    initialise_compaction_state(namespace, NOTES_TABLE)
    with corrupted(list_data_files(store, NOTES_TABLE)):
        for row_id in range(1, 5):
            namespace.publish(NOTES_TABLE.append(spark.range(row_id, row_id + 1, 1, 1)))
            namespace = Namespace(spark, store)
            compact_small_loads(namespace, NOTES_TABLE)
    assert len(namespace.loads(NOTES_TABLE)) == 2 and ids(
        namespace, NOTES_TABLE
    ) == list(range(5))


def test_compaction_resumes_after_another_job_rewrites_the_table(spark, store):
    namespace = Namespace(spark, store)
    for start, stop in ((0, 9), (9, 12), (12, 13)):
        namespace.publish(NOTES_TABLE.append(spark.range(start, stop, 1, 1)))
    compact_small_loads(namespace, NOTES_TABLE)
    namespace.compact(NOTES_TABLE)
    compact_small_loads(namespace, NOTES_TABLE)
    for row_id in (13, 14):
        namespace.publish(NOTES_TABLE.append(spark.range(row_id, row_id + 1, 1, 1)))
    compact_small_loads(namespace, NOTES_TABLE)
    assert len(namespace.loads(NOTES_TABLE)) == 2 and ids(
        namespace, NOTES_TABLE
    ) == list(range(15))


def test_cluster_session_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_local_session_falls_back_to_temp_dir():
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert [
        session.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
    ] == checkpoint_dirs


def test_temp_tables_and_checkpoints_use_configured_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in session.materialise(spark.range(3)).inputFiles()[0]
    session.checkpoint(spark.range(3))
    assert any(Path(checkpoint_dir).glob("*/rdd-*"))


def test_csv_round_trip_across_file_splits(spread, tmp_path):
    # Synthetic edge-case strings that a CSV round trip is likely to corrupt.
    edge_cases = [None, "", "null", " a ", 'a,"b"', "\n", "a\r\n\nb\r", '"\n"']
    edge_cases += ["id,text,price,day", "\\N"]
    rows = [
        (n, edge_cases[n % len(edge_cases)], Decimal("-0.50"), date(1, 1, 1))
        for n in range(300)
    ]
    small_split_session = spread.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    df = small_split_session.createDataFrame(rows, CSV_LAYOUT.schema).repartition(2)
    strict_csv.write_csv(df, f"{tmp_path}/out")
    assert_same_rows(
        strict_csv.read_csv(
            small_split_session, f"{tmp_path}/out", CSV_LAYOUT
        ).collect(),
        rows,
    )


def test_csv_with_unclosed_quote_fails_fast(spark, tmp_path):
    Path(tmp_path, "a.csv").write_text(
        'id,text,price,day\n1,"a,1,null\n' + "2,b,1,null\n" * 20
    )
    with pytest.raises(ValueError, match="open quote in .*a.csv"):
        strict_csv.read_csv(spark, str(tmp_path), CSV_LAYOUT)


def test_csv_supports_bom_and_crlf_line_endings(spark, tmp_path):
    content = "id,text,price,day\r\n1,é,1.005,null\r\n"
    Path(tmp_path, "a.csv").write_bytes(content.encode("utf-8-sig"))
    rows = strict_csv.read_csv(spark, str(tmp_path), CSV_LAYOUT).collect()
    assert rows == [(1, "é", Decimal("1.01"), None)]
