"""Utilities for reclaiming disk space between the passes of a long-running job."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import new_scratch_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Rebind ``rows`` to a copy of its session that deletes shuffle files after each action.

    Other queries in the original session are not affected.
    """
    original_session = rows.sparkSession
    new_session = original_session.newSession()
    for key, value in (
        original_session.conf.getAll.items() - new_session.conf.getAll.items()
    ):
        new_session.conf.set(key, value)
    new_session.conf.set(_SHUFFLE_CLEANUP, "true")
    return moved_to(new_session, rows)


def moved_to(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Return a DataFrame with the same plan, bound to another session in the same application."""
    view_name = f"tallyhouse_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise ``rows`` in a temporary directory that is deleted when the context exits."""
    spark = rows.sparkSession
    temp_dir = new_scratch_path(spark, "temporary")
    # The write fails if the directory exists, so only a directory created here is ever deleted.
    rows.write.parquet(temp_dir, mode="errorifexists")
    try:
        yield spark.read.schema(rows.schema).parquet(temp_dir)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )
