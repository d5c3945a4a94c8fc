"""Spark session utilities: recommended settings, shared scratch space and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings affect only performance and housekeeping, never results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 8


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings and any ``overrides``."""
    settings = {**RECOMMENDED_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("tallyhouse").config(map=settings).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def evaluate_constants(spark: SparkSession, *constants: Column) -> Row:
    """Evaluate constant expressions, such as the session's current date, without running a job."""
    return spark.sql("VALUES (0)").select(*constants).first()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    A local session that names none gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/tallyhouse/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so its partitions survive executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialise(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a scratch Parquet table in the shared directory.

    Unlike a checkpoint, the table has accurate size statistics and supports column pruning.
    """
    return ScratchTable().add(df)


class ScratchTable:
    """An append-only scratch table. Unlike a union, it is always read in a single scan."""

    def __init__(self) -> None:
        self._folders: list[str] = []

    def add(self, df: DataFrame) -> DataFrame:
        """Append a batch and read it back. All batches must have the same schema."""
        path = new_scratch_path(df.sparkSession, "rows")
        df.write.parquet(path)
        self._folders.append(path)
        self._reader = df.sparkSession.read.schema(df.schema)
        return self._reader.parquet(path)

    def read(self) -> DataFrame:
        """Read all batches. At least one must have been added."""
        return self._reader.parquet(*self._folders)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item in a thread pool, so that small jobs do not queue up."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
