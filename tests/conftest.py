import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import build_session
from tallyhouse.sources.files import Folder
from tallyhouse.sources.tables import SCHEMAS
from tests.support.awkward import EdgeCaseTableGenerator
from tests.support.datasets import Dataset, write_dataset

# Thousands of tiny jobs run faster with the optimising JIT compiler disabled.
_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spread(spark: SparkSession) -> SparkSession:
    """A UTC+14 session with auto-broadcast and partition coalescing off, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def usual(spark: SparkSession, data_root: Path) -> Dataset:
    return Dataset(spark, data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spread: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    return write_dataset(
        spread,
        tmp_path_factory.mktemp("awkward"),
        EdgeCaseTableGenerator(seed=1).all(),
        files=2,
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    data_dir = tmp_path_factory.mktemp("empty")
    return write_dataset(spark.newSession(), data_dir, dict.fromkeys(SCHEMAS, ()))


@pytest.fixture(scope="session")
def datasets(usual: Dataset, awkward: Dataset, empty: Dataset) -> list[Dataset]:
    return [usual, awkward, empty]


@pytest.fixture
def given(spark: SparkSession, tmp_path: Path) -> Callable[..., Dataset]:
    """Build a dataset from keyword arguments that list each table's rows."""
    return lambda **tables: write_dataset(spark, tmp_path / "given", tables)


@pytest.fixture
def store(tmp_path: Path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def stop_at_release(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Inject a single failure just before or after a job's nth upcoming commit."""
    original_create_text = Folder.create_text

    def inject_failure(number: int, after: bool = False) -> None:
        attempted_paths = []

        def create_or_fail(folder: Folder, path: str, text: str) -> None:
            attempted_paths.append(path)
            if after or len(attempted_paths) != number:
                original_create_text(folder, path, text)
            if len(attempted_paths) == number:
                raise InterruptedError("stopped by the test")

        monkeypatch.setattr(Folder, "create_text", create_or_fail)

    return inject_failure
