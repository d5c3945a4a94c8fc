from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.support import EDGE_CASE_ROWS, make_df, add_conflicting_columns


@pytest.fixture(scope="session")
def odd(spread: SparkSession) -> DataFrame:
    """Edge-case rows, with extra columns whose names collide with those the operators use."""
    return add_conflicting_columns(make_df(spread, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def usual_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")
