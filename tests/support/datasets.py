"""Test datasets readable by both Spark and DuckDB, and helpers for comparing results."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.session import ScratchTable
from tallyhouse.sources.namespace import Table
from tallyhouse.sources.tables import SCHEMAS, read_table


@dataclass(frozen=True)
class Dataset:
    """A directory of raw tables and the Spark session used to query it."""

    spark: SparkSession
    folder: Path

    def run(
        self, entry_point: Callable[..., DataFrame], **options: object
    ) -> DataFrame:
        return entry_point(self.spark, str(self.folder), **options)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, str(self.folder), name)

    def ask(self, sql: str) -> tuple[list[str], list[Row]]:
        """Return the column names and rows of a DuckDB query over the tables."""
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                path = self.folder / f"{name}.parquet"
                if path.exists():
                    files = path / "*.parquet" if path.is_dir() else path
                    connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
            cursor = connection.execute(sql)
            columns = [column[0] for column in cursor.description]
            return columns, [Row(*columns)(*values) for values in cursor.fetchall()]

    def rows(self, sql: str) -> list[Row]:
        return self.ask(sql)[1]

    def value(self, sql: str):
        return self.rows(sql)[0][0]

    def assert_matches(self, df: DataFrame, sql: str) -> None:
        """Assert that ``df`` matches the result of ``sql`` on the columns that ``sql`` returns."""
        columns, expected = self.ask(sql)
        assert_same_rows(df.select(*columns).collect(), expected)


def add_file(data_dir: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Atomically add a Parquet file to a raw table, so that streams never read a partial file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    temp_path = table_dir / "_draft"
    pq.write_table(arrow_table, temp_path)
    temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_dataset(
    spark: SparkSession,
    data_dir: Path,
    tables: Mapping[str, Sequence[tuple]],
    files: int = 1,
) -> Dataset:
    """Write raw tables. Trailing columns omitted from a row are set to null."""
    for name, rows in tables.items():
        for index in range(files):
            add_file(data_dir, name, rows[index::files])
    return Dataset(spark, data_dir)


def get_reference_sql(entry_point: Callable[..., DataFrame]) -> str | None:
    """Return the DuckDB reference query for an entry point, if it has one."""
    module = f"{entry_point.__module__}_sql"
    return find_spec(module) and getattr(
        import_module(module), entry_point.__name__.upper(), None
    )


def check_concurrently(
    datasets: Iterable[Dataset], check: Callable[[Dataset], None]
) -> None:
    """Run a check on several datasets concurrently, since small Spark jobs are mostly idle."""
    with ThreadPoolExecutor() as pool:
        list(pool.map(check, datasets))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that two multisets of rows are equal, comparing floats to 12 significant digits."""
    got, want = (Counter(map(_comparable, rows)) for rows in (actual, expected))
    extra = list(got - want)[:3]
    missing = list(want - got)[:3]
    assert not extra and not missing, f"surplus {extra}, missing {missing}"


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once ``df`` is collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scans(
    data: Dataset, entry_point: Callable[..., DataFrame], table_name: str
) -> int:
    """Count the scans of a raw table in an entry point's plan and in its scratch tables' plans."""
    plans, original_add = [], ScratchTable.add

    def capture_plan(scratch: ScratchTable, df: DataFrame) -> DataFrame:
        plans.append(executed_plan(df))
        return original_add(scratch, df)

    with mock.patch.object(ScratchTable, "add", capture_plan):
        plans.append(executed_plan(data.run(entry_point)))
    return "".join(plans).count(f"/{table_name}.parquet")


def final_plan(df: DataFrame) -> str:
    """Execute a query and return its final adaptive plan."""
    df.collect()
    return executed_plan(df).partition("== Initial Plan ==")[0]


def find_shuffled_scans(plan: str) -> list[str]:
    """Return the FileScan lines of a plan that have an Exchange ancestor."""
    scans, exchange_depths = [], []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        exchange_depths = [ancestor for ancestor in exchange_depths if ancestor < depth]
        if "Exchange" in line:
            exchange_depths.append(depth)
        elif "FileScan" in line and exchange_depths:
            scans.append(line)
    return scans


def list_data_files(store: str, *tables: Table) -> set[Path]:
    """Return every data file ever written for the given tables in a store."""
    return {
        path for table in tables for path in Path(store, table.name).rglob("*.parquet")
    }


def read_column_values(path: Path, column: str) -> list:
    return pq.ParquetFile(path).read()[column].to_pylist()


@contextmanager
def corrupted(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the given files, so that any job that reads them fails."""
    originals = {path: path.read_bytes() for path in paths}
    assert originals
    for path, content in originals.items():
        path.write_bytes(b"x" * len(content))
    try:
        yield
    finally:
        for path, content in originals.items():
            path.write_bytes(content)


def _comparable(row: Sequence) -> tuple:
    return tuple(
        _round_float(value) if isinstance(value, float) else value for value in row
    )


def _round_float(value: float) -> float:
    """Round to 12 significant digits. NaNs map to one object so that tuples compare equal."""
    return math.nan if math.isnan(value) else float(f"{value:.12g}")
