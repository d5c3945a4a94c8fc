"""Parquet tables with atomic multi-table commits.

Parquet has no transactions, so a job never modifies files that are visible to readers. It writes
new directories and then commits a *release*: a small manifest listing every table's directories.
If the job fails before committing, the previous release stays current. Nothing is ever deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallyhouse.session import run_concurrently, new_scratch_path
from tallyhouse.sources.files import Folder

LOAD_ID_COLUMN = "load_id"
_RELEASES_DIR = "_releases"
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Properties = dict[str, Any]
Partition = tuple[int | None, ...]


@dataclass(frozen=True, eq=False)
class Table:
    """The definition of a stored table.

    Attributes:
        name: The table's name within its namespace.
        schema: The schema as a DDL string. If omitted, the written DataFrame's schema is used.
        partition_by: Partition columns.
        serial: An integer key column whose high-water mark the namespace tracks.
        defaults: Default values for columns that a write may omit.
        options: Parquet writer options.
        order_by: The sort order within each file, enabling data skipping via Parquet statistics.
    """

    name: str
    schema: str | None = None
    partition_by: tuple[str, ...] = ()
    serial: str | None = None
    defaults: Mapping[str, object] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)
    order_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The names of the declared columns."""
        return StructType.fromDDL(self.schema).names

    def append(self, rows: DataFrame) -> Write:
        """Return a write that appends ``rows`` to the table."""
        return Write(self, rows, lambda folder: False)

    def replace(self, rows: DataFrame) -> Write:
        """Return a write that overwrites the table with ``rows``."""
        return Write(self, rows, lambda folder: True)

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable[Partition]
    ) -> Write:
        """Return a write that truncates only the given partitions and then appends ``rows``."""
        return Write(
            self, rows, _make_folder_filter(_parse_partition, map(tuple, partitions))
        )

    def merge_loads(self, rows: DataFrame, load_ids: Iterable[str]) -> Write:
        """Return a write that replaces the given loads with ``rows``, in evenly sized files."""
        return Write(
            self, self.even_out(rows), _make_folder_filter(_parse_load_id, load_ids)
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to the declared schema, using defaults for missing columns."""
        if self.schema is None:
            return rows
        input_cols = rows.columns
        default_cols = {
            name: F.lit(self.defaults[name])
            for name in self.defaults.keys() - input_cols
        }
        schema = StructType.fromDDL(self.schema)
        return rows.withColumns(default_cols).select(*schema.names).to(schema)

    def even_out(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows to compact small files."""
        return rows.hint("rebalance", *self.partition_by)

    def arrange(self, rows: DataFrame, marks: Properties) -> DataFrame:
        """Distribute rows across write tasks. A no-op unless overridden for a custom layout."""
        return rows

    def save(self, rows: DataFrame, folder: str, marks: Properties) -> None:
        """Write the output of ``arrange`` to a new load directory."""
        if self.order_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.order_by)
        rows.write.options(**self.options).partitionBy(*self.partition_by).parquet(
            folder
        )


@dataclass(frozen=True)
class Write:
    """An uncommitted change to one table: new rows and the directories they supersede."""

    table: Table
    rows: DataFrame
    supersedes: Callable[[str], bool]


@dataclass(frozen=True)
class _TableManifest:
    """One table's metadata in a release. Each folder is ``<load>`` or ``<load>/<partition>``."""

    schema: dict
    folders: list[str] = field(default_factory=list)
    last_key: int | None = None

    def after(self, previous: _TableManifest, write: Write) -> _TableManifest:
        """Merge this manifest with the previous one, dropping folders that ``write`` supersedes."""
        retained = [
            folder for folder in previous.folders if not write.supersedes(folder)
        ]
        last_key = max(
            (key for key in (previous.last_key, self.last_key) if key is not None),
            default=None,
        )
        return _TableManifest(self.schema, retained + self.folders, last_key)

    def only(self, predicate: Callable[[str], bool]) -> _TableManifest:
        return _TableManifest(self.schema, list(filter(predicate, self.folders)))


Reader = Callable[[Table], DataFrame]


class Namespace:
    """A snapshot of the tables under a root directory, as of the latest release when opened.

    The snapshot advances only through this instance's own commits, so reads are consistent.
    Only one writer is supported at a time: ``publish`` fails if another committed a newer release.
    If ``root`` is omitted, the namespace uses a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self._folder = Folder(spark, root or new_scratch_path(spark, "store"))
        self.root = self._folder.root
        self._release = 0
        self._tables: dict[str, _TableManifest] = {}
        self.marks: Properties = {}
        if latest_file := self._folder.last_match(f"{_RELEASES_DIR}/*.json"):
            metadata = json.loads(
                self._folder.read_text(f"{_RELEASES_DIR}/{latest_file}")
            )
            self._release = metadata["release"]
            self.marks = metadata["marks"]
            self._tables = {
                name: _TableManifest(
                    entry["schema"], entry["folders"], entry["last_key"]
                )
                for name, entry in metadata["tables"].items()
            }

    def __contains__(self, table: Table) -> bool:
        return table.name in self._tables

    def read(
        self, table: Table, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Read a table, optionally pruning to ``partitions`` before any files are listed."""
        if table not in self:
            raise LookupError(f"there is no table {table.name} in {self.root}")
        manifest = self._tables[table.name]
        if partitions is not None:
            if any(
                folder.count("/") != len(table.partition_by)
                for folder in manifest.folders
            ):
                raise ValueError(
                    f"{table.name} in {self.root} has another layout; compact it"
                )
            manifest = manifest.only(
                _make_folder_filter(_parse_partition, map(tuple, partitions))
            )
        return self._scan(table.name, manifest)

    def read_loads(self, table: Table, load_ids: Iterable[str]) -> DataFrame:
        """Read the given loads, with each row's load ID in ``LOAD_ID_COLUMN``."""
        return self._scan_loads(
            table.name,
            self._tables[table.name].only(
                _make_folder_filter(_parse_load_id, load_ids)
            ),
        )

    def loads(self, table: Table) -> list[str]:
        """Return a table's load IDs, oldest first, or an empty list if it is missing or empty."""
        folders = self._tables[table.name].folders if table in self else []
        return list(dict.fromkeys(map(_parse_load_id, folders)))

    def partitions(
        self, table: Table, ignoring: Collection[str] = ()
    ) -> set[Partition]:
        """Return the non-empty integer partitions, skipping the load IDs in ``ignoring``."""
        folders = self._tables[table.name].folders
        return {
            _parse_partition(folder)
            for folder in folders
            if _parse_load_id(folder) not in ignoring
        }

    def read_all(self) -> dict[str, DataFrame]:
        """Return a DataFrame for every table, keyed by table name."""
        return {
            name: self._scan(name, manifest) for name, manifest in self._tables.items()
        }

    def next_key(self, table: Table) -> int:
        """Return the serial column's high-water mark plus one, or 1 if it has none."""
        last_key = self._tables[table.name].last_key
        return 1 if last_key is None else last_key + 1

    def claim(self, resource: str, job: str, may_follow: Collection[str] = ()) -> None:
        """Register ``job`` as the owner of ``resource``, starting with the next release.

        Fails if another job owns it, unless that job is listed in ``may_follow``.
        """
        owner_property = f"owner of {resource}"
        if (owner := self.marks.get(owner_property, job)) not in (job, *may_follow):
            raise ValueError(
                f"{self.root} gets its {resource} from the {owner}, not the {job}"
            )
        self.marks[owner_property] = job

    def create(
        self, *tables: Table, rows: Mapping[Table, DataFrame] | None = None
    ) -> None:
        """Create missing tables: ``tables`` start empty, and ``rows`` maps tables to seed data."""
        empty_manifests = {
            table.name: _TableManifest(StructType.fromDDL(table.schema).jsonValue())
            for table in tables
            if table not in self
        }
        seed_writes = [
            table.replace(df) for table, df in (rows or {}).items() if table not in self
        ]
        if empty_manifests or seed_writes:
            self._commit(
                empty_manifests | self._stage(seed_writes, self.marks), self.marks
            )

    def publish(
        self,
        *writes: Write,
        marks: Properties | None = None,
        check: Callable[[Reader], None] | None = None,
    ) -> None:
        """Commit ``writes`` atomically.

        Args:
            marks: Properties committed with the tables, such as the last applied batch.
            check: A callback that receives a reader for the staged tables and raises to abort.
        """
        marks = self.marks | (marks or {})
        manifests = self._stage(list(writes), marks)
        if check is not None:
            check(lambda table: self._scan(table.name, manifests[table.name]))
        self._commit(manifests, marks)

    def drop(self, *tables: Table) -> None:
        """Drop ``tables`` if they exist. Their files are retained for in-flight readers."""
        names = {table.name for table in tables if table in self}
        if names:
            retained = {
                name: manifest
                for name, manifest in self._tables.items()
                if name not in names
            }
            self._commit(retained, self.marks)

    def compact(self, table: Table) -> None:
        """Compact all of a table's loads into a single load of evenly sized files."""
        self.publish(table.merge_loads(self.read(table), self.loads(table)))

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by this release, for a retention job to delete."""
        referenced = {
            (name, f"{LOAD_ID_COLUMN}={_parse_load_id(folder)}")
            for name, manifest in self._tables.items()
            for folder in manifest.folders
        }
        return [
            f"{self.root}/{name}/{load_dir}"
            for name in self._folder.children("")
            for load_dir in self._folder.children(name)
            if load_dir.startswith(f"{LOAD_ID_COLUMN}=")
            and (name, load_dir) not in referenced
        ]

    def _scan(self, name: str, manifest: _TableManifest) -> DataFrame:
        return self._scan_loads(name, manifest).drop(LOAD_ID_COLUMN)

    def _scan_loads(self, name: str, manifest: _TableManifest) -> DataFrame:
        schema = StructType.fromJson(manifest.schema).add(LOAD_ID_COLUMN, StringType())
        if not manifest.folders:
            null_cols = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            )
            return self.spark.range(1).select(*null_cols).limit(0)
        base_path = f"{self.root}/{name}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        df = reader.parquet(*(f"{base_path}/{folder}" for folder in manifest.folders))
        return df.select(*schema.names)

    def _stage(
        self, writes: list[Write], marks: Properties
    ) -> dict[str, _TableManifest]:
        manifests = dict(self._tables)
        new_manifests = run_concurrently(
            self.spark, partial(self._write, marks), writes
        )
        for write, manifest in zip(writes, new_manifests):
            previous = manifests.get(write.table.name)
            manifests[write.table.name] = (
                manifest.after(previous, write) if previous else manifest
            )
        return manifests

    def _write(self, marks: Properties, write: Write) -> _TableManifest:
        table = write.table
        load_dir = f"{LOAD_ID_COLUMN}={uuid.uuid4().hex}"
        max_key = F.max(table.serial or F.lit(None).cast("bigint"))
        metrics = Observation()
        conformed = table.conform(write.rows)
        observed = table.arrange(conformed, marks).observe(
            metrics, F.count("*").alias("size"), max_key.alias("key")
        )
        table.save(observed, f"{self.root}/{table.name}/{load_dir}", marks)
        folders = [load_dir] if metrics.get["size"] else []
        for _ in table.partition_by:
            folders = [
                f"{folder}/{child}"
                for folder in folders
                for child in self._folder.children(f"{table.name}/{folder}")
            ]
        return _TableManifest(conformed.schema.jsonValue(), folders, metrics.get["key"])

    def _commit(self, manifests: dict[str, _TableManifest], marks: Properties) -> None:
        release = self._release + 1
        entries = {name: asdict(manifest) for name, manifest in manifests.items()}
        payload = json.dumps({"release": release, "marks": marks, "tables": entries})
        self._folder.create_text(f"{_RELEASES_DIR}/{release:012d}.json", payload)
        self._release, self._tables, self.marks = release, manifests, marks


def read_current_tables(
    spark: SparkSession, store: str | None, *fallbacks: tuple[Table, DataFrame]
) -> list[DataFrame]:
    """Read tables from one release of ``store``, using the paired DataFrame for a missing table."""
    namespace = () if store is None else Namespace(spark, store)
    return [
        namespace.read(table) if table in namespace else df for table, df in fallbacks
    ]


def _parse_load_id(folder: str) -> str:
    return folder.partition("/")[0].removeprefix(f"{LOAD_ID_COLUMN}=")


def _parse_partition(folder: str) -> Partition:
    values = (segment.partition("=")[2] for segment in folder.split("/")[1:])
    return tuple(None if value == _NULL_PARTITION else int(value) for value in values)


def _make_folder_filter(
    key_fn: Callable[[str], object], keys: Iterable
) -> Callable[[str], bool]:
    key_set = set(keys)
    return lambda folder: key_fn(folder) in key_set
