"""Named Parquet tables with atomic multi-table commits.

Overwriting a Parquet folder empties it first, so a failed job would leave readers with no data. Instead, every
write goes to a new folder, and a small release manifest lists the folders that make up each table. Renaming
the manifest into place commits any number of tables atomically.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from faremart.errors import ConcurrentWriteError, MissingTable
from faremart.schemas import require_columns
from faremart.session import run_concurrently
from faremart.sources.files import Folder
from faremart.sources.scratch import create_scratch_folder

_RELEASES_DIR = "_releases"
_DEFAULT_PARTITION = "all"
_PARTITION_COLUMN = "part"

Writer = Callable[[DataFrame, str], None]
"""Writes a DataFrame as Parquet to a new folder."""


@dataclass(frozen=True)
class StoredTable:
    """A table's manifest entry: partition folders, schema (``None`` for an export) and commit metadata."""

    parts: dict[str, str]
    schema: dict | None
    origin: dict


class Warehouse:
    """The published tables under one root folder. Supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self._abandoned: list[str] = []
        self._last_seen: tuple[int, dict[str, StoredTable]] = (0, {})

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark))

    def tables(self) -> dict[str, StoredTable]:
        """Return the manifest entries of the latest release, keyed by table name."""
        return self._latest_release()[1]

    def __contains__(self, name: str) -> bool:
        return name in self.tables()

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of a table, or only the given partitions. Later releases do not affect the result."""
        return _read_partitions(self.spark, self.root, self._table(name), partitions)

    def snapshot(self, names: Collection[str] | None = None) -> dict[str, DataFrame]:
        """Read all tables, or only the named ones, from a single release. Missing tables are skipped."""
        tables = [
            (name, table)
            for name, table in self.tables().items()
            if names is None or name in names
        ]
        return {
            name: _read_partitions(self.spark, self.root, table)
            for name, table in tables
            if table.schema
        }

    def location(self, name: str) -> str:
        """Return the folder path of an export or an unpartitioned table."""
        return self.root.path(self._table(name).parts[_DEFAULT_PARTITION])

    def publish(self, name: str, rows: DataFrame, **origin) -> DataFrame:
        """Overwrite one table and return the published version."""
        with self.release(**origin) as release:
            release.replace(name, rows)
        return release.read(name)

    @contextmanager
    def release(self, **origin) -> Iterator["Release"]:
        """Commit all writes in the block atomically, or roll them back if the block raises.

        ``origin`` is stored as commit metadata on each written table and must be JSON-serializable.
        """
        version, tables = self._latest_release()
        release = Release(self.spark, self.root, tables, origin)
        try:
            yield release
        except BaseException:
            self._discard(release)
            raise
        self._commit(release, version + 1)
        # Tasks can briefly outlive a failed write and recreate files, so repeat the cleanup.
        while self._abandoned:
            self.root.remove(self._abandoned.pop())

    def merge_appends(self, name: str) -> None:
        """Compact a table's appends into one folder. Commit metadata is preserved so a stream can still resume."""
        with self.release(**self._table(name).origin) as release:
            release.replace(name, release.read(name))

    def unused_folders(self) -> list[str]:
        """List folders no published table references. A retention job may delete them once their readers finish."""
        partition_folders = {
            folder
            for table in self.tables().values()
            for folder in table.parts.values()
        }
        referenced_folders = {
            "/".join(folder.split("/")[:2]) for folder in partition_folders
        }
        tables = [name for name in self.root.names() if not name.startswith("_")]
        all_folders = [
            f"{table}/{version}"
            for table in tables
            for version in self.root.names(table)
        ]
        return [
            self.root.path(folder)
            for folder in all_folders
            if folder not in referenced_folders
        ]

    def _table(self, name: str) -> StoredTable:
        tables = self.tables()
        if name not in tables:
            raise MissingTable(f"{self.root.location} has no table {name}")
        return tables[name]

    def _latest_release(self) -> tuple[int, dict[str, StoredTable]]:
        """Return the latest version and its tables. Versions are consecutive, so a cached one avoids a listing."""
        cached_version, tables = self._last_seen
        files = [] if cached_version else self.root.names(_RELEASES_DIR)
        version = max(
            (int(f.removesuffix(".json")) for f in files if f.endswith(".json")),
            default=cached_version,
        )
        while self.root.exists(_release_file(version + 1)):
            version += 1
        if version != cached_version:
            manifest = json.loads(self.root.read_text(_release_file(version)))
            tables = {name: StoredTable(**table) for name, table in manifest.items()}
            self._last_seen = (version, tables)
        return version, dict(tables)

    def _commit(self, release: "Release", version: int) -> None:
        temp_file = f"{_RELEASES_DIR}/{uuid.uuid4().hex}.draft"
        manifest = {name: asdict(table) for name, table in release.tables.items()}
        self.root.write_text(temp_file, json.dumps(manifest))
        try:
            self.root.rename(temp_file, _release_file(version))
        except FileExistsError as exc:
            self.root.remove(temp_file)
            self._discard(release)
            raise ConcurrentWriteError(
                f"another job has published to {self.root.location}"
            ) from exc

    def _discard(self, release: "Release") -> None:
        self._abandoned += release.new_folders
        for folder in release.new_folders:
            self.root.remove(folder)


class Release:
    """A transaction whose writes are invisible to readers until committed. Open one with ``Warehouse.release``.

    A write that would change a table's columns is rejected unless the table is first dropped with ``retire``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: Folder,
        tables: dict[str, StoredTable],
        origin: dict,
    ):
        self._spark = spark
        self._root = root
        self._origin = origin
        self.tables = tables
        self.new_folders: list[str] = []

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table including uncommitted writes, so it can be validated before publishing."""
        return _read_partitions(self._spark, self._root, self.tables[name], partitions)

    def replace(
        self, name: str, rows: DataFrame, partition_by: Column | None = None
    ) -> int:
        """Overwrite a table, partitioned by ``partition_by`` if given, and return its row count."""
        return self._write(
            name,
            rows,
            _DEFAULT_PARTITION if partition_by is None else partition_by,
            kept={},
        )

    def replace_all(
        self, tables: Mapping[str, DataFrame], **writers: Writer
    ) -> dict[str, int]:
        """Overwrite tables concurrently, with optional per-table ``writers``, and return their row counts."""
        return self._each(
            lambda name, rows: self._write(
                name, rows, _DEFAULT_PARTITION, {}, writers.get(name)
            ),
            tables,
        )

    def retire(self, *names: str) -> None:
        """Drop tables from the manifest if they exist. Their files are retained for active readers."""
        for name in names:
            self.tables.pop(name, None)

    def replace_parts(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Column,
        partitions: Collection[str],
    ) -> int:
        """Overwrite the given partitions with ``rows``, leaving the files of other partitions untouched."""
        retained = {
            partition: folder
            for partition, folder in self._parts(name).items()
            if partition not in partitions
        }
        return self._write(name, rows, partition_by, retained)

    def append(self, name: str, rows: DataFrame) -> int:
        """Append rows as a new partition, creating the table if it does not exist."""
        return self._write(name, rows, uuid.uuid4().hex, kept=self._parts(name))

    def append_all(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Append to several tables concurrently."""
        return self._each(self.append, tables)

    def append_routed(
        self, names: Collection[str], rows: DataFrame, table_name_col: Column
    ) -> None:
        """Append each row to the table in ``names`` selected by ``table_name_col``, in a single pass."""
        for name in names:
            self._require_layout(name, rows, with_types=True)
        folders_by_table = self._write_divided(
            self._new_folder("+".join(names)), rows, table_name_col
        )
        for name in names:
            new_partitions = (
                {uuid.uuid4().hex: folders_by_table[name]}
                if name in folders_by_table
                else {}
            )
            self.tables[name] = StoredTable(
                self._parts(name) | new_partitions,
                rows.schema.jsonValue(),
                self._origin,
            )

    def export_folder(self, name: str) -> str:
        """Return a new folder path for files in any format. It replaces the named export on commit."""
        folder = self._new_folder(name)
        self.tables[name] = StoredTable(
            {_DEFAULT_PARTITION: folder}, None, self._origin
        )
        return self._root.path(folder)

    def _each(
        self, write_fn: Callable[[str, DataFrame], int], tables: Mapping[str, DataFrame]
    ) -> dict[str, int]:
        writes = [partial(write_fn, name, rows) for name, rows in tables.items()]
        return dict(zip(tables, run_concurrently(self._spark, *writes)))

    def _parts(self, name: str) -> dict[str, str]:
        return self.tables[name].parts if name in self.tables else {}

    def _new_folder(self, name: str) -> str:
        folder = f"{name}/{uuid.uuid4().hex}"
        self.new_folders.append(folder)
        return folder

    def _require_layout(self, name: str, rows: DataFrame, with_types: bool) -> None:
        """Validate the schema. Types matter only if old files are retained, as they are read with the new schema."""

        def describe_columns(schema: StructType) -> list[str]:
            return [
                field.simpleString() if with_types else field.name for field in schema
            ]

        if name in self.tables and self.tables[name].schema:
            require_columns(
                name,
                describe_columns(StructType.fromJson(self.tables[name].schema)),
                describe_columns(rows.schema),
            )

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition: str | Column,
        kept: dict[str, str],
        writer: Writer | None = None,
    ) -> int:
        self._require_layout(name, rows, with_types=bool(kept))
        folder = self._new_folder(name)
        observation = Observation()
        observed_df = rows.observe(observation, count("*").alias("rows"))
        if isinstance(partition, str):
            (writer or _write_parquet)(observed_df, self._root.path(folder))
            new_partitions = {partition: folder}
        else:
            new_partitions = self._write_divided(folder, observed_df, partition)
        self.tables[name] = StoredTable(
            kept | new_partitions, rows.schema.jsonValue(), self._origin
        )
        return observation.get["rows"]

    def _write_divided(
        self, folder: str, rows: DataFrame, by: Column
    ) -> dict[str, str]:
        """Write partitioned Parquet and return a mapping from partition value to subfolder."""
        rows.withColumn(_PARTITION_COLUMN, by).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(self._root.path(folder))
        subfolders = [
            name
            for name in self._root.names(folder)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {
            unquote(name.partition("=")[2]): f"{folder}/{name}" for name in subfolders
        }


def _write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


def _release_file(version: int) -> str:
    return f"{_RELEASES_DIR}/{version:012d}.json"


def _read_partitions(
    spark: SparkSession,
    root: Folder,
    table: StoredTable,
    partitions: Collection[str] | None = None,
) -> DataFrame:
    folders = [
        root.path(folder)
        for key, folder in table.parts.items()
        if partitions is None or key in partitions
    ]
    return spark.read.schema(StructType.fromJson(table.schema)).parquet(*folders)
