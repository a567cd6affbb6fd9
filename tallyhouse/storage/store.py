"""Versioned Parquet tables with atomic multi-table commits (write-audit-publish).

Data files are immutable. Spark writes every change to a new folder, and a small version manifest lists
the folders that make up each table::

    <root>/tables/<table>/write=<id>/ano=2022/turno=1/*.parquet
    <root>/releases/<id>/...
    <root>/versions/0000000007.json

Readers use the latest manifest, so a failed or cancelled job does not affect them.
A store supports only one writer at a time.

A name with a dot, such as `section_votes.records`, denotes an internal table that holds job state and is
not published. It shares the folder of the table named before the dot, so both can reference the same files.
"""

import json
import os
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.functions.votes import in_periods
from tallyhouse.keys import PERIOD_KEY, Period
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.runtime import run_concurrently
from tallyhouse.storage.folders import Folder, RunOwnedFolder, resolve_folder_uri

# Optional partition column that subdivides each period. It is not part of the stored schema.
BUCKET_COLUMN = "bucket"


class SchemaMismatch(ValueError):
    """A stored table's column names, types or order differ from the expected schema."""


class ConcurrentModificationError(RuntimeError):
    """Another job committed to the store after this draft was opened."""


class StoredTable(NamedTuple):
    schema: str
    folders: list[str]


def get_schema_ddl(df: DataFrame) -> str:
    return ", ".join(
        f"{name} {dtype}" for name, dtype in df.dtypes if name != BUCKET_COLUMN
    )


def get_partition_columns(df: DataFrame) -> list[str]:
    return [
        *(PERIOD_KEY if set(PERIOD_KEY) < set(df.columns) else ()),
        *([BUCKET_COLUMN] if BUCKET_COLUMN in df.columns else ()),
    ]


def get_period_partition_paths(periods: Iterable[Period]) -> list[str]:
    return [f"/ano={year}/turno={round_number}" for year, round_number in periods]


class Store:
    """A snapshot of the tables and the current release under `root`, taken at construction time."""

    def __init__(self, spark: SparkSession, root: str | os.PathLike):
        self.spark = spark
        self.root = Folder(resolve_folder_uri(spark, root))
        manifest_files = [
            name for name in self.root.names("versions") if name.endswith(".json")
        ]
        manifest = (
            json.loads(self.root.read(f"versions/{manifest_files[-1]}"))
            if manifest_files
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self._release: str | None = manifest.get("release")
        self._tables = {
            name: StoredTable(**table)
            for name, table in manifest.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        """The sorted table names, excluding internal tables."""
        return sorted(name for name in self._tables if "." not in name)

    @property
    def release(self) -> Folder | None:
        """The folder of the currently published release, if any."""
        return (
            Folder(f"{self.root.uri}/releases/{self._release}")
            if self._release
            else None
        )

    def schema(self, name: str) -> str:
        return self._tables[name].schema

    def listed(self, name: str, partitions: Sequence[str] = ("",)) -> list[str]:
        """Return a table's data folders relative to its directory, optionally limited to `partitions`."""
        folders = self._tables[name].folders if name in self else []
        return [folder for folder in folders if folder.endswith(tuple(partitions))]

    def folders(self, name: str) -> list[str]:
        """Return the URIs of a table's current data folders."""
        return [f"{self._table_uri(name)}/{folder}" for folder in self.listed(name)]

    def periods(self, *names: str) -> list[Period]:
        """Return the periods for which any of the given tables has rows."""
        matches = (
            re.search(r"/ano=(-?\d+)/turno=(\d+)", folder)
            for name in names
            for folder in self.listed(name)
        )
        return sorted({Period(*map(int, match.groups())) for match in matches if match})

    def table(self, name: str, partitions: Sequence[str] = ("",)) -> DataFrame:
        """Read a table, or only `partitions` such as `/ano=2022/turno=1`. Period filters also prune partitions."""
        return self.read(name, self.schema(name), self.listed(name, partitions))

    def read(self, name: str, schema: str, folders: Sequence[str]) -> DataFrame:
        """Read the columns in `schema` from `folders`, which are relative to the table directory."""
        if not folders:
            return create_literal_df(self.spark, [], schema)
        base_path = self._table_uri(name)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).to(
            StructType.fromDDL(schema)
        )

    def superseded_folders(self) -> list[str]:
        """Return the URIs of write and release folders that this version does not reference.

        The store never deletes them, since a running query may still read them. A retention job can
        delete them while no other job is writing.
        """
        referenced_paths = {
            f"{_get_table_dir(name)}/{folder.split('/')[0]}"
            for name in self._tables
            for folder in self.listed(name)
        }
        parents = [
            "releases",
            *(f"tables/{name}" for name in self.root.names("tables")),
        ]
        existing_paths = {
            f"{parent}/{child}"
            for parent in parents
            for child in self.root.names(parent)
        }
        return [
            f"{self.root.uri}/{path}"
            for path in sorted(
                existing_paths - referenced_paths - {f"releases/{self._release}"}
            )
        ]

    def require_schema(self, name: str, schema: str) -> None:
        """Raise `SchemaMismatch` if the table exists and its schema differs from `schema`."""
        if name in self and self._tables[name].schema != schema:
            raise SchemaMismatch(
                f"{name} is stored as ({self._tables[name].schema}), not ({schema})"
            )

    def _table_uri(self, name: str) -> str:
        return f"{self.root.uri}/{_get_table_dir(name)}"


class Draft(Store):
    """A transaction on the store. Staged changes can be read and audited before they are published.

    Use it as a context manager: exiting without `commit` deletes the staged data.
    Different tables may be written from different threads.
    """

    def __init__(self, spark: SparkSession, root: str | os.PathLike):
        super().__init__(spark, root)
        self._committed_tables = dict(self._tables)
        self._uncommitted: list[RunOwnedFolder] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.discard()

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the whole table with `df`."""
        self._tables[name] = StoredTable(get_schema_ddl(df), self._write(name, df))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.replace, name, df) for name, df in tables.items()]
        )

    def replace_partitions(
        self, name: str, df: DataFrame, partitions: Sequence[str]
    ) -> None:
        """Overwrite only `partitions` with `df`. Every row of `df` must belong to one of them."""
        self.require_schema(name, get_schema_ddl(df))
        self.adopt(
            name,
            get_schema_ddl(df),
            self._write(name, df) if partitions else [],
            partitions,
        )

    def replace_periods(
        self, name: str, df: DataFrame, periods: Sequence[Period]
    ) -> None:
        """Overwrite `periods` with their rows in `df`. A period with no rows in `df` is cleared."""
        self.replace_partitions(
            name, df.filter(in_periods(periods)), get_period_partition_paths(periods)
        )

    def append(self, name: str, df: DataFrame) -> None:
        self.adopt(name, get_schema_ddl(df), self._write(name, df))

    def adopt(
        self,
        name: str,
        schema: str,
        folders: Sequence[str],
        replaced_partitions: Sequence[str] = (),
    ) -> None:
        """Register existing folders with a table in place of `replaced_partitions`, without copying data.

        The folders must be under the table directory. Columns that are not in `schema` are ignored on read.
        """
        self.require_schema(name, schema)
        retained_folders = [
            folder
            for folder in self.listed(name)
            if not folder.endswith(tuple(replaced_partitions))
        ]
        self._tables[name] = StoredTable(schema, [*retained_folders, *folders])

    def write_lanes(
        self, name: str, df: DataFrame, output_index: Column, num_outputs: int
    ) -> list[list[str]]:
        """Write `df` in one pass, split by zero-based `output_index`. Return each output's folders for `adopt`."""
        write_dirs = [
            self._new_folder(self._table_uri(name), "write=w").name
            for _ in range(num_outputs)
        ]
        routed_df = df.withColumn(
            "write",
            lit([write_dir.removeprefix("write=") for write_dir in write_dirs])[
                output_index
            ],
        )
        writer = routed_df.write.mode("append").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.partitionBy("write", *get_partition_columns(df)).parquet(
            self._table_uri(name)
        )
        return [
            self._filled(name, write_dir, get_partition_columns(df))
            for write_dir in write_dirs
        ]

    def drop(self, names: Iterable[str]) -> None:
        for name in names:
            self._tables.pop(name, None)

    def new_release(self) -> Folder:
        """Return a new, empty folder that becomes the current release on commit."""
        folder = self._new_folder(f"{self.root.uri}/releases", "release-")
        self._release = folder.name
        return folder

    def commit(self) -> None:
        """Publish all staged changes atomically."""
        if Store(self.spark, self.root.uri).version != self.version:
            raise ConcurrentModificationError(
                f"{self.root.uri} has moved on from version {self.version}"
            )
        self.version += 1
        tables = {name: self._tables[name]._asdict() for name in sorted(self._tables)}
        manifest_json = json.dumps(
            {"version": self.version, "release": self._release, "tables": tables},
            indent=1,
        )
        # The manifest write can succeed and still raise, so the folders must not be deleted after this point.
        self._committed_tables, self._uncommitted = dict(self._tables), []
        self.root.write(f"versions/{self.version:010d}.json", [manifest_json.encode()])

    def discard(self) -> None:
        """Roll back uncommitted changes and delete their folders."""
        self._tables = dict(self._committed_tables)
        self.prune([])

    def prune(self, referencing_stores: Iterable[Store]) -> None:
        """Delete this draft's uncommitted folders, except those used by a table in `referencing_stores`."""
        referenced_uris = {
            uri
            for store in referencing_stores
            for name in store._tables
            for uri in store.folders(name)
        }
        for folder in self._uncommitted:
            folder.remove(sparing=referenced_uris)

    def _new_folder(self, parent_uri: str, prefix: str) -> RunOwnedFolder:
        folder = RunOwnedFolder(parent_uri, prefix)
        self._uncommitted.append(folder)
        return folder

    def _write(self, name: str, df: DataFrame) -> list[str]:
        """Write `df`, partitioned by period and bucket if it has those columns, and return the written folders."""
        target = self._new_folder(self._table_uri(name), "write=w")
        df.write.partitionBy(*get_partition_columns(df)).parquet(target.uri)
        return self._filled(name, target.name, get_partition_columns(df))

    def _filled(
        self, name: str, write_dir: str, partition_columns: Sequence[str]
    ) -> list[str]:
        folders = [write_dir]
        for column in partition_columns:
            folders = [
                f"{folder}/{child}"
                for folder in folders
                for child in self.root.names(f"{_get_table_dir(name)}/{folder}")
                if child.startswith(f"{column}=")
            ]
        return folders


def _get_table_dir(name: str) -> str:
    return f"tables/{name.partition('.')[0]}"
