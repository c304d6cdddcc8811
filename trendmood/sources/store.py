"""Transactional Parquet tables that support updates with concurrent readers.

Data folders are immutable. A commit is a small JSON manifest that lists the folders of each table,
so an interrupted job leaves the previous commit intact. A store supports only one writer at a
time.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from trendmood.sources import files
from trendmood.sources.tables import empty_dataframe

MAX_FOLDERS_PER_PARTITION = 24
MAX_OPEN_PARTITIONS = 4


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema, partition expression and merge function.

    Updates read and rewrite only the affected partitions. Partition values are numbers or dates.
    The optional `combine` function merges rows from different loads into one row per key.
    """

    name: str
    schema: str
    part: Callable[[], Column] | None = None
    combine: Callable[[DataFrame], DataFrame] | None = None
    part_name: str = "part"

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of `df`."""
        return {
            partition
            for (partition,) in df.select(self.part().cast("string"))
            .distinct()
            .collect()
        }


class Version:
    """A snapshot of a store's tables at one commit. `info` holds small, job-specific JSON values."""

    def __init__(
        self, spark: SparkSession, root: str, number: int, tables: dict, info: dict
    ):
        self._spark = spark
        self._root = root
        self.number = number
        self.tables: dict[str, dict[str, list[str]]] = tables
        self.info = info

    def read(self, table: Table, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. The result is empty if never written.

        Only open partitions, those with multiple folders, need to be merged on read.
        """
        manifest = self.tables.get(table.name, {})
        merged_folders, unmerged_folders = [], []
        for partition in sorted(
            manifest if partitions is None else manifest.keys() & set(partitions)
        ):
            needs_merge = table.combine and len(manifest[partition]) > 1
            (unmerged_folders if needs_merge else merged_folders).extend(
                manifest[partition]
            )
        df = self._scan(table, merged_folders)
        return (
            df.unionByName(table.combine(self._scan(table, unmerged_folders)))
            if unmerged_folders
            else df
        )

    def read_beside(self, table: Table, df: DataFrame) -> DataFrame:
        """Read only the table partitions that the rows of `df` belong to."""
        return self.read(
            table, table.parts_of(df) if self.tables.get(table.name) else ()
        )

    def _scan(self, table: Table, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self._root}/{folder}" for folder in folders]
        if not paths:
            return empty_dataframe(self._spark, table.schema)
        return self._spark.read.schema(table.schema).parquet(*paths)


class Transaction(Version):
    """The next, uncommitted version of a store. Reads include the transaction's own writes."""

    def __init__(self, spark: SparkSession, root: str, previous: Version):
        super().__init__(
            spark, root, previous.number + 1, previous.tables, previous.info
        )
        self.written: list[files.OwnedPath] = []
        self._as_opened = self.as_json()

    def as_json(self) -> str:
        tables = {
            name: partitions for name, partitions in self.tables.items() if partitions
        }
        return json.dumps({"number": self.number, "tables": tables, "info": self.info})

    @property
    def is_changed(self) -> bool:
        return self.as_json() != self._as_opened

    def replace(
        self, table: Table, df: DataFrame, partitions: Iterable[str] | None = None
    ) -> None:
        """Overwrite the whole table, or the given partitions, with `df`."""
        manifest = self.tables.get(table.name, {})
        dropped = set(manifest if partitions is None else partitions)
        self.tables[table.name] = {
            partition: manifest[partition]
            for partition in manifest
            if partition not in dropped
        }
        self._attach(table, self._write(table, df))

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df`, which must have at most one row per key, and return the rows as stored.

        Existing data is rewritten only for compaction, which happens when a partition has too many
        folders or is no longer among the most recently updated open partitions.
        """
        new_folders = self._write(table, df)
        manifest = self._attach(table, new_folders)
        open_partitions = [
            partition for partition, folders in manifest.items() if len(folders) > 1
        ]
        idle = set(open_partitions[:-MAX_OPEN_PARTITIONS]) - new_folders.keys()
        fragmented = {
            partition
            for partition in new_folders
            if len(manifest[partition]) > MAX_FOLDERS_PER_PARTITION
        }
        if idle or fragmented:
            self.replace(table, self.read(table, idle | fragmented), idle | fragmented)
        return self._scan(table, new_folders.values())

    def upsert(self, table: Table, changes: DataFrame) -> None:
        """Upsert `changes` (at most one row per key), merging on write so readers need not merge."""
        new_folders = self._write(table, changes)
        updated_partitions = new_folders.keys() & self.tables.get(table.name, {}).keys()
        manifest = self._attach(table, new_folders)
        if updated_partitions:
            folders = [
                folder
                for partition in sorted(updated_partitions)
                for folder in manifest[partition]
            ]
            self.replace(
                table, table.combine(self._scan(table, folders)), updated_partitions
            )

    def _write(self, table: Table, df: DataFrame) -> dict[str, str]:
        """Write `df` to a new folder and return a mapping of partition value to relative path."""
        output_dir = files.create_unique_folder(self._spark, self._root, table.name)
        self.written.append(output_dir)
        folder = output_dir.path.removeprefix(f"{self._root}/")
        df = df.to(StructType.fromDDL(table.schema))
        if table.part is None:
            df.write.mode("append").parquet(output_dir.path)
            return {"": folder}
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        rebalanced_df = df.withColumn(table.part_name, table.part()).hint(
            "rebalance", table.part_name
        )
        rebalanced_df.write.mode("append").partitionBy(table.part_name).parquet(
            output_dir.path
        )
        names = files.list_names(self._spark, output_dir.path)
        return {name.partition("=")[2]: f"{folder}/{name}" for name in names}

    def _attach(
        self, table: Table, new_folders: dict[str, str]
    ) -> dict[str, list[str]]:
        """Register new folders in the manifest, keeping partitions ordered by last update."""
        manifest = self.tables.setdefault(table.name, {})
        for partition, folder in new_folders.items():
            manifest[partition] = [*manifest.pop(partition, ()), folder]
        return manifest


class Store:
    """A folder of tables that are updated together in atomic commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits = f"{self.root}/commits"
        self._unused_since: dict[files.OwnedPath, float | None] = {}

    def latest(self) -> Version:
        """Return the latest committed version, or an empty version 0 if there are no commits."""
        names = files.list_names(self.spark, self._commits)
        if not names:
            return Version(self.spark, self.root, 0, {}, {})
        return self.version(int(names[-1].removesuffix(".json")))

    def version(self, number: int) -> Version:
        commit = json.loads(
            files.read_text(self.spark, f"{self._commits}/{number:012d}.json")
        )
        return Version(self.spark, self.root, **commit)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit it if the block makes changes and exits without error."""
        txn = Transaction(self.spark, self.root, self.latest())
        should_commit = False
        try:
            yield txn
            should_commit = txn.is_changed
        finally:
            for folder in () if should_commit else txn.written:
                folder.remove()
        if should_commit:
            commit = files.publish(
                self.spark,
                self._commits,
                f"{txn.number:012d}.json",
                lambda path: files.write_text(self.spark, path, txn.as_json()),
            )
            self._unused_since |= dict.fromkeys([commit, *txn.written])
            self._remove_outdated(txn, commit)

    def _remove_outdated(self, current: Version, commit: files.OwnedPath) -> None:
        """Delete paths written by this instance once unreferenced for the retention period."""
        referenced_paths = {commit.path} | {
            f"{self.root}/{folder.partition('/')[0]}"
            for partitions in current.tables.values()
            for folders in partitions.values()
            for folder in folders
        }
        now = time.monotonic()
        retention = files.retention_seconds(self.spark)
        for owned_path, unused_since in list(self._unused_since.items()):
            if unused_since is None and owned_path.path not in referenced_paths:
                self._unused_since[owned_path] = now
            elif unused_since is not None and now - unused_since >= retention:
                owned_path.remove()
                del self._unused_since[owned_path]
