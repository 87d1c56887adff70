"""Named Parquet tables with atomic multi-table commits.

Spark writes every change to a new folder. A small catalog file lists each table's parts (its
folders or files), and a change is committed by creating the next catalog version. A job that
fails before then leaves all tables unchanged. Files are never overwritten or deleted.
Several applications may share a warehouse, as long as each table has one writer at a time.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from copy import deepcopy
from threading import RLock
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardhouse.session import configure
from wardhouse.sources.folders import Folder
from wardhouse.sources.schemas import SCHEMAS, create_literal_df

CATALOG_FOLDER = "_catalog"
MAX_PARTS = 32


class ConcurrentModificationError(RuntimeError):
    """Raised when a commit would replace a table that another writer has modified since the commit began."""


class Commit:
    """A transaction over any number of tables. Data is written eagerly and published atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = root
        self.edits: list[Callable[[dict], None]] = []
        self.replaced: set[str] = set()

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace the table's contents with `df` and return the written data."""
        self.clear(table)
        return self._write(table, df, None, partition_by)

    def clear(self, table: str) -> None:
        self.replaced.add(table)
        self.edits.append(lambda catalog: catalog["tables"].pop(table, None))

    def append(self, table: str, df: DataFrame, part: str | None = None) -> DataFrame:
        """Append `df` and return the written data. A named part replaces any existing part with that name."""
        return self._write(table, df, part, None)

    def log(self, table: str, entries_df: DataFrame, part: str | None = None) -> None:
        """Like `append`, but write a few literal job log rows from the driver to avoid a distributed write."""
        path = self.new_folder(table)
        buffer = pa.BufferOutputStream()
        pq.write_table(entries_df.toArrow(), buffer)
        Folder(self.spark, path).create_file(
            "entries.parquet", buffer.getvalue().to_pybytes()
        )
        self.add_parts(table, entries_df.schema, {part or path: path})

    def append_routed(self, df: DataFrame, table_column: str) -> Counter[str]:
        """Append each row to the standard table named in `table_column` in one pass. Return row counts per table."""
        path = self.new_folder("loads")
        df.write.parquet(path, partitionBy=table_column)
        written_df = self.spark.read.schema(df.schema).parquet(path)
        counts = Counter(dict(written_df.groupBy(table_column).count().collect()))
        for table in counts:
            self.adopt(table, f"{path}/{table_column}={table}")
        return counts

    def adopt(self, table: str, path: str) -> None:
        """Register existing Parquet data as part of a standard table. It is read in place and never modified."""
        uri = Folder(self.spark, path).uri
        self.add_parts(table, StructType.fromDDL(SCHEMAS[table]), {uri: uri})

    def mark(self, job: str, progress: int | None = None) -> None:
        """Checkpoint the progress of `job` atomically with its data. Defaults to this commit's version."""
        self.edits.append(
            lambda catalog: catalog["progress"].update(
                {job: catalog["version"] if progress is None else progress}
            )
        )

    def new_folder(self, table: str) -> str:
        return f"{self._root}/{table}/{uuid4().hex}"

    def write_divided(self, table: str, df: DataFrame, partition_by: str) -> list[str]:
        """Write `df` partitioned by a column and return the partition paths, without registering them as parts."""
        path = self.new_folder(table)
        df.write.parquet(path, partitionBy=partition_by)
        return [
            f"{path}/{name}"
            for name in Folder(self.spark, path).names()
            if name.startswith(f"{partition_by}=")
        ]

    def add_parts(self, table: str, schema: StructType, paths: dict[str, str]) -> None:
        """Register already written data as parts of a table. `paths` maps each part name to its path."""

        def edit(catalog: dict) -> None:
            entry = catalog["tables"].setdefault(
                table, {"schema": schema.jsonValue(), "parts": {}}
            )
            entry["parts"] |= paths
            entry["added"] = entry.get("added", {}) | dict.fromkeys(
                paths, catalog["version"]
            )

        self.edits.append(edit)

    def swap_parts(
        self, table: str, old_paths: Collection[str], new_paths: Collection[str]
    ) -> None:
        """Replace `old_paths` with the rewritten `new_paths`. Their rows do not count as newly added."""
        self.replaced.add(table)
        removed_paths = set(old_paths)

        def edit(catalog: dict) -> None:
            entry = catalog["tables"][table]
            removed_names = [
                name for name, path in entry["parts"].items() if path in removed_paths
            ]
            versions = entry.get("added", {})
            latest_version = max(
                (versions.pop(name, 0) for name in removed_names), default=0
            )
            entry["parts"] = {
                name: path
                for name, path in entry["parts"].items()
                if path not in removed_paths
            }
            entry["parts"] |= {path: path for path in new_paths}
            entry["added"] = versions | dict.fromkeys(new_paths, latest_version)

        self.edits.append(edit)

    def _write(
        self, table: str, df: DataFrame, part: str | None, partition_by: str | None
    ) -> DataFrame:
        path = self.new_folder(table)
        df.write.parquet(path, partitionBy=partition_by)
        self.add_parts(table, df.schema, {part or path: path})
        return self.spark.read.schema(df.schema).parquet(path)


def _catalog_file_name(version: int) -> str:
    return f"{version:012}.json"


class Warehouse:
    """The tables stored under one root folder. Jobs compact a table once its part count exceeds `max_parts`."""

    def __init__(self, spark: SparkSession, root: str, max_parts: int = MAX_PARTS):
        self.spark = configure(spark)
        self.max_parts = max_parts
        self.root = Folder(spark, root).uri
        self.version = 0
        self._catalog_folder = Folder(spark, f"{self.root}/{CATALOG_FOLDER}")
        self._lock = RLock()
        self._catalog = {"tables": {}, "progress": {}}
        self.refresh()

    def refresh(self) -> None:
        """Load the latest catalog. Versions are contiguous, so an exponential search avoids listing the folder."""
        with self._lock:
            latest, step = self.version, 1
            while step:
                if self._catalog_folder.has(_catalog_file_name(latest + step)):
                    latest, step = latest + step, 2 * step
                else:
                    step //= 2
            if latest > self.version:
                self.version, self._catalog = latest, json.loads(
                    self._catalog_folder.read_text(_catalog_file_name(latest))
                )

    def tables(self) -> list[str]:
        return sorted(self._catalog["tables"])

    def parts(self, table: str, added_after: int = -1) -> list[str]:
        """Return a table's active paths, optionally only those with rows added after a given version."""
        entry = self._catalog["tables"].get(table, {"parts": {}})
        return [
            path
            for name, path in entry["parts"].items()
            if entry.get("added", {}).get(name, 0) > added_after
        ]

    def progress(self, job: str) -> int:
        """Return the last checkpoint recorded for `job`, or -1 if there is none."""
        return self._catalog["progress"].get(job, -1)

    def read(
        self,
        table: str,
        schema: str | StructType | None = None,
        paths: list[str] | None = None,
    ) -> DataFrame:
        """Read the table's current snapshot, or only the given `paths`.

        A table that does not exist yet is read as empty if it is a standard table or `schema` is given.
        """
        if entry := self._catalog["tables"].get(table):
            schema = StructType.fromJson(entry["schema"])
        elif schema is None and table not in SCHEMAS:
            raise LookupError(f"{self.root} has no table {table}")
        paths = self.parts(table) if paths is None else paths
        schema = schema or SCHEMAS[table]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_df(self.spark, [], schema)
        )

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Open a transaction that commits when the block exits, or publishes nothing if it raises."""
        commit = Commit(self.spark, self.root)
        base_tables = self._catalog["tables"]
        yield commit
        with self._lock:
            while commit.edits and not self._publish(commit, base_tables):
                continue

    def _publish(self, commit: Commit, base_tables: dict) -> bool:
        """Try to write the next catalog version. Return False only if another writer committed it first."""
        self.refresh()
        for table in commit.replaced:
            if self._catalog["tables"].get(table) != base_tables.get(table):
                raise ConcurrentModificationError(
                    f"{table} in {self.root} changed while it was being replaced"
                )
        catalog = deepcopy(self._catalog) | {"version": self.version + 1}
        for edit in commit.edits:
            edit(catalog)
        try:
            self._catalog_folder.create_file(
                _catalog_file_name(catalog["version"]), json.dumps(catalog).encode()
            )
        except FileExistsError:
            if not self._catalog_folder.has(_catalog_file_name(catalog["version"])):
                raise
            return False
        self.version, self._catalog = catalog["version"], catalog
        return True

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace a single table in its own commit and return the written data."""
        with self.commit() as commit:
            return commit.replace(table, df, partition_by)

    def rewrite(self, table: str, parts: list[str], df: DataFrame) -> None:
        """Rewrite `parts` as a single part with a new layout. `df` must contain the same rows as those parts."""
        if parts:
            with self.commit() as commit:
                df.write.parquet(path := commit.new_folder(table))
                commit.swap_parts(table, parts, [path])

    def piled_up(self, parts: list[str]) -> list[str]:
        """Select which `parts` (oldest first) to compact once there are more than `max_parts`.

        Up to `max_parts // 2` leading parts are skipped if each is larger than all later parts combined.
        """
        if len(parts) <= self.max_parts:
            return []
        sizes = [Folder(self.spark, part).size_bytes() for part in parts]
        start = 0
        while start < self.max_parts // 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        return parts[start:]

    def compact(self, table: str) -> None:
        """Compact a table's small parts if its part count exceeds `max_parts`."""
        if parts := self.piled_up(self.parts(table)):
            self.rewrite(table, parts, self.read(table, paths=parts))
