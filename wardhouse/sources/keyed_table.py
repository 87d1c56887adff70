"""State tables for incremental jobs, hash-partitioned by key so each batch reads only the buckets it needs."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.skew import skew_aware_join
from wardhouse.session import get_shuffle_partitions
from wardhouse.sources.warehouse import Commit, Warehouse

MAX_BUCKETS = 256


class BucketedTable:
    """An append-only table with lookups by `keys`, which must be non-null. Rows are bucketed by the first key.

    The bucket count is fixed on the first write and defaults to the session's shuffle partition count.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        num_buckets: int | None = None,
    ):
        self.warehouse = warehouse
        self.name = name
        self.keys = list(keys)
        stored_count = warehouse.progress(f"{name} buckets")
        self._buckets = (
            stored_count
            if stored_count > 0
            else min(
                num_buckets or get_shuffle_partitions(warehouse.spark), MAX_BUCKETS
            )
        )

    def exists(self) -> bool:
        return self.name in self.warehouse.tables()

    def append(self, commit: Commit, df: DataFrame) -> DataFrame:
        """Append `df` as part of `commit` and return the written rows."""
        paths = self._write(commit, df)
        commit.add_parts(self.name, df.schema, {path: path for path in paths})
        commit.mark(f"{self.name} buckets", self._buckets)
        return self.warehouse.read(self.name, df.schema, paths)

    def read(self) -> DataFrame:
        return self._rows_of(self.warehouse.parts(self.name))

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return committed rows whose keys appear in the materialized `keys_df`, reading only the matching buckets."""
        bucket_ids = keys_df.select(F.collect_set(self._bucket())).first()[0]
        parts_by_bucket = self._parts_by_bucket()
        df = self._rows_of(
            [part for bucket in bucket_ids for part in parts_by_bucket[bucket]]
        )
        return skew_aware_join(
            df, keys_df.select(self.keys).distinct(), self.keys, "left_semi"
        )

    def compact(self) -> None:
        """Compact the buckets that have accumulated many small parts."""
        full_bucket_parts, recent_parts = [], []
        for parts in self._parts_by_bucket().values():
            parts_to_compact = self.warehouse.piled_up(parts)
            (full_bucket_parts if parts_to_compact == parts else recent_parts).extend(
                parts_to_compact
            )
        with self.warehouse.commit() as commit:
            for parts, read_parts in (
                (full_bucket_parts, self._folded),
                (recent_parts, self._stored),
            ):
                if parts:
                    commit.swap_parts(
                        self.name, parts, self._write(commit, read_parts(parts))
                    )

    def _stored(self, parts: list[str]) -> DataFrame:
        return self.warehouse.read(self.name, paths=parts)

    def _rows_of(self, parts: list[str]) -> DataFrame:
        """Return the rows visible to readers. `parts` must cover complete buckets."""
        return self._stored(parts)

    def _folded(self, parts: list[str]) -> DataFrame:
        """Return the rows to retain after compaction. `parts` must cover complete buckets."""
        return self._stored(parts)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(self._buckets))

    def _write(self, commit: Commit, df: DataFrame) -> list[str]:
        df = df.withColumn("bucket", self._bucket())
        # Stateful streaming disables AQE. The hint would then be ignored, and every task would write to every bucket.
        is_adaptive = (
            df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
        )
        partitioned_df = (
            df.hint("rebalance", "bucket") if is_adaptive else df.repartition("bucket")
        )
        return commit.write_divided(self.name, partitioned_df, "bucket")

    def _parts_by_bucket(self) -> dict[int, list[str]]:
        parts = defaultdict(list)
        for part in self.warehouse.parts(self.name):
            parts[int(part.rpartition("/bucket=")[2])].append(part)
        return parts


class KeyedTable(BucketedTable):
    """A merge-on-read table that supports upserts and deletes by key, writing only the changes.

    Each merge appends its changes; reads filter out rows superseded by a later merge of the same key.
    A key may have multiple rows, which a merge replaces together.
    """

    def merge(
        self, commit: Commit, df: DataFrame, deleted_keys: DataFrame | None = None
    ) -> None:
        """Upsert `df` and delete the rows matching `deleted_keys`, as part of `commit`."""
        changes = df.withColumn("_deleted", F.lit(False))
        if deleted_keys is not None:
            tombstones = deleted_keys.select(*self.keys, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        merge_id = self._last_merge() + 1
        self.append(
            commit,
            changes.select(
                "*", F.lit(merge_id).alias("_merge", metadata={"keys": self.keys})
            ),
        )
        commit.mark(f"{self.name} merges", merge_id)

    def _last_merge(self) -> int:
        return self.warehouse.progress(f"{self.name} merges")

    def _rows_of(self, parts: list[str]) -> DataFrame:
        changes = self._stored(parts)
        df = changes.where("NOT _deleted")
        if self._last_merge() > 0:
            # Merge 0 holds most of the table and supersedes nothing, so exclude it from this side of the anti join.
            latest_merges = (
                changes.where("_merge > 0")
                .groupBy(self.keys)
                .agg(F.max("_merge").alias("_merge"))
            )
            join_conditions = [f"old.{key} = later.{key}" for key in self.keys] + [
                "old._merge < later._merge"
            ]
            df = df.alias("old").join(
                latest_merges.alias("later"),
                F.expr(" AND ".join(join_conditions)),
                "left_anti",
            )
        return df.drop("_deleted", "_merge")

    def _folded(self, parts: list[str]) -> DataFrame:
        return self._rows_of(parts).selectExpr("*", "false AS _deleted", "0 AS _merge")


def read_current_rows(warehouse: Warehouse, table: str) -> DataFrame:
    """Read the current rows of any table. Keyed tables are detected by `_merge`, whose metadata lists their keys."""
    stored_df = warehouse.read(table)
    if "_merge" not in stored_df.columns:
        return stored_df
    return KeyedTable(
        warehouse, table, stored_df.schema["_merge"].metadata["keys"]
    ).read()
