"""Hot key detection and salted joins that spread skewed keys across tasks.

Hot keys are normal in clinical data: a placeholder patient collects every unmatched chart, all
unresolved references share the id '', and one hospital can account for most of a region's visits.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.operators.frames import join_null_safe, summarize
from wardhouse.session import get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.wardhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 10_000
# Salted keys are hash partitioned, so several salts per task are needed to balance the load.
SALTS_PER_TASK = 8


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys_from_counts(
    key_counts: DataFrame, keys: Sequence[str], row_count_expr: str
) -> DataFrame | None:
    """Return the hot keys with their salt counts (`_salts`), or None if there are no hot keys.

    `key_counts` has one row per key. The result is capped at the `MAX_HOT_KEYS` most frequent keys so
    it can be broadcast. Any other key has less than 1 / `MAX_HOT_KEYS` of the rows and is not salted.
    """
    spark = key_counts.sparkSession
    threshold = get_hot_key_threshold(spark)
    num_tasks_expr = (
        f"least(ceil({row_count_expr} / {threshold}), {get_shuffle_partitions(spark)})"
    )
    hot_keys = (
        key_counts.where(f"{row_count_expr} > {threshold}")
        .orderBy(F.desc(row_count_expr))
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            *keys, f"CAST({SALTS_PER_TASK} * {num_tasks_expr} AS INT) AS _salts"
        )
    )
    arrow_table = hot_keys.toArrow()
    return (
        F.broadcast(spark.createDataFrame(arrow_table, hot_keys.schema))
        if arrow_table.num_rows
        else None
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Find hot keys with `find_hot_keys_from_counts`, reading only the key columns. Return None for a stream."""
    return (
        None
        if df.isStreaming
        else find_hot_keys_from_counts(
            summarize(df, keys, _rows="count(*)"), keys, "_rows"
        )
    )


@dataclass(frozen=True)
class SaltedFrame:
    """A DataFrame whose hot keys are salted once, so repeated joins on those keys shuffle it only once."""

    _rows: DataFrame
    _keys: list[str]
    _hot: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        hot_keys: DataFrame | None,
        salt_cols: Sequence[str] | None = None,
    ) -> Self:
        """Salt the rows whose key is in `hot_keys`.

        The salt is a hash of `salt_cols` (all columns by default) and the partition ID, which spreads
        exact duplicates. Unlike a random salt, it is stable across task retries.
        """
        if hot_keys is not None:
            row_hash = F.xxhash64(*(salt_cols or df.columns), F.spark_partition_id())
            salt = F.coalesce(F.pmod(row_hash, "_salts").cast("int"), F.lit(0))
            df = (
                join_null_safe(df, hot_keys, keys, "left")
                .withColumn("_salt", salt)
                .drop("_salts")
            )
        return cls(df, list(keys), hot_keys)

    @property
    def rows(self) -> DataFrame:
        return self._rows if self._hot is None else self._rows.drop("_salt")

    def join(self, lookup_df: DataFrame, how: str) -> Self:
        """Join to `lookup_df`, replicating its hot key rows once per salt value."""
        join_keys = self._keys
        if self._hot is not None:
            exploded_salts = F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
            lookup_df = (
                lookup_df.join(self._hot, join_keys, "left")
                .withColumn("_salt", exploded_salts)
                .drop("_salts")
            )
            join_keys = [*join_keys, "_salt"]
        joined = self._rows.join(lookup_df, join_keys, how)
        return replace(
            self,
            _rows=joined.selectExpr(
                *dict.fromkeys(self._rows.columns + joined.columns)
            ),
        )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: DataFrame | None,
    salt_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Run a single salted join using `SaltedFrame`."""
    return SaltedFrame.of(df, keys, hot_keys, salt_cols).join(lookup_df, how).rows


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salt_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Join a potentially skewed `df` to a `lookup_df` that has few rows per key.

    `how` is inner, left, left_semi or left_anti. Hot key detection adds an extra scan of the key
    columns, so `df` should be materialized.
    """
    return salted_join(df, lookup_df, keys, how, find_hot_keys(df, keys), salt_cols)
