"""Helpers for common DataFrame operations."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.sql import to_select_exprs


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def summarize(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by `keys` and compute the named SQL aggregates."""
    return rows.groupBy(*keys).agg(*map(F.expr, to_select_exprs(aggregates)))


def get_last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key when sorted by `order_by`.

    Uses an aggregate rather than a window, so each task shuffles only one row per key, even for hot keys.
    """
    value_cols = [column for column in rows.columns if column not in keys]
    last_row_expr = (
        f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order_by)}))"
    )
    return summarize(rows, keys, _last=last_row_expr).select(*keys, "_last.*")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(join_condition), how
    ).drop(*right_aliases.values())
