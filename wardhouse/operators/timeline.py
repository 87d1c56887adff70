"""Skew-aware running aggregates over ordered rows per key, and an as-of join built on them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.sql import to_select_exprs
from wardhouse.operators.frames import join_null_safe, union_by_name, summarize
from wardhouse.operators.skew import find_hot_keys
from wardhouse.session import get_shuffle_partitions
from wardhouse.sources.scratch import materialize


class RunningAggregate(NamedTuple):
    """A mergeable aggregate: its SQL function, input expression and template for combining partial results."""

    function: str
    value: str
    combine: str


def total(value: str) -> RunningAggregate:
    """Return a running sum, which is 0 for an empty window."""
    return RunningAggregate("sum", value, "coalesce({0}, 0) + coalesce({1}, 0)")


def running_max(value: str) -> RunningAggregate:
    """Return a running maximum. For a struct whose first field is the timestamp, this selects the latest row."""
    return RunningAggregate("max", value, "greatest({0}, {1})")


def running_min(value: str) -> RunningAggregate:
    """Return a running minimum. For a struct whose first field is the timestamp, this selects the earliest row."""
    return RunningAggregate("min", value, "least({0}, {1})")


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[str], direction: str
) -> str:
    ordering = ", ".join(f"{column} {direction}" for column in order_by)
    return f"(PARTITION BY {', '.join(keys)} ORDER BY {ordering} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


@dataclass(frozen=True)
class Timeline:
    """Window aggregations over ordered rows per key, without requiring a key to fit in one task.

    Most keys use an ordinary window. Rows of hot keys are range-partitioned into equally sized
    slices and windowed within each slice. When a key spans slices, one row of partial aggregates
    is carried from each slice to the next. Ties in `order_by` are broken arbitrarily.
    """

    _cold: DataFrame
    _sliced: DataFrame | None
    _keys: Sequence[str]
    _order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Self:
        df = materialize(df)
        if (hot_keys := find_hot_keys(df, keys)) is None:
            return cls(df, None, keys, order_by)
        cold_df, hot_df = (
            join_null_safe(df, hot_keys, keys, how)
            for how in ("left_anti", "left_semi")
        )
        partitioned_df = hot_df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *keys, *order_by
        )
        return cls(
            cold_df,
            materialize(partitioned_df.withColumn("_slice", F.spark_partition_id())),
            keys,
            order_by,
        )

    @property
    def rows(self) -> DataFrame:
        return (
            self._cold
            if self._sliced is None
            else self._cold.unionByName(self._sliced.drop("_slice"))
        )

    def where(self, condition: str) -> Self:
        return self._map(lambda df: df.where(condition))

    def with_columns(self, **columns: str) -> Self:
        return self._map(lambda df: df.selectExpr("*", *to_select_exprs(columns)))

    def before(self, **aggregates: RunningAggregate) -> Self:
        """Add the named aggregates over the preceding rows of each key, excluding the current row."""
        return self._scan(aggregates, "ASC")

    def after(self, **aggregates: RunningAggregate) -> Self:
        """Add the named aggregates over the following rows of each key, excluding the current row."""
        return self._scan(aggregates, "DESC")

    def overall(self, name: str, aggregate: str) -> Self:
        """Add a SQL aggregate over all rows of each key. This requires no additional sort."""
        cold_df = self._cold.selectExpr(
            "*", f"{aggregate} OVER (PARTITION BY {', '.join(self._keys)}) AS {name}"
        )
        if self._sliced is None:
            return replace(self, _cold=cold_df)
        hot_key_aggs_df = F.broadcast(
            summarize(self._sliced, self._keys, **{name: aggregate})
        )
        return replace(
            self,
            _cold=cold_df,
            _sliced=join_null_safe(self._sliced, hot_key_aggs_df, self._keys),
        )

    def _map(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        return replace(
            self,
            _cold=transform(self._cold),
            _sliced=None if self._sliced is None else transform(self._sliced),
        )

    def _scan(self, aggregates: dict[str, RunningAggregate], direction: str) -> Self:
        def build_window_exprs(
            partition_keys: Sequence[str], carry_template: str
        ) -> list[str]:
            window = _preceding_rows_window(partition_keys, self._order, direction)
            return [
                f"{agg.combine.format(f'{agg.function}({agg.value}) OVER {window}', carry_template.format(name))} AS {name}"
                for name, agg in aggregates.items()
            ]

        cold_df = self._cold.selectExpr("*", *build_window_exprs(self._keys, "NULL"))
        if self._sliced is None:
            return replace(self, _cold=cold_df)
        slice_keys = [*self._keys, "_slice"]
        # Safe to broadcast: each slice boundary splits at most one key, so there are fewer carried rows than slices.
        joined_df = join_null_safe(
            self._sliced,
            F.broadcast(self._carried(aggregates, direction)),
            slice_keys,
            "left",
        )
        sliced_df = joined_df.selectExpr(
            *self._sliced.columns, *build_window_exprs(slice_keys, "_carried_{}")
        )
        return replace(self, _cold=cold_df, _sliced=materialize(sliced_df))

    def _carried(
        self, aggregates: dict[str, RunningAggregate], direction: str
    ) -> DataFrame:
        """Return the aggregates over a key's preceding slices, for each of its slices after the first."""
        partial_exprs = {
            name: f"{agg.function}({agg.value})" for name, agg in aggregates.items()
        }
        window = _preceding_rows_window(self._keys, ["_slice"], direction)
        carry_exprs = {
            f"_carried_{name}": f"{agg.function}({name}) OVER {window}"
            for name, agg in aggregates.items()
        }
        return (
            summarize(self._sliced, [*self._keys, "_slice"], **partial_exprs)
            .selectExpr(
                *self._keys,
                "_slice",
                *to_select_exprs(carry_exprs),
                f"count(*) OVER {window} AS _earlier_slices",
            )
            .where("_earlier_slices > 0")
        )


def with_next_event(
    df: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str
) -> DataFrame:
    """Forward as-of join: add the earliest `event_time` at or after `row_time` for each row's key.

    The inputs are unioned into one timeline rather than joined, so the work stays linear even when
    a key has many rows and events. Null keys and timestamps never match.
    """
    event_times_df = events.select(key, event_time).dropna().distinct()
    unioned_df = union_by_name(
        [
            df.selectExpr(
                "*",
                f"{row_time} AS _at",
                "false AS _is_event",
                "xxhash64(*) AS _spread",
            ),
            event_times_df.selectExpr(key, f"{event_time} AS _at", "true AS _is_event"),
        ]
    )
    timeline = Timeline.of(unioned_df, [key], ["_at", "_is_event", "_spread"])
    matched_df = timeline.after(
        _next=running_min("IF(_is_event, _at, NULL)")
    ).rows.where("NOT _is_event")
    return matched_df.selectExpr(
        *df.columns, f"IF(_at IS NULL, NULL, _next) AS {event_time}"
    )
