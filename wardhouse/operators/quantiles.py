"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wardhouse.operators.frames import summarize
from wardhouse.operators.timeline import Timeline, total


def _interpolated_quantile_sql(probability: float) -> str:
    position = f"({probability}D * (_count - 1))"
    lower, upper = (
        f"max(IF({round_fn}({position}) BETWEEN _below AND _below + copies - 1, value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    weight = f"max({position} - floor({position}))"
    return (
        f"IF({lower} = {upper}, {lower}, (1 - {weight}) * {lower} + {weight} * {upper})"
    )


def describe_by_group(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    **extra_aggregates: str,
) -> DataFrame:
    """Compute value_count, mean_value, min_value, max_value and the named quantiles of `column` per group.

    Quantile q is linearly interpolated at position q * (count - 1) of the sorted non-null values.
    Ranks come from cumulative sums of value frequencies, so no single task holds all of a group's
    values. `extra_aggregates` are evaluated over each distinct `value` and its frequency, `copies`.
    With no keys, the result has exactly one row, even if there are no values.
    """
    values = df.selectExpr(
        *keys, "0 AS _whole", f"CAST({column} AS DOUBLE) AS value"
    ).where("value IS NOT NULL")
    value_counts = summarize(values, [*keys, "_whole", "value"], copies="count(*)")
    ordered_counts = Timeline.of(value_counts, list(keys) or ["_whole"], ["value"])
    return summarize(
        ordered_counts.before(_below=total("copies"))
        .overall("_count", "sum(copies)")
        .rows,
        keys,
        value_count="coalesce(sum(copies), 0)",
        mean_value="sum(value * copies) / sum(copies)",
        min_value="min(value)",
        max_value="max(value)",
        **{
            name: _interpolated_quantile_sql(probability)
            for name, probability in quantiles.items()
        },
        **extra_aggregates,
    )
