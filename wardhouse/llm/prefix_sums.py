"""Distributed prefix sums over groups of any size, using only built-in functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_col: str,
    band: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add `output_col`: the sum of `value` over preceding rows with the same `group_col`, sorted by `order_by`.

    `band` must be non-decreasing in `order_by` and should split the largest group into task-sized ranges.
    Each band is sorted and summed independently, then offset by the totals of the preceding bands,
    so the per-group window only processes one total per band. Null keys form their own group.
    `df` is read twice and should be materialized.
    """

    def sum_preceding(summand: Column, partition_col: str, *sort_cols: str) -> Column:
        window = (
            Window.partitionBy(partition_col)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(summand).over(window), F.lit(0))

    banded = df.withColumn(
        "cell", F.struct(F.col(group_col).alias("group"), band.alias("band"))
    )
    totals = banded.groupBy("cell").agg(F.sum(value).alias("total"))
    offsets = totals.select(
        "cell",
        sum_preceding(F.col("total"), "cell.group", "cell.band").alias("carried"),
    )
    summed = banded.join(offsets, "cell").withColumn(
        output_col, F.col("carried") + sum_preceding(value, "cell", *order_by)
    )
    return summed.select(*df.columns, output_col)
