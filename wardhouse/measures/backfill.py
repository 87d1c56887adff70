"""Backfill CMS122 and CMS111 across multiple measurement years."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardhouse.functions.sql import percent
from wardhouse.measures import cms111, cms122
from wardhouse.measures.period import Period
from wardhouse.operators.frames import union_by_name, summarize
from wardhouse.session import run_in_parallel
from wardhouse.sources.schemas import create_literal_df
from wardhouse.sources.warehouse import Warehouse
from wardhouse.staging import ENCOUNTER, Staged
from wardhouse.terminology.value_sets import Terminology

INPUTS = (*cms122.INPUTS, cms111.INPUT)


def backfill_years(
    staged: Staged, terminology: Terminology, warehouse: Warehouse, years: Sequence[int]
) -> None:
    """Write the given year partitions of `cms122_by_year` and `cms111_by_year`, leaving other years unchanged."""
    measure_builders = {
        "cms122_by_year": lambda period: cms122.measure(staged, terminology, period),
        "cms111_by_year": lambda period: cms111.measure(
            staged[ENCOUNTER], terminology, period
        ),
    }
    with warehouse.commit() as commit:

        def write_partition(job: tuple[str, int]) -> None:
            table, year = job
            df = measure_builders[table](Period.of_year(year)).selectExpr(
                f"{year:d} AS measurement_year", "*"
            )
            commit.append(table, df, part=str(year))

        run_in_parallel(
            warehouse.spark,
            write_partition,
            [(table, year) for table in measure_builders for year in set(years)],
        )


def build_yearly_trend(warehouse: Warehouse, years: Sequence[int]) -> DataFrame:
    """Return one row per year with summary metrics for both measures, including years with no patients."""
    combined = union_by_name(
        [
            create_literal_df(
                warehouse.spark, [(year,) for year in years], "measurement_year int"
            ),
            warehouse.read("cms122_by_year").select("measurement_year", "in_numerator"),
            warehouse.read("cms111_by_year").select(
                "measurement_year", "median_ed_time_minutes_overall"
            ),
        ]
    )
    return summarize(
        combined.where(combined.measurement_year.isin(list(years))),
        ["measurement_year"],
        cms122_denominator="count(in_numerator)",
        cms122_numerator="count_if(in_numerator)",
        cms122_rate_pct=percent("count_if(in_numerator)", "count(in_numerator)"),
        cms111_visits="count(median_ed_time_minutes_overall)",
        cms111_median_minutes="max(median_ed_time_minutes_overall)",
    )
