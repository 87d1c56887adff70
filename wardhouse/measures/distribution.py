"""HbA1c distribution statistics, used to distinguish data quality issues from bugs in the measure logic."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame

from wardhouse.functions.sql import percent
from wardhouse.measures.cms122 import POOR_CONTROL_THRESHOLD
from wardhouse.measures.period import Period
from wardhouse.measures.reports import filter_flagged_hba1c
from wardhouse.operators.frames import summarize
from wardhouse.operators.quantiles import describe_by_group
from wardhouse.operators.skew import skew_aware_join
from wardhouse.sources.schemas import create_literal_df
from wardhouse.sources.scratch import materialize

# The histogram's first edge, bin width and number of bins, in percent HbA1c.
FIRST_EDGE, BIN_WIDTH, BIN_COUNT = 2.0, 0.25, 55
MIN_STD_DEV = 0.1


class GaussianComponent(NamedTuple):
    """One component of a Gaussian mixture."""

    name: str
    weight: float
    mean: float
    std_dev: float

    def log_density(self, value_expr: str) -> str:
        """Return SQL for the log of the weighted density, omitting the constant shared by all components."""
        log_scale = math.log(max(self.weight, math.ulp(0))) - math.log(self.std_dev)
        return f"({log_scale!r}D - pow(({value_expr} - {self.mean!r}D) / {self.std_dev!r}D, 2) / 2)"


# The HbA1c distribution expected of diabetic adults: a controlled and a poorly controlled group.
INITIAL_MIXTURE = (
    GaussianComponent("controlled", 0.7, 7.0, 0.8),
    GaussianComponent("poor", 0.3, 10.5, 1.5),
)


def get_latest_hba1c_values(
    measure: DataFrame, observations: DataFrame, period: Period
) -> DataFrame:
    """Return the `value` of the patient's latest HbA1c test (any status) per measure row, dropping nulls."""
    latest_values = summarize(
        filter_flagged_hba1c(observations, period),
        ["patient_id"],
        value="max(struct(effective_datetime, observation_id, value_quantity)).value_quantity",
    )
    patients = materialize(measure.select("patient_id"))
    return skew_aware_join(
        patients, latest_values.where("value IS NOT NULL"), ["patient_id"], "inner"
    ).select("value")


def summary(values: DataFrame) -> DataFrame:
    """Return one row with the count, mean, exact median, range and percentage above the poor control threshold."""
    poor_control_pct = percent(
        f"sum(IF(value > {POOR_CONTROL_THRESHOLD}, copies, 0))", "sum(copies)"
    )
    return describe_by_group(
        values, [], "value", {"median_value": 0.5}, pct_above_9=poor_control_pct
    ).selectExpr(
        "value_count AS result_count",
        "mean_value",
        "median_value",
        "min_value",
        "max_value",
        "pct_above_9",
    )


def histogram(values: DataFrame) -> DataFrame:
    """Return the count and density of every bin, including empty ones. The last bin includes its upper edge."""
    binned = values.where(
        f"value BETWEEN {FIRST_EDGE} AND {FIRST_EDGE + BIN_WIDTH * BIN_COUNT}"
    ).selectExpr(
        f"least(floor((value - {FIRST_EDGE}) / {BIN_WIDTH}), {BIN_COUNT - 1}) AS bin"
    )
    count_exprs = ", ".join(f"count_if(bin = {index})" for index in range(BIN_COUNT))
    return (
        binned.selectExpr(f"array({count_exprs}) AS counts", "count(*) AS total")
        .selectExpr("posexplode(counts) AS (bin_index, value_count)", "total")
        .selectExpr(
            "bin_index",
            f"{FIRST_EDGE}D + {BIN_WIDTH}D * bin_index AS bin_start",
            f"bin_start + {BIN_WIDTH}D AS bin_end",
            "value_count",
            f"try_divide(value_count, {BIN_WIDTH}D * total) AS density",
        )
    )


def _run_em_step(
    frequencies: DataFrame, mixture: tuple[GaussianComponent, GaussianComponent]
) -> tuple[GaussianComponent, ...]:
    """Run one expectation-maximization step, collecting only the sufficient statistics to the driver."""
    moment_exprs = []
    for current, other in (mixture, mixture[::-1]):
        responsibility = f"copies / (1 + exp({other.log_density('value')} - {current.log_density('value')}))"
        deviation = f"(value - {current.mean!r}D)"
        moment_exprs.append(
            f"array(sum({responsibility}), sum({responsibility} * {deviation}), sum({responsibility} * {deviation} * {deviation}))"
        )
    total, *moments = frequencies.selectExpr("sum(copies)", *moment_exprs).collect()[0]
    refitted = []
    for component, (effective_count, first_moment, second_moment) in zip(
        mixture, moments, strict=True
    ):
        if effective_count == 0:
            refitted.append(component._replace(weight=0.0))
            continue
        mean_shift = first_moment / effective_count
        std_dev = math.sqrt(
            max(second_moment / effective_count - mean_shift * mean_shift, 0)
        )
        refitted.append(
            GaussianComponent(
                component.name,
                effective_count / total,
                component.mean + mean_shift,
                max(std_dev, MIN_STD_DEV),
            )
        )
    return tuple(refitted)


def fit_mixture(values: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit a two-component Gaussian mixture to the `value` column, starting from `INITIAL_MIXTURE`.

    Values are pre-aggregated into frequencies, so each iteration scans only the distinct values.
    """
    frequencies = materialize(summarize(values, ["value"], copies="count(*)"))
    value_count = frequencies.selectExpr("sum(copies)").collect()[0][0]
    component_rows = []
    if value_count:
        mixture = INITIAL_MIXTURE
        for _ in range(iterations):
            mixture = _run_em_step(frequencies, mixture)
        component_rows = [(*component, value_count) for component in mixture]
    schema = "component string, weight double, mean_value double, std_dev double, value_count bigint"
    return create_literal_df(values.sparkSession, component_rows, schema)
