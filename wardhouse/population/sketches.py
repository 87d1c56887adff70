"""Approximate data profiling using mergeable sketches, whose size is independent of group size."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wardhouse.functions.sql import ALL_LABEL, coalesce_none_label, quoted
from wardhouse.operators.frames import summarize
from wardhouse.staging import CONDITION, MEDICATION_REQUEST, OBSERVATION, Staged
from wardhouse.terminology.coverage import coded_rows

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# 2^13 HyperLogLog registers estimate a distinct count with a standard error of about 1.2%.
HLL_REGISTER_BITS = 13

LAB_INPUT = OBSERVATION.only(*OBSERVATION.code_columns, "value_unit", "value_quantity")
CODE_INPUTS = tuple(
    model.only("patient_id", *model.code_columns)
    for model in (CONDITION, OBSERVATION, MEDICATION_REQUEST)
)


def _build_quantile_aggregates(
    column: str, quantiles: Mapping[str, float]
) -> dict[str, str]:
    """Build named quantile expressions that share a single `percentile_approx` sketch."""
    sketch_expr = f"percentile_approx({column}, array({', '.join(map(str, quantiles.values()))}), {QUANTILE_ACCURACY})"
    return {name: f"{sketch_expr}[{index}]" for index, name in enumerate(quantiles)}


def estimate_ed_time_quantiles(visits: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p95 emergency visit minutes by admission status, per facility and overall."""
    facility_expr = f"explode(array({coalesce_none_label('service_provider_id')}, {quoted(ALL_LABEL)})) AS facility_id"
    return summarize(
        visits.selectExpr(
            facility_expr, "admitted", "CAST(ed_time_minutes AS DOUBLE) AS minutes"
        ),
        ["facility_id", "admitted"],
        visit_count="count(*)",
        **_build_quantile_aggregates(
            "minutes", {"p50_minutes": 0.5, "p90_minutes": 0.9, "p95_minutes": 0.95}
        ),
    )


def estimate_lab_quantiles(observations: DataFrame) -> DataFrame:
    """Return the value range and approximate quantiles for each observation code and unit."""
    values_df = observations.selectExpr(
        f"{coalesce_none_label('observation_code_system')} AS code_system",
        "observation_code AS code",
        f"{coalesce_none_label('value_unit')} AS unit",
        "value_quantity",
    )
    return summarize(
        values_df.where("code IS NOT NULL"),
        ["code_system", "code", "unit"],
        value_count="count(value_quantity)",
        min_value="min(value_quantity)",
        max_value="max(value_quantity)",
        **_build_quantile_aggregates(
            "value_quantity", {"p05": 0.05, "p50": 0.5, "p95": 0.95}
        ),
    ).where("value_count > 0")


def estimate_patients_per_code(staged: Staged) -> DataFrame:
    """Count rows and estimate distinct patients per code. Model totals merge the per-code HLL sketches."""
    code_sketches_df = summarize(
        coded_rows(staged).where("patient_id IS NOT NULL"),
        ["model", "code_system", "code"],
        row_count="count(*)",
        patients=f"hll_sketch_agg(patient_id, {HLL_REGISTER_BITS})",
    )
    all_literal = quoted(ALL_LABEL)
    rollup_expr = f"stack(2, {coalesce_none_label('code_system')}, code, {all_literal}, {all_literal}) AS (code_system, code)"
    return summarize(
        code_sketches_df.selectExpr("model", rollup_expr, "row_count", "patients"),
        ["model", "code_system", "code"],
        row_count="sum(row_count)",
        patient_estimate="hll_sketch_estimate(hll_union_agg(patients))",
    )
