"""CMS122: diabetic adults whose HbA1c is poorly controlled or unknown. A lower rate is better.

The denominator is living diabetic patients aged 18 to 75 with a qualifying encounter in the period.
They are in the numerator if their latest HbA1c in the period is above 9%, has a data-absent reason
instead of a value, or is missing.

Each patient's measure inputs are aggregated into one `evidence` row. These rows merge associatively,
so the same logic supports full builds, incremental refreshes and merged patient identities.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wardhouse.functions.sql import case_when_label, flag, in_list
from wardhouse.marts.star import DIAGNOSIS_INPUT, filter_active_diagnoses
from wardhouse.measures.period import Period
from wardhouse.operators.frames import union_by_name, summarize
from wardhouse.operators.skew import skew_aware_join
from wardhouse.staging import CONDITION, ENCOUNTER, OBSERVATION, PATIENT, Model
from wardhouse.terminology.value_sets import HBA1C, Terminology

# Input DataFrames keyed by model, read from staging or from the equivalent marts.
type Records = Mapping[Model, DataFrame]

# Measure parameters: qualifying encounter classes, age range and HbA1c threshold in percent.
QUALIFYING_CLASSES = ("AMB", "EMER", "IMP", "OBSENC")
MIN_AGE, MAX_AGE = 18, 75
POOR_CONTROL_THRESHOLD = 9.0

DEMOGRAPHIC_COLUMNS = ("patient_id", "birth_date", "gender", "race", "ethnicity")
_RESULT_FIELDS = (
    "effective_datetime",
    "observation_id",
    "value_quantity",
    "data_absent_reason_code",
)

RESULT_INPUT = OBSERVATION.only(
    "patient_id",
    "status",
    "effective_local_date",
    *OBSERVATION.code_columns,
    *_RESULT_FIELDS,
).coded_in(HBA1C)
EVIDENCE_INPUTS = (
    PATIENT.only("patient_id", "birth_date", "is_deceased", repeats_matter=False),
    DIAGNOSIS_INPUT,
    ENCOUNTER.only(
        "patient_id",
        "encounter_class_code",
        "encounter_start_local_date",
        repeats_matter=False,
    ),
    RESULT_INPUT,
)
INPUTS = (PATIENT.only(*DEMOGRAPHIC_COLUMNS), *EVIDENCE_INPUTS)

# max() over this struct selects the latest result. Later fields break ties, and nulls sort lowest.
RESULT_STRUCT = f"struct({', '.join(_RESULT_FIELDS)})"
RESULT_COLUMNS = (
    "result.value_quantity AS hba1c_value",
    "result.effective_datetime AS hba1c_date",
    "result.data_absent_reason_code",
)
NUMERATOR_REASONS = {
    "NO_RESULT": "result IS NULL",
    "POOR_CONTROL": f"result.value_quantity > {POOR_CONTROL_THRESHOLD}",
    "ABSENT_RESULT": "result.value_quantity IS NULL AND result.data_absent_reason_code IS NOT NULL",
}
NUMERATOR_REASON = case_when_label(NUMERATOR_REASONS)
IS_ELIGIBLE = "is_diabetic AND is_living_adult AND qualifying_encounters > 0"

_EVIDENCE_AGGREGATES = {
    "is_staged": flag("bool_or(is_staged)"),
    "is_living_adult": flag("bool_or(is_living_adult)"),
    "is_deceased": flag("bool_or(is_deceased)"),
    "birth_date": "min(birth_date)",
    "is_diabetic": flag("bool_or(is_diabetic)"),
    "qualifying_encounters": "coalesce(sum(qualifying_encounters), 0)",
    "result": "max(result)",
}


def is_in_age_range(period: Period) -> str:
    return flag(f"{period.age()} BETWEEN {MIN_AGE} AND {MAX_AGE}")


def is_living_adult(period: Period) -> str:
    return f"(NOT is_deceased AND {is_in_age_range(period)})"


def qualifying_encounters(encounters: DataFrame, period: Period) -> DataFrame:
    in_period = period.contains("encounter_start_local_date")
    return encounters.where(
        f"{in_period} AND {in_list('encounter_class_code', QUALIFYING_CLASSES)}"
    )


def filter_final_hba1c(
    observations: DataFrame, terminology: Terminology, period: Period | None = None
) -> DataFrame:
    """Return final-status observations in the HbA1c value set, optionally restricted to `period`."""
    in_period = period.contains("effective_local_date") if period else "true"
    final_observations = observations.where(
        f"status = 'final' AND patient_id IS NOT NULL AND {in_period}"
    )
    return terminology.keep(final_observations, HBA1C, *OBSERVATION.code_columns)


def merge_evidence(
    evidence_df: DataFrame, keys: Sequence[str], **extra_aggregates: str
) -> DataFrame:
    """Aggregate evidence rows into one row per key."""
    return summarize(evidence_df, keys, **_EVIDENCE_AGGREGATES, **extra_aggregates)


def _get_diagnosis_evidence(
    staged: Records, terminology: Terminology | None
) -> DataFrame:
    """Return diabetes evidence from the dimension's is_diabetic flag if present, otherwise from conditions."""
    if "is_diabetic" in staged[PATIENT].columns:
        return staged[PATIENT].where("is_diabetic")
    return filter_active_diagnoses(staged[CONDITION], terminology)


def build_evidence_rows(
    staged: Records,
    terminology: Terminology,
    period: Period,
    keys: Sequence[str] = ("patient_id",),
) -> DataFrame:
    """Return one unaggregated evidence row per relevant record, including its `keys` columns."""
    patients = staged[PATIENT]
    diagnoses = _get_diagnosis_evidence(staged, terminology)
    living_adult_expr = f"{is_living_adult(period)} AS is_living_adult"
    evidence_dfs = [
        patients.selectExpr(
            *keys, "true AS is_staged", living_adult_expr, "is_deceased", "birth_date"
        ),
        diagnoses.selectExpr(*keys, "true AS is_diabetic"),
        qualifying_encounters(staged[ENCOUNTER], period).selectExpr(
            *keys, "1L AS qualifying_encounters"
        ),
        filter_final_hba1c(staged[OBSERVATION], terminology, period).selectExpr(
            *keys, f"{RESULT_STRUCT} AS result"
        ),
    ]
    return union_by_name(evidence_dfs).where("patient_id IS NOT NULL")


def evidence(staged: Records, terminology: Terminology, period: Period) -> DataFrame:
    """Return one evidence row for each patient_id referenced by a relevant record."""
    return merge_evidence(
        build_evidence_rows(staged, terminology, period), ["patient_id"]
    )


def outcomes(
    merged_evidence: DataFrame, keys: Sequence[str] = ("patient_id",)
) -> DataFrame:
    """Return the numerator status and supporting HbA1c result for each eligible evidence row."""
    return merged_evidence.where(IS_ELIGIBLE).selectExpr(
        *keys,
        f"({NUMERATOR_REASON}) IS NOT NULL AS in_numerator",
        f"{NUMERATOR_REASON} AS numerator_reason",
        *RESULT_COLUMNS,
    )


def compute_patient_outcomes(
    staged: Records, terminology: Terminology, period: Period
) -> DataFrame:
    """Compute one outcome per eligible patient_id, without demographics. Requires `EVIDENCE_INPUTS`."""
    return outcomes(evidence(staged, terminology, period))


def measure(staged: Records, terminology: Terminology, period: Period) -> DataFrame:
    """Build the measure table, with one row per eligible patient row. Requires `INPUTS`."""
    patients = (
        staged[PATIENT].where(is_living_adult(period)).select(*DEMOGRAPHIC_COLUMNS)
    )
    return skew_aware_join(
        patients,
        compute_patient_outcomes(staged, terminology, period),
        ["patient_id"],
        "inner",
    ).selectExpr(
        *DEMOGRAPHIC_COLUMNS,
        *period.columns(),
        "true AS in_denominator",
        "in_numerator",
        "numerator_reason",
        "hba1c_value",
        "hba1c_date",
        "data_absent_reason_code",
        "IF(in_numerator, 'POOR_CONTROL', 'CONTROLLED') AS measure_result",
    )


def evaluate_eligibility(
    staged: Records, terminology: Terminology | None, period: Period
) -> DataFrame:
    """Add age, qualifying_encounters and outcome (the first failed rule, or 'eligible') to each patient row.

    `terminology` may be None when the patients come from the patient dimension.
    """
    evidence_dfs = [
        _get_diagnosis_evidence(staged, terminology).selectExpr(
            "patient_id", "true AS is_diagnosis"
        ),
        qualifying_encounters(staged[ENCOUNTER], period).selectExpr(
            "patient_id", "false AS is_diagnosis"
        ),
    ]
    aggregates = {
        "is_diabetic": "bool_or(is_diagnosis)",
        "qualifying_encounters": "count_if(NOT is_diagnosis)",
    }
    patient_evidence = summarize(
        union_by_name(evidence_dfs), ["patient_id"], **aggregates
    )
    patients = staged[PATIENT].drop("is_diabetic")
    exclusions = {
        "not_diabetic": "is_diabetic IS NOT TRUE",
        "deceased": "is_deceased",
        "age": f"NOT {is_in_age_range(period)}",
        "no_encounter": "qualifying_encounters = 0",
    }
    return skew_aware_join(patients, patient_evidence, ["patient_id"]).selectExpr(
        *patients.columns,
        f"{period.age()} AS age",
        "coalesce(qualifying_encounters, 0) AS qualifying_encounters",
        f"{case_when_label(exclusions, 'eligible')} AS outcome",
    )


def get_latest_results(
    observations: DataFrame, terminology: Terminology, period: Period
) -> DataFrame:
    """Return each tested patient's latest final-status HbA1c in the period, even if its value is null."""
    latest_results = summarize(
        filter_final_hba1c(observations, terminology, period),
        ["patient_id"],
        result=f"max({RESULT_STRUCT})",
        test_count="count(DISTINCT observation_id)",
    )
    return latest_results.selectExpr(
        "patient_id", "result.observation_id", *RESULT_COLUMNS, "test_count"
    )
