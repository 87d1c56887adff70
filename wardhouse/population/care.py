"""Per-patient views for care management.

Each record type is pre-aggregated to one row per patient before joining.
"""

from pyspark.sql import DataFrame

from wardhouse.functions.sql import in_list
from wardhouse.marts.star import DIAGNOSIS_INPUT, filter_active_diagnoses
from wardhouse.measures import cms122
from wardhouse.measures.period import Period
from wardhouse.operators.frames import union_by_name, summarize
from wardhouse.operators.skew import skew_aware_join
from wardhouse.staging import (
    CONDITION,
    ENCOUNTER,
    MEDICATION_REQUEST,
    OBSERVATION,
    PATIENT,
    Staged,
)
from wardhouse.terminology.value_sets import GLUCOSE_LOWERING_DRUGS, Terminology

# Prescription statuses that count as taken, and the test windows in days relative to treatment start.
TAKEN_MEDICATION_STATUSES = ("active", "completed", "stopped")
BASELINE_DAYS = (-365, 0)
FOLLOW_UP_DAYS = (60, 365)

_DRUG_INPUT = MEDICATION_REQUEST.only(
    "patient_id", "status", *MEDICATION_REQUEST.code_columns
).coded_in(GLUCOSE_LOWERING_DRUGS)

CARE_GAP_INPUTS = (
    *cms122.EVIDENCE_INPUTS,
    PATIENT.only("phone", repeats_matter=False),
    _DRUG_INPUT,
)
TREATMENT_INPUTS = (cms122.RESULT_INPUT, _DRUG_INPUT.plus("authored_on"))
SUMMARY_INPUTS = (
    PATIENT.only("patient_id", repeats_matter=False),
    DIAGNOSIS_INPUT,
    CONDITION.only("condition_id"),
    ENCOUNTER.only(
        "encounter_id",
        "patient_id",
        "encounter_start",
        "encounter_start_local_date",
        "is_ed_encounter",
        "is_inpatient_encounter",
        repeats_matter=False,
    ),
    OBSERVATION.only(
        "observation_id",
        "patient_id",
        "effective_local_date",
        "value_quantity",
        "reference_range_low",
        "reference_range_high",
    ),
    MEDICATION_REQUEST.only("medication_request_id", "patient_id", "status"),
)


def filter_glucose_lowering_prescriptions(
    prescriptions: DataFrame, terminology: Terminology
) -> DataFrame:
    return terminology.keep(
        prescriptions, GLUCOSE_LOWERING_DRUGS, *MEDICATION_REQUEST.code_columns
    )


def find_care_gaps(
    staged: Staged, terminology: Terminology, period: Period
) -> DataFrame:
    """Return CMS122 numerator patients with phone, treatment status, and last test and visit as of period end."""
    period_end = f"DATE '{period.end}'"
    hba1c_df = cms122.filter_final_hba1c(staged[OBSERVATION], terminology).where(
        "value_quantity IS NOT NULL"
    )
    treatments_df = filter_glucose_lowering_prescriptions(
        staged[MEDICATION_REQUEST], terminology
    ).where("status = 'active'")
    source_dfs = [
        staged[PATIENT].select("patient_id", "phone"),
        hba1c_df.select("patient_id", "effective_local_date"),
        staged[ENCOUNTER].select("patient_id", "encounter_start_local_date"),
        treatments_df.selectExpr("patient_id", "true AS treated"),
    ]
    details_df = summarize(
        union_by_name(source_dfs),
        ["patient_id"],
        phone="max(phone)",
        last_test_date=f"max(effective_local_date) FILTER (WHERE effective_local_date <= {period_end})",
        last_visit_date=f"max(encounter_start_local_date) FILTER (WHERE encounter_start_local_date <= {period_end})",
        on_treatment="count(treated) > 0",
    )
    numerator_df = cms122.compute_patient_outcomes(staged, terminology, period).where(
        "in_numerator"
    )
    return numerator_df.join(details_df, "patient_id").selectExpr(
        "patient_id",
        "numerator_reason",
        "hba1c_value",
        "phone",
        "last_test_date",
        f"date_diff({period_end}, last_test_date) AS days_since_test",
        "last_visit_date",
        "on_treatment",
    )


def summary(staged: Staged, terminology: Terminology, period: Period) -> DataFrame:
    """Count the distinct encounters, observations, conditions and prescriptions of each staged patient."""
    visit_in_period = period.contains("encounter_start_local_date")
    observation_in_period = period.contains("effective_local_date")
    out_of_range = "(value_quantity < reference_range_low OR value_quantity > reference_range_high)"
    predicates_by_model = {
        ENCOUNTER: {
            "encounters": visit_in_period,
            "ed_encounters": f"{visit_in_period} AND is_ed_encounter",
            "inpatient_stays": f"{visit_in_period} AND is_inpatient_encounter",
        },
        OBSERVATION: {
            "observations": observation_in_period,
            "out_of_range_results": f"{observation_in_period} AND {out_of_range}",
        },
        CONDITION: {"active_conditions": "is_active_confirmed"},
        MEDICATION_REQUEST: {"active_prescriptions": "status = 'active'"},
    }
    metric_names = [
        name for predicates in predicates_by_model.values() for name in predicates
    ]
    # Shuffle each record once with all its flags; seven distinct counts would shuffle it seven times.
    flagged_df = union_by_name(
        staged[model]
        .selectExpr(
            "patient_id",
            f"{model.id_column} AS id",
            *(f"{predicate} AS {name}" for name, predicate in predicates.items()),
        )
        .where(f"id IS NOT NULL AND ({' OR '.join(predicates)})")
        for model, predicates in predicates_by_model.items()
    )
    source_dfs = [
        summarize(
            flagged_df,
            ["patient_id", "id"],
            **{name: f"bool_or({name})" for name in metric_names},
        ),
        staged[PATIENT].selectExpr("patient_id", "true AS staged"),
        filter_active_diagnoses(staged[CONDITION], terminology).selectExpr(
            "patient_id", "true AS diabetic"
        ),
        staged[ENCOUNTER].select("patient_id", "encounter_start"),
    ]
    patients_df = summarize(
        union_by_name(source_dfs).where("patient_id IS NOT NULL"),
        ["patient_id"],
        is_staged="count(staged) > 0",
        is_diabetic="count(diabetic) > 0",
        **{name: f"count_if({name})" for name in metric_names},
        last_encounter_start="max(encounter_start)",
    )
    return patients_df.where("is_staged").drop("is_staged")


def compute_treatment_response(staged: Staged, terminology: Terminology) -> DataFrame:
    """Return each treated patient's latest baseline and earliest follow-up HbA1c around their first prescription."""
    prescriptions_df = filter_glucose_lowering_prescriptions(
        staged[MEDICATION_REQUEST], terminology
    ).where(
        f"{in_list('status', TAKEN_MEDICATION_STATUSES)} AND authored_on IS NOT NULL AND patient_id <> ''"
    )
    treatment_starts_df = summarize(
        prescriptions_df, ["patient_id"], treatment_start="min(authored_on)"
    )
    hba1c_df = (
        cms122.filter_final_hba1c(staged[OBSERVATION], terminology)
        .selectExpr("patient_id", "effective_datetime AS at", "value_quantity AS value")
        .dropna()
    )

    def build_time_filter(day_offsets: tuple[int, int]) -> str:
        start, end = (
            f"treatment_start + INTERVAL {24 * offset} HOURS" for offset in day_offsets
        )
        return f"FILTER (WHERE at BETWEEN {start} AND {end})"

    response_df = summarize(
        skew_aware_join(hba1c_df, treatment_starts_df, ["patient_id"], "inner"),
        ["patient_id"],
        baseline=f"max(struct(at, value)) {build_time_filter(BASELINE_DAYS)}",
        followup=f"min(struct(at, -value, value)) {build_time_filter(FOLLOW_UP_DAYS)}",
    )
    return treatment_starts_df.join(response_df, "patient_id", "left").selectExpr(
        "patient_id",
        "treatment_start",
        *(
            f"{phase}.{field} AS {phase}_{field}"
            for phase in ("baseline", "followup")
            for field in ("at", "value")
        ),
    )
