"""Features and labels for predicting poor diabetes control (the CMS122 numerator) from pre-period data."""

from pyspark.sql import DataFrame

from wardhouse.measures import cms122
from wardhouse.measures.period import Period
from wardhouse.operators.frames import union_by_name, summarize
from wardhouse.population.care import filter_glucose_lowering_prescriptions
from wardhouse.quality.gates import PLAUSIBLE_HBA1C_RANGE
from wardhouse.staging import (
    CONDITION,
    ENCOUNTER,
    MEDICATION_REQUEST,
    OBSERVATION,
    PATIENT,
    Staged,
)
from wardhouse.terminology.value_sets import Terminology

INPUTS = (
    *cms122.EVIDENCE_INPUTS,
    PATIENT.only("gender", repeats_matter=False),
    ENCOUNTER.only("encounter_start", "is_ed_encounter", repeats_matter=False),
    CONDITION.only("onset_datetime", "recorded_date"),
    MEDICATION_REQUEST.only(
        "patient_id", "authored_on", *MEDICATION_REQUEST.code_columns
    ),
)

_POOR_CONTROL_THRESHOLD = cms122.POOR_CONTROL_THRESHOLD
FEATURES = {
    "gender": "min(gender)",
    "age": "coalesce((max(age) - 55) / 20, 0)",
    "never_tested": "double(count(hba1c) = 0)",
    "tested_last_year": "double(count_if(is_recent) > 0)",
    "tests": "log1p(count(hba1c))",
    "last_hba1c": f"coalesce(max(struct(tested_at, hba1c)).hba1c - {_POOR_CONTROL_THRESHOLD}, 0)",
    "mean_hba1c": f"coalesce(avg(hba1c) - {_POOR_CONTROL_THRESHOLD}, 0)",
    "poor_share": f"coalesce(avg(double(hba1c > {_POOR_CONTROL_THRESHOLD})), 0)",
    "visits": "log1p(count(is_ed_encounter))",
    "emergency_visits": "log1p(count_if(is_ed_encounter))",
    "conditions": "log1p(count(diagnosed))",
    "prescriptions": "log1p(count(prescribed))",
}


def build_history_features(
    staged: Staged, terminology: Terminology, period: Period
) -> DataFrame:
    """Compute `FEATURES` per patient from demographics and records dated before the period."""
    # Prevent data leakage: in the earliest time zone, the period starts 14 hours before midnight UTC.
    cutoff = f"(TIMESTAMP_LTZ '{period.start}T00:00:00Z' - INTERVAL 14 HOURS)"
    low, high = PLAUSIBLE_HBA1C_RANGE
    hba1c_results = cms122.filter_final_hba1c(staged[OBSERVATION], terminology).where(
        f"value_quantity BETWEEN {low} AND {high}"
    )
    record_dfs = [
        staged[PATIENT].selectExpr("patient_id", "gender", f"{period.age()} AS age"),
        hba1c_results.where(f"effective_datetime < {cutoff}").selectExpr(
            "patient_id",
            "effective_datetime AS tested_at",
            "value_quantity AS hba1c",
            f"effective_datetime >= {cutoff} - INTERVAL 365 DAYS AS is_recent",
        ),
        staged[ENCOUNTER]
        .where(f"encounter_start < {cutoff}")
        .select("patient_id", "is_ed_encounter"),
        staged[CONDITION]
        .where(
            f"onset_datetime < {cutoff} AND greatest(onset_datetime, recorded_date) < {cutoff}"
        )
        .selectExpr("patient_id", "true AS diagnosed"),
        filter_glucose_lowering_prescriptions(staged[MEDICATION_REQUEST], terminology)
        .where(f"authored_on < {cutoff}")
        .selectExpr("patient_id", "true AS prescribed"),
    ]
    return summarize(union_by_name(record_dfs), ["patient_id"], **FEATURES)


def examples(staged: Staged, terminology: Terminology, period: Period) -> DataFrame:
    """Build labels and features for the period's measure population.

    Patients whose ID ends in 0-3 are assigned to the test split.
    """
    labels = cms122.compute_patient_outcomes(staged, terminology, period).selectExpr(
        "patient_id",
        "IF(right(patient_id, 1) BETWEEN '0' AND '3', 'test', 'train') AS split",
        "in_numerator AS label",
    )
    return labels.join(
        build_history_features(staged, terminology, period), "patient_id"
    )
