"""Features and labels for predicting admission from an ED visit, using data available on arrival."""

from datetime import date

from pyspark.sql import DataFrame

from wardhouse.functions.sql import to_select_exprs, coalesce_none_label
from wardhouse.measures import cms111
from wardhouse.operators.frames import union_by_name, summarize
from wardhouse.operators.timeline import Timeline, running_min, total
from wardhouse.staging import CONDITION, ENCOUNTER, PATIENT, Staged
from wardhouse.terminology.value_sets import Terminology

VISIT_KEY = ["ed_encounter_id", "patient_id", "ed_arrival"]
INPUTS = (
    cms111.INPUT,
    ENCOUNTER.only("reason_code", repeats_matter=False),
    PATIENT.only("patient_id", "birth_date", "gender", repeats_matter=False),
    CONDITION.only("patient_id", "onset_datetime", "recorded_date"),
)
FEATURES = {
    "reason": coalesce_none_label("reason_code"),
    "visit_type": coalesce_none_label("type_code"),
    "facility": coalesce_none_label("service_provider_id"),
    "sex": coalesce_none_label("known_gender"),
    "age": "coalesce((year(arrival_date) - year(born) - 50) / 20, 0)",
    "age_unknown": "double(born IS NULL)",
    "stays_before": "log1p(stays)",
    "emergencies_before": "log1p(emergencies)",
    "conditions_before": "log1p(conditions)",
}


def with_arrival_features(visits: DataFrame, staged: Staged) -> DataFrame:
    """Add `FEATURES` to each visit, using the patient's records dated strictly before arrival.

    `visits` must contain the `VISIT_KEY` columns, arrival_date, reason_code, type_code and
    service_provider_id. Visits and records are unioned into one timeline, so a patient's
    history is scanned once rather than once per visit.
    """
    hospital_encounters = staged[ENCOUNTER].where(
        "is_inpatient_encounter OR is_ed_encounter"
    )
    diagnoses = staged[CONDITION].where("onset_datetime IS NOT NULL")
    event_dfs = [
        hospital_encounters.selectExpr(
            "patient_id",
            "encounter_start AS at",
            "is_inpatient_encounter",
            "is_ed_encounter",
        ),
        diagnoses.selectExpr(
            "patient_id",
            "greatest(onset_datetime, recorded_date) AS at",
            "true AS is_condition",
        ),
    ]
    # Demographic rows have a null timestamp, so they sort first.
    records = union_by_name(
        [staged[PATIENT], union_by_name(event_dfs).where("at IS NOT NULL")]
    ).distinct()
    visits_and_records = union_by_name(
        [
            visits.selectExpr("*", "ed_arrival AS at", "false AS is_record"),
            records.selectExpr("*", "true AS is_record"),
        ]
    )
    timeline = Timeline.of(
        visits_and_records, ["patient_id"], ["at", "is_record", "ed_encounter_id"]
    ).before(
        born=running_min("birth_date"),
        known_gender=running_min("gender"),
        stays=total("int(is_inpatient_encounter)"),
        emergencies=total("int(is_ed_encounter)"),
        conditions=total("int(is_condition)"),
    )
    return timeline.rows.where("NOT is_record").selectExpr(
        *visits.columns, *to_select_exprs(FEATURES)
    )


def build_labeled_examples(
    staged: Staged, terminology: Terminology, test_from: date
) -> DataFrame:
    """Build labels and features for ED visits with a patient ID, across all years.

    Visits on or after `test_from` are assigned to the test split.
    """
    ed_visits = cms111.emergency_visits(
        staged[ENCOUNTER], terminology, None, ["type_code", "reason_code"]
    )
    visits = summarize(
        ed_visits.where("ed_encounter_id IS NOT NULL AND patient_id <> ''"),
        VISIT_KEY,
        split=f"IF(min(arrival_date) < DATE '{test_from}', 'train', 'test')",
        label="bool_or(admitted)",
        **{
            name: f"min({name})"
            for name in (
                "arrival_date",
                "reason_code",
                "type_code",
                "service_provider_id",
            )
        },
    )
    return with_arrival_features(visits, staged)
