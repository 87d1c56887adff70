"""Star schema: the patient dimension and four fact tables."""

from pyspark.sql import DataFrame

from wardhouse.functions.sql import flag
from wardhouse.operators.skew import find_hot_keys, skew_aware_join, salted_join
from wardhouse.staging import (
    CONDITION,
    ENCOUNTER,
    MEDICATION_REQUEST,
    OBSERVATION,
    Model,
    Staged,
)
from wardhouse.staging.model import LINEAGE_COLUMNS
from wardhouse.terminology.value_sets import DIABETES, Terminology

DIAGNOSIS_INPUT = CONDITION.only(
    "patient_id", "is_active_confirmed", *CONDITION.code_columns
).coded_in(DIABETES)

FACT_SOURCES = {
    "fact_encounter": ENCOUNTER,
    "fact_condition": CONDITION,
    "fact_observation": OBSERVATION,
    "fact_medication_request": MEDICATION_REQUEST,
}

# Patient dimension columns denormalized into each fact table.
PATIENT_CONTEXT_COLUMNS = {
    ENCOUNTER: (
        "birth_date",
        "gender",
        "race",
        "ethnicity",
        "is_diabetic",
        "is_deceased",
    ),
    CONDITION: ("birth_date", "gender", "race", "ethnicity", "is_diabetic"),
    OBSERVATION: ("birth_date", "gender", "is_diabetic"),
    MEDICATION_REQUEST: ("birth_date", "gender", "is_diabetic"),
}


def filter_active_diagnoses(
    conditions: DataFrame, terminology: Terminology, oid: str = DIABETES
) -> DataFrame:
    """Return active, confirmed conditions whose first coding is in the value set, regardless of date."""
    active_conditions = conditions.where(
        "is_active_confirmed AND patient_id IS NOT NULL"
    )
    return terminology.keep(active_conditions, oid, *CONDITION.code_columns)


def build_patient_dimension(
    patients: DataFrame, conditions: DataFrame, terminology: Terminology
) -> DataFrame:
    """Return all staged patient rows with is_diabetic added before the lineage columns."""
    diabetics = (
        filter_active_diagnoses(conditions, terminology)
        .selectExpr("patient_id", "true AS is_diabetic")
        .distinct()
    )
    return skew_aware_join(patients, diabetics, ["patient_id"]).selectExpr(
        *(column for column in patients.columns if column not in LINEAGE_COLUMNS),
        f"{flag('is_diabetic')} AS is_diabetic",
        *(column for column in patients.columns if column in LINEAGE_COLUMNS),
    )


def build_fact_table(staged: Staged, model: Model, dimension: DataFrame) -> DataFrame:
    """Left join a model's rows to the patient dimension. Duplicate dimension rows fan out the facts.

    The staging flag is_hba1c is dropped to keep measure logic out of the fact tables.
    """
    patient_context = dimension.select("patient_id", *PATIENT_CONTEXT_COLUMNS[model])
    hot_keys = find_hot_keys(staged.stored[model], ["patient_id"])
    facts = salted_join(
        staged[model].drop("is_hba1c"),
        patient_context,
        ["patient_id"],
        "left",
        hot_keys,
    )
    if model == ENCOUNTER:
        return facts.selectExpr(
            "*",
            "year(encounter_start_local_date) - year(birth_date) AS age_at_encounter",
        )
    return facts
