"""Bridge table between encounters and conditions. The encounter fact table holds only the first diagnosis."""

from pyspark.sql import DataFrame

from wardhouse.functions import fhir
from wardhouse.operators.frames import get_last_per_key
from wardhouse.operators.skew import skew_aware_join
from wardhouse.staging import CONDITION, ENCOUNTER, Model, Staged

_ENCOUNTER_DIAGNOSES = Model(
    name="listed_diagnoses",
    resource_type="Encounter",
    columns={
        "encounter_id": ENCOUNTER.columns["encounter_id"],
        "patient_id": ENCOUNTER.columns["patient_id"],
        "diagnoses": fhir.items(
            "diagnosis",
            f"condition struct<reference string>, use {fhir.CODEABLE_CONCEPT_TYPE}",
        ),
    },
    drop_rules={
        "no_diagnosis": f"NOT {fhir.is_nonempty_array('diagnosis')}",
        **ENCOUNTER.drop_rules,
    },
)
_CONDITION_KEY = ["patient_id", "condition_id"]
_DESCRIPTION_COLUMNS = (*CONDITION.code_columns, "condition_display")

INPUTS = (
    _ENCOUNTER_DIAGNOSES,
    CONDITION.only(*_CONDITION_KEY, *_DESCRIPTION_COLUMNS, "loaded_at"),
)


def build_diagnosis_bridge(staged: Staged) -> DataFrame:
    """Return one row per distinct diagnosis of each staged encounter, with the most recently loaded condition code.

    Condition IDs are not unique across patients, so the join also requires a matching, non-empty patient ID.
    """
    diagnoses_df = (
        staged[_ENCOUNTER_DIAGNOSES]
        .selectExpr("*", "posexplode(diagnoses) AS (place, item)")
        .selectExpr(
            "encounter_id",
            "patient_id",
            "place + 1 AS diagnosis_number",
            "get(item.use.coding, 0).code AS use_code",
            "split_part(item.condition.reference, 'urn:uuid:', 2) AS condition_id",
        )
    )
    valid_conditions_df = staged[CONDITION].where("patient_id <> ''")
    latest_conditions_df = get_last_per_key(
        valid_conditions_df, _CONDITION_KEY, ["loaded_at", *_DESCRIPTION_COLUMNS]
    )
    joined_df = skew_aware_join(diagnoses_df, latest_conditions_df, _CONDITION_KEY)
    return joined_df.selectExpr(
        *diagnoses_df.columns,
        "loaded_at IS NOT NULL AS is_resolved",
        *_DESCRIPTION_COLUMNS,
    ).distinct()
