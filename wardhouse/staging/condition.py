"""The condition model: one row per Condition resource."""

from wardhouse.functions import fhir
from wardhouse.functions.sql import flag, in_list
from wardhouse.staging.model import LINEAGE_COLUMNS, Model

# Clinical statuses that indicate a currently active condition.
ACTIVE_STATUSES = ("active", "recurrence", "relapse")

_CLINICAL_STATUS = fhir.coding("clinicalStatus")
_VERIFICATION_STATUS = fhir.coding("verificationStatus")

CONDITION = Model(
    name="stg_condition",
    resource_type="Condition",
    columns={
        "condition_id": "resource_id",
        "patient_id": fhir.uuid_reference_id("subject"),
        "clinical_status": _CLINICAL_STATUS,
        "verification_status": _VERIFICATION_STATUS,
        "condition_code": fhir.coding("code"),
        "condition_display": fhir.coding("code", "display"),
        "condition_code_system": fhir.coding("code", "system"),
        "condition_text": fhir.text("code.text"),
        "condition_codings_json": fhir.canonical_json("code.coding"),
        "onset_datetime": fhir.instant("onsetDateTime", "onsetPeriod.start"),
        "abatement_datetime": fhir.instant(
            "abatementDateTime", "abatementPeriod.start"
        ),
        "recorded_date": fhir.instant("recordedDate"),
        "category_code": fhir.coding("category[0]"),
        "category_display": fhir.coding("category[0]", "display"),
        "encounter_id": fhir.uuid_reference_id("encounter"),
        "is_active_confirmed": flag(
            f"{_VERIFICATION_STATUS} = 'confirmed' AND {in_list(_CLINICAL_STATUS, ACTIVE_STATUSES)}"
        ),
        "codings_json": fhir.canonical_json("code.coding"),
        "categories_json": fhir.canonical_json("category"),
        **LINEAGE_COLUMNS,
    },
    code_columns=("condition_code", "condition_code_system"),
)
