"""The encounter model: one row per finished Encounter resource that has a participant."""

from wardhouse.functions import fhir
from wardhouse.functions.sql import flag
from wardhouse.staging.model import LINEAGE_COLUMNS, Model

_CLASS = fhir.text("class.code")
_START = fhir.instant("period.start")
_END = fhir.instant("period.end")


def _primary_performer_value(field: str, value_expr: str) -> str:
    participants = fhir.items(
        "participant",
        f"type array<{fhir.CODEABLE_CONCEPT_TYPE}>, individual struct<{field} string>",
    )
    return fhir.greatest(
        participants, "get(get(item.type, 0).coding, 0).code = 'PPRF'", value_expr
    )


ENCOUNTER = Model(
    name="stg_encounter",
    resource_type="Encounter",
    columns={
        "encounter_id": "resource_id",
        "patient_id": fhir.uuid_reference_id("subject"),
        "status": fhir.text("status"),
        "encounter_class_code": _CLASS,
        "encounter_class_system": fhir.text("class.system"),
        "type_code": fhir.coding("type[0]"),
        "type_display": fhir.coding("type[0]", "display"),
        "type_system": fhir.coding("type[0]", "system"),
        "type_codings_json": fhir.canonical_json("type[0].coding"),
        "encounter_start": _START,
        "encounter_start_local_date": fhir.local_date("period.start"),
        "encounter_end": _END,
        "encounter_duration_minutes": fhir.minutes_between(_START, _END),
        "reason_code": fhir.coding("reasonCode[0]"),
        "reason_display": fhir.coding("reasonCode[0]", "display"),
        "reason_system": fhir.coding("reasonCode[0]", "system"),
        "practitioner_npi": _primary_performer_value(
            "reference", fhir.reference_identifier_value("item.individual.reference")
        ),
        "practitioner_display": _primary_performer_value(
            "display", "item.individual.display"
        ),
        "service_provider_id": fhir.reference_identifier_value(
            fhir.text("serviceProvider.reference")
        ),
        "service_provider_display": fhir.text("serviceProvider.display"),
        "location_display": fhir.text("location[0].location.display"),
        "discharge_disposition_code": fhir.coding(
            "hospitalization.dischargeDisposition"
        ),
        "discharge_disposition_display": fhir.coding(
            "hospitalization.dischargeDisposition", "display"
        ),
        "primary_diagnosis_reference": fhir.text("diagnosis[0].condition.reference"),
        "primary_diagnosis_use_code": fhir.coding("diagnosis[0].use"),
        "is_ed_encounter": flag(f"{_CLASS} = 'EMER'"),
        "is_inpatient_encounter": flag(f"{_CLASS} = 'IMP'"),
        "types_json": fhir.canonical_json("type"),
        "reason_codes_json": fhir.canonical_json("reasonCode"),
        "participants_json": fhir.canonical_json("participant"),
        "locations_json": fhir.canonical_json("location"),
        "diagnoses_json": fhir.canonical_json("diagnosis"),
        **LINEAGE_COLUMNS,
    },
    drop_rules={
        "not_finished": f"{fhir.text('status')} IS DISTINCT FROM 'finished'",
        "no_participant": f"NOT {fhir.is_nonempty_array('participant')}",
    },
    collapses=True,
    implied=(
        *(
            f"{concept}_{field}"
            for concept in ("type", "reason")
            for field in ("code", "display", "system")
        ),
        "type_codings_json",
        "encounter_duration_minutes",
        "practitioner_npi",
        "practitioner_display",
        "location_display",
        "primary_diagnosis_reference",
        "primary_diagnosis_use_code",
        "is_ed_encounter",
        "is_inpatient_encounter",
    ),
    code_columns=("type_code", "type_system"),
)
