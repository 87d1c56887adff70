"""The prescription model: one row per MedicationRequest resource."""

from wardhouse.functions import fhir
from wardhouse.staging.model import LINEAGE_COLUMNS, Model

_MEDICATION_PATH = "medicationCodeableConcept"
_DOSAGE_PATH = "dosageInstruction[0]"

MEDICATION_REQUEST = Model(
    name="stg_medication_request",
    resource_type="MedicationRequest",
    columns={
        "medication_request_id": "resource_id",
        "patient_id": fhir.uuid_reference_id("subject"),
        "encounter_id": fhir.uuid_reference_id("encounter"),
        "status": fhir.text("status"),
        "intent": fhir.text("intent"),
        "medication_code": fhir.coding(_MEDICATION_PATH),
        "medication_display": fhir.coding(_MEDICATION_PATH, "display"),
        "medication_code_system": fhir.coding(_MEDICATION_PATH, "system"),
        "medication_text": fhir.text(f"{_MEDICATION_PATH}.text"),
        "medication_codings_json": fhir.canonical_json(f"{_MEDICATION_PATH}.coding"),
        "authored_on": fhir.instant("authoredOn"),
        "requester_npi": fhir.reference_identifier_value(
            fhir.text("requester.reference")
        ),
        "requester_display": fhir.text("requester.display"),
        "dosage_text": fhir.text(f"{_DOSAGE_PATH}.text"),
        "dosage_frequency": fhir.integer(f"{_DOSAGE_PATH}.timing.repeat.frequency"),
        "dosage_period": fhir.number(f"{_DOSAGE_PATH}.timing.repeat.period"),
        "dosage_period_unit": fhir.text(f"{_DOSAGE_PATH}.timing.repeat.periodUnit"),
        "dose_quantity_value": fhir.number(
            f"{_DOSAGE_PATH}.doseAndRate[0].doseQuantity.value"
        ),
        "dose_quantity_unit": fhir.text(
            f"{_DOSAGE_PATH}.doseAndRate[0].doseQuantity.unit"
        ),
        "refills_allowed": fhir.integer("dispenseRequest.numberOfRepeatsAllowed"),
        "dispense_quantity": fhir.number("dispenseRequest.quantity.value"),
        "dispense_quantity_unit": fhir.text("dispenseRequest.quantity.unit"),
        "validity_start": fhir.instant("dispenseRequest.validityPeriod.start"),
        "validity_end": fhir.instant("dispenseRequest.validityPeriod.end"),
        "reason_code": fhir.coding("reasonCode[0]"),
        "reason_display": fhir.coding("reasonCode[0]", "display"),
        "reason_system": fhir.coding("reasonCode[0]", "system"),
        "dosage_instructions_json": fhir.canonical_json("dosageInstruction"),
        "reason_codes_json": fhir.canonical_json("reasonCode"),
        **LINEAGE_COLUMNS,
    },
    code_columns=("medication_code", "medication_code_system"),
)
