"""The observation model: one row per Observation resource, regardless of status."""

from wardhouse.functions import fhir
from wardhouse.functions.sql import flag, in_list, quoted
from wardhouse.staging.model import LINEAGE_COLUMNS, Model

# The code system that source systems use for laboratory tests, and its HbA1c codes.
LAB_SYSTEM = "http://lab.codes.example"
HBA1C_CODES = ("4548-4", "17856-6", "59261-8")

_CODE = fhir.coding("code")
_CODE_SYSTEM = fhir.coding("code", "system")
_EFFECTIVE_TIME_PATHS = ("effectiveDateTime", "effectivePeriod.start")


def is_hba1c(code: str, system: str, lab_system: str) -> str:
    return flag(f"{in_list(code, HBA1C_CODES)} AND {system} = {quoted(lab_system)}")


def observation_model(lab_system: str = LAB_SYSTEM) -> Model:
    """The model for senders whose laboratory codes are under `lab_system`, such as http://loinc.org."""
    return Model(
        name="stg_observation",
        resource_type="Observation",
        columns={
            "observation_id": "resource_id",
            "patient_id": fhir.uuid_reference_id("subject"),
            "encounter_id": fhir.uuid_reference_id("encounter"),
            "status": fhir.text("status"),
            "observation_code": _CODE,
            "observation_display": fhir.coding("code", "display"),
            "observation_code_system": _CODE_SYSTEM,
            "observation_text": fhir.text("code.text"),
            "observation_codings_json": fhir.canonical_json("code.coding"),
            "category_code": fhir.coding("category[0]"),
            "category_display": fhir.coding("category[0]", "display"),
            "effective_datetime": fhir.instant(*_EFFECTIVE_TIME_PATHS),
            "effective_local_date": fhir.local_date(*_EFFECTIVE_TIME_PATHS),
            "issued_datetime": fhir.instant("issued"),
            "value_quantity": fhir.number("valueQuantity.value"),
            "value_unit": fhir.text("valueQuantity.unit"),
            "value_unit_system": fhir.text("valueQuantity.system"),
            "value_unit_code": fhir.text("valueQuantity.code"),
            "value_concept_code": fhir.coding("valueCodeableConcept"),
            "value_concept_display": fhir.coding("valueCodeableConcept", "display"),
            "value_concept_system": fhir.coding("valueCodeableConcept", "system"),
            "value_string": fhir.text("valueString"),
            "data_absent_reason_code": fhir.coding("dataAbsentReason"),
            "data_absent_reason_display": fhir.coding("dataAbsentReason", "display"),
            "interpretation_code": fhir.coding("interpretation[0]"),
            "interpretation_display": fhir.coding("interpretation[0]", "display"),
            "reference_range_low": fhir.number("referenceRange[0].low.value"),
            "reference_range_high": fhir.number("referenceRange[0].high.value"),
            "is_hba1c": is_hba1c(_CODE, _CODE_SYSTEM, lab_system),
            **LINEAGE_COLUMNS,
        },
        code_columns=("observation_code", "observation_code_system"),
    )


OBSERVATION = observation_model()
