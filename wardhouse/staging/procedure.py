"""The procedure model: one row per Procedure resource. Not used by any mart."""

from wardhouse.functions import fhir
from wardhouse.staging.model import LINEAGE_COLUMNS, Model

_PERFORMED_TIME_PATHS = ("performedDateTime", "performedPeriod.start")

PROCEDURE = Model(
    name="stg_procedure",
    resource_type="Procedure",
    columns={
        "procedure_id": "resource_id",
        "patient_id": fhir.uuid_reference_id("subject"),
        "encounter_id": fhir.uuid_reference_id("encounter"),
        "status": fhir.text("status"),
        "procedure_code": fhir.coding("code"),
        "procedure_display": fhir.coding("code", "display"),
        "procedure_code_system": fhir.coding("code", "system"),
        "performed_start": fhir.instant(*_PERFORMED_TIME_PATHS),
        "performed_local_date": fhir.local_date(*_PERFORMED_TIME_PATHS),
        "performed_end": fhir.instant("performedPeriod.end"),
        **LINEAGE_COLUMNS,
    },
    code_columns=("procedure_code", "procedure_code_system"),
)
