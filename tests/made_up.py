"""Builders for small input tables. All people, identifiers and results are synthetic test data."""

import json
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardhouse.sources.schemas import SCHEMAS
from wardhouse.staging.observation import LAB_SYSTEM
from wardhouse.terminology.value_sets import (
    DIABETES,
    ED_VISIT,
    GLUCOSE_LOWERING_DRUGS,
    HBA1C,
)

CLINICAL_SYSTEM = "http://clinical.test"
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "array<string>": pa.list_(pa.string()),
    "timestamp": pa.timestamp("us", "UTC"),
}
_id_counter = count(1)


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def codeable_concept(*codes: str | None, system: str | None = CLINICAL_SYSTEM) -> dict:
    return {"coding": [{"system": system, "code": code} for code in codes]}


def _make_resource(
    kind: str, patient_id: str | None, defaults: dict, changes: dict
) -> dict:
    """Build a FHIR resource with a generated ID. Fields set to `...` are omitted."""
    subject = {"subject": {"reference": f"urn:uuid:{patient_id}"}} if patient_id else {}
    fields = {
        "resourceType": kind,
        "id": f"{kind.lower()}-{next(_id_counter):05}",
        **subject,
        **defaults,
        **changes,
    }
    return {key: value for key, value in fields.items() if value is not ...}


def identifier(
    value: str | None, system: str | None = "urn:test:mrn", kind: str = "MR"
) -> dict:
    return {"type": codeable_concept(kind), "system": system, "value": value}


def patient(patient_id: str | None, **changes) -> dict:
    coordinates = [
        {"url": "latitude", "valueDecimal": 45.5},
        {"url": "longitude", "valueDecimal": -122.25},
    ]
    defaults = {
        "id": patient_id,
        "identifier": [identifier(f"MRN-{patient_id}")],
        "name": [{"given": ["Test"], "family": "Person"}],
        "gender": "female",
        "birthDate": "1970-06-15",
        "extension": [
            {
                "url": "urn:test:us-core-race",
                "extension": [{"url": "text", "valueString": "White"}],
            },
            {
                "url": "urn:test:us-core-ethnicity",
                "extension": [{"url": "text", "valueString": "Not Hispanic"}],
            },
        ],
        "address": [
            {
                "city": "Testville",
                "state": "OR",
                "extension": [{"url": "geolocation", "extension": coordinates}],
            }
        ],
        "telecom": [{"system": "phone", "value": "555-0100"}],
    }
    return _make_resource("Patient", None, defaults, changes)


def encounter(
    patient_id: str | None,
    start: str | None = "2024-03-01T10:00:00Z",
    end: str | None = "2024-03-01T11:00:00Z",
    kind: str = "AMB",
    **changes,
) -> dict:
    defaults = {
        "status": "finished",
        "class": {"code": kind},
        "type": [codeable_concept("visit")],
        "period": {"start": start, "end": end},
        "participant": [
            {
                "type": [codeable_concept("PPRF")],
                "individual": {"reference": "Practitioner?identifier=npi|111"},
            }
        ],
        "serviceProvider": {
            "reference": "Organization?identifier=org|north",
            "display": "North",
        },
    }
    return _make_resource("Encounter", patient_id, defaults, changes)


def condition(patient_id: str | None, *codes: str, **changes) -> dict:
    defaults = {
        "clinicalStatus": codeable_concept("active"),
        "verificationStatus": codeable_concept("confirmed"),
        "category": [codeable_concept("problem-list-item")],
        "code": codeable_concept(*codes or ["diabetes"]),
        "onsetDateTime": "2020-01-01T00:00:00Z",
    }
    return _make_resource("Condition", patient_id, defaults, changes)


def hba1c(
    patient_id: str | None, value, when: str | None = "2024-06-01T08:00:00Z", **changes
) -> dict:
    defaults = {
        "status": "final",
        "category": [codeable_concept("laboratory")],
        "code": codeable_concept("4548-4", system=LAB_SYSTEM),
        "effectiveDateTime": when,
        "valueQuantity": ... if value is None else {"value": value, "unit": "%"},
    }
    return _make_resource("Observation", patient_id, defaults, changes)


def prescription(
    patient_id: str | None, when: str | None = "2024-01-10T09:00:00Z", **changes
) -> dict:
    defaults = {
        "status": "active",
        "intent": "order",
        "medicationCodeableConcept": codeable_concept("drug"),
        "authoredOn": when,
    }
    return _make_resource("MedicationRequest", patient_id, defaults, changes)


def eligible(patient_id: str, **changes) -> list[dict]:
    """Return the minimal resources that qualify a patient for the 2024 diabetes measure denominator."""
    return [
        patient(patient_id, **changes),
        condition(patient_id),
        encounter(patient_id),
    ]


def document(*resources: dict) -> str:
    return json.dumps(
        {
            "resourceType": "Bundle",
            "entry": [{"resource": resource} for resource in resources],
        }
    )


def raw_row(*resources: dict, loaded: str = "2025-01-01", **changes) -> dict:
    """Build a row for any of the three raw tables. Rows with the same `loaded` value share a load ID."""
    row_id = changes.pop("id", None) or f"row-{next(_id_counter):05}"
    row = {
        "raw_bundle": document(*resources),
        "load_id": f"load {loaded}",
        "source_filename": f"{row_id}.json",
        "file_row_number": 1,
        "source_system": "clinic",
        "is_superseded": False,
        "datetime_loaded": at(loaded),
        "loaded_by": "tester",
        "loaded_role": "LOADER",
    }
    return (
        dict.fromkeys(
            ("raw_bundle_id", "raw_organization_id", "raw_practitioner_id"), row_id
        )
        | row
        | changes
    )


def landing_file_row(
    file_name: str, content: str, arrived_at: str = "2025-04-01"
) -> dict:
    return {"file_name": file_name, "content": content, "arrived_at": at(arrived_at)}


def member(
    oid: str, code: str | None, system_oid: str | None = "1.1", name: str | None = None
) -> dict:
    return {
        "value_set_oid": oid,
        "value_set_name": name or f"set {oid}",
        "code": code,
        "code_system_oid": system_oid,
    }


VALUE_SETS = [
    member(DIABETES, "diabetes"),
    member(HBA1C, "4548-4", "1.2"),
    member(ED_VISIT, "emergency"),
    member(GLUCOSE_LOWERING_DRUGS, "drug"),
]
CROSSWALK = [
    {"fhir_uri": CLINICAL_SYSTEM, "vsac_oid": "1.1"},
    {"fhir_uri": LAB_SYSTEM, "vsac_oid": "1.2"},
]
RELEASE_HEADERS = {
    "ref_value_sets.csv": "value_set_oid,value_set_name,code,code_system_oid\n",
    "ref_code_system_map.csv": "fhir_uri,vsac_oid,code_system_name\n",
}


def arrow_table(table: str, rows: list[dict]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[table].split(",")]
    return pa.Table.from_pylist(
        rows,
        pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns]),
    )


def write_bundle_tables(
    output_dir: Path, *bundles: list[dict], **tables: list[dict]
) -> str:
    """Write all input tables, with one bundle per list of resources."""
    return write_tables(
        output_dir, raw_bundles=[raw_row(*bundle) for bundle in bundles], **tables
    )


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_tables(
    output_dir: Path, base_dir: str | None = None, **tables: list[dict]
) -> str:
    """Write all input tables. Omitted tables are copied from `base_dir` if set, and otherwise use minimal defaults."""
    defaults = {
        **dict.fromkeys(
            (
                "raw_bundles",
                "raw_organizations",
                "raw_practitioners",
                "load_manifest",
                "stage_files",
            ),
            [],
        ),
        "ref_value_sets": VALUE_SETS,
        "ref_code_system_map": CROSSWALK,
        "terminology_files": [
            {"file_name": name, "content": header}
            for name, header in RELEASE_HEADERS.items()
        ],
    }
    output_dir.mkdir(parents=True, exist_ok=True)
    for table, default in (defaults | tables).items():
        rows = (
            tables[table]
            if table in tables
            else read_rows(base_dir, table) if base_dir else default
        )
        pq.write_table(arrow_table(table, rows), output_dir / f"{table}.parquet")
    return str(output_dir)
