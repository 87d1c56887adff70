"""The patient model: one row per Patient resource and medical record number."""

from dataclasses import replace

from pyspark.sql import DataFrame

from wardhouse.functions import fhir
from wardhouse.functions.sql import flag
from wardhouse.staging.model import LINEAGE_COLUMNS, Model, flatten

_IDENTIFIERS = fhir.items(
    "identifier", f"type {fhir.CODEABLE_CONCEPT_TYPE}, value string"
)
_IS_MRN = "get(item.type.coding, 0).code = 'MR'"
_OUTER_EXTENSIONS = fhir.items("extension", "extension array<struct<>>")


def _nested_extensions(path: str, url_substring: str, fields: str) -> str:
    """Build SQL for the sub-extensions of all extensions at `path` whose url contains `url_substring`."""
    outer_extensions = fhir.items(
        path, f"url string, extension array<struct<{fields}>>"
    )
    predicate = f"contains(item.url, '{url_substring}') AND item.extension IS NOT NULL"
    return f"flatten({fhir.pick(outer_extensions, predicate, 'item.extension')})"


def _demographic_text(url_substring: str) -> str:
    """Build SQL that extracts the free text of a US Core race or ethnicity extension."""
    extensions = _nested_extensions(
        "extension", url_substring, "url string, valueString string"
    )
    return fhir.greatest(extensions, "item.url = 'text'", "item.valueString")


def _geolocation(fields: str) -> str:
    return _nested_extensions("address[0].extension", "geolocation", fields)


def _coordinate(url: str) -> str:
    extensions = _geolocation("url string, valueDecimal variant")
    return fhir.greatest(
        extensions, f"item.url = '{url}'", fhir.number("valueDecimal", "item")
    )


PATIENT = Model(
    name="stg_patient",
    resource_type="Patient",
    columns={
        "patient_id": "resource_id",
        "medical_record_number": f"array_distinct({fhir.pick(_IDENTIFIERS, _IS_MRN, 'item.value')})",
        "first_name": fhir.text("name[0].given[0]"),
        "last_name": fhir.text("name[0].family"),
        "name_prefix": fhir.text("name[0].prefix[0]"),
        "birth_date": fhir.date("birthDate"),
        "gender": fhir.text("gender"),
        "birth_sex": fhir.greatest(
            fhir.items("extension", "url string, valueCode string"),
            "contains(item.url, 'us-core-birthsex')",
            "item.valueCode",
        ),
        "race": _demographic_text("us-core-race"),
        "ethnicity": _demographic_text("us-core-ethnicity"),
        "primary_language_code": fhir.coding("communication[0].language"),
        "marital_status_code": fhir.coding("maritalStatus"),
        "marital_status_display": fhir.coding("maritalStatus", "display"),
        # An unparseable date of death still marks the patient as deceased.
        "is_deceased": flag(
            f"{fhir.text('deceasedDateTime')} IS NOT NULL OR {fhir.boolean('deceasedBoolean')}"
        ),
        "deceased_datetime": fhir.instant("deceasedDateTime"),
        "is_multiple_birth": fhir.boolean("multipleBirthBoolean"),
        "address_line_1": fhir.text("address[0].line[0]"),
        "city": fhir.text("address[0].city"),
        "state": fhir.text("address[0].state"),
        "postal_code": fhir.text("address[0].postalCode"),
        "country": fhir.text("address[0].country"),
        "latitude": _coordinate("latitude"),
        "longitude": _coordinate("longitude"),
        "phone": fhir.greatest(
            fhir.items("telecom", "system string, value string"),
            "item.system = 'phone'",
            "item.value",
        ),
        "fhir_profile": fhir.text("meta.profile[0]"),
        "identifiers_json": fhir.canonical_json("identifier"),
        **LINEAGE_COLUMNS,
    },
    drop_rules={
        "no_mr_identifier": f"NOT {fhir.array_exists(_IDENTIFIERS, _IS_MRN)}",
        "no_nested_extension": f"NOT {fhir.array_exists(_OUTER_EXTENSIONS, 'array_size(item.extension) > 0')}",
        "no_geolocation": f"coalesce(array_size({_geolocation('')}), 0) = 0",
        "no_telecom": f"NOT {fhir.is_nonempty_array('telecom')}",
    },
    collapses=True,
    fan_out="medical_record_number",
)


def patient_records(bundles_df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` from every Patient resource with an id, including those that the model drops.

    Each row also includes patient_id and its source position: loaded_at, raw_bundle_id and entry_index.
    """
    unfiltered = replace(
        PATIENT,
        drop_rules={"no_id": "resource_id IS NULL"},
        collapses=False,
        fan_out=None,
    )
    return flatten(
        bundles_df,
        unfiltered.only(
            "patient_id", *columns, "loaded_at", "raw_bundle_id", "entry_index"
        ),
    )
