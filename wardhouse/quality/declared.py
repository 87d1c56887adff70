"""Data quality check definitions for the staging models and marts."""

from pyspark.sql import DataFrame

from wardhouse.marts.star import FACT_SOURCES
from wardhouse.operators.frames import summarize
from wardhouse.quality import bindings
from wardhouse.quality.checks import (
    WARN,
    Check,
    accepted_values,
    not_null,
    relationships,
    unique,
)
from wardhouse.staging import CLINICAL_MODELS, MODELS

# Encounter classes that source systems are known to send. One source sends EMER with a trailing space.
EXPECTED_CLASSES = ("AMB", "EMER", "IMP", "OBSENC", "VR", "HH", "PRENC", "EMER ")
_BOOLEAN_VALUES = ("true", "false")


def _primary_key_checks(target: str) -> list[Check]:
    return [unique(target), not_null(target)]


def _required_enum_checks(target: str, values: tuple[str, ...]) -> list[Check]:
    return [not_null(target), accepted_values(target, values)]


STAGING_CHECKS = (
    *(
        check
        for model in MODELS
        for check in _primary_key_checks(f"{model.name}.{model.id_column}")
    ),
    *(not_null(f"{model.name}.patient_id") for model in CLINICAL_MODELS),
    *(
        relationships(f"{model.name}.patient_id", "stg_patient.patient_id", WARN)
        for model in CLINICAL_MODELS
    ),
    not_null("stg_patient.source_filename"),
    not_null("stg_encounter.status"),
    not_null("stg_patient.birth_date", WARN),
    not_null("stg_encounter.encounter_class_code", WARN),
    not_null("stg_encounter.encounter_start", WARN),
    accepted_values("stg_patient.gender", bindings.GENDERS, WARN),
    accepted_values("stg_encounter.status", bindings.ENCOUNTER_STATUSES, WARN),
    accepted_values("stg_encounter.encounter_class_code", EXPECTED_CLASSES, WARN),
    accepted_values("stg_condition.clinical_status", bindings.CLINICAL_STATUSES, WARN),
    accepted_values(
        "stg_condition.verification_status", bindings.VERIFICATION_STATUSES, WARN
    ),
    accepted_values("stg_observation.status", bindings.OBSERVATION_STATUSES, WARN),
    accepted_values(
        "stg_medication_request.status", bindings.MEDICATION_REQUEST_STATUSES, WARN
    ),
)

MART_CHECKS = (
    *_primary_key_checks("dim_patient.patient_id"),
    *(
        check
        for fact, model in FACT_SOURCES.items()
        for check in _primary_key_checks(f"{fact}.{model.id_column}")
    ),
    *_primary_key_checks("cms122_measure.patient_id"),
    *_primary_key_checks("cms111_measure.ed_encounter_id"),
    *(not_null(f"{mart}.patient_id") for mart in (*FACT_SOURCES, "cms111_measure")),
    *(
        relationships(f"{fact}.patient_id", "dim_patient.patient_id", WARN)
        for fact in FACT_SOURCES
    ),
    *_required_enum_checks("dim_patient.is_diabetic", _BOOLEAN_VALUES),
    *_required_enum_checks("fact_encounter.is_ed_encounter", _BOOLEAN_VALUES),
    *_required_enum_checks("fact_encounter.is_inpatient_encounter", _BOOLEAN_VALUES),
    *_required_enum_checks("fact_condition.is_active_confirmed", _BOOLEAN_VALUES),
    *_required_enum_checks("cms122_measure.in_numerator", _BOOLEAN_VALUES),
    *_required_enum_checks("cms122_measure.in_denominator", ("true",)),
    *_required_enum_checks(
        "cms122_measure.measure_result", ("CONTROLLED", "POOR_CONTROL")
    ),
    not_null("dim_patient.birth_date", WARN),
    not_null("fact_encounter.encounter_start", WARN),
    not_null("cms111_measure.ed_time_minutes", WARN),
)


def find_value_set_conflicts(value_sets: DataFrame) -> DataFrame:
    """Return value set names with multiple OIDs and OIDs with multiple names. Empty for a valid table."""
    bidirectional_mappings = value_sets.selectExpr("""stack(2,
            'name_maps_to_multiple_oids', value_set_name, value_set_oid,
            'oid_maps_to_multiple_names', value_set_oid, value_set_name
        ) AS (violation_type, value, counterpart)""")
    cardinalities = summarize(
        bidirectional_mappings,
        ["violation_type", "value"],
        cardinality="count(DISTINCT counterpart)",
    )
    return cardinalities.where("cardinality > 1")
