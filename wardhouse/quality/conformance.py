"""Validation of resources against FHIR R4 and the QI-Core profiles used for quality reporting.

Built-in rules cover type names, cardinality, JSON types, choice types, required bindings, primitive
formats and invariants for the elements that the warehouse or its measures depend on. Additional
profiles come from a table of element definitions. Types covered by neither are reported as unchecked.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from wardhouse.functions import fhir
from wardhouse.functions.sql import in_list, percent
from wardhouse.operators.frames import summarize
from wardhouse.quality import bindings
from wardhouse.quality.elements import R4, validate_resources, group_definitions_by_type

QI_CORE = "QI-Core"

# Patterns for FHIR primitive types whose valid formats differ from what staging can parse.
_ID_PATTERN = "[A-Za-z0-9.-]{1,64}"
_PARTIAL_DATE_PATTERN = "[0-9]{4}(-(0[1-9]|1[0-2]))?"
_PATIENT_REFERENCE_PATTERN = "urn:(uuid|oid):.+|(https?://.+/)?Patient[/?].+|#.*"


class Rule(NamedTuple):
    """A constraint on an element, with a SQL predicate that is true when a resource violates it."""

    profile: str
    element: str
    kind: str
    is_broken: str
    severity: str = "error"


def _any_present(*paths: str) -> str:
    return f"({' OR '.join(map(fhir.is_given, paths))})"


def _matches(path: str, pattern: str) -> str:
    return rf"({fhir.text(path)} RLIKE r'^({pattern})\z')"


def _required_rule(
    profile: str, element: str, *choices: str, severity: str = "error"
) -> Rule:
    kind = "required" if severity == "error" else "must_support"
    return Rule(
        profile, element, kind, f"NOT {_any_present(*(choices or [element]))}", severity
    )


def _expected_element_rule(element: str, *choices: str) -> Rule:
    """Build a warning rule for an optional element that measures need in order to use the resource."""
    return _required_rule(QI_CORE, element, *choices, severity="warning")


def _binding_rule(
    element: str, codes: Sequence[str], path: str | None = None, severity: str = "error"
) -> Rule:
    return Rule(
        R4,
        element,
        "binding",
        f"NOT {in_list(fhir.text(path or element), codes)}",
        severity,
    )


def _status_rules(codes: Sequence[str]) -> list[Rule]:
    return [_required_rule(R4, "status"), _binding_rule("status", codes)]


def _datetime_format_rules(
    *paths: str, read: Callable[[str], str] = fhir.instant
) -> list[Rule]:
    return [
        Rule(
            R4,
            path,
            "format",
            f"{read(path)} IS NULL AND NOT {_matches(path, _PARTIAL_DATE_PATTERN)}",
        )
        for path in paths
    ]


def _patient_reference_rules(element: str, profile: str) -> list[Rule]:
    has_invalid_target = (
        f"NOT {_matches(f'{element}.reference', _PATIENT_REFERENCE_PATTERN)}"
    )
    return [
        _required_rule(profile, element),
        Rule(QI_CORE, element, "reference_target", has_invalid_target),
    ]


def _identifier_rules() -> list[Rule]:
    is_incomplete = fhir.array_exists(
        fhir.items("identifier", "system string, value string"),
        "item.system IS NULL OR item.value IS NULL",
    )
    return [
        _required_rule(QI_CORE, "identifier"),
        Rule(QI_CORE, "identifier", "system_and_value", is_incomplete),
    ]


def _expected_extension_rule(name: str) -> Rule:
    is_present = fhir.array_exists(
        fhir.items("extension", "url string"), f"contains(item.url, '{name}')"
    )
    return Rule(
        QI_CORE, f"extension:{name}", "must_support", f"NOT {is_present}", "warning"
    )


_CLINICAL_STATUS = fhir.coding("clinicalStatus")
_HAS_VALUE = _any_present(
    "valueQuantity",
    "valueCodeableConcept",
    "valueString",
    "valueBoolean",
    "valueInteger",
    "valueRange",
    "valueRatio",
    "valueSampledData",
    "valueTime",
    "valueDateTime",
    "valuePeriod",
)
_IS_VALUE_OPTIONAL = _any_present("dataAbsentReason", "component", "hasMember")

COMMON_RULES = (
    Rule(R4, "resourceType", "required", "resource_type IS NULL"),
    Rule(
        R4,
        "resourceType",
        "binding",
        f"NOT {in_list('resource_type', bindings.RESOURCE_TYPES)}",
    ),
    Rule(
        R4,
        "resourceType",
        "unchecked",
        "resource_type IS NOT NULL AND NOT is_defined",
        "information",
    ),
    Rule(QI_CORE, "id", "must_support", "resource_id IS NULL", "warning"),
    Rule(R4, "id", "format", f"NOT {_matches('id', _ID_PATTERN)}"),
)
RULES = {
    "Patient": (
        *_identifier_rules(),
        _required_rule(QI_CORE, "name"),
        _required_rule(QI_CORE, "gender"),
        _binding_rule("gender", bindings.GENDERS),
        _expected_element_rule("birthDate"),
        *_datetime_format_rules("birthDate", read=fhir.date),
        *_datetime_format_rules("deceasedDateTime"),
        _expected_extension_rule("us-core-race"),
        _expected_extension_rule("us-core-ethnicity"),
    ),
    "Encounter": (
        *_status_rules(bindings.ENCOUNTER_STATUSES),
        _required_rule(R4, "class"),
        _binding_rule("class", bindings.ENCOUNTER_CLASSES, "class.code", "warning"),
        _required_rule(QI_CORE, "type"),
        *_patient_reference_rules("subject", QI_CORE),
        _expected_element_rule("period.start"),
        _expected_element_rule("participant"),
        *_datetime_format_rules("period.start", "period.end"),
        Rule(
            R4,
            "period",
            "per-1",
            f"{fhir.instant('period.start')} > {fhir.instant('period.end')}",
        ),
    ),
    "Condition": (
        _required_rule(QI_CORE, "category"),
        _required_rule(QI_CORE, "code"),
        *_patient_reference_rules("subject", R4),
        _expected_element_rule("clinicalStatus"),
        _binding_rule(
            "clinicalStatus",
            bindings.CLINICAL_STATUSES,
            "clinicalStatus.coding[0].code",
        ),
        _binding_rule(
            "verificationStatus",
            bindings.VERIFICATION_STATUSES,
            "verificationStatus.coding[0].code",
        ),
        *_datetime_format_rules(
            "onsetDateTime",
            "onsetPeriod.start",
            "abatementDateTime",
            "abatementPeriod.start",
        ),
        *_datetime_format_rules("recordedDate"),
        Rule(
            R4,
            "abatement[x]",
            "con-4",
            f"{_any_present('abatementDateTime', 'abatementPeriod')}"
            f" AND ({_CLINICAL_STATUS} IN ('inactive', 'remission', 'resolved')) IS NOT TRUE",
        ),
        Rule(
            R4,
            "clinicalStatus",
            "con-5",
            f"{fhir.coding('verificationStatus')} = 'entered-in-error' AND {_any_present('clinicalStatus')}",
        ),
    ),
    "Observation": (
        *_status_rules(bindings.OBSERVATION_STATUSES),
        _required_rule(QI_CORE, "category"),
        _required_rule(R4, "code"),
        _expected_element_rule("code.coding.system", "code.coding[0].system"),
        *_patient_reference_rules("subject", QI_CORE),
        _expected_element_rule(
            "effective[x]", "effectiveDateTime", "effectivePeriod", "effectiveInstant"
        ),
        *_datetime_format_rules("effectiveDateTime", "effectivePeriod.start", "issued"),
        Rule(
            R4, "valueQuantity.value", "format", fhir.is_string("valueQuantity.value")
        ),
        Rule(
            R4,
            "dataAbsentReason",
            "obs-6",
            f"{_any_present('dataAbsentReason')} AND {_HAS_VALUE}",
        ),
        Rule(
            QI_CORE,
            "value[x]",
            "us-core-2",
            f"NOT ({_HAS_VALUE} OR {_IS_VALUE_OPTIONAL})",
        ),
    ),
    "MedicationRequest": (
        *_status_rules(bindings.MEDICATION_REQUEST_STATUSES),
        _required_rule(R4, "intent"),
        _binding_rule("intent", bindings.MEDICATION_REQUEST_INTENTS),
        _required_rule(
            R4, "medication[x]", "medicationCodeableConcept", "medicationReference"
        ),
        *_patient_reference_rules("subject", R4),
        _expected_element_rule("authoredOn"),
        _expected_element_rule("requester"),
        *_datetime_format_rules("authoredOn"),
    ),
    "Procedure": (
        *_status_rules(bindings.PROCEDURE_STATUSES),
        _required_rule(QI_CORE, "code"),
        *_patient_reference_rules("subject", R4),
        _expected_element_rule("performed[x]", "performedDateTime", "performedPeriod"),
        *_datetime_format_rules("performedDateTime"),
    ),
    "DiagnosticReport": (
        *_status_rules(bindings.DIAGNOSTIC_REPORT_STATUSES),
        _required_rule(QI_CORE, "category"),
        _required_rule(R4, "code"),
        *_patient_reference_rules("subject", QI_CORE),
        *_datetime_format_rules("effectiveDateTime"),
    ),
    "Immunization": (
        *_status_rules(bindings.IMMUNIZATION_STATUSES),
        _required_rule(R4, "vaccineCode"),
        *_patient_reference_rules("patient", R4),
        _required_rule(R4, "occurrence[x]", "occurrenceDateTime", "occurrenceString"),
        *_datetime_format_rules("occurrenceDateTime"),
    ),
    "AllergyIntolerance": (
        _required_rule(QI_CORE, "code"),
        *_patient_reference_rules("patient", R4),
    ),
    "Organization": (
        _required_rule(QI_CORE, "active"),
        _required_rule(QI_CORE, "name"),
        _expected_element_rule("identifier"),
    ),
    "Practitioner": (
        *_identifier_rules(),
        _required_rule(QI_CORE, "name.family", "name[0].family"),
    ),
    "Location": (_required_rule(QI_CORE, "name"),),
}


def _violation_labels_sql(rules: Sequence[Rule]) -> str:
    """Return SQL for an array holding each rule's label if it is violated, or null otherwise.

    Nulls are kept because filtering them here would prevent code generation for the expression.
    """
    label_exprs = (
        f"IF({is_violated}, struct('{profile}' AS profile, '{element}' AS element, '{kind}' AS rule,"
        f" '{severity}' AS severity), NULL)"
        for profile, element, kind, is_violated, severity in rules
    )
    return f"array({', '.join(label_exprs)})"


def summarize_violations(raw_df: DataFrame, profile_elements: DataFrame) -> DataFrame:
    """Count violating resources by source system, resource type and rule, with one example of each.

    `raw_df` contains raw rows from any stage, identified by raw_id. All rules are evaluated in a
    single pass, and only partial aggregates are shuffled.
    """
    when_clauses = " ".join(
        f"WHEN '{resource_type}' THEN {_violation_labels_sql(rules)}"
        for resource_type, rules in RULES.items()
    )
    builtin_label_exprs = f"{_violation_labels_sql(COMMON_RULES)}, CASE resource_type {when_clauses} ELSE array() END"
    schema = ", ".join(map(" ".join, fhir.resource_fields(builtin_label_exprs).items()))
    group_keys = ["source_system", "resource_type"]
    label_columns = ["profile", "element", "rule", "severity"]
    resources = validate_resources(raw_df, group_definitions_by_type(profile_elements))
    # Every resource also gets a null label, whose count is the total number of resources in the group.
    labeled = (
        resources.selectExpr(
            "*",
            f"{fhir.node('whole', fhir.ROW_SCOPE, f'struct<{schema}>')} AS resource",
        )
        .selectExpr(
            *group_keys,
            "struct(raw_id, entry_index) AS place",
            f"array_distinct(concat(array(NULL), {builtin_label_exprs}, broken_definitions)) AS labels",
        )
        .selectExpr(*group_keys, "place", "inline_outer(labels)")
    )
    violation_counts = summarize(
        labeled,
        [*group_keys, *label_columns],
        violation_count="count(*)",
        example="min(place)",
    )
    return violation_counts.selectExpr(
        "* EXCEPT (example)",
        f"max(violation_count) OVER (PARTITION BY {', '.join(group_keys)}) AS resource_count",
        f"{percent('violation_count', 'resource_count')} AS violation_pct",
        "example.raw_id AS example_raw_id",
        "example.entry_index AS example_entry_index",
    ).where("rule IS NOT NULL")
