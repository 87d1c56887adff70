"""Validate resources against element definitions: cardinality, JSON kind, choice types and bindings.

A definition's path is the sequence of keys from the resource root, traversing any arrays. The last key may
be a choice type such as `value[x]`, which matches every field with that prefix followed by a capital letter.
"""

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wardhouse.functions import fhir
from wardhouse.functions.sql import in_list
from wardhouse.staging import whole_resources

R4 = "FHIR R4"

_PYTHON_TYPES_BY_KIND = {"boolean": {bool}, "object": {dict}, "decimal": {int, float}}
_PYTHON_TYPES_BY_KIND |= dict.fromkeys(("string", "date", "time"), {str})
# Rule violations per entry. A finding with `unless_a` is dropped if `text` is a valid date, time or one of `codes`.
_TEXT_FIELDS = dict.fromkeys(
    ("profile", "element", "rule", "unless_a", "text"), pa.string()
)
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.list_(pa.struct(_TEXT_FIELDS | {"codes": pa.list_(pa.string())}))
)
_UNCONDITIONAL = (None, None, None)
# One sample value for each common JSON shape.
_SHAPE_SAMPLES = (None, "", 0, 0.0, False, {}, [""], [{}])

# JSON kinds of common top-level FHIR R4 elements. A kind ending in [] is an array; choice types have an empty kind.
R4_KINDS = {
    "Patient": {
        "object[]": "identifier name telecom address communication extension",
        "object": "meta maritalStatus",
        "string": "gender birthDate deceasedDateTime",
        "boolean": "active deceasedBoolean multipleBirthBoolean",
        "": "deceased[x] multipleBirth[x]",
    },
    "Encounter": {
        "object[]": "type participant reasonCode diagnosis location",
        "object": "class subject period hospitalization serviceProvider",
    },
    "Condition": {
        "object[]": "category",
        "object": "clinicalStatus verificationStatus code subject encounter",
        "": "onset[x] abatement[x]",
    },
    "Observation": {
        "object[]": "category interpretation referenceRange component",
        "object": "code subject encounter valueQuantity valueCodeableConcept dataAbsentReason",
        "string": "valueString",
        "boolean": "valueBoolean",
        "": "effective[x] value[x]",
    },
    "MedicationRequest": {
        "object[]": "reasonCode dosageInstruction",
        "object": "medicationCodeableConcept subject encounter requester dispenseRequest",
        "": "medication[x]",
    },
    "Procedure": {"object": "code subject encounter", "": "performed[x]"},
    "DiagnosticReport": {
        "object[]": "category result",
        "object": "code subject",
        "": "effective[x]",
    },
    "Immunization": {"object": "vaccineCode patient", "": "occurrence[x]"},
    "AllergyIntolerance": {"object": "clinicalStatus code patient", "": "onset[x]"},
    "Organization": {
        "object[]": "identifier telecom address",
        "string": "name",
        "boolean": "active",
    },
    "Practitioner": {
        "object[]": "identifier name telecom address",
        "boolean": "active",
    },
    "Location": {"object": "address", "string": "name"},
}


class ElementDefinition(NamedTuple):
    """A profile's constraints on the values at a path. Null constraints are not enforced."""

    profile: str
    path: str
    min_count: int | None
    max_count: int | None
    is_array: bool | None
    value_type: str | None
    allowed_codes: list[str] | None


def _iter_r4_definitions() -> Iterator[tuple]:
    for resource_type, kinds in R4_KINDS.items():
        for kind, paths in kinds.items():
            constraints = (
                (None, kind.endswith("[]"), kind.removesuffix("[]"))
                if kind
                else (1, None, None)
            )
            yield from (
                (resource_type, R4, path, None, *constraints, None)
                for path in paths.split()
            )


@dataclass
class FieldConstraints:
    """The definitions for a field or choice type. `passing` holds the value shapes known to satisfy all of them."""

    definitions: list[ElementDefinition] = field(default_factory=list)
    passing: set = field(
        default_factory=lambda: set(map(_get_value_shape, _SHAPE_SAMPLES))
    )

    def add(self, definition: ElementDefinition) -> None:
        self.definitions.append(definition)
        for sample in _SHAPE_SAMPLES:
            depends_on_value = (
                sample is not None and definition.allowed_codes is not None
            )
            if depends_on_value or _validate_members(
                [] if sample is None else [sample], [definition], []
            ):
                self.passing.discard(_get_value_shape(sample))


@dataclass
class Element:
    """A node in a resource's definition tree: field constraints, choice constraints and child nodes, keyed by name."""

    fields: dict[str, FieldConstraints] = field(default_factory=dict)
    choices: dict[str, FieldConstraints] = field(default_factory=dict)
    children: dict[str, "Element"] = field(default_factory=dict)

    def define(self, definition: ElementDefinition) -> None:
        *parent_keys, key = definition.path.split(".")
        parent = self
        for parent_key in parent_keys:
            parent = parent.children.setdefault(parent_key, Element())
        constraints_by_name = parent.choices if key.endswith("[x]") else parent.fields
        constraints_by_name.setdefault(key.replace("[x]", ""), FieldConstraints()).add(
            definition
        )


def group_definitions_by_type(profile_elements: DataFrame) -> dict[str, Element]:
    """Build a definition tree per resource type from `profile_elements` and `R4_KINDS`, to be sent to every task."""
    custom_df = profile_elements.where("resource_type IS NOT NULL").select(
        "resource_type", *ElementDefinition._fields
    )
    roots_by_type = {}
    for resource_type, *values in (
        *_iter_r4_definitions(),
        *custom_df.distinct().collect(),
    ):
        root = roots_by_type.setdefault(resource_type, Element())
        definition = ElementDefinition(*values)
        if definition.path is not None:
            root.define(definition)
    return roots_by_type


def _get_value_shape(value: Any) -> type | tuple[type]:
    return (type(value[0]),) if type(value) is list and len(value) == 1 else type(value)


def _validate_members(
    members: list, definitions: list[ElementDefinition], findings: list[tuple]
) -> list[tuple]:
    """Validate an object's non-null values for one field or choice type, appending violations to `findings`."""
    items = []
    for member in members:
        items += (
            [item for item in member if item is not None]
            if type(member) is list
            else [member]
        )
    for profile, path, min_count, max_count, is_array, value_type, codes in definitions:
        if min_count is not None and len(items) < min_count:
            findings.append((profile, path, "required", *_UNCONDITIONAL))
        if not members:
            continue
        if max_count is not None and len(items) > max_count:
            findings.append(
                (
                    profile,
                    path,
                    "one_choice" if path.endswith("[x]") else "cardinality",
                    *_UNCONDITIONAL,
                )
            )
        for member in members:
            if is_array is not None and (type(member) is list) != is_array:
                findings.append((profile, path, "json_kind", *_UNCONDITIONAL))
        for item in items:
            if (
                value_type in _PYTHON_TYPES_BY_KIND
                and type(item) not in _PYTHON_TYPES_BY_KIND[value_type]
            ):
                findings.append((profile, path, "json_kind", *_UNCONDITIONAL))
            elif value_type in ("date", "time"):
                findings.append(
                    (
                        profile,
                        path,
                        "json_kind",
                        value_type,
                        item if item.isascii() else None,
                        None,
                    )
                )
            if codes is not None and type(item) is not str:
                findings.append(
                    (profile, path, "binding", "code", json.dumps(item), codes)
                )
            elif codes is not None and item not in codes:
                findings.append((profile, path, "binding", *_UNCONDITIONAL))
    return findings


def _validate_object(
    parent: dict, element: Element, findings: list[tuple]
) -> list[tuple]:
    """Recursively validate an object, appending to `findings`. Each object is visited once for all its definitions."""
    for name, constraints in element.fields.items():
        member = parent.get(name)
        if (
            type(member) not in constraints.passing
            and _get_value_shape(member) not in constraints.passing
        ):
            _validate_members(
                [] if member is None else [member], constraints.definitions, findings
            )
    for name, constraints in element.choices.items():
        # Keys with a capital letter after the prefix sort between <name>A (inclusive) and <name>[ (exclusive).
        start, end = name + "A", name + "["
        members = [
            member
            for key, member in parent.items()
            if start <= key < end and member is not None
        ]
        if len(members) != 1 or type(members[0]) not in constraints.passing:
            _validate_members(members, constraints.definitions, findings)
    for name, child in element.children.items():
        member = parent.get(name)
        for item in member if type(member) is list else (member,):
            if type(item) is dict:
                _validate_object(item, child, findings)
    return findings


def _validate_bundle(
    text: str, roots_by_type: Mapping[str, Element]
) -> Iterator[list[tuple]]:
    """Yield the findings for each entry. Spark's own parser determines which documents and entries are included."""
    try:
        bundle = json.loads(text)
    except (ValueError, RecursionError):
        return
    entries = bundle.get("entry") if type(bundle) is dict else None
    for entry in entries if type(entries) is list else ():
        resource = entry.get("resource") if type(entry) is dict else None
        root = (
            roots_by_type.get(str(resource.get("resourceType")))
            if type(resource) is dict
            else None
        )
        yield _validate_object(resource, root, []) if root else []


def validate_resources(
    raw_df: DataFrame, roots_by_type: Mapping[str, Element]
) -> DataFrame:
    """Return `whole_resources` with `broken_definitions` (violation labels) and `is_defined` (known resource type).

    Traversing JSON in Python is much cheaper than traversing VARIANTs, which copies every value visited.
    Dates, times and non-string codes are passed back to Spark so they are parsed exactly as in staging.
    """

    @F.arrow_udf(from_arrow_type(_FINDINGS_ARROW_TYPE))
    def validate_bundles(bundles: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(_validate_bundle(text.as_py() or "", roots_by_type))
                for text in bundles
            ],
            _FINDINGS_ARROW_TYPE,
        )

    is_violation = f"""CASE it.unless_a
        WHEN 'date' THEN {fhir.date("text", "it")} IS NULL
        WHEN 'time' THEN {fhir.instant("text", of="it")} IS NULL
        WHEN 'code' THEN array_contains(it.codes, CAST(try_parse_json(it.text) AS STRING)) IS NOT TRUE
        ELSE true
    END"""
    label_sql = "struct(it.profile AS profile, it.element AS element, it.rule AS rule, 'error' AS severity)"
    findings_sql = "coalesce(findings, raise_error('a resource could not be checked against its definitions'))"
    return whole_resources(
        raw_df.withColumn("findings", validate_bundles("raw_bundle")),
        per_entry="findings",
    ).selectExpr(
        "* EXCEPT (findings)",
        f"transform(filter({findings_sql}, it -> {is_violation}), it -> {label_sql}) AS broken_definitions",
        f"{in_list('resource_type', sorted(roots_by_type))} AS is_defined",
    )
