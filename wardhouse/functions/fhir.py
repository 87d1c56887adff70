"""SQL expression builders that extract typed values from a FHIR resource.

A `path` such as `code.coding[0].system` starts at a field of the struct `of`, which defaults to the
`resource` column. Missing values, JSON nulls and values that cannot be cast to the target type become
null, so one invalid field never fails a job; `wardhouse.quality.audits` reports the dropped values.
"""

import re

from wardhouse.functions.sql import case_when_label, flag

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2})"
_MIDNIGHT = "T00:00:00Z"
_DECIMAL_PATTERN = "-?[0-9]+(?:[.][0-9]+)?"

# Pass as `of` when a path starts at a VARIANT column or lambda variable rather than a struct field.
ROW_SCOPE = ""

# The type to declare for a CodeableConcept in `items` when only the codes of its codings are needed.
CODEABLE_CONCEPT_TYPE = "struct<coding array<struct<code string>>>"

# Common fields with the same schema throughout FHIR. Parsing them directly into structs is fastest.
_FIELD_TYPES = {
    **dict.fromkeys(("subject", "encounter"), "struct<reference string>"),
    **dict.fromkeys(
        ("serviceProvider", "requester"), "struct<reference string, display string>"
    ),
    **dict.fromkeys(
        ("period", "effectivePeriod", "onsetPeriod"), "struct<start string, end string>"
    ),
    **dict.fromkeys(("clinicalStatus", "verificationStatus"), CODEABLE_CONCEPT_TYPE),
    "valueQuantity": "struct<value variant, unit string, system string, code string>",
}


def resource_fields(*expressions: str) -> dict[str, str]:
    """Return the `resource` struct fields referenced by the expressions, mapped to their types.

    A field without a fixed schema is a string if it is only read as text, and a VARIANT otherwise,
    because the same field name can have different types in different resource types.
    """
    sql = " ".join(expressions)
    field_types = (
        dict.fromkeys(re.findall(r"try_variant_get\(resource\.(\w+)", sql), "variant")
        | _FIELD_TYPES
    )
    return {
        name: field_types.get(name, "string")
        for name in re.findall(r"\bresource\.(\w+)", sql)
    }


def _resolve_path(path: str, of: str) -> tuple[str, str]:
    """Split a path into the SQL expression for its parsed field and the remaining path within that field."""
    field, subpath = re.fullmatch(r"(\w+)(.*)", path).groups()
    if of == "resource" and field in _FIELD_TYPES:
        return re.sub(r"(.*)\[(\d+)]", r"get(\1, \2)", f"resource.{path}"), ""
    return field if of == ROW_SCOPE else f"{of}.{field}", subpath


def node(path: str, of: str = "resource", as_type: str = "variant") -> str:
    """Extract the value at `path`, cast to `as_type`."""
    field, subpath = _resolve_path(path, of)
    return f"try_variant_get({field}, '${subpath}', '{as_type}')"


def text(path: str, of: str = "resource") -> str:
    """Extract the value as a string. Non-string values are returned as JSON text."""
    field, subpath = _resolve_path(path, of)
    return node(path, of, "string") if subpath else f"CAST({field} AS STRING)"


def is_string(path: str, of: str = "resource") -> str:
    """Check whether the value is a JSON string, the only JSON type that can be cast to binary."""
    return f"({node(path, of, 'binary')} IS NOT NULL)"


def members(variant_expr: str) -> str:
    """Extract a VARIANT object's entries as an array of key-value structs, or null if it is not an object."""
    return f"map_entries(try_variant_get({variant_expr}, '$', 'map<string, variant>'))"


def elements(variant_expr: str) -> str:
    """Extract a VARIANT array's elements, or null if it is not an array."""
    return f"try_variant_get({variant_expr}, '$', 'array<variant>')"


def json_kind(variant_expr: str) -> str:
    """Return the JSON type of a VARIANT: string, object, array, null, boolean or number."""
    casts = {"string": "binary", "object": "struct<>", "array": "array<struct<>>"}
    checks = {
        kind: f"try_variant_get({variant_expr}, '$', '{dtype}') IS NOT NULL"
        for kind, dtype in casts.items()
    }
    checks |= {
        "null": f"is_variant_null({variant_expr})",
        "boolean": f"schema_of_variant({variant_expr}) = 'BOOLEAN'",
    }
    return case_when_label(checks, "number")


def is_nonempty_array(path: str) -> str:
    """Check whether the value is an array with at least one element."""
    return flag(f"array_size({items(path, '')}) > 0")


def is_given(path: str) -> str:
    """Check whether a value is present. FHIR treats a JSON null or an empty array as absent."""
    if path in _FIELD_TYPES:
        return f"(resource.{path} IS NOT NULL)"
    if not path.isidentifier():
        return flag(f"{text(path)} <> '[]'")
    is_empty = (
        f"is_variant_null(resource.{path}) OR array_size({items(path, '')}) <=> 0"
    )
    return f"(resource.{path} IS NOT NULL AND NOT ({is_empty}))"


def canonical_json(path: str) -> str:
    """Serialize the value as JSON with sorted keys, so that equal subtrees produce identical strings."""
    return f"IF({is_string(path)}, to_json({node(path)}), {text(path)})"


def boolean(path: str) -> str:
    return f"CASE {text(path)} WHEN 'true' THEN true WHEN 'false' THEN false END"


def number(path: str, of: str = "resource") -> str:
    """Parse a JSON number or a plain decimal string as a double."""
    is_plain_decimal = rf"{text(path, of)} RLIKE r'^{_DECIMAL_PATTERN}\z'"
    has_exponent = f"schema_of_variant({node(path, of)}) = 'DOUBLE'"
    return f"IF({is_plain_decimal} OR {has_exponent}, CAST({text(path, of)} AS DOUBLE), NULL)"


def integer(path: str) -> str:
    """Parse a whole number as an int. Fractional and out-of-range values become null."""
    return f"IF({number(path)} % 1 = 0, try_cast({node(path, as_type='double')} AS INT), NULL)"


def date(path: str, of: str = "resource") -> str:
    """Parse a full calendar date. Partial dates (year or year-month) become null."""
    return (
        rf"try_cast(regexp_extract({text(path, of)}, r'^{_DATE_PATTERN}\z', 0) AS DATE)"
    )


def instant(*paths: str, of: str = "resource") -> str:
    """Return the first valid timestamp among `paths`: a datetime with an offset, or a date read as midnight UTC."""
    # Append midnight to every value. It completes a date-only value and is discarded after a full datetime.
    pattern = rf"^({_DATE_PATTERN}{_TIME_PATTERN})(?:{_MIDNIGHT})?\z"
    candidates = [
        f"try_cast(regexp_extract({text(path, of)} || '{_MIDNIGHT}', r'{pattern}', 1) AS TIMESTAMP)"
        for path in paths
    ]
    return f"coalesce({', '.join(candidates)})"


def local_date(*paths: str) -> str:
    """Return the date of `instant(*paths)` in its original offset, which may differ from its UTC date."""
    branches = [
        f"WHEN {instant(path)} IS NOT NULL THEN try_cast(left({text(path)}, 10) AS DATE)"
        for path in paths
    ]
    return f"CASE {' '.join(branches)} END"


def minutes_between(start: str, end: str) -> str:
    """Count the minute boundaries crossed between two timestamps: 00:00:59 to 00:01:00 is one minute."""
    return f"(floor(unix_seconds({end}) / 60) - floor(unix_seconds({start}) / 60))"


def _second_part(value: str, delimiter: str) -> str:
    """Emulate `split_part(value, delimiter, 2)` without compiling a regular expression for every row."""
    return f"substring_index(substring_index({value} || '{delimiter}', '{delimiter}', 2), '{delimiter}', -1)"


def uuid_reference_id(path: str, of: str = "resource") -> str:
    """Extract the id from a `urn:uuid:<id>` reference, or '' for any other reference format."""
    return _second_part(text(f"{path}.reference", of), "urn:uuid:")


def reference_form(reference: str) -> str:
    """Classify a patient reference string as missing, uuid, relative, absolute or other."""
    conditions = {
        "missing": f"{reference} IS NULL",
        "uuid": f"startswith({reference}, 'urn:uuid:')",
        "relative": f"startswith({reference}, 'Patient/')",
        "absolute": f"{reference} RLIKE '^https?://' AND contains({reference}, '/Patient/')",
    }
    return case_when_label(conditions, "other")


def patient_reference_id(reference: str) -> str:
    """Extract the patient id from a uuid, relative or absolute reference string, or null for any other format."""
    return f"""CASE {reference_form(reference)}
        WHEN 'uuid' THEN substr({reference}, length('urn:uuid:') + 1)
        WHEN 'other' THEN NULL
        ELSE regexp_extract({reference}, '(?:^|/)Patient/([^/]*)')
    END"""


def reference_identifier_value(reference: str) -> str:
    """Extract the value from a `<Type>?identifier=<system>|<value>` reference, or '' for any other format."""
    return _second_part(reference, "|")


def coding(concept_path: str, field: str = "code") -> str:
    """Extract a field from the first coding of a CodeableConcept."""
    return text(f"{concept_path}.coding[0].{field}")


def items(path: str, element_schema: str) -> str:
    """Extract the array at `path` as structs with the fields in `element_schema`."""
    return node(path, as_type=f"array<struct<{element_schema}>>")


def array_exists(array: str, condition: str) -> str:
    """Check whether any element, bound to `item`, satisfies the condition. Never evaluates to null."""
    return flag(f"exists({array}, item -> {condition})")


def pick(array: str, condition: str, value_expr: str = "item") -> str:
    """Filter the array by the condition and map each remaining `item` to `value_expr`."""
    return f"transform(filter({array}, item -> {condition}), item -> {value_expr})"


def greatest(array: str, condition: str, value_expr: str) -> str:
    """Return the maximum `value_expr` over matching elements, so the result is independent of element order."""
    return f"array_max({pick(array, condition, value_expr)})"
