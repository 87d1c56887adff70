"""Strict JSON parsing that reads only the requested fields.

Spark's parsers stop after the first value and ignore trailing content, so two concatenated
documents would be accepted as one. To detect this, the input is parsed as the first element of an
array whose second element is an end sentinel. The wrapper and sentinel keys are random and cannot
be forged by a sender, so the sentinel is the second element only if the input is exactly one value.
"""

from collections.abc import Mapping, Sequence
from secrets import token_hex

from pyspark.sql import DataFrame

_START_KEY, _END_KEY = (f"{prefix}_{token_hex(8)}" for prefix in ("start", "end"))
_STRICT_JSON_OPTIONS = """
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxStringLen', '2147483647', 'columnNameOfCorruptRecord', 'irregular'
"""
_UNLIMITED_JSON_OPTIONS = f"{_STRICT_JSON_OPTIONS}, 'maxNestingDepth', '2147483647', 'maxNumLen', '2147483647'"
_VARIANT_ENTRY_SCHEMA = "entry array<variant>"
_TOO_LARGE_MESSAGE = (
    "a well-formed document is too large or too deeply nested to be read"
)


def _outcome(element_type: str) -> str:
    return f"struct<{_START_KEY} array<{element_type}>, irregular string>"


def _from_json_expr(
    json_expr: str, element_type: str, options: str = _STRICT_JSON_OPTIONS
) -> str:
    wrapped = f"""concat('{{"{_START_KEY}":[', {json_expr}, ',{{"{_END_KEY}":1}}]}}')"""
    return f"from_json({wrapped}, '{_outcome(element_type)}', map({options}))"


def _is_fully_parsed(parsed_expr: str) -> str:
    return f"get({parsed_expr}.{_START_KEY}, 1).{_END_KEY} IS NOT NULL"


def is_object_of_any_size(json_expr: str) -> str:
    """Return a SQL predicate for whether `json_expr` is one well-formed JSON object of any size or depth."""
    return _is_fully_parsed(
        _from_json_expr(json_expr, f"struct<{_END_KEY} int>", _UNLIMITED_JSON_OPTIONS)
    )


def with_parsed_document(
    df: DataFrame,
    json_expr: str,
    schema: str,
    fallback_schemas: Sequence[str] = (),
    required: bool = False,
) -> DataFrame:
    """Parse the SQL expression `json_expr` and add the `is_json` and `document` columns.

    `is_json` is true if the input is exactly one well-formed JSON value. `document` is a struct
    with the given `schema` if that value is an object, and null otherwise. A field that does not
    match its declared type becomes null without affecting the others. Spark's parser does not
    guarantee this, so the rare document with a schema mismatch is retried with each of the
    `fallback_schemas`, which read parts of it as VARIANTs, until one succeeds.

    No schema can parse an object nested over 1,000 levels deep or with a requested value over 128 MB.
    Such a document raises an error if `required` is set, and is otherwise treated as malformed.
    """
    target_type, *fallback_types = [
        *(f"struct<{ddl}, {_END_KEY} int>" for ddl in (schema, *fallback_schemas)),
        "variant",
    ]
    retries = [
        f"try_cast({_from_json_expr(json_expr, dtype)} AS {_outcome(target_type)})"
        for dtype in fallback_types
    ]
    if required:
        retries.append(
            f"IF({is_object_of_any_size(json_expr)}, raise_error('{_TOO_LARGE_MESSAGE}'), NULL)"
        )
    # Use a separate projection per attempt so that each is evaluated once, and only where the previous one failed.
    df = df.selectExpr("*", f"{_from_json_expr(json_expr, target_type)} AS _read")
    for retry in retries:
        df = df.selectExpr(
            "* EXCEPT (_read)", f"IF(_read.irregular IS NULL, _read, {retry}) AS _read"
        )
    is_json = f"{_is_fully_parsed('_read')} AND _read.irregular IS NULL"
    document = f"IF({is_json}, get(_read.{_START_KEY}, 0), NULL)"
    return df.selectExpr(
        "* EXCEPT (_read)", f"{is_json} AS is_json", f"{document} AS document"
    )


def with_parsed_bundle(
    df: DataFrame,
    json_expr: str,
    resource_fields: Mapping[str, str] | None = None,
    required: bool = True,
) -> DataFrame:
    """Parse a bundle, reading `document.entry.resource` as a struct of `resource_fields`, or a VARIANT by default.

    A schema mismatch affects only that field or entry, and unrequested fields have no size limit.
    """

    def build_schema(field_types: Mapping[str, str]) -> str:
        return f"entry array<struct<resource struct<{', '.join(map(' '.join, field_types.items()))}>>>"

    if resource_fields is None:
        return with_parsed_document(
            df,
            json_expr,
            "entry array<struct<resource variant>>",
            [_VARIANT_ENTRY_SCHEMA],
            required,
        )
    variant_schema = build_schema(dict.fromkeys(resource_fields, "variant"))
    return with_parsed_document(
        df,
        json_expr,
        build_schema(resource_fields),
        [variant_schema, _VARIANT_ENTRY_SCHEMA],
        required,
    )


def with_entry_count(df: DataFrame, json_expr: str) -> DataFrame:
    """Add `is_json`, `is_object` and `entry_count` (the length of the document's entry array, or 0 if it has none)."""
    return with_parsed_document(
        df, json_expr, "entry array<struct<>>", [_VARIANT_ENTRY_SCHEMA]
    ).selectExpr(
        "* EXCEPT (document)",
        "document IS NOT NULL AS is_object",
        "coalesce(array_size(document.entry), 0L) AS entry_count",
    )
