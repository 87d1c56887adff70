"""Explode raw bundles into their resources, the objects at `entry[i].resource`.

A document that is malformed or has no entry array yields no resources.
"""

from pyspark.sql import DataFrame

from wardhouse.functions import fhir
from wardhouse.functions.documents import with_parsed_bundle
from wardhouse.sources.tables import Tables

_IDENTITY_FIELDS = {"resourceType": "string", "id": "string"}


def live_bundles(tables: Tables) -> DataFrame:
    """Return the patient bundles that have not been superseded by a later load."""
    return tables.read("raw_bundles").where("NOT is_superseded")


def _parse_bundle_entries(
    raw_df: DataFrame,
    fields: dict[str, str] | None = None,
    per_entry: str | None = None,
) -> DataFrame:
    parsed = with_parsed_bundle(raw_df, "raw_bundle", fields)
    lineage_columns = [
        "datetime_loaded AS loaded_at" if column == "datetime_loaded" else column
        for column in raw_df.columns
        if column not in ("raw_bundle", per_entry)
    ]
    # Use an outer explode: for an inner one Spark adds an array size filter, which would parse the JSON twice.
    if per_entry is None:
        return parsed.selectExpr(
            *lineage_columns,
            "posexplode_outer(document.entry.resource) AS (entry_index, resource)",
        )
    explode_expr = f"posexplode_outer(arrays_zip(document.entry.resource, {per_entry})) AS (entry_index, pair)"
    return parsed.selectExpr(*lineage_columns, explode_expr).selectExpr(
        "* EXCEPT (pair)", "pair.*"
    )


def select_resources(
    raw_df: DataFrame, *select_list: str, where: str = "true", keep_empty: bool = False
) -> DataFrame:
    """Run a SELECT over the resources in raw rows, parsing only the referenced fields.

    Expressions may use the accessors in `wardhouse.functions.fhir`, entry_index (zero-based),
    resource_type, resource_id and the raw row's columns, with datetime_loaded renamed to loaded_at.
    With `keep_empty`, an entry without a resource yields a row of nulls. So does a document
    without entries, in which case entry_index is also null.
    """
    identity_exprs = [
        f"{fhir.text('resourceType')} AS resource_type",
        f"{fhir.text('id')} AS resource_id",
    ]
    entries = _parse_bundle_entries(
        raw_df, fhir.resource_fields(*identity_exprs, *select_list, where)
    )
    if not keep_empty:
        where = f"resource IS NOT NULL AND ({where})"
    return (
        entries.selectExpr("*", *identity_exprs).where(where).selectExpr(*select_list)
    )


def whole_resources(raw_df: DataFrame, per_entry: str | None = None) -> DataFrame:
    """Return every resource as the VARIANT column `whole`, plus the columns available in `select_resources`.

    `per_entry` names an array column with one value per entry, which is exploded alongside the resources.
    """
    entries = _parse_bundle_entries(raw_df, per_entry=per_entry).withColumnRenamed(
        "resource", "whole"
    )
    return entries.where(
        f"{fhir.node('whole', fhir.ROW_SCOPE, 'struct<>')} IS NOT NULL"
    ).selectExpr(
        "*",
        f"{fhir.text('whole.resourceType', fhir.ROW_SCOPE)} AS resource_type",
        f"{fhir.text('whole.id', fhir.ROW_SCOPE)} AS resource_id",
    )


def _subject_ids(resource_type: str) -> str:
    ids_expr = fhir.pick(
        "document.entry.resource", f"item.resourceType = '{resource_type}'", "item.id"
    )
    return f"array_distinct(array_compact({ids_expr}))"


def subjects(raw_df: DataFrame, resource_type: str = "Patient") -> DataFrame:
    """Explode each raw row into one row per distinct non-null ID of `resource_type`, as `subject_id`.

    All input columns except raw_bundle are preserved.
    """
    parsed = with_parsed_bundle(raw_df, "raw_bundle", _IDENTITY_FIELDS)
    lineage_columns = [column for column in raw_df.columns if column != "raw_bundle"]
    return parsed.selectExpr(
        *lineage_columns, f"explode({_subject_ids(resource_type)}) AS subject_id"
    )


def outlines(raw_df: DataFrame, resource_type: str = "Patient") -> DataFrame:
    """Add entry_count and a subject_ids array (see `subjects`) to each raw row, parsing it only once.

    raw_bundle is set to null unless parsing failed, in which case it is kept for the caller to handle.
    """
    return with_parsed_bundle(
        raw_df, "raw_bundle", _IDENTITY_FIELDS, required=False
    ).selectExpr(
        *(column for column in raw_df.columns if column != "raw_bundle"),
        "is_json AS is_read",
        "IF(is_json, NULL, raw_bundle) AS raw_bundle",
        "coalesce(array_size(document.entry), 0L) AS entry_count",
        f"{_subject_ids(resource_type)} AS subject_ids",
    )
