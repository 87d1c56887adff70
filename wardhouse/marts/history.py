"""Patient history across bundle versions: a type 2 slowly changing dimension and resource-level diffs."""

from pyspark.sql import DataFrame

from wardhouse.functions import fhir
from wardhouse.functions.documents import with_parsed_bundle
from wardhouse.operators.frames import get_last_per_key, summarize
from wardhouse.operators.timeline import Timeline, running_max, running_min, total
from wardhouse.sources.scratch import materialize
from wardhouse.staging import subjects
from wardhouse.staging.patient import patient_records

TRACKED_COLUMNS = (
    "last_name",
    "address_line_1",
    "city",
    "state",
    "postal_code",
    "is_deceased",
)


def build_patient_history(bundles: DataFrame) -> DataFrame:
    """Build an SCD type 2 table with one row per patient and period of unchanged `TRACKED_COLUMNS`."""
    latest_per_load = get_last_per_key(
        patient_records(bundles, *TRACKED_COLUMNS),
        ["patient_id", "loaded_at"],
        ["raw_bundle_id", "entry_index"],
    ).selectExpr(
        "patient_id", "loaded_at", f"struct({', '.join(TRACKED_COLUMNS)}) AS tracked"
    )
    changes = (
        Timeline.of(latest_per_load, ["patient_id"], ["loaded_at"])
        .before(previous=running_max("struct(loaded_at, tracked)"))
        .where("tracked IS DISTINCT FROM previous.tracked")
    )
    return (
        changes.before(earlier_versions=total("1"))
        .after(valid_to=running_min("loaded_at"))
        .rows.selectExpr(
            "patient_id",
            "CAST(earlier_versions + 1 AS INT) AS version",
            "tracked.*",
            "loaded_at AS valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )


def _hash_bundle_resources(bundles: DataFrame) -> DataFrame:
    """Return each bundle's resource keys (type and id) as `names` and content hashes as `versions`.

    Resources are deduplicated by key, keeping the first. Null keys sort first and are dropped.
    Hashes are computed on the JSON with sorted keys. The arrays are bounded by the bundle size, so
    two bundles can be compared within one row.
    """
    resource_type = fhir.text("item.resourceType", fhir.ROW_SCOPE)
    resource_id = fhir.text("item.id", fhir.ROW_SCOPE)
    hashes_expr = f"""transform(document.entry.resource, (item, place) -> struct(
        concat(length({resource_type}), ':', {resource_type}, {resource_id}) AS name, place, sha2(CAST(item AS STRING), 256) AS version
    ))"""
    dedup_expr = "filter(ordered, (item, place) -> item.name IS DISTINCT FROM get(ordered, place - 1).name)"
    return (
        with_parsed_bundle(bundles, "raw_bundle")
        .selectExpr("raw_bundle_id", f"sort_array({hashes_expr}) AS ordered")
        .selectExpr("raw_bundle_id", f"{dedup_expr} AS firsts")
        .selectExpr(
            "raw_bundle_id", "firsts.name AS names", "firsts.version AS versions"
        )
    )


def diff_chart_versions(bundles: DataFrame) -> DataFrame:
    """Count added, removed, changed and unchanged resources between a patient's consecutive chart versions.

    A cheap first pass pairs consecutive versions, so only bundles in a pair need to be hashed.
    """
    charts = summarize(
        subjects(bundles).selectExpr(
            "subject_id AS patient_id", "raw_bundle_id", "datetime_loaded AS loaded_at"
        ),
        ["patient_id", "loaded_at"],
        raw_bundle_id="max(raw_bundle_id)",
    )
    version_pairs = materialize(
        Timeline.of(charts, ["patient_id"], ["loaded_at"])
        .before(previous=running_max("struct(loaded_at, raw_bundle_id)"))
        .rows.where("previous IS NOT NULL")
        .selectExpr(
            "patient_id",
            "raw_bundle_id",
            "loaded_at",
            "previous.raw_bundle_id AS previous_bundle_id",
        )
    )
    paired_ids = version_pairs.selectExpr(
        "explode(array(raw_bundle_id, previous_bundle_id)) AS raw_bundle_id"
    )
    hashes = materialize(
        _hash_bundle_resources(bundles.join(paired_ids, "raw_bundle_id", "left_semi"))
    )
    old_hashes = hashes.selectExpr(
        "raw_bundle_id AS previous_bundle_id",
        "names AS old_names",
        "versions AS old_versions",
    )
    overlap_counts = (
        version_pairs.join(old_hashes, "previous_bundle_id")
        .join(hashes, "raw_bundle_id")
        .selectExpr(
            "*",
            "bigint(array_size(array_intersect(names, old_names))) AS kept",
            "bigint(array_size(array_intersect(versions, old_versions))) AS unchanged",
        )
    )
    return overlap_counts.selectExpr(
        "patient_id",
        "raw_bundle_id",
        "loaded_at",
        "previous_bundle_id",
        "array_size(names) - kept AS added",
        "array_size(old_names) - kept AS removed",
        "kept - unchanged AS changed",
        "unchanged",
    )
