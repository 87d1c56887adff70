"""The load manifest, with one row per load and stage, and the operations reports built on it."""

import json
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from wardhouse.functions import fhir
from wardhouse.functions.documents import with_parsed_document
from wardhouse.functions.sql import case_when_label, percent
from wardhouse.operators.frames import summarize

# The status of a load or a file, derived from the rows_loaded and rows_rejected columns.
LOAD_STATUS_EXPR = case_when_label(
    {
        "PENDING": "rows_loaded IS NULL",
        "SKIPPED": "rows_loaded + rows_rejected = 0",
        "LOADED": "rows_rejected = 0",
        "FAILED": "rows_loaded = 0",
    },
    "PARTIAL",
)


def error_payload(error: BaseException) -> str:
    """Serialize an error to the JSON string stored in the manifest."""
    now = datetime.now(UTC).isoformat()
    return json.dumps(
        {
            "error_type": type(error).__name__,
            "error_message": str(error),
            "timestamp": now,
        }
    )


def reconcile(manifest: DataFrame, raw: DataFrame) -> DataFrame:
    """Compare manifest and raw table row counts per load and stage, and classify any discrepancy."""
    keys = ["load_id", "stage_name"]
    manifest_counts = summarize(
        manifest,
        keys,
        manifest_rows="count(*)",
        recorded_rows="max(rows_loaded)",
        all_pending="bool_and(load_status = 'PENDING')",
    )
    finding_conditions = {
        "unrecorded": "manifest_rows = 0",
        "unfinished": "all_pending",
        "count_mismatch": "recorded_rows IS DISTINCT FROM actual_rows",
        "repeated": "manifest_rows > 1",
    }
    return (
        manifest_counts.join(summarize(raw, keys, actual_rows="count(*)"), keys, "full")
        .fillna(0, ["manifest_rows", "actual_rows"])
        .selectExpr(
            "* EXCEPT (all_pending)",
            f"{case_when_label(finding_conditions, 'ok')} AS finding",
        )
    )


def daily_health(manifest: DataFrame) -> DataFrame:
    """Report load outcomes, the reject rate and recorded error types per UTC day and stage."""
    error_type_expr = f"""CASE
        WHEN {fhir.is_string("error_type", "document")} THEN {fhir.text("error_type", "document")}
        WHEN error_message IS NOT NULL THEN 'unreadable'
    END"""
    attempts = with_parsed_document(
        manifest.distinct(), "error_message", "error_type variant"
    ).selectExpr(
        "CAST(datetime_loaded AS DATE) AS load_date",
        "stage_name",
        "load_status",
        "coalesce(rows_loaded, 0) AS loaded",
        "coalesce(rows_rejected, 0) AS rejected",
        f"{error_type_expr} AS error_type",
    )
    return summarize(
        attempts,
        ["load_date", "stage_name"],
        attempts="count(*)",
        **{
            status.lower(): f"count_if(load_status = '{status}')"
            for status in ("FAILED", "PARTIAL", "PENDING")
        },
        rows_loaded="sum(loaded)",
        rows_rejected="sum(rejected)",
        reject_pct=percent("sum(rejected)", "sum(loaded + rejected)"),
        error_types="sort_array(collect_set(error_type))",
    )
