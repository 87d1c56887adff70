"""Brute-force reference implementations of rules that cannot be expressed in a single SQL statement."""

import csv
import io
import json
from collections import defaultdict
from pathlib import Path

import pyarrow as pa

from tests import made_up as m
from tests.comparison import ReferenceSqlRunner


def parse_json_object(text: str) -> dict | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def extract_resources(row: dict) -> list[tuple[int, dict]]:
    entries = (parse_json_object(row["raw_bundle"]) or {}).get("entry")
    return [
        (index, entry["resource"])
        for index, entry in enumerate(entries if isinstance(entries, list) else [])
        if isinstance(entry, dict) and isinstance(entry.get("resource"), dict)
    ]


def patient_ids(row: dict) -> set[str]:
    return {
        r["id"]
        for _, r in extract_resources(row)
        if r.get("resourceType") == "Patient" and r.get("id") is not None
    }


def recompute_superseded_flags(
    bundles: list[dict], keep_stored: bool = False
) -> list[dict]:
    """Recompute is_superseded by comparing every pair of bundles that share a patient."""
    bundles_by_patient = defaultdict(list)
    for row in bundles:
        for patient_id in patient_ids(row):
            bundles_by_patient[patient_id].append(row)
    superseded_ids = {
        row["raw_bundle_id"]
        for rows in bundles_by_patient.values()
        for row in rows
        for other in rows
        if other["load_id"] != row["load_id"]
        and other["datetime_loaded"] > row["datetime_loaded"]
    }
    return [
        row
        | {
            "is_superseded": row["raw_bundle_id"] in superseded_ids
            or keep_stored
            and row["is_superseded"]
        }
        for row in bundles
    ]


def new_patient_rows(data_dir: str) -> list[dict]:
    """Return the rows that ingesting the landing files should append to the raw patient table."""
    loaded_filenames = {
        row["source_filename"] for row in m.read_rows(data_dir, "raw_bundles")
    }
    files_newest_first = sorted(
        m.read_rows(data_dir, "stage_files"),
        key=lambda row: row["arrived_at"],
        reverse=True,
    )
    return [
        m.raw_row(raw_bundle=text, source_filename=name, loaded="2100-01-01")
        for name, content in {
            row["file_name"]: row["content"] for row in files_newest_first
        }.items()
        if name.endswith(".json") and name not in loaded_filenames
        if "hospitalInformation" not in name and "practitionerInformation" not in name
        for text in (content.split("\n") if name.endswith(".lines.json") else [content])
        if parse_json_object(text) is not None
    ]


def read_release_tables(data_dir: str) -> dict[str, list[dict]]:
    """Parse the terminology release files with the standard library CSV reader."""
    return {
        file["file_name"].removesuffix(".csv"): [
            {column: value or None for column, value in record.items()}
            for record in csv.DictReader(io.StringIO(file["content"], newline=""))
        ]
        for file in m.read_rows(data_dir, "terminology_files")
    }


def expected_measure_state(
    output_dir: Path, base_dir: str, bundles: list[dict]
) -> pa.Table:
    """Compute the per-patient CMS122 diabetes measure over the non-superseded bundles."""
    sql = ReferenceSqlRunner(
        m.write_tables(
            output_dir, base_dir, raw_bundles=recompute_superseded_flags(bundles)
        )
    )
    return sql.query(
        "SELECT DISTINCT patient_id, in_numerator, numerator_reason, hba1c_value, hba1c_date FROM cms122_measure"
    )
