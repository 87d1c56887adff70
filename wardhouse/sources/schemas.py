"""Schemas for the warehouse's source tables and operational metadata tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_RAW_COLUMNS = """
    raw_bundle string, load_id string, source_filename string, file_row_number bigint,
    source_system string, is_superseded boolean, datetime_loaded timestamp,
    loaded_by string, loaded_role string
"""
_VALUE_SET_COLUMNS = (
    "value_set_oid string, value_set_name string, code string, code_system_oid string"
)

SCHEMAS = {
    "raw_bundles": f"raw_bundle_id string, {_RAW_COLUMNS}",
    "raw_organizations": f"raw_organization_id string, {_RAW_COLUMNS}",
    "raw_practitioners": f"raw_practitioner_id string, {_RAW_COLUMNS}",
    "load_manifest": """
        load_id string, stage_name string, file_count bigint, total_bytes bigint,
        rows_loaded bigint, rows_rejected bigint, load_status string, error_message string,
        datetime_loaded timestamp, loaded_by string, loaded_role string
    """,
    "file_history": """
        stage_name string, file_name string, path string, size_bytes bigint, load_id string,
        datetime_loaded timestamp
    """,
    "quarantine": """
        source_filename string, file_row_number bigint, stage_name string, reason string,
        size_bytes bigint, raw_bundle string, load_id string, datetime_loaded timestamp
    """,
    "run_log": """
        run_id string, attempt int, step_number int, step string, status string, amount bigint,
        details string, logged_at timestamp
    """,
    "stage_files": "file_name string, content string, arrived_at timestamp",
    "terminology_files": "file_name string, content string",
    "ref_value_sets": _VALUE_SET_COLUMNS,
    "ref_code_system_map": "fhir_uri string, vsac_oid string, code_system_name string",
    "measure_value_sets": _VALUE_SET_COLUMNS,
    "admit_decisions": "decision_id bigint, encounter_id string, decided_at timestamp",
    "profile_elements": """
        element_id bigint, profile string, resource_type string, path string, min_count bigint,
        max_count bigint, is_array boolean, value_type string, allowed_codes array<string>
    """,
    "subscriptions": """
        subscription_id bigint, subscriber string, topic string, status string, filter_resource_id string,
        filter_source_system string, filter_state string, filter_event string, starts_at timestamp,
        ends_at timestamp
    """,
}
OPTIONAL_TABLES = (
    "measure_value_sets",
    "admit_decisions",
    "profile_elements",
    "subscriptions",
)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from in-memory rows via Arrow, so reading it requires no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
