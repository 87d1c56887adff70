"""The three ingestion stages, and the routing of delivered files to them by file name."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wardhouse.functions.sql import case_when_label, quoted
from wardhouse.operators.frames import get_last_per_key, union_by_name, summarize
from wardhouse.sources.files import LandedFiles
from wardhouse.sources.folders import Folder
from wardhouse.sources.tables import Tables, clone_tables
from wardhouse.sources.uploads import copy_files, write_files
from wardhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Stage:
    """An ingestion stage: its raw table, that table's id column and the FHIR resource type of its subjects."""

    name: str
    table: str
    id_column: str
    resource_type: str


ORGANIZATION = Stage(
    "organization", "raw_organizations", "raw_organization_id", "Organization"
)
PRACTITIONER = Stage(
    "practitioner", "raw_practitioners", "raw_practitioner_id", "Practitioner"
)
PATIENT = Stage("patient", "raw_bundles", "raw_bundle_id", "Patient")

# In load order: patient bundles reference providers, so providers are loaded first.
STAGES = (ORGANIZATION, PRACTITIONER, PATIENT)
RAW_TABLES = tuple(stage.table for stage in STAGES)

# File name substrings that identify provider files, and the suffixes of JSON and JSON Lines files.
FILE_NAME_MARKERS = {
    ORGANIZATION: "hospitalInformation",
    PRACTITIONER: "practitionerInformation",
}
JSON_SUFFIX, LINES_SUFFIX = ".json", ".lines.json"

IS_JSON_FILE = f"endswith(file_name, '{JSON_SUFFIX}')"
_STAGE_CONDITIONS = {
    stage.name: f"contains(file_name, '{marker}')"
    for stage, marker in FILE_NAME_MARKERS.items()
}
FILE_STAGE_EXPR = (
    f"IF({IS_JSON_FILE}, {case_when_label(_STAGE_CONDITIONS, PATIENT.name)}, NULL)"
)


def stage_folders(root: str) -> dict[Stage, str]:
    """Return the default layout: one folder per stage under `root`."""
    return {stage: f"{root}/{stage.name}" for stage in STAGES}


def raw_rows(tables: Tables) -> DataFrame:
    """Union the three raw tables, adding stage_name and renaming each id column to raw_id."""
    return union_by_name(
        tables.read(stage.table)
        .withColumnRenamed(stage.id_column, "raw_id")
        .selectExpr(f"'{stage.name}' AS stage_name", "*")
        for stage in STAGES
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each file_name with the content of its earliest delivery."""
    return summarize(deliveries, ["file_name"], content="min_by(content, arrived_at)")


def _stage_folder_expr(spark: SparkSession, folders: Mapping[Stage, str]) -> str:
    return case_when_label(
        {
            Folder(spark, path).uri: f"{FILE_STAGE_EXPR} = '{stage.name}'"
            for stage, path in folders.items()
        }
    )


def copy_to_stages(
    spark: SparkSession, export_folder: str, folders: Mapping[Stage, str]
) -> int:
    """Copy the JSON files under `export_folder` to their stages, and return the number of new files."""
    return copy_files(
        list_routed_files(spark, [export_folder]).files,
        _stage_folder_expr(spark, folders),
    )


def put_files(deliveries: DataFrame, folders: Mapping[Stage, str]) -> int:
    """Upload rows of (file_name, content, arrived_at) to their stages, and return the number of new files.

    Only JSON files are uploaded. For duplicate file names, the earliest delivery is kept.
    """
    folder_expr = f"{_stage_folder_expr(deliveries.sparkSession, folders)} AS folder"
    return write_files(
        deduplicate_deliveries(deliveries.where(IS_JSON_FILE)).selectExpr(
            "*", folder_expr
        )
    )


def import_export(export: Tables, warehouse: Warehouse) -> dict[Stage, str]:
    """Seed the warehouse from an export: copy its tables, and upload its `stage_files` to the stages.

    Returns the stage folders. Tables and files that already exist in the warehouse are not overwritten.
    """
    clone_tables(export, warehouse, *RAW_TABLES, "load_manifest")
    folders = stage_folders(f"{warehouse.root}/stages")
    put_files(export.read("stage_files"), folders)
    return folders


class FileListing(NamedTuple):
    """A file `source` and its JSON `files`, as returned by `LandedFiles.listing` plus a stage_name column."""

    source: LandedFiles
    files: DataFrame


def _build_listing(source: LandedFiles, stage_expr: str) -> FileListing:
    """List JSON files, keeping the earliest per stage and file name. Empty files have the lowest priority."""
    files = (
        source.listing()
        .where(IS_JSON_FILE)
        .selectExpr("*", f"{stage_expr} AS stage_name")
    )
    return FileListing(
        source,
        get_last_per_key(
            files, ["stage_name", "file_name"], ["-unix_micros(modified_at)", "path"]
        ),
    )


def list_routed_files(spark: SparkSession, paths: Iterable[str]) -> FileListing:
    """List the JSON files at or under `paths`, assigning stages by file name."""
    return _build_listing(LandedFiles(spark, paths), FILE_STAGE_EXPR)


def list_stage_files(spark: SparkSession, folders: Mapping[Stage, str]) -> FileListing:
    """List the JSON files in the stage folders, assigning stages by folder. Missing folders are skipped."""
    folder_by_stage = {stage: Folder(spark, path) for stage, path in folders.items()}
    conditions = {
        stage.name: f"startswith(path, {quoted(f'{folder.uri}/')})"
        for stage, folder in folder_by_stage.items()
    }
    existing_uris = {
        folder.uri for folder in folder_by_stage.values() if folder.exists()
    }
    return _build_listing(
        LandedFiles(spark, sorted(existing_uris)), case_when_label(conditions)
    )


def routing_report(deliveries: DataFrame, raw: DataFrame) -> DataFrame:
    """Report the stage, first delivery, duplicate deliveries and load disposition for each file name."""
    file_stats = summarize(
        deliveries.selectExpr(
            "*", "octet_length(content) AS size", "sha2(content, 256) AS digest"
        ),
        ["file_name"],
        stage_name=FILE_STAGE_EXPR,
        arrived_at="min(arrived_at)",
        size_bytes="bigint(min_by(size, arrived_at))",
        delivery_count="count(*)",
        content_differs="min(digest) <> max(digest)",
    )
    loaded_files = raw.selectExpr(
        "source_filename AS file_name", "stage_name", "true AS is_loaded"
    ).distinct()
    disposition_expr = case_when_label(
        {"ignored": "stage_name IS NULL", "already_loaded": "is_loaded"}, "new"
    )
    return file_stats.join(
        loaded_files, ["file_name", "stage_name"], "left"
    ).selectExpr(*file_stats.columns, f"{disposition_expr} AS disposition")
