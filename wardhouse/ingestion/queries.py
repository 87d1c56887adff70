"""Ingestion jobs on the tables in `data_dir`.

Jobs that modify tables work on a copy in the warehouse at `target`, which defaults to a temporary warehouse.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardhouse.functions.documents import with_entry_count
from wardhouse.functions.sql import in_list
from wardhouse.ingestion import clustering, manifest, stages
from wardhouse.ingestion.drill import run_recovery_drill
from wardhouse.ingestion.loader import Loader
from wardhouse.ingestion.supersession import supersede, supersede_by_load
from wardhouse.sources.tables import clone_tables, open_tables, open_target_warehouse
from wardhouse.sources.warehouse import Warehouse


def _ingest(
    spark: SparkSession, data_dir: str, target: str | None
) -> tuple[Warehouse, str]:
    """Run ingestion once, and return the warehouse and a SQL predicate that selects this run's rows."""
    warehouse = open_target_warehouse(spark, target)
    folders = stages.import_export(open_tables(spark, data_dir), warehouse)
    return warehouse, in_list("load_id", Loader(warehouse).ingest(folders))


def ingest_stages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the new landing files into the three raw tables, and return each stage's manifest row."""
    warehouse, run_filter = _ingest(spark, data_dir, target)
    manifest_rows = warehouse.read("load_manifest").where(run_filter)
    return manifest_rows.select(
        "stage_name",
        "file_count",
        "total_bytes",
        "rows_loaded",
        "rows_rejected",
        "load_status",
    )


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a mid-load failure and restart on a temporary copy to show that no document is lost or duplicated."""
    warehouse = open_target_warehouse(spark)
    return run_recovery_drill(
        spark,
        warehouse.root,
        stages.import_export(open_tables(spark, data_dir), warehouse),
    )


def load_raw_documents(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the new landing files, and return the lineage of each inserted raw row."""
    warehouse, run_filter = _ingest(spark, data_dir, target)
    return with_entry_count(
        stages.raw_rows(warehouse).where(run_filter), "raw_bundle"
    ).select(
        "stage_name",
        "source_filename",
        "file_row_number",
        "entry_count",
        "source_system",
        "is_superseded",
        "raw_id",
        "load_id",
        "datetime_loaded",
    )


def rejected_documents(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the new landing files, and return each quarantined document's source location and reject reason."""
    warehouse, run_filter = _ingest(spark, data_dir, target)
    rejects = warehouse.read("quarantine").where(run_filter)
    return rejects.select(
        "source_filename", "file_row_number", "stage_name", "reason", "size_bytes"
    )


def stage_file_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file name with its stage, and whether it is new, ignored or already loaded."""
    tables = open_tables(spark, data_dir)
    return stages.routing_report(tables.read("stage_files"), stages.raw_rows(tables))


def supersede_bundles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Flag the raw documents superseded by a later load, and return the newly flagged rows."""
    return supersede(
        clone_tables(
            open_tables(spark, data_dir),
            open_target_warehouse(spark, target),
            *stages.RAW_TABLES
        )
    )


def supersede_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the landing files under one load id, and flag existing documents that share a subject with them."""
    warehouse = open_target_warehouse(spark, target)
    load_id = str(uuid4())
    folders = stages.import_export(open_tables(spark, data_dir), warehouse)
    Loader(warehouse).ingest_as(load_id, stages.list_stage_files(spark, folders))
    return supersede_by_load(warehouse, load_id)


def recluster_raw_bundles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rewrite the raw patient table clustered by source file name, and report the new layout."""
    warehouse = clone_tables(
        open_tables(spark, data_dir),
        open_target_warehouse(spark, target),
        stages.PATIENT.table,
    )
    return clustering.layout_report(clustering.recluster(warehouse, stages.PATIENT))


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the manifest with the raw tables to find unfinished loads, unrecorded loads and count mismatches."""
    tables = open_tables(spark, data_dir)
    return manifest.reconcile(tables.read("load_manifest"), stages.raw_rows(tables))


def load_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily operations report: load outcomes, reject rates and error types."""
    return manifest.daily_health(open_tables(spark, data_dir).read("load_manifest"))
