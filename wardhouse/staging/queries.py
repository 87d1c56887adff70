"""Staging jobs that read the tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.sources.tables import open_tables, open_target_warehouse
from wardhouse.staging import (
    CONDITION,
    ENCOUNTER,
    MEDICATION_REQUEST,
    PATIENT,
    flatten,
    observation_model,
    raw_layer,
)
from wardhouse.staging.observation import LAB_SYSTEM
from wardhouse.staging.procedure import PROCEDURE
from wardhouse.staging.profile import profile_fields
from wardhouse.staging.resources import live_bundles


def stg_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients from live bundles, with demographics extracted from nested arrays."""
    return flatten(live_bundles(open_tables(spark, data_dir)), PATIENT)


def stg_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished encounters from live bundles, with duration, performer, facility and class flags."""
    return flatten(live_bundles(open_tables(spark, data_dir)), ENCOUNTER)


def stg_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conditions from live bundles, with statuses, code, onset and an active-and-confirmed flag."""
    return flatten(live_bundles(open_tables(spark, data_dir)), CONDITION)


def stg_observation(
    spark: SparkSession, data_dir: str, lab_system: str = LAB_SYSTEM
) -> DataFrame:
    """Return observations from live bundles, with numeric, coded or text results, or a data-absent reason."""
    return flatten(
        live_bundles(open_tables(spark, data_dir)), observation_model(lab_system)
    )


def stg_medication_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prescriptions from live bundles, with drug, prescriber, dosage and dispensing details."""
    return flatten(live_bundles(open_tables(spark, data_dir)), MEDICATION_REQUEST)


def stg_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return procedures from live bundles, with their code and when they were performed."""
    return flatten(live_bundles(open_tables(spark, data_dir)), PROCEDURE)


def resource_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count resources in the raw layer by type, including types that are not staged."""
    return raw_layer.count_resources_by_type(
        open_tables(spark, data_dir).read("raw_bundles")
    )


def resource_store(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one row per resource, partitioned by type so each type can be reprocessed alone, and return a listing."""
    store_df = raw_layer.write_resource_store(
        open_tables(spark, data_dir).read("raw_bundles"),
        open_target_warehouse(spark, target),
    )
    return store_df.drop("load_id", "source_system", "resource", "type_folder")


def resolve_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve patient references in all common formats, not only the UUID format that staging reads."""
    return raw_layer.resolve_patient_references(
        live_bundles(open_tables(spark, data_dir))
    )


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every JSON path in the live resources, with types and counts per source system."""
    return profile_fields(live_bundles(open_tables(spark, data_dir)))
