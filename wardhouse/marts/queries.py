"""Jobs that build marts from the tables in `data_dir`.

Each job overwrites its table in the warehouse at `target` (a scratch warehouse by default) and returns it.
"""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.charts import load_staged_inputs
from wardhouse.ingestion.stages import ORGANIZATION, PRACTITIONER
from wardhouse.marts import diagnoses, history, providers, star
from wardhouse.operators.frames import union_by_name
from wardhouse.sources.scratch import materialize
from wardhouse.sources.tables import open_tables, open_target_warehouse
from wardhouse.staging import CONDITION, PATIENT, live_bundles, stage


def dim_patient(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the patient dimension, flagging patients with an active, confirmed diabetes diagnosis."""
    staged, terminology = load_staged_inputs(
        spark, data_dir, PATIENT, star.DIAGNOSIS_INPUT
    )
    dimension = star.build_patient_dimension(
        staged[PATIENT], staged[CONDITION], terminology
    )
    return open_target_warehouse(spark, target).replace("dim_patient", dimension)


def _write_fact_table(
    spark: SparkSession, data_dir: str, target: str | None, table: str
) -> DataFrame:
    model = star.FACT_SOURCES[table]
    patient_input = PATIENT.only(
        "patient_id",
        *(
            column
            for column in star.PATIENT_CONTEXT_COLUMNS[model]
            if column in PATIENT.columns
        )
    )
    staged, terminology = load_staged_inputs(
        spark, data_dir, model, patient_input, star.DIAGNOSIS_INPUT
    )
    dimension = materialize(
        star.build_patient_dimension(staged[PATIENT], staged[CONDITION], terminology)
    )
    return open_target_warehouse(spark, target).replace(
        table, star.build_fact_table(staged, model, dimension)
    )


def fact_encounter(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the encounter fact table with patient attributes and age in the year of the encounter."""
    return _write_fact_table(spark, data_dir, target, "fact_encounter")


def fact_condition(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the condition fact table with patient attributes."""
    return _write_fact_table(spark, data_dir, target, "fact_condition")


def fact_observation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the observation fact table with patient attributes."""
    return _write_fact_table(spark, data_dir, target, "fact_observation")


def fact_medication_request(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the medication request fact table with patient attributes."""
    return _write_fact_table(spark, data_dir, target, "fact_medication_request")


def encounter_diagnoses(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the bridge table linking each encounter to all its diagnoses, with role and condition code."""
    staged = stage(live_bundles(open_tables(spark, data_dir)), *diagnoses.INPUTS)
    return open_target_warehouse(spark, target).replace(
        "encounter_diagnoses", diagnoses.build_diagnosis_bridge(staged)
    )


def provider_directory(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the directory of latest organization and practitioner records, flagging providers in a live document."""
    tables = open_tables(spark, data_dir)
    directory = union_by_name(
        providers.build_provider_directory(
            tables.read(provider_stage.table), provider_stage
        )
        for provider_stage in (ORGANIZATION, PRACTITIONER)
    )
    return open_target_warehouse(spark, target).replace("provider_directory", directory)


def patient_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the SCD type 2 history of each patient's name, address and vital status from all their bundles."""
    versions = history.build_patient_history(
        open_tables(spark, data_dir).read("raw_bundles")
    )
    return open_target_warehouse(spark, target).replace("patient_history", versions)


def bundle_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the resources added, removed or changed in each resent chart. Does not write a table."""
    return history.diff_chart_versions(open_tables(spark, data_dir).read("raw_bundles"))
