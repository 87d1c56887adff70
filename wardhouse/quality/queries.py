"""Data quality reports on the tables in `data_dir`. Reports return their results even when checks fail."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardhouse.ingestion.stages import ORGANIZATION, PRACTITIONER, raw_rows
from wardhouse.marts.providers import extract_provider_records
from wardhouse.quality import audits, conformance, declared, gates
from wardhouse.quality.checks import Check, run_checks
from wardhouse.sources.tables import open_tables, read_optional_table
from wardhouse.staging import MODELS, flatten, live_bundles, stage


def raw_checkpoint(
    spark: SparkSession,
    data_dir: str,
    row_bounds: tuple[int, int] = gates.RAW_ROW_BOUNDS,
) -> DataFrame:
    """Run the raw gate's four checks on all patient bundles. Use `gates.enforce_gate` to raise on failure."""
    return gates.check_raw(open_tables(spark, data_dir).read("raw_bundles"), row_bounds)


def empty_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the empty bundles counted by the raw gate, so their senders can be notified."""
    return gates.find_empty_bundles(open_tables(spark, data_dir).read("raw_bundles"))


def staging_checkpoint(
    spark: SparkSession,
    data_dir: str,
    row_bounds: tuple[int, int] = gates.OBSERVATION_ROW_BOUNDS,
) -> DataFrame:
    """Run the staging gate's three checks on the live observations. Use `gates.enforce_gate` to raise on failure."""
    return gates.check_staging(
        flatten(live_bundles(open_tables(spark, data_dir)), gates.STAGING_INPUT),
        row_bounds,
    )


def staging_tests(
    spark: SparkSession,
    data_dir: str,
    checks: Sequence[Check] = declared.STAGING_CHECKS,
) -> DataFrame:
    """Run the declared checks on the staging models. Use `checks.raise_on_errors` to raise on failure."""
    targets = [
        target.split(".")
        for check in checks
        for target in (check.target, check.parent)
        if target
    ]
    inputs = [
        model.only(column)
        for model in MODELS
        for name, column in targets
        if name == model.name
    ]
    return run_checks(
        stage(live_bundles(open_tables(spark, data_dir)), *inputs).by_name(), checks
    )


def value_set_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value set names and OIDs that do not map one-to-one."""
    return declared.find_value_set_conflicts(
        open_tables(spark, data_dir).read("ref_value_sets")
    )


def duplicate_resource_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs that fail uniqueness checks, with their source files and load times."""
    return audits.find_duplicate_ids(
        stage(live_bundles(open_tables(spark, data_dir)), *audits.DUPLICATE_INPUTS)
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged references to patients, encounters, facilities or practitioners that do not exist."""
    tables = open_tables(spark, data_dir)
    providers = (
        extract_provider_records(tables.read(kind.table), kind)
        for kind in (ORGANIZATION, PRACTITIONER)
    )
    return audits.find_orphaned_references(
        stage(live_bundles(tables), *audits.ORPHAN_INPUTS), *providers
    )


def implausible_hba1c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return HbA1c results outside the physiological range, with their source files, for correction."""
    return audits.find_implausible_results(
        flatten(live_bundles(open_tables(spark, data_dir)), audits.IMPLAUSIBLE_INPUT)
    )


def staging_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patients and encounters dropped during staging, with the reason for each."""
    return audits.find_dropped_resources(live_bundles(open_tables(spark, data_dir)))


def unreadable_values(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the dates, times and numbers that staging parses as null. With `strict`, any such value is an error."""
    return audits.unreadable(live_bundles(open_tables(spark, data_dir)), strict)


def profile_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize FHIR R4, QI-Core and any `profile_elements` violations by source system across all three raw tables."""
    tables = open_tables(spark, data_dir)
    return conformance.summarize_violations(
        raw_rows(tables), read_optional_table(tables, "profile_elements")
    )
