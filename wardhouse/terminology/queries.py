"""Terminology jobs on the tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.charts import load_staged_inputs
from wardhouse.sources.tables import open_tables, open_target_warehouse
from wardhouse.terminology import coverage, releases


def load_terminology(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the value sets and the crosswalk with the incoming release, and return its records."""
    release = releases.unpack_release(
        open_tables(spark, data_dir).read("terminology_files")
    )
    return releases.get_value_sets_with_uris(
        releases.install_release(release, open_target_warehouse(spark, target))
    )


def value_set_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes that the incoming release would add to or remove from each value set."""
    tables = open_tables(spark, data_dir)
    new_release = releases.unpack_release(tables.read("terminology_files"))
    return releases.diff_value_set_members(
        tables.read("ref_value_sets"), new_release.value_sets
    )


def value_set_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching rows and patients per value set and clinical record type."""
    return coverage.compute_value_set_coverage(
        *load_staged_inputs(spark, data_dir, *coverage.INPUT_MODELS)
    )


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes in use that match no value set, with the reason for each."""
    return coverage.unmapped(
        *load_staged_inputs(spark, data_dir, *coverage.INPUT_MODELS)
    )
