"""Shared input staging for the clinical reports."""

from pyspark.sql import SparkSession

from wardhouse.sources.tables import open_tables
from wardhouse.staging import Model, Staged, live_bundles, stage
from wardhouse.terminology.value_sets import Terminology


def load_staged_inputs(
    spark: SparkSession, data_dir: str, *models: Model
) -> tuple[Staged, Terminology]:
    """Stage the given models from the non-superseded bundles in `data_dir` and return them with the terminology."""
    tables = open_tables(spark, data_dir)
    terminology = Terminology.of(tables)
    return stage(live_bundles(tables), *map(terminology.narrow, models)), terminology
