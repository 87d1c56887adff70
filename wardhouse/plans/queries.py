"""End-to-end jobs that read the tables in `data_dir` and write to `target` or a scratch warehouse."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardhouse.charts import load_staged_inputs
from wardhouse.ingestion.loader import Loader
from wardhouse.ingestion.stages import import_export
from wardhouse.ingestion.supersession import supersede
from wardhouse.marts.star import DIAGNOSIS_INPUT
from wardhouse.measures import cms111, cms122
from wardhouse.measures.analysis import MeasureAnalysis
from wardhouse.measures.period import DEFAULT_PERIOD, Period
from wardhouse.plans import build
from wardhouse.plans.checked_build import write_checked_marts
from wardhouse.plans.scheduled import ScheduledRun
from wardhouse.quality import gates
from wardhouse.quality.checks import run_checks
from wardhouse.quality.declared import MART_CHECKS
from wardhouse.session import run_in_parallel
from wardhouse.sources.schemas import create_literal_df
from wardhouse.sources.tables import clone_tables, open_tables, open_target_warehouse
from wardhouse.staging import (
    ENCOUNTER,
    MODELS,
    OBSERVATION,
    PATIENT,
    live_bundles,
    stage,
)
from wardhouse.terminology.value_sets import Terminology


def build_marts(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Run a full refresh of the five staging views and the seven marts, and return the size of each."""
    tables = open_tables(spark, data_dir)
    warehouse = open_target_warehouse(spark, target)
    staged = build.write_staging(live_bundles(tables), warehouse)
    return build.compute_model_sizes(
        build.write_marts(staged, Terminology.of(tables), warehouse, period)
    )


def analysis_from_marts(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Build the marts once, then compute the diabetes measure's six validation reports from the marts alone."""
    tables = open_tables(spark, data_dir)
    warehouse = open_target_warehouse(spark, target)
    build.write_marts(
        build.write_staging(live_bundles(tables), warehouse),
        Terminology.of(tables),
        warehouse,
        period,
    )
    return MeasureAnalysis.of_marts(warehouse, period).all_metrics()


def build_with_tests(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Build and test the models in two modes, each in a subfolder of `target`: 'strict' skips models
    downstream of a failure, while 'report' builds everything. Return each model's outcome per mode.
    """
    staged, terminology = load_staged_inputs(spark, data_dir, *MODELS)
    staged.store_collapsed()

    def run_build(mode: str) -> list[tuple]:
        warehouse = open_target_warehouse(spark, target and f"{target}/{mode}")
        report = write_checked_marts(
            staged, terminology, warehouse, period, strict=mode == "strict"
        )
        return [(mode, *outcome) for outcome in report.outcomes]

    strict_rows, report_rows = run_in_parallel(spark, run_build, ["strict", "report"])
    counts_schema = (
        "row_count bigint, failed_error_checks bigint, failed_warn_checks bigint"
    )
    return create_literal_df(
        spark,
        strict_rows + report_rows,
        f"mode string, model string, status string, {counts_schema}",
    )


def mart_tests(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build the marts from the live bundles with only the required columns, and run their declared checks.

    Pass the result to `checks.raise_on_errors` to raise on failed checks.
    """
    key_inputs = [model.only(model.id_column, "patient_id") for model in MODELS]
    staged, terminology = load_staged_inputs(
        spark, data_dir, *key_inputs, *cms122.INPUTS, cms111.INPUT
    )
    return run_checks(
        build.write_marts(staged, terminology, open_target_warehouse(spark), period),
        MART_CHECKS,
    )


def files_to_cms122(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Ingest the landing files, supersede older charts, and return the refreshed diabetes measure."""
    tables = open_tables(spark, data_dir)
    warehouse = open_target_warehouse(spark, target)
    Loader(warehouse).ingest(import_export(tables, warehouse))
    supersede(warehouse)
    staged = stage(
        live_bundles(warehouse), PATIENT, DIAGNOSIS_INPUT, ENCOUNTER, OBSERVATION
    )
    required_marts = (
        "dim_patient",
        "fact_encounter",
        "fact_observation",
        "cms122_measure",
    )
    return build.write_marts(
        staged, Terminology.of(tables), warehouse, period, required_marts
    )["cms122_measure"]


def scheduled_run(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    period: Period = DEFAULT_PERIOD,
    raw_row_bounds: tuple[int, int] = gates.RAW_ROW_BOUNDS,
    observation_row_bounds: tuple[int, int] = gates.OBSERVATION_ROW_BOUNDS,
    target: str | None = None,
) -> DataFrame:
    """Run all steps from landing files to marts, resuming past failed quality gates, and return the run log."""
    tables = open_tables(spark, data_dir)
    warehouse = clone_tables(
        tables,
        open_target_warehouse(spark, target),
        "ref_value_sets",
        "ref_code_system_map",
    )
    folders = import_export(tables, warehouse)
    run_id = run_id or str(uuid4())
    run = ScheduledRun(
        Loader(warehouse),
        folders,
        run_id,
        period,
        raw_row_bounds,
        observation_row_bounds,
    )
    run.finish_despite_gates()
    return run.log().select("attempt", "step_number", "step", "status", "amount")
