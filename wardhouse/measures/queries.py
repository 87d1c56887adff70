"""Measure and report queries over the live bundles in `data_dir`, for any measurement period.

If `data_dir` is a warehouse with marts built for the period, the rate, funnel, breakdown, audit,
stratified, summary and histogram queries read those marts instead of the bundles.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardhouse.charts import load_staged_inputs
from wardhouse.ingestion.stages import ORGANIZATION, PRACTITIONER
from wardhouse.marts import providers, star
from wardhouse.measures import (
    backfill,
    cms111,
    cms122,
    distribution,
    published,
    reports,
)
from wardhouse.measures.analysis import MeasureAnalysis, get_built_period
from wardhouse.measures.period import DEFAULT_PERIOD, Period
from wardhouse.quality.gates import PLAUSIBLE_HBA1C_RANGE
from wardhouse.sources.tables import (
    open_tables,
    open_target_warehouse,
    read_optional_table,
)
from wardhouse.staging import (
    CONDITION,
    ENCOUNTER,
    OBSERVATION,
    PATIENT,
    flatten,
    live_bundles,
    stage,
)
from wardhouse.staging.observation import LAB_SYSTEM
from wardhouse.terminology.releases import unpack_release
from wardhouse.terminology.value_sets import Terminology


def _load_analysis(
    spark: SparkSession, data_dir: str, period: Period, lab_system: str | None = None
) -> MeasureAnalysis:
    """Load the analysis, using the period's marts if available. Only HbA1c test reports need `lab_system`."""
    tables = open_tables(spark, data_dir)
    if get_built_period(tables) == period:
        return MeasureAnalysis.of_marts(tables, period, lab_system or LAB_SYSTEM)
    extra_inputs = [reports.get_hba1c_flag_input(lab_system)] if lab_system else []
    staged, terminology = load_staged_inputs(
        spark, data_dir, *cms122.INPUTS, *extra_inputs
    )
    return MeasureAnalysis(
        staged, cms122.measure(staged, terminology, period), period, terminology
    )


def _load_emergency_visits(
    spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    staged, terminology = load_staged_inputs(spark, data_dir, cms111.INPUT)
    return cms111.emergency_visits(staged[ENCOUNTER], terminology, period)


def cms122_measure(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Write the CMS122 table, flagging eligible patients with poor or unknown HbA1c control and the reason."""
    measure = cms122.measure(
        *load_staged_inputs(spark, data_dir, *cms122.INPUTS), period
    )
    return open_target_warehouse(spark, target).replace("cms122_measure", measure)


def cms111_measure(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Write the CMS111 table of admitted patients' ED times, with overall and per-facility medians."""
    staged, terminology = load_staged_inputs(spark, data_dir, cms111.INPUT)
    return open_target_warehouse(spark, target).replace(
        "cms111_measure", cms111.measure(staged[ENCOUNTER], terminology, period)
    )


def cms122_rate(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """The poor-control rate with its components, next to the national benchmark."""
    return _load_analysis(spark, data_dir, period).rate()


def cms122_funnel(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the patient count after each denominator rule, reconciled with the measure's row count."""
    return _load_analysis(spark, data_dir, period).funnel()


def cms122_numerator_breakdown(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Break down the denominator by numerator pathway, with each pathway's percentage."""
    return _load_analysis(spark, data_dir, period).numerator_breakdown()


def cms122_pathway_audit(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    lab_system: str = LAB_SYSTEM,
) -> DataFrame:
    """Check each measure patient's pathway against an independent count of their HbA1c tests."""
    return _load_analysis(spark, data_dir, period, lab_system).pathway_audit()


def cms122_eligibility(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each patient row's denominator eligibility and the rule that excludes it, if any."""
    extra_inputs = (
        PATIENT.only("source_filename"),
        ENCOUNTER.only("patient_id", repeats_matter=True),
    )
    eligibility = cms122.evaluate_eligibility(
        *load_staged_inputs(spark, data_dir, *cms122.EVIDENCE_INPUTS, *extra_inputs),
        period
    )
    return eligibility.select(
        "patient_id", "source_filename", "age", "qualifying_encounters", "outcome"
    )


def cms122_stratified(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the poor-control rate by gender, race, ethnicity and age band, with all subtotals."""
    return reports.compute_stratified_rates(
        _load_analysis(spark, data_dir, period).measure, period
    )


def cms122_by_practitioner(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the poor-control rate per practitioner, attributing each patient to the one they visited most."""
    staged, terminology = load_staged_inputs(
        spark, data_dir, *cms122.EVIDENCE_INPUTS, reports.ATTRIBUTION_INPUT
    )
    practitioners = providers.build_provider_directory(
        open_tables(spark, data_dir).read(PRACTITIONER.table), PRACTITIONER
    )
    outcomes = cms122.compute_patient_outcomes(staged, terminology, period)
    return reports.compute_practitioner_rates(
        outcomes, staged[ENCOUNTER], practitioners, period
    )


def cms122_scenarios(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare the observed rate with scenarios that count revised, preliminary or only plausible results."""
    return reports.compute_scenario_rates(
        *load_staged_inputs(spark, data_dir, *cms122.EVIDENCE_INPUTS), period
    )


def latest_hba1c(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the period's latest final HbA1c result for every tested patient, diabetic or not."""
    tables = open_tables(spark, data_dir)
    return cms122.get_latest_results(
        flatten(live_bundles(tables), cms122.RESULT_INPUT),
        Terminology.of(tables),
        period,
    )


def hba1c_summary(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    lab_system: str = LAB_SYSTEM,
) -> DataFrame:
    """Summarize the denominator patients' latest HbA1c values: count, mean, median, range and share above 9%."""
    return _load_analysis(spark, data_dir, period, lab_system).summary()


def hba1c_histogram(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    lab_system: str = LAB_SYSTEM,
) -> DataFrame:
    """Return a density histogram of the denominator patients' latest HbA1c values."""
    return _load_analysis(spark, data_dir, period, lab_system).histogram()


def hba1c_mixture_fit(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Fit a controlled/poorly controlled mixture model to diabetic patients' latest HbA1c values, where plausible."""
    staged, terminology = load_staged_inputs(
        spark, data_dir, cms122.RESULT_INPUT, star.DIAGNOSIS_INPUT
    )
    diabetic_patients = (
        star.filter_active_diagnoses(staged[CONDITION], terminology)
        .select("patient_id")
        .distinct()
    )
    latest_results = cms122.get_latest_results(
        staged[OBSERVATION], terminology, period
    ).join(diabetic_patients, "patient_id")
    plausible_results = latest_results.where(
        latest_results.hba1c_value.between(*PLAUSIBLE_HBA1C_RANGE)
    )
    return distribution.fit_mixture(
        plausible_results.selectExpr("hba1c_value AS value")
    )


def ed_visits(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the period's ED visits, matched by value set or encounter class, with any subsequent admission."""
    return _load_emergency_visits(spark, data_dir, period).drop("arrival_date")


def cms111_facility_report(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return admitted patients' quarterly and annual ED times per facility, with facility names and ranks."""
    organizations = providers.build_provider_directory(
        open_tables(spark, data_dir).read(ORGANIZATION.table), ORGANIZATION
    )
    return cms111.build_facility_report(
        _load_emergency_visits(spark, data_dir, period), organizations
    )


def measures_by_year(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = (2022, 2023, 2024),
    target: str | None = None,
) -> DataFrame:
    """Backfill both measures for the given years and return the yearly trend."""
    warehouse = open_target_warehouse(spark, target)
    backfill.backfill_years(
        *load_staged_inputs(spark, data_dir, *backfill.INPUTS), warehouse, years
    )
    return backfill.build_yearly_trend(warehouse, years)


def value_set_release_impact(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return patients whose diabetic flag or measure outcome would change under the incoming terminology release."""
    tables = open_tables(spark, data_dir)
    releases = Terminology.of(tables), unpack_release(tables.read("terminology_files"))
    inputs = [
        release.narrow(model)
        for release in releases
        for model in cms122.EVIDENCE_INPUTS
    ]
    return reports.compute_release_impact(
        stage(live_bundles(tables), *inputs), *releases, period
    )


def cql_measure_validation(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return patients whose results differ between the warehouse and the published definitions, with the cause."""
    tables = open_tables(spark, data_dir)
    criteria_sets, decisions = (
        read_optional_table(tables, name)
        for name in ("measure_value_sets", "admit_decisions")
    )
    staged, terminology = load_staged_inputs(spark, data_dir, *published.INPUTS)
    return published.MeasureValidation(
        staged, terminology, criteria_sets, decisions, period
    ).differences()
