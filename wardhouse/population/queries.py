"""Population health reports over the live bundles in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.charts import load_staged_inputs
from wardhouse.measures import cms111
from wardhouse.measures.period import DEFAULT_PERIOD, Period
from wardhouse.population import care, cohorts, episodes, sketches
from wardhouse.sources.tables import open_tables
from wardhouse.staging import ENCOUNTER, flatten, live_bundles, stage
from wardhouse.terminology.value_sets import DIABETES


def diabetic_cohort(
    spark: SparkSession, data_dir: str, oid: str = DIABETES
) -> DataFrame:
    """Return the registry of patients with an active, confirmed condition in the value set (diabetes by default)."""
    return cohorts.build_registry(
        *load_staged_inputs(spark, data_dir, *cohorts.get_registry_inputs(oid)), oid
    )


def secondary_coding_cohort(
    spark: SparkSession, data_dir: str, oid: str = DIABETES
) -> DataFrame:
    """Return the patients the registry misses because it reads only a condition's first coding."""
    return cohorts.find_secondary_coding_patients(
        *load_staged_inputs(spark, data_dir, *cohorts.SECONDARY_INPUTS), oid
    )


def diabetes_care_gaps(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """List patients with poor or unknown HbA1c control for outreach, with contact details and most recent care."""
    return care.find_care_gaps(
        *load_staged_inputs(spark, data_dir, *care.CARE_GAP_INPUTS), period
    )


def patient_summary(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return one row per patient summarizing encounters, observations, conditions and prescriptions."""
    return care.summary(
        *load_staged_inputs(spark, data_dir, *care.SUMMARY_INPUTS), period
    )


def hba1c_around_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's HbA1c before and after their first glucose-lowering prescription."""
    return care.compute_treatment_response(
        *load_staged_inputs(spark, data_dir, *care.TREATMENT_INPUTS)
    )


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hospital encounters into episodes and flag 30-day readmissions."""
    return episodes.build_episodes(
        flatten(live_bundles(open_tables(spark, data_dir)), episodes.INPUT)
    )


def approx_ed_time_quantiles(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate the p50, p90 and p95 durations of all emergency visits, overall and per facility."""
    staged, terminology = load_staged_inputs(spark, data_dir, cms111.INPUT)
    return sketches.estimate_ed_time_quantiles(
        cms111.emergency_visits(staged[ENCOUNTER], terminology, period)
    )


def approx_lab_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the value distribution of each numeric observation code to help detect implausible data."""
    return sketches.estimate_lab_quantiles(
        flatten(live_bundles(open_tables(spark, data_dir)), sketches.LAB_INPUT)
    )


def approx_patients_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct patient count per diagnosis, test or drug code for quick cohort sizing."""
    return sketches.estimate_patients_per_code(
        stage(live_bundles(open_tables(spark, data_dir)), *sketches.CODE_INPUTS)
    )
