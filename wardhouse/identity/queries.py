"""Identity jobs that read from `data_dir`. Output tables go to the `target` warehouse, or a scratch one by default."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.charts import load_staged_inputs
from wardhouse.identity import keys, matching, patient_index
from wardhouse.identity.patient_index import IDENTIFIERS
from wardhouse.measures import cms122
from wardhouse.measures.period import DEFAULT_PERIOD, Period
from wardhouse.sources.tables import open_tables, open_target_warehouse
from wardhouse.staging import live_bundles, stage


def surrogate_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the mapping from each source system's resource ids to stable surrogate keys."""
    key_map_df = keys.build_key_map(open_tables(spark, data_dir).read("raw_bundles"))
    return open_target_warehouse(spark, target).replace("surrogate_keys", key_map_df)


def master_patient_index(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the crosswalk from each live patient id to its global patient id."""
    staged = stage(live_bundles(open_tables(spark, data_dir)), IDENTIFIERS)
    return open_target_warehouse(spark, target).replace(
        "master_patient_index", patient_index.crosswalk(staged[IDENTIFIERS])
    )


def patient_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of likely duplicate patient records by birth date and name, for manual review."""
    return matching.candidate_pairs(
        matching.prepare_match_records(live_bundles(open_tables(spark, data_dir)))
    )


def cms122_by_person(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Evaluate the CMS122 diabetes measure once per person, across all records linked by identity resolution."""
    staged, terminology = load_staged_inputs(
        spark, data_dir, IDENTIFIERS, *cms122.EVIDENCE_INPUTS
    )
    crosswalk_df = patient_index.crosswalk(staged[IDENTIFIERS])
    return patient_index.person_outcomes(
        cms122.evidence(staged, terminology, period), crosswalk_df, period
    )
