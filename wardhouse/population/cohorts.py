"""Disease registries defined by a value set."""

from pyspark.sql import DataFrame

from wardhouse.marts.star import DIAGNOSIS_INPUT, filter_active_diagnoses
from wardhouse.operators.frames import summarize
from wardhouse.staging import CONDITION, PATIENT, Model, Staged
from wardhouse.terminology.value_sets import Terminology

_PATIENT_IDS = PATIENT.only("patient_id", repeats_matter=False)
SECONDARY_INPUTS = (
    _PATIENT_IDS,
    CONDITION.only("patient_id", "condition_id", "is_active_confirmed", "codings_json"),
)


def get_registry_inputs(oid: str) -> tuple[Model, ...]:
    return _PATIENT_IDS, DIAGNOSIS_INPUT.plus(
        "condition_id", "onset_datetime"
    ).coded_in(oid)


def _with_is_staged(cohort: DataFrame, patients: DataFrame) -> DataFrame:
    staged_ids_df = patients.selectExpr("patient_id", "true AS is_staged").distinct()
    return cohort.join(staged_ids_df, "patient_id", "left").fillna({"is_staged": False})


def build_registry(staged: Staged, terminology: Terminology, oid: str) -> DataFrame:
    """Return patients with an active, confirmed condition in the value set, with their first onset and codes."""
    cohort_df = summarize(
        filter_active_diagnoses(staged[CONDITION], terminology, oid),
        ["patient_id"],
        condition_count="count(DISTINCT condition_id)",
        first_onset="min(onset_datetime)",
        codes="sort_array(collect_set(condition_code))",
    )
    return _with_is_staged(cohort_df, staged[PATIENT])


def find_secondary_coding_patients(
    staged: Staged, terminology: Terminology, oid: str
) -> DataFrame:
    """Return patients that `build_registry` misses because only a secondary coding matches the value set."""
    codings_expr = "try_variant_get(try_parse_json(codings_json), '$', 'array<struct<code string, system string>>')"
    codings_df = (
        staged[CONDITION]
        .where("is_active_confirmed AND patient_id IS NOT NULL")
        .selectExpr(
            "patient_id",
            "condition_id",
            f"posexplode({codings_expr}) AS (place, coding)",
        )
        .select("patient_id", "condition_id", "place", "coding.*")
    )
    matched_df = summarize(
        terminology.keep(codings_df, oid, "code", "system"),
        ["patient_id"],
        condition_count="count(DISTINCT condition_id)",
        codes="sort_array(collect_set(code))",
        first_place="min(place)",
    )
    return _with_is_staged(
        matched_df.where("first_place > 0").drop("first_place"), staged[PATIENT]
    )
