"""Value set coverage of the clinical codes in the staged data."""

from pyspark.sql import DataFrame

from wardhouse.functions.sql import case_when_label, coalesce_none_label, quoted
from wardhouse.operators.frames import union_by_name, summarize
from wardhouse.operators.skew import skew_aware_join
from wardhouse.staging import CLINICAL_MODELS, Staged
from wardhouse.terminology.value_sets import Terminology

INPUT_MODELS = tuple(
    model.only("patient_id", *model.code_columns) for model in CLINICAL_MODELS
)


def coded_rows(staged: Staged) -> DataFrame:
    """Return (model, code, code_system, patient_id) for each staged row with a code. Empty patient IDs become null."""
    return union_by_name(
        df.selectExpr(
            f"'{model.name}' AS model",
            f"{model.code_columns[0]} AS code",
            f"{model.code_columns[1]} AS code_system",
            "nullif(patient_id, '') AS patient_id",
        ).where("code IS NOT NULL")
        for model, df in staged.items()
    )


def compute_value_set_coverage(staged: Staged, terminology: Terminology) -> DataFrame:
    """Count matching staged rows and distinct patients per value set and model, including zero counts."""
    matches = skew_aware_join(
        coded_rows(staged), terminology.members(), ["code_system", "code"], "inner"
    )
    counts = summarize(
        matches,
        ["value_set_oid", "model"],
        row_count="count(*)",
        patient_count="count(DISTINCT patient_id)",
    )
    explode_models_expr = (
        f"explode(array({', '.join(quoted(model.name) for model in staged)})) AS model"
    )
    value_set_names = summarize(
        terminology.value_sets, ["value_set_oid"], value_set_name="min(value_set_name)"
    )
    return (
        value_set_names.selectExpr("*", explode_models_expr)
        .join(counts, ["value_set_oid", "model"], "left")
        .fillna(0)
    )


def unmapped(staged: Staged, terminology: Terminology) -> DataFrame:
    """Return the staged codes that match no value set, with the reason and their row and patient counts."""
    code_counts = summarize(
        coded_rows(staged),
        ["model", "code_system", "code"],
        row_count="count(*)",
        patient_count="count(DISTINCT patient_id)",
    )
    known_systems = terminology.crosswalk.selectExpr(
        "fhir_uri AS code_system", "true AS known_system"
    ).distinct()
    known_codes = terminology.value_sets.selectExpr(
        "code", "true AS known_code"
    ).distinct()
    reason_expr = case_when_label(
        {"unknown_system": "known_system IS NULL", "other_system": "known_code"},
        "unknown_code",
    )
    return (
        code_counts.join(terminology.members(), ["code_system", "code"], "left_anti")
        .join(known_systems, "code_system", "left")
        .join(known_codes, "code", "left")
        .selectExpr(
            "model",
            f"{coalesce_none_label('code_system')} AS code_system",
            "code",
            f"{reason_expr} AS reason",
            "row_count",
            "patient_count",
        )
    )
