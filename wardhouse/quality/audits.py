"""Row-level audits of check and gate failures, dropped resources and unparseable values."""

from pyspark.sql import DataFrame

from wardhouse.functions import fhir
from wardhouse.functions.sql import case_when_label, in_list
from wardhouse.operators.frames import union_by_name, summarize
from wardhouse.quality.gates import IS_IMPLAUSIBLE_HBA1C, PLAUSIBLE_HBA1C_RANGE
from wardhouse.staging import (
    CONDITION,
    ENCOUNTER,
    MEDICATION_REQUEST,
    MODELS,
    OBSERVATION,
    PATIENT,
    Staged,
    select_resources,
)

# Foreign key columns of each model, mapped to the resource type they reference.
REFERENCES = {
    ENCOUNTER: {
        "patient_id": "Patient",
        "service_provider_id": "Organization",
        "practitioner_npi": "Practitioner",
    },
    CONDITION: {"patient_id": "Patient", "encounter_id": "Encounter"},
    OBSERVATION: {"patient_id": "Patient", "encounter_id": "Encounter"},
    MEDICATION_REQUEST: {
        "patient_id": "Patient",
        "encounter_id": "Encounter",
        "requester_npi": "Practitioner",
    },
}

# Date, timestamp and numeric paths that measures and facts depend on, mapped to their staging parser.
TYPED_PATHS = {
    "Patient": {"birthDate": fhir.date, "deceasedDateTime": fhir.instant},
    "Encounter": {"period.start": fhir.instant, "period.end": fhir.instant},
    "Condition": {
        "onsetDateTime": fhir.instant,
        "onsetPeriod.start": fhir.instant,
        "abatementDateTime": fhir.instant,
        "abatementPeriod.start": fhir.instant,
        "recordedDate": fhir.instant,
    },
    "Observation": {
        "effectiveDateTime": fhir.instant,
        "effectivePeriod.start": fhir.instant,
        "issued": fhir.instant,
        "valueQuantity.value": fhir.number,
    },
    "MedicationRequest": {
        "authoredOn": fhir.instant,
        "dispenseRequest.validityPeriod.start": fhir.instant,
        "dispenseRequest.validityPeriod.end": fhir.instant,
        "dispenseRequest.quantity.value": fhir.number,
    },
}

_RESULT_COLUMNS = (
    "observation_id",
    "patient_id",
    "effective_datetime",
    "value_quantity",
    "value_unit",
    "source_filename",
)

DUPLICATE_INPUTS = tuple(
    model.only(model.id_column, "source_filename", "loaded_at") for model in MODELS
)
ORPHAN_INPUTS = (
    PATIENT.only("patient_id", repeats_matter=False),
    ENCOUNTER.only("encounter_id"),
    *(model.only(*columns) for model, columns in REFERENCES.items()),
)
IMPLAUSIBLE_INPUT = OBSERVATION.only(*_RESULT_COLUMNS, "observation_code")


class UnreadableValuesError(ValueError):
    """Raised in strict mode when staging would parse a non-null value as null."""


def find_duplicate_ids(staged: Staged) -> DataFrame:
    """Return IDs duplicated within a model, with row and file counts and first and last load times."""
    ids = union_by_name(
        df.selectExpr(
            f"'{model.name}' AS model",
            f"{model.id_column} AS resource_id",
            "source_filename",
            "loaded_at",
        )
        for model, df in staged.items()
    )
    return summarize(
        ids.where("resource_id IS NOT NULL"),
        ["model", "resource_id"],
        row_count="count(*)",
        file_count="count(DISTINCT source_filename)",
        first_loaded_at="min(loaded_at)",
        last_loaded_at="max(loaded_at)",
    ).where("row_count > 1")


def find_orphaned_references(
    staged: Staged, organizations: DataFrame, practitioners: DataFrame
) -> DataFrame:
    """Return foreign key values that match no staged patient, staged encounter or provider `identifier`.

    References are aggregated by value before the anti join, so a frequent key joins as a single row.
    """
    reference_dfs = []
    for model, columns in REFERENCES.items():
        stack_args = ", ".join(
            f"'{model.name}', '{column}', '{resource_type}', {column}"
            for column, resource_type in columns.items()
        )
        aliases = "model, column_name, kind, missing_value"
        reference_dfs.append(
            staged[model].selectExpr(
                f"stack({len(columns)}, {stack_args}) AS ({aliases})"
            )
        )
    group_keys = ["model", "column_name", "kind", "missing_value"]
    reference_counts = summarize(
        union_by_name(reference_dfs).where("missing_value IS NOT NULL"),
        group_keys,
        row_count="count(*)",
    )
    parent_keys = union_by_name(
        df.selectExpr(f"'{resource_type}' AS kind", f"{column} AS missing_value")
        for resource_type, df, column in (
            ("Patient", staged[PATIENT], "patient_id"),
            ("Encounter", staged[ENCOUNTER], "encounter_id"),
            ("Organization", organizations, "identifier"),
            ("Practitioner", practitioners, "identifier"),
        )
    )
    orphans = reference_counts.join(
        parent_keys.distinct(), ["kind", "missing_value"], "left_anti"
    )
    return orphans.select("model", "column_name", "missing_value", "row_count")


def find_implausible_results(observations: DataFrame) -> DataFrame:
    """Return the out-of-range HbA1c results that fail the staging gate, labeled 'low' or 'high'."""
    side_expr = (
        f"IF(value_quantity < {PLAUSIBLE_HBA1C_RANGE[0]}, 'low', 'high') AS side"
    )
    return observations.where(IS_IMPLAUSIBLE_HBA1C).selectExpr(
        *_RESULT_COLUMNS, side_expr
    )


def find_dropped_resources(bundles: DataFrame) -> DataFrame:
    """Return the resources dropped by staging models, each with its first matching drop rule."""
    when_clauses = " ".join(
        f"WHEN '{m.resource_type}' THEN {case_when_label(m.drop_rules)}"
        for m in MODELS
        if m.drop_rules
    )
    reason_expr = f"CASE resource_type {when_clauses} END"
    id_columns = ("raw_bundle_id", "entry_index", "resource_type", "resource_id")
    return select_resources(
        bundles,
        *id_columns,
        f"{reason_expr} AS reason",
        where=f"{reason_expr} IS NOT NULL",
    )


def unreadable(bundles: DataFrame, strict: bool = False) -> DataFrame:
    """Return the values at `TYPED_PATHS` that are present but parse as null.

    If `strict` is set, any such value raises `UnreadableValuesError` instead.
    """
    when_clauses = []
    for resource_type, parsers in TYPED_PATHS.items():
        struct_exprs = ", ".join(
            f"struct('{path}' AS path, IF({parse(path)} IS NULL, {fhir.text(path)}, NULL) AS raw_value)"
            for path, parse in parsers.items()
        )
        when_clauses.append(f"WHEN '{resource_type}' THEN array({struct_exprs})")
    inline_expr = f"inline(CASE resource_type {' '.join(when_clauses)} END)"
    unreadable_values = (
        select_resources(
            bundles, "*", inline_expr, where=in_list("resource_type", TYPED_PATHS)
        )
        .where("raw_value IS NOT NULL")
        .select(
            "raw_bundle_id",
            "entry_index",
            "path",
            "resource_type",
            "resource_id",
            "raw_value",
        )
    )
    if strict and (example := unreadable_values.first()):
        raise UnreadableValuesError(
            f"bundle {example.raw_bundle_id}, entry {example.entry_index}: "
            f"{example.resource_type}.{example.path} is unreadable"
        )
    return unreadable_values
