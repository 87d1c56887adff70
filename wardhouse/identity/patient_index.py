"""Master patient index: assigns one global id to all patient records linked by shared identifiers."""

from pyspark.sql import DataFrame

from wardhouse.functions import fhir
from wardhouse.functions.sql import in_list
from wardhouse.measures import cms122
from wardhouse.measures.period import Period
from wardhouse.operators.components import connected_components
from wardhouse.operators.frames import summarize
from wardhouse.operators.skew import skew_aware_join
from wardhouse.sources.scratch import materialize
from wardhouse.staging import Model

# Placeholders that source systems send for a missing identifier. They are excluded from linkage.
PLACEHOLDER_VALUES = ("", "UNKNOWN")

IDENTIFIERS = Model(
    name="patient_identifiers",
    resource_type="Patient",
    columns={
        "patient_id": "resource_id",
        "source_system": "source_system",
        "identifiers": fhir.pick(
            fhir.items("identifier", "system string, value string"),
            f"item.system IS NOT NULL AND NOT {in_list('item.value', PLACEHOLDER_VALUES)}",
        ),
    },
    drop_rules={"no_id": "resource_id IS NULL"},
)


def crosswalk(records_df: DataFrame) -> DataFrame:
    """Map each patient_id to a global id (the minimum linked id), with that person's record and source counts.

    Expects materialized `IDENTIFIERS` rows. Each record is linked only to the minimum patient_id sharing
    an identifier. This gives the same connected components as linking all pairs, with a linear number of edges.
    """
    identifiers_df = records_df.selectExpr("patient_id", "inline(identifiers)")
    id_bounds_df = summarize(
        identifiers_df,
        ["system", "value"],
        least_holder="min(patient_id)",
        greatest_holder="max(patient_id)",
    )
    edges_df = skew_aware_join(
        identifiers_df,
        id_bounds_df.where("least_holder <> greatest_holder"),
        ["system", "value"],
        "inner",
    )
    components_df = connected_components(
        edges_df, "patient_id", "least_holder"
    ).withColumnRenamed("node", "patient_id")
    resolved_df = materialize(
        records_df.select("patient_id", "source_system")
        .distinct()
        .join(components_df, "patient_id", "left")
        .selectExpr(
            "patient_id",
            "coalesce(component, patient_id) AS global_patient_id",
            "source_system",
        )
    )
    persons_df = summarize(
        resolved_df,
        ["global_patient_id"],
        record_count="count(DISTINCT patient_id)",
        source_count="count(DISTINCT source_system)",
    )
    return skew_aware_join(
        resolved_df.drop("source_system"), persons_df, ["global_patient_id"], "inner"
    ).distinct()


def person_outcomes(
    evidence_df: DataFrame, crosswalk_df: DataFrame, period: Period
) -> DataFrame:
    """Evaluate CMS122 per person. A death in any record excludes the person, and age uses the earliest birth date."""
    group_keys = ["global_patient_id", "record_count"]
    records_df = evidence_df.join(crosswalk_df, "patient_id").selectExpr(
        "* EXCEPT (is_diabetic)", "is_diabetic AND is_staged AS is_diabetic"
    )
    merged_df = cms122.merge_evidence(records_df, group_keys).selectExpr(
        "* EXCEPT (is_living_adult)",
        f"{cms122.is_living_adult(period)} AS is_living_adult",
    )
    return cms122.outcomes(merged_df, group_keys).drop("data_absent_reason_code")
