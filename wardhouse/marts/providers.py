"""The directory of organizations and practitioners."""

from pyspark.sql import DataFrame

from wardhouse.functions import fhir
from wardhouse.ingestion.stages import ORGANIZATION, PRACTITIONER, Stage
from wardhouse.operators.frames import summarize
from wardhouse.staging import select_resources

_NAME_EXPRESSIONS = {
    ORGANIZATION: fhir.text("name"),
    PRACTITIONER: f"{fhir.text('name[0].given[0]')} || ' ' || {fhir.text('name[0].family')}",
}


def extract_provider_records(raw_df: DataFrame, stage: Stage) -> DataFrame:
    """Extract all provider resources from the stage's raw rows. Charts reference providers by `identifier`."""
    return select_resources(
        raw_df,
        f"'{stage.name}' AS kind",
        "resource_id AS provider_id",
        f"{fhir.text('identifier[0].value')} AS identifier",
        f"{_NAME_EXPRESSIONS[stage]} AS name",
        f"{fhir.text('address[0].city')} AS city",
        f"{fhir.text('address[0].state')} AS state",
        "loaded_at",
        "is_superseded",
        f"{stage.id_column} AS raw_id",
        "entry_index",
        where=f"resource_type = '{stage.resource_type}'",
    )


def build_provider_directory(raw_df: DataFrame, stage: Stage) -> DataFrame:
    """Return the latest record for each provider, including those in superseded documents.

    A whole document is superseded when any of its providers is resent, so reading only live
    documents would lose the providers whose in_live_document is false.
    """
    return summarize(
        extract_provider_records(raw_df, stage).where("provider_id IS NOT NULL"),
        ["kind", "provider_id"],
        newest="max_by(struct(identifier, name, city, state, loaded_at), struct(loaded_at, raw_id, entry_index))",
        in_live_document="bool_or(NOT is_superseded)",
    ).select("kind", "provider_id", "newest.*", "in_live_document")


def with_provider_name(
    report: DataFrame, providers: DataFrame, join_key: str, name_column: str
) -> DataFrame:
    """Add `name_column` by matching `join_key` to the provider identifier, using the max name if several match."""
    names = summarize(
        providers, ["identifier"], **{name_column: "max(name)"}
    ).withColumnRenamed("identifier", join_key)
    return report.join(names, join_key, "left")
