"""Jobs over all resource types, staged or not: resource counts, a partitioned store and reference resolution."""

from pyspark.sql import DataFrame

from wardhouse.functions import fhir
from wardhouse.functions.sql import in_list
from wardhouse.operators.frames import summarize
from wardhouse.operators.skew import skew_aware_join
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Warehouse
from wardhouse.staging import MODELS, select_resources, whole_resources


def count_resources_by_type(bundles: DataFrame) -> DataFrame:
    """Count resources, bundles, and non-superseded resources and their distinct IDs per resource type."""
    return summarize(
        select_resources(
            bundles, "resource_type", "resource_id", "raw_bundle_id", "is_superseded"
        ),
        ["resource_type"],
        resource_count="count(*)",
        bundle_count="count(DISTINCT raw_bundle_id)",
        live_resource_count="count_if(NOT is_superseded)",
        live_distinct_ids="count(DISTINCT IF(is_superseded, NULL, resource_id))",
    )


def write_resource_store(bundles: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite `resource_store` with every resource as a VARIANT plus its lineage, partitioned by type.

    Filter on the partition column `type_folder` to read a single type. It equals resource_type,
    except that missing or malformed FHIR type names go to the `other` partition.
    """
    patient_id_expr = f"coalesce({fhir.uuid_reference_id('whole.subject', fhir.ROW_SCOPE)}, {fhir.uuid_reference_id('whole.patient', fhir.ROW_SCOPE)})"
    resources = whole_resources(bundles).selectExpr(
        "raw_bundle_id",
        "entry_index",
        "resource_type",
        "resource_id",
        f"IF(resource_type = 'Patient', resource_id, {patient_id_expr}) AS patient_id",
        "is_superseded",
        "source_filename",
        "loaded_at",
        "load_id",
        "source_system",
        "whole AS resource",
        r"IF(resource_type RLIKE r'^[A-Z][A-Za-z]{1,63}\z', resource_type, 'other') AS type_folder",
    )
    return warehouse.replace("resource_store", resources, partition_by="type_folder")


def resolve_patient_references(bundles: DataFrame) -> DataFrame:
    """Return each clinical resource's subject reference format, patient ID and whether that patient exists."""
    is_staged = in_list("resource_type", (model.resource_type for model in MODELS))
    resources = select_resources(
        bundles, "*", f"{fhir.text('subject.reference')} AS reference", where=is_staged
    )
    references = materialize(
        resources.selectExpr(
            "raw_bundle_id",
            "entry_index",
            "resource_type",
            f"{fhir.reference_form('reference')} AS reference_form",
            f"IF(resource_type = 'Patient', resource_id, {fhir.patient_reference_id('reference')}) AS patient_id",
        )
    )
    patients = (
        references.where("resource_type = 'Patient'")
        .selectExpr("patient_id", "true AS resolved")
        .distinct()
    )
    return skew_aware_join(
        references.where("resource_type <> 'Patient'"), patients, ["patient_id"]
    ).fillna({"resolved": False})
