"""Streaming aggregations over bundles. Tasks pre-aggregate, so a hot key takes a single state row."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from wardhouse.functions.sql import coalesce_none_label
from wardhouse.measures import cms122
from wardhouse.operators.frames import summarize
from wardhouse.quality import gates
from wardhouse.sources.warehouse import Warehouse
from wardhouse.staging import ENCOUNTER, flatten, select_resources, subjects
from wardhouse.streaming.job import StatefulAggregationJob
from wardhouse.terminology.value_sets import Terminology


class CurrentBundles(StatefulAggregationJob):
    """Track each patient's latest bundle. A late-arriving older bundle is counted but does not replace it."""

    name = "current_bundles"
    keys = ("patient_id",)

    def transform(self, source: DataFrame) -> DataFrame:
        latest_expr = (
            "max(struct(datetime_loaded, raw_bundle_id, load_id, source_filename))"
        )
        return summarize(
            subjects(source).withColumnRenamed("subject_id", "patient_id"),
            self.keys,
            raw_bundle_id=f"{latest_expr}.raw_bundle_id",
            load_id=f"{latest_expr}.load_id",
            source_filename=f"{latest_expr}.source_filename",
            loaded_at=f"{latest_expr}.datetime_loaded",
            bundles_seen="count(*)",
            first_loaded_at="min(datetime_loaded)",
        )


class LatestHba1c(StatefulAggregationJob):
    """Track each patient's latest HbA1c value and first poor-control timestamp in non-superseded bundles."""

    name = "latest_hba1c"
    keys = ("patient_id",)

    def __init__(self, warehouse: Warehouse, terminology: Terminology):
        super().__init__(warehouse)
        self.terminology = terminology

    def transform(self, source: DataFrame) -> DataFrame:
        columns = (
            "patient_id",
            "status",
            "effective_datetime",
            "value_quantity",
            *cms122.RESULT_INPUT.code_columns,
        )
        model = self.terminology.narrow(cms122.RESULT_INPUT.only(*columns))
        hba1c_results = cms122.filter_final_hba1c(
            flatten(source.where("NOT is_superseded"), model), self.terminology
        )
        latest_expr = "max(struct(effective_datetime, value_quantity))"
        threshold = cms122.POOR_CONTROL_THRESHOLD
        return summarize(
            hba1c_results.where(
                "patient_id <> '' AND effective_datetime IS NOT NULL AND value_quantity IS NOT NULL"
            ),
            self.keys,
            hba1c_date=f"{latest_expr}.effective_datetime",
            hba1c_value=f"{latest_expr}.value_quantity",
            is_poor_control=f"{latest_expr}.value_quantity > {threshold}",
            first_poor_at=f"min(IF(value_quantity > {threshold}, effective_datetime, NULL))",
        )


def _deduplicate_locally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle.

    Streaming dropDuplicates does not pre-aggregate, so it would send all duplicates of a row to one task.
    """
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


class DailyEncounters(StatefulAggregationJob):
    """Count encounters per day, facility and class. Deduplication state never expires, so a resent encounter counts once."""

    name = "daily_encounters"
    keys = ("visit_date", "facility_id", "class_code")

    def transform(self, source: DataFrame) -> DataFrame:
        columns = (
            "encounter_id",
            "encounter_start_local_date",
            "service_provider_id",
            "encounter_class_code",
        )
        encounters = flatten(
            source, ENCOUNTER.only(*columns, repeats_matter=False)
        ).selectExpr(
            "encounter_id",
            "encounter_start_local_date AS visit_date",
            f"{coalesce_none_label('service_provider_id')} AS facility_id",
            f"{coalesce_none_label('encounter_class_code')} AS class_code",
        )
        deduplicated = (
            encounters.dropna()
            .mapInArrow(_deduplicate_locally, encounters.schema)
            .dropDuplicates()
        )
        return summarize(deduplicated, self.keys, encounter_count="count(*)")


class LoadQuality(StatefulAggregationJob):
    """Aggregate the row-level checks of both quality gates per load as bundles arrive."""

    name = "load_quality"
    keys = ("load_id",)

    def transform(self, source: DataFrame) -> DataFrame:
        model = gates.STAGING_INPUT
        entries = select_resources(
            source,
            "load_id",
            "entry_index",
            f"{model.accepts()} AS observed",
            *model.select_list(),
            keep_empty=True,
        )
        return summarize(
            entries,
            self.keys,
            bundle_count="count_if(entry_index IS NULL OR entry_index = 0)",
            empty_bundles="count_if(entry_index IS NULL)",
            observation_count="count_if(observed)",
            null_patient_count="count_if(observed AND patient_id IS NULL)",
            implausible_count=f"count_if(observed AND {gates.IS_IMPLAUSIBLE_HBA1C})",
        ).selectExpr(
            "*", "empty_bundles + null_patient_count + implausible_count = 0 AS passed"
        )
