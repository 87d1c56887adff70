"""Streaming jobs that keep the CMS122 and CMS111 measure populations up to date as bundles arrive."""

from pyspark.sql import DataFrame

from wardhouse.incremental.measure import MeasureTable
from wardhouse.measures import cms111
from wardhouse.measures.period import DEFAULT_PERIOD, Period
from wardhouse.sources.keyed_table import BucketedTable
from wardhouse.sources.warehouse import Commit, Warehouse
from wardhouse.staging import flatten
from wardhouse.streaming.job import StreamJob, UpsertJob
from wardhouse.terminology.value_sets import Terminology


class Cms122Status(StreamJob):
    """Maintain the diabetes measure per patient, retracting contributions from superseded charts."""

    name = "cms122_status"

    def __init__(
        self,
        warehouse: Warehouse,
        terminology: Terminology,
        period: Period = DEFAULT_PERIOD,
    ):
        super().__init__(warehouse)
        self.measure = MeasureTable(warehouse, terminology, period, self.name)

    def apply(self, commit: Commit, batch: DataFrame, batch_id: int) -> None:
        self.measure.merge_into(commit, batch)

    def result(self) -> DataFrame:
        return self.measure.read()

    def compact(self) -> None:
        self.measure.compact()


def _time_bucket(timestamp_column: str) -> str:
    """Return a SQL expression for a timestamp's bucket index, with buckets as wide as the admission window."""
    return f"floor(unix_seconds({timestamp_column}) / {cms111.ADMISSION_WITHIN_HOURS * 3600})"


class EdAdmissions(UpsertJob):
    """Match ED visits in non-superseded bundles to the subsequent inpatient stay, regardless of arrival order.

    A stream-stream join would pair all of a patient's visits and stays in one task. Instead, both
    are stored in a narrow table bucketed by day, and each batch reads and rematches only the days
    its encounters affect.
    """

    name = "ed_admissions"
    keys = ("patient_id", "ed_encounter_id", "ed_departure")
    output_mode = "append"

    def __init__(self, warehouse: Warehouse, terminology: Terminology):
        super().__init__(warehouse)
        self.terminology = terminology
        self._encounters = BucketedTable(
            warehouse, f"{self.name}_encounters", ["span", "patient_id"]
        )

    def transform(self, source: DataFrame) -> DataFrame:
        encounters = flatten(source.where("NOT is_superseded"), cms111.INPUT).where(
            "patient_id <> ''"
        )
        return (
            cms111.with_emergency_flags(encounters, self.terminology)
            .where("is_ed_visit OR is_inpatient_encounter")
            .select(
                "patient_id",
                "encounter_id",
                "encounter_start",
                "encounter_end",
                "is_ed_visit",
                "is_inpatient_encounter",
            )
        )

    def apply(self, commit: Commit, batch: DataFrame, batch_id: int) -> None:
        # ED visits are bucketed by departure time. A stay can match visits in its own bucket or the previous one.
        end_bucket = _time_bucket("encounter_end")
        start_bucket = _time_bucket("encounter_start")
        stack_expr = f"""stack(3,
            IF(is_ed_visit AND encounter_id IS NOT NULL, {end_bucket}, NULL), false,
            IF(is_inpatient_encounter, {start_bucket}, NULL), true,
            IF(is_inpatient_encounter, {start_bucket} - 1, NULL), true
        ) AS (span, is_inpatient_encounter)"""
        bucketed = batch.selectExpr(
            "* EXCEPT (is_ed_visit, is_inpatient_encounter)", stack_expr
        ).where("span IS NOT NULL")
        candidates = self._encounters.append(commit, bucketed.distinct())
        if self._encounters.exists():
            candidates = candidates.unionByName(self._encounters.matching(candidates))
        ed_visits = candidates.where("NOT is_inpatient_encounter").selectExpr(
            "patient_id",
            "encounter_id AS ed_encounter_id",
            "encounter_end AS ed_departure",
        )
        matched = cms111.with_admission(ed_visits.distinct(), candidates)
        wait_seconds_expr = "(unix_micros(admission_start) - unix_micros(ed_departure)) DIV 1000000 AS wait_seconds"
        admitted = matched.where("admission_start IS NOT NULL")
        self.table.merge(
            commit,
            admitted.selectExpr(*self.keys, "admission_start", wait_seconds_expr),
        )

    def compact(self) -> None:
        super().compact()
        self._encounters.compact()
