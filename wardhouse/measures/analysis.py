"""Six validation reports for the diabetes measure, computed from built marts or staged bundles."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.measures import cms122, distribution, reports
from wardhouse.measures.period import Period
from wardhouse.operators.frames import union_by_name, summarize
from wardhouse.sources.scratch import materialize
from wardhouse.sources.tables import Tables
from wardhouse.sources.warehouse import Warehouse
from wardhouse.staging import ENCOUNTER, OBSERVATION, PATIENT
from wardhouse.staging.observation import LAB_SYSTEM, is_hba1c
from wardhouse.terminology.value_sets import Terminology

MEASURE_MART = "cms122_measure"
# The measure's upstream marts, keyed by the staging model that each replaces.
PARENT_MARTS = {
    PATIENT: "dim_patient",
    ENCOUNTER: "fact_encounter",
    OBSERVATION: "fact_observation",
}


def with_period_metadata(measure: DataFrame, period: Period) -> DataFrame:
    """Record the period in the measure's schema metadata, marking it as built with its parent marts."""
    return measure.withMetadata(
        "patient_id", {"period": [period.start.isoformat(), period.end.isoformat()]}
    )


def get_built_period(tables: Tables) -> Period | None:
    """Return the period that the measure and its parent marts were built for, or None if not built."""
    if not isinstance(tables, Warehouse) or MEASURE_MART not in tables.tables():
        return None
    period_bounds = (
        tables.read(MEASURE_MART).schema["patient_id"].metadata.get("period")
    )
    return period_bounds and Period(*map(date.fromisoformat, period_bounds))


@dataclass(frozen=True)
class MeasureAnalysis:
    """Reports on a `measure` table and its source `records`. Only staged records require `terminology`."""

    records: cms122.Records
    measure: DataFrame
    period: Period
    terminology: Terminology | None = None

    @classmethod
    def of_marts(
        cls, warehouse: Tables, period: Period, lab_system: str = LAB_SYSTEM
    ) -> Self:
        """Create an analysis that reads only the stored dimension, two fact tables and the measure table."""
        if get_built_period(warehouse) != period:
            raise LookupError(f"the marts have not been built for {period}")
        records = {model: warehouse.read(mart) for model, mart in PARENT_MARTS.items()}
        hba1c_flag = F.expr(is_hba1c(*OBSERVATION.code_columns, lab_system))
        records[OBSERVATION] = records[OBSERVATION].withColumn("is_hba1c", hba1c_flag)
        return cls(records, warehouse.read(MEASURE_MART), period)

    def rate(self) -> DataFrame:
        return reports.rate(self.measure)

    def funnel(self) -> DataFrame:
        eligibility = cms122.evaluate_eligibility(
            self.records, self.terminology, self.period
        )
        return reports.funnel(eligibility, self.measure, self.period)

    def numerator_breakdown(self) -> DataFrame:
        return reports.numerator_breakdown(self.measure)

    def pathway_audit(self) -> DataFrame:
        outcomes = self.measure.select(
            "patient_id", "numerator_reason", "hba1c_value"
        ).distinct()
        return reports.pathway_audit(outcomes, self.records[OBSERVATION], self.period)

    def summary(self) -> DataFrame:
        return distribution.summary(self._latest_values)

    def histogram(self) -> DataFrame:
        return distribution.histogram(self._latest_values)

    def all_metrics(self) -> DataFrame:
        """Return all six reports as (report, item, metric, value) rows, with the audit aggregated by pathway."""
        aggregates = {
            "patients": "count(*)",
            "inconsistent": "count_if(NOT consistent)",
        }
        audit = summarize(self.pathway_audit(), ["pathway"], **aggregates)
        reports_by_name = {
            "cms122_rate": self.rate().withColumn("item", F.lit("all")),
            "cms122_funnel": self.funnel().withColumnRenamed("step_number", "item"),
            "cms122_numerator_breakdown": self.numerator_breakdown().withColumnRenamed(
                "category", "item"
            ),
            "cms122_pathway_audit": audit.withColumnRenamed("pathway", "item"),
            "hba1c_summary": self.summary().withColumn("item", F.lit("all")),
            "hba1c_histogram": self.histogram().withColumnRenamed("bin_index", "item"),
        }
        return union_by_name(
            _unpivot_metrics(report_name, df)
            for report_name, df in reports_by_name.items()
        )

    @cached_property
    def _latest_values(self) -> DataFrame:
        return materialize(
            distribution.get_latest_hba1c_values(
                self.measure, self.records[OBSERVATION], self.period
            )
        )


def _unpivot_metrics(report_name: str, df: DataFrame) -> DataFrame:
    metric_columns = [
        name for name, dtype in df.dtypes if name != "item" and dtype != "string"
    ]
    metrics = df.selectExpr(
        f"'{report_name}' AS report",
        "string(item) AS item",
        *(f"double({c}) AS {c}" for c in metric_columns),
    )
    return metrics.unpivot(["report", "item"], metric_columns, "metric", "value")
