"""Incremental CMS122 table that handles late-arriving, corrected and retracted patient charts."""

from pyspark.sql import DataFrame

from wardhouse.functions.sql import case_when_label
from wardhouse.incremental.ledger import SUBJECTS, MergeLedger
from wardhouse.measures import cms122
from wardhouse.measures.period import Period
from wardhouse.session import run_in_parallel
from wardhouse.sources.keyed_table import BucketedTable, KeyedTable
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Commit, Warehouse
from wardhouse.staging import Staged, stage
from wardhouse.terminology.value_sets import Terminology

_STATE_COLUMNS = ("numerator_reason", "hba1c_value", "hba1c_date")
_INPUT_MODELS = (
    SUBJECTS,
    *(model.plus("raw_bundle_id") for model in cms122.EVIDENCE_INPUTS),
)


def _diff_states(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    before_df, after_df = (
        df.selectExpr("patient_id", f"struct({', '.join(_STATE_COLUMNS)}) AS {side}")
        for side, df in (("old", old_df), ("new", new_df))
    )
    change_type = case_when_label(
        {"insert": "old IS NULL", "delete": "new IS NULL"}, "update"
    )
    value_exprs = [
        f"{side}.{column} AS {side}_{column}"
        for column in _STATE_COLUMNS
        for side in ("old", "new")
    ]
    changed_df = before_df.join(after_df, "patient_id", "full").where(
        "old IS DISTINCT FROM new"
    )
    return changed_df.selectExpr("patient_id", f"{change_type} AS change", *value_exprs)


class MeasureTable:
    """CMS122 status with one row per eligible patient, computed from merged bundles that are not superseded.

    Evidence is stored as one small row per bundle and patient. A merge parses only the new bundles
    and re-evaluates only the patients with evidence in those bundles or in the ones they supersede.
    Previously merged bundles are skipped. The period and the terminology are fixed for the lifetime
    of the table.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        terminology: Terminology,
        period: Period,
        name: str = "cms122_status",
    ):
        self.warehouse = warehouse
        self._terminology = terminology
        self._period = period
        self._evidence = BucketedTable(warehouse, f"{name}_evidence", ["patient_id"])
        self._mentions = BucketedTable(warehouse, f"{name}_mentions", ["raw_bundle_id"])
        self._rows = KeyedTable(warehouse, name, ["patient_id"])
        self._ledger = MergeLedger(warehouse, name)

    def merge(self, bundles_df: DataFrame) -> DataFrame:
        """Merge bundles, commit the result, and return one row per changed patient with old and new values."""
        with self.warehouse.commit() as commit:
            changes_df = self.merge_into(commit, bundles_df)
        self.compact()
        return changes_df

    def merge_into(self, commit: Commit, bundles_df: DataFrame) -> DataFrame:
        """Merge bundles as part of the caller's commit and return the same changes as `merge`."""
        staged = stage(
            self._ledger.admit(commit, bundles_df),
            *map(self._terminology.narrow, _INPUT_MODELS),
        )
        steps = (
            lambda: self._record_evidence(commit, staged),
            lambda: self._ledger.add(commit, staged[SUBJECTS]),
        )
        evidence_df, superseded_df = run_in_parallel(
            commit.spark, lambda step: step(), steps
        )
        old_df = None
        if self._rows.exists():
            retracted_df = self._mentions.matching(superseded_df)
            affected_ids_df = materialize(
                evidence_df.select("patient_id")
                .union(retracted_df.select("patient_id"))
                .distinct()
            )
            prior_evidence_df = self._ledger.still_counting(
                materialize(self._evidence.matching(affected_ids_df))
            )
            evidence_df = evidence_df.unionByName(prior_evidence_df)
            old_df = self._rows.matching(affected_ids_df)
        live_evidence_df = evidence_df.join(superseded_df, "raw_bundle_id", "left_anti")
        new_df = cms122.outcomes(
            cms122.merge_evidence(live_evidence_df, ["patient_id"])
        )
        changes_df = materialize(
            _diff_states(new_df.limit(0) if old_df is None else old_df, new_df)
        )
        upserts_df = changes_df.where("change <> 'delete'").selectExpr(
            "patient_id",
            "new_numerator_reason IS NOT NULL AS in_numerator",
            *(f"new_{c} AS {c}" for c in _STATE_COLUMNS),
        )
        self._rows.merge(commit, upserts_df, changes_df.where("change = 'delete'"))
        return changes_df

    def _record_evidence(self, commit: Commit, staged: Staged) -> DataFrame:
        group_keys = ["raw_bundle_id", "patient_id"]
        partial_evidence_df = cms122.build_evidence_rows(
            staged, self._terminology, self._period, group_keys
        )
        evidence_df = self._evidence.append(
            commit, cms122.merge_evidence(partial_evidence_df, group_keys)
        )
        self._mentions.append(commit, evidence_df.select(group_keys))
        return evidence_df

    def compact(self) -> None:
        for table in (self._rows, self._ledger, self._evidence, self._mentions):
            table.compact()

    def read(self) -> DataFrame:
        return self._rows.read()
