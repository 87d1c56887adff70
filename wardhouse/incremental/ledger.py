"""Supersession tracking for bundles that arrive in batches, possibly out of order."""

from pyspark.sql import DataFrame

from wardhouse.ingestion.supersession import outdated_bundle_ids
from wardhouse.sources.keyed_table import BucketedTable
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Commit, Warehouse
from wardhouse.staging import Model

# The patients in each bundle. Defined as a model so that a job can stage it in the same pass as its own models.
SUBJECTS = Model(
    name="subjects",
    resource_type="Patient",
    columns={
        "subject_id": "resource_id",
        "raw_bundle_id": "raw_bundle_id",
        "load_id": "load_id",
        "datetime_loaded": "loaded_at",
    },
    drop_rules={"no_id": "resource_id IS NULL"},
)


class MergeLedger:
    """Tracks merged bundles, their patients, and which bundles have since been superseded."""

    def __init__(self, warehouse: Warehouse, table_prefix: str):
        self._merged = BucketedTable(
            warehouse, f"{table_prefix}_merged", ["raw_bundle_id"]
        )
        self._subjects = BucketedTable(
            warehouse, f"{table_prefix}_subjects", ["subject_id"]
        )
        self._outdated = BucketedTable(
            warehouse, f"{table_prefix}_outdated", ["raw_bundle_id"]
        )

    def admit(self, commit: Commit, bundles_df: DataFrame) -> DataFrame:
        """Return the bundles that have not been merged yet, and record them as merged in `commit`."""
        ids_df = bundles_df.select("raw_bundle_id")
        if not self._merged.exists():
            self._merged.append(commit, ids_df)
            return bundles_df
        ids_df = materialize(ids_df)
        duplicates_df = materialize(self._merged.matching(ids_df))
        self._merged.append(
            commit, ids_df.join(duplicates_df, "raw_bundle_id", "left_anti")
        )
        return (
            bundles_df
            if duplicates_df.isEmpty()
            else bundles_df.join(duplicates_df, "raw_bundle_id", "left_anti")
        )

    def add(self, commit: Commit, batch_subjects_df: DataFrame) -> DataFrame:
        """Append the `SUBJECTS` rows of the bundles from `admit`, and return the ids of newly superseded bundles.

        Only bundles for the patients in this batch are re-evaluated.
        """
        subjects_df = self._subjects.append(commit, batch_subjects_df)
        if self._subjects.exists():
            subjects_df = subjects_df.unionByName(
                materialize(self._subjects.matching(subjects_df))
            )
        return self._outdated.append(
            commit, self.still_counting(materialize(outdated_bundle_ids(subjects_df)))
        )

    def still_counting(self, df: DataFrame) -> DataFrame:
        """Filter a materialized `df` to rows whose raw_bundle_id has not been superseded by a committed merge."""
        if not self._outdated.exists():
            return df
        return df.join(self._outdated.matching(df), "raw_bundle_id", "left_anti")

    def compact(self) -> None:
        for table in (self._merged, self._subjects, self._outdated):
            table.compact()
