"""Incrementally maintained table of staged observations."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.incremental.ledger import SUBJECTS, MergeLedger
from wardhouse.sources.keyed_table import KeyedTable
from wardhouse.sources.scratch import scratch_scope
from wardhouse.sources.warehouse import Warehouse
from wardhouse.staging import OBSERVATION, Model, stage

TABLE = "observations"


def split_by_load_time(
    bundles_df: DataFrame, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split bundles by load time into `len(cutoffs) + 1` batches. Each cutoff is the inclusive start of a batch."""
    batches = []
    for start, end in pairwise([None, *cutoffs, None]):
        batch_df = (
            bundles_df
            if start is None
            else bundles_df.where(F.col("datetime_loaded") >= start)
        )
        batches.append(
            batch_df if end is None else batch_df.where(F.col("datetime_loaded") < end)
        )
    return batches


class ObservationTable:
    """Observations, with all staging columns, from merged bundles that are not superseded."""

    def __init__(self, warehouse: Warehouse, model: Model = OBSERVATION):
        self.warehouse = warehouse
        self._model = model.only("raw_bundle_id", "entry_index", *model.columns)
        self._rows = KeyedTable(warehouse, TABLE, ["raw_bundle_id"])
        self._ledger = MergeLedger(warehouse, TABLE)

    def merge(self, batch_number: int, bundles_df: DataFrame) -> None:
        """Insert the batch's observations and delete those from the bundles it supersedes.

        Batch numbers must increase. Previously merged batches are skipped, so an interrupted run can
        safely be restarted. Bundles already merged in an earlier batch are also skipped.
        """
        if batch_number <= self.warehouse.progress(TABLE):
            return
        with scratch_scope(self.warehouse.spark), self.warehouse.commit() as commit:
            staged = stage(
                self._ledger.admit(commit, bundles_df), SUBJECTS, self._model
            )
            superseded_df = self._ledger.add(commit, staged[SUBJECTS])
            observations_df = staged[self._model].join(
                superseded_df, "raw_bundle_id", "left_anti"
            )
            self._rows.merge(
                commit,
                observations_df.withColumn("batch_number", F.lit(batch_number)),
                superseded_df,
            )
            commit.mark(TABLE, batch_number)
        self._rows.compact()
        self._ledger.compact()

    def read(self) -> DataFrame:
        return self._rows.read()
