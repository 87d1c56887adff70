"""A recovery drill that demonstrates exactly-once loading after a failure, on a deployment's own storage."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from wardhouse.ingestion.loader import StageLoad, Loader
from wardhouse.ingestion.stages import PRACTITIONER, Stage, raw_rows
from wardhouse.operators.frames import union_by_name, summarize
from wardhouse.sources.warehouse import Commit, Warehouse


class InjectedFailure(RuntimeError):
    """Raised by the recovery drill to simulate a load failure."""


class _FailingLoader(Loader):
    """A loader that fails after writing the practitioner documents but before committing them."""

    def write_documents(self, commit: Commit, load: StageLoad) -> tuple[int, int]:
        counts = super().write_documents(commit, load)
        if load.stage == PRACTITIONER:
            raise InjectedFailure(
                "forced failure before the practitioner documents were committed"
            )
        return counts


def run_recovery_drill(
    spark: SparkSession, warehouse_root: str, folders: Mapping[Stage, str]
) -> DataFrame:
    """Run ingestion three times: the first run fails midway, the second recovers, and the third is a no-op.

    Returns the manifest rows added by each run, with the row count of the stage's raw table after that run.
    """
    manifests, raw_snapshots = [], []
    for run_number, loader_cls in enumerate((_FailingLoader, Loader, Loader), 1):
        # Reopen the warehouse so that each run sees only persisted state.
        warehouse = Warehouse(spark, warehouse_root)
        previous_load_ids = warehouse.read("load_manifest").select("load_id")
        with suppress(InjectedFailure):
            loader_cls(warehouse).ingest(folders)
        new_manifest_rows = warehouse.read("load_manifest").join(
            previous_load_ids, "load_id", "left_anti"
        )
        manifests.append(
            new_manifest_rows.selectExpr(f"{run_number} AS run_number", "*")
        )
        raw_snapshots.append(
            raw_rows(warehouse).selectExpr(f"{run_number} AS run_number", "stage_name")
        )
    keys = ["run_number", "stage_name"]
    return (
        union_by_name(manifests)
        .join(
            summarize(union_by_name(raw_snapshots), keys, raw_rows="count(*)"),
            keys,
            "left",
        )
        .selectExpr(
            *keys,
            "rows_loaded",
            "rows_rejected",
            "load_status",
            "error_message IS NOT NULL AS has_error",
            "coalesce(raw_rows, 0) AS raw_rows_after",
        )
    )
