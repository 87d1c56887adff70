"""Continuous ingestion from a landing folder."""

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.ingestion.loader import Loader
from wardhouse.ingestion.manifest import LOAD_STATUS_EXPR
from wardhouse.ingestion.stages import JSON_SUFFIX, list_routed_files, raw_rows
from wardhouse.operators.frames import union_by_name, summarize
from wardhouse.sources.discovery import find_files
from wardhouse.sources.folders import Folder
from wardhouse.sources.scratch import materialize, scratch_scope
from wardhouse.sources.warehouse import Commit
from wardhouse.streaming.job import StreamJob

MAX_FILES_PER_BATCH = 100_000


class FileIngestion(StreamJob):
    """Ingest each file name once, using its earliest delivery, and leave the files in place.

    On each trigger, tasks list the folder and anti-join the listing against the job's tracking table
    of discovered paths. New files are registered there in numbered batches, oldest first. Each batch
    is one `Loader` load, which keeps the same ID and files on retry. Each folder has its own stream,
    and all streams share the warehouse's file history, so a large deployment can land files in
    dated folders, monitor the recent ones and backfill an older one at any time.
    """

    def __init__(self, loader: Loader, landing_folder: str):
        super().__init__(loader.warehouse)
        self.loader = loader
        self.landing_folder = Folder(loader.warehouse.spark, landing_folder).uri
        self.name = (
            f"landed_files_{sha256(self.landing_folder.encode()).hexdigest()[:12]}"
        )

    def source(self, max_files_per_batch: int = MAX_FILES_PER_BATCH) -> DataFrame:
        """Return a stream that emits one row per trigger to drive polling of the landing folder."""
        Folder(self.warehouse.spark, self.landing_folder).create()
        rate_reader = self.warehouse.spark.readStream.format("rate-micro-batch").option(
            "rowsPerBatch", 1
        )
        return (
            rate_reader.option("numPartitions", 1)
            .load()
            .selectExpr(f"{max_files_per_batch:d} AS max_files")
        )

    def apply(self, commit: Commit, batch: DataFrame, batch_id: int) -> None:
        self._load_entered()
        max_files = batch.first().max_files
        files = find_files(self.warehouse.spark, self.landing_folder).where(
            f"endswith(path, '{JSON_SUFFIX}')"
        )
        new_files = materialize(files.join(self._entered(), "path", "left_anti"))
        for offset in range(0, new_files.count(), max_files):
            pending_files = (
                new_files.join(self._entered(), "path", "left_anti")
                if offset
                else new_files
            )
            self._enter(
                pending_files.orderBy(F.asc_nulls_last("modified_at"), "path").limit(
                    max_files
                )
            )
            self._load_entered()

    def _entered(self) -> DataFrame:
        return self.warehouse.read(self.name, "path string, batch bigint")

    def _enter(self, files: DataFrame) -> None:
        batch_number = self.warehouse.progress(f"{self.name} entered") + 1
        with self.warehouse.commit() as commit:
            commit.append(
                self.name, files.selectExpr("path", f"{batch_number}L AS batch")
            )
            commit.mark(f"{self.name} entered", batch_number)

    def _load_entered(self) -> None:
        """Load the most recently registered batch if it has not been loaded yet."""
        batch_number = self.warehouse.progress(f"{self.name} entered")
        if batch_number > self.warehouse.progress(f"{self.name} loaded"):
            paths = (
                self._entered()
                .where(f"batch = {batch_number}")
                .selectExpr("collect_list(path)")
                .first()[0]
            )
            self.loader.ingest_as(
                f"{self.name}-{batch_number}",
                list_routed_files(self.warehouse.spark, paths),
            )
            with self.warehouse.commit() as commit:
                commit.mark(f"{self.name} loaded", batch_number)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process a trigger without recording its batch ID, since triggers are idempotent.

        A trigger that finds no files to load commits nothing.
        """
        with scratch_scope(self.warehouse.spark), self.warehouse.commit() as commit:
            self.apply(commit, batch, batch_id)
        self.compact()

    def result(self) -> DataFrame:
        """Return one row per processed file, with its counts of loaded and quarantined documents."""
        file_keys = ["source_filename", "stage_name"]
        processed_files = self.warehouse.read("file_history").where("path IS NOT NULL")
        record_dfs = [
            processed_files.selectExpr(
                "file_name AS source_filename", "stage_name", "load_id"
            ),
            raw_rows(self.warehouse).select(*file_keys, "is_superseded"),
            self.warehouse.read("quarantine").select(*file_keys, "reason"),
        ]
        file_counts = summarize(
            union_by_name(record_dfs),
            file_keys,
            loads="count(load_id)",
            rows_loaded="count(is_superseded)",
            rows_rejected="count(reason)",
        )
        return file_counts.where("loads > 0").selectExpr(
            "* EXCEPT (loads)", f"{LOAD_STATUS_EXPR} AS file_status"
        )
