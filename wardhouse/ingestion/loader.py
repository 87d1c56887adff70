"""Load staged files into the raw tables exactly once.

Each stage load first writes a PENDING manifest row. Its documents, rejected records, processed file
names and final manifest row are then published in a single commit. A load that fails or is killed
therefore leaves only its manifest row, and the next load retries the same files.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame

from wardhouse.functions.documents import with_entry_count
from wardhouse.functions.sql import case_when_label, quoted
from wardhouse.ingestion.manifest import LOAD_STATUS_EXPR, error_payload
from wardhouse.ingestion.stages import (
    LINES_SUFFIX,
    ORGANIZATION,
    PATIENT,
    PRACTITIONER,
    STAGES,
    FileListing,
    Stage,
    list_stage_files,
)
from wardhouse.operators.frames import union_by_name, summarize
from wardhouse.session import run_in_parallel
from wardhouse.sources.files import LandedFiles
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Commit, Warehouse

# Defaults for the source_system and loaded_role lineage columns.
DEFAULT_SOURCE_SYSTEM = "synthea"
DEFAULT_ROLE = "LOADER"

_FILE_KEY = ["stage_name", "file_name"]
_REJECT_REASONS = {
    "blank": r"NOT is_json AND raw_bundle NOT RLIKE r'\S'",
    "malformed": "NOT is_json OR NOT is_valid_utf8(CAST(content AS STRING))",
    "not_object": "NOT is_object",
}


@dataclass(frozen=True)
class StageLoad:
    """A load of one stage. file_count and total_bytes cover all listed files, including those already processed."""

    load_id: str
    stage: Stage
    loaded_at: datetime
    source: LandedFiles
    new_files: DataFrame
    file_count: int = 0
    total_bytes: int = 0
    new_count: int = 0


class Loader:
    """Appends to a warehouse's raw tables and maintains its load_manifest, quarantine and file_history."""

    def __init__(
        self,
        warehouse: Warehouse,
        source_system: str = DEFAULT_SOURCE_SYSTEM,
        role: str = DEFAULT_ROLE,
    ):
        self.warehouse = warehouse
        self.source_system = source_system
        self.role = role

    def ingest(self, folders: Mapping[Stage, str]) -> list[str]:
        """Load the stages sequentially, each under a new load id, and return those ids.

        Invalid documents are quarantined. Any other error marks the stage FAILED and aborts the run.
        """
        loads = self.plan(list_stage_files(self.warehouse.spark, folders))
        for load in loads:
            self.begin([load])
            self.finish(load)
        self._tidy_up()
        return [load.load_id for load in loads]

    def ingest_as(self, load_id: str, listing: FileListing) -> None:
        """Load the listed files under `load_id`: both provider stages in parallel, then patients.

        A retry with the same id loads only the stages that have not yet succeeded under it.
        """
        manifest = self.warehouse.read("load_manifest")
        is_this_load = f"load_id = {quoted(load_id)}"
        has_succeeded = "load_status <> 'PENDING' AND error_message IS NULL"
        done_by_stage = dict(
            summarize(
                manifest.where(is_this_load),
                ["stage_name"],
                done=f"bool_or({has_succeeded})",
            ).collect()
        )
        loads = [
            load
            for load in self.plan(listing, load_id)
            if not done_by_stage.get(load.stage.name)
        ]
        if not all(done_by_stage.values()):
            # Compaction may have merged the unfinished rows into other parts, where `_record` cannot replace them.
            self.warehouse.replace(
                "load_manifest",
                manifest.where(f"NOT {is_this_load} OR {has_succeeded}"),
            )
        self.begin(loads)
        for stage_group in ((ORGANIZATION, PRACTITIONER), (PATIENT,)):
            run_in_parallel(
                self.warehouse.spark,
                self.finish,
                [load for load in loads if load.stage in stage_group],
            )
        self._tidy_up()

    def plan(self, listing: FileListing, load_id: str | None = None) -> list[StageLoad]:
        """Plan one load per stage for the listed files that are not yet in the file history."""
        self._seed_history()
        history = self.warehouse.read("file_history")
        processed_files = history.selectExpr(
            *_FILE_KEY, "true AS is_handled"
        ).distinct()
        files = materialize(listing.files.join(processed_files, _FILE_KEY, "left"))
        stats = summarize(
            union_by_name([files, history.select("stage_name", "datetime_loaded")]),
            ["stage_name"],
            newest="max(datetime_loaded)",
            file_count="count(file_name)",
            total_bytes="coalesce(sum(size_bytes), 0)",
            new_count="count(file_name) - count(is_handled)",
        )
        stats_by_stage = {
            row.pop("stage_name"): row for row in stats.toArrow().to_pylist()
        }
        # Supersession is ordered by load time, so clock skew must not backdate a load.
        last_load_times = filter(
            None, [row.pop("newest") for row in stats_by_stage.values()]
        )
        loaded_at = max(
            [
                datetime.now(UTC),
                *(time + timedelta(microseconds=1) for time in last_load_times),
            ]
        )
        return [
            StageLoad(
                load_id or str(uuid4()),
                stage,
                loaded_at,
                listing.source,
                files.where(f"is_handled IS NULL AND stage_name = '{stage.name}'"),
                **stats_by_stage.get(stage.name, {}),
            )
            for stage in STAGES
        ]

    def _seed_history(self) -> None:
        """Backfill the file history for raw rows added without a loader, such as those imported from an export."""
        warehouse, untracked_dfs = self.warehouse, []
        with warehouse.commit() as commit:
            for stage in STAGES:
                if parts := warehouse.parts(
                    stage.table, added_after=warehouse.progress(f"{stage.table} files")
                ):
                    raw = warehouse.read(stage.table, paths=parts)
                    untracked_dfs.append(
                        raw.selectExpr("*", f"'{stage.name}' AS stage_name")
                    )
                    commit.mark(f"{stage.table} files", warehouse.version)
            if untracked_dfs:
                rows = union_by_name(untracked_dfs).withColumnRenamed(
                    "source_filename", "file_name"
                )
                last_load_aggs = {
                    "load_id": "max_by(load_id, datetime_loaded)",
                    "datetime_loaded": "max(datetime_loaded)",
                }
                files = summarize(
                    rows,
                    _FILE_KEY,
                    path="string(NULL)",
                    size_bytes="bigint(NULL)",
                    **last_load_aggs,
                )
                commit.append("file_history", files)

    def begin(self, loads: Sequence[StageLoad]) -> None:
        """Record the loads as PENDING."""
        with self.warehouse.commit() as commit:
            run_in_parallel(
                self.warehouse.spark, lambda load: self._record(commit, load), loads
            )

    def finish(self, load: StageLoad) -> None:
        """Load the stage's new files and record the outcome. Errors are recorded and re-raised."""
        try:
            with self.warehouse.commit() as commit:
                self._record(commit, load, self.write_documents(commit, load))
        except Exception as error:
            try:
                with self.warehouse.commit() as commit:
                    self._record(commit, load, (0, 0), error)
            except Exception as manifest_error:
                error.add_note(
                    f"the manifest could not record this failure: {manifest_error}"
                )
            raise

    def write_documents(self, commit: Commit, load: StageLoad) -> tuple[int, int]:
        """Add the new files' documents to `commit`, and return the loaded and rejected counts."""
        if not load.new_count:
            return 0, 0
        history_columns = [
            *_FILE_KEY,
            "path",
            "size_bytes",
            f"{quoted(load.load_id)} AS load_id",
            self._lineage(load)[0],
        ]
        input_files = load.new_files.selectExpr(
            "*", f"endswith(file_name, '{LINES_SUFFIX}') AS by_line"
        )
        writes = (
            lambda: commit.append_routed(
                self._documents(load.source.read_texts(input_files), load),
                "destination",
            ),
            lambda: commit.append(
                "file_history", load.new_files.selectExpr(*history_columns)
            ),
        )
        counts, _ = run_in_parallel(commit.spark, lambda write: write(), writes)
        commit.mark(f"{load.stage.table} files")
        return counts[load.stage.table], counts["quarantine"]

    def _lineage(self, load: StageLoad) -> list[str]:
        return [
            f"TIMESTAMP_LTZ '{load.loaded_at.isoformat()}' AS datetime_loaded",
            "current_user() AS loaded_by",
            f"{quoted(self.role)} AS loaded_role",
        ]

    def _documents(self, texts: DataFrame, load: StageLoad) -> DataFrame:
        """Return each text with the raw table columns, the quarantine columns and its destination table."""
        decoded = texts.selectExpr(
            "*", "make_valid_utf8(CAST(content AS STRING)) AS raw_bundle"
        )
        # Derive the id from the document's location so that it is deterministic across task retries.
        row_key_expr = f"to_json(array({quoted(load.load_id)}, '{load.stage.name}', file_name, string(position)))"
        return with_entry_count(decoded, "raw_bundle").selectExpr(
            f"md5({row_key_expr}) AS {load.stage.id_column}",
            "raw_bundle",
            f"{quoted(load.load_id)} AS load_id",
            "file_name AS source_filename",
            "position AS file_row_number",
            f"{quoted(self.source_system)} AS source_system",
            "false AS is_superseded",
            *self._lineage(load),
            f"'{load.stage.name}' AS stage_name",
            "bigint(octet_length(content)) AS size_bytes",
            f"{case_when_label(_REJECT_REASONS)} AS reason",
            f"IF(reason IS NULL, '{load.stage.table}', 'quarantine') AS destination",
        )

    def _record(
        self,
        commit: Commit,
        load: StageLoad,
        counts: tuple[int, int] | None = None,
        error: Exception | None = None,
    ) -> None:
        """Upsert the load's manifest row, keyed by load id and stage."""
        rows_loaded, rows_rejected = counts or ("NULL", "NULL")
        manifest_row = self.warehouse.spark.range(1, numPartitions=1).selectExpr(
            f"{quoted(load.load_id)} AS load_id",
            f"'{load.stage.name}' AS stage_name",
            f"bigint({load.file_count}) AS file_count",
            f"bigint({load.total_bytes}) AS total_bytes",
            f"bigint({rows_loaded}) AS rows_loaded",
            f"bigint({rows_rejected}) AS rows_rejected",
            f"{quoted('FAILED') if error else LOAD_STATUS_EXPR} AS load_status",
            f"string({quoted(error_payload(error)) if error else 'NULL'}) AS error_message",
            *self._lineage(load),
        )
        commit.log(
            "load_manifest", manifest_row, part=f"{load.stage.name} {load.load_id}"
        )

    def _tidy_up(self) -> None:
        for table in ("load_manifest", "file_history", "quarantine"):
            self.warehouse.compact(table)
