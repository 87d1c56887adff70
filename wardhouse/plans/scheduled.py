"""A resumable pipeline from landing files to marts, intended to be called by a scheduler."""

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from wardhouse.functions.sql import quoted
from wardhouse.ingestion.loader import Loader
from wardhouse.ingestion.manifest import error_payload
from wardhouse.ingestion.stages import PATIENT, Stage, list_stage_files
from wardhouse.ingestion.supersession import count_entries_and_index, flag_superseded
from wardhouse.measures.period import DEFAULT_PERIOD, Period
from wardhouse.plans import build
from wardhouse.quality import gates
from wardhouse.sources.schemas import SCHEMAS, create_literal_df
from wardhouse.sources.warehouse import Commit
from wardhouse.staging import OBSERVATION, live_bundles
from wardhouse.staging.observation import LAB_SYSTEM
from wardhouse.terminology.value_sets import Terminology

STEPS = ("ingest", "raw_gate", "supersede", "staging", "staging_gate", "marts")
GATES = ("raw_gate", "staging_gate")

type StepResult = tuple[int, dict | None]


@dataclass(frozen=True)
class ScheduledRun:
    """A pipeline run identified by `run_id`. All its state is stored in the warehouse's `run_log`.

    The log has one row per attempt and step. Depending on the step, `amount` counts loaded documents,
    failed checks, superseded rows, staged observations or rows of the diabetes measure.
    """

    loader: Loader
    folders: Mapping[Stage, str]
    run_id: str
    period: Period = DEFAULT_PERIOD
    raw_row_bounds: tuple[int, int] = gates.RAW_ROW_BOUNDS
    observation_row_bounds: tuple[int, int] = gates.OBSERVATION_ROW_BOUNDS
    lab_system: str = LAB_SYSTEM

    def log(self) -> DataFrame:
        return self.loader.warehouse.read("run_log").where(
            f"run_id = {quoted(self.run_id)}"
        )

    def attempt(self, waived: Collection[str] = ()) -> None:
        """Run the remaining steps. A failed quality gate raises `GateFailedError`; other errors propagate.

        A gate that failed in the previous attempt is retried unless it is listed in `waived`.
        """
        last_entry_df = (
            self.log()
            .where("status <> 'upstream_failed'")
            .selectExpr("max(struct(attempt, step_number, status))")
        )
        last_attempt, resume_index, status = last_entry_df.collect()[0][0] or (
            0,
            0,
            "success",
        )
        if status == "failed" and not (
            STEPS[resume_index - 1] in GATES and STEPS[resume_index - 1] in waived
        ):
            resume_index -= 1
        for step in STEPS[resume_index:]:
            self._run_step(last_attempt + 1, step)
        self.loader.warehouse.compact("run_log")

    def finish_despite_gates(self) -> None:
        """Run until the marts are built, waiving each quality gate after its failure has been logged."""
        for _ in GATES:
            try:
                return self.attempt(waived=GATES)
            except gates.GateFailedError:
                continue
        return self.attempt(waived=GATES)

    def _run_step(self, attempt: int, step: str) -> None:
        warehouse = self.loader.warehouse
        try:
            with warehouse.commit() as commit:
                amount, details = getattr(self, f"_{step}")(commit)
                self._write_log(
                    commit,
                    attempt,
                    [(step, "success", amount, details and json.dumps(details))],
                )
        except Exception as error:
            if isinstance(error, gates.GateFailedError):
                failure_entry = (
                    step,
                    "failed",
                    len(error.failed),
                    json.dumps({"results": error.results}),
                )
            else:
                failure_entry = (step, "failed", None, error_payload(error))
            skipped_entries = [
                (downstream_step, "upstream_failed", None, None)
                for downstream_step in STEPS[STEPS.index(step) + 1 :]
            ]
            with warehouse.commit() as commit:
                self._write_log(commit, attempt, [failure_entry, *skipped_entries])
            raise

    def _write_log(self, commit: Commit, attempt: int, entries: list[tuple]) -> None:
        rows = [
            (self.run_id, attempt, STEPS.index(entry[0]) + 1, *entry, datetime.now(UTC))
            for entry in entries
        ]
        commit.log(
            "run_log",
            create_literal_df(self.loader.warehouse.spark, rows, SCHEMAS["run_log"]),
        )

    def _ingest(self, _: Commit) -> StepResult:
        warehouse = self.loader.warehouse
        self.loader.ingest_as(
            self.run_id, list_stage_files(warehouse.spark, self.folders)
        )
        run_manifest_df = warehouse.read("load_manifest").where(
            f"load_id = {quoted(self.run_id)}"
        )
        return run_manifest_df.selectExpr("sum(rows_loaded)").collect()[0][0], None

    def _raw_gate(self, _: Commit) -> StepResult:
        entry_counts, other_bundles = count_entries_and_index(
            self.loader.warehouse, PATIENT
        )
        return 0, gates.enforce_gate(
            "raw_gate",
            gates.check_raw(other_bundles, self.raw_row_bounds, entry_counts),
        )

    def _supersede(self, commit: Commit) -> StepResult:
        return flag_superseded(self.loader.warehouse, commit).count(), None

    def _staging(self, _: Commit) -> StepResult:
        warehouse = self.loader.warehouse
        return (
            build.write_staging(live_bundles(warehouse), warehouse, self.lab_system)[
                OBSERVATION
            ].count(),
            None,
        )

    def _staging_gate(self, _: Commit) -> StepResult:
        observations_df = build.register_staging_views(self.loader.warehouse)[
            OBSERVATION
        ]
        return 0, gates.enforce_gate(
            "staging_gate",
            gates.check_staging(observations_df, self.observation_row_bounds),
        )

    def _marts(self, _: Commit) -> StepResult:
        warehouse = self.loader.warehouse
        models = build.write_marts(
            build.register_staging_views(warehouse),
            Terminology.of(warehouse),
            warehouse,
            self.period,
        )
        return models["cms122_measure"].count(), None
