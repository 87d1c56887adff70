"""Flag raw documents that have been superseded by a later load.

A document is superseded by any document, flagged or not, that shares a subject (patient or provider),
belongs to another load and was loaded strictly later. One shared subject id supersedes the whole
document. Pairwise comparison is avoided because a placeholder patient may have millions of documents.

Each document is parsed once into a narrow subject index. A run matches only the subject ids indexed
since the previous run, and rewrites only the data files that contain a newly flagged row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.documents import is_object_of_any_size
from wardhouse.ingestion.flags import read_live_rows, set_superseded_flags
from wardhouse.ingestion.stages import STAGES, Stage
from wardhouse.operators.frames import union_by_name, summarize
from wardhouse.operators.skew import skew_aware_join
from wardhouse.operators.timeline import Timeline, running_min
from wardhouse.session import run_in_parallel
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Commit, Warehouse
from wardhouse.staging import outlines, subjects

_JOB_NAME = "supersession"
_SUBJECT_KEY = ["stage_name", "subject_id"]
_ROW_KEY = ["stage_name", "raw_id"]
_DOCUMENT_COLUMNS = ["raw_id", "load_id", "datetime_loaded"]
_SUBJECT_SCHEMA = (
    "raw_id string, load_id string, datetime_loaded timestamp, subject_id string"
)


def _top_two_per_group(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the top two rows per group with their rank in `place`. Spark applies this limit before the shuffle."""
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) AS place"
    )
    return rows.selectExpr("*", rank_expr).where("place <= 2")


def with_superseding_load(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the superseded rows of a materialized DataFrame with `keys`, load_id and datetime_loaded.

    Adds `successor`, a struct with the datetime_loaded and load_id of the first load that supersedes the row.
    """
    time_keys = [*keys, "datetime_loaded"]
    loads = _top_two_per_group(
        documents.select(*time_keys, "load_id").distinct(), time_keys, "load_id"
    )
    first_expr, second_expr = (
        f"min(IF(place = {rank}, struct(datetime_loaded, load_id), NULL))"
        for rank in (1, 2)
    )
    # The successor is the next load, unless that has the row's own load_id at a later timestamp.
    # In that case it is next_handover, the first subsequent load with a different load_id.
    successors = (
        Timeline.of(
            summarize(loads, time_keys, first_load=first_expr, second_load=second_expr),
            keys,
            ["datetime_loaded"],
        )
        .after(next_load=running_min("first_load"))
        .with_columns(
            handover="coalesce(second_load, IF(next_load.load_id <> first_load.load_id, next_load, NULL))"
        )
        .after(next_handover=running_min("handover"))
        .rows.where("next_load IS NOT NULL")
    )
    successor_expr = (
        "IF(next_load.load_id <> load_id, next_load, next_handover) AS successor"
    )
    joined = skew_aware_join(documents, successors, time_keys, "inner")
    return joined.selectExpr(*documents.columns, successor_expr).where(
        "successor IS NOT NULL"
    )


def outdated_bundle_ids(bundle_subjects: DataFrame) -> DataFrame:
    """Return the distinct superseded raw_bundle_id values, given the materialized output of `subjects`.

    The superseding load is not reported, so checking each patient's two latest loads is sufficient.
    """
    loads = summarize(
        bundle_subjects, ["subject_id", "load_id"], last_time="max(datetime_loaded)"
    )
    latest_loads = summarize(
        _top_two_per_group(loads, ["subject_id"], "last_time DESC, load_id"),
        ["subject_id"],
        newest_loads="collect_list(struct(load_id, last_time))",
    )
    joined = skew_aware_join(
        bundle_subjects,
        latest_loads.where("array_size(newest_loads) > 1"),
        ["subject_id"],
        "inner",
    )
    is_outdated = "exists(newest_loads, other -> other.load_id <> load_id AND other.last_time > datetime_loaded)"
    return joined.where(is_outdated).select("raw_bundle_id").distinct()


def _subject_table(stage: Stage) -> str:
    return f"{stage.table}_subjects"


def _unindexed_parts(warehouse: Warehouse, stage: Stage) -> list[str]:
    return warehouse.parts(
        stage.table, added_after=warehouse.progress(_subject_table(stage))
    )


def _documents(warehouse: Warehouse, stage: Stage, parts: list[str]) -> DataFrame:
    raw = warehouse.read(stage.table, paths=parts).withColumnRenamed(
        stage.id_column, "raw_id"
    )
    return raw.select(*_DOCUMENT_COLUMNS, "raw_bundle")


def _add_subjects(
    warehouse: Warehouse,
    commit: Commit,
    stage: Stage,
    parts: list[str],
    found: DataFrame,
) -> None:
    write = commit.replace if parts == warehouse.parts(stage.table) else commit.append
    write(_subject_table(stage), found)
    commit.mark(_subject_table(stage), warehouse.version)


def _index_new_documents(warehouse: Warehouse) -> None:
    """Incrementally update the subject tables by parsing the raw rows added since their last update."""

    def index_stage(stage: Stage) -> None:
        if parts := _unindexed_parts(warehouse, stage):
            new_subjects = subjects(
                _documents(warehouse, stage, parts), stage.resource_type
            )
            _add_subjects(warehouse, commit, stage, parts, new_subjects)

    with warehouse.commit() as commit:
        run_in_parallel(warehouse.spark, index_stage, STAGES)


def count_entries_and_index(
    warehouse: Warehouse, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Count the entries in a stage's new documents and update its subject table from a single parse.

    Returns the id and entry_count of the parsed documents, and the id and raw_bundle of the stage's other rows.
    Raw rows are not modified. If a document is too large to parse, the subject table is not updated,
    so the error is raised by the next supersession run rather than in the caller.
    """
    parts = _unindexed_parts(warehouse, stage)
    already_indexed = _documents(
        warehouse, stage, sorted(set(warehouse.parts(stage.table)) - set(parts))
    )
    new_outlines = materialize(
        outlines(_documents(warehouse, stage, parts), stage.resource_type)
    )
    unparsed = new_outlines.where("NOT is_read").select(already_indexed.columns)
    if parts and not unparsed.where(is_object_of_any_size("raw_bundle")).count():
        with warehouse.commit() as commit:
            new_subjects = new_outlines.selectExpr(
                *_DOCUMENT_COLUMNS, "explode(subject_ids) AS subject_id"
            )
            _add_subjects(warehouse, commit, stage, parts, new_subjects)
    id_expr = f"raw_id AS {stage.id_column}"
    entry_counts = new_outlines.where("is_read").selectExpr(id_expr, "entry_count")
    return entry_counts, union_by_name([already_indexed, unparsed]).selectExpr(
        id_expr, "raw_bundle"
    )


def _read_subject_index(warehouse: Warehouse, added_after: int = -1) -> DataFrame:
    def read_stage_index(stage: Stage) -> DataFrame:
        table = _subject_table(stage)
        rows = warehouse.read(
            table, _SUBJECT_SCHEMA, warehouse.parts(table, added_after)
        )
        return rows.withColumn("stage_name", F.lit(stage.name))

    return union_by_name(map(read_stage_index, STAGES))


def _filter_by_shared_subject(
    documents: DataFrame, other_documents: DataFrame
) -> DataFrame:
    return skew_aware_join(
        documents,
        other_documents.select(_SUBJECT_KEY).distinct(),
        _SUBJECT_KEY,
        "left_semi",
    )


def _flag_outdated_rows(
    warehouse: Warehouse, commit: Commit, outdated: DataFrame
) -> DataFrame:
    """Flag the `outdated` rows that are still live, and return them with their source_filename and load_id."""
    changes = materialize(
        union_by_name(read_live_rows(warehouse, stage) for stage in STAGES).join(
            outdated, _ROW_KEY
        )
    )
    # Safe to collect: one row per affected data file is less than Spark's own file index holds for the table.
    affected_files = changes.groupBy("stage_name", "data_file").count().collect()

    def rewrite_stage(stage: Stage) -> None:
        if flags_per_file := {
            data_file: count
            for name, data_file, count in affected_files
            if name == stage.name
        }:
            set_superseded_flags(
                warehouse,
                commit,
                stage,
                changes.where(f"stage_name = '{stage.name}'"),
                flags_per_file,
            )

    run_in_parallel(warehouse.spark, rewrite_stage, STAGES)
    return changes.drop("data_file")


def flag_superseded(warehouse: Warehouse, commit: Commit) -> DataFrame:
    """Set is_superseded on the outdated rows of the three raw tables, as part of `commit`.

    Returns the newly flagged rows with the load that supersedes them. Existing flags are never cleared.
    """
    for stage in STAGES:
        warehouse.compact(_subject_table(stage))
    _index_new_documents(warehouse)
    documents = _read_subject_index(warehouse)
    last_run_version = warehouse.progress(_JOB_NAME)
    if last_run_version >= 0:
        documents = materialize(
            _filter_by_shared_subject(
                documents, _read_subject_index(warehouse, last_run_version)
            )
        )
    commit.mark(_JOB_NAME, warehouse.version)
    outdated = with_superseding_load(documents, _SUBJECT_KEY)
    return _flag_outdated_rows(
        warehouse,
        commit,
        summarize(outdated, _ROW_KEY, superseded_by_load_id="min(successor).load_id"),
    )


def supersede(warehouse: Warehouse) -> DataFrame:
    """Run `flag_superseded` and commit all three tables atomically."""
    with warehouse.commit() as commit:
        return flag_superseded(warehouse, commit)


def supersede_by_load(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Flag all documents from other loads that share a subject id with the given load, regardless of load time.

    Returns the newly flagged rows with their shared_ids count. All three tables are updated
    atomically. The load's own rows are unchanged, and an unknown `load_id` flags nothing.
    """
    _index_new_documents(warehouse)
    documents = _read_subject_index(warehouse)
    is_this_load = F.col("load_id") == load_id
    outdated = _filter_by_shared_subject(
        documents.where(~is_this_load), documents.where(is_this_load)
    )
    with warehouse.commit() as commit:
        return _flag_outdated_rows(
            warehouse,
            commit,
            summarize(outdated, _ROW_KEY, shared_ids="count(DISTINCT subject_id)"),
        )
