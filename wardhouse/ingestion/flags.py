"""Set is_superseded on raw table rows, rewriting only the affected data files."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.ingestion.stages import Stage
from wardhouse.sources.files import uri_to_path_sql
from wardhouse.sources.folders import Folder
from wardhouse.sources.warehouse import Commit, Warehouse

# Approximate number of rows to flag per batch of rewritten data files. Each batch's row ids are broadcast.
FLAGS_PER_BATCH = 2_000_000


def read_live_rows(warehouse: Warehouse, stage: Stage) -> DataFrame:
    """Return each live row's stage_name, raw_id, source_filename, load_id and data_file without reading documents."""
    file_path_expr = "_metadata.file_path" if warehouse.parts(stage.table) else "''"
    live_rows = warehouse.read(stage.table).where("NOT is_superseded")
    return live_rows.selectExpr(
        f"'{stage.name}' AS stage_name",
        f"{stage.id_column} AS raw_id",
        "source_filename",
        "load_id",
        f"{uri_to_path_sql(file_path_expr)} AS data_file",
    )


def _batch_files(flags_per_file: dict[str, int]) -> Iterator[list[str]]:
    batch, flag_count = [], 0
    for file, count in sorted(flags_per_file.items()):
        if batch and flag_count + count > FLAGS_PER_BATCH:
            yield batch
            batch, flag_count = [], 0
        batch.append(file)
        flag_count += count
    yield batch


def set_superseded_flags(
    warehouse: Warehouse,
    commit: Commit,
    stage: Stage,
    outdated: DataFrame,
    flags_per_file: dict[str, int],
) -> None:
    """Flag the `outdated` rows, a subset of `read_live_rows` stored in the data files in `flags_per_file`.

    Each affected file is replaced by files containing only its own rows, in the same order. This avoids
    shuffling documents, preserves any clustering, and leaves all other data files in place.
    """
    replacement_parts = []
    for files in _batch_files(flags_per_file):
        outdated_ids = outdated.where(
            F.col("data_file").between(files[0], files[-1])
        ).select("raw_id")
        raw = warehouse.read(stage.table, paths=files).withColumn(
            "origin", F.md5("_metadata.file_path")
        )
        joined = raw.join(
            F.broadcast(outdated_ids), F.col(stage.id_column) == F.col("raw_id"), "left"
        )
        flagged = joined.withColumn(
            "is_superseded", F.expr("is_superseded OR raw_id IS NOT NULL")
        )
        replacement_parts += commit.write_divided(
            stage.table, flagged.drop("raw_id"), "origin"
        )
    folders = {file.rpartition("/")[0] for file in flags_per_file}.intersection(
        warehouse.parts(stage.table)
    )
    folder_files = {
        f"{folder}/{name}"
        for folder in folders
        for name in Folder(commit.spark, folder).names()
        if name[0] not in "._"
    }
    unchanged_files = sorted(folder_files - set(flags_per_file))
    commit.swap_parts(
        stage.table, [*folders, *flags_per_file], [*unchanged_files, *replacement_parts]
    )
