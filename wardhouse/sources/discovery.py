"""Distributed file listing. Spark's own file index would collect every path on the driver each time."""

import re
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from wardhouse.functions.sql import quoted
from wardhouse.sources.files import LandedFiles
from wardhouse.sources.uploads import arrow_folder

_ENTRY_SCHEMA = "below string, is_folder boolean, modified_micros bigint"
# Matches the hidden paths that Spark's readers skip.
_HIDDEN_PATH_PATTERN = re.compile(r"/([.]|_[^/=]*(/|\Z))")


def _expand_subfolders(
    folder: str, recursive: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each subfolder entry with its contents. The `below` column is the path relative to `folder`."""
    filesystem, root = arrow_folder(folder)
    for batch in batches:
        yield batch.filter(
            pa.array(
                [not is_folder for is_folder in batch["is_folder"].to_pylist()],
                pa.bool_(),
            )
        )
        for subfolder in batch["below"].filter(batch["is_folder"]).to_pylist():
            listing = filesystem.get_file_info(
                fs.FileSelector(
                    root + subfolder, allow_not_found=True, recursive=recursive
                )
            )
            entries = [
                {
                    "below": path,
                    "is_folder": not entry.is_file,
                    "modified_micros": (entry.mtime_ns or 0) // 1000,
                }
                for entry in listing
                if not _HIDDEN_PATH_PATTERN.search(
                    path := entry.path.removeprefix(root)
                )
                and entry.type in (fs.FileType.File, fs.FileType.Directory)
            ]
            yield pa.RecordBatch.from_pylist(entries, batch.schema)


def _arrow_reaches(folder: str) -> bool:
    try:
        filesystem, root = arrow_folder(folder)
        return filesystem.get_file_info(root).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def find_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the path and modified_at of each file in an existing folder, given as a full URI.

    Falls back to Spark's listing if Arrow cannot access the storage. Empty files then have a null modified_at.
    """
    if not _arrow_reaches(folder):
        return LandedFiles(spark, [folder]).listing().select("path", "modified_at")
    root = spark.range(1, numPartitions=1).selectExpr(
        "'' AS below", "true AS is_folder", "0L AS modified_micros"
    )
    children = root.mapInArrow(
        partial(_expand_subfolders, folder, False), _ENTRY_SCHEMA
    )
    repartitioned_df = children.repartition(
        spark.sparkContext.defaultParallelism, "below"
    )
    files = repartitioned_df.mapInArrow(
        partial(_expand_subfolders, folder, True), _ENTRY_SCHEMA
    ).where("NOT is_folder")
    path_sql = f"{quoted(folder.removesuffix('/'))} || below AS path"
    return files.selectExpr(
        path_sql, "timestamp_micros(modified_micros) AS modified_at"
    )
