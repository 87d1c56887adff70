"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table outlives any executor, can be read column by column, and tells the optimizer its
true size. A session on a single machine that names no folder uses the temporary one. Only folders
that this module has made are ever removed.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardhouse.session import is_local
from wardhouse.sources.folders import TemporaryFolder

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch scope", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return root or Path(tempfile.gettempdir()).as_uri()


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    root = _get_scratch_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        _application_folders[key] = TemporaryFolder(spark, root)
    return _application_folders[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up with the current `scratch_scope`, or otherwise on application exit."""
    folder = _scope_folder.get() or _get_application_folder(spark)
    return f"{folder.uri}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit, so long-running jobs do not fill the disk."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark))
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.discard()


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Eagerly write `rows` to a scratch Parquet table and read it back, truncating the lineage."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)
