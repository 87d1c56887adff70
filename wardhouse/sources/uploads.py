"""Write individual files to a landing folder from Spark tasks, which Spark's writers do not support."""

import hashlib
import re
import shutil
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

# File names that are safe in every file system and locale. Other names are percent-encoded and prefixed.
_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9 '._,()+@-]{0,199}")
_ENCODED_PREFIX = "%%"
_MAX_SEGMENT_LENGTH = 200


def encode_file_name(file_name: str) -> str:
    """Encode a file name as a relative storage path. Names too long for one segment are split into subfolders."""
    if _SAFE_NAME_PATTERN.fullmatch(file_name):
        return file_name
    encoded = quote(file_name, safe="")
    # Split from the end so that the file extension stays intact in the last segment.
    segment_ends = range(len(encoded), 0, -_MAX_SEGMENT_LENGTH) or [0]
    return "/".join(
        _ENCODED_PREFIX + encoded[max(end - _MAX_SEGMENT_LENGTH, 0) : end]
        for end in reversed(segment_ends)
    )


def decode_file_name_sql(path: str) -> str:
    """Build SQL that recovers the original file name from a path; the inverse of `encode_file_name`."""
    encoded = rf"replace(regexp_substr({path}, r'(?:/{_ENCODED_PREFIX}[^/]*)+\z'), '/{_ENCODED_PREFIX}')"
    return f"coalesce(try_url_decode({encoded}), substring_index({path}, '/', -1))"


def arrow_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a folder URI to a PyArrow file system and path for use in Python tasks."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", folder), safe=":/@"))


def _create_files(
    files_df: DataFrame, write_content: Callable[[pa.NativeFile, dict, Callable], None]
) -> int:
    """Create one file per (folder, file_name) row and return the number of files created.

    `folder` is a full URI. Files are sharded into subfolders by name hash, so that the folder can
    be listed in parallel. Writes are atomic and never overwrite an existing file,
    which makes task retries idempotent.
    """

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolve_folder = cache(arrow_folder)
        created_count = 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            filesystem, root = resolve_folder(row["folder"])
            shard = (
                f"{root}/{hashlib.sha256(row['file_name'].encode()).hexdigest()[:2]}"
            )
            path = f"{shard}/{encode_file_name(row['file_name'])}"
            temp_path = f"{shard}/.{uuid4().hex}.draft"
            if filesystem.get_file_info(path).type == fs.FileType.NotFound:
                filesystem.create_dir(path.rpartition("/")[0])
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    write_content(stream, row, resolve_folder)
                filesystem.move(temp_path, path)
                created_count += 1
        yield pa.record_batch({"created": [created_count]})

    return (
        files_df.mapInArrow(write_partition, "created bigint")
        .selectExpr("coalesce(sum(created), 0)")
        .collect()[0][0]
    )


def write_files(files_df: DataFrame) -> int:
    """Write (folder, file_name, content) rows as files, skipping existing ones. Return the number created."""
    binary_df = files_df.selectExpr(
        "folder", "file_name", "CAST(content AS BINARY) AS content"
    )
    return _create_files(binary_df, lambda stream, row, _: stream.write(row["content"]))


def copy_files(listing_df: DataFrame, target_folder_expr: str) -> int:
    """Copy listed files of any size, with the semantics of `write_files`. `target_folder_expr` is an SQL expression."""

    def copy(stream: pa.NativeFile, row: dict, resolve_folder: Callable) -> None:
        parent, _, name = row["path"].rpartition("/")
        filesystem, root = resolve_folder(parent)
        with filesystem.open_input_file(f"{root}/{name}") as source:
            shutil.copyfileobj(source, stream)

    files_df = listing_df.selectExpr(
        "path", "file_name", f"{target_folder_expr} AS folder"
    )
    return _create_files(
        files_df.repartition(
            listing_df.sparkSession.sparkContext.defaultParallelism, "file_name"
        ),
        copy,
    )
