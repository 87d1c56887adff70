"""List and read landed files with Spark's built-in `binaryFile` and `text` sources.

As elsewhere in Spark, a file or folder whose stored name starts with `.` or `_` is treated as hidden.
`wardhouse.sources.uploads` encodes these and all other unsafe names when storing files.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.operators.frames import union_by_name, summarize
from wardhouse.sources.schemas import create_literal_df
from wardhouse.sources.scratch import materialize
from wardhouse.sources.uploads import decode_file_name_sql

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Broadcast up to this many paths to avoid shuffling file contents.
MAX_BROADCAST_PATHS = 1_000_000
# Target input size per task, since each task that reads landed files writes one data file.
FILES_PER_TASK = 1_000
BYTES_PER_TASK = 128 * 2**20
# Senders do not write checksum files, and Hadoop's checksum lookup fails on names containing a colon.
_RAW_LOCAL_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def uri_to_path_sql(uri: str) -> str:
    """Return SQL that decodes a percent-encoded URI to a file system path, with one slash if it has no authority."""
    return f"regexp_replace(url_decode(replace({uri}, '+', '%2B')), '^([^:/]+):///', '$1:/')"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    return F.broadcast(df) if row_count <= MAX_BROADCAST_PATHS else df


def _list_input_files(df: DataFrame) -> list[str]:
    """Return the same files as `DataFrame.inputFiles` without making one JVM call per file."""
    joined_uris = df.sparkSession._jvm.scala.Predef.genericWrapArray(
        df._jdf.inputFiles()
    ).mkString("\n")
    return joined_uris.split("\n") if joined_uris else []


class LandedFiles:
    """A snapshot of the files under `paths`, listed recursively. The paths must exist."""

    def __init__(self, spark: SparkSession, paths: Iterable[str]):
        self._spark = spark
        reader = spark.read.options(
            **_RAW_LOCAL_FILES, recursiveFileLookup=True
        ).schema(BINARY_FILE_SCHEMA)
        self._files = reader.load([escape_glob(path) for path in paths], "binaryFile")

    def listing(self) -> DataFrame:
        """Return each file's path, file_name, size_bytes and modified_at (null for empty files)."""
        # A scan skips empty files, so take the full set of paths from its file index.
        uris_df = create_literal_df(
            self._spark,
            [(uri,) for uri in _list_input_files(self._files)],
            "uri string",
        )
        # Reading size and modification time does not open the files, so one task per core is enough.
        metadata_df = self._files.drop("content").coalesce(
            self._spark.sparkContext.defaultParallelism
        )
        union_df = union_by_name(
            [uris_df.selectExpr(f"{uri_to_path_sql('uri')} AS path"), metadata_df]
        )
        files = summarize(
            union_df,
            ["path"],
            size_bytes="coalesce(max(length), 0)",
            modified_at="max(modificationTime)",
        )
        return files.selectExpr("*", f"{decode_file_name_sql('path')} AS file_name")

    def read_texts(self, selected_files: DataFrame) -> DataFrame:
        """Read a materialized subset of the listing as rows of (file_name, 1-based position, content bytes).

        Each file yields one row, or one row per non-blank line if its `by_line` column is true.
        """
        file_count, total_bytes, min_modified_micros, max_size, line_delimited_paths = (
            selected_files.selectExpr(
                "count_if(NOT by_line)",
                "sum(size_bytes) FILTER (WHERE NOT by_line)",
                "min(unix_micros(modified_at)) FILTER (WHERE NOT by_line)",
                "max(size_bytes) FILTER (WHERE NOT by_line)",
                "collect_list(path) FILTER (WHERE by_line AND size_bytes > 0)",
            ).first()
        )
        whole_files = selected_files.where("NOT by_line")
        content_dfs = [
            whole_files.where("size_bytes = 0").selectExpr(
                "file_name", "1L AS position", "X'' AS content"
            )
        ]
        if min_modified_micros is not None:
            # This filter is pushed down to the file index, so older or larger files are never opened.
            candidates = self._files.where(
                f"_metadata.file_modification_time >= timestamp_micros({min_modified_micros}) AND _metadata.file_size <= {max_size}"
            )
            min_tasks = 4 * self._spark.sparkContext.defaultParallelism
            candidates = candidates.coalesce(
                max(
                    file_count // FILES_PER_TASK,
                    total_bytes // BYTES_PER_TASK,
                    min_tasks,
                )
            )
            matched_df = candidates.join(
                _broadcast_if_small(
                    whole_files.select("path", "file_name"), file_count
                ),
                "path",
            )
            content_dfs.append(
                matched_df.selectExpr("file_name", "1L AS position", "content")
            )
        if line_delimited_paths:
            content_dfs.append(self._numbered_lines(line_delimited_paths))
        return union_by_name(content_dfs)

    def _numbered_lines(self, paths: list[str]) -> DataFrame:
        """Read and number non-blank lines. Large files span several splits, so a first pass counts lines per split."""
        lines = (
            self._spark.read.options(**_RAW_LOCAL_FILES)
            .text([escape_glob(path) for path in paths], lineSep="\n")
            .where(r"value RLIKE r'\S'")
            .selectExpr(
                "_metadata.file_path AS uri",
                "_metadata.file_block_start AS split",
                "monotonically_increasing_id() AS serial",
                "CAST(value AS BINARY) AS line",
            )
        )
        splits = materialize(
            summarize(
                lines, ["uri", "split"], first_serial="min(serial)", lines="count(*)"
            ).selectExpr(
                "*",
                "sum(lines) OVER (PARTITION BY uri ORDER BY split) - lines AS lines_before",
                f"{decode_file_name_sql(uri_to_path_sql('uri'))} AS file_name",
            )
        )
        line_in_split = "serial - first_serial + 1"
        error_sql = "raise_error(uri || ' changed while it was being loaded')"
        return lines.join(
            _broadcast_if_small(splits, splits.count()), ["uri", "split"], "left"
        ).selectExpr(
            "file_name",
            f"IF({line_in_split} BETWEEN 1 AND lines, lines_before + {line_in_split}, {error_sql}) AS position",
            "IF(endswith(line, X'0D'), substr(line, 1, length(line) - 1), line) AS content",
        )
