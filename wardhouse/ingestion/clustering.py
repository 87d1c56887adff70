"""Cluster raw tables by source file so that lookups by file scan less data."""

import math

from pyspark.sql import DataFrame

from wardhouse.ingestion.stages import Stage
from wardhouse.operators.frames import summarize
from wardhouse.sources.warehouse import Warehouse

# Target document bytes per data file. Measured before compression because tasks sort uncompressed data.
DATA_FILE_BYTES = 128 << 20


def recluster(warehouse: Warehouse, stage: Stage) -> DataFrame:
    """Rewrite the stage's raw table, range-partitioned and sorted by source_filename.

    The range key also includes the row id, so a very large source file can span several data files.
    """
    raw = warehouse.read(stage.table)
    document_bytes = raw.selectExpr(
        "coalesce(sum(octet_length(raw_bundle)), 0)"
    ).first()[0]
    num_partitions = max(
        math.ceil(document_bytes / DATA_FILE_BYTES),
        warehouse.spark.sparkContext.defaultParallelism,
    )
    cluster_keys = ["source_filename", stage.id_column]
    clustered = raw.repartitionByRange(
        num_partitions, *cluster_keys
    ).sortWithinPartitions(*cluster_keys)
    warehouse.rewrite(stage.table, warehouse.parts(stage.table), clustered)
    return warehouse.read(stage.table)


def layout_report(raw: DataFrame) -> DataFrame:
    """Report the row count, size and number of data files for each source file in a stored raw table."""
    with_file_info = raw.selectExpr(
        "*", "octet_length(raw_bundle) AS size", "_metadata.file_path AS data_file"
    )
    return summarize(
        with_file_info,
        ["source_filename"],
        row_count="count(*)",
        live_count="count_if(NOT is_superseded)",
        document_bytes="sum(size)",
        first_loaded_at="min(datetime_loaded)",
        last_loaded_at="max(datetime_loaded)",
        data_file_count="count(DISTINCT data_file)",
    )
