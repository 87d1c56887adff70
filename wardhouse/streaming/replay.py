"""Replay stored data through a streaming job to check its output and restart behaviour before deployment.

Every row is delivered unchanged, in one of several chunks. The job is stopped after each chunk and
resumed from its checkpoint. Stream sources and warehouses are created in scratch space.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.ingestion.loader import Loader
from wardhouse.ingestion.stages import deduplicate_deliveries
from wardhouse.session import run_in_parallel
from wardhouse.sources.scratch import new_scratch_path
from wardhouse.sources.tables import Tables
from wardhouse.sources.uploads import write_files
from wardhouse.sources.warehouse import Warehouse
from wardhouse.streaming.job import RawStreamSource, StreamJob
from wardhouse.streaming.landing import FileIngestion

# Split all bundles into two chunks, each with a mix of old and new loads.
OUT_OF_ORDER_FILTERS = ("hash(raw_bundle_id) < 0", "hash(raw_bundle_id) >= 0")


def build_time_range_filters(
    df: DataFrame, timestamp_column: str, num_ranges: int
) -> list[str]:
    """Return SQL predicates that split `df` into `num_ranges` consecutive time ranges with similar row counts."""
    percentiles = ", ".join(str(i / num_ranges) for i in range(1, num_ranges))
    boundaries = df.selectExpr(
        f"percentile_approx(unix_seconds({timestamp_column}), array({percentiles}))"
    ).collect()[0][0] or [0]
    range_index_expr = " + ".join(
        f"int(unix_seconds({timestamp_column}) > {boundary})" for boundary in boundaries
    )
    return [f"{range_index_expr} = {range_index}" for range_index in range(num_ranges)]


def replay_raw_rows(
    source_tables: Tables,
    job_factory: Callable[[Warehouse], StreamJob],
    chunk_filters: Sequence[str] = OUT_OF_ORDER_FILTERS,
    table_names: Sequence[str] = ("raw_bundles",),
    read_stream: Callable[[RawStreamSource], DataFrame] = RawStreamSource.read,
) -> DataFrame:
    """Replay the named raw tables through a job and return its output. `read_stream` builds the input stream."""
    spark = source_tables.spark
    warehouse_root = new_scratch_path(spark, "warehouse")
    stream_source = RawStreamSource(spark, new_scratch_path(spark, "feed"))

    def write_chunk(chunk: tuple[str, str]) -> None:
        table, chunk_filter = chunk
        source_tables.read(table).where(chunk_filter).write.parquet(
            *stream_source.parts(table), mode="append"
        )

    for chunk_filter in chunk_filters:
        run_in_parallel(
            spark, write_chunk, [(table, chunk_filter) for table in table_names]
        )
        job = job_factory(Warehouse(spark, warehouse_root))
        job.catch_up(read_stream(stream_source))
    return job.result()


def replay_deliveries(deliveries: DataFrame, num_chunks: int = 3) -> DataFrame:
    """Write (file_name, content, arrived_at) rows as landing files in arrival order and return the `FileIngestion` result."""
    spark = deliveries.sparkSession
    warehouse_root = new_scratch_path(spark, "warehouse")
    landing_folder = new_scratch_path(spark, "landing")
    for chunk_filter in build_time_range_filters(deliveries, "arrived_at", num_chunks):
        write_files(
            deduplicate_deliveries(deliveries.where(chunk_filter)).withColumn(
                "folder", F.lit(landing_folder)
            )
        )
        job = FileIngestion(Loader(Warehouse(spark, warehouse_root)), landing_folder)
        job.catch_up(job.source())
    return job.result()
