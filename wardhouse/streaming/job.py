"""Shared streaming infrastructure: sources, checkpointing and exactly-once batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardhouse.session import shuffling_into, get_state_partitions
from wardhouse.sources.folders import Folder
from wardhouse.sources.keyed_table import KeyedTable
from wardhouse.sources.schemas import SCHEMAS
from wardhouse.sources.scratch import scratch_scope
from wardhouse.sources.warehouse import Commit, Warehouse


class RawStreamSource:
    """Stream raw tables from Parquet files that arrive in a subfolder named after each table."""

    def __init__(
        self, spark: SparkSession, folder: str, max_files_per_batch: int | None = None
    ):
        self.spark = spark
        self._folder = folder
        self._options = (
            {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
        )

    def read(self, table: str = "raw_bundles") -> DataFrame:
        Folder(self.spark, *self.parts(table)).create()
        return (
            self.spark.readStream.schema(SCHEMAS[table])
            .options(**self._options)
            .parquet(*self.parts(table))
        )

    def parts(self, table: str) -> list[str]:
        return [f"{self._folder}/{table}"]


class StreamJob(ABC):
    """A streaming job that writes warehouse tables and resumes when restarted on the same warehouse.

    The batch ID is committed together with the batch's rows, so a batch that Spark replays after
    a crash is detected and not applied twice.
    """

    name: str
    output_mode = "append"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @property
    def checkpoint_folder(self) -> str:
        return f"{self.warehouse.root}/streams/{self.name}"

    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return source

    @abstractmethod
    def apply(self, commit: Commit, batch: DataFrame, batch_id: int) -> None:
        """Write the changes from one micro-batch of `transform` output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def compact(self) -> None:
        """Compact the small files written by micro-batches."""
        self.warehouse.compact(self.name)

    def start(self, source: DataFrame, **trigger) -> StreamingQuery:
        """Start the job with a trigger such as `processingTime='1 minute'`."""
        return self._writer(source, **trigger).start()

    def _writer(self, source: DataFrame, **trigger) -> DataStreamWriter:
        writer = (
            self.transform(source)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
        )
        return writer.trigger(**trigger).option(
            "checkpointLocation", self.checkpoint_folder
        )

    def catch_up(self, source: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(source, availableNow=True).awaitTermination()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.warehouse.progress(self.name):
            # Spark commits a batch's state only if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.warehouse.spark), self.warehouse.commit() as commit:
            self.apply(commit, batch, batch_id)
            commit.mark(self.name, batch_id)
        self.compact()


class UpsertJob(StreamJob):
    """A streaming job that maintains one row per key, by default by upserting each batch's updated groups."""

    keys: Sequence[str]
    output_mode = "update"

    def __init__(self, warehouse: Warehouse, num_buckets: int | None = None):
        super().__init__(warehouse)
        self.table = KeyedTable(warehouse, self.name, self.keys, num_buckets)

    def apply(self, commit: Commit, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(commit, batch)

    def result(self) -> DataFrame:
        return self.table.read()

    def compact(self) -> None:
        self.table.compact()


class StatefulAggregationJob(UpsertJob):
    """An upsert job that keeps its aggregates in Spark's state store.

    `get_state_partitions` determines the number of state partitions and table buckets. A resumed
    job keeps its original counts.
    """

    def __init__(self, warehouse: Warehouse):
        self._partitions = get_state_partitions(warehouse.spark)
        super().__init__(warehouse, self._partitions)

    def start(self, source: DataFrame, **trigger) -> StreamingQuery:
        writer = self._writer(source, **trigger)
        with shuffling_into(source.sparkSession, self._partitions):
            return writer.start()
