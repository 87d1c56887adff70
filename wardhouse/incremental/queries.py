"""Incremental jobs over all bundles in `data_dir`. Each job computes supersession itself.

Tables are written to the warehouse at `target`, which defaults to a temporary warehouse.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wardhouse.incremental.measure import MeasureTable
from wardhouse.incremental.observations import ObservationTable, split_by_load_time
from wardhouse.measures.period import DEFAULT_PERIOD, Period
from wardhouse.sources.tables import open_tables, open_target_warehouse
from wardhouse.terminology.value_sets import Terminology

# Cutoffs for the monthly merges after the measurement year. The measure is first published at the last one.
MERGE_CUTOFFS = tuple(datetime(2025, month, 1, tzinfo=UTC) for month in (1, 2, 3))


def incremental_observation_merge(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = MERGE_CUTOFFS,
    target: str | None = None,
) -> DataFrame:
    """Merge the loads into the observation table in batches split at `cutoffs`, and return the resulting rows."""
    table = ObservationTable(open_target_warehouse(spark, target))
    for batch_number, batch in enumerate(
        split_by_load_time(open_tables(spark, data_dir).read("raw_bundles"), cutoffs), 1
    ):
        table.merge(batch_number, batch)
    return table.read().select(
        "raw_bundle_id",
        "entry_index",
        "batch_number",
        "observation_id",
        "patient_id",
        "status",
        "observation_code",
        "effective_datetime",
        "value_quantity",
    )


def incremental_cms122_refresh(
    spark: SparkSession,
    data_dir: str,
    published_at: datetime = MERGE_CUTOFFS[-1],
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Publish the diabetes measure as of `published_at`, merge late-arriving loads, and return the changes."""
    tables = open_tables(spark, data_dir)
    measure = MeasureTable(
        open_target_warehouse(spark, target), Terminology.of(tables), period
    )
    on_time_bundles, late_bundles = split_by_load_time(
        tables.read("raw_bundles"), [published_at]
    )
    measure.merge(on_time_bundles)
    return measure.merge(late_bundles)
