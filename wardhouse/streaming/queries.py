"""Replay each streaming job over the tables in `data_dir`, restarting it between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardhouse.ingestion.stages import RAW_TABLES, raw_rows
from wardhouse.measures.period import DEFAULT_PERIOD, Period
from wardhouse.sources.tables import open_tables, read_optional_table
from wardhouse.streaming.aggregates import (
    CurrentBundles,
    DailyEncounters,
    LatestHba1c,
    LoadQuality,
)
from wardhouse.streaming.measures import Cms122Status, EdAdmissions
from wardhouse.streaming.replay import (
    replay_deliveries,
    replay_raw_rows,
    build_time_range_filters,
)
from wardhouse.streaming.subscriptions import TopicSubscriptions
from wardhouse.terminology.value_sets import Terminology


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landing files exactly once as they arrive, and return each file's load status."""
    return replay_deliveries(open_tables(spark, data_dir).read("stage_files"))


def stream_current_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each patient's latest bundle as loads arrive out of order."""
    return replay_raw_rows(open_tables(spark, data_dir), CurrentBundles)


def stream_latest_hba1c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each patient's latest HbA1c value as bundles arrive, flagging poor control for care teams."""
    tables = open_tables(spark, data_dir)
    return replay_raw_rows(
        tables, partial(LatestHba1c, terminology=Terminology.of(tables))
    )


def stream_cms122_status(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Update the diabetes measure as bundles arrive, retracting contributions from superseded charts."""
    tables = open_tables(spark, data_dir)
    return replay_raw_rows(
        tables, partial(Cms122Status, terminology=Terminology.of(tables), period=period)
    )


def stream_ed_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ED visits to subsequent inpatient stays, regardless of arrival order."""
    tables = open_tables(spark, data_dir)
    return replay_raw_rows(
        tables, partial(EdAdmissions, terminology=Terminology.of(tables))
    )


def stream_daily_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters per day, facility and class as bundles arrive, deduplicating resent encounters."""
    return replay_raw_rows(open_tables(spark, data_dir), DailyEncounters)


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the row-level checks of both quality gates to each load as its bundles arrive."""
    return replay_raw_rows(open_tables(spark, data_dir), LoadQuality)


def stream_topic_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate notifications for new and changed patients and providers as loads arrive in order."""
    tables = open_tables(spark, data_dir)
    chunk_filters = build_time_range_filters(raw_rows(tables), "datetime_loaded", 2)
    job_factory = partial(
        TopicSubscriptions, registry=read_optional_table(tables, "subscriptions")
    )
    return replay_raw_rows(tables, job_factory, chunk_filters, RAW_TABLES, raw_rows)
