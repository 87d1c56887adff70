"""Verify that results stay correct when shuffle output is lost and must be recomputed."""

from contextlib import contextmanager
from threading import Event, Thread

import pytest

from tests.comparison import assert_same_rows
from wardhouse.catalog import jobs


@contextmanager
def losing_shuffle_output(spark, times=20, seconds_apart=0.5):
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()
    injected_failures = []

    def drop_shuffle_output():
        while len(injected_failures) < times and not stop_event.wait(seconds_apart):
            injected_failures.append(
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
            )

    thread = Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield injected_failures
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize("name", ["fact_condition", "care_episodes", "ingest_stages"])
def test_salted_joins_bucketed_windows_and_ingestion_recover_from_shuffle_loss(
    hot_spark, data_dir, sql, name
):
    with losing_shuffle_output(hot_spark) as injected_failures:
        actual = jobs()[name](hot_spark, data_dir).toArrow()
    assert injected_failures
    assert_same_rows(actual, sql.result(name))
