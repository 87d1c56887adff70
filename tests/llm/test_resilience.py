"""Verify that results are unchanged when lost shuffle output is recomputed."""

import pytest

from tests.comparison import assert_same_rows
from tests.test_resilience import losing_shuffle_output
from wardhouse.llm import jobs


@pytest.mark.parametrize(
    "job",
    [
        jobs.near_duplicates,
        jobs.exact_duplicates,
        jobs.repeated_passages,
        jobs.source_mix,
        jobs.shard_assignments,
    ],
)
def test_salted_joins_spills_and_prefix_sums_recover_from_shuffle_loss(
    spark, hot_spark, data_dir, job
):
    with losing_shuffle_output(hot_spark, seconds_apart=0.15) as shuffle_losses:
        actual = job(hot_spark, data_dir).toArrow()
    assert shuffle_losses
    assert_same_rows(actual, job(spark, data_dir))
