"""Verify that every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import ReferenceSqlRunner, assert_same_rows
from wardhouse import plain_sql
from wardhouse.catalog import jobs

JOBS = jobs()
JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in plain_sql.statements()]
JOBS_WITH_FIXED_ROWS = [
    "build_marts",
    "cms122_funnel",
    "cms122_numerator_breakdown",
    "cms122_rate",
    "cms122_stratified",
    "hba1c_histogram",
    "hba1c_summary",
    "ingest_stages",
    "measures_by_year",
    "raw_checkpoint",
    "staging_checkpoint",
    "staging_tests",
    "value_set_usage",
]


def run_jobs_concurrently(spark, input_dir, job_names):
    """Run the jobs in a thread pool, since each spends most of its time waiting on small Spark stages."""
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, input_dir).toArrow(), JOBS[name])
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_samples(spark, data_dir):
    yield from run_jobs_concurrently(spark, data_dir, JOBS_WITH_REFERENCE_SQL)


@pytest.fixture(scope="module")
def on_awkward_rows(hot_spark, awkward_dir):
    yield from run_jobs_concurrently(hot_spark, awkward_dir, JOBS_WITH_REFERENCE_SQL)


@pytest.fixture(scope="module")
def on_nothing(spark, empty_dir):
    yield from run_jobs_concurrently(spark, empty_dir, JOBS_WITH_FIXED_ROWS)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_sample_tables(on_samples, sql, name):
    assert_same_rows(on_samples[name].result(), sql.result(name))


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_edge_case_rows_with_all_keys_hot(
    on_awkward_rows, awkward_sql, name
):
    expected = awkward_sql.result(name)
    assert expected.num_rows > 0
    assert_same_rows(on_awkward_rows[name].result(), expected)


@pytest.mark.parametrize("name", JOBS_WITH_FIXED_ROWS)
def test_matches_sql_on_empty_tables(on_nothing, empty_dir, name):
    assert_same_rows(
        on_nothing[name].result(), ReferenceSqlRunner(empty_dir).result(name)
    )


def test_standalone_sql_requires_only_input_tables(data_dir, sql):
    standalone_result = (
        ReferenceSqlRunner(data_dir)
        .connection.sql(plain_sql.build_standalone_sql("cms122_by_person"))
        .to_arrow_table()
    )
    assert_same_rows(standalone_result, sql.result("cms122_by_person"))
