"""Compare streaming replays that have no reference SQL query against brute-force implementations."""

from collections import defaultdict

import pytest

from tests import brute_force
from tests import made_up as m
from tests.comparison import assert_same_rows
from wardhouse.streaming import queries
from wardhouse.streaming.subscriptions import TOPICS


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_streaming_measure_matches_batch_build(spark, folder, tmp_path):
    expected = brute_force.expected_measure_state(
        tmp_path, folder, m.read_rows(folder, "raw_bundles")
    )
    assert_same_rows(queries.stream_cms122_status(spark, folder), expected)


def test_each_change_emits_exactly_one_notification(spark, folder):
    expected = []
    for topic, stage in TOPICS.items():
        versions = defaultdict(dict)
        for row in sorted(
            m.read_rows(folder, stage.table), key=lambda row: row[stage.id_column]
        ):
            for _, resource in brute_force.extract_resources(row):
                if (
                    resource.get("resourceType") == stage.resource_type
                    and resource.get("id") is not None
                ):
                    versions[resource["id"]][row["datetime_loaded"]] = (
                        row[stage.id_column],
                        resource,
                    )
        for resource_id, versions_by_load_time in versions.items():
            previous = None
            for _, (raw_id, resource) in sorted(versions_by_load_time.items()):
                if resource != previous:
                    expected.append(
                        (topic, resource_id, "update" if previous else "create", raw_id)
                    )
                previous = resource
    notifications_df = queries.stream_topic_subscriptions(spark, folder)
    unfiltered_notifications_df = notifications_df.where(
        "subscriber IN ('patient_index', 'provider_directory')"
    )
    actual = unfiltered_notifications_df.select(
        "topic", "resource_id", "interaction", "raw_id"
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
