from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from wardhouse.operators.components import connected_components
from wardhouse.operators.quantiles import describe_by_group
from wardhouse.operators.skew import find_hot_keys, skew_aware_join
from wardhouse.operators.timeline import (
    Timeline,
    running_max,
    running_min,
    total,
    with_next_event,
)
from wardhouse.sources.schemas import create_literal_df
from wardhouse.sources.scratch import materialize

KEYS = ["hot"] * 6 + ["a", "b", "c", "", None, None]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, everything_hot, how):
    rng = Random(1)
    df = create_literal_df(
        spark,
        [(rng.randrange(3), rng.choice(KEYS)) for _ in range(200)],
        "n int, key string",
    )
    lookup_df = create_literal_df(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
        "key string, x int",
    )
    expected_df = df.join(lookup_df, "key", how)
    salted_df = skew_aware_join(materialize(df), lookup_df, ["key"], how)
    assert salted_df.columns[:2] == ["n", "key"]
    assert_same_rows(salted_df.select(expected_df.columns), expected_df)


def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, everything_hot
):
    duplicates_df = materialize(
        spark.range(8000, numPartitions=8).selectExpr("'hot' AS key")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = skew_aware_join(
            duplicates_df,
            create_literal_df(spark, [("hot", 1)], "key string, x int"),
            ["key"],
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) <= 4000


def test_hot_key_in_single_small_file_is_salted_at_default_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = materialize(
        session.range(400_000, numPartitions=1).selectExpr("id", "'hot' AS key")
    )
    joined_df = skew_aware_join(
        df, create_literal_df(session, [("hot", 1)], "key string, x int"), ["key"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (sum(partition_sizes), len(partition_sizes)) == (400_000, 8)
    assert max(partition_sizes) <= 100_000


def test_find_hot_keys_returns_none_for_unique_keys(spark, everything_hot):
    assert find_hot_keys(materialize(spark.range(1000)), ["id"]) is None


def test_running_aggregates_match_brute_force(spark, hot_and_cold):
    rng = Random(2)
    rows = [
        (rng.choice(KEYS), ts, rng.choice([None, *range(-5, 50)])) for ts in range(300)
    ]
    rows += [("never hot", 300, 1), ("never hot", 301, 2)]
    timeline = Timeline.of(
        create_literal_df(spark, rows, "key string, at int, x int"), ["key"], ["at"]
    )
    actual_df = (
        timeline.before(sum_before=total("x"), previous=running_max("struct(at, x)"))
        .after(least_after=running_min("x"))
        .rows.selectExpr("at", "sum_before", "previous.x", "least_after")
    )
    expected = []
    for key, ts, _ in rows:
        preceding = [x for k, t, x in rows if k == key and t < ts]
        following = [x for k, t, x in rows if k == key and t > ts and x is not None]
        expected.append(
            (
                ts,
                sum(filter(None, preceding)),
                preceding[-1] if preceding else None,
                min(following, default=None),
            )
        )
    assert sorted(map(tuple, actual_df.collect())) == expected


def test_with_next_event_returns_earliest_event_at_or_after_row(spark, hot_and_cold):
    rng = Random(3)
    rows = [(n, rng.choice(KEYS), rng.choice([None, *range(40)])) for n in range(200)]
    events = [(rng.choice(KEYS), rng.choice([None, *range(35)])) for _ in range(60)]
    actual_df = with_next_event(
        create_literal_df(spark, rows, "n int, key string, at int"),
        create_literal_df(spark, events, "key string, next int"),
        "key",
        "at",
        "next",
    )
    expected = [
        (
            n,
            key,
            ts,
            min(
                (
                    t
                    for k, t in events
                    if None not in (k, t, ts) and k == key and t >= ts
                ),
                default=None,
            ),
        )
        for n, key, ts in rows
    ]
    assert sorted(map(tuple, actual_df.collect())) == expected


def test_quantiles_are_exact(spark, hot_and_cold):
    rng = Random(4)
    rows = [
        (rng.choice(KEYS), rng.choice([None, 7.0, 7.0, rng.gauss(0, 9)]))
        for _ in range(500)
    ]
    rows.append(("single", 1.5))
    probabilities = {"least": 0, "median": 0.5, "p90": 0.9, "greatest": 1}
    actual = describe_by_group(
        create_literal_df(spark, rows, "key string, x double"),
        ["key"],
        "x",
        probabilities,
    ).collect()
    assert {row.key for row in actual} == {key for key, _ in rows}
    for row in actual:
        values = [x for key, x in rows if key == row.key and x is not None]
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            min(values),
            max(values),
        )
        assert row.mean_value == pytest.approx(np.mean(values))
        assert [row[name] for name in probabilities] == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )


def test_connected_components_match_brute_force(spark, hot_and_cold):
    rng = Random(5)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(90)]
    edges += [
        *zip(chain, chain[1:], strict=False),
        *((599, leaf) for leaf in range(500, 590)),
        (None, 3),
        (900, 900),
    ]
    components = []
    for edge in (set(edge) for edge in edges if None not in edge):
        components = [c for c in components if not c & edge] + [
            edge.union(*(c for c in components if c & edge))
        ]
    actual = connected_components(
        create_literal_df(spark, edges, "a int, b int"), "a", "b"
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, min(c)) for c in components for node in c if node != min(c)
    )


def test_connected_components_handles_empty_input(spark):
    assert (
        connected_components(
            create_literal_df(spark, [], "a int, b int"), "a", "b"
        ).count()
        == 0
    )
