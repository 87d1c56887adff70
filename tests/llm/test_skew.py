"""Verify that duplicate rows, which share an ID and therefore every join key, are still spread across partitions."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpus import random_text
from wardhouse.llm.style_tree import extract_main_text
from wardhouse.llm.substring_dedup import remove_repeated_passages
from wardhouse.operators.skew import HOT_KEY_ROWS_SETTING
from wardhouse.session import configure
from wardhouse.sources.schemas import create_literal_df
from wardhouse.sources.scratch import materialize

DUPLICATE_COUNT = 1000
SMALL_SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_ROWS_SETTING: "100",
}


@pytest.fixture(scope="module")
def repeated(spark) -> DataFrame:
    session = configure(spark.newSession())
    for key, value in SMALL_SCALE_SETTINGS.items():
        session.conf.set(key, value)
    df = create_literal_df(
        session,
        [(7, random_text(Random(1), 60))] * DUPLICATE_COUNT,
        "doc_id long, text string",
    )
    return materialize(df.repartition(8))


def assert_balanced_partitions(df: DataFrame, expected_text: str) -> None:
    actual = df.select("text", F.spark_partition_id().alias("task")).collect()
    assert [row.text for row in actual] == [expected_text] * DUPLICATE_COUNT
    assert max(Counter(row.task for row in actual).values()) <= DUPLICATE_COUNT / 2


def test_passage_removal_avoids_partition_skew(repeated):
    assert_balanced_partitions(remove_repeated_passages(repeated), "")


def test_main_text_extraction_avoids_partition_skew(repeated):
    pages = repeated.selectExpr(
        "doc_id AS page_id", "'a.example' AS url", "'<article>' || text AS html"
    )
    assert_balanced_partitions(extract_main_text(pages), repeated.first().text)
