from collections import Counter
from itertools import cycle
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    edge_case_rows,
    random_text,
    read_sample_rows,
    split_words,
)
from wardhouse.llm.jobs import source_mix
from wardhouse.llm.mixing import mix_sources, plan_mix, assign_cyclic_weights
from wardhouse.sources.schemas import create_literal_df


def expected_source_targets(sizes: dict, weights: dict) -> dict:
    capped: set = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        rate = remaining_budget / (
            sum(weight for source, weight in weights.items() if source not in capped)
            or 1
        )
        targets = {
            source: 3 * size if source in capped else rate * weights[source]
            for source, size in sizes.items()
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def assert_valid_mix(
    actual: list, rows: list[tuple], weights: dict | None = None
) -> None:
    assert Counter((row.doc_id, row.size) for row in actual) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, *_ in rows
    )
    sources = sorted(
        {row[3] for row in rows}, key=lambda source: (source is None, source)
    )
    sizes = {
        source: sum(len(split_words(row[1])) for row in rows if row[3] == source)
        for source in sources
    }
    for source, target in expected_source_targets(
        sizes, weights or dict(zip(sources, cycle([5, 2, 1])))
    ).items():
        source_rows = [row for row in actual if row.source == source]
        epochs = int(target // sizes[source]) if sizes[source] else 0
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            row.taken == row.size * row.repeats
            and epochs <= row.repeats <= min(epochs + 1, 3)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def plan_with_cyclic_weights(documents, **options):
    return plan_mix(documents, assign_cyclic_weights(documents, [5, 2, 1]), **options)


def test_sample_corpus_meets_source_targets(spark, data_dir):
    assert_valid_mix(source_mix(spark, data_dir).collect(), read_sample_rows(data_dir))


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    rng = Random(1)
    sources = Counter({"a": 2, "b": 25, "c": 300, "d": 60, None: 9}).elements()
    rows = [
        (n, random_text(rng, rng.randrange(40)), "en", source)
        for n, source in enumerate(sources)
    ]
    actual = plan_with_cyclic_weights(make_documents_df(spark, rows)).collect()
    assert_valid_mix(actual, rows)
    assert {row.source for row in actual if row.target == 3 * row.source_size} == {
        "a",
        "b",
        "d",
        None,
    }


def test_excludes_sources_with_zero_or_missing_weight(spark):
    rows = [(n, "one two three", "en", "abc"[n % 3]) for n in range(30)]
    weights = create_literal_df(
        spark, [("a", 1), ("b", 0), ("unused", 9)], "source string, weight int"
    )
    assert_valid_mix(
        plan_mix(make_documents_df(spark, rows), weights).collect(),
        rows,
        {"a": 1, "b": 0, "c": 0},
    )


def test_sampling_is_weighted_by_quality(spark):
    documents = make_documents_df(spark, make_document_rows(["word"] * 8000))
    quality = F.expr("CASE doc_id % 4 WHEN 0 THEN 4 WHEN 1 THEN 1 WHEN 2 THEN 0 END")
    plan = plan_with_cyclic_weights(documents, budget_share=0.2, quality=quality)
    sample_counts = Counter(row.doc_id % 4 for row in plan.collect() if row.taken)
    assert set(sample_counts) == {0, 1}
    assert 1 - sample_counts[0] / 2000 == pytest.approx(
        (1 - sample_counts[1] / 2000) ** 4, abs=0.06
    )


def test_skips_oversized_document_and_fills_budget_with_shorter_ones(spark):
    documents = make_documents_df(
        spark, make_document_rows(["long " * 700] + ["short " * 10] * 30)
    )
    prefer_long_doc = F.expr("IF(doc_id = 0, 1e9, 1)")
    plan = plan_with_cyclic_weights(
        documents, budget_share=0.25, quality=prefer_long_doc
    ).collect()
    assert sum(row.taken for row in plan) == 250


def test_sample_depends_on_seed_but_not_partitioning(spark):
    documents = make_documents_df(
        spark, make_document_rows(f"text number {n}" for n in range(200))
    )

    def sample_ids(df, seed):
        return {
            row.doc_id
            for row in plan_with_cyclic_weights(
                df, budget_share=0.5, seed=seed
            ).collect()
            if row.taken
        }

    assert (
        sample_ids(documents, 0)
        == sample_ids(documents.repartition(5), 0)
        != sample_ids(documents, 1)
    )


def test_document_in_two_sources_is_included_for_each(spark):
    documents = make_documents_df(
        spark, [(1, "one two", "en", "a"), (1, "one two", "en", "b")]
    )
    assert sorted(
        mix_sources(documents, assign_cyclic_weights(documents, [1])).collect()
    ) == sorted(documents.collect())


def test_heavily_duplicated_row_is_spread_across_partitions(spark, everything_hot):
    documents = make_documents_df(spark, [(None, "one two", "en", "a")] * 200)
    mixed_df = mix_sources(documents, assign_cyclic_weights(documents, [1]))
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in mixed_df.select(F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 200 and max(partition_sizes.values()) < 70


def test_edge_case_rows(odd_documents):
    plan = plan_with_cyclic_weights(odd_documents).collect()
    assert_valid_mix(plan, edge_case_rows())
    mixed_df = mix_sources(
        odd_documents, assign_cyclic_weights(odd_documents, [5, 2, 1])
    )
    assert mixed_df.columns == odd_documents.columns
    planned_counts = Counter(row.doc_id for row in plan for _ in range(row.repeats))
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_counts


def test_empty_input(no_documents):
    assert plan_with_cyclic_weights(no_documents).count() == 0
