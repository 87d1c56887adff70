from collections import Counter
from random import Random

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpus import make_documents_df, make_document_rows, random_text
from wardhouse.llm.jobs import read_table
from wardhouse.sources.scratch import materialize


def ids_after_each_stage(spark, documents, data_dir) -> list[Counter]:
    """Count occurrences of each doc_id after each stage. After packing, count only pieces that start a document."""
    counts = []
    for name, stage in STAGES:
        result = materialize(stage(spark, documents, data_dir))
        if name == "packing":
            result = result.where("start = 0")
        else:
            assert result.dtypes == documents.dtypes
        counts.append(Counter(row.doc_id for row in result.select("doc_id").collect()))
        documents = result
    return counts


def test_each_stage_removes_only_expected_documents(spark, data_dir):
    rng = Random(1)
    clean = [random_text(rng, 3000) for _ in range(4)]
    # A synthetic toxic document, an exact duplicate with extra whitespace, and a near duplicate.
    injected = [
        f"{random_text(rng, 40)} you stupid idiot, you m0r0n",
        clean[0] + "\n",
        clean[1] + " more",
    ]
    actual = ids_after_each_stage(
        spark, make_documents_df(spark, make_document_rows(clean + injected)), data_dir
    )
    assert [sorted(ids.elements()) for ids in actual] == [
        [0, 1, 2, 3, 5, 6],
        [1, 2, 3, 5, 6],
        *[[1, 2, 3, 5]] * 3,
    ]


def test_packed_document_counts_match_mixed_counts(spark, data_dir):
    *filtered, mixed, packed = ids_after_each_stage(
        spark, read_table(spark, data_dir), data_dir
    )
    assert filtered[0].keys() > filtered[1].keys() > filtered[2].keys() > mixed.keys()
    assert max(mixed.values()) in (2, 3)
    assert (
        mixed
        == packed
        == Counter(
            row.doc_id for row in run(spark, data_dir).where("start = 0").collect()
        )
    )


@pytest.mark.parametrize(
    ("documents", "distinct_ids"), [("odd_documents", 7), ("no_documents", 0)]
)
def test_handles_edge_case_and_empty_inputs(
    spark, data_dir, request, documents, distinct_ids
):
    *_, deduplicated, mixed, packed = ids_after_each_stage(
        spark, request.getfixturevalue(documents), data_dir
    )
    assert len(deduplicated) == distinct_ids
    assert mixed == packed
