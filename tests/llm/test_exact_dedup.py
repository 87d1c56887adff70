from collections import Counter
from hashlib import sha256
from random import Random

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    edge_case_rows,
    random_text,
    split_words,
)
from wardhouse.llm import exact_dedup
from wardhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    find_first_occurrences,
)
from wardhouse.llm.jobs import exact_duplicates


def expected_groups(rows: list[tuple]) -> Counter:
    groups: dict[str, list] = {}
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups.setdefault("".join(split_words(text)), []).append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0, sha256(content.encode()).hexdigest())
        for content, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


def actual_groups(documents, **options) -> Counter:
    return Counter(
        map(
            tuple,
            exact_duplicate_groups(documents, **options).drop("row_key").collect(),
        )
    )


def test_sample_corpus_matches_reference_sql(spark, data_dir, sql):
    assert_same_rows(exact_duplicates(spark, data_dir), sql.result("exact_duplicates"))


def test_hash_collisions_do_not_merge_distinct_content():
    assert find_first_occurrences([b"a", b"b", b"a", b"", b"b", b""], [7] * 6) == [
        0,
        1,
        0,
        3,
        1,
        3,
    ]


def test_oversized_buckets_are_repartitioned(spark, everything_hot, monkeypatch):
    rng = Random(1)
    texts = [random_text(rng, 30) for _ in range(150)]
    rows = make_document_rows(
        rng.choice([texts[0], rng.choice(texts)]) + " " * rng.randrange(3)
        for _ in range(600)
    )
    depths = []
    original_partition = exact_dedup._partition
    monkeypatch.setattr(
        exact_dedup,
        "_partition",
        lambda *args: depths.append(args[2]) or original_partition(*args),
    )
    assert actual_groups(
        make_documents_df(spark, rows).repartition(8), bucket_bytes=3000
    ) == expected_groups(rows)
    assert max(depths) >= 2


@pytest.mark.parametrize("bucket_bytes", [exact_dedup.BUCKET_BYTES, 100])
def test_edge_case_rows(odd_documents, bucket_bytes):
    assert actual_groups(odd_documents, bucket_bytes=bucket_bytes) == expected_groups(
        edge_case_rows()
    )


def test_keeps_longest_duplicate_and_preserves_columns(odd_documents):
    deduplicated_df = drop_exact_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [3, 6, 7, 7, None, -(2**63), 2**63 - 1, 8]
    )


def test_empty_input(no_documents):
    assert not actual_groups(no_documents)
