from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    edge_case_rows,
    random_text,
    split_words,
)
from wardhouse.llm.fm_index import SEPARATOR, FmIndex
from wardhouse.llm.jobs import repeated_passages
from wardhouse.llm.substring_dedup import remove_repeated_passages


def expected_dedup_results(rows: list[tuple], window: int) -> Counter:
    def sliding_windows(words: list[str]) -> list[str]:
        return [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text, *_ in rows]
    counts = Counter(
        passage for _, words in tokenized_docs for passage in sliding_windows(words)
    )
    results = Counter()
    for doc_id, words in tokenized_docs:
        removed_positions = {
            start + n
            for start, passage in enumerate(sliding_windows(words))
            if counts[passage] > 1
            for n in range(window)
        }
        remaining_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[
            doc_id,
            len(words),
            len(removed_positions),
            tuple(sorted(removed_positions)),
            remaining_text,
        ] += 1
    return results


def actual_dedup_results(documents, **options) -> Counter:
    return Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple(n for span in row.removed for n in range(*span)),
            row.text,
        )
        for row in remove_repeated_passages(documents, **options).collect()
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=150)
@given(st.randoms(), st.integers(1, 9), st.integers(1, 12), st.integers(1, 3))
def test_matching_statistics_agree_with_brute_force(
    seed_rng, alphabet_size, max_length, min_count
):
    rng = Random(seed_rng.random())
    text = [
        *rng.choices(
            range(alphabet_size + 1), [0.05] + [1] * alphabet_size, k=rng.randrange(700)
        ),
        SEPARATOR,
    ]
    query = text[rng.randrange(len(text)) :] + rng.choices(
        range(alphabet_size + 3), k=40
    )
    counts = Counter(
        tuple(text[start:end])
        for end in range(len(text))
        for start in range(max(end - max_length, 0), end)
    )

    def longest_match_length(start: int) -> int:
        prefixes = (
            tuple(query[start:stop])
            for stop in range(start + 1, min(start + max_length, len(query)) + 1)
        )
        return sum(
            SEPARATOR not in prefix and counts[prefix] >= min_count
            for prefix in prefixes
        )

    actual = FmIndex(np.array(text), max_length).matching_statistics(
        np.array(query), min_count
    )
    assert actual.tolist() == list(map(longest_match_length, range(len(query))))


def test_sample_corpus_matches_reference_sql(spark, data_dir, sql):
    assert_same_rows(
        repeated_passages(spark, data_dir), sql.result("repeated_passages")
    )


def test_removes_only_repeated_passages_of_at_least_35_words(spark):
    rng = Random(1)
    short = random_text(rng, 34)
    long = random_text(rng, 35)
    texts = [
        f"a {short} b",
        f"c {short} d",
        f"e {long} f",
        f"g\n{long.replace(' ', '  ')}",
        "x " * 35,
        "y " * 36,
    ]
    actual = (
        remove_repeated_passages(make_documents_df(spark, make_document_rows(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_removed for row in actual] == [0, 0, 35, 35, 0, 36]
    assert [row.text for row in actual[2:4]] == ["e f", "g"]


@pytest.mark.parametrize(
    ("window", "shard_words"), [(35, 500_000), (35, 3000), (6, 3000), (1, 3000)]
)
def test_duplicates_edits_and_frequent_passages_match_brute_force(
    spark, everything_hot, window, shard_words
):
    rng = Random(2)
    shared_passage = random_text(rng, 60)
    original_words = split_words(random_text(rng, 700))
    texts = [
        f"{random_text(rng, rng.randrange(30), 3)} {shared_passage} {random_text(rng, 25, 3)}"
        for _ in range(40)
    ]
    texts += [
        " ".join(
            word if rng.random() > 0.02 else random_text(rng, 1)
            for word in original_words
        )
        for _ in range(14)
    ]
    texts += [random_text(rng, 90)] * 30 + [
        (random_text(rng, 17) + " ") * 40,
        random_text(rng, 900, 2),
        random_text(rng, 300),
    ]
    rows = make_document_rows(texts)
    actual = actual_dedup_results(
        make_documents_df(spark, rows), window=window, shard_words=shard_words
    )
    assert actual == expected_dedup_results(rows, window)


def test_edge_case_rows(odd_documents):
    assert actual_dedup_results(odd_documents) == expected_dedup_results(
        edge_case_rows(), 35
    )


def test_empty_input(no_documents):
    assert not actual_dedup_results(no_documents)
