import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    edge_case_rows,
    read_sample_rows,
)
from wardhouse.llm import language
from wardhouse.llm.jobs import language_predictions
from wardhouse.llm.language import ContextTree, LanguageModels, text_code_lengths

TRAINING_ROWS = [
    (1, "the cat sat on the mat and then the cat ran", "en", None),
    (2, "that is the thing", "en", None),
    (3, "die Katze saß auf der Matte und lief dann über die Straße", "de", None),
    (4, "never learned", None, None),
]


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    def extract_ngrams(document: str) -> list[tuple[bytes, int]]:
        data = b"\xff" * order + document.encode()
        return [(data[i - order : i], data[i]) for i in range(order, len(data))]

    counts_by_context = defaultdict(Counter)
    for context, byte in (
        ngram for document in training_texts for ngram in extract_ngrams(document)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in extract_ngrams(text):
        excluded = set()
        for byte_counts in filter(
            None, (counts_by_context[context[start:]] for start in range(order + 1))
        ):
            total = len(byte_counts) + sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            )
            bits += math.log2(total / (byte_counts[byte] or len(byte_counts)))
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_bytewise_reference_coder(spark, order):
    texts = ["the mat", "über die Matte", "then 中 Qz", "t"]
    models = LanguageModels.train(make_documents_df(spark, TRAINING_ROWS), order)
    for row in models.identify(
        make_documents_df(spark, make_document_rows(texts)).coalesce(1)
    ).collect():
        bits_by_lang = {
            name: reference_code_length(
                [text for _, text, lang, _ in TRAINING_ROWS if lang == name],
                texts[row.doc_id],
                order,
            )
            for name in ("de", "en")
        }
        assert (row.lang_pred, row.bits) == (
            min(bits_by_lang, key=bits_by_lang.get),
            pytest.approx(min(bits_by_lang.values())),
        )
        assert row.score == pytest.approx(
            1 / sum(2 ** (row.bits - bits) for bits in bits_by_lang.values())
        )


def test_pruned_tree_probabilities_sum_to_one(spark):
    models = LanguageModels.train(
        make_documents_df(spark, TRAINING_ROWS), order=3, max_grams=60
    )
    assert sum(len(ngrams) for _, ngrams, _ in models.statistics.values()) == 60
    for context in (b"the", b"e c", b"xyz"):
        ngrams = (int.from_bytes(context) << 8) + np.arange(256)
        assert np.exp2(
            -ContextTree(*models.statistics["en"]).code_lengths(ngrams)
        ).sum() == pytest.approx(1)


def test_chunked_scoring_matches_unchunked_scoring(spark, monkeypatch):
    trees = [
        ContextTree(
            *LanguageModels.train(make_documents_df(spark, TRAINING_ROWS)).statistics[
                "en"
            ]
        )
    ]
    texts = [b"the cat ran " * 9, b"", b"mat", b"that is the cat"]
    unchunked_lengths = text_code_lengths(trees, 4, texts)
    monkeypatch.setattr(language, "_BYTES_AT_ONCE", 7)
    assert text_code_lengths(trees, 4, texts) == pytest.approx(unchunked_lengths)


def test_identifies_language_of_held_out_documents(spark, data_dir):
    labels = {doc_id: lang for doc_id, _, lang, _ in read_sample_rows(data_dir)}
    predictions = language_predictions(spark, data_dir).collect()
    held_out_matches = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and len(held_out_matches) == pytest.approx(
        len(labels) / 4, rel=0.2
    )
    assert np.mean(held_out_matches) >= 0.97


def test_edge_case_rows(odd_documents):
    predictions = LanguageModels.train(odd_documents).identify(odd_documents).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        row[0] for row in edge_case_rows()
    )
    assert {
        (row.doc_id, row.score, row.bits)
        for row in predictions
        if row.lang_pred == "und"
    } == {(doc_id, 0, None) for doc_id in (1, 2, 3, None)}


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(spark):
    models = LanguageModels.train(
        make_documents_df(spark, [(1, "same", "b", None), (2, "same", "a", None)])
    )
    predictions = (
        models.identify(
            make_documents_df(spark, make_document_rows(["12 + 3 🙂", "中"]))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.score) for row in predictions] == [
        ("und", 0),
        ("a", 0.5),
    ]


def test_empty_input(no_documents, odd_documents):
    models = LanguageModels.train(no_documents)
    assert models.identify(no_documents).count() == 0
    assert {row.lang_pred for row in models.identify(odd_documents).collect()} == {
        "und"
    }
