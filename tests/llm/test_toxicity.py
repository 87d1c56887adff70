"""Tests for toxicity scoring. All insults and obfuscated spellings are synthetic test data."""

from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    edge_case_rows,
    read_sample_table,
)
from wardhouse.llm.folding import CharFoldingTable
from wardhouse.llm.jobs import toxicity_scores
from wardhouse.llm.toxicity import SMOOTHING_WORDS, Lexicon, drop_toxic, score_documents
from wardhouse.sources.schemas import create_literal_df

LABEL_SCHEMA = "doc_id long, toxic int"


def values(spark, texts, column) -> list[float]:
    return [
        row[1]
        for row in sorted(
            make_documents_df(spark, make_document_rows(texts))
            .select("doc_id", column)
            .collect()
        )
    ]


def random_text(rng: Random, num_words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=3)) for _ in range(num_words))


@pytest.mark.parametrize(
    "disguise",
    ["IDIOT!", "1d10t", "idio7", "іdіоt", "ｉｄｉｏｔ", "id\u200biot", "idiot$$$"],
)
def test_folding_normalizes_obfuscated_spellings(disguise):
    assert CharFoldingTable().words(disguise) == ["idiot"]


def test_folding_preserves_numbers_and_accents():
    assert CharFoldingTable().words("455 tr@sh, $tupid Été") == [
        "455",
        "trash",
        "stupid",
        "été",
    ]


def test_density_sums_max_term_weight_per_word_excluding_exceptions(spark):
    lexicon = Lexicon(
        {"scum*": 0.5, "scumbag": 1.0, "loser": 0.25, "shut up": 0.125}, ["pond scum"]
    )
    weights = {
        "scum scum": 1.0,
        "5cumb4g": 1.0,
        "closer 1oser losers": 0.25,
        "Pond\nscum, scummy": 0.5,
        "shut   UP": 0.125,
        "shut upstairs": 0,
    }
    expected = [
        100 * weight / (len(text.split()) + SMOOTHING_WORDS)
        for text, weight in weights.items()
    ]
    assert values(spark, weights, lexicon.density()) == pytest.approx(expected)


def test_digit_one_matches_letter_l_in_terms_and_exceptions(spark):
    lexicon = Lexicon(
        {"kill yourself": 1.0, "clown": 1.0, "idiot": 1.0}, ["clown fish"]
    )
    expected = {
        "ki11 yourself": True,
        "k1l1 yourse1f": True,
        "c1own": True,
        "c1own fish": False,
        "ldlot": False,
    }
    assert [
        density > 0 for density in values(spark, expected, lexicon.density())
    ] == list(expected.values())


def test_score_reflects_term_density_across_full_text(spark):
    filler = "plain words " * 2000
    texts = [
        "you stupid idiot",
        filler + "you stupid idiot",
        filler + "idiot " * 100,
        "empty the trash can",
    ]
    assert [score >= 0.5 for score in values(spark, texts, Lexicon().score())] == [
        True,
        False,
        True,
        False,
    ]


def test_training_learns_terms_without_overfitting_to_duplicates(spark):
    rng = Random(1)
    toxic = [
        f"{random_text(rng, 60)} grobnik zarg{n % 9 * 'a'} zarg{n % 7 * 'o'}"
        for n in range(60)
    ]
    toxic += [f"{random_text(Random(2), 60)} grobnik grobnik daffodil"] * 50
    clean = [f"{random_text(rng, 60)} trash" for _ in range(300)]
    labels = create_literal_df(
        spark,
        [(n, int(n < len(toxic))) for n in range(len(toxic + clean))],
        LABEL_SCHEMA,
    )
    lexicon = Lexicon().trained(
        make_documents_df(spark, make_document_rows(toxic + clean)), labels
    )
    assert (
        lexicon.terms["grobnik"] > 0.9
        and lexicon.terms["zarg*"] > 0.9
        and lexicon.terms["trash"] == 0
    )
    assert "daffodil" not in lexicon.terms and "grob*" not in lexicon.terms


def test_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_table(data_dir, "labels")
    }
    actual = toxicity_scores(spark, data_dir).collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in actual
        if row.held_out and row.doc_id in labels
    )
    assert all(row.predicted == (row.score >= 0.5) for row in actual)
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_edge_case_rows(spark, odd_documents):
    labels = create_literal_df(
        spark,
        [(1, 1), (4, 0), (4, 1), (7, 0), (8, None), (None, 1), (999, 1)],
        LABEL_SCHEMA,
    )
    lexicon = Lexicon().trained(odd_documents, labels)
    actual = score_documents(odd_documents, lexicon).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        row[0] for row in edge_case_rows()
    )
    assert all(0 < row.score < 0.5 for row in actual)
    assert Counter(drop_toxic(odd_documents, lexicon).collect()) == Counter(
        odd_documents.collect()
    )


def test_empty_documents_labels_and_lexicon(spark, no_documents):
    assert (
        Lexicon().trained(no_documents, create_literal_df(spark, [], LABEL_SCHEMA))
        == Lexicon()
    )
    assert score_documents(no_documents, Lexicon()).count() == 0
    assert values(spark, ["idiot"], Lexicon({}, []).density()) == [0]
