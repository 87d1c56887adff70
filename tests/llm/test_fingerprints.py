import re
from collections import Counter
from hashlib import shake_128
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    edge_case_rows,
    random_text,
)
from wardhouse.llm.fingerprints import (
    EMPTY_FINGERPRINT,
    fingerprint_documents,
    compute_fingerprint,
    fingerprint_revisions,
    fingerprint_similarity,
    update_fingerprint,
)
from wardhouse.sources.schemas import create_literal_df


def reference_fingerprint(text: str | None) -> bytes:
    digests = [
        shake_128(line.encode()).digest(80)
        for line in re.findall(r"[^\r\n]+", text or "")
    ]
    hash_sums = [
        sum(int.from_bytes(digest[i : i + 8], "little") for digest in digests)
        for i in range(0, 64, 8)
    ]
    sign_sums = [
        sum(2 * (digest[64 + lane // 8] >> 7 - lane % 8 & 1) - 1 for digest in digests)
        for lane in range(128)
    ]
    lanes = [(total, 8) for total in hash_sums] + [(total, 2) for total in sign_sums]
    return b"".join(
        (total % 256**width).to_bytes(width, "little") for total, width in lanes
    )


def test_fingerprint_ignores_paragraph_order_but_not_multiplicity(spark):
    texts = ["a\nb\nb", "b\n\na\nb\n", "a\nb", "a\na\nb", "a\n" * 2**16]
    fingerprints = [
        row.fingerprint
        for row in sorted(
            fingerprint_documents(
                make_documents_df(spark, make_document_rows(texts))
            ).collect()
        )
    ]
    assert fingerprints[0] == fingerprints[1]
    assert len({*fingerprints, EMPTY_FINGERPRINT}) == 5


def test_fingerprint_ignores_paragraph_order_with_any_line_ending(spark):
    texts = ["a\r\nb", "b\r\n\r\na", "b\ra"]
    actual = fingerprint_documents(
        make_documents_df(spark, make_document_rows(texts))
    ).collect()
    assert {row.fingerprint for row in actual} == {reference_fingerprint("a\nb")}


def test_fingerprint_updates_incrementally_on_paragraph_insert_and_delete(spark):
    updated = update_fingerprint(
        compute_fingerprint(F.lit("a\nb\nb\nc")), F.lit("b\nc"), F.lit("d")
    )
    emptied = update_fingerprint(updated, F.lit("d\nb\na"), F.lit(None))
    from_null = update_fingerprint(F.lit(None), F.lit(None), F.lit("x"))
    similarities = [
        fingerprint_similarity(emptied, F.lit(None)),
        fingerprint_similarity(emptied, updated),
    ]
    result_df = spark.range(1).select(updated, emptied, from_null, *similarities)
    assert tuple(result_df.first()) == (
        reference_fingerprint("a\nb\nd"),
        EMPTY_FINGERPRINT,
        reference_fingerprint("x"),
        1,
        0,
    )


def test_similarity_estimates_fraction_of_shared_paragraphs(spark):
    rng = Random(1)
    old, new = ([random_text(rng, 8) for _ in range(100)] for _ in range(2))
    rows = [
        (overlap, "\n".join(old), "\n".join(old[:overlap] + new[overlap:]))
        for overlap in (0, 25, 50, 90, 100)
    ]
    for row in fingerprint_revisions(
        create_literal_df(spark, rows, "kept int, text string, edited_text string")
    ).collect():
        assert row.edited_fingerprint == reference_fingerprint(row.edited_text)
        assert row.near_edited == pytest.approx(
            row.kept / 100, abs=0.2 if row.kept < 100 else 0
        )


def test_edge_case_rows(odd_documents):
    expected = Counter(
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in edge_case_rows()
    )
    assert (
        Counter(map(tuple, fingerprint_documents(odd_documents).collect())) == expected
    )
    revisions = fingerprint_revisions(
        odd_documents.withColumn("edited_text", F.col("source"))
    ).collect()
    assert Counter((row.doc_id, row.fingerprint) for row in revisions) == expected
    assert all(
        row.edited_fingerprint == reference_fingerprint(row.source) for row in revisions
    )


def test_empty_input(no_documents):
    assert fingerprint_documents(no_documents).count() == 0
