"""Document fingerprinting with a homomorphic multiset hash.

Each paragraph (a non-empty line) is hashed to a wide vector, and a document's fingerprint is the
sum of those vectors modulo powers of two (Bellare and Micciancio, "A New Paradigm for
Collision-free Hashing", 1997). Fingerprints are therefore independent of paragraph order and can be
updated incrementally: inserting or deleting a paragraph adds or subtracts its vector. Line endings
(LF, CR or CRLF) are not hashed.

The vector has two parts. Eight uniform lanes modulo 2^64 make accidental collisions negligible. 128
lanes of +1 or -1 modulo 2^16 stay small when summed, so the cosine similarity of two sums estimates
the fraction of shared paragraphs to within about 0.09. The vector is too narrow to resist
deliberate collision attacks.
"""

from collections import Counter
from collections.abc import Callable, Iterable
from hashlib import shake_128
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.columns import doc_id, to_utf8_bytes

UNIFORM_LANES = 8
SIGN_LANES = 128
_UNIFORM_BYTES = 8 * UNIFORM_LANES
_DIGEST_BYTES = _UNIFORM_BYTES + SIGN_LANES // 8
_PARAGRAPH_BATCH_SIZE = 1 << 13
EMPTY_FINGERPRINT = bytes(_UNIFORM_BYTES + 2 * SIGN_LANES)


def _unpack_lanes(fingerprint: bytes | bytearray) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(fingerprint, "<u8", UNIFORM_LANES), np.frombuffer(
        fingerprint, "<i2", offset=_UNIFORM_BYTES
    )


def _split_paragraphs(text: bytes) -> Iterable[bytes]:
    return filter(None, text.splitlines())


def _combine(
    fingerprint: bytes, operation: np.ufunc, paragraphs: Iterable[bytes]
) -> bytes:
    result = bytearray(fingerprint)
    uniform_lanes, sign_lanes = _unpack_lanes(result)
    for batch in batched(paragraphs, _PARAGRAPH_BATCH_SIZE):
        digests = np.frombuffer(
            b"".join(
                [shake_128(paragraph).digest(_DIGEST_BYTES) for paragraph in batch]
            ),
            np.uint8,
        )
        digests = digests.reshape(len(batch), _DIGEST_BYTES)
        set_bit_counts = np.unpackbits(digests[:, _UNIFORM_BYTES:], axis=1).sum(
            axis=0, dtype=np.int16
        )
        operation(
            uniform_lanes,
            digests.view("<u8")[:, :UNIFORM_LANES].sum(axis=0),
            out=uniform_lanes,
        )
        operation(sign_lanes, 2 * set_bit_counts - len(batch), out=sign_lanes)
    return bytes(result)


def _fingerprint_text(text: bytes) -> bytes:
    return _combine(EMPTY_FINGERPRINT, np.add, _split_paragraphs(text))


def _apply_delta(fingerprint: bytes, deleted: bytes, inserted: bytes) -> bytes:
    old = Counter(_split_paragraphs(deleted))
    new = Counter(_split_paragraphs(inserted))
    return _combine(
        _combine(fingerprint, np.subtract, (old - new).elements()),
        np.add,
        (new - old).elements(),
    )


def _cosine_similarity(one: bytes, other: bytes) -> float:
    if one == other:
        return 1.0
    left, right = (
        _unpack_lanes(fingerprint)[1].astype(np.float64) for fingerprint in (one, other)
    )
    dot_product = left @ right
    return (
        0.0
        if dot_product <= 0
        else min(1.0, dot_product / np.sqrt((left @ left) * (right @ right)))
    )


def _apply_rowwise_udf(
    function: Callable, spark_type: str, arrow_type: pa.DataType, *inputs: Column
) -> Column:
    @F.arrow_udf(spark_type)
    def multiset_hash(*columns: pa.Array) -> pa.Array:
        return pa.array(
            (
                function(*(value.as_py() for value in row))
                for row in zip(*columns, strict=True)
            ),
            arrow_type,
        )

    return multiset_hash(*inputs)


def _coalesce_fingerprint(fingerprint: Column | str) -> Column:
    return F.coalesce(fingerprint, F.lit(EMPTY_FINGERPRINT))


def compute_fingerprint(text: Column | str = "text") -> Column:
    """Compute a text's binary fingerprint, or `EMPTY_FINGERPRINT` (all zeros) if it is null or has no paragraphs."""
    return _apply_rowwise_udf(
        _fingerprint_text, "binary", pa.binary(), to_utf8_bytes(text)
    )


def update_fingerprint(
    fingerprint: Column | str, deleted: Column | str, inserted: Column | str
) -> Column:
    """Update a fingerprint by removing the paragraphs in `deleted` and adding those in `inserted`.

    Pass either just the changed paragraphs or the full old and new texts. Paragraphs present in
    both are not hashed. Nulls are treated as empty.
    """
    return _apply_rowwise_udf(
        _apply_delta,
        "binary",
        pa.binary(),
        _coalesce_fingerprint(fingerprint),
        to_utf8_bytes(deleted),
        to_utf8_bytes(inserted),
    )


def fingerprint_similarity(one: Column | str, other: Column | str) -> Column:
    """Estimate similarity, from about 0 (no shared paragraphs) to 1 (equal fingerprints).

    Nulls are treated as `EMPTY_FINGERPRINT`.
    """
    return _apply_rowwise_udf(
        _cosine_similarity,
        "double",
        pa.float64(),
        _coalesce_fingerprint(one),
        _coalesce_fingerprint(other),
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return doc_id and fingerprint for each input row, without a shuffle.

    Null or empty text yields `EMPTY_FINGERPRINT`, and duplicate rows get equal fingerprints.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    return documents.select(doc_id(), compute_fingerprint("text").alias("fingerprint"))


def fingerprint_revisions(revisions: DataFrame) -> DataFrame:
    """Add fingerprint, edited_fingerprint and near_edited columns to rows with `text` and `edited_text`.

    edited_fingerprint is computed incrementally from fingerprint, and near_edited is the similarity
    between the two. Existing columns with these names are overwritten.
    """
    return (
        revisions.withColumn("fingerprint", compute_fingerprint("text"))
        .withColumn(
            "edited_fingerprint",
            update_fingerprint("fingerprint", "text", "edited_text"),
        )
        .withColumn(
            "near_edited", fingerprint_similarity("fingerprint", "edited_fingerprint")
        )
    )
