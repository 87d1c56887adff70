import math
from collections import Counter
from itertools import accumulate, groupby
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    edge_case_rows,
    random_text,
    read_sample_rows,
)
from wardhouse.llm.jobs import packed_pieces
from wardhouse.llm.packing import (
    assemble_sequences,
    partition_by_differencing,
    pack_documents,
    plan_pool,
)
from wardhouse.llm.tokens import Encoder, read_vocabulary

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\u00a0\u2003'.!_a1é中🙂",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_str(read_vocabulary())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_vocabulary())


def sequence_lengths(pieces: list, capacity: int) -> list[int]:
    lengths = []
    for _, sequence_pieces in groupby(
        sorted(pieces, key=lambda row: (row.sequence_id, row.offset)),
        lambda row: row.sequence_id,
    ):
        offsets, sizes = zip(
            *((row.offset, row.length) for row in sequence_pieces), strict=True
        )
        assert (
            min(sizes) > 0
            and offsets == (0, *accumulate(sizes[:-1]))
            and sum(sizes) <= capacity
        )
        lengths.append(sum(sizes))
    return lengths


@settings(deadline=None, database=None, derandomize=True, max_examples=600)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, plain_ids, texts):
    ids, counts = encoder.encode(pa.array(texts, pa.binary()))
    assert counts.tolist() == [len(plain_ids(text)) for text in texts]
    assert ids.tolist() == [token_id for text in texts for token_id in plain_ids(text)]


def test_unicode_encoding_matches_reference_tokenizer(encoder, plain_ids):
    text = " ".join(f"a{chr(code_point)}b" for code_point in range(0x530))
    assert encoder.encode(pa.array([text], pa.binary()))[0].tolist() == plain_ids(text)


@pytest.mark.parametrize("count", [1, 2, 3, 7, 50])
def test_differencing_matches_dense_reference_implementation(count):
    sizes = Random(count).sample(range(1, 10**9), 40)
    partials = [[0] * (count - 1) + [size] for size in sizes]
    while len(partials) > 1:
        partials.sort(key=lambda loads: loads[-1] - loads[0])
        partials.append(
            sorted(map(sum, zip(partials.pop(), reversed(partials.pop()), strict=True)))
        )
    assert (
        sorted(
            np.bincount(partition_by_differencing(sizes, count, math.inf), sizes, count)
        )
        == partials[0]
    )


def test_adds_sequences_until_all_pieces_fit():
    assert partition_by_differencing([6, 6, 6], 2, capacity=10) is None
    pieces, sequence_ids = plan_pool(np.array([6, 6, 6]), capacity=10, max_padding=1)
    assert (pieces.length.tolist(), sequence_ids.tolist()) == ([6, 6, 6], [0, 1, 2])


def test_splits_documents_to_meet_padding_limit():
    pieces, sequence_ids = plan_pool(np.full(500, 600), capacity=1024, max_padding=0.01)
    assert (
        pieces.length.sum() == 300_000
        and np.bincount(sequence_ids, pieces.length).max() <= 1024
    )
    assert 1024 * (sequence_ids[-1] + 1) <= 303_000


def test_sample_corpus_is_packed_exactly_once_within_padding_limit(
    spark, data_dir, plain_ids
):
    ids_by_doc = {
        doc_id: np.array([*plain_ids(text), 0], "<u4")
        for doc_id, text, *_ in read_sample_rows(data_dir)
    }
    pieces = packed_pieces(spark, data_dir).orderBy("doc_id", "start").collect()
    packed_counts = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length].tobytes()
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert 1024 * len(sequence_lengths(pieces, 1024)) <= 1.01 * packed_counts.total()


def test_assembles_and_pads_sequences_from_multiple_pools(spark):
    rng = Random(1)
    documents = make_documents_df(
        spark,
        make_document_rows(random_text(rng, rng.randrange(40)) for _ in range(200)),
    ).repartition(3)
    pieces = pack_documents(documents, capacity=48, max_padding=0.3, pool_bytes=2000)
    ids_by_sequence = {}
    for piece in sorted(pieces.collect(), key=lambda row: row.offset):
        ids_by_sequence[piece.sequence_id] = (
            ids_by_sequence.get(piece.sequence_id, b"") + piece.ids
        )
    for sequence in assemble_sequences(pieces, capacity=48, pad_id=7).collect():
        padding = 0 if sequence.length.bit_count() == 1 else 48 - sequence.length
        assert (
            sequence.ids
            == ids_by_sequence.pop(sequence.sequence_id) + b"\7\0\0\0" * padding
        )
    assert not ids_by_sequence


def test_edge_case_rows(odd_documents, plain_ids):
    pieces = pack_documents(odd_documents).collect()
    sequence_lengths(pieces, 1024)
    assert Counter(
        (row.doc_id, *indexed_token)
        for row in pieces
        for indexed_token in enumerate(np.frombuffer(row.ids, "<u4"), row.start)
    ) == Counter(
        (doc_id, *indexed_token)
        for doc_id, text, *_ in edge_case_rows()
        for indexed_token in enumerate([*plain_ids(text), 0])
    )


def test_empty_input(no_documents):
    assert pack_documents(no_documents).count() == 0
