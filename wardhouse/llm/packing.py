"""Packing tokenized documents into training sequences by multiway differencing.

Each document first fills as many complete sequences as it can. The remainders of all documents in a
pool are assigned to bins by the largest differencing method of Karmarkar and Karp (1982), which
balances the bin loads. Packing starts with the minimum number of bins that could hold the tokens and
retries with more while any bin exceeds the capacity. Pools are formed within each input partition,
so every text is tokenized once and no shuffle is needed.
"""

from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wardhouse.llm.arrays import lengths_to_offsets, concat_ranges, slice_batches
from wardhouse.llm.columns import doc_id, to_utf8_bytes
from wardhouse.llm.tokens import Encoder, read_vocabulary
from wardhouse.operators.frames import summarize

CAPACITY = 1024
EOD_TOKEN_ID = 0
MAX_PADDING = 0.01
POOL_BYTES = 8 << 20
_WINDOW_COUNTS_TO_TRY = 8
_SEQUENCE_BITS = 32
_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def partition_by_differencing(
    sizes: Sequence[int], num_bins: int, capacity: float
) -> np.ndarray | None:
    """Return a bin index in [0, `num_bins`) for each size, or None as soon as a bin exceeds `capacity`.

    Each size starts as its own partial partition. The two with the largest spread in bin load are
    merged, pairing the heaviest bins of one with the lightest of the other, until one remains. A partial
    partition is a heap of its non-empty bins only, each stored as (load, representative piece).
    """
    if max(sizes, default=0) > capacity:
        return None
    parents = list(range(len(sizes)))
    partials = [
        (-size, piece, size, [(size, piece)]) for piece, size in enumerate(sizes)
    ]
    heapify(partials)
    while len(partials) > 1:
        (_, tiebreaker, max_load, left), (_, _, right_max_load, right) = heappop(
            partials
        ), heappop(partials)
        bins, added_bins = (left, right) if len(left) >= len(right) else (right, left)
        added_bins.sort()
        # The heaviest added bins pair with empty bins, so only the rest need to be merged.
        for index in reversed(range(len(bins) + len(added_bins) - num_bins)):
            (load, piece), (added_load, added_piece) = heappop(bins), added_bins[index]
            parents[added_piece] = piece
            added_bins[index] = (load + added_load, piece)
        max_load = max(max_load, right_max_load, max(added_bins)[0])
        if max_load > capacity:
            return None
        for added_bin in added_bins:
            heappush(bins, added_bin)
        min_load = bins[0][0] if len(bins) == num_bins else 0
        heappush(partials, (min_load - max_load, tiebreaker, max_load, bins))
    roots = np.array(parents, np.int64)
    while not np.array_equal(ancestors := roots[roots], roots):
        roots = ancestors
    return np.unique(roots, return_inverse=True)[1]


class Pieces(NamedTuple):
    """Token spans as parallel arrays: document index in the pool, start offset in the document, and length."""

    document: np.ndarray
    start: np.ndarray
    length: np.ndarray

    def cut(self, max_length: int) -> "Pieces":
        counts = -(-self.length // max_length)
        offsets = max_length * concat_ranges(np.zeros_like(counts), counts)
        document, start, length = (np.repeat(column, counts) for column in self)
        return Pieces(
            document, start + offsets, np.minimum(length - offsets, max_length)
        )


def _pack_remainders(
    remainders: Pieces, capacity: int, padding_budget: int
) -> tuple[Pieces, np.ndarray]:
    """Assign `remainders` to bins, splitting them only if padding would otherwise exceed `padding_budget` tokens."""
    total_tokens = int(remainders.length.sum())
    min_bins = -(-total_tokens // capacity)
    max_bins = max(min_bins, (total_tokens + padding_budget) // capacity)
    max_length = capacity
    while True:
        pieces = remainders.cut(max_length)
        sizes = pieces.length.tolist()
        for num_bins in np.unique(
            np.linspace(min_bins, max_bins, _WINDOW_COUNTS_TO_TRY).astype(int)
        ).tolist():
            if (
                bin_ids := partition_by_differencing(sizes, num_bins, capacity)
            ) is not None:
                return pieces, bin_ids
        max_length //= 2


def plan_pool(
    doc_tokens: np.ndarray, capacity: int, max_padding: float
) -> tuple[Pieces, np.ndarray]:
    """Return the pieces and their sequence ids, sorted by sequence, given each document's token count."""
    doc_indices = np.arange(len(doc_tokens))
    remainder = doc_tokens % capacity
    full = Pieces(doc_indices, np.zeros_like(remainder), doc_tokens - remainder).cut(
        capacity
    )
    padding_budget = int(max_padding * doc_tokens.sum())
    packed, bin_ids = _pack_remainders(
        Pieces(doc_indices, doc_tokens - remainder, remainder), capacity, padding_budget
    )
    sequence_ids = np.concatenate(
        [np.arange(len(full.start)), len(full.start) + bin_ids]
    )
    order = np.argsort(sequence_ids, kind="stable")
    return (
        Pieces(
            *(
                np.concatenate(arrays)[order]
                for arrays in zip(full, packed, strict=True)
            )
        ),
        sequence_ids[order],
    )


class _TokenizedPool(NamedTuple):
    doc_ids: pa.Array
    ids: np.ndarray
    doc_tokens: np.ndarray


def _build_piece_batch(
    pool: _TokenizedPool, pieces: Pieces, sequence_ids: np.ndarray
) -> pa.RecordBatch:
    starts = lengths_to_offsets(pool.doc_tokens)[pieces.document] + pieces.start
    spans = map(slice, starts.tolist(), (starts + pieces.length).tolist())
    piece_offsets = lengths_to_offsets(pieces.length)[:-1]
    return pa.record_batch(
        {
            "doc_id": pool.doc_ids.take(pieces.document),
            "start": pieces.start,
            "length": pieces.length,
            "ids": pa.array(
                (pool.ids[span].astype("<u4").tobytes() for span in spans), pa.binary()
            ),
            "doc_tokens": pool.doc_tokens[pieces.document],
            "sequence_id": sequence_ids,
            "offset": piece_offsets
            - piece_offsets[np.searchsorted(sequence_ids, sequence_ids)],
        }
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    eod_id: int = EOD_TOKEN_ID,
    max_padding: float = MAX_PADDING,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Returns one row per piece: doc_id, start, length, ids, doc_tokens, sequence_id and offset.

    `eod_id` is appended to each document, so a null or empty text is one token. Duplicate rows are
    packed separately. Every token belongs to exactly one piece, whose `ids` are little-endian 32-bit
    integers. A sequence holds at most `capacity` tokens at contiguous offsets; sequence ids are unique
    but not consecutive. A pool is one Arrow batch or about `pool_bytes` of its text. Its unused capacity
    is at most the fraction `max_padding` of its tokens, or less than one sequence.
    Pieces of equal length are placed in doc_id order, nulls first.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer_path)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_TokenizedPool]:
        encoder = None
        for batch in slice_batches(batches, "text", pool_bytes):
            encoder = encoder or Encoder(vocabulary.value)
            ids, counts = encoder.encode(batch["text"])
            yield _TokenizedPool(
                batch["doc_id"], np.insert(ids, np.cumsum(counts), eod_id), counts + 1
            )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for pool in tokenize_batches(batches):
            pieces, sequence_ids = plan_pool(pool.doc_tokens, capacity, max_padding)
            yield _build_piece_batch(pool, pieces, next_id + sequence_ids)
            next_id += int(sequence_ids[-1]) + 1

    # Row order after a shuffle is nondeterministic. Sort so that a retried task produces the same sequences.
    sorted_docs = documents.select(
        doc_id(), to_utf8_bytes().alias("text")
    ).sortWithinPartitions("doc_id", "text")
    return sorted_docs.mapInArrow(pack_batches, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = EOD_TOKEN_ID
) -> DataFrame:
    """Return one row per sequence: sequence_id, length, the `doc_ids` and `offsets` of its pieces, and its `ids`.

    Token ids are padded to `capacity` unless the sequence length is a power of two.
    """
    parts_expr = "array_sort(collect_list(struct(offset, doc_id, ids)))"
    sequences = summarize(
        pieces, ["sequence_id"], length="sum(length)", parts=parts_expr
    )
    padded_bytes = f"CAST(4 * IF(bit_count(length) = 1, length, {capacity}) AS INT)"
    concatenated_ids = "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    return sequences.selectExpr(
        "sequence_id",
        "length",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
        f"rpad({concatenated_ids}, {padded_bytes}, X'{pad_id.to_bytes(4, 'little').hex()}') AS ids",
    )
