"""Small helpers for the Arrow batches and NumPy arrays inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Work arrays take some tens of bytes for each byte of text, so this bounds a task's memory.
SLICE_BYTES = 2 << 20


def slice_bounds(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive runs of `texts` that exceed `max_bytes` by one text at most."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    cuts = np.flatnonzero(np.diff(starts // max_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *cuts.tolist(), len(texts)])
        if stop > start
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about `max_bytes` of `column`."""
    return (
        batch[bounds]
        for batch in batches
        for bounds in slice_bounds(batch[column], max_bytes)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and last where all end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges from each start with its length, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the end of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def encode_words(texts: Iterable[bytes]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """All words of all texts as positions in a vocabulary, that vocabulary, and each text's number of words."""
    lists = pa.array([text.split() for text in texts], pa.large_list(pa.large_binary()))
    encoded = lists.flatten().dictionary_encode()
    return (
        encoded.indices.to_numpy(),
        encoded.dictionary,
        lists.value_lengths().to_numpy(),
    )
