"""A compressed full-text index over one shard of word ids, with vectorized search.

The index stores neither the text nor its suffix array. It holds only the Burrows-Wheeler transform
as a bit-packed wavelet tree (Ferragina and Manzini, 2000) and a compact longest common prefix (LCP)
array, used to shorten a failed match instead of restarting it (Ohlebusch, Gog and Kügel,
"Computing Matching Statistics and Maximal Exact Matches on Compressed Full-Text Indexes", 2010).
"""

import numpy as np

SEPARATOR = 0
_FAN_OUT = 16


class _WaveletTree:
    """A level-wise wavelet tree, built least significant bit first so that its leaves are in symbol order."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (symbols >> bit & 1).astype(bool)
            words = np.packbits(
                np.pad(is_set, (0, 64 - len(is_set) % 64)), bitorder="little"
            ).view("<u8")
            popcounts = np.bitwise_count(words).astype(np.int32)
            self._levels.append(
                (
                    words,
                    np.cumsum(popcounts, dtype=np.int32) - popcounts,
                    len(is_set) - int(popcounts.sum()),
                )
            )
            symbols = np.concatenate([symbols[~is_set], symbols[is_set]])

    def sorted_position(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: the count of all smaller symbols plus occurrences of `symbol` before `position`."""
        low_bit_masks = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)
        for bit, (words, rank_offsets, num_zeros) in enumerate(self._levels):
            word_index = position >> 6
            rank = rank_offsets[word_index] + np.bitwise_count(
                words[word_index] & low_bit_masks[position & 63]
            )
            position = np.where(symbol & (1 << bit), num_zeros + rank, position - rank)
        return position


class _RangeMinTree:
    """A tree of block minima for finding the next value below a threshold."""

    def __init__(self, values: np.ndarray):
        self._blocks = np.pad(values, (0, _FAN_OUT - len(values) % _FAN_OUT)).reshape(
            -1, _FAN_OUT
        )
        self._above = (
            _RangeMinTree(self._blocks.min(axis=1)) if len(self._blocks) > 1 else None
        )

    def next_below(self, start: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Return the first position at or after `start` with a value below `threshold`, which must be positive."""
        block, offset = np.divmod(start, _FAN_OUT)
        hits = (self._blocks[block] < threshold[:, None]) & (
            np.arange(_FAN_OUT) >= offset[:, None]
        )
        if (not_found := ~hits.any(axis=1)).any():
            block[not_found] = self._above.next_below(
                block[not_found] + 1, threshold[not_found]
            )
            hits[not_found] = (
                self._blocks[block[not_found]] < threshold[not_found, None]
            )
        return block * _FAN_OUT + hits.argmax(axis=1)


def _sort_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, sorted on the first `depth` symbols, and the LCP lengths of adjacent suffixes."""
    # Give each separator a unique rank so that no common prefix spans a separator.
    separator_counts = np.cumsum(text == SEPARATOR)
    rank = np.where(
        text == SEPARATOR, separator_counts, separator_counts[-1] + text
    ).astype(np.int32)
    rank_levels, width = [], 1
    while True:
        rank_levels.append((width, rank))
        sort_key = rank.astype(np.int64) << 32
        sort_key[:-width] |= rank[width:]
        suffix_array = np.argsort(sort_key)
        rank = np.empty_like(rank)
        rank[suffix_array] = np.cumsum(np.diff(sort_key[suffix_array], prepend=-1) != 0)
        width *= 2
        if width >= depth or rank[suffix_array[-1]] == len(text):
            break
    lcp = np.zeros(len(text) - 1, np.int64)
    for width, rank in reversed(rank_levels):
        lcp += width * (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp])
    return suffix_array, lcp


class FmIndex:
    """An FM-index over `text` for matches of up to `max_length` ids.

    The text consists of passages of positive ids, each terminated by `SEPARATOR`.
    """

    def __init__(self, text: np.ndarray, max_length: int):
        self._limit = max_length
        self._size = len(text)
        self._greatest = text.max()
        self._depth = 1 << (3 * max_length).bit_length()
        suffix_array, lcp = _sort_suffixes(text, self._depth)
        self._preceding = _WaveletTree(text[suffix_array - 1])
        self._shared = np.pad(lcp, 1).astype(np.min_scalar_type(self._depth - 1))
        self._rightwards, self._leftwards = _RangeMinTree(self._shared), _RangeMinTree(
            self._shared[::-1]
        )

    def _shorten(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP interval of each suffix array interval, and the parent's common prefix length."""
        parent_lcp = self._shared[intervals].max(axis=0)
        threshold = np.maximum(parent_lcp, 1)
        low = self._size - self._leftwards.next_below(
            self._size - intervals[0], threshold
        )
        high = self._rightwards.next_below(intervals[1], threshold)
        return np.where(parent_lcp > 0, [low, high], [[0], [self._size]]), parent_lcp

    def matching_statistics(self, query: np.ndarray, min_count: int = 1) -> np.ndarray:
        """Return the length of the longest match starting at each position of `query`.

        A match must occur at least `min_count` times in the text, and lengths are capped at the index's
        `max_length`. The query is scanned backwards in overlapping windows. Each vectorized iteration
        either advances a window by one backward search step or shortens its match.
        """
        query = np.where(query > self._greatest, SEPARATOR, query)
        match_lengths = np.zeros(len(query), np.int32)
        stride = self._depth - self._limit
        starts = np.arange(0, len(query), stride)
        positions = np.minimum(starts + self._depth - 1, len(query)) - 1
        root_interval = np.array([[0], [self._size]])
        intervals = np.repeat(root_interval, len(starts), axis=1)
        length = np.zeros(len(starts), np.int64)
        while len(positions):
            symbol = query[positions]
            extended = self._preceding.sorted_position(symbol, intervals)
            can_extend = (extended[1] - extended[0] >= min_count) & (
                symbol != SEPARATOR
            )
            must_shorten = ~can_extend & (symbol != SEPARATOR) & (length > 0)
            shortened = self._shorten(intervals[:, must_shorten])
            intervals = np.where(can_extend, extended, root_interval)
            length = np.where(can_extend, length + 1, 0)
            intervals[:, must_shorten], length[must_shorten] = shortened
            should_record = can_extend & (positions < starts + stride)
            match_lengths[positions[should_record]] = length[should_record]
            positions = positions - ~must_shorten
            active = positions >= starts
            starts = starts[active]
            positions = positions[active]
            intervals = intervals[:, active]
            length = length[active]
        return np.minimum(match_lengths, self._limit)
