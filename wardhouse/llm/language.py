"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context in which it was observed; each longer context adds an escape cost and excludes its bytes from
the shorter ones (method C of Moffat, "Implementing the PPM Data Compression Scheme", 1990).
The models are not updated during scoring, and the language with the shortest code length is predicted.

An n-gram is a context and its next byte, packed into an integer with that byte least significant.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.arrays import lengths_to_offsets, slice_batches
from wardhouse.llm.columns import doc_id, null_to_empty, to_utf8_bytes
from wardhouse.operators.frames import summarize
from wardhouse.operators.skew import skew_aware_join
from wardhouse.sources.scratch import materialize

UNDETERMINED = "und"
ORDER = 4
MAX_ORDER = 6
MAX_NGRAMS = 1_000_000
_BYTES_AT_ONCE = 4 << 20
# This byte never occurs in UTF-8. It pads the context at the start of a text and is never encoded.
_PADDING_BYTE = 0xFF


def _extract_ngrams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an 8-byte sliding window view of the padded, concatenated texts and each text's start offset."""
    separator = bytes([_PADDING_BYTE]) * (order + 1)
    data = separator.join([bytes([_PADDING_BYTE]) * 7, *texts])
    offsets = lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64) + len(separator)
    )
    return np.ndarray(len(data) - 7, ">i8", data, strides=1), offsets[:-1]


def _truncate_ngrams(ngrams: np.ndarray, depth: int) -> np.ndarray:
    return ngrams & ((1 << 8 * (depth + 1)) - 1)


def _search_sorted_keys(
    keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `wanted` values found in the sorted `keys`, and their indices in `keys`."""
    indices = np.searchsorted(keys, wanted)
    found = np.append(keys, -1)[indices] == wanted
    return found, indices[found]


class _ContextLevel(NamedTuple):
    """Statistics for all contexts of one length.

    `kinds` is the number of distinct bytes that follow each context. `shadow` is the total count of
    those bytes in the next shorter context, which is excluded after an escape.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    shadow: np.ndarray


class ContextTree:
    """Static PPM model for one language. The input must include every suffix of each n-gram."""

    def __init__(self, depths: np.ndarray, ngrams: np.ndarray, counts: np.ndarray):
        self._levels: list[_ContextLevel] = []
        for depth in range(depths.max() + 1):
            indices = np.flatnonzero(depths == depth)
            indices = indices[np.argsort(ngrams[indices])]
            contexts, offsets, num_distinct = np.unique(
                ngrams[indices] >> 8, return_index=True, return_counts=True
            )
            if depth:
                parent = self._levels[-1]
                suffix_counts = parent.counts[
                    np.searchsorted(
                        parent.grams, _truncate_ngrams(ngrams[indices], depth - 1)
                    )
                ]
            else:
                suffix_counts = np.ones(len(indices), np.int64)
            total, excluded = (
                np.add.reduceat(values, offsets)
                for values in (counts[indices], suffix_counts)
            )
            self._levels.append(
                _ContextLevel(
                    ngrams[indices],
                    counts[indices],
                    contexts,
                    total,
                    num_distinct,
                    excluded,
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the exact code length, in bits, of each n-gram's last byte given its context."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams), np.int64)
        is_pending = np.ones(len(ngrams), bool)
        for depth, level in reversed(list(enumerate(self._levels))):
            pending = np.flatnonzero(is_pending)
            suffixes = _truncate_ngrams(ngrams[pending], depth)
            context_found, context_idx = _search_sorted_keys(
                level.contexts, suffixes >> 8
            )
            pending = pending[context_found]
            ngram_found, ngram_idx = _search_sorted_keys(
                level.grams, suffixes[context_found]
            )
            symbol_counts = level.kinds[context_idx]
            total_counts = level.total[context_idx] - excluded[pending] + symbol_counts
            symbol_counts[ngram_found] = level.counts[ngram_idx]
            bits[pending] += np.log2(total_counts / symbol_counts)
            excluded[pending] = level.shadow[context_idx]
            is_pending[pending[ngram_found]] = False
        bits[is_pending] += np.log2(256 - excluded[is_pending])
        return bits


def text_code_lengths(
    trees: list[ContextTree], order: int, texts: list[bytes]
) -> np.ndarray:
    """Return the code length in bits of each text (rows) under each tree (columns).

    Each distinct n-gram is scored once per chunk.
    """
    ngrams, offsets = _extract_ngrams(texts, order)
    bits = np.zeros((len(texts), len(trees)))
    for start in range(0, len(ngrams), _BYTES_AT_ONCE):
        encoded = pa.array(
            _truncate_ngrams(ngrams[start : start + _BYTES_AT_ONCE], order)
        ).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy()
        rows = slice(
            np.searchsorted(offsets, start, side="right") - 1,
            np.searchsorted(offsets, start + len(indices)),
        )
        for column, tree in enumerate(trees):
            ngram_bits = np.where(
                distinct & 0xFF == _PADDING_BYTE, 0, tree.code_lengths(distinct)
            )
            bits[rows, column] += np.add.reduceat(
                ngram_bits.take(indices), np.maximum(offsets[rows] - start, 0)
            )
    return bits


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            ngrams, _ = _extract_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], language)).to_pylist(),
                order,
            )
            for start in range(0, len(ngrams), _BYTES_AT_ONCE):
                chunk = _truncate_ngrams(ngrams[start : start + _BYTES_AT_ONCE], order)
                distinct, counts = np.unique(chunk, return_counts=True)
                columns = {
                    "lang": pa.repeat(language, len(distinct)),
                    "gram": distinct,
                    "count": counts,
                }
                yield pa.record_batch(columns).filter(distinct & 0xFF != _PADDING_BYTE)


def _top_ngrams(ngrams: DataFrame, count: int) -> DataFrame:
    """Return the top `count` n-grams by relative frequency within their language.

    A frequency histogram gives an approximate cutoff first, which avoids sorting the rarer n-grams.
    `ngrams` should be materialized.
    """
    language_sizes = summarize(ngrams.where("depth = 0"), ["lang"], size="sum(count)")
    frequencies = skew_aware_join(ngrams, language_sizes, ["lang"], "inner").selectExpr(
        *ngrams.columns, "count / size AS share", "ceil(-4 * log2(share)) AS rarity"
    )
    cumulative_count, max_rarity = 0, 0
    for max_rarity, bin_count in sorted(
        frequencies.groupBy("rarity").count().collect()
    ):
        if (cumulative_count := cumulative_count + bin_count) >= count:
            break
    # An n-gram's suffixes are at least as frequent and sort before it, so they are always kept with it.
    ranked = frequencies.where(f"rarity <= {max_rarity}").orderBy(
        F.desc("share"), "depth", "lang", "gram"
    )
    return ranked.limit(count).select(ngrams.columns)


@dataclass(frozen=True)
class LanguageModels:
    """Per-language PPM models, stored as the depths, n-grams and counts of each context tree."""

    order: int
    statistics: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def train(
        cls, documents: DataFrame, order: int = ORDER, max_grams: int = MAX_NGRAMS
    ) -> Self:
        """Train on the full text of each document with a non-null `lang`, using contexts of up to `order` bytes.

        Only the top `max_grams` n-grams by relative frequency within their language are kept. This
        bounds the data that is collected and broadcast; rarer n-grams are encoded through escapes.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 0 to {MAX_ORDER}")
        labelled = documents.where(F.isnotnull("lang")).select(
            F.col("lang").cast("string"), to_utf8_bytes().alias("text")
        )
        partial_counts = labelled.mapInArrow(
            partial(_count_ngrams, order), "lang string, gram long, count long"
        )
        suffixes = (
            summarize(partial_counts, ["lang", "gram"], count="sum(count)")
            .withColumn("depth", F.explode(F.lit(list(range(order + 1)))))
            .withColumn("gram", F.expr("gram & (shiftleft(1L, 8 * (depth + 1)) - 1)"))
        )
        ngrams = materialize(
            summarize(suffixes, ["lang", "depth", "gram"], count="sum(count)")
        )
        top_ngrams = _top_ngrams(ngrams, max_grams).toArrow()
        statistics = {}
        for language in sorted(top_ngrams["lang"].unique().to_pylist()):
            language_ngrams = top_ngrams.filter(pc.equal(top_ngrams["lang"], language))
            statistics[language] = tuple(
                language_ngrams[column].to_numpy()
                for column in ("depth", "gram", "count")
            )
        return cls(order, statistics)

    def identify(self, documents: DataFrame) -> DataFrame:
        """Predict the language of each document.

        Returns one row per input row: doc_id, lang_pred, score and bits (the code length in that language).
        The score is the language's posterior probability under equal priors; ties go to the first
        language by name. If the text is null or has no letters, or no language has been trained, the
        result is `UNDETERMINED` with a score of 0 and null bits. Duplicate rows get the same result.
        Texts are never truncated, other columns are ignored, and empty input produces empty output.
        """
        order = self.order
        broadcast_stats = documents.sparkSession.sparkContext.broadcast(self.statistics)

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            labels = pa.array([*broadcast_stats.value, UNDETERMINED])
            trees = None
            for batch in slice_batches(batches, "text", _BYTES_AT_ONCE):
                trees = trees or [
                    ContextTree(*statistics)
                    for statistics in broadcast_stats.value.values()
                ]
                texts = batch["text"].to_pylist()
                bits = (
                    text_code_lengths(trees, order, texts)
                    if trees
                    else np.zeros((len(texts), 1))
                )
                has_prediction = batch["has_letter"].to_numpy(
                    zero_copy_only=False
                ) & bool(trees)
                min_bits = bits.min(axis=1)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "lang_pred": labels.take(
                            np.where(has_prediction, bits.argmin(axis=1), len(trees))
                        ),
                        "score": has_prediction
                        / np.exp2(min_bits[:, None] - bits).sum(axis=1),
                        "bits": pa.array(min_bits, mask=~has_prediction),
                    }
                )

        inputs = documents.select(
            doc_id(),
            to_utf8_bytes().alias("text"),
            null_to_empty().rlike(r"\p{L}").alias("has_letter"),
        )
        return inputs.mapInArrow(
            predict_batches, "doc_id long, lang_pred string, score double, bits double"
        )
