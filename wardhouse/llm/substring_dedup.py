"""Exact substring deduplication: remove all repeated passages from a corpus using one FM-index per shard.

Searching every shard for every document would take quadratic time, so the data is sharded by content
such that identical word windows always land in the same shard:

1. Each window is anchored at its minimum-hash n-gram (minimizer). Identical windows share an anchor,
   so a window whose anchor occurs only once in the corpus is unique and can be skipped.
2. All windows with the same repeated anchor get one routing key (`home`). Adjacent anchors usually share
   that key, so duplicated text is shuffled as a few long passages rather than many windows.
3. Identical passages are aggregated before the shuffle and indexed once. Hot anchors that would
   overflow a shard get a null routing key, and their windows are aggregated individually instead.
4. Each shard indexes its passages and streams them through the index. Positions whose matching
   statistic (for matches occurring at least twice) reaches the window length are reported as intervals.

Hashes only determine where words are compared. Collisions affect performance but never the result.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wardhouse.llm.arrays import (
    encode_words,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    find_true_runs,
)
from wardhouse.llm.columns import (
    ROW_KEY_TYPE,
    doc_id,
    find_hot_document_keys,
    row_key,
    to_utf8_bytes,
)
from wardhouse.llm.fm_index import SEPARATOR, FmIndex
from wardhouse.operators.frames import summarize
from wardhouse.operators.skew import SaltedFrame, find_hot_keys_from_counts, salted_join
from wardhouse.session import get_shuffle_partitions
from wardhouse.sources.scratch import materialize

WINDOW_WORDS = 35
SHARD_WORDS = 500_000
_ANCHOR_BUCKET_WORDS = 256
_ANCHOR_BUCKET_BITS = 24
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)

# A span is a run of consecutive windows in one document, beginning at word offset `start`.
_SPAN_SCHEMA = f"row_key {ROW_KEY_TYPE}, start int, windows int"
_PASSAGE_SCHEMA = f"{_SPAN_SCHEMA}, home long, passage binary"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: int, stop: int>>, text binary"


def _find_window_anchors(
    word_hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash at each word and the position of each window's minimum hash (leftmost on ties)."""
    ngrams_per_window = 1 << (max(window // 2, 1).bit_length() - 1)
    ngram_size = window - ngrams_per_window + 1
    num_ngrams = len(word_hashes) - ngram_size + 1
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes += word_hashes[offset : offset + num_ngrams]
        ngram_hashes *= _HASH_MULTIPLIER
    rolling_min = (ngram_hashes & ~_LOW_32_BITS_MASK) | np.arange(
        num_ngrams, dtype=np.uint64
    )
    width = 1
    while width < ngrams_per_window:
        rolling_min = np.minimum(rolling_min[:-width], rolling_min[width:])
        width = 2 * width
    return ngram_hashes, (rolling_min & _LOW_32_BITS_MASK).astype(np.int64)


def _extract_anchored_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        word_ids, vocabulary, lengths = encode_words(batch["text"].to_pylist())
        if lengths.max() < window:
            continue
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64
        )
        ngram_hashes, all_anchor_positions = _find_window_anchors(
            word_hashes[word_ids], window
        )
        window_counts = np.maximum(lengths - window + 1, 0)
        anchor_positions = all_anchor_positions[
            concat_ranges(lengths_to_offsets(lengths)[:-1], window_counts)
        ]
        change_indices = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
        doc_indices = (
            np.searchsorted(
                lengths_to_offsets(window_counts), change_indices, side="right"
            )
            - 1
        )
        starts = change_indices - lengths_to_offsets(window_counts)[doc_indices]
        anchors = ngram_hashes[anchor_positions[change_indices]].view(np.int64)
        # In periodic text the anchor's position changes but its hash does not, so one span covers many occurrences.
        run_starts = np.flatnonzero(
            np.diff(
                [doc_indices, starts // _ANCHOR_BUCKET_WORDS, anchors], prepend=-1
            ).any(axis=0)
        )
        yield pa.record_batch(
            {
                "row_key": batch["row_key"].take(doc_indices[run_starts]),
                "start": starts[run_starts].astype(np.int32),
                "windows": np.diff(
                    change_indices[run_starts], append=len(anchor_positions)
                ).astype(np.int32),
                "anchor": anchors[run_starts],
                "occurrences": np.diff(run_starts, append=len(change_indices)).astype(
                    np.int32
                ),
            }
        )


def _route_candidate_spans(
    texts_df: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Collect each document's spans with a repeated anchor, along with their routing keys (null for hot anchors)."""
    schema = f"{_SPAN_SCHEMA}, anchor long, occurrences int"
    spans_df = materialize(
        texts_df.select("row_key", "text").mapInArrow(
            partial(_extract_anchored_spans, window), schema
        )
    )
    # Put the document hash in the high bits so all anchors of a duplicated text take their key from the same copy.
    location_expr = f"shiftleft(row_key.hash, {_ANCHOR_BUCKET_BITS}) | (start DIV {_ANCHOR_BUCKET_WORDS})"
    hot_anchor_threshold = shard_words // (_ANCHOR_BUCKET_WORDS + window)
    routing_key_expr = (
        f"IF(count(*) > {hot_anchor_threshold}, NULL, min({location_expr}))"
    )
    anchors_df = summarize(
        spans_df,
        ["anchor"],
        occurrences="sum(occurrences)",
        stretches="count(*)",
        home=routing_key_expr,
    )
    repeated_anchors_df = materialize(
        anchors_df.where("occurrences > 1").drop("occurrences")
    )
    routed_df = salted_join(
        spans_df,
        repeated_anchors_df,
        ["anchor"],
        "inner",
        find_hot_keys_from_counts(repeated_anchors_df, ["anchor"], "stretches"),
    )
    return materialize(
        summarize(
            routed_df,
            ["row_key"],
            routes="array_sort(collect_set(struct(start, windows, home)))",
        )
    )


def _merged(routes: pa.StructArray) -> list[tuple[int, int, int | None]]:
    """Return sorted routes as (start, windows, home), merging adjacent ones with the same non-null routing key."""
    merged, expected_next = [], None
    for start, num_windows, routing_key in zip(
        *(field.to_pylist() for field in routes.flatten()), strict=True
    ):
        stop = start + num_windows
        if routing_key is not None and (start, routing_key) == expected_next:
            start = merged.pop()[0]
        merged.append((start, stop - start, routing_key))
        expected_next = (stop, routing_key)
    return merged


def _extract_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        rows = []
        for doc_index, (text, routes) in enumerate(
            zip(batch["text"], batch["routes"], strict=True)
        ):
            words = text.as_py().split()
            for start, num_windows, routing_key in _merged(routes.values):
                rows.append(
                    (
                        doc_index,
                        start,
                        num_windows,
                        routing_key,
                        b" ".join(words[start : start + num_windows + window - 1]),
                    )
                )
        doc_indices, starts, num_windows, routing_keys, passages = zip(
            *rows, strict=True
        )
        yield pa.record_batch(
            {
                "row_key": batch["row_key"].take(pa.array(doc_indices)),
                "start": pa.array(starts, pa.int32()),
                "windows": pa.array(num_windows, pa.int32()),
                "home": pa.array(routing_keys, pa.int64()),
                "passage": pa.array(passages, pa.binary()),
            }
        )


def _count_passages(passages_df: DataFrame) -> DataFrame:
    """Return each distinct passage with its routing key and copy count. Its location is valid only if `copies` is 1."""
    min_aggs = {name: f"min({name})" for name in ("start", "windows", "home")}
    row_key_expr = "struct(min(row_key.id) AS id, min(row_key.hash) AS hash)"
    return summarize(
        passages_df, ["passage"], row_key=row_key_expr, **min_aggs, copies="sum(copies)"
    )


def _find_unique_windows(hot_passages_df: DataFrame, window: int) -> DataFrame:
    """Emit a -1 vote for each unique window in the hot-anchor passages. Their duplicates cannot occur elsewhere."""
    windows_df = (
        hot_passages_df.selectExpr("*", "split(CAST(passage AS STRING), ' ') AS words")
        .selectExpr("*", "explode(sequence(0, windows - 1)) AS skipped")
        .withColumn(
            "passage", F.expr(f"array_join(slice(words, skipped + 1, {window}), ' ')")
        )
        .withColumns({"start": F.expr("start + skipped"), "windows": F.lit(1)})
    )
    return (
        _count_passages(windows_df)
        .where("copies = 1")
        .selectExpr("row_key", "start", "windows", "-1 AS vote")
    )


def _find_repeats_in_shard(window: int, shard: pa.Table) -> pa.Table:
    """Emit a -1 vote for each passage with no exact duplicate and a +1 vote for each repeated interval within it."""
    word_ids, _, lengths = encode_words(shard["passage"].to_pylist())
    text = np.insert(word_ids + 1, np.cumsum(lengths), SEPARATOR)
    query_rows = np.flatnonzero(shard["copies"].to_numpy() == 1)
    query_lengths = lengths[query_rows] + 1
    query_stream = text[
        concat_ranges(lengths_to_offsets(lengths + 1)[query_rows], query_lengths)
    ]
    # Every passage matches itself in the index, so require at least two occurrences.
    starts, stops = find_true_runs(
        FmIndex(text, window).matching_statistics(query_stream, min_count=2) >= window
    )
    query_offsets = lengths_to_offsets(query_lengths)
    matched_queries = np.searchsorted(query_offsets, starts, side="right") - 1
    row_indices = np.concatenate([query_rows, query_rows[matched_queries]])
    relative_starts = np.concatenate(
        [np.zeros_like(query_rows), starts - query_offsets[matched_queries]]
    )
    return pa.table(
        {
            "row_key": shard["row_key"].take(row_indices),
            "start": (shard["start"].to_numpy()[row_indices] + relative_starts).astype(
                np.int32
            ),
            "windows": np.concatenate(
                [shard["windows"].to_numpy()[query_rows], stops - starts]
            ).astype(np.int32),
            "vote": np.repeat(
                np.array([-1, 1], np.int32), [len(query_rows), len(starts)]
            ),
        }
    )


def _find_duplicate_spans(
    votes: pa.StructArray, word_count: int, window: int
) -> list[tuple[int, int]]:
    """Return the maximal word ranges covered by windows with a positive vote total."""
    starts, window_counts, vote_values = (field.to_numpy() for field in votes.flatten())
    deltas = np.bincount(starts, vote_values, word_count + 1) - np.bincount(
        starts + window_counts, vote_values, word_count + 1
    )
    spans: list[tuple[int, int]] = []
    for start, stop in zip(
        *(bounds.tolist() for bounds in find_true_runs(np.cumsum(deltas) > 0)),
        strict=True,
    ):
        spans.append(
            (
                spans.pop()[0] if spans and start <= spans[-1][1] else start,
                stop + window - 1,
            )
        )
    return spans


def _remove_duplicate_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
    for batch in slice_batches(batches, "text"):
        results = []
        for text, votes in zip(batch["text"].to_pylist(), batch["votes"], strict=True):
            words = text.split()
            word_count = len(words)
            spans = (
                _find_duplicate_spans(votes.values, word_count, window)
                if votes.is_valid
                else []
            )
            for start, stop in reversed(spans):
                del words[start:stop]
            results.append(
                (word_count, word_count - len(words), spans, b" ".join(words))
            )
        word_counts, removed_counts, removed_spans, cleaned_texts = zip(
            *results, strict=True
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": pa.array(word_counts, pa.int64()),
                "n_removed": pa.array(removed_counts, pa.int64()),
                "removed": pa.array(removed_spans, span_type),
                "text": pa.array(cleaned_texts, pa.binary()),
            }
        )


def remove_repeated_passages(
    documents_df: DataFrame, window: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Return doc_id, n_words, n_removed, the `removed` word spans and the remaining `text` for each input row.

    A word is removed if it falls within `window` consecutive words that also occur elsewhere in the input,
    including in the same document or a duplicate row. All occurrences are removed. Remaining words are
    joined by single spaces. Texts shorter than the window keep all their words, and null text is treated
    as empty. `shard_words` sets the target index size and does not affect the result.
    Texts are never truncated, extra columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts_df = documents_df.select(row_key(), doc_id(), to_utf8_bytes().alias("text"))
    routes_df = _route_candidate_spans(texts_df, window, shard_words)
    hot_keys = find_hot_document_keys(texts_df, "row_key", "doc_id")
    routed_texts = SaltedFrame.of(texts_df, ["row_key"], hot_keys, ["row_key"]).join(
        routes_df, "left"
    )

    raw_passages_df = routed_texts.rows.where("routes IS NOT NULL").mapInArrow(
        partial(_extract_passages, window), _PASSAGE_SCHEMA
    )
    passages_df = _count_passages(raw_passages_df.withColumn("copies", F.lit(1)))
    # A passage has roughly twice as many words as windows.
    estimated_words = routes_df.selectExpr(
        "2 * sum(aggregate(routes.windows, 0L, (sum, more) -> sum + more))"
    ).first()[0]
    num_shards = max(
        ceil((estimated_words or 0) / shard_words),
        get_shuffle_partitions(documents_df.sparkSession),
    )
    votes_df = (
        passages_df.where("home IS NOT NULL")
        .withColumn("shard", F.pmod(F.xxhash64("home"), F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_repeats_in_shard(window, shard),
            f"{_SPAN_SCHEMA}, vote int",
        )
        .unionByName(_find_unique_windows(passages_df.where("home IS NULL"), window))
    )

    # Every routed window gets a default +1 vote, which is left unchanged if its passage has exact duplicates.
    # This avoids joining results back to every member of a large duplicate group.
    doc_votes_df = summarize(
        votes_df, ["row_key"], found="collect_list(struct(start, windows, vote))"
    )
    default_votes_expr = "transform(routes, route -> struct(route.start AS start, route.windows AS windows, 1 AS vote))"
    texts_with_votes_df = routed_texts.join(doc_votes_df, "left").rows.selectExpr(
        "doc_id",
        "text",
        f"concat({default_votes_expr}, coalesce(found, array())) AS votes",
    )
    cleaned_df = texts_with_votes_df.mapInArrow(
        partial(_remove_duplicate_spans, window), _RESULT_SCHEMA
    )
    return cleaned_df.withColumn("text", F.col("text").cast("string"))
