"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

If 64 bits are split into b blocks, fingerprints that differ in at most d bits agree on at least
b - d whole blocks (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007).
Fingerprints are therefore bucketed by each combination of b - d blocks and compared by Hamming
distance within each bucket. No match is missed and no cluster has to fit in one task:

* identical fingerprints are deduplicated first, however many documents share them;
* each task emits a spanning forest of its verified matches instead of all pairs;
* an oversized bucket is first compared in slices, which connects most of a near-duplicate cluster;
* members outside its largest component are then replicated to every slice or, if there are many,
  the bucket is split again by the pigeonhole principle, on the bits in which its members still differ.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from wardhouse.llm.columns import apply_decisions, doc_id, row_key, to_utf8_bytes
from wardhouse.operators.components import connected_components
from wardhouse.operators.frames import union_by_name, summarize
from wardhouse.operators.skew import (
    find_hot_keys_from_counts,
    skew_aware_join,
    salted_join,
)
from wardhouse.sources.scratch import materialize

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_LIMIT = 1024
_TARGET_BUCKET_SIZE = 64
_SHINGLE_BATCH_SIZE = 1 << 16
_BUCKET_KEY = ["mask", "block"]


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_digest, map(b" ".join, zip(*shifted, strict=False)), repeat(HASH_SEED)
    )
    bit_votes = np.zeros(BITS, np.int64)
    for batch in batched(hashes, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.frombuffer(b"".join(batch), np.uint8)).reshape(-1, BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash as a long: the bitwise majority of the XXH64 hashes of the text's word shingles.

    Tied bits are 0, and only ASCII letters are lowercased. A text shorter than `shingle_words` forms
    a single shingle. A text that is null or has no words hashes to 0.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_fingerprint(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    return fingerprints(to_utf8_bytes(text))


def block_masks(fingerprint_count: int, max_distance: int) -> list[int]:
    """Return bit masks such that fingerprints within `max_distance` match under at least one mask.

    More blocks mean more masks but longer keys. Uses the fewest blocks that keep typical buckets small.
    """
    num_blocks = max_distance + 1
    while num_blocks < BITS and fingerprint_count > _TARGET_BUCKET_SIZE * 2 ** (
        BITS * (1 - max_distance / num_blocks)
    ):
        num_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, num_blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _refined_masks_expr(max_distance: int) -> str:
    """Build SQL that extends a bucket's mask with each of `max_distance + 1` disjoint subsets of its `varying` bits."""
    varying_bits = f"filter(sequence(0, {BITS - 1}), bit -> getbit(varying, bit) = 1)"
    bit_subset = (
        f"filter({varying_bits}, (bit, index) -> index % {max_distance + 1} = part)"
    )
    refined_mask = (
        f"aggregate({bit_subset}, mask, (so_far, bit) -> so_far | shiftleft(1L, bit))"
    )
    return f"transform(sequence(0, {max_distance}), part -> {refined_mask})"


def _assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
    exploded = df.select("fingerprint", "root", F.explode(masks).alias("mask"))
    return exploded.selectExpr("*", "fingerprint & mask AS block")


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find trees of each pair of nodes in place, with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        roots[np.maximum(left, right)] = np.minimum(left, right)
        while not np.array_equal(ancestors := roots[roots], roots):
            roots[:] = ancestors


def _spanning_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each bucket and yield an edge from each fingerprint to the smallest in its component."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        nodes, node_ids = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        bits = members.view(np.uint64)
        indices = np.arange(len(members))
        remaining_in_bucket = np.repeat(np.cumsum(sizes), sizes) - indices - 1
        for offset in range(1, sizes.max(initial=0)):
            indices = indices[remaining_in_bucket[indices] >= offset]
            matches = indices[
                np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= max_distance
            ]
            _union_trees(roots, node_ids[matches], node_ids[matches + offset])
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"fingerprint": nodes[non_roots], "root": nodes[roots[non_roots]]}
        )


def _slice_id_expr(limit: int) -> str:
    return f"pmod(xxhash64(fingerprint, mask), ceil(size / {limit}))"


def _with_component_root(fingerprints: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `root`, the representative fingerprint of each row's connected component in `edges`."""
    roots = connected_components(edges, "fingerprint", "root").withColumnRenamed(
        "node", "fingerprint"
    )
    joined = fingerprints.join(roots, "fingerprint", "left")
    return materialize(
        joined.selectExpr(
            *fingerprints.columns, "coalesce(component, fingerprint) AS root"
        )
    )


def _join_buckets(entries: DataFrame, buckets: DataFrame, how: str) -> DataFrame:
    return salted_join(
        entries,
        buckets,
        _BUCKET_KEY,
        how,
        find_hot_keys_from_counts(buckets, _BUCKET_KEY, "size"),
    )


def _unresolved_slices(
    entries: DataFrame, max_distance: int, limit: int
) -> Iterator[DataFrame]:
    """Yield slices of oversized buckets so that every near-duplicate pair with different roots shares a slice."""
    while True:
        components = summarize(
            entries,
            [*_BUCKET_KEY, "root"],
            copies="count(*)",
            ored="bit_or(fingerprint)",
            anded="bit_and(fingerprint)",
        )
        buckets = summarize(
            components,
            _BUCKET_KEY,
            size="sum(copies)",
            outsiders="sum(copies) - max(copies)",
            main_root="max(struct(copies, root)).root",
            varying="bit_or(ored) ^ bit_and(anded)",
        )
        refined_masks = F.expr(
            f"IF(outsiders > {limit}, {_refined_masks_expr(max_distance)}, NULL)"
        )
        unresolved_buckets = materialize(
            buckets.where("outsiders > 0").withColumn("finer", refined_masks)
        )
        candidates = _join_buckets(entries, unresolved_buckets, "inner")
        slice_ids = f"IF(root = main_root, array({_slice_id_expr(limit)}), sequence(0, ceil(size / {limit}) - 1))"
        yield candidates.where("finer IS NULL").withColumn(
            "slice", F.explode(F.expr(slice_ids))
        )
        if unresolved_buckets.where("finer IS NOT NULL").isEmpty():
            return
        entries = materialize(_assign_buckets(candidates, F.col("finer")).distinct())


def _link_fingerprints(
    fingerprints: DataFrame, max_distance: int, limit: int
) -> DataFrame:
    """Assign fingerprints the same `root` if and only if a path of near-duplicate pairs connects them.

    `fingerprints` must be distinct and should be materialized.
    """

    def find_edges(*sliced_dfs: DataFrame) -> DataFrame:
        slices = union_by_name(
            summarize(df, [*_BUCKET_KEY, "slice"], members="collect_list(fingerprint)")
            for df in sliced_dfs
        )
        candidates = slices.where("size(members) > 1").select("members")
        return candidates.mapInArrow(
            partial(_spanning_edges, max_distance), "fingerprint long, root long"
        )

    masks = F.lit(block_masks(fingerprints.count(), max_distance)).cast("array<long>")
    entries = _assign_buckets(
        fingerprints.withColumn("root", F.col("fingerprint")), masks
    )
    oversized_buckets = materialize(
        summarize(entries, _BUCKET_KEY, size="count(*)").where(f"size > {limit}")
    )
    sliced = _join_buckets(entries, oversized_buckets, "left").withColumn(
        "slice", F.expr(_slice_id_expr(limit))
    )
    with_roots = _with_component_root(fingerprints, find_edges(sliced))
    if oversized_buckets.isEmpty():
        return with_roots
    oversized_entries = _join_buckets(
        _assign_buckets(with_roots, masks), oversized_buckets, "left_semi"
    )
    missed_edges = find_edges(
        *_unresolved_slices(oversized_entries, max_distance, limit)
    )
    return _with_component_root(
        fingerprints, missed_edges.unionByName(with_roots.select("fingerprint", "root"))
    )


def cluster_fingerprints(
    fingerprinted: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Add `component_id`, the minimum `doc_id` in each row's connected component.

    Rows are connected when the Hamming distance between their `fingerprint` values is at most `max_distance`.
    Buckets with more than `bucket_limit` fingerprints are split further, which does not affect the result.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    df = materialize(fingerprinted)
    fingerprints = materialize(
        summarize(df, ["fingerprint"], first_id="min(doc_id)", copies="count(*)")
    )
    # A bucket above this size varies in more than `max_distance` bits, so every refined mask gains at least one bit.
    with_roots = _link_fingerprints(
        fingerprints, max_distance, max(bucket_limit, 2**max_distance)
    )
    components = skew_aware_join(
        with_roots,
        summarize(with_roots, ["root"], component_id="min(first_id)"),
        ["root"],
        "inner",
    )
    hot_keys = find_hot_keys_from_counts(fingerprints, ["fingerprint"], "copies")
    return salted_join(
        df,
        components.select("fingerprint", "component_id"),
        ["fingerprint"],
        "inner",
        hot_keys,
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicate documents by SimHash fingerprint.

    Returns one row per input row: doc_id, row_key, fingerprint and component_id.

    Texts without words have fingerprint 0 and are clustered like any others. component_id is null
    only if every doc_id in the group is null. The text column is never shuffled.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    fingerprints = documents.select(
        doc_id(), row_key(), simhash("text", shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum doc_id in each near-duplicate group, with all its columns.

    Duplicate rows are reduced to one. Groups whose doc_ids are all null keep one document per fingerprint.
    """
    representatives = find_near_duplicate_groups(
        documents, shingle_words, max_distance
    ).where("doc_id <=> component_id")
    decisions = summarize(
        representatives,
        ["component_id", "fingerprint"],
        row_key="min(row_key)",
        repeats="count(*)",
    )
    return apply_decisions(documents, decisions, times="1", input_rows="repeats")
