"""Exact deduplication by Grace hashing.

Records are written to spill tables in shared storage and hash-partitioned into buckets. A bucket
that fits in memory is deduplicated with an open-addressing hash table that compares full contents,
so a hash collision cannot merge distinct texts. An oversized bucket is split into slices that fit.
Each slice is deduplicated, and the remaining records are spilled and repartitioned with a new hash.
Records are also deduplicated map-side before the first shuffle, so duplicate groups can be any size.
"""

from collections.abc import Iterator, Sequence
from hashlib import sha256
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wardhouse.llm.arrays import slice_batches
from wardhouse.llm.columns import (
    ROW_KEY_TYPE,
    WHITE_SPACE,
    apply_decisions,
    doc_id,
    null_to_empty,
    row_key,
    to_utf8_bytes,
)
from wardhouse.operators.frames import summarize
from wardhouse.operators.skew import find_hot_keys_from_counts, salted_join
from wardhouse.session import get_shuffle_partitions
from wardhouse.sources.scratch import materialize

BUCKET_BYTES = 32 << 20
_RECORD_OVERHEAD_BYTES = 256
_BUCKETS_PER_TASK = 32

_PREFERENCE_ORDER = [
    ("chars", "descending"),
    ("doc_id", "ascending"),
    ("record", "ascending"),
]
_RESULT_COLUMNS = ["keep_record", "keep_id", "group_size"]
_SPILL_SCHEMA = f"""
    record long, doc_id long, row_key {ROW_KEY_TYPE}, chars int, content binary, text_sha256 string,
    bytes long, is_final boolean, keep_record long, keep_id long, group_size long
"""


def find_first_occurrences(
    contents: Sequence[bytes], hashes: Sequence[int]
) -> list[int]:
    """Return the index of each value's first occurrence, using linear probing with a load factor below 0.5."""
    mask = (1 << (2 * len(contents)).bit_length()) - 1
    slots: list[int | None] = [None] * (mask + 1)
    first_indices = []
    for index, (content, hash_code) in enumerate(zip(contents, hashes, strict=True)):
        slot = hash_code & mask
        while (existing := slots[slot]) is not None and (
            hashes[existing] != hash_code or contents[existing] != content
        ):
            slot = (slot + 1) & mask
        if existing is None:
            slots[slot] = index
        first_indices.append(slots[slot])
    return first_indices


def _deduplicate_records(records: pa.Table) -> pa.Table:
    """Map each record to its group's canonical record. Only records that need another pass retain their content."""
    records = records.sort_by(_PREFERENCE_ORDER)
    contents = records["content"].to_pylist()
    canonical_indices = np.array(
        find_first_occurrences(contents, list(map(xxh3_64_intdigest, contents)))
    )
    group_sizes = np.zeros(len(canonical_indices), np.int64)
    np.add.at(group_sizes, canonical_indices, records["group_size"].to_numpy())
    needs_next_pass = (
        canonical_indices == np.arange(len(canonical_indices))
    ) & ~records["is_final"].to_numpy()
    updated_columns = {
        "content": pc.if_else(needs_next_pass, records["content"], None),
        "keep_record": records["record"].take(canonical_indices),
        "keep_id": records["doc_id"].take(canonical_indices),
        "group_size": group_sizes[canonical_indices],
    }
    return pa.table(
        {
            name: updated_columns.get(name, records[name])
            for name in records.column_names
        }
    )


def _build_initial_spill(documents: DataFrame, bucket_bytes: int) -> DataFrame:
    def normalize_and_deduplicate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", bucket_bytes // 2):
            contents = [
                text.as_py().translate(None, WHITE_SPACE) for text in batch["text"]
            ]
            records = {
                name: batch[name] for name in ("record", "doc_id", "row_key", "chars")
            } | {
                "content": pa.array(contents, pa.binary()),
                "text_sha256": [sha256(content).hexdigest() for content in contents],
                "bytes": [
                    len(content) + _RECORD_OVERHEAD_BYTES for content in contents
                ],
                "is_final": np.zeros(len(batch), bool),
                "keep_record": batch["record"],
                "keep_id": batch["doc_id"],
                "group_size": np.ones(len(batch), np.int64),
            }
            yield from _deduplicate_records(pa.table(records)).to_batches()

    # Record ids are materialized by the task that generates them, so they stay consistent if a task is retried.
    with_record_ids = documents.select(
        F.monotonically_increasing_id().alias("record"),
        doc_id(),
        row_key(),
        F.length(null_to_empty()).alias("chars"),
        to_utf8_bytes().alias("text"),
    )
    return materialize(
        with_record_ids.mapInArrow(normalize_and_deduplicate, _SPILL_SCHEMA)
    )


def _partition(records: DataFrame, bucket_bytes: int, depth: int) -> DataFrame:
    """Hash-partition the spilled `records` and deduplicate each bucket, recursing on oversized buckets."""
    total_bytes = records.agg(F.sum("bytes")).first()[0] or 0
    num_buckets = max(
        ceil(2 * total_bytes / bucket_bytes),
        _BUCKETS_PER_TASK * get_shuffle_partitions(records.sparkSession),
    )
    bucketed = records.withColumn(
        "bucket", F.expr(f"pmod(xxhash64(text_sha256, {depth}), {num_buckets})")
    )
    # Average at least two records per slice, so a duplicate group shrinks regardless of its text length.
    num_slices_expr = f"least(ceil(2 * sum(bytes) / {bucket_bytes}), count(*) DIV 2)"
    bucket_stats = summarize(
        bucketed,
        ["bucket"],
        held="sum(bytes)",
        members="count(*)",
        slices=num_slices_expr,
    )
    oversized = materialize(bucket_stats.where(f"held > {bucket_bytes} AND slices > 1"))
    sliced = salted_join(
        bucketed,
        oversized,
        ["bucket"],
        "left",
        find_hot_keys_from_counts(oversized, ["bucket"], "members"),
        ["record"],
    ).withColumns(
        {
            "is_final": F.isnull("slices"),
            "slice": F.expr(f"pmod(xxhash64(record, {depth}), slices)"),
        }
    )
    deduplicated = (
        sliced.select(*records.columns, "bucket", "slice")
        .groupBy("bucket", "slice")
        .applyInArrow(
            lambda table: _deduplicate_records(table.drop_columns(["bucket", "slice"])),
            _SPILL_SCHEMA,
        )
    )
    if oversized.isEmpty():
        return deduplicated
    spill = materialize(deduplicated)
    return spill.where("is_final").unionByName(
        _resolve_duplicates(spill.where("NOT is_final"), bucket_bytes, depth + 1)
    )


def _resolve_duplicates(spill: DataFrame, bucket_bytes: int, depth: int) -> DataFrame:
    """Deduplicate the previous pass's canonical records and propagate the results to their duplicates.

    Only records from the same slice reference the same canonical record, so the join has no hot keys.
    """
    resolved = _partition(spill.where("record = keep_record"), bucket_bytes, depth)
    results = resolved.selectExpr("record AS pointer", *_RESULT_COLUMNS)
    return (
        spill.withColumn("pointer", F.col("keep_record"))
        .drop(*_RESULT_COLUMNS)
        .join(results, "pointer")
        .drop("pointer")
    )


def exact_duplicate_groups(
    documents: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept, text_sha256 and row_key for each input row.

    Texts are duplicates if they match after removing ASCII whitespace, and text_sha256 hashes this
    normalized form. Null, empty and blank texts form one group. Exactly one row per group is kept, even
    among identical rows: the one with the most code points, then the lowest doc_id, with nulls last.
    `bucket_bytes` limits the content a task holds in memory, unless individual texts approach that size.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    resolved = _resolve_duplicates(
        _build_initial_spill(documents, bucket_bytes), bucket_bytes, 0
    )
    kept_expr = "record = keep_record AS kept"
    return resolved.selectExpr(
        "doc_id", "keep_id", "group_size", kept_expr, "text_sha256", "row_key"
    )


def drop_exact_duplicates(
    documents: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the canonical document from each duplicate group, preserving all columns."""
    return apply_decisions(
        documents, exact_duplicate_groups(documents, bucket_bytes), times="kept"
    )
