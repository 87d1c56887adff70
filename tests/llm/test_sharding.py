from collections import Counter
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    edge_case_rows,
    read_sample_rows,
)
from wardhouse.llm.jobs import shard_assignments
from wardhouse.llm.sharding import assign_shards, jump_hash, write_shards
from wardhouse.sources.schemas import create_literal_df


def reference_jump_hash(key: int | None, num_shards: int) -> int:
    state = (key or 0) % 2**64
    shard = -1
    next_shard = 0
    while next_shard < num_shards:
        shard = next_shard
        state = (state * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((state >> 33) + 1)))
    return shard


def assert_valid_sharding(actual: list, rows: list[tuple], num_shards: int) -> None:
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    assert Counter(
        (row.doc_id, row.size, row.text_crc32, row.shard) for row in actual
    ) == Counter(
        (doc_id, len(text) + 1, crc32(text), reference_jump_hash(doc_id, num_shards))
        for doc_id, text in texts
    )
    for shard, count in Counter(row.shard for row in actual).items():
        assert sorted(row.slot for row in actual if row.shard == shard) == list(
            range(count)
        )


@pytest.mark.parametrize("shards", [1, 2, 16, 1000, 2**31 - 1])
def test_jump_hash_matches_published_algorithm(spark, shards):
    rng = Random(1)
    keys = [
        None,
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(300)),
    ]
    actual = create_literal_df(spark, [(key,) for key in keys], "key long").select(
        "key", jump_hash(F.col("key"), shards)
    )
    assert dict(actual.collect()) == {
        key: reference_jump_hash(key, shards) for key in keys
    }


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark, data_dir):
    actual = shard_assignments(spark, data_dir).collect()
    assert_valid_sharding(actual, read_sample_rows(data_dir), 16)
    reassigned = [row for row in actual if row.grown_shard != row.shard]
    assert {row.grown_shard for row in reassigned} == {16}
    assert len(reassigned) == pytest.approx(len(actual) / 17, rel=0.35)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    documents = make_documents_df(
        spark, make_document_rows(f"text {number}" for number in range(300))
    )
    write_shards(documents, str(tmp_path / "shards"), 3)
    written = [
        (shard, doc_id)
        for shard in range(3)
        for file in sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert (
        written
        == assign_shards(documents, 3)
        .orderBy("shard", "slot")
        .select("shard", "doc_id")
        .collect()
    )


def test_edge_case_rows(odd_documents):
    assert_valid_sharding(
        assign_shards(odd_documents, 3).collect(), edge_case_rows(), 3
    )


def test_empty_input(no_documents):
    assert assign_shards(no_documents, 4).count() == 0


def test_rejects_zero_shards():
    with pytest.raises(ValueError, match="positive"):
        jump_hash(None, 0)
