from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import edge_case_rows, read_sample_rows, split_words
from wardhouse.llm.jobs import near_duplicates
from wardhouse.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from wardhouse.sources.schemas import create_literal_df


def reference_simhash(text: str | None) -> int:
    words = split_words(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")
    )
    shingles = [
        words[start : start + 4]
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def expected_groups(
    rows: list[tuple[int | None, int]], max_distance: int = 4
) -> Counter:
    groups: list[set[int]] = []
    for fingerprint in {fingerprint for _, fingerprint in rows}:
        connected = [
            group
            for group in groups
            if any((fingerprint ^ other).bit_count() <= max_distance for other in group)
        ]
        groups = [group for group in groups if group not in connected] + [
            {fingerprint}.union(*connected)
        ]
    component_ids = {}
    for group in groups:
        ids = [
            doc_id
            for doc_id, fingerprint in rows
            if fingerprint in group and doc_id is not None
        ]
        component_ids |= dict.fromkeys(group, min(ids, default=None))
    return Counter(
        (doc_id, fingerprint, component_ids[fingerprint])
        for doc_id, fingerprint in rows
    )


def collect_unsigned_groups(groups_df) -> Counter:
    return Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in groups_df.collect()
    )


def flip_random_bits(
    rng: Random, fingerprint: int, bit_positions: range | list[int], count: int
) -> int:
    return fingerprint ^ sum(1 << bit for bit in rng.sample(bit_positions, count))


def test_sample_corpus_matches_all_pairs_comparison(spark, data_dir):
    expected = expected_groups(
        [
            (doc_id, reference_simhash(text))
            for doc_id, text, *_ in read_sample_rows(data_dir)
        ]
    )
    actual = near_duplicates(spark, data_dir).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in expected
    )
    assert len({row.component_id for row in actual}) < len(
        {row.fingerprint for row in actual}
    )


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(4, 1024), (4, 40), (1, 2), (0, 1024)]
)
def test_clustering_handles_transitive_matches_and_oversized_buckets(
    spark, everything_hot, distance, bucket_limit
):
    rng = Random(1)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 30)
    fingerprints = [
        flip_random_bits(rng, base_fingerprint, variable_bits, rng.randrange(9))
        for _ in range(400)
    ]
    for num_flips in [4] * 15 + [5] + [4] * 15 + [1] * 5:
        fingerprints.append(
            flip_random_bits(rng, fingerprints[-1], range(64), num_flips)
        )
    rows = list(
        zip(rng.sample(range(10_000), len(fingerprints)), fingerprints, strict=True)
    )
    signed_rows = [(doc_id, (bits + 2**63) % 2**64 - 2**63) for doc_id, bits in rows]
    signed_df = create_literal_df(spark, signed_rows, "doc_id long, fingerprint long")
    assert collect_unsigned_groups(
        cluster_fingerprints(signed_df, distance, bucket_limit)
    ) == expected_groups(rows, distance)


@pytest.mark.parametrize(
    ("count", "masks"), [(1000, 5), (10**7, 15), (10**9, 35), (10**11, 70)]
)
def test_fingerprints_four_bits_apart_match_on_at_least_one_mask(count, masks):
    actual_masks = np.array(block_masks(count, 4)).view(np.uint64)
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(0, 64, 3), 4)],
        np.uint64,
    )
    assert len(actual_masks) == masks
    assert ((differences[:, None] & actual_masks) == 0).any(axis=1).all()


def test_edge_case_rows(odd_documents):
    expected = expected_groups(
        [(doc_id, reference_simhash(text)) for doc_id, text, *_ in edge_case_rows()]
    )
    assert (
        collect_unsigned_groups(find_near_duplicate_groups(odd_documents)) == expected
    )


def test_keeps_one_doc_id_per_group(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 4, 7, 7, None, -(2**63), 2**63 - 1, 8]
    )


def test_empty_input(no_documents):
    assert find_near_duplicate_groups(no_documents).count() == 0
