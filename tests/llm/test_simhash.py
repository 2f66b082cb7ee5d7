"""Tests for SimHash fingerprints, covering masks and connected components against brute-force references."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from lotwise.llm import components, simhash
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    to_multiset,
    generate_text,
    create_df,
    with_colliding_columns,
)

BIT_MASKS = [*(1 << position for position in range(63)), -(1 << 63)]
DOCUMENTS = [
    *(
        (100 - i, f"{generate_text(i % 4, 900)} {generate_text(i, i % 7)}")
        for i in range(40)
    ),
    *((200 + i, generate_text(50 + i, i).upper()) for i in range(1, 6)),
    *EDGE_CASE_DOCUMENTS,
]


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        bit
        for bit in BIT_MASKS
        if 2 * np.count_nonzero(hashes.view(np.int64) & bit) > len(hashes)
    )


def reference_components(fingerprints, radius):
    """Map each distinct fingerprint to the set of fingerprints in its connected component."""
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in itertools.combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and groups[
            left
        ] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def reference_simhash_groups(documents):
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in documents
    ]
    groups = reference_components(
        [fingerprint for _, fingerprint in doc_fingerprints], 2
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in groups[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = simhash.covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    assert all(
        any(not sum(bits) & mask for mask in masks)
        for bits in itertools.combinations(BIT_MASKS, radius)
    )


def test_near_duplicate_groups_match_brute_force(spark):
    expected = list(reference_simhash_groups(DOCUMENTS))
    assert len({fingerprint for _, fingerprint, _ in expected}) > len(
        {group_id for _, _, group_id in expected}
    )
    assert to_multiset(
        simhash.near_duplicate_groups(
            with_colliding_columns(create_df(spark, DOCUMENTS))
        )
    ) == to_multiset(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    deduplicated_rows = simhash.drop_near_duplicates(
        with_colliding_columns(create_df(spark, DOCUMENTS))
    ).collect()
    expected = list(reference_simhash_groups(DOCUMENTS))
    groups = reference_components([fingerprint for _, fingerprint, _ in expected], 2)
    representatives = {
        (min(groups[fingerprint]), min_doc_id)
        for _, fingerprint, min_doc_id in expected
    }
    assert to_multiset(
        (min(groups[reference_fingerprint(row.text)]), row.doc_id)
        for row in deduplicated_rows
    ) == to_multiset(representatives)
    assert_colliding_columns_preserved(deduplicated_rows)


def test_splitting_oversized_buckets_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_BUCKET", 6)
    rng = random.Random(0)
    fingerprints = list(
        {sum(rng.sample(BIT_MASKS[-30:], rng.randint(2, 5))) for _ in range(500)}
    )
    edges_df = simhash.find_fingerprint_edges(
        create_df(
            spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
        ),
        2,
    )
    expected = {
        fingerprint: min(group)
        for fingerprint, group in reference_components(fingerprints, 2).items()
        if fingerprint != min(group)
    }
    assert dict(components.connected_components(edges_df).collect()) == expected


def test_connected_components_merges_long_chains_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 40)
    nodes = random.Random(0).sample(range(-500, 500), 120)
    chains = [nodes[:100], nodes[100:]]
    edges_df = create_df(
        spark,
        [pair for chain in chains for pair in itertools.pairwise(chain)],
        components.EDGE_SCHEMA,
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert to_multiset(components.connected_components(edges_df)) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(create_df(spark, [])).collect() == []
