"""Tests for SimHash fingerprints, bit-sliced comparison and near-duplicate grouping."""

import random

import numpy as np
import pytest

from erario.llm.bit_slices import to_bit_planes, find_lanes_within_radius, link_buckets
from erario.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from erario.operators.staging import BROADCAST_LIMIT_SETTING
from erario.session import session_setting
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import create_df, plan_of, collect_sorted_rows


def generate_similar_fingerprints(seed: int, count: int, bits: int = 64) -> list[int]:
    """Generate distinct fingerprints, most within a small Hamming distance of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64 - bits, 64), rng.randint(1, 6))
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    return list(dict.fromkeys(fingerprints))


def collect_groups(edges: list[tuple[int, int]]) -> set[frozenset[int]]:
    groups = {}
    for edge in edges:
        merged = frozenset(edge).union(*(groups.get(node, ()) for node in edge))
        groups |= dict.fromkeys(merged, merged)
    return set(groups.values())


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 30, 64])
def test_bit_sliced_counters_compute_exact_hamming_distances(radius):
    fingerprints = np.array(generate_similar_fingerprints(radius, 200)[:128], np.uint64)
    probes = np.repeat(fingerprints, 2)
    blocks = np.tile([0, 1], len(fingerprints))
    probe_indices, lanes = find_lanes_within_radius(
        to_bit_planes(fingerprints), probes, blocks, np.zeros_like(probes), radius
    )
    expected = np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    )
    assert np.array_equal(
        np.column_stack([probe_indices // 2, 64 * blocks[probe_indices] + lanes]),
        expected,
    )


def test_link_buckets_finds_connected_components():
    fingerprints = generate_similar_fingerprints(5, 700)
    roots = link_buckets(
        np.array(fingerprints, np.uint64), np.array([len(fingerprints)]), 3
    )
    edges = [
        (fp, fingerprints[root]) for fp, root in zip(fingerprints, roots, strict=True)
    ]
    assert collect_groups(edges) == brute_force.find_near_duplicate_groups(
        fingerprints, 3
    )


@pytest.mark.parametrize("bucket_limit", [8192, 24])
def test_splitting_oversized_buckets_preserves_connectivity(spark, bucket_limit):
    fingerprints = (
        np.array(generate_similar_fingerprints(6, 400, bits=40), np.uint64)
        .view(np.int64)
        .tolist()
    )
    fingerprints_df = create_df(spark, "fingerprint long", zip(fingerprints * 2))
    edges = collect_sorted_rows(
        build_fingerprint_edges(fingerprints_df, 3, bucket_limit)
    )
    self_loops = [(fp, fp) for fp in fingerprints]
    assert collect_groups(edges + self_loops) == brute_force.find_near_duplicate_groups(
        fingerprints, 3
    )


@pytest.mark.parametrize("broadcast_limit", ["1000000", "0"])
def test_groups_match_all_pairs_comparison(spark, broadcast_limit):
    originals = [generate_text(seed, 400) for seed in range(8)]
    texts = [*EDGE_CASE_TEXTS, "ONE", *originals, *[originals[0]] * 30, "a b " * 40_000]
    texts += [
        f"{text} {generate_text(size, size)}"
        for text in originals
        for size in (1, 3, 6, 30)
    ]
    fingerprints = list(map(brute_force.simhash, texts))
    canonical_ids = {
        fp: min(doc_id for doc_id, doc_fp in enumerate(fingerprints) if doc_fp in group)
        for group in brute_force.find_near_duplicate_groups(fingerprints, 3)
        for fp in group
    }
    with session_setting(spark, BROADCAST_LIMIT_SETTING, broadcast_limit):
        actual = collect_sorted_rows(
            near_duplicate_groups(create_documents_df(spark, enumerate(texts)))
        )
    assert [(fp % 2**64, canonical_id) for _, fp, canonical_id in actual] == [
        (fp, canonical_ids[fp]) for fp in fingerprints
    ]
    assert len(set(canonical_ids.values())) < len(canonical_ids)


@pytest.mark.parametrize("broadcast_limit", ["1000000", "0"])
def test_keeps_exactly_one_row_per_group(spark, broadcast_limit):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (7, text_a),
        (7, text_a),
        (9, text_a),
        (None, text_a),
        (None, text_b),
        (None, text_b),
        (7, text_c),
    ]
    with session_setting(spark, BROADCAST_LIMIT_SETTING, broadcast_limit):
        deduplicated_df = drop_near_duplicates(
            create_documents_df(spark, [*rows, (4, None), (3, " ")])
        )
    assert set(collect_sorted_rows(deduplicated_df, "doc_id", "text")) == {
        (7, text_a),
        (None, text_b),
        (7, text_c),
        (3, " "),
    }
    assert deduplicated_df.count() == 4


def test_dropping_a_few_duplicates_does_not_shuffle_text(spark):
    deduplicated_df = drop_near_duplicates(
        create_documents_df(
            spark, [(doc_id, generate_text(doc_id % 5, 50)) for doc_id in range(12)]
        )
    )
    assert "hashpartitioning" not in plan_of(deduplicated_df)
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in range(5)
    ]
