"""Bit-sliced Hamming distance search that compares a fingerprint with 64 others at a time.

Fingerprints are transposed into bit planes: plane b holds bit b of every fingerprint, 64 per word.
A block's 64 distances use the same layout, as the planes of a binary counter, and are updated in
parallel by carry-save addition. A block is pruned once all of its distances exceed the radius.
"""

import numpy as np

from erario.llm.arrays import lengths_to_offsets, concat_ranges

_BITS = 64
_LANES = 64
_ALL_LANES = np.uint64(2**_LANES - 1)
_PLANES_BETWEEN_CHECKS = 8
_COMPARISONS_PER_BATCH = 1 << 15


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(
        len(words), _BITS
    )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each group of 64 bits into a word, in row-major order."""
    return np.packbits(bits.ravel(), bitorder="little").view(np.uint64)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, one word per block of 64, zero-padding the last."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    return pack_bits(unpack_bits(padded).T).reshape(_BITS, -1)


def find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    skip_mask: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block, excluding the lanes set in `skip_mask`.

    Returns the probe index and lane of each pair with a Hamming distance of at most `radius`.
    """
    # Bias the counters so they overflow as soon as the distance exceeds `radius`.
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counter = [
        np.full(len(probes), _ALL_LANES * (bias >> bit & 1)) for bit in range(width)
    ]
    rejected = skip_mask.copy()
    active_idx = np.arange(len(probes))

    def get_mismatches(bit: int) -> np.ndarray:
        return (
            planes[bit][blocks] ^ (probes >> np.uint64(bit) & np.uint64(1)) * _ALL_LANES
        )

    for bit in range(0, _BITS, 2):
        diff_a = get_mismatches(bit)
        diff_b = get_mismatches(bit + 1)
        partial_sum = counter[0] ^ diff_a
        counter[0], carry = (
            partial_sum ^ diff_b,
            counter[0] & diff_a | partial_sum & diff_b,
        )
        for i in range(1, width):
            counter[i], carry = counter[i] ^ carry, counter[i] & carry
        rejected |= carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            keep = np.flatnonzero(rejected != _ALL_LANES)
            active_idx, probes, blocks, rejected = (
                active_idx[keep],
                probes[keep],
                blocks[keep],
                rejected[keep],
            )
            counter = [plane[keep] for plane in counter]
    match_idx, lanes = np.nonzero(unpack_bits(~rejected))
    return active_idx[match_idx], lanes


def link_buckets(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> np.ndarray:
    """Label each fingerprint with the lowest index in its connected component.

    Buckets must be contiguous. Every pair within `radius` in a bucket is found, and edges are
    merged batch by batch so a dense bucket's pairs are never all in memory at once.
    """
    n_fingerprints = len(fingerprints)
    planes = to_bit_planes(fingerprints)
    roots = np.arange(n_fingerprints)
    bucket_last_idx = np.repeat(lengths_to_offsets(bucket_sizes)[1:], bucket_sizes) - 1
    all_probe_idx = np.flatnonzero(roots < bucket_last_idx)
    batch_size = max(
        1, _COMPARISONS_PER_BATCH // (int(bucket_sizes.max()) // _LANES + 2)
    )
    for offset in range(0, len(all_probe_idx), batch_size):
        probe_idx = all_probe_idx[offset : offset + batch_size]
        first_block = (probe_idx + 1) // _LANES
        n_blocks = bucket_last_idx[probe_idx] // _LANES - first_block + 1
        probe_idx = np.repeat(probe_idx, n_blocks)
        blocks = concat_ranges(first_block, n_blocks)
        n_skipped_lanes = np.maximum(probe_idx + 1 - blocks * _LANES, 0).astype(
            np.uint64
        )
        skip_mask = (np.uint64(1) << n_skipped_lanes) - np.uint64(1)
        match_idx, lanes = find_lanes_within_radius(
            planes, fingerprints[probe_idx], blocks, skip_mask, radius
        )
        neighbor_idx = blocks[match_idx] * _LANES + lanes
        in_bounds = neighbor_idx < n_fingerprints
        roots = _merge_components(
            roots, probe_idx[match_idx][in_bounds], neighbor_idx[in_bounds]
        )
    return roots


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run union-find on the given pairs and return the lowest index in each element's component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
