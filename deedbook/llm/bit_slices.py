"""Hamming distance search within buckets using bit-sliced comparison.

Fingerprints are stored as bit planes: word ``planes[p, b]`` holds bit ``p`` of the 64 fingerprints in block ``b``. One
XOR then compares a probe bit with a whole block. The 64 distance counters are also bit-sliced, one word per binary
digit, and are incremented in parallel by carry-save addition. A block is pruned once all of them exceed the radius.
"""

from collections.abc import Iterator

import numpy as np

from deedbook.llm.batches import lengths_to_offsets, concat_ranges

BITS = 64

_ALL_LANES = np.uint64(2**BITS - 1)
_COMPARISONS_PER_BATCH = 2**16
_PLANES_BETWEEN_CHECKS = 4


def find_near_pairs(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of index pairs ``i < j < bucket_ends[i]`` whose fingerprints differ in at most ``radius`` bits."""
    planes = _to_bit_planes(fingerprints)
    probes = np.flatnonzero(np.arange(len(fingerprints)) + 1 < bucket_ends)
    first_blocks = (probes + 1) // BITS
    block_counts = (bucket_ends[probes] - 1) // BITS - first_blocks + 1
    batch_bounds = (
        np.flatnonzero(
            np.diff(lengths_to_offsets(block_counts)[:-1] // _COMPARISONS_PER_BATCH)
        )
        + 1
    )
    for batch in np.split(np.arange(len(probes)), batch_bounds):
        probe = np.repeat(probes[batch], block_counts[batch])
        block = concat_ranges(first_blocks[batch], block_counts[batch])
        lanes = _lane_mask_from(probe + 1 - block * BITS) & ~_lane_mask_from(
            bucket_ends[probe] - block * BITS
        )
        hits, lanes = _compare(fingerprints[probe], planes, block, lanes, radius)
        hit, lane = np.nonzero(_unpack_bits(lanes))
        yield probe[hits[hit]], block[hits[hit]] * BITS + lane


def _compare(
    probes: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the selected lanes of its block, and return the indices and lane masks of the matches."""
    counter_bits = radius.bit_length()
    # Bias the counters so that they overflow when the distance exceeds the radius.
    bias = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(probes), _ALL_LANES if bias >> bit & 1 else 0, np.uint64)
        for bit in range(counter_bits)
    ]
    indices = np.arange(len(probes))
    for step in range(BITS):
        # Fingerprints in a bucket share a contiguous bit range, so an odd stride reaches differing bits sooner.
        plane = step * 23 % BITS
        carry = planes[plane, blocks] ^ (probes >> plane & 1) * _ALL_LANES
        for bit, counter in enumerate(counters):
            counters[bit], carry = counter ^ carry, counter & carry
        lanes = lanes & ~carry
        if (step + 1) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lanes)
            indices, probes, blocks, lanes, *counters = (
                x[active] for x in (indices, probes, blocks, lanes, *counters)
            )
            if not len(active):
                break
    return indices, lanes


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < BITS,
        _ALL_LANES << first_lane.clip(0, BITS - 1).astype(np.uint64),
        np.uint64(0),
    )
