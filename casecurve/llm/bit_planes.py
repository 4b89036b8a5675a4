"""Bit-sliced Hamming distance computation for 64-bit fingerprints, 64 at a time.

Each block of 64 fingerprints is transposed into bit planes: plane ``p`` is a machine word holding bit ``p`` of every
fingerprint, one per lane. A single XOR compares one bit of all 64 with a query, and a few more bitwise operations add
the result to all 64 distance counters.
"""

import numpy as np

BITS = LANES = 64

_ALL_LANES_MASK = np.uint64(2**LANES - 1)
_LOW_LANE_MASKS = np.array([2**count - 1 for count in range(LANES + 1)], np.uint64)
_PLANES_PER_CHECK = 8

# Fingerprints in the same bucket share contiguous bit ranges, so visit the planes in strided order.
_PLANE_ORDER = np.arange(BITS) * 23 % BITS


def find_close_pairs(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs ``i < j < bucket_ends[i]`` of unsigned fingerprints within Hamming distance ``radius``."""
    planes = _to_bit_planes(fingerprints)
    queries, blocks, lane_masks = _plan_comparisons(bucket_ends)

    # Initialize the counters so that they overflow at radius + 1. Counter bit 0 is the least significant.
    n_counter_bits = max(1, radius.bit_length())
    initial_count = 2**n_counter_bits - 1 - radius
    counter_bits = [
        np.full(
            len(lane_masks),
            _ALL_LANES_MASK if initial_count >> bit & 1 else 0,
            np.uint64,
        )
        for bit in range(n_counter_bits)
    ]

    for plane_batch in _PLANE_ORDER.reshape(-1, _PLANES_PER_CHECK):
        query_bits = fingerprints[queries]
        differences = [
            planes[p, blocks]
            ^ (query_bits >> np.uint64(p) & np.uint64(1)) * _ALL_LANES_MASK
            for p in plane_batch
        ]
        for first, second in zip(differences[::2], differences[1::2], strict=True):
            lane_masks &= ~_carry_save_add(counter_bits, first, second)
        active = np.flatnonzero(lane_masks)
        queries, blocks, lane_masks, *counter_bits = (
            values[active] for values in (queries, blocks, lane_masks, *counter_bits)
        )

    comparison, lane = np.nonzero(unpack_bits(lane_masks))
    return queries[comparison], blocks[comparison] * LANES + lane


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack unsigned 64-bit integers into rows of bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8", copy=False).view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64-bit words indexed by plane and block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return np.ascontiguousarray(
        np.packbits(unpack_bits(padded).T, axis=1, bitorder="little")
    ).view("<u8")


def _plan_comparisons(
    bucket_ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each position with every block holding later members of its bucket, plus a mask of those members' lanes."""
    positions = np.arange(len(bucket_ends))
    first_blocks = (positions + 1) // LANES
    n_blocks = np.where(
        positions + 1 < bucket_ends, (bucket_ends - 1) // LANES - first_blocks + 1, 0
    )
    queries = np.repeat(positions, n_blocks)
    blocks = (
        first_blocks[queries]
        + np.arange(len(queries))
        - (np.cumsum(n_blocks) - n_blocks)[queries]
    )
    up_to_query = _LOW_LANE_MASKS[np.clip(queries + 1 - blocks * LANES, 0, LANES)]
    up_to_end = _LOW_LANE_MASKS[
        np.clip(bucket_ends[queries] - blocks * LANES, 0, LANES)
    ]
    return queries, blocks, up_to_end & ~up_to_query


def _carry_save_add(
    counter_bits: list[np.ndarray], first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Add two bits to each lane's counter with a carry-save adder, and return a mask of the lanes that overflow."""
    partial_sum = first ^ second
    carry = first & second | partial_sum & counter_bits[0]
    counter_bits[0] ^= partial_sum
    for bit in range(1, len(counter_bits)):
        counter_bits[bit], carry = counter_bits[bit] ^ carry, counter_bits[bit] & carry
    return carry
