"""Bit operations for multi-index hashing of 64-bit fingerprints.

See Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from collections.abc import Sequence
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np

FINGERPRINT_BITS = 64


class Segment(NamedTuple):
    """A fingerprint segment: ``mask`` selects its bits, and ``flips`` are the XOR masks that generate its probes."""

    mask: int
    flips: list[int]


def hamming_ball(bits: Sequence[int], radius: int) -> list[int]:
    """Return all XOR masks that flip at most ``radius`` of the given bits."""
    return [
        sum(1 << bit for bit in flipped)
        for n_flips in range(radius + 1)
        for flipped in combinations(bits, n_flips)
    ]


def build_segments(max_distance: int, n_segments: int) -> list[Segment]:
    """Build segments such that fingerprints within ``max_distance`` match on at least one segment's probe.

    The sum of ``radius + 1`` over the segments' Hamming balls is ``max_distance + 1``, so two fingerprints that
    exceed the radius in every segment differ in more than ``max_distance`` bits.
    """
    if not 1 <= n_segments <= FINGERPRINT_BITS or max_distance < 0:
        raise ValueError(
            f"There must be 1 to {FINGERPRINT_BITS} segments, and the distance must not be negative"
        )
    spans = [
        range(*bounds)
        for bounds in pairwise(
            FINGERPRINT_BITS * index // n_segments for index in range(n_segments + 1)
        )
    ]
    return [
        Segment(
            sum(1 << bit for bit in span),
            hamming_ball(span, (max_distance - index) // n_segments),
        )
        for index, span in enumerate(spans[: max_distance + 1])
    ]


def unpack(hashes: np.ndarray) -> np.ndarray:
    """Unpack each hash into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        hashes.astype("<u8", copy=False).view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def majority_vote(bit_counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
    """Return a SimHash fingerprint per row of 64 counts, setting each bit that is set in over half of the hashes."""
    return np.packbits(
        2 * bit_counts > np.asarray(totals)[..., None], bitorder="little"
    ).view("<u8")
