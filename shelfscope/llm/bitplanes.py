"""Comparing many 64-bit fingerprints at once, held as bit planes.

Plane k holds bit k of every fingerprint of a block, 64 fingerprints to a machine
word.  The differing bits of a whole block are then counted by carry-save adders:
a few logical operations a plane update the distances of all fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

ONES = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Planes between two looks at whether every distance already exceeds the radius.
LOOK_EVERY = 8


def planes(fingerprints: np.ndarray) -> np.ndarray:
    """64 rows of packed bits; the last word is filled up with zero fingerprints."""
    padded = np.zeros(-(-len(fingerprints) // 64) * 64, np.uint64)
    padded[: len(fingerprints)] = fingerprints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def within(differences: Iterable[np.ndarray], radius: int) -> np.ndarray:
    """A bit for every fingerprint: set if at most `radius` of the planes differ there.

    The counters hold one digit of all distances each.  A distance that outgrows
    them is remembered as too far.  Once all are, the remaining planes are skipped.
    """
    digits: list[np.ndarray] = []
    far = None
    for k, carry in enumerate(differences):
        if far is None:
            digits = [np.zeros_like(carry) for _ in range(max(1, radius.bit_length()))]
            far = np.zeros_like(carry)
        for i, digit in enumerate(digits):
            digits[i], carry = digit ^ carry, digit & carry
        far |= carry
        if k % LOOK_EVERY == LOOK_EVERY - 1 and k >= radius and (far | _above(digits, radius)).min() == ONES:
            return far ^ far
    return ~(far | _above(digits, radius))


def _above(digits: list[np.ndarray], radius: int) -> np.ndarray:
    """A bit for every counter that is greater than the radius."""
    above, equal = np.zeros_like(digits[0]), np.full_like(digits[0], ONES)
    for i in reversed(range(len(digits))):
        if radius >> i & 1:
            equal = equal & digits[i]
        else:
            above = above | equal & digits[i]
            equal = equal & ~digits[i]
    return above


def unpack(bits: np.ndarray, n: int) -> np.ndarray:
    """The packed bits of the last axis as booleans, cut to n."""
    return np.unpackbits(bits.view(np.uint8), axis=-1, bitorder="little")[..., :n].astype(bool)


def pairs_within(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """For each row whether left and right differ in at most `radius` bits."""
    return unpack(within(planes(left ^ right), radius), len(left))


def block_within(queries: np.ndarray, block: np.ndarray, n: int, radius: int) -> np.ndarray:
    """Queries by fingerprints: whether they are within the radius. `block` holds planes of n fingerprints."""
    flips = (queries[None, :] >> np.arange(64, dtype=np.uint64)[:, None] & np.uint64(1)) * ONES
    return unpack(within((block[k][None, :] ^ flips[k][:, None] for k in range(64)), radius), n)
