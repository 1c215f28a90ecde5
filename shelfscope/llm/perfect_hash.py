"""A minimal perfect hash: n known keys get the numbers 0 to n - 1, two bits or so a key.

Keys are hashed into a bit field.  Those alone in their slot are settled there; the
others go on to a further field, until none is left.  A key's number is the
count of settled slots before its own.
"""

from __future__ import annotations

import numpy as np

#: Slots of a field for each key that is still to be placed.
SLOTS = 2
LOW = (1 << 64) - 1


def _factor(level: int) -> np.uint64:
    """An odd 64-bit factor for each field."""
    x = (level + 1) * 0x9E3779B97F4A7C15 & LOW
    x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 & LOW
    return np.uint64((x ^ x >> 27) | 1)


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    half = np.uint64(32)
    return ((keys.astype(np.uint64) * _factor(level) >> half) * np.uint64(size) >> half).astype(np.int64)


class PerfectHash:
    """Numbers for a set of different non-negative 32-bit keys, which `keys` holds in that order."""

    def __init__(self, keys: np.ndarray):
        self.fields: list[tuple[int, np.ndarray, np.ndarray]] = []  # slots, bits, keys settled before each byte
        self.keys = np.empty(len(keys), np.int64)
        left, settled = keys, 0
        while len(left):
            size = (SLOTS * len(left) + 7) // 8 * 8
            slots = _slots(left, len(self.fields), size)
            alone = np.bincount(slots, minlength=size) == 1
            before = np.cumsum(alone) - alone + settled
            done = alone[slots]
            self.keys[before[slots[done]]] = left[done]
            self.fields.append((size, np.packbits(alone, bitorder="little"), before[::8]))
            settled, left = settled + int(done.sum()), left[~done]

    def __len__(self) -> int:
        return len(self.keys)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of keys; the stored keys are compared, so that unknown ones raise KeyError."""
        found, open_keys = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level, (size, bits, before) in enumerate(self.fields):
            slots = _slots(keys[open_keys], level, size)
            byte, bit = bits[slots >> 3], np.left_shift(1, slots & 7).astype(np.uint8)
            there = byte & bit != 0
            found[open_keys[there]] = (before[slots >> 3] + np.bitwise_count(byte & (bit - np.uint8(1))))[there]
            open_keys = open_keys[~there]
            if not len(open_keys):
                break
        if len(open_keys) or (len(keys) and (self.keys[found] != keys).any()):
            raise KeyError("a key that was not in the set")
        return found
