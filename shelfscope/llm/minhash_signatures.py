"""b-bit MinHash signatures of the word shingles of texts."""

from __future__ import annotations

from math import comb

import numpy as np
import xxhash

#: Low bits kept of each minimum.
BITS = 4
#: Shingles that are hashed with all functions at a time.
AT_ONCE = 1 << 9


class Signatures:
    """Minima of `bands * rows` hash functions; texts that share all minima of a band are candidates."""

    def __init__(self, shingle_words: int, bands: int, rows: int, seed: int = 7):
        self.shingle_words, self.bands, self.rows = shingle_words, bands, rows
        draw = np.random.default_rng(seed).integers(1 << 63, size=(4, bands * rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.flip, self.factor, self.joined, places = draw
        self.places = places[:shingle_words]

    def shingles(self, text: bytes) -> np.ndarray:
        """Sorted 64-bit hashes of the different shingles of a UTF-8 text, A-Z lower-cased; of all words if they are fewer."""
        words = text.lower().split()
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        n = min(self.shingle_words, len(words))
        if not n:
            return hashes
        found = np.zeros(len(words) - n + 1, np.uint64)
        for i, place in enumerate(self.places[:n]):
            found = (found ^ found >> np.uint64(31)) * place + hashes[i : len(words) - n + 1 + i]
        return np.unique(found ^ found >> np.uint64(29))

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        least = np.full(len(self.factor), ~np.uint64(0))
        for i in range(0, len(shingles), AT_ONCE):
            hashed = shingles[i : i + AT_ONCE] ^ self.flip[:, None]
            hashed *= self.factor[:, None]
            np.minimum(least, hashed.min(axis=1), out=least)
        return least

    def pack(self, minima: np.ndarray) -> np.ndarray:
        """The low bits of the minima, 16 to a 64-bit number."""
        low = (minima & np.uint64((1 << BITS) - 1)).reshape(-1, 64 // BITS)
        return np.bitwise_or.reduce(low << np.arange(0, 64, BITS, dtype=np.uint64), axis=1)

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """A 64-bit number for each band, made of all its minima."""
        return ((minima ^ minima >> np.uint64(32)) * self.joined).reshape(self.bands, self.rows).sum(axis=1, dtype=np.uint64)


def matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many minima agree in their low bits, for every signature of the left with every one of the right."""
    ones = np.uint64(sum(1 << i for i in range(0, 64, BITS)))
    found = np.full((len(left), len(right)), left.shape[1] * (64 // BITS), np.int32)
    for k in range(left.shape[1]):
        differ = left[:, k, None] ^ right[None, :, k]
        for half in (2, 1):
            differ |= differ >> np.uint64(half)
        found -= np.bitwise_count(differ & ones)
    return found


def least_matches(similarity: float, hashes: int, risk: float) -> int:
    """Fewest agreeing minima to ask for, so that a pair of this similarity is missed with a chance below `risk`.

    Minima agree if they are the same, or by chance: the low bits of one pair of
    different minima in 2**BITS collide.
    """
    agree = similarity + (1 - similarity) / 2**BITS
    missed = 0.0
    for k in range(hashes + 1):
        missed += comb(hashes, k) * agree**k * (1 - agree) ** (hashes - k)
        if missed > risk:
            return k
    return hashes
