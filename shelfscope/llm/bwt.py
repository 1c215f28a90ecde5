"""Merging Burrows-Wheeler transforms of text shards to find repeated strings."""

from __future__ import annotations

from math import gcd

import numpy as np

#: Symbols of a shard, whose suffixes are sorted on their own.
SHARD_SYMBOLS = 1 << 16


def _order(values: np.ndarray) -> np.ndarray:
    """Stable order of numbers below 2**32, by their lower and then their upper half: both are radix sorts."""
    order = np.argsort(values.astype(np.uint16), kind="stable")
    upper = (values >> 16).astype(np.uint16)
    return order[np.argsort(upper[order], kind="stable")] if upper.any() else order


def _words(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts as sequences of words of `width` bytes, and the byte that each word starts at.

    A text gives `width` sequences, one for each first byte, so every byte starts a
    word.  Words are numbered from 1 in ascending order; a 0 ends each sequence.
    """
    sizes = np.array([len(t) for t in texts])
    words = np.frombuffer(b"".join(texts) + bytes(width), np.uint8).astype(np.uint64)
    have = 1
    while have < width:
        words = words[:-have] << np.uint64(8 * have) | words[have:]
        have *= 2
    text = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.flatnonzero(place <= np.repeat(sizes, sizes) - width)
    sequence = text[at] * width + place[at] % width
    order = _order(sequence)
    at, sequence = at[order], sequence[order]
    known = np.sort(words[at])
    known = known[np.concatenate(([True], known[1:] != known[:-1]))] if len(known) else known
    ends = np.append(np.flatnonzero(sequence[1:] != sequence[:-1]) + 1, len(at))
    return np.insert(np.searchsorted(known, words[at]) + 1, ends, 0), np.insert(at, ends, -1)


def _transform(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The transform of sequences that 0 ends, and each suffix's place in them."""
    ends = np.flatnonzero(data == 0)
    rank = data + len(ends)
    rank[ends] = np.arange(len(ends))  # every end is a symbol of its own
    size = 1
    while True:  # ranks by the first symbols give those by twice as many
        after = np.zeros_like(rank)
        after[:-size] = rank[size:] + 1
        key = rank << 32 | after
        order = np.argsort(key)
        differs = key[order[1:]] != key[order[:-1]]
        rank[order] = np.concatenate(([0], np.cumsum(differs)))
        size *= 2
        if differs.all() or size >= len(rank):
            return np.roll(data, 1)[order], order


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text the places where a string of `length` bytes starts that starts elsewhere too.

    Texts are read in words of up to eight bytes.  The transforms of the shards are
    interleaved, at first one after the other.  Each round reads the words before
    the suffixes in the order so far and deals the suffixes out by them, which orders
    all by one more word.  Neighbours that no round has told apart share a prefix of
    as many words as there were rounds.
    """
    width = gcd(length, 8)
    data, at = _words(texts, width)
    ends = np.flatnonzero(data == 0) + 1
    cuts = ends[np.flatnonzero(np.diff(ends // SHARD_SYMBOLS, prepend=0))]
    first = np.concatenate(([0], cuts[cuts < len(data)]))
    shards = [_transform(part) for part in np.split(data, first[1:])]
    symbols = np.concatenate([s for s, _ in shards])
    places = np.concatenate([order + start for (_, order), start in zip(shards, first)])
    shard = np.repeat(np.arange(len(shards), dtype=np.uint16), [len(s) for s, _ in shards])
    row = np.arange(len(symbols))  # the suffix at each place of the interleave, by its row in its own transform
    block = np.zeros(len(symbols), np.int64)  # neighbours of one block are equal so far
    for _ in range(length // width):
        before = symbols[row]
        deal = _order(before)
        dealt, held = before[deal], block[deal]
        apart = (dealt[1:] != dealt[:-1]) | (held[1:] != held[:-1]) | (dealt[1:] == 0)
        block = np.concatenate(([0], np.cumsum(apart)))
        # suffixes of a shard keep their order, so its next row comes at its next place
        shard = shard[deal]
        row = np.empty_like(row)
        row[np.argsort(shard, kind="stable")] = np.arange(len(row))
        if block[-1] == len(block) - 1:
            break
    equal = block[1:] == block[:-1]
    found = np.zeros(sum(map(len, texts)), bool)
    found[at[places[row[1:][equal]]]] = found[at[places[row[:-1][equal]]]] = True
    starts = np.cumsum([0, *map(len, texts)])
    return [np.flatnonzero(found[a:b]) for a, b in zip(starts, starts[1:])]
