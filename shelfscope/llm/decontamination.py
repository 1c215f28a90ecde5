"""Finding benchmark items inside documents.

For every benchmark item, windows of its length slide over a document.  A window
is a candidate if its SimHash fingerprint lies within RADIUS bits of the item's.
The 64 bits are cut into BLOCKS blocks; within the radius at least one block
differs by no more than RADIUS // BLOCKS bits, so looking up every block in a
table of such neighbours finds all of them.  A candidate counts if its weighted
shingle similarity (shared shingles over all, each as often as it occurs) is
MIN_SIMILARITY or more.  Stretches that share no shingle with any item cannot
reach that and get no windows.

Defined results: words are runs of letters and digits, lower-cased.  Items of
fewer than five words are one shingle; items without words never match.  Null or
empty documents hold nothing.  Repeated documents are each reported.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.tables import read, whole_text

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 19
BLOCKS = 4
#: Items that one pass over the documents looks for; more items take more passes.
ITEMS_A_PASS = 1000
#: Shingles whose windows are fingerprinted at a time.
SHINGLES_AT_ONCE = 1 << 14
#: Weights of a letter by its place in the word; longer words use them again.
WEIGHTS = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(256)], np.uint64)
GATE_BITS = np.uint64((1 << 20) - 1)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point whether it is a letter or a digit."""
    return np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000)


def word_hashes(text: str) -> np.ndarray:
    """A hash for each run of letters and digits of a text, lower-cased."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    inside = _letters()[points]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    if not len(edges):
        return np.zeros(0, np.uint64)
    lengths = edges[1::2] - edges[::2]
    starts = np.cumsum(lengths) - lengths
    place = np.arange(starts[-1] + lengths[-1]) - np.repeat(starts, lengths)
    return np.add.reduceat((points[inside] + np.uint64(1)) * WEIGHTS[place & 255], starts)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A well-mixed hash for every run of `size` word hashes."""
    n = max(0, len(words) - size + 1)
    found = np.full(n, size, np.uint64)
    for i in range(size):
        found = (found ^ words[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    return found


def running_bits(hashes: np.ndarray) -> np.ndarray:
    """For each of the 64 bits how many of the hashes before a place have it."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.zeros((len(hashes) + 1, 64), np.int16 if len(hashes) < 1 << 15 else np.int32)
    np.cumsum(bits, axis=0, out=sums[1:], dtype=sums.dtype)
    return sums


def window_fingerprints(sums: np.ndarray, width: int) -> np.ndarray:
    """SimHash of every window of `width` shingle hashes, from their running bits."""
    return np.packbits(2 * (sums[width:] - sums[:-width]) > width, axis=1, bitorder="little").view(np.uint64)[:, 0]


class Items:
    """The items of one pass, with their shingles, fingerprints and block tables."""

    def __init__(self, texts: list[str]):
        self.by_shape: dict[tuple[int, int], list[int]] = defaultdict(list)
        self.counts: list[Counter] = []
        prints = np.zeros(len(texts), np.uint64)
        known = defaultdict(list)
        for i, text in enumerate(texts):
            words = word_hashes(text)
            size = min(SHINGLE_WORDS, len(words))
            own = shingles(words, size) if size else np.zeros(0, np.uint64)
            self.counts.append(Counter(own.tolist()))
            if size:
                self.by_shape[size, len(own)].append(i)
                known[size].append(own)
                prints[i] = window_fingerprints(running_bits(own), len(own))[0]
        self.prints = prints
        self.known = {size: np.unique(np.concatenate(x)) for size, x in known.items()}
        self.gates = {size: np.isin(np.arange(int(GATE_BITS) + 1, dtype=np.uint64), x & GATE_BITS) for size, x in self.known.items()}
        self.widest = {size: max(w for s, w in self.by_shape if s == size) for size in known}
        self.tables: dict[tuple[int, int], np.ndarray] = {}

    def neighbours(self, shape: tuple[int, int]) -> np.ndarray:
        """For each block and each value of it, the items of a shape whose block differs by few bits."""
        if shape not in self.tables:
            values = np.arange(1 << 64 // BLOCKS, dtype=np.uint64)
            own = self.prints[self.by_shape[shape]]
            self.tables[shape] = np.stack([
                np.packbits(np.bitwise_count(values[:, None] ^ _block(own, b)[None, :]) <= RADIUS // BLOCKS, axis=1)
                for b in range(BLOCKS)
            ])
        return self.tables[shape]

    def search(self, text: str) -> dict[int, tuple[float, int, int]]:
        """For each item found its best similarity, and the window's first word and length."""
        words, best = word_hashes(text), {}
        for size, known in self.known.items():
            own = shingles(words, size)
            shared = np.flatnonzero(self.gates[size][own & GATE_BITS])
            at = np.minimum(np.searchsorted(known, own[shared]), len(known) - 1)
            shared = shared[known[at] == own[shared]]
            widest = self.widest[size]
            for first, last in _stretches(shared, widest, len(own)):
                for start in range(first, last, SHINGLES_AT_ONCE):
                    self._windows(own[start : min(last, start + SHINGLES_AT_ONCE + widest)], start, size, best)
        return best

    def _windows(self, own: np.ndarray, start: int, size: int, best: dict) -> None:
        sums = running_bits(own)
        for (s, width), items in self.by_shape.items():
            if s != size or width > len(own):
                continue
            prints, tables = window_fingerprints(sums, width), self.neighbours((s, width))
            near = tables[0][_block(prints, 0).astype(np.int64)]
            for b in range(1, BLOCKS):
                near = near | tables[b][_block(prints, b).astype(np.int64)]
            window, item = np.nonzero(np.unpackbits(near, axis=1)[:, : len(items)])
            item = np.array(items)[item]
            distance = np.bitwise_count(prints[window] ^ self.prints[item])
            order = np.argsort(distance, kind="stable")[: np.count_nonzero(distance <= RADIUS)]
            for w, i in zip(window[order].tolist(), item[order].tolist()):
                if best.get(i, (0,))[0] == 1:
                    continue
                wanted, held = self.counts[i], Counter(own[w : w + width].tolist())
                both = sum((wanted & held).values())
                similarity = both / (2 * width - both)
                if similarity >= MIN_SIMILARITY and similarity > best.get(i, (0,))[0]:
                    best[i] = similarity, start + w, width + size - 1


def _block(prints: np.ndarray, b: int) -> np.ndarray:
    width = 64 // BLOCKS
    return prints >> np.uint64(width * b) & np.uint64((1 << width) - 1)


def _stretches(shared: np.ndarray, widest: int, n: int) -> Iterator[tuple[int, int]]:
    """The parts of a document that windows with a shared shingle can cover."""
    if len(shared):
        for part in np.split(shared, np.flatnonzero(np.diff(shared) > 2 * widest) + 1):
            yield max(0, int(part[0]) - widest + 1), min(n, int(part[-1]) + widest)


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, similarity), a row for each item that a document holds.

    `items` has item_id and text.  They are taken ITEMS_A_PASS at a time, so what
    a task holds does not grow with their number.
    """
    found, taken = [], []

    def one_pass(rows: list) -> DataFrame:
        ids, texts = [r.item_id for r in rows], [r.text or "" for r in rows]

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Items(texts)
            for batch in batches:
                out = [
                    (doc, ids[i], first, n, similarity)
                    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for i, (similarity, first, n) in sorted(known.search(text.as_py()).items())
                ]
                columns = zip(*out) if out else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        wanted = docs.select("doc_id", whole_text().alias("text"))
        kinds = [wanted.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString(), "int", "int", "double"]
        names = ["doc_id", "item_id", "first_word", "n_words", "similarity"]
        types = [to_arrow[k] for k in kinds]
        return wanted.mapInArrow(scan, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))

    to_arrow = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64()}
    for row in items.select("item_id", "text").toLocalIterator():
        taken.append(row)
        if len(taken) == ITEMS_A_PASS:
            found.append(one_pass(taken))
            taken = []
    if taken or not found:
        found.append(one_pass(taken))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    return find_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def remove_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return docs.join(find_items(docs, read(spark, folder, "benchmark")).select("doc_id").distinct(), "doc_id", "left_anti")
