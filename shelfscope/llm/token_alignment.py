"""Aligning the tokens of two vocabularies and counting which of them end together.

A byte-level vocabulary (A) and a piece vocabulary (B) cut the same bytes
differently.  Where tokens of both end at one offset, a group ends and its last two
tokens are linked.  One of two linked tokens is the end of the other, so the two
vocabularies alone say which pairs can occur.  Those pairs, some 100,000s however
large the corpus, are numbered by a minimal perfect hash.  A first pass aligns all
documents and counts links in one dense vector a task; vectors are summed in a
tree.  A second pass aligns the documents again and looks their links up.

Defined results: a null or empty text, and one that a vocabulary cannot
reproduce byte by byte, has no tokens: all its numbers are zero and its groups
empty.  Repeated rows all count.  Only the id and the text are read.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.perfect_hash import PerfectHash
from shelfscope.llm.tables import read, whole_text

#: The split of the byte-level vocabulary.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space and the word after it.  No token of either vocabulary reaches into the next
#: unit if that begins with one of these.
UNIT, UNIT_STARTS = re.compile(r"\s+\S*"), " \t\n\v\f\r"
#: Texts are aligned together up to so many characters, each different unit once.
CHARACTERS_AT_ONCE = 8 << 20
#: Vectors that one task adds up.
FAN_IN = 16
PIECE_SPACE = "▁"
#: Stands for tokens without text; no text holds this byte, so that they never match.
NO_TEXT = b"\xff"

Unit = tuple[int, int, int, bytes, str]  # tokens of A, tokens of B, groups, numbers of the links, groups as text


def byte_tokens(path: str) -> dict[bytes, int]:
    """Ids of the byte-level vocabulary by their bytes."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items()}


def piece_bytes(pieces) -> list[bytes | None]:
    """The bytes of each id of the piece vocabulary; None for marks that stand for no text."""
    found: list[bytes | None] = []
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        if pieces.is_byte(i):
            found.append(bytes([int(piece[3:5], 16)]))
        elif pieces.is_control(i) or pieces.is_unknown(i):
            found.append(None)
        else:
            found.append(piece.replace(PIECE_SPACE, " ").encode())
    return found


def pairs_that_can_end_together(a: list[bytes], b: list[bytes | None]) -> np.ndarray:
    """a * len(b) + b for every two tokens of which one is the end of the other."""

    def ids(tokens: list) -> dict[bytes, list[int]]:
        found: dict[bytes, list[int]] = {}
        for i, token in enumerate(tokens):
            if token:
                found.setdefault(token, []).append(i)
        return found

    a_ids, b_ids, pairs = ids(a), ids(b), []
    for token, own in a_ids.items():
        for start in range(len(token)):
            pairs += [i * len(b) + j for j in b_ids.get(token[start:], ()) for i in own]
    for token, own in b_ids.items():
        for start in range(1, len(token)):
            pairs += [i * len(b) + j for i in a_ids.get(token[start:], ()) for j in own]
    return np.array(pairs, np.int64)


class Aligned:
    """Token ids of both vocabularies over the same bytes, with the places where they end together."""

    def __init__(self, own: Aligner, a: list[int], b: list[int]):
        (size_a, size_b), self.a, self.b = own.sizes, np.array(a), np.array(b)
        end_a, end_b = np.cumsum(size_a[self.a]), np.cumsum(size_b[self.b])
        at = np.searchsorted(end_b, end_a)
        last_a = np.flatnonzero(end_b[at] == end_a)
        last_b = at[last_a]
        self.ends = end_a[last_a]
        self.links = own.pairs.numbers(self.a[last_a] * len(size_b) + self.b[last_b])
        # tokens before each group and, at last, in all
        self.done_a, self.done_b = np.append(0, last_a + 1), np.append(0, last_b + 1)

    def write(self, own: Aligner) -> list[str]:
        """The ids in the order of their groups, A's before B's, each with the mark that follows it."""
        n_a, n_b = (len(size) for size in own.sizes)
        closes_a, closes_b = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        closes_a[self.done_a[1:] - 1] = closes_b[self.done_b[1:] - 1] = 1
        order = np.empty(len(self.a) + len(self.b), np.int64)
        order[np.arange(len(self.a)) + self.done_b[np.cumsum(closes_a) - closes_a]] = self.a + n_a * closes_a
        order[np.arange(len(self.b)) + self.done_a[np.cumsum(closes_b) - closes_b + 1]] = 2 * n_a + self.b + n_b * closes_b
        return own.written[order].tolist()

    def cut(self, own: Aligner, ends: np.ndarray) -> list[Unit]:
        """The parts that end at these byte offsets."""
        groups = np.searchsorted(self.ends, ends) + 1
        written, links, found = self.write(own), self.links.astype("<i4"), []
        a = b = g = 0
        for to_a, to_b, to_g in zip(self.done_a[groups].tolist(), self.done_b[groups].tolist(), groups.tolist()):
            found.append((to_a - a, to_b - b, to_g - g, links[g:to_g].tobytes(), "".join(written[a + b : to_a + to_b])))
            a, b, g = to_a, to_b, to_g
        return found


class Aligner:
    """Both vocabularies, and the numbers of the pairs of tokens that can end together."""

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece
        import tiktoken

        ranks = byte_tokens(byte_file)
        a_bytes = sorted(ranks, key=ranks.__getitem__)
        self.encode_a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.encode_b = pieces.encode
        b_bytes = piece_bytes(pieces)
        self.prefix = pieces.piece_to_id(PIECE_SPACE)
        self.pairs = PerfectHash(pairs_that_can_end_together(a_bytes, b_bytes))
        self.b_bytes = [NO_TEXT if x is None else x for x in b_bytes]
        self.sizes = [np.array([len(x) for x in tokens]) for tokens in (a_bytes, self.b_bytes)]
        self.written = np.array([f"{i}{end}" for size, ends in zip(self.sizes, (",|", ",;")) for end in ends for i in range(len(size))], object)

    def _align(self, text: str, b: list[int]) -> Aligned | None:
        """None if B's tokens are not the bytes of the text; A's always are, as it has every byte and changes none."""
        if b"".join(map(self.b_bytes.__getitem__, b)) != text.encode():
            return None
        return Aligned(self, self.encode_a(text), b)

    def _learn(self, units: list[str]) -> Iterator[tuple[list[str], np.ndarray, Aligned]]:
        """Units aligned together, with the byte offsets of their ends; some depend on what stands around them and are missing."""
        if not units:
            return
        # the piece vocabulary puts a space of its own before every text
        ids = self.encode_b([u[1:] if u[0] == " " else u for u in units], num_threads=1)
        b = [i for u, own in zip(units, ids) for i in (own if u[0] == " " else own[1:] if own[0] == self.prefix else [0])]
        if found := self._align("".join(units), b):
            yield units, np.cumsum([len(u.encode()) for u in units]), found
        elif len(units) > 1:
            yield from self._learn(units[: len(units) // 2])
            yield from self._learn(units[len(units) // 2 :])

    def align(self, texts: list[str]) -> tuple[list[list[str]], Counter, list, dict[int, Aligned | None]]:
        """The units of each text, how often each occurs, their alignments, and those of texts that only align as a whole."""
        split = [UNIT.findall(" " + text) if text else [] for text in texts]
        counts = Counter(chain.from_iterable(split))
        # white space at the end of a text is aligned on its own, as other units would change it
        ends = {units[-1] for units in split if units and units[-1].isspace()}
        odd = {u for u in counts if u[0] not in UNIT_STARTS}
        parts = [part for units in ([u for u in counts if u not in ends and u not in odd], *([u] for u in ends - odd)) for part in self._learn(units)]
        whole = {}
        if sum(len(units) for units, *_ in parts) < len(counts):
            odd = set(counts).difference(*(units for units, *_ in parts))
            for i, units in enumerate(split):
                if not odd.isdisjoint(units):
                    counts.subtract(units)
                    whole[i] = self._align(" " + texts[i], self.encode_b(texts[i]))
        return split, counts, parts, whole

    def count(self, texts: list[str]) -> np.ndarray:
        """The links of all these texts, by the number of their pair."""
        _, counts, parts, whole = self.align(texts)
        total = np.zeros(len(self.pairs), np.int64)
        for units, ends, found in parts:
            groups = np.searchsorted(found.ends, ends) + 1
            times = np.repeat([counts[u] for u in units], np.diff(groups, prepend=0))
            total += np.bincount(found.links, times, len(total)).astype(np.int64)
        for found in filter(None, whole.values()):
            total += np.bincount(found.links, minlength=len(total))
        return total

    def texts(self, texts: list[str]) -> Iterator[list[Unit]]:
        """Each text in parts; none if it has no tokens."""
        split, _, parts, whole = self.align(texts)
        known = {u: part for units, ends, found in parts for u, part in zip(units, found.cut(self, ends))}
        for i, units in enumerate(split):
            if i not in whole:
                yield list(map(known.__getitem__, units))
            else:
                yield whole[i].cut(self, whole[i].ends[-1:]) if whole[i] else []


@lru_cache(maxsize=1)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """The aligner of this process, kept from task to task."""
    return Aligner(byte_file, piece_file)


def _some(texts: pa.Array) -> Iterator[list[str]]:
    """The texts of a batch, as many at a time as are aligned together."""
    some, size = [], 0
    for text in texts:
        some.append(text.as_py())
        size += len(some[-1])
        if size > CHARACTERS_AT_ONCE:
            yield some
            some, size = [], 0
    if some:
        yield some


def tree_sum(vectors: DataFrame) -> np.ndarray:
    """The sum of a binary column of 64-bit vectors; no task adds up more than a few of them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for vector in batch.column(0):
                part = np.frombuffer(vector.as_buffer(), np.int64)
                total = part.copy() if total is None else np.add(total, part, out=total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names)

    names, width = vectors.columns, vectors.rdd.getNumPartitions()
    while width > 1:
        width = -(-width // FAN_IN)
        vectors = vectors.repartition(width).mapInArrow(add, vectors.schema)
    found = [np.frombuffer(row[0], np.int64) for row in vectors.collect()]
    return np.sum(found, axis=0) if found else np.zeros(0, np.int64)


def count_links(docs: DataFrame, byte_file: str, piece_file: str) -> np.ndarray:
    """How many links of all documents hold each pair, by the number of the pair."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(byte_file, piece_file)
        total = np.zeros(len(own.pairs), np.int64)
        for batch in batches:
            for texts in _some(batch.column(0)):
                total += own.count(texts)
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    counts = tree_sum(docs.select(whole_text().alias("text")).mapInArrow(count, "counts binary"))
    return counts if len(counts) else np.zeros(len(aligner(byte_file, piece_file).pairs), np.int64)


def align_documents(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Token, group and link numbers of every document, with its groups as text.

    n_best counts the links whose pair is the most frequent one of its B token;
    count_sum adds up how often each link's pair occurs in all documents.
    """
    counts = count_links(docs, byte_file, piece_file)
    own = aligner(byte_file, piece_file)
    token_b = own.pairs.keys % len(own.sizes[1])
    highest = np.zeros(len(own.sizes[1]), np.int64)
    np.maximum.at(highest, token_b, counts)
    # both vectors are as long as the number of pairs that the vocabularies allow
    shared = docs.sparkSession.sparkContext.broadcast((counts, counts == highest[token_b]))
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, (count, best) = aligner(byte_file, piece_file), shared.value
        for batch in batches:
            done = 0
            for texts in _some(batch.column(1)):
                numbers, groups = [], []
                for units in own.texts(texts):
                    n_a, n_b, n_groups, links, written = zip(*units) if units else ((),) * 5
                    links = np.frombuffer(b"".join(links), "<i4")
                    numbers.append((sum(n_a), sum(n_b), sum(n_groups), len(links), int(best[links].sum()), int(count[links].sum())))
                    groups.append("".join(written)[:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)), *(pa.array(c, pa.int64()) for c in zip(*numbers)), pa.array(groups, pa.string())],
                    ["doc_id", *names, "groups"],
                )
                done += len(texts)

    rows = docs.select("doc_id", whole_text().alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(look_up, f"doc_id {kind}, {', '.join(f'{n} long' for n in names)}, groups string")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of all documents, their groups as a digest."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = align_documents(read(spark, folder, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
