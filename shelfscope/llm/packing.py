"""Packing documents into sequences of a fixed length, in their order.

The token ids of all documents of a partition form one stream.  Dynamic
programming chooses where to cut it: a sequence costs its padding plus a penalty
for the cut that ends it, none at the end of a document, little at the end of a
sentence, more inside one.  Since the lengths add up to the stream, the best
predecessor of a cut is the cheapest of a sliding window, which a monotone queue
holds ready: each possible cut enters and leaves it once.

Defined results: a null or empty text is its end id alone.  Documents longer than
a sequence go on in the next.  Repeated documents are each packed.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from shelfscope.llm.tables import read, whole_text
from shelfscope.llm.tokens import encoder, tokenizer_file

LENGTH = 1024
SENTENCE_PENALTY = 2
INSIDE_PENALTY = 24
#: Inside a sentence every so many ids may be a cut.
GRID = 16
#: Ids that are planned together; what follows the last good cut waits for the next ones.
IDS_AT_ONCE = 200 * LENGTH
NAMES = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def choose_cuts(at: list[int], penalty: list[int], length: int, last: bool) -> list[int]:
    """The ends of the sequences of a stream, from its possible cuts in ascending order.

    The first cut is 0, and no two neighbours are more than `length` apart.  If
    the stream goes on, the last sequence ends where that costs least so far.
    """
    cost, back, queue = [0] * len(at), [0] * len(at), deque([0])
    for k in range(1, len(at)):
        while at[queue[0]] < at[k] - length:
            queue.popleft()
        back[k] = queue[0]
        own = cost[k] = cost[queue[0]] + length + penalty[k]
        while queue and cost[queue[-1]] >= own:
            queue.pop()
        queue.append(k)
    k = len(at) - 1
    if not last:
        k = min((i for i in range(len(at) - 1, 0, -1) if at[i] > at[-1] - length), key=lambda i: cost[i] - at[i])
    ends = []
    while k:
        ends.append(at[k])
        k = back[k]
    return ends[::-1]


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[list[int], list[int]]:
    penalty = np.full(len(ids) + 1, -1, np.int16)
    penalty[::GRID] = INSIDE_PENALTY
    penalty[-1] = INSIDE_PENALTY
    penalty[np.flatnonzero(ends_sentence[ids]) + 1] = SENTENCE_PENALTY
    penalty[doc_ends] = 0
    at = np.flatnonzero(penalty >= 0)
    return at.tolist(), penalty[at].tolist()


@lru_cache(maxsize=1)
def sentence_ends(tokenizer: str) -> np.ndarray:
    """For each id whether its text ends a sentence or a line."""
    return np.array([x.endswith((".", "!", "?", "\n")) for x in encoder(tokenizer).texts()])


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """A row for each piece of a document, with its place in a sequence.

    Sequence ids are unique and ascend in the order of the documents within each
    partition; they are not gapless from one partition to the next.
    """
    rows = docs.select("doc_id", whole_text().alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, ends_sentence = encoder(tokenizer).encode, sentence_ends(tokenizer)
        sequence = TaskContext.get().partitionId() << 40
        waiting: list[list] = []  # [doc_id, ids left, start, ids in all]
        held = 0

        def planned(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal waiting, held, sequence
            ids = np.concatenate([w[1] for w in waiting])
            at, penalty = possible_cuts(ids, np.cumsum([len(w[1]) for w in waiting]), ends_sentence)
            out, doc, done, begin = [], 0, 0, 0  # done: ids of waiting[doc] that are placed
            for end in choose_cuts(at, penalty, length, last):
                offset = 0
                while begin < end:
                    doc_id, own, start, total = waiting[doc]
                    n = min(end - begin, len(own) - done)
                    out.append((doc_id, start + done, n, zlib.crc32(own[done : done + n]), total, sequence, offset))
                    begin, offset, done = begin + n, offset + n, done + n
                    if done == len(own):
                        doc, done = doc + 1, 0
                sequence += 1
            waiting = waiting[doc:]
            if done:
                waiting[0] = [waiting[0][0], waiting[0][1][done:], waiting[0][2] + done, waiting[0][3]]
            held = len(ids) - begin
            first, *rest = zip(*out)
            yield pa.RecordBatch.from_arrays([pa.array(first, doc_type), *(pa.array(c, pa.int64()) for c in rest)], ["doc_id", *NAMES])

        for batch in batches:
            doc_type = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(encode_text(text.as_py()), "<u4")
                for i in range(0, len(ids), IDS_AT_ONCE):
                    waiting.append([doc_id, part := ids[i : i + IDS_AT_ONCE], i, len(ids)])
                    held += len(part)
                    if held >= IDS_AT_ONCE:
                        yield from planned(False)
        if waiting:
            yield from planned(True)

    return rows.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{n} long" for n in NAMES))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return pack(read(spark, folder, "documents"), tokenizer_file())


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack(docs, tokenizer_file())
