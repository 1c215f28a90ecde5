"""Periodic runs: stretches of words that repeat with a fixed period.

Runs are found by dyadic square catching.  For every power of two, L, a catcher
keeps each completed block of L words and watches the L suffixes that begin in the
following block: a suffix that starts with the caught block, p words after it,
reports a repeat of period p, L <= p < 2L.  Repeats grow word by word into
the longest stretch of their period; a stretch of three periods or more is a run.
All words of a text are appended before a level is looked at, so that the suffixes
of a level are compared in one vector operation.

Defined results: a null or empty text has no words and no runs.  Repeated rows
each get their own result.  Only the id and the text are read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.tables import whole_text

#: Words of the shortest run that is reported.
MIN_WORDS = 24
#: Periods of the shortest run.
MIN_PERIODS = 3
#: Odd factor of the names given to joined blocks.
MIX = np.uint64(0x9E3779B97F4A7C15)

Run = tuple[int, int, int]  # start, length, period


def _equal_from(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of two arrays of one length are equal."""
    at, step = 0, 16
    while at < len(a):
        differ = a[at : at + step] != b[at : at + step]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return len(a)


class Covers:
    """Tells which of the known runs holds a stretch of words."""

    def __init__(self, runs: list[Run]):
        runs = sorted(runs)
        self.start = np.array([r[0] for r in runs], np.int64)
        self.end = np.array([r[0] + r[1] for r in runs], np.int64)
        self.reach = np.maximum.accumulate(self.end)
        self.last = np.searchsorted(self.reach, self.reach)  # the first run that reaches so far

    def find(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Index of a run that holds [begin, end), or -1."""
        before = np.searchsorted(self.start, begin, "right") - 1
        return np.where((before >= 0) & (self.reach[before] >= end), self.last[before], -1)


def _caught(names: np.ndarray, length: int, runs: list[Run]) -> tuple[np.ndarray, np.ndarray]:
    """Suffix starts and periods of the blocks that repeat, apart from those that known runs explain."""
    watched = np.repeat(names[::length], length)[: len(names) - length]
    suffix = np.flatnonzero(names[length:] == watched) + length
    block = (suffix // length - 1) * length
    if len(suffix) and runs:
        # inside a run of a shorter period, every repeat is a multiple of that period
        fresh = Covers(runs).find(block, suffix + length) < 0
        suffix, block = suffix[fresh], block[fresh]
    if len(suffix) and (short := [r for r in runs if MIN_PERIODS * r[2] <= length]):
        # a block inside a short run repeats all along the next such run; only the
        # repeats that bring both starts or both ends together can go on beyond them
        covers = Covers(short)
        a, b = covers.find(block, block + length), covers.find(suffix, suffix + length)
        shift = suffix - block
        fresh = (a < 0) | (b < 0) | (covers.start[b] - covers.start[a] == shift) | (covers.end[b] - covers.end[a] == shift)
        suffix, block = suffix[fresh], block[fresh]
    return suffix, suffix - block


def find_runs(words: np.ndarray) -> list[Run]:
    """All runs of three periods or more, by start, then period; equal numbers are equal words."""
    runs: list[Run] = []
    names, length = words.astype(np.uint64), 1
    while MIN_PERIODS * length <= len(words):
        found, grown = [], {}  # grown: where the last stretch of a period ended
        for at, period in zip(*(x.tolist() for x in _caught(names, length, runs))):
            if at < grown.get(period, 0):
                continue
            end = at + _equal_from(words[at:], words[at - period : -period])
            begin = at - _equal_from(words[period:at][::-1], words[: at - period][::-1])
            grown[period] = end
            if end - begin >= (MIN_PERIODS - 1) * period:
                found.append((begin - period, end - begin + period, period))
        runs += found
        names = (names[:-length] * MIX) ^ ((names[length:] + MIX) * MIX >> np.uint64(29)) ^ names[length:]
        length *= 2
    return sorted(runs, key=lambda r: (r[0], r[2]))


def number_words(words: list) -> np.ndarray:
    """The words as numbers, equal words alike."""
    numbers: defaultdict = defaultdict()
    numbers.default_factory = numbers.__len__
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def collapse(words: list, runs: list[Run]) -> list:
    """The words without what follows the first period of any run."""
    if not runs:
        return words
    edge = np.zeros(len(words) + 1, np.int32)
    for start, length, period in runs:
        edge[start + period] += 1
        edge[start + length] -= 1
    return list(compress(words, (np.cumsum(edge[:-1]) == 0).tolist()))


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, runs, collapsed) of every document.

    `runs` holds start, length and period in words; `collapsed` is the text with
    each run cut to its first period and its words joined by single spaces.
    """
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_runs, texts = [], []
            for text in batch.column(1):
                words = text.as_py().split()
                runs = [r for r in find_runs(number_words(words)) if r[1] >= min_words]
                all_runs.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                texts.append(b" ".join(collapse(words, runs)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(all_runs, pa.list_(run_type)), pa.array(texts, pa.binary())], ["doc_id", "runs", "collapsed"]
            )

    rows = docs.select("doc_id", whole_text().cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(find, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_report(found: DataFrame) -> DataFrame:
    """One line for each document: its runs in number, the one repeated most often, and digests of runs and text."""
    most = F.expr(
        "aggregate(runs, CAST(NULL AS struct<start: bigint, length: bigint, period: bigint>),"
        " (best, r) -> CASE WHEN best IS NULL OR r.length * best.period > best.length * r.period THEN r ELSE best END)"
    )
    lines = F.expr(r"array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
