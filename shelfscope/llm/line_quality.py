"""Document quality from its lines, by a linear-chain conditional random field.

Every line is good or bad.  The field scores a line by features of its own and of
its neighbours, and each step from line to line by the pair of labels.  Forward and
backward sums give the probability that a line is good; a document's score is their
mean, weighted by the lines' lengths.

The field is trained on labelled documents, at most TRAINING_DOCUMENTS of each label,
whose lines all take the document's label.  Labels, language, source and id are never
features.  Defined results: lines without words are left out; a document without words
scores 0.  Without labels of both kinds there is nothing to learn, and training fails
with an error that says so.  Repeated rows are each scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.tables import read, whole_text

#: Labelled documents of each label that the field is trained on at most, by lowest hash.
TRAINING_DOCUMENTS = 1500
#: Lowest score of a document that is taken for a good one.
GOOD = 0.3
STEPS = 200
FEATURES = 8


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The features of every line with words, with those of both neighbours, and the lines' lengths."""
    rows, lengths, seen = [], [], set()
    for line in text.split("\n"):
        words = line.split()
        if words:
            n = len(words)
            rows.append((
                min(n, 60) / 60, len(set(words)) / n, sum(map(str.isupper, words)) / n, sum(map(eq, words, words[1:])) / n,
                min(3.0, sum(map(line.count, "#*$%&|<>{}\\")) / n), min(3.0, line.count("!") / n), min(len(line) / n, 30) / 10, line in seen,
            ))
            lengths.append(len(line))
            seen.add(line)
    own = np.array(rows, np.float32).reshape(-1, FEATURES)
    around = np.zeros((len(own) + 2, FEATURES), np.float32)
    around[1:-1] = own
    return np.hstack((own, around[:-2], around[2:], np.ones((len(own), 1), np.float32))), np.array(lengths, np.float64)


class Lines:
    """The lines of several documents, step by step: line k of all documents that have one, longest first."""

    def __init__(self, sizes: list[int]):
        self.order = np.argsort([-n for n in sizes], kind="stable")
        starts = np.concatenate(([0], np.cumsum(sizes)))[:-1][self.order]
        ordered = np.array(sizes)[self.order]
        self.steps = [starts[: np.searchsorted(-ordered, -k, "left")] + k for k in range(ordered[0] if len(ordered) else 0)]


def marginals(scores: np.ndarray, moves: np.ndarray, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each label of each line, and the expected number of each pair of labels."""
    own = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(moves)
    forward, backward = own.copy(), np.ones_like(own)
    for before, now in zip(lines.steps, lines.steps[1:]):
        forward[now] *= forward[before[: len(now)]] @ step
        forward[now] /= forward[now].sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for now, after in zip(lines.steps[-2::-1], lines.steps[:0:-1]):
        here, coming = now[: len(after)], own[after] * backward[after]
        joint = forward[here][:, :, None] * step * coming[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        backward[here] = coming @ step.T
        backward[here] /= backward[here].sum(axis=1, keepdims=True)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True), pairs


def fit(documents: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the features and of the label pairs, by gradient steps with momentum of their own size (Adam)."""
    features = np.concatenate([x for x, _ in documents]).astype(np.float64)
    labels = np.concatenate([np.full(len(x), y) for x, y in documents])
    lines = Lines([len(x) for x, _ in documents])
    wanted = np.stack((labels == 0, labels == 1), axis=1).astype(float)
    held = np.zeros((2, 2))
    for x, y in documents:
        held[y, y] += max(0, len(x) - 1)
    weights = np.zeros(features.shape[1] * 2 + 4)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for k in range(1, STEPS + 1):
        own, moves = weights[:-4].reshape(-1, 2), weights[-4:].reshape(2, 2)
        found, pairs = marginals(features @ own, moves, lines)
        slope = np.concatenate(((features.T @ (wanted - found)).ravel(), (held - pairs).ravel())) / len(features) - 1e-4 * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights = weights + 0.1 * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-8)
    return weights[:-4].reshape(-1, 2), weights[-4:].reshape(2, 2)


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit the field to documents with a label: `labels` has doc_id and quality, 0 or 1."""
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = None
    for quality in (0, 1):
        part = known.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
        chosen = part if chosen is None else chosen.unionByName(part)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [line_features(text.as_py())[0].tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["quality", "features"])

    rows = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id").select("quality", "text")
    described = rows.mapInArrow(describe, "quality int, features binary").collect()
    documents = [(np.frombuffer(r.features, np.float32).reshape(-1, 3 * FEATURES + 1), r.quality) for r in described]
    documents = sorted(((x, y) for x, y in documents if len(x)), key=lambda d: (d[1], d[0].tobytes()))
    if len({y for _, y in documents}) < 2:
        raise ValueError("training needs documents labelled good and documents labelled bad")
    return fit(documents)


def score(docs: DataFrame, weights: np.ndarray, moves: np.ndarray) -> DataFrame:
    """(doc_id, score) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                described = [line_features(text.as_py()) for text in part.column(1)]
                sizes = [len(n) for _, n in described]
                good = marginals(np.concatenate([x for x, _ in described]) @ weights, moves, Lines(sizes))[0][:, 1]
                lengths = np.concatenate([n for _, n in described])
                owner = np.repeat(np.arange(len(sizes)), sizes)
                total = np.bincount(owner, lengths, len(sizes))
                scores = np.bincount(owner, lengths * good, len(sizes)) / np.maximum(total, 1)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.clip(scores, 0, 1))], ["doc_id", "score"])

    rows = docs.select("doc_id", whole_text().alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, from labels outside the held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read(spark, folder, "documents")
    weights = train(docs, read(spark, folder, "labels").where(~held_out))
    return score(docs, *weights).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= GOOD, 1).otherwise(0).alias("predicted")
    )
