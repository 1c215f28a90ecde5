"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

A fingerprint has a bit set where more than half of the hashed shingles have it.
Equal fingerprints are one node of a graph; two nodes are linked if they differ in
at most `radius` bits.  The 64 bits are cut into radius + 2 blocks: fingerprints
within the radius agree in two blocks at least, so comparing those that share a
pair of blocks misses no link.  Groups that share a pair are cut into tiles, and
each pair of tiles is compared on its own, whatever the size of the group.

Defined results: a null text counts as empty; texts without words have
fingerprint zero, which is linked like any other.  Repeated rows share a
fingerprint.  Columns other than the id and the text are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.bitplanes import block_within, pairs_within, planes
from shelfscope.llm.components import connected_components
from shelfscope.llm.tables import read, whole_text

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Fingerprints of one tile; a task compares two tiles at a time.
TILE = 4096
#: Shingles whose bits are unpacked at a time, so that long texts need no more memory.
SHINGLES_AT_ONCE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a UTF-8 text, A-Z lower-cased."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(line[a:b], SEED) for a, b in zip(starts.tolist(), ends[last:].tolist())), np.uint64, len(words) - last
    )
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[i : i + SHINGLES_AT_ONCE]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) of every document, fp being the fingerprint as a signed long."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(x.as_py(), shingle_words) for x in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    rows = docs.select("doc_id", whole_text().cast("binary").alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fp long")


def _block_keys(blocks: int, equal: int) -> Column:
    """An array of keys: one for each choice of `equal` blocks, holding their bits and the choice."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    keys = []
    for k, chosen in enumerate(combinations(masks, equal)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(k).alias("choice"), F.col("fp").bitwiseAND(F.lit(signed).cast("long")).alias("bits")))
    return F.array(*keys)


def _forest(left: np.ndarray, right: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect whatever the links between two tiles connect, without those in excess."""
    both = np.concatenate((left, right))
    label = np.arange(len(both))
    block, kept = planes(both), []
    for start in range(0, len(left), 256):
        near = block_within(left[start : start + 256], block, len(both), radius)
        for i, row in enumerate(near, start):
            roots = np.unique(label[row])
            if len(roots) > 1:
                for root in roots[roots != label[i]]:
                    kept.append((int(both[i]), int(both[np.flatnonzero(row & (label == root))[0]])))
                label[np.isin(label, roots)] = label[i]
    return kept


def links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(a, b) links between different fingerprints that connect all within the radius."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, small_left, small_right = [], [], [], []
            for left, right in zip(batch.column(0), batch.column(1)):
                x = left.values.to_numpy().view(np.uint64)
                y = right.values.to_numpy().view(np.uint64)
                if len(x) + len(y) <= 64:
                    every = np.concatenate((x, y))
                    i, j = np.triu_indices(len(every), 1)
                    small_left.append(every[i])
                    small_right.append(every[j])
                else:
                    for p, q in _forest(x, y, radius):
                        a.append(p)
                        b.append(q)
            found = [np.array([a, b], np.uint64).reshape(2, -1)]
            if small_left:
                p, q = np.concatenate(small_left), np.concatenate(small_right)
                for i in range(0, len(p), 1 << 18):
                    part = slice(i, i + (1 << 18))
                    near = pairs_within(p[part], q[part], radius)
                    found.append(np.stack((p[part][near], q[part][near])))
            a, b = np.concatenate(found, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    keys = distinct.select("fp", F.explode(_block_keys(radius + 2, 2)).alias("key"))
    large = keys.groupBy("key").count().where(F.col("count") > TILE).selectExpr("key", "CAST(ceil(count / {}) AS int) AS tiles".format(TILE))
    tiled = (
        keys.join(large, "key", "left")
        .withColumn("tiles", F.coalesce("tiles", F.lit(1)))
        .withColumn("own", F.expr("CAST(pmod(xxhash64(fp), tiles) AS int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
    )
    # a pair of tiles is named by its lower and its upper tile; the fingerprints of either go to their own side
    groups = (
        tiled.groupBy("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(
            F.collect_list(F.when(F.col("own") <= F.col("other"), F.col("fp"))).alias("left"),
            F.collect_list(F.when(F.col("own") > F.col("other"), F.col("fp"))).alias("right"),
        )
        .where("size(left) + size(right) > 1")
        .select("left", "right")
    )
    return groups.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    component_id is the least doc_id that is reachable over links.
    """
    marked = fingerprints(docs, shingle_words).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = connected_components(links(distinct, radius))
    grouped = distinct.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    lowest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(grouped.join(lowest, "root").select("fp", "component_id"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates(read(spark, folder, "documents"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without near-duplicates of a document with a lower id."""
    copies = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")
