"""Removing passages that occur more than once in a corpus, byte by byte.

Every byte that a repeated string of LENGTH bytes covers is removed.  To compare only
what can be equal, each such window of a text is named by its anchor, the run of GRAM
bytes in it with the least hash: equal windows have equal anchors at equal places.
Neighbouring windows with one anchor form a piece.  Pieces that occur twice as a whole
are repeated.  The others that share an anchor, and half a window beside it, with a
different piece are compared by merging the Burrows-Wheeler transforms of their texts.  Anchors with more different
pieces than CROWD, which would not fit one task, compare digests of their windows.

Defined results: texts are UTF-8 bytes, null counts as empty; windows never cross
texts.  Repeated rows are repeated text, and removed.  Other columns are not read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.bwt import repeated_starts
from shelfscope.llm.tables import new_folder, read, whole_text

LENGTH = 200
GRAM = 16
#: Different pieces of one anchor that are compared in one task at most.
CROWD = 5000
#: Bytes of pieces whose transforms are merged at a time; an anchor's pieces stay together.
MERGED_BYTES = 1 << 20
#: Windows of a text that are looked at in one go.
STARTS_AT_ONCE = 1 << 20
#: Pieces that a task hands on together.
PIECES_AT_ONCE = 50_000
PLACE_BITS = np.uint64(24)


def pieces(text: bytes, length: int = LENGTH) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor, first start, number of starts, bytes from there to the anchor) of the pieces of a text, in parts."""
    data = np.frombuffer(text, np.uint8)
    for begin in range(0, len(data) - length + 1, STARTS_AT_ONCE):
        hashes = data[begin : begin + STARTS_AT_ONCE + length - 1].astype(np.uint64) + np.uint64(1)
        width = 1
        while width < GRAM:
            hashes = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) + hashes[width:]
            hashes ^= hashes >> np.uint64(31)
            width *= 2
        # the place in the low bits makes the leftmost of equal hashes the least
        least = (hashes * np.uint64(0xD6E8FEB86659FD93)) >> PLACE_BITS << PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
        span, width = length - GRAM + 1, 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < span:
            least = np.minimum(least[: width - span], least[span - width :])
        first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        lead = (least[first] & np.uint64((1 << 24) - 1)).astype(np.int64) - first
        yield (least[first] >> PLACE_BITS).astype(np.int64), first + begin, np.diff(first, append=len(least)), lead


def _named_texts(docs: DataFrame) -> DataFrame:
    """Texts under a key that equal rows share, so that they can be joined again."""
    return docs.select("doc_id", whole_text().cast("binary").alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))


def cut(docs: DataFrame, length: int) -> DataFrame:
    """(key, anchor, shape, start, n, lead) of all pieces; pieces of one shape are equal."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        parts: list[tuple[np.ndarray, ...]] = []
        held = 0

        def found() -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*parts)]
            return pa.RecordBatch.from_arrays([pa.array(c.astype(t)) for c, t in zip(columns, types)], names)

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = memoryview(text.as_buffer())
                for anchor, start, n, lead in pieces(text, length):
                    shape = (digest(text[a:b]) for a, b in zip(start.tolist(), (start + n + length - 1).tolist()))
                    parts.append((np.full(len(n), key), anchor, np.fromiter(shape, np.uint64, len(n)).view(np.int64), start, n, lead))
                    held += len(n)
                    if held >= PIECES_AT_ONCE:
                        yield found()
                        parts, held = [], 0
        if parts:
            yield found()

    names = ["key", "anchor", "shape", "start", "n", "lead"]
    types = [np.int64, np.int64, np.int64, np.int64, np.int16, np.int16]
    return _named_texts(docs).select("key", "text").mapInArrow(run, "key long, anchor long, shape long, start long, n short, lead short")


def _comparable(group: list[tuple], length: int) -> list[tuple]:
    """The parts of one anchor's pieces (key, start, text, alone, lead) that may hold equal windows.

    A window holds half a length of text before the anchor, or else after it.  Only
    the windows whose half stands in another piece as well are kept.
    """
    half = (length - GRAM) // 2
    before = Counter(text[lead - half : lead + GRAM] for _, _, text, _, lead in group if lead >= half)
    after = Counter(text[lead : lead + length - half + 1] for _, _, text, _, lead in group)
    kept = []
    for key, start, text, alone, lead in group:
        split = max(0, lead - half + 1)  # windows that start before it hold the half before the anchor
        first = 0 if split and before[text[lead - half : lead + GRAM]] > 1 else split
        last = len(text) if after[text[lead : lead + length - half + 1]] > 1 else split + length - 1
        if last - first >= length:
            kept.append((key, start + first, text[first:last], alone))
    return kept


def _merge(rows: DataFrame, length: int) -> DataFrame:
    """(key, start) of the repeated windows of pieces (anchor, key, start, text, alone, lead)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0

        def found() -> pa.RecordBatch:
            starts = repeated_starts([text for _, _, text, _ in held], length)
            wanted = [(key, start + at) for (key, start, _, alone), at in zip(held, starts) if alone and len(at)]
            keys = np.concatenate([np.full(len(at), key) for key, at in wanted] or [np.zeros(0, np.int64)])
            return pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(np.concatenate([at for _, at in wanted] or [np.zeros(0, np.int64)]))], ["key", "start"])

        every = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for _, group in groupby(every, key=itemgetter(0)):
            part = _comparable([row[1:] for row in group], length)
            held += part
            size += sum(len(text) for _, _, text, _ in part)
            if size > MERGED_BYTES:
                yield found()
                held, size = [], 0
        if held:
            yield found()

    return rows.repartition("anchor").sortWithinPartitions("anchor").select("anchor", "key", "start", "text", "alone", "lead").mapInArrow(run, "key long, start long")


def _compare_digests(rows: DataFrame, length: int) -> DataFrame:
    """The same for crowded anchors: a row for each window, found equal by its digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, start, text, alone in zip(*(batch.column(i).to_pylist() for i in range(4))):
                n = len(text) - length + 1
                digests = [xxhash.xxh3_128_digest(text[i : i + length]) for i in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, key)), pa.array(start + np.arange(n)), pa.array(digests, pa.binary()), pa.array([alone] * n)],
                    ["key", "start", "digest", "alone"])

    windows = rows.select("key", "start", "text", "alone").mapInArrow(run, "key long, start long, digest binary, alone boolean")
    repeated = windows.groupBy("digest").count().where("count > 1").select("digest")
    return windows.where("alone").join(repeated, "digest").select("key", "start")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(key, start, n): n windows from start on, each of which occurs more than once."""
    spark = docs.sparkSession
    path = new_folder(spark, "pieces")
    cut(docs, length).write.parquet(path)
    every = spark.read.parquet(path)
    shapes = every.groupBy("anchor", "shape").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "start", "n", "lead")).alias("one"))
    shared = shapes.groupBy("anchor").agg(F.count(F.lit(1)).alias("shapes")).where("shapes > 1")
    marked = shapes.join(shared, "anchor", "left").where("copies > 1 OR shapes > 1").checkpoint()
    whole = every.join(marked.where("copies > 1").select("anchor", "shape"), ["anchor", "shape"]).select("key", "start", "n")
    unsure = marked.where("shapes > 1").select(
        "anchor", "one.*", (F.col("copies") == 1).alias("alone"), (F.col("shapes") > CROWD).alias("crowded")
    )
    texts = _named_texts(docs).select("key", "text")
    slices = new_folder(spark, "slices")
    unsure.join(texts, "key").select(
        "anchor", "key", "start", "lead", F.expr(f"substring(text, start + 1, n + {length - 1})").alias("text"), "alone", "crowded"
    ).write.option("compression", "zstd").parquet(slices)
    rows = spark.read.parquet(slices)
    single = _merge(rows.where("NOT crowded"), length).unionByName(_compare_digests(rows.where("crowded"), length))
    return whole.unionByName(single.withColumn("n", F.lit(1)))


def remove_repeated(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every document, kept holding the bytes that are left."""
    spans = repeated_spans(docs, length).groupBy("key").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("counts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, starts, counts in zip(*(batch.column(i) for i in (1, 2, 3))):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                if starts.is_valid:
                    a = starts.values.to_numpy()
                    np.add.at(edges, a, 1)
                    np.add.at(edges, a + counts.values.to_numpy() + length - 1, -1)
                gone = np.cumsum(edges)[:-1] > 0
                out.append((len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone, prepend=False) & gone)), data[~gone].tobytes()))
            n, removed, runs, kept = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (n, removed, runs)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = _named_texts(docs).join(spans, "key", "left").select("doc_id", "text", "starts", "counts")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def unique_text(spark: SparkSession, folder: str) -> DataFrame:
    return remove_repeated(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
