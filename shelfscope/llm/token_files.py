"""Token ids in ORC files: run-length encoded integers with indexes to skip by.

Each file holds a range of document ids in ascending order.  Its stripes can be
read side by side; row indexes and a Bloom filter on doc_id let a reader skip the
stripes and row groups without the documents asked for.

Defined results: a null text is stored as its end id alone.  Rows that share a
doc_id are all stored, next to one another.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfscope.llm.tables import new_folder, read, whole_text
from shelfscope.llm.tokens import encoder, tokenizer_file

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
}


def write_tokens(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode every document and write the files to a new folder."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, part, before = encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                ids = [encode_text(text.as_py()) for text in rows.column(1)]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
                yield pa.RecordBatch.from_arrays([
                    rows.column(0),
                    pa.array(np.full(len(ids), part, np.int32)),
                    pa.array(before + ends[:-1]),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4"))),
                ], ["doc_id", "part", "part_start", "ids"])
                before += int(ends[-1])

    rows = docs.select("doc_id", whole_text().alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    rows.mapInArrow(encode, f"doc_id {kind}, part int, part_start long, ids array<int>").write.options(**ORC_OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document, start counting the ids of all documents before it."""
    rows = spark.read.orc(path)
    parts = rows.groupBy("part").agg(F.max(F.col("part_start") + F.size("ids")).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_from"))
    # one row for each file that was written
    return rows.join(F.broadcast(starts), "part").select("doc_id", (F.col("part_from") + F.col("part_start")).alias("start"), "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ids by their number and the CRC-32 of their little-endian 32-bit form."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(2)
            data, at = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
            sums = [zlib.crc32(data[a:b]) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(at).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(check, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    path = new_folder(spark, "tokens")
    write_tokens(read(spark, folder, "documents"), tokenizer_file(), path)
    return with_checksums(read_tokens(spark, path))
