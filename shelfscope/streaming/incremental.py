"""Incremental results over a stream of extract lines.

Extract lines arrive over days, some long after the snapshot they belong to.
The stream is processed in micro-batches (Structured Streaming, file source,
checkpointed offsets).  Each batch is reduced to partial aggregates per key
(its "deltas"), which are written to a folder of their own.  Results are the
last merged totals and the deltas of later batches, folded together; totals and
deltas share one shape, so folding is the same aggregation as reducing.

* Restart safety: no folder with complete results is ever replaced.  A batch
  counts once its arrival record is complete, which is written last.  A batch
  that was stopped before that is written again, one that counts is left alone.
* Late lines: a late line is simply part of a later batch's deltas.
* Bounded work: every MERGE_EVERY batches the totals are written anew, as a
  complete version beside the old one.  Folders of batches and totals before the
  last merge are no longer read, so a retention job may remove them.
* Closing: each arrival record holds the latest arrival time so far; a snapshot
  is closed once arrivals have passed its close time, and its result is final.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfscope.sources.sinks import complete_numbers

MERGE_EVERY = 32


class IncrementalAggregate:
    """A stream folded into a keyed result table through per-batch deltas.

    `to_deltas(batch)` reduces a batch of source rows to partial aggregates
    that carry `snapshot_col` and `last_arrival` (the latest arrival time of
    the key's lines); `finalize(rows)` merges rows of that shape (without
    `last_arrival`) into one row per key.  Both are plain DataFrame functions.
    """

    def __init__(self, spark: SparkSession, root: str,
                 to_deltas: Callable[[DataFrame], DataFrame],
                 finalize: Callable[[DataFrame], DataFrame],
                 snapshot_col: str = "snapshot_date",
                 merge_every: int = MERGE_EVERY):
        self.spark = spark
        self.root = root.rstrip("/")
        self.to_deltas = to_deltas
        self.finalize = finalize
        self.snapshot_col = snapshot_col
        self.merge_every = merge_every

    def _folder(self, kind: str, number: int) -> str:
        """Deltas and arrivals are numbered by their batch, totals by the last batch in them."""
        return f"{self.root}/{kind}/batch-{number}"

    def _complete(self, kind: str) -> list[int]:
        return complete_numbers(self.spark, f"{self.root}/{kind}", "batch-")

    def _write(self, df: DataFrame, kind: str, number: int) -> None:
        df.write.mode("overwrite").parquet(self._folder(kind, number))

    def _state(self) -> tuple[int, list[int]]:
        """The last batch in the merged totals (-1 without any), and the batches that count since."""
        merged = max(self._complete("totals"), default=-1)
        return merged, [n for n in self._complete("arrivals") if n > merged]

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        merged, later = self._state()
        if batch_id > merged and batch_id not in later:
            self._write(self.to_deltas(batch), "deltas", batch_id)
            arrivals = self.spark.read.parquet(self._folder("deltas", batch_id)).select("last_arrival")
            if (before := max(self._complete("arrivals"), default=-1)) >= 0:
                arrivals = arrivals.unionByName(self.spark.read.parquet(self._folder("arrivals", before)))
            self._write(arrivals.agg(F.max("last_arrival").alias("last_arrival")), "arrivals", batch_id)
            later.append(batch_id)
        if len(later) >= self.merge_every:
            self.merge()

    def merge(self) -> None:
        """Write the totals of all batches so far as a new complete version of the result table."""
        _, later = self._state()
        if later:
            self._write(self.results(), "totals", max(later))

    def run(self, stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Start the stream; with `available_now` it stops once the source is drained."""
        writer = stream.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def results(self) -> DataFrame | None:
        """One row per key over all batches that count; None before the first."""
        merged, later = self._state()
        totals = self.spark.read.parquet(self._folder("totals", merged)) if merged >= 0 else None
        if not later:
            return totals
        deltas = self.spark.read.parquet(*(self._folder("deltas", n) for n in later)).drop("last_arrival")
        return self.finalize(deltas if totals is None else totals.unionByName(deltas))

    def closed_snapshots(self, close: Callable[[Column], Column]) -> DataFrame | None:
        """Snapshots whose close time, `close(snapshot_col)`, the arrivals have passed.

        A closed snapshot's result is final: lines arriving later are, by the
        rule, no longer applied to it.
        """
        results = self.results()
        if results is None:
            return None
        last = self._folder("arrivals", max(self._complete("arrivals")))
        mark = F.broadcast(self.spark.read.parquet(last).select(F.col("last_arrival").alias("_mark")))
        snapshots = results.select(self.snapshot_col).distinct()
        return snapshots.crossJoin(mark).where(close(F.col(self.snapshot_col)) <= F.col("_mark")).select(
            self.snapshot_col, F.col("_mark").alias("arrivals_seen_until")
        )
