"""Writes that replace, runs that resume, histories that merge in any order, streams that replay."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfscope import jobs
from shelfscope.plans import history, publish
from shelfscope.sources.schemas import SCHEMAS
from shelfscope.sources.tables import Extracts, MissingSourceError
from shelfscope.streaming import jobs as streams
from shelfscope.streaming.incremental import IncrementalAggregate
from shelfscope.plans import finished_goods as fg

from compare import rows


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_publish_replaces_a_week(spark, small, scratch):
    scope = jobs.fg_review_scope(spark, small)
    out = f"{scratch}/fg"
    publish.publish_scope(scope, out)
    publish.publish_scope(scope, out)
    first_week = scope.agg(F.min("snapshot_date")).first()[0]
    publish.publish_scope(scope.where(F.col("snapshot_date") == first_week).limit(1), out)
    back = spark.read.parquet(out)
    assert back.where(F.col("snapshot_date") == first_week).count() == 1
    others = scope.where(F.col("snapshot_date") != first_week).count()
    assert back.where(F.col("snapshot_date") != first_week).count() == others


def test_a_week_without_rows_is_emptied(spark, small, scratch):
    scope = jobs.fg_review_scope(spark, small)
    publish.publish_scope(scope, f"{scratch}/fg")
    first_week = scope.agg(F.min("snapshot_date")).first()[0]
    later = scope.where(F.col("snapshot_date") != first_week)
    publish.publish_scope(later, f"{scratch}/fg", weeks=scope)
    assert rows(spark.read.parquet(f"{scratch}/fg").select(*scope.columns).toPandas()) == rows(later.toPandas())


def test_a_corrected_week_replaces_its_history(spark, scratch):
    columns = "book string, snapshot_date date, site string, item string, reason string"
    one, two = dt.date(2025, 1, 7), dt.date(2025, 1, 14)
    first = [("FG", one, "10", "1AB", "on_hand"), ("FG", two, "10", "1AB", "on_hand"), ("FG", two, "10", "2AB", "active")]
    publish.merge_weeks_into_history(spark, spark.createDataFrame(first, columns), f"{scratch}/h")
    corrected = [("FG", two, "10", "1AB", "forecast")]
    view = publish.merge_weeks_into_history(spark, spark.createDataFrame(corrected, columns), f"{scratch}/h")
    assert [(r["item"], r.first_in_scope, r.weeks_in_scope, r.last_reason) for r in view.collect()] == [("1AB", one, 2, "forecast")]
    nothing = spark.createDataFrame([], columns)
    week = spark.createDataFrame([("FG", two)], "book string, week date")
    view = publish.merge_weeks_into_history(spark, nothing, f"{scratch}/h", week)
    assert [(r["item"], r.last_in_scope, r.in_latest, r.last_reason) for r in view.collect()] == [("1AB", one, False, "on_hand")]


def test_weekly_run_is_repeatable_and_resumes(spark, small, scratch):
    out = f"{scratch}/weekly"
    first = rows(publish.weekly_review_run(spark, small, out).toPandas())
    again = rows(publish.weekly_review_run(spark, small, out).toPandas())
    assert first == again and len(first) > 0
    assert {r[0] for r in first} == {"FG", "RM", "FG_HEALTH", "RM_HEALTH"}


def test_weekly_run_fails_before_writing_when_a_source_is_missing(spark, small, scratch):
    partial = f"{scratch}/partial"
    os.makedirs(partial)
    for name in SCHEMAS:
        if name != "component_demand" and os.path.exists(f"{small}/{name}.parquet"):
            os.symlink(f"{small}/{name}.parquet", f"{partial}/{name}.parquet")
    with pytest.raises(MissingSourceError):
        publish.weekly_review_run(spark, partial, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_history_merge_is_order_free_and_idempotent(spark, small):
    scopes = history.book_scopes(Extracts(spark, small)).cache()
    weeks = [r[0] for r in scopes.select("snapshot_date").distinct().collect()]
    all_at_once = history.merge_history(None, scopes)
    merged = None
    for week in list(reversed(weeks)) + weeks[:2]:
        merged = history.merge_history(merged, scopes.where(F.col("snapshot_date") == week))
    assert rows(history.history_view(merged).toPandas()) == rows(history.history_view(all_at_once).toPandas())


def test_open_order_stream_matches_batch_and_replays(spark, scratch):
    d = dt.date(2025, 1, 7)
    schema = SCHEMAS["open_order_lines"]
    # made-up order lines; the last arrives days after its snapshot
    lines = [
        (1, 1, d, "10", "1-AB", "CO", "5", None, d, dt.datetime(2025, 1, 7, 3)),
        (1, 2, d, "010", "1AB", "CO", "-7", None, d, dt.datetime(2025, 1, 7, 4)),
        (2, 1, d, "20", "2-AB", "BT", None, "3", d, dt.datetime(2025, 1, 8, 4)),
        (3, 1, d, "10", "1-AB", "CO", "4", "n/a", d, dt.datetime(2025, 1, 12, 1)),
    ]
    src = f"{scratch}/arrivals"
    for i, line in enumerate(lines):
        spark.createDataFrame([line], schema).write.parquet(f"{src}/a{i}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*/*.parquet")
    job = streams.open_orders_stream(spark, f"{scratch}/state")
    job.run(stream).awaitTermination()
    got = rows(streams.open_orders_scope(job.results()).toPandas())
    want = rows(fg.fg_open_orders(spark.createDataFrame(lines, schema)).toPandas())
    assert got == want and len(got) == 2
    job.process_batch(spark.createDataFrame(lines[-1:], schema), 3)
    assert rows(streams.open_orders_scope(job.results()).toPandas()) == want


class Stopped(Exception):
    pass


def test_stream_survives_a_stop_in_any_write(spark, scratch):
    d = dt.date(2025, 1, 7)
    schema = SCHEMAS["open_order_lines"]
    # made-up order lines, one per batch
    lines = [(i, 1, d, site, "1-AB", "CO", str(i), None, d, dt.datetime(2025, 1, 7 + i)) for i, site in enumerate("121", 1)]
    want = rows(fg.fg_open_orders(spark.createDataFrame(lines, schema)).toPandas())

    class StopsOnce(IncrementalAggregate):
        writes = 0

        def _write(self, df, kind, number):
            super()._write(df, kind, number)
            self.writes += 1
            if self.writes == self.stop_at:
                if self.half_written:
                    os.remove(f"{self._folder(kind, number)}/_SUCCESS")
                raise Stopped

    stops = 0
    for stop_at in range(1, 8):
        for half_written in (True, False):
            job = StopsOnce(spark, f"{scratch}/{stop_at}{half_written}", streams.order_deltas, streams.order_totals, merge_every=2)
            job.stop_at, job.half_written = stop_at, half_written
            for number, line in enumerate(lines):
                batch = spark.createDataFrame([line], schema)
                try:
                    job.process_batch(batch, number)
                except Stopped:
                    stops += 1
                    job.process_batch(batch, number)
            result = job.results()
            assert rows(streams.open_orders_scope(result).toPandas()) == want
            assert result.agg(F.sum("cases")).first()[0] == 6
    assert stops == 14


def test_inventory_stream_closes_snapshots(spark, scratch):
    d = dt.date(2025, 1, 7)
    schema = SCHEMAS["inventory_lines"]
    # made-up lot lines: one on time, one after the close, one for a later snapshot
    lines = [
        (d, "FG", "10", None, "1AB", None, "A", "5", "CS", dt.datetime(2025, 1, 7, 3)),
        (d, "FG", "10", None, "1AB", None, "A", "9", "CS", dt.datetime(2025, 1, 9, 1)),
        (dt.date(2025, 1, 14), "FG", "10", None, "1AB", None, "A", "2", "CS", dt.datetime(2025, 1, 14, 2)),
    ]
    src = f"{scratch}/arrivals"
    for i, line in enumerate(lines):
        spark.createDataFrame([line], schema).write.parquet(f"{src}/a{i}")
    job = streams.inventory_stream(spark, f"{scratch}/state")
    job.run(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*/*.parquet")).awaitTermination()
    got = {(str(r.snapshot_date), r.on_time_balance, r.late_lines) for r in streams.inventory_view(job.results()).collect()}
    assert got == {("2025-01-07", 5.0, 1), ("2025-01-14", 2.0, 0)}
    closed = [str(r.snapshot_date) for r in job.closed_snapshots(streams.snapshot_close_time).collect()]
    assert closed == ["2025-01-07"]


def test_inventory_stream_counts_late_lines(spark):
    d = dt.date(2025, 1, 7)
    rows_in = [
        (d, "FG", "10", None, "1AB", None, "A", "5", "CS", dt.datetime(2025, 1, 8, 23)),
        (d, "FG", "10", None, "1AB", None, "A", "7", "CS", dt.datetime(2025, 1, 9, 0)),
        (d, "FG", "10", None, "2AB", None, "A", "7", "CS", dt.datetime(2025, 1, 10, 0)),
    ]
    got = {(r.item, r.on_time_balance, r.late_lines)
           for r in streams.inventory_on_time_batch(spark.createDataFrame(rows_in, SCHEMAS["inventory_lines"])).collect()}
    assert got == {("1AB", 5.0, 1), ("2AB", None, 1)}


def test_review_scope_plan_has_one_shuffle_and_pruned_scans(spark, small):
    plan = jobs.fg_review_scope(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in plan and "CartesianProduct" not in plan
    assert "ReadSchema: struct<snapshot_date:date,sheet:string,location:string,item:string,current_inventory_balance:string>" in plan


def test_campus_lookup_is_broadcast(spark, small):
    plan = jobs.rm_review_scope(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_all_review_lists_publish_by_week(spark, small, scratch):
    jobs.publish_review_scopes(spark, small, scratch)
    for name, week in (("fg_review_scope", "snapshot_date"), ("rm_review_scope", "snapshot_date"),
                       ("fg_health_scope", "report_date"), ("rm_health_scope", "report_date")):
        written = spark.read.parquet(f"{scratch}/{name}")
        assert week in written.columns and written.count() > 0
    fg_written = spark.read.parquet(f"{scratch}/fg_review_scope").select(
        "snapshot_date", "location", "item", "ref", "reason")
    assert rows(fg_written.toPandas()) == rows(jobs.fg_review_scope(spark, small).toPandas())


def test_date_partitioned_extracts_read_the_same_and_prune(spark, small, scratch):
    from shelfscope.plans.publish import OneWeek

    for name in ("inventory_lines", "open_order_lines", "demand_forecast", "exception_report"):
        spark.read.parquet(f"{small}/{name}.parquet").write.partitionBy("snapshot_date").parquet(
            f"{scratch}/{name}.parquet"
        )
    flat = rows(jobs.fg_review_scope(spark, small).toPandas())
    partitioned = rows(jobs.fg_review_scope(spark, scratch).toPandas())
    assert flat == partitioned
    day = spark.read.parquet(f"{small}/inventory_lines.parquet").agg(F.max("snapshot_date")).first()[0]
    plan = OneWeek(Extracts(spark, scratch), day).inventory_lines._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan and str(day) in plan


def test_weekly_run_reads_catalog_tables(spark, small, scratch):
    for name in SCHEMAS:
        if os.path.exists(f"{small}/{name}.parquet"):
            spark.read.parquet(f"{small}/{name}.parquet").createOrReplaceTempView(name)
    from_catalog = rows(publish.weekly_review_run(spark, "catalog:", f"{scratch}/a").toPandas())
    from_folder = rows(publish.weekly_review_run(spark, small, f"{scratch}/b").toPandas())
    assert from_catalog == from_folder


def test_in_latest_follows_the_book_calendar(spark, small, scratch):
    x = Extracts(spark, small)
    scopes = history.book_scopes(x)
    last = scopes.agg(F.max("snapshot_date")).first()[0]
    later = last + dt.timedelta(days=7)
    # a made-up later week in which the FG list is empty
    weeks = scopes.select("book", F.col("snapshot_date").alias("week")).unionByName(
        spark.createDataFrame([("FG", later)], "book string, week date"))
    view = publish.merge_weeks_into_history(spark, scopes, f"{scratch}/h", weeks)
    fg_latest = view.where((F.col("book") == "FG") & F.col("in_latest")).count()
    rm_latest = view.where((F.col("book") == "RM") & F.col("in_latest")).count()
    assert fg_latest == 0 and rm_latest > 0
    again = publish.merge_weeks_into_history(spark, scopes, f"{scratch}/h", weeks)
    assert rows(again.toPandas()) == rows(view.toPandas())
