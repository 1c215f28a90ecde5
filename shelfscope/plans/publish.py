"""Publishing the weekly review lists and running one week end to end.

`weekly_review_run` is the entry point a scheduler calls once a week.  It
checks every source first (a missing table or column fails the run before
anything is written), builds the four lists for one snapshot date with the
sources filtered to that date (partition pruning on a date-partitioned
store), writes each list into its own table partitioned by week, and records
each finished list so that a restarted run skips it.  Both source-built
lists come from one aggregation that reads each shared source once; it is
checkpointed to the shared folder so the two writes do not recompute it.  Writing a week
replaces that week's partition, so reruns never duplicate rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.plans import finished_goods as fg
from shelfscope.plans import health, history
from shelfscope.plans import raw_materials as rm
from shelfscope.sources.sheets import write_extracts
from shelfscope.sources.sinks import VersionedTable, ensure_checkpoint_dir, inputs_version, path_exists, replace_partition, write_partitions
from shelfscope.sources.tables import Extracts, open_extracts
from shelfscope.sources.workbooks import read_workbooks

BOOKS = ("FG", "RM", "FG_HEALTH", "RM_HEALTH")
WEEKLY_SOURCES = [
    "inventory_lines", "open_order_lines", "demand_forecast", "exception_report", "label_onhand",
    "component_demand", "site_campus", "fg_health_report", "fg_item_status", "rm_health_report",
    "rm_item_status",
]


def publish_scope(scope: DataFrame, path: str, date_col: str = "snapshot_date", weeks: DataFrame | None = None) -> None:
    """Write a review list partitioned by week; rewriting a week replaces it.

    `weeks`, with the column `date_col`, names the weeks that the list covers:
    those in which it has no rows are emptied if they were written before.
    """
    write_partitions(scope, path, [date_col])
    if weeks is not None:
        without_rows = weeks.select(date_col).distinct().join(scope.select(date_col).distinct(), date_col, "left_anti")
        for (week,) in without_rows.where(F.col(date_col).isNotNull()).collect():
            if path_exists(scope.sparkSession, f"{path}/{date_col}={week.isoformat()}"):
                replace_partition(scope.drop(date_col).limit(0), path, date_col, week.isoformat())


def latest_snapshot(x: Extracts) -> dt.date:
    """Latest snapshot date of the inventory lines (a single aggregated value)."""
    return x.inventory_lines.agg(F.max("snapshot_date")).first()[0]


class OneWeek(Extracts):
    """The extract tables of `base` restricted to one snapshot (or report) date.

    The date filter sits directly on each scan, so a date-partitioned store
    reads only that week's partition.
    """

    def __init__(self, base: Extracts, day: dt.date):
        super().__init__(base.spark, base.root)
        self.base = base
        self.day = day

    def table(self, name: str) -> DataFrame:
        df = self.base.table(name)
        for col in ("snapshot_date", "report_date"):
            if col in df.columns:
                return df.where(F.col(col) == F.lit(self.day))
        return df


def book_scope(x: Extracts, book: str, day: dt.date) -> DataFrame:
    """One book's review list for one week, with the sources filtered to that week."""
    on_day = F.col("snapshot_date") == F.lit(day)
    if book == "FG":
        m = fg.rule_measures(x.inventory_lines.where(on_day), x.open_order_lines.where(on_day),
                             x.demand_forecast.where(on_day), x.exception_report.where(on_day))
        return fg.fg_scope_from_measures(m)
    if book == "RM":
        m = rm.rule_measures(x.inventory_lines.where(on_day), x.label_onhand.where(on_day),
                             x.component_demand.where(on_day), x.exception_report.where(on_day), x.site_campus)
        return rm.rm_scope_from_measures(m)
    report_day = F.col("report_date") == F.lit(day)
    if book == "FG_HEALTH":
        return health.fg_health_scope(x.fg_health_report.where(report_day), x.fg_item_status)
    if book == "RM_HEALTH":
        return health.rm_health_scope(x.rm_health_report.where(report_day), x.rm_item_status)
    raise ValueError(f"unknown book {book}")


def weekly_review_run(spark: SparkSession, root: str, output: str, run_date: dt.date | None = None) -> DataFrame:
    """Build, write and return the four review lists of one week.

    Written layout: `<output>/<book>/week=<date>/` for each list and
    `<output>/_finished/<book>/week=<date>/inputs=<version>/` as the restart record.  Returns
    (book, run_date, ref), one row per distinct book and ref.
    """
    x = open_extracts(spark, root)
    x.validate(WEEKLY_SOURCES)
    day = run_date or latest_snapshot(x)
    if day is None:
        raise ValueError("no snapshot date found in inventory_lines")
    version = inputs_version(spark, [x.table(name) for name in WEEKLY_SOURCES])
    pending = [b for b in BOOKS if not path_exists(spark, f"{_finished(output, b, day, version)}/_SUCCESS")]
    week = OneWeek(x, day)
    lists = {}
    if "FG" in pending or "RM" in pending:
        ensure_checkpoint_dir(spark)
        both = history.book_scopes(week).checkpoint()
        lists["FG"] = lists["RM"] = both
    for book in pending:
        if book in ("FG", "RM"):
            scope = lists[book].where(F.col("book") == book)
        else:
            scope = book_scope(week, book, day)
        replace_partition(scope.select("ref"), f"{output}/{book}", "week", day.isoformat())
        spark.createDataFrame([(book, day)], "book string, week date").write.mode("overwrite").parquet(
            _finished(output, book, day, version)
        )
    return written_run(spark, output, day)


def _finished(output: str, book: str, day: dt.date, version: str) -> str:
    """Where a finished list is recorded; corrected extracts have another version and are built anew."""
    return f"{output}/_finished/{book}/week={day.isoformat()}/inputs={version}"


def written_run(spark: SparkSession, output: str, day: dt.date) -> DataFrame:
    parts = []
    for book in BOOKS:
        path = f"{output}/{book}/week={day.isoformat()}"
        if path_exists(spark, path):
            parts.append(spark.read.parquet(path).select(F.lit(book).alias("book"), "ref"))
    if not parts:
        return spark.createDataFrame([], "book string, run_date date, ref string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct().select("book", F.lit(day).alias("run_date"), "ref")


def merge_weeks_into_history(spark: SparkSession, week_rows: DataFrame, path: str,
                             weeks: DataFrame | None = None) -> DataFrame:
    """Merge weekly list rows (book, snapshot_date, site, item, reason) into the persistent history.

    `weeks` (book, week) names the weeks being merged, those in which a book
    had no pairs included; by default the weeks present in `week_rows`.  They
    replace what the history held of them.  The membership table and the calendar of merged weeks are each written as a
    new complete version; re-merging a week leaves both unchanged.  Returns
    the published view of the new versions.
    """
    if weeks is None:
        weeks = week_rows.select("book", F.col("snapshot_date").alias("week"))
    members = VersionedTable(spark, f"{path}/memberships")
    calendar = VersionedTable(spark, f"{path}/calendar")
    members.commit(history.merge_history(members.current(), week_rows, weeks))
    calendar.commit(history.merge_calendar(calendar.current(), weeks))
    return history.history_view(members.current(), calendar.current())


def review_lists_from_workbooks(spark: SparkSession, workbooks: str, extracts: str) -> DataFrame:
    """All four review lists, from the workbooks under a folder: (book, run_date, ref), each once.

    The typed tables and the quarantined sheets are written to `extracts`, a new
    folder, which the lists are then built from.
    """
    write_extracts(read_workbooks(spark, workbooks), extracts)
    x = Extracts(spark, extracts)
    lists = {
        "FG": (fg.fg_review_scope(x.inventory_lines, x.open_order_lines, x.demand_forecast, x.exception_report), "snapshot_date"),
        "RM": (rm.rm_review_scope(x.inventory_lines, x.label_onhand, x.component_demand, x.exception_report, x.site_campus), "snapshot_date"),
        "FG_HEALTH": (health.fg_health_scope(x.fg_health_report, x.fg_item_status), "report_date"),
        "RM_HEALTH": (health.rm_health_scope(x.rm_health_report, x.rm_item_status), "report_date"),
    }
    rows = [scope.select(F.lit(book).alias("book"), F.col(day).alias("run_date"), "ref") for book, (scope, day) in lists.items()]
    return reduce(DataFrame.unionByName, rows).distinct()
