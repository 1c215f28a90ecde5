"""What the planning masters said on a given day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.text import dashes_to_underscores
from shelfscope.operators.rules import union_inputs


def _changes(master: DataFrame, book: str, key: str, status: str) -> DataFrame:
    """Master rows with the UTC day of their change; within a day the latest counts, then the greatest status."""
    return master.select(
        F.lit(book).alias("book"), dashes_to_underscores(key).alias("ref"),
        F.date_from_unix_date(F.floor(F.unix_seconds("updated_at") / 86400).cast("int")).alias("day"),
        F.struct(F.col("updated_at").alias("changed_at"), F.col(status).alias("status")).alias("latest"),
    )


def _reported(report: DataFrame, book: str, key: str) -> DataFrame:
    return report.select(F.lit(book).alias("book"), dashes_to_underscores(key).alias("ref"), F.col("report_date").alias("day"), F.lit(1).alias("reported"))


def master_status_as_of_report(
    fg_health_report: DataFrame, fg_item_status: DataFrame, rm_health_report: DataFrame, rm_item_status: DataFrame,
) -> DataFrame:
    """The status that every health-report key had at the end of the report's day, null if the master did not know it yet.

    Report keys and master changes are first reduced to one row per key and day.  The
    latest change then runs forward over a key's days, of which there are no more
    than the calendar has, however often a key changes.
    """
    days = union_inputs([
        _reported(fg_health_report, "FG", "ref"), _changes(fg_item_status, "FG", "ship_ref", "from_jde"),
        _reported(rm_health_report, "RM", "loc_sku"), _changes(rm_item_status, "RM", "loc_sku", "product_status"),
    ]).groupBy("book", "ref", "day").agg(F.max("reported").alias("reported"), F.max("latest").alias("latest"))
    until_then = Window.partitionBy("book", "ref").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("latest", F.last("latest", ignorenulls=True).over(until_then)).where("reported = 1").select(
        "book", F.col("day").alias("report_date"), "ref", "latest.status", "latest.changed_at")
