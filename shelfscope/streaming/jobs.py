"""Streaming forms of the order, forecast and inventory rules.

Each job folds a stream of source lines into a keyed result table with
`IncrementalAggregate`; the deltas carry exact decimal sums and counts, so
the final result equals the batch rule over the whole table, whatever the
arrival order or batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.quantity import as_double, quantity
from shelfscope.functions.text import make_ref
from shelfscope.plans import finished_goods as fg
from shelfscope.plans.quality import book_site_item, day_start_utc
from shelfscope.streaming.incremental import IncrementalAggregate

# A snapshot closes at 00:00 UTC this many days after its date: one day after its end.
CLOSE_AFTER_DAYS = 2


# -------------------------------------------------------------- open orders

def order_deltas(batch: DataFrame) -> DataFrame:
    rows = fg.order_rows(batch, extra=("loaded_at",))
    return rows.groupBy(*fg.KEY).agg(
        F.sum(F.col("customer_qty") + F.col("transfer_qty")).alias("cases"), F.count(F.lit(1)).alias("lines"),
        F.max("loaded_at").alias("last_arrival"),
    )


def order_totals(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*fg.KEY).agg(F.sum("cases").alias("cases"), F.sum("lines").alias("lines"))


def open_orders_stream(spark: SparkSession, root: str) -> IncrementalAggregate:
    """Keeps per-key open-order totals current as order lines arrive."""
    return IncrementalAggregate(spark, root, order_deltas, order_totals)


def open_orders_scope(totals: DataFrame) -> DataFrame:
    """The open-order rule over the maintained totals (bookkeeping columns dropped)."""
    return totals.where(F.col("cases") > 0).select(*fg.KEY, make_ref("location", "item").alias("ref"))


# ----------------------------------------------------------------- forecast

def forecast_deltas(batch: DataFrame) -> DataFrame:
    rows = fg.forecast_rows(batch, extra=("loaded_at",))
    return rows.groupBy(*fg.KEY).agg(
        F.sum("forecast_qty").alias("cases"), F.bit_or("month_bit").alias("month_bits"),
        F.max("loaded_at").alias("last_arrival"),
    )


def forecast_totals(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*fg.KEY).agg(F.sum("cases").alias("cases"), F.bit_or("month_bits").alias("month_bits"))


def forecast_stream(spark: SparkSession, root: str) -> IncrementalAggregate:
    """Keeps twelve-month forecast totals per key current as forecast rows arrive."""
    return IncrementalAggregate(spark, root, forecast_deltas, forecast_totals)


def forecast_view(totals: DataFrame) -> DataFrame:
    return totals.select(
        *fg.KEY, as_double("cases").alias("forecast_cases"), F.bit_count("month_bits").cast("int").alias("months")
    )


# ---------------------------------------------------------------- inventory

INVENTORY_KEY = ["sheet", "snapshot_date", "site", "item"]


def inventory_deltas(batch: DataFrame) -> DataFrame:
    """Per key: on-time lines, unreadable on-time lines, on-time sum and late lines.

    A line is on time when it was loaded before its snapshot closed; later
    lines are counted and never change the balance.
    """
    site, item = book_site_item(F.col("sheet"))
    on_time = F.col("loaded_at") < snapshot_close_time(F.col("snapshot_date"))
    q = quantity("current_inventory_balance")
    rows = batch.select(
        "sheet", "snapshot_date", site.alias("site"), item.alias("item"),
        on_time.alias("_on_time"), q.alias("_q"), "loaded_at",
    )
    return rows.groupBy(*INVENTORY_KEY).agg(
        F.count_if(F.col("_on_time")).alias("on_time_lines"),
        F.count_if(F.col("_on_time") & F.col("_q").isNull()).alias("on_time_null_lines"),
        F.sum(F.when(F.col("_on_time"), F.col("_q"))).alias("on_time_sum"),
        F.count_if(~F.col("_on_time")).alias("late_lines"),
        F.max("loaded_at").alias("last_arrival"),
    )


def inventory_totals(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*INVENTORY_KEY).agg(
        F.sum("on_time_lines").alias("on_time_lines"),
        F.sum("on_time_null_lines").alias("on_time_null_lines"),
        F.sum("on_time_sum").alias("on_time_sum"),
        F.sum("late_lines").alias("late_lines"),
    )


def inventory_stream(spark: SparkSession, root: str) -> IncrementalAggregate:
    return IncrementalAggregate(spark, root, inventory_deltas, inventory_totals)


def snapshot_close_time(snapshot: Column) -> Column:
    """00:00 UTC two days after the snapshot date: one day after the snapshot day ends."""
    return day_start_utc(snapshot, CLOSE_AFTER_DAYS)


def inventory_view(totals: DataFrame) -> DataFrame:
    balance = F.when((F.col("on_time_lines") > 0) & (F.col("on_time_null_lines") == 0), F.col("on_time_sum"))
    return totals.select(*INVENTORY_KEY, as_double(balance).alias("on_time_balance"),
                         F.col("late_lines").cast("long").alias("late_lines"))


def inventory_on_time_batch(inventory_lines: DataFrame) -> DataFrame:
    """The same result computed in one batch over a whole table."""
    return inventory_view(inventory_totals(inventory_deltas(inventory_lines).drop("last_arrival")))
