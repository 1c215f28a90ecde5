"""How far stock reaches: against the forecast, and against the safety stock of the masters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shelfscope.functions.months import HORIZON_MONTHS, month_of
from shelfscope.functions.quantity import as_double, quantity
from shelfscope.functions.text import canonical_id
from shelfscope.operators.rules import union_inputs
from shelfscope.operators.weeks import book_calendar_rows
from shelfscope.plans.finished_goods import KEY, forecast_rows, stock_rows

# Running totals are kept in this type: one more addition still has all ten decimals.
TOTAL = DecimalType(37, 10)
# Input rows for each partition of the coverage: a pair's twelve totals take far more memory than its compressed rows.
ROWS_TOGETHER = 500_000


def _running_totals(months: list[Column]) -> Column:
    """Array of running totals; a month without forecast, or with a negative one, adds nothing."""
    zero = F.lit(0).cast(TOTAL)
    totals, so_far = [], zero
    for month in months:
        so_far = (so_far + F.greatest(F.coalesce(month.cast(TOTAL), zero), zero)).cast(TOTAL)
        totals.append(so_far)
    return F.array(*totals)


def fg_stock_coverage(inventory_lines: DataFrame, demand_forecast: DataFrame) -> DataFrame:
    """Pairs with stock: the month their forecast outgrows it, and what is left after twelve months.

    Stock lines and forecast rows meet in one aggregation per pair, which adds up
    each month on its own; the totals then run over twelve columns.  The number of
    partitions follows from the rows, so that the pairs of one task stay few.
    """
    parts = 8 + (inventory_lines.count() + demand_forecast.count()) // ROWS_TOGETHER
    rows = union_inputs([stock_rows(inventory_lines), forecast_rows(demand_forecast)]).repartition(parts, *KEY)
    by_month = [F.sum(F.when(F.col("month_bit") == 1 << i, F.col("forecast_qty"))).alias(f"month_{i}") for i in range(HORIZON_MONTHS)]
    pairs = rows.groupBy(*KEY).agg(
        F.when(F.sum("stock_line") == F.count("stock_qty"), F.sum("stock_qty")).alias("net"), *by_month
    ).where("net > 0")
    totals = pairs.select(*KEY, "net", _running_totals([F.col(f"month_{i}") for i in range(HORIZON_MONTHS)]).alias("totals"))
    covered = F.size(F.filter("totals", lambda total: total <= F.col("net")))  # totals never fall
    out_in = month_of(F.add_months(F.trunc("snapshot_date", "month"), covered))
    return totals.select(
        *KEY,
        as_double("net").alias("net_balance"),
        F.when(covered < HORIZON_MONTHS, out_in).cast("int").alias("stockout_month"),
        as_double(F.greatest(F.col("net") - F.col("totals")[HORIZON_MONTHS - 1], F.lit(0))).alias("excess_cases"),
    )


def _master_rows(master: DataFrame, book: str, key: str, status: str, safety_stock: str) -> DataFrame:
    """Active rows with a readable safety stock; keys are split at their first hyphen."""
    at = F.instr(key, "-")
    return master.where((at > 0) & (F.col(status) == "ACTIVE")).select(
        F.lit(book).alias("book"),
        canonical_id(F.substring(F.col(key), F.lit(1), at - 1)).alias("location"),
        canonical_id(F.substring(F.col(key), at + 1, F.length(key))).alias("item"),
        "updated_at",
        quantity(safety_stock).alias("safety_stock"),
    ).where("safety_stock IS NOT NULL")


def safety_stock_compliance(inventory_lines: DataFrame, fg_item_status: DataFrame, rm_item_status: DataFrame) -> DataFrame:
    """Stock of every active master key in every week, against its latest safety stock.

    The latest row of a key is the greatest pair of change time and safety stock,
    so ties need no second look.  Master keys of all weeks and the stock lines then
    meet in one aggregation; no table is joined to another.
    """
    masters = _master_rows(fg_item_status, "FG", "ship_ref", "from_jde", "safety_stock_cases").unionByName(
        _master_rows(rm_item_status, "RM", "loc_sku", "product_status", "safety_stock_qty")
    )
    latest = masters.groupBy("book", "location", "item").agg(F.max(F.struct("updated_at", "safety_stock")).alias("latest"))
    lines = inventory_lines.where(F.col("sheet").isin("FG", "RM")).withColumnRenamed("sheet", "book")
    due = latest.join(book_calendar_rows([lines]), "book").select(
        "book", F.explode("weeks").alias("snapshot_date"), "location", "item", F.col("latest.safety_stock").alias("safety_stock")
    )
    held = lines.select(
        "book", "snapshot_date", canonical_id("location").alias("location"), canonical_id("item").alias("item"),
        F.lit(1).alias("line"), quantity("current_inventory_balance").alias("balance"),
    )
    totals = union_inputs([held, due]).groupBy("book", "snapshot_date", "location", "item").agg(
        F.max("safety_stock").alias("safety_stock"),
        F.when(F.count("line") == F.count("balance"), F.coalesce(F.sum("balance"), F.lit(0).cast(TOTAL)).cast(TOTAL)).alias("stock"),
    ).where("safety_stock IS NOT NULL")
    short = F.greatest(F.col("safety_stock").cast(TOTAL) - F.col("stock"), F.lit(0))
    return totals.select(
        "book", "snapshot_date", "location", "item", as_double("safety_stock").alias("safety_stock"), as_double("stock").alias("stock"),
        F.when(F.col("stock").isNotNull(), as_double(short)).alias("shortfall"),
    )
