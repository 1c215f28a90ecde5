"""Who gets the stock: open orders, sites that lack it, and purchases for what is missing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.months import HORIZON_MONTHS
from shelfscope.functions.quantity import as_double, quantity
from shelfscope.functions.text import canonical_id
from shelfscope.operators.lookup import campus_lookup, roll_up_to_campus
from shelfscope.operators.rules import union_inputs
from shelfscope.operators.running import TOTAL, with_total_before
from shelfscope.plans import raw_materials as rm
from shelfscope.plans.finished_goods import KEY, forecast_rows, order_rows, stock_rows


def _exact(total: Column) -> Column:
    """A total in the type that leaves room for one more addition; nothing counts as 0."""
    return F.coalesce(total.cast(TOTAL), F.lit(0).cast(TOTAL))


def _net_balance() -> Column:
    """Sum of a key's stock lines; null without lines and where one is unreadable."""
    return F.when(F.sum("stock_line") == F.count("stock_qty"), F.sum("stock_qty"))


def open_order_fill(inventory_lines: DataFrame, open_order_lines: DataFrame) -> DataFrame:
    """What every open order line gets of its site's stock, earliest requested date first.

    A line gets what the lines before it leave, so its share follows from the
    running total of cases; no line waits for another to be computed.
    """
    lines = open_order_lines.dropDuplicates(["snapshot_date", "order_number", "line_number"])
    wanted = (
        order_rows(lines, ("order_number", "line_number", "requested_date"))
        .withColumn("cases", (F.col("customer_qty") + F.col("transfer_qty")).cast(TOTAL))
        .where("cases > 0").drop("order_line", "customer_qty", "transfer_qty")
    )
    order = [F.col("requested_date").asc_nulls_last(), F.col("order_number").asc(), F.col("line_number").asc()]
    queued = with_total_before(wanted, KEY, order, "cases")
    stock = stock_rows(inventory_lines).groupBy(*KEY).agg(_net_balance().alias("net")).where("net > 0").select(
        *[F.col(k).alias(f"stock_{k}") for k in KEY], F.col("net").cast(TOTAL).alias("net"))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"stock_{k}")) for k in KEY])
    left = F.greatest((_exact(F.col("net")) - F.col("before")).cast(TOTAL), F.lit(0).cast(TOTAL))
    return queued.join(stock, same, "left").withColumn("filled", F.least("cases", left)).select(
        "snapshot_date", "order_number", "line_number", "location", "item", "requested_date",
        as_double("cases").alias("cases"), as_double("filled").alias("filled_cases"),
        as_double(F.col("cases") - F.col("filled")).alias("short_cases"),
    )


def stock_gaps(inventory_lines: DataFrame, demand_forecast: DataFrame) -> DataFrame:
    """(key, gap): stock minus the forecast of twelve months, for keys with a site, an item and readable stock.

    A month whose forecast is negative needs nothing.
    """
    rows = union_inputs([stock_rows(inventory_lines), forecast_rows(demand_forecast)]).where("location IS NOT NULL AND item IS NOT NULL")
    months = [F.sum(F.when(F.col("month_bit") == 1 << i, F.col("forecast_qty"))) for i in range(HORIZON_MONTHS)]
    sums = rows.groupBy(*KEY).agg(
        F.max("stock_line").alias("stocked"), _net_balance().alias("net"), *[m.alias(f"month_{i}") for i, m in enumerate(months)])
    needed = reduce(
        lambda total, i: (total + F.greatest(_exact(F.col(f"month_{i}")), F.lit(0).cast(TOTAL))).cast(TOTAL),
        range(HORIZON_MONTHS), F.lit(0).cast(TOTAL))
    return sums.where("stocked IS NULL OR net IS NOT NULL").select(*KEY, (_exact(F.col("net")) - needed).cast(TOTAL).alias("gap"))


def stock_transfer_proposals(inventory_lines: DataFrame, demand_forecast: DataFrame) -> DataFrame:
    """Moves from sites with too much of an item to sites with too little, the largest gaps first.

    All surpluses of an item are laid end to end on one line, all shortages on another.
    Where a surplus and a shortage lie beside each other, so many cases move.  Every
    site starts a new stretch, so an item has fewer moves than sites and no pairs are tried
    out.  A group is one item of one week: at most one row per site.
    """
    gaps = stock_gaps(inventory_lines, demand_forecast).where("gap <> 0").select(
        *KEY, "gap", F.greatest("gap", F.lit(0).cast(TOTAL)).alias("over"), F.greatest((-F.col("gap")).cast(TOTAL), F.lit(0).cast(TOTAL)).alias("under"))
    item = Window.partitionBy("snapshot_date", "item")
    over_first = item.orderBy(F.col("gap").desc(), "location").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    under_first = item.orderBy("gap", "location").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = gaps.select(
        "snapshot_date", "item",
        F.when(F.col("gap") > 0, F.col("location")).alias("giver"), F.when(F.col("gap") < 0, F.col("location")).alias("taker"),
        F.when(F.col("gap") > 0, F.sum("over").over(over_first).cast(TOTAL) - F.col("over"))
        .otherwise(F.sum("under").over(under_first).cast(TOTAL) - F.col("under")).cast(TOTAL).alias("start"),
        F.least(F.sum("over").over(item), F.sum("under").over(item)).cast(TOTAL).alias("moved"),
    )
    along = item.orderBy("start", F.col("giver").asc_nulls_last(), "taker")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.select(
        "snapshot_date", "item",
        F.last("giver", ignorenulls=True).over(so_far).alias("from_location"),
        F.last("taker", ignorenulls=True).over(so_far).alias("to_location"),
        (F.least(F.lead("start").over(along), F.col("moved")) - F.col("start")).alias("cases"),
    ).where("cases > 0").withColumn("cases", as_double("cases"))


def component_purchase_needs(inventory_lines: DataFrame, label_onhand: DataFrame, component_demand: DataFrame, site_campus: DataFrame) -> DataFrame:
    """What each campus must buy of every raw material, month by month, once its stock is used up.

    Demand, stock and labels meet in one aggregation per campus and item; what has to be
    bought so far is the most by which demand to date has exceeded the stock.
    """
    campus, item = rm.component_keys(F.col("comp_ref"))
    months = [f"month_{i}" for i in range(1, len(rm.DEMAND_MONTHS) + 1)]
    demand = component_demand.select(
        "snapshot_date", campus.alias("campus"), item.alias("item"), *[quantity(m).alias(name) for m, name in zip(rm.DEMAND_MONTHS, months)]
    ).dropna(subset=months)
    labels = label_onhand.where(F.col("mpf") == rm.LABEL_CLASS).select(
        "snapshot_date", canonical_id("bp").alias("site"), canonical_id("item_number").alias("item"), quantity("on_hand").alias("label_qty"))
    labels = roll_up_to_campus(labels, "site", campus_lookup(site_campus)).select("snapshot_date", "campus", "item", "label_qty")
    sums = union_inputs([demand, rm.stock_rows(inventory_lines), labels]).groupBy(*rm.KEY).agg(
        _net_balance().alias("net"), F.sum("label_qty").alias("labels"), *[F.sum(m).alias(m) for m in months]
    ).where(f"{months[0]} IS NOT NULL")
    stocked = sums.select(*rm.KEY, (_exact(F.col("net")) + _exact(F.col("labels"))).cast(TOTAL).alias("stock"), *months)
    to_date, missing = F.lit(0).cast(TOTAL), []
    for month in months:
        to_date = (to_date + _exact(F.col(month))).cast(TOTAL)
        missing.append((to_date - F.col("stock")).cast(TOTAL))
    bought = [F.lit(0).cast(TOTAL)] + [F.greatest(F.lit(0).cast(TOTAL), *missing[:i]) for i in range(1, len(months) + 1)]
    purchases = F.array(*[
        F.struct(F.lit(i).cast("int").alias("month_no"), (bought[i] - bought[i - 1]).alias("purchase")) for i in range(1, len(months) + 1)])
    return stocked.select(*rm.KEY, F.inline(purchases)).where("purchase > 0").withColumn("purchase", as_double("purchase"))
