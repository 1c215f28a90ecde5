"""Finished-goods review rules, keyed by snapshot, site and item.

Four rules put a site and item on the weekly finished-goods review list:

* on_hand     - net on-hand balance of the inventory lines is positive; one
                unreadable balance voids the total (a blank spreadsheet cell
                makes a blank sum),
* open_orders - open customer-order plus branch-transfer cases are positive;
                blank cells count as 0,
* forecast    - adjusted forecast over the twelve months starting with the
                snapshot month is positive; blank cells count as 0,
* active      - the exception report lists the pair with a digits-then-letters
                finished-goods item number.

No rule excludes another.  Each source is projected to the shared key and a few
measure columns; the projected rows of all sources are unioned and reduced by
one grouped aggregation, so a list built from all four sources costs one
shuffle on (snapshot_date, location, item), with map-side pre-aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.months import HORIZON_MONTHS, horizon_first, horizon_last, month_id
from shelfscope.functions.quantity import QUANTITY_TYPE, as_double, quantity, quantity_or_zero
from shelfscope.functions.text import FG_ITEM_SHAPE, canonical_id, has_shape, make_ref, strip_hyphens, trimmed
from shelfscope.operators.rules import first_reason, positive, union_inputs

KEY = ["snapshot_date", "location", "item"]
RULES = ("on_hand", "open_orders", "forecast", "active")


# ---------------------------------------------------------------- projections

def stock_rows(inventory_lines: DataFrame) -> DataFrame:
    """FG inventory lines as (key, stock_line=1, stock_qty)."""
    return inventory_lines.where(F.col("sheet") == "FG").select(
        "snapshot_date",
        canonical_id("location").alias("location"),
        trimmed("item").alias("item"),
        F.lit(1).alias("stock_line"),
        quantity("current_inventory_balance").alias("stock_qty"),
    )


def order_rows(open_order_lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Open-order lines of every order type as (key, order_line=1, customer, transfer, *extra)."""
    return open_order_lines.select(
        "snapshot_date",
        canonical_id("location").alias("location"),
        strip_hyphens("product_label_sku").alias("item"),
        F.lit(1).alias("order_line"),
        quantity_or_zero("oo_cases").alias("customer_qty"),
        quantity_or_zero("b_t_open_order_cases").alias("transfer_qty"),
        *extra,
    )


def horizon_offset(month: Column, snapshot: Column) -> Column:
    """Months from the snapshot month to the forecast month (0 = the snapshot month)."""
    forecast_months = F.floor(month / 100) * 12 + (month % 100)
    snapshot_months = F.year(snapshot) * 12 + F.month(snapshot)
    return (forecast_months - snapshot_months).cast("int")


def forecast_rows(demand_forecast: DataFrame, months: int = HORIZON_MONTHS,
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """Forecast rows inside the horizon as (key, forecast_qty, month bit, *extra)."""
    m = month_id("forecast_month_year_id")
    offset = horizon_offset(m, F.col("snapshot_date"))
    return (
        demand_forecast.select(
            "snapshot_date",
            canonical_id("location_no").alias("location"),
            strip_hyphens("product_label_sku_code").alias("item"),
            offset.alias("_offset"),
            quantity_or_zero("adjusted_forecast_cases").alias("forecast_qty"),
            *extra,
        )
        .where(F.col("_offset").between(0, months - 1))
        .select(*KEY, "forecast_qty", F.expr("shiftleft(1, _offset)").alias("month_bit"), *extra)
    )


def listed_rows(exception_report: DataFrame) -> DataFrame:
    """Exception-report rows with a finished-goods item shape as (key, listed=1)."""
    return exception_report.where(has_shape("item_number", FG_ITEM_SHAPE)).select(
        "snapshot_date",
        canonical_id("b_p").alias("location"),
        trimmed("item_number").alias("item"),
        F.lit(1).alias("listed"),
    )


# ------------------------------------------------------------------ measures

def rule_measures(
    inventory_lines: DataFrame | None = None,
    open_order_lines: DataFrame | None = None,
    demand_forecast: DataFrame | None = None,
    exception_report: DataFrame | None = None,
) -> DataFrame:
    """Per key: every rule's measure and flag, from whichever sources are given.

    Columns: key, stock_lines, stock_null_lines, net_balance (exact, null when a
    line is unreadable), customer_cases, transfer_cases, order_lines,
    forecast_cases, forecast_months, listed_rows, and the boolean flags
    on_hand, open_orders, forecast, active.
    """
    inputs = []
    if inventory_lines is not None:
        inputs.append(stock_rows(inventory_lines))
    if open_order_lines is not None:
        inputs.append(order_rows(open_order_lines))
    if demand_forecast is not None:
        inputs.append(forecast_rows(demand_forecast))
    if exception_report is not None:
        inputs.append(listed_rows(exception_report))
    rows = union_inputs(inputs)
    for name, dtype in (("stock_line", "int"), ("stock_qty", QUANTITY_TYPE), ("order_line", "int"),
                        ("customer_qty", QUANTITY_TYPE), ("transfer_qty", QUANTITY_TYPE),
                        ("forecast_qty", QUANTITY_TYPE), ("month_bit", "int"), ("listed", "int")):
        if name not in rows.columns:
            rows = rows.withColumn(name, F.lit(None).cast(dtype))

    stock_lines = F.sum("stock_line")
    stock_readable = F.count("stock_qty")
    measures = rows.groupBy(*KEY).agg(
        F.coalesce(stock_lines, F.lit(0)).cast("long").alias("stock_lines"),
        F.coalesce(stock_lines - stock_readable, F.lit(0)).cast("long").alias("stock_null_lines"),
        F.when(stock_lines == stock_readable, F.sum("stock_qty")).alias("_net"),
        F.sum("stock_qty").alias("_net_readable"),
        F.sum("customer_qty").alias("_customer"),
        F.sum("transfer_qty").alias("_transfer"),
        F.sum(F.col("customer_qty") + F.col("transfer_qty")).alias("_orders"),
        F.coalesce(F.sum("order_line"), F.lit(0)).cast("long").alias("order_lines"),
        F.sum("forecast_qty").alias("_forecast"),
        F.bit_count(F.bit_or("month_bit")).cast("int").alias("forecast_months"),
        F.coalesce(F.sum("listed"), F.lit(0)).cast("long").alias("listed_rows"),
    )
    return measures.select(
        *KEY,
        "stock_lines",
        "stock_null_lines",
        as_double("_net").alias("net_balance"),
        as_double("_net_readable").alias("net_readable_balance"),
        as_double("_customer").alias("customer_cases"),
        as_double("_transfer").alias("transfer_cases"),
        "order_lines",
        as_double("_forecast").alias("forecast_cases"),
        "forecast_months",
        "listed_rows",
        (positive(F.col("_net")) & (F.col("stock_lines") > 0)).alias("on_hand"),
        positive(F.col("_orders")).alias("open_orders"),
        positive(F.col("_forecast")).alias("forecast"),
        (F.col("listed_rows") > 0).alias("active"),
        positive(F.col("_net_readable")).alias("on_hand_skip_nulls"),
    )


def _flags() -> list[tuple[str, Column]]:
    return [(name, F.col(name)) for name in RULES]


def _pairs(measures: DataFrame, flag: str) -> DataFrame:
    return measures.where(F.col(flag)).select(*KEY, make_ref("location", "item").alias("ref"))


# --------------------------------------------------------------- single rules

def fg_on_hand(inventory_lines: DataFrame) -> DataFrame:
    """Pairs whose exact net on-hand balance is positive; an unreadable line voids the total."""
    return _pairs(rule_measures(inventory_lines=inventory_lines), "on_hand")


def fg_on_hand_skip_nulls(inventory_lines: DataFrame) -> DataFrame:
    """As fg_on_hand, but unreadable balances are left out of the sum."""
    return _pairs(rule_measures(inventory_lines=inventory_lines), "on_hand_skip_nulls")


def fg_net_stock(inventory_lines: DataFrame) -> DataFrame:
    """Net balance, line count and unreadable-line count per FG key."""
    return rule_measures(inventory_lines=inventory_lines).select(
        *KEY, "net_balance", F.col("stock_lines").alias("lines"),
        F.col("stock_null_lines").alias("null_lines"),
    )


def fg_open_orders(open_order_lines: DataFrame) -> DataFrame:
    """Pairs with positive open customer-order plus transfer cases."""
    return _pairs(rule_measures(open_order_lines=open_order_lines), "open_orders")


def fg_open_order_cases(open_order_lines: DataFrame) -> DataFrame:
    """Customer and transfer cases and line count per FG key."""
    return rule_measures(open_order_lines=open_order_lines).select(
        *KEY, "customer_cases", "transfer_cases", F.col("order_lines").alias("lines"),
    )


def fg_forecast(demand_forecast: DataFrame) -> DataFrame:
    """Pairs with positive forecast over the twelve-month horizon."""
    return _pairs(rule_measures(demand_forecast=demand_forecast), "forecast")


def fg_forecast_12m(demand_forecast: DataFrame) -> DataFrame:
    """Horizon forecast cases and the number of distinct horizon months per FG key."""
    return rule_measures(demand_forecast=demand_forecast).select(
        *KEY, "forecast_cases", F.col("forecast_months").alias("months"),
    )


def fg_active(exception_report: DataFrame) -> DataFrame:
    """Pairs the exception report lists with a digits-then-letters item number."""
    return listed_rows(exception_report).select(*KEY).distinct().select(
        *KEY, make_ref("location", "item").alias("ref")
    )


# ---------------------------------------------------------------- review list

def fg_review_scope(
    inventory_lines: DataFrame,
    open_order_lines: DataFrame,
    demand_forecast: DataFrame,
    exception_report: DataFrame,
) -> DataFrame:
    """The weekly FG review list with the first rule that puts each pair on it."""
    measures = rule_measures(inventory_lines, open_order_lines, demand_forecast, exception_report)
    return fg_scope_from_measures(measures)


def fg_scope_from_measures(measures: DataFrame) -> DataFrame:
    flags = _flags()
    scoped = measures.where(F.col("on_hand") | F.col("open_orders") | F.col("forecast") | F.col("active"))
    return scoped.select(
        *KEY, make_ref("location", "item").alias("ref"), first_reason(flags).alias("reason")
    )


def forecast_month_window(demand_forecast: DataFrame, months: int = HORIZON_MONTHS) -> DataFrame:
    """Horizon bounds per snapshot and the number of forecast rows inside them."""
    offset = horizon_offset(month_id("forecast_month_year_id"), F.col("snapshot_date"))
    return demand_forecast.groupBy("snapshot_date").agg(
        F.count_if(F.coalesce(offset.between(0, months - 1), F.lit(False))).alias("rows_in_window")
    ).select(
        "snapshot_date",
        horizon_first(F.col("snapshot_date")).cast("int").alias("first_month"),
        horizon_last(F.col("snapshot_date"), months).cast("int").alias("last_month"),
        "rows_in_window",
    )
