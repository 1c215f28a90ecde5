"""Extract-quality checks and stock diagnostics.

These jobs measure the weekly extracts themselves: unreadable quantity cells,
exact repeated rows, lines that arrived after their snapshot day, item numbers
of no known shape, negative net balances, and stock split by lot status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.quantity import as_double, is_readable, quantity
from shelfscope.functions.text import FG_ITEM_SHAPE, RM_ITEM_SHAPE, canonical_id, has_shape, trimmed
from shelfscope.operators.rules import union_inputs
from shelfscope.plans import finished_goods as fg
from shelfscope.plans import raw_materials as rm

# Quantity columns audited, per table.
AUDITED_COLUMNS = {
    "inventory_lines": ("current_inventory_balance",),
    "open_order_lines": ("oo_cases", "b_t_open_order_cases"),
    "demand_forecast": ("adjusted_forecast_cases",),
    "label_onhand": ("on_hand",),
}


def quantity_text_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Blank and unreadable quantity cells per table, column and snapshot.

    One scan per table computes every audited column's counts; the per-column
    results are then unpivoted.
    """
    parts = []
    for name, columns in AUDITED_COLUMNS.items():
        df = tables[name]
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in columns:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
            aggs.append(F.count_if(F.col(c).isNotNull() & ~is_readable(c)).alias(f"{c}__unreadable"))
        grouped = df.groupBy("snapshot_date").agg(*aggs)
        for c in columns:
            parts.append(grouped.select(
                F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "snapshot_date", "rows",
                F.col(f"{c}__nulls").alias("nulls"), F.col(f"{c}__unreadable").alias("unreadable"),
            ))
    return union_inputs(parts)


# Tables measured for repeated rows, with the column naming their week.
WEEK_COLUMNS = {
    "inventory_lines": "snapshot_date",
    "open_order_lines": "snapshot_date",
    "demand_forecast": "snapshot_date",
    "exception_report": "snapshot_date",
    "label_onhand": "snapshot_date",
    "component_demand": "snapshot_date",
    "fg_health_report": "report_date",
    "rm_health_report": "report_date",
}


def duplicate_extract_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and extra copies per table and week.

    Copies of a row are counted by grouping on every column (exact, nulls
    equal); copies collapse in the map-side partial aggregate, so even a row
    repeated millions of times costs one entry per task.
    """
    parts = []
    for name, week in WEEK_COLUMNS.items():
        df = tables[name]
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(copies.groupBy(F.col(week).alias("snapshot_date")).agg(
            F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        ).select(
            F.lit(name).alias("table_name"), "snapshot_date", "rows", "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"),
        ))
    return union_inputs(parts)


def day_start_utc(date_col: Column, days_after: int) -> Column:
    """00:00 UTC of the day `days_after` days after the date, as a timestamp."""
    return F.timestamp_seconds((F.unix_date(date_col) + days_after).cast("long") * 86400)


def late_arriving_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows loaded on or after 00:00 UTC of the day after their snapshot, per table and week."""
    parts = []
    for name in ("inventory_lines", "open_order_lines", "demand_forecast", "label_onhand"):
        df = tables[name]
        late = F.col("loaded_at") >= day_start_utc(F.col("snapshot_date"), 1)
        parts.append(df.groupBy("snapshot_date").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
            F.max("loaded_at").alias("last_loaded_at"),
        ).select(F.lit(name).alias("table_name"), "snapshot_date", "rows", "late_rows", "last_loaded_at"))
    return union_inputs(parts)


def fg_item_shape_exceptions(exception_report: DataFrame) -> DataFrame:
    """Exception-report item numbers that fit neither item shape, for cleanup."""
    odd = ~has_shape("item_number", FG_ITEM_SHAPE) & ~has_shape("item_number", RM_ITEM_SHAPE)
    return exception_report.where(odd).groupBy(
        "snapshot_date", canonical_id("b_p").alias("location"), trimmed("item_number").alias("item_number")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("mpf_or_line")).alias("classes"),
    )


def negative_net_stock(inventory_lines: DataFrame) -> DataFrame:
    """Keys of both books whose net balance is negative in a week."""
    fgm = fg.fg_net_stock(inventory_lines).where(F.col("net_balance") < 0).select(
        F.lit("FG").alias("book"), "snapshot_date", F.col("location").alias("site"), "item", "net_balance", "lines"
    )
    rmm = rm.rm_net_stock(inventory_lines).where(F.col("net_balance") < 0).select(
        F.lit("RM").alias("book"), "snapshot_date", F.col("campus").alias("site"), "item", "net_balance", "lines"
    )
    return fgm.unionByName(rmm)


def book_site_item(sheet: Column) -> tuple[Column, Column]:
    """Site and item of an inventory line as the stock diagnostics key them.

    FG: location and item trimmed.  RM: campus_no and item by the id rule.
    """
    site = F.when(sheet == "RM", canonical_id("campus_no")).otherwise(trimmed("location"))
    item = F.when(sheet == "RM", canonical_id("item")).otherwise(trimmed("item"))
    return site, item


def held_stock_by_status(inventory_lines: DataFrame) -> DataFrame:
    """On-hand balance per sheet, week, site, item and lot status."""
    site, item = book_site_item(F.col("sheet"))
    return inventory_lines.groupBy(
        "sheet", "snapshot_date", site.alias("site"), item.alias("item"), "lot_status_code"
    ).agg(
        as_double(F.sum(quantity("current_inventory_balance"))).alias("balance"),
        F.count(F.lit(1)).alias("lines"),
    )
