"""Review lists from the older weekly inventory-health reports and item masters.

The health reports are pre-aggregated: one row per site and item with stock
buckets, 28-day orders, 12-month forecast and 6-month dependent demand.  A
row qualifies on its own, without summing:

* finished goods: stock (usable + quality hold + soft hold) above 0; or stock
  exactly 0 and a 28-day order column above 0; or stock exactly 0, either
  order column exactly 0 and a 12-month forecast column above 0,
* raw materials: stock above 0; or stock exactly 0 and 6-month dependent
  demand above 0.

Numbers are compared as numbers (the text '0.0' is zero) and a comparison
with a blank cell is false.  The item masters add every key with an ACTIVE
status.  Report and master keys are compared after trimming and turning '-'
into '_'; a null key equals a null key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.quantity import as_double, quantity
from shelfscope.functions.text import dashes_to_underscores, split_piece, trimmed
from shelfscope.operators.repeat import repeat_rows
from shelfscope.operators.weeks import calendar_row, every_week, weeks_without

ACTIVE = "ACTIVE"
FG_COLUMNS = ["report_date", "ref", "loc", "campus", "item_2", "base"]
RM_COLUMNS = ["report_date", "ref", "loc", "item_2"]


def _stock() -> Column:
    return quantity("usable") + quantity("quality_hold") + quantity("soft_hold")


# ------------------------------------------------------------ finished goods

def fg_health_rows(fg_health_report: DataFrame) -> DataFrame:
    """Report rows with the key normalised and each rule evaluated per row."""
    stock = _stock()
    cust, mfg = quantity("cust_ord_in_next_28_days"), quantity("mfg_cust_ord_in_next_28_days")
    fc, mfc = quantity("total_forecast_next_12_months"), quantity("total_mfg_forecast_next_12_months")
    on_hand = F.coalesce(stock > 0, F.lit(False))
    orders = F.coalesce((stock == 0) & ((cust > 0) | (mfg > 0)), F.lit(False))
    forecast = F.coalesce((stock == 0) & ((cust == 0) | (mfg == 0)) & ((fc > 0) | (mfc > 0)), F.lit(False))
    return fg_health_report.select(
        "report_date",
        dashes_to_underscores("ref").alias("ref"),
        "loc", "campus", "item_2", "base",
        on_hand.alias("on_hand"),
        orders.alias("open_orders"),
        forecast.alias("forecast"),
    )


def fg_health_on_hand(fg_health_report: DataFrame) -> DataFrame:
    return fg_health_rows(fg_health_report).where("on_hand").select(*FG_COLUMNS).distinct()


def fg_health_open_orders(fg_health_report: DataFrame) -> DataFrame:
    return fg_health_rows(fg_health_report).where("open_orders").select(*FG_COLUMNS).distinct()


def fg_health_forecast(fg_health_report: DataFrame) -> DataFrame:
    return fg_health_rows(fg_health_report).where("forecast").select(*FG_COLUMNS).distinct()


# ------------------------------------------------------------- raw materials

def rm_health_rows(rm_health_report: DataFrame) -> DataFrame:
    stock = _stock()
    demand = quantity("total_dep_demand_next_6_months")
    key = trimmed("loc_sku")
    return rm_health_report.select(
        "report_date",
        dashes_to_underscores("loc_sku").alias("ref"),
        split_piece(key, 0).alias("loc"),
        split_piece(key, 1).alias("item_2"),
        F.coalesce(stock > 0, F.lit(False)).alias("on_hand"),
        F.coalesce((stock == 0) & (demand > 0), F.lit(False)).alias("dependent_demand"),
    )


def rm_health_on_hand(rm_health_report: DataFrame) -> DataFrame:
    return rm_health_rows(rm_health_report).where("on_hand").select(*RM_COLUMNS).distinct()


def rm_health_dependent_demand(rm_health_report: DataFrame) -> DataFrame:
    return rm_health_rows(rm_health_report).where("dependent_demand").select(*RM_COLUMNS).distinct()


# ------------------------------------------------------ master reconciliation

def _report_keys(report: DataFrame, key_col: str) -> DataFrame:
    return report.select(F.col("report_date").alias("week"), dashes_to_underscores(key_col).alias("key"))


def _active_master_counts(master: DataFrame, key_col: str, status_col: str) -> DataFrame:
    return (
        master.where(F.col(status_col) == ACTIVE)
        .groupBy(dashes_to_underscores(key_col).alias("key"))
        .agg(F.count(F.lit(1)).alias("master_rows"))
    )


def master_active(report: DataFrame, report_key: str, master: DataFrame, master_key: str,
                  status_col: str) -> DataFrame:
    """Report keys ACTIVE in the master plus ACTIVE master keys missing from the report.

    Per report week: one row per (report row, equal-keyed ACTIVE master row)
    pair, carrying the report key; plus one row per ACTIVE master row whose
    key is absent from that week's report.  Both sides are counted per key
    before joining, and the copies are generated in bounded chunks.
    """
    keys = _report_keys(report, report_key)
    report_counts = keys.groupBy("week", "key").agg(F.count(F.lit(1)).alias("report_rows"))
    masters = _active_master_counts(master, master_key, status_col)
    matched = report_counts.join(
        masters, report_counts["key"].eqNullSafe(masters["key"]), "inner"
    ).select(
        report_counts["week"], report_counts["key"],
        (F.col("report_rows") * F.col("master_rows")).alias("copies"),
    )
    calendar = calendar_row([report], "report_date")
    missing = weeks_without(masters, "key", keys, "week", calendar).select(
        "week", "key", F.col("master_rows").alias("copies")
    )
    both = matched.unionByName(missing)
    return repeat_rows(both, "copies").select(F.col("week").alias("report_date"), F.col("key").alias("ref"))


def master_active_missing(report: DataFrame, report_key: str, master: DataFrame, master_key: str,
                          status_col: str) -> DataFrame:
    """Distinct ACTIVE master keys absent from each week's report, with their ACTIVE row count."""
    keys = _report_keys(report, report_key)
    masters = _active_master_counts(master, master_key, status_col)
    calendar = calendar_row([report], "report_date")
    return weeks_without(masters, "key", keys, "week", calendar).select(
        F.col("week").alias("report_date"), F.col("key").alias("ref"), "master_rows"
    )


def _active_keys_every_week(report: DataFrame, master: DataFrame, master_key: str, status_col: str) -> DataFrame:
    masters = _active_master_counts(master, master_key, status_col).select("key")
    calendar = calendar_row([report], "report_date")
    return every_week(masters, calendar).select(F.col("week").alias("report_date"), F.col("key").alias("ref"))


def fg_master_active(fg_health_report: DataFrame, fg_item_status: DataFrame) -> DataFrame:
    return master_active(fg_health_report, "ref", fg_item_status, "ship_ref", "from_jde")


def rm_master_active(rm_health_report: DataFrame, rm_item_status: DataFrame) -> DataFrame:
    return master_active(rm_health_report, "loc_sku", rm_item_status, "loc_sku", "product_status")


def fg_health_scope(fg_health_report: DataFrame, fg_item_status: DataFrame) -> DataFrame:
    """Per report week: refs with stock, orders or forecast, plus every ACTIVE master key.

    As a set the reconciliation part equals the master's ACTIVE keys in every
    week, so the list reads the master directly instead of expanding pairs.
    """
    rows = fg_health_rows(fg_health_report)
    ruled = rows.where(F.col("on_hand") | F.col("open_orders") | F.col("forecast")).select("report_date", "ref")
    active = _active_keys_every_week(fg_health_report, fg_item_status, "ship_ref", "from_jde")
    return ruled.unionByName(active).distinct()


def rm_health_scope(rm_health_report: DataFrame, rm_item_status: DataFrame) -> DataFrame:
    rows = rm_health_rows(rm_health_report)
    ruled = rows.where(F.col("on_hand") | F.col("dependent_demand")).select("report_date", "ref")
    active = _active_keys_every_week(rm_health_report, rm_item_status, "loc_sku", "product_status")
    return ruled.unionByName(active).distinct()


def master_active_missing_from_report(fg_health_report, fg_item_status, rm_health_report, rm_item_status) -> DataFrame:
    fg = master_active_missing(fg_health_report, "ref", fg_item_status, "ship_ref", "from_jde")
    rm = master_active_missing(rm_health_report, "loc_sku", rm_item_status, "loc_sku", "product_status")
    return fg.select(F.lit("FG").alias("book"), "*").unionByName(rm.select(F.lit("RM").alias("book"), "*"))


def report_master_status_lookup(fg_health_report: DataFrame, fg_item_status: DataFrame) -> DataFrame:
    """Every report row with the master status of its key; unmatched rows keep a null status.

    Row count is the sum over report rows of max(1, matching master rows).
    """
    keys = _report_keys(fg_health_report, "ref")
    report_counts = keys.groupBy("week", "key").agg(F.count(F.lit(1)).alias("report_rows"))
    statuses = fg_item_status.groupBy(
        dashes_to_underscores("ship_ref").alias("mkey"), F.col("from_jde")
    ).agg(F.count(F.lit(1)).alias("master_rows"))
    joined = report_counts.join(statuses, report_counts["key"].eqNullSafe(statuses["mkey"]), "left")
    copies = F.col("report_rows") * F.coalesce(F.col("master_rows"), F.lit(1))
    out = joined.select("week", "key", "from_jde", copies.alias("copies"))
    return repeat_rows(out, "copies").select(
        F.col("week").alias("report_date"), F.col("key").alias("ref"), "from_jde"
    )


def master_status_conflicts(fg_item_status: DataFrame, rm_item_status: DataFrame) -> DataFrame:
    """Master keys listed more than once, with their distinct statuses, for both books."""
    def book(master: DataFrame, name: str, key_col: str, status_col: str) -> DataFrame:
        grouped = master.groupBy(trimmed(key_col).alias("ref")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_set(status_col)).alias("statuses"),
        )
        return grouped.where(F.col("rows") > 1).select(
            F.lit(name).alias("book"), "ref", "rows", "statuses",
            F.array_contains("statuses", ACTIVE).alias("active"),
        )

    return book(fg_item_status, "FG", "ship_ref", "from_jde").unionByName(
        book(rm_item_status, "RM", "loc_sku", "product_status")
    )


def health_bucket_totals(fg_health_report: DataFrame) -> DataFrame:
    """Usable, quality-hold and soft-hold totals per campus and report week."""
    stock = _stock()
    return fg_health_report.groupBy("report_date", trimmed("campus").alias("campus")).agg(
        as_double(F.sum(quantity("usable"))).alias("usable"),
        as_double(F.sum(quantity("quality_hold"))).alias("quality_hold"),
        as_double(F.sum(quantity("soft_hold"))).alias("soft_hold"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(stock > 0, F.lit(False))).alias("stocked_rows"),
    )
