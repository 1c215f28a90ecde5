"""Review lists across weeks: changes, streaks, overlaps and summaries.

Both books' weekly lists are brought to one shape, (book, snapshot_date,
site, item, ref, reason), where the site is the location for finished goods
and the campus for raw materials.  A book's weeks are the snapshot dates of
its source tables in ascending order; a week in which no pair qualifies
still counts as a week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.quantity import quantity
from shelfscope.functions.text import FG_ITEM_SHAPE, RM_ITEM_SHAPE, canonical_id, has_shape, make_ref, trimmed
from shelfscope.operators.lookup import campus_lookup
from shelfscope.operators.rules import first_reason, positive, rule_set, union_inputs
from shelfscope.operators.weeks import book_calendar_rows, week_at, week_index
from shelfscope.plans import finished_goods as fg
from shelfscope.plans import raw_materials as rm
from shelfscope.sources.tables import Extracts

BOOK_KEY = ["book", "site", "item"]


def _book_inputs(x: Extracts) -> DataFrame:
    """Every rule input of both books, keyed by (book, snapshot_date, site, item).

    Sources shared by the books are scanned once: an inventory line goes to
    the book its sheet names, and an exception-report row to the book its
    item shape names (the two shapes cannot both match).
    """
    inv = x.inventory_lines.where(F.col("sheet").isin("FG", "RM"))
    is_fg = F.col("sheet") == "FG"
    stock = inv.select(
        F.when(is_fg, F.lit("FG")).otherwise(F.lit("RM")).alias("book"), "snapshot_date",
        F.when(is_fg, canonical_id("location")).otherwise(canonical_id("campus_no")).alias("site"),
        F.when(is_fg, trimmed("item")).otherwise(canonical_id("item")).alias("item"),
        F.lit(1).alias("stock_line"), quantity("current_inventory_balance").alias("stock_qty"),
    )
    lookup = campus_lookup(x.site_campus)
    fg_shape = has_shape("item_number", FG_ITEM_SHAPE)
    rm_listed = F.col("mpf_or_line").isin(*rm.RM_CLASSES) & has_shape("item_number", RM_ITEM_SHAPE)
    listed = x.exception_report.where(fg_shape | rm_listed).select(
        "snapshot_date",
        F.when(fg_shape, F.lit("FG")).otherwise(F.lit("RM")).alias("book"),
        canonical_id("b_p").alias("_site"),
        F.when(fg_shape, trimmed("item_number")).otherwise(canonical_id("item_number")).alias("item"),
    )
    listed = listed.join(lookup, (listed["_site"] == lookup["site"]) & (listed["book"] == "RM"), "left").select(
        "book", "snapshot_date",
        F.when(F.col("book") == "FG", F.col("_site")).otherwise(F.col("campus")).alias("site"),
        "item", F.lit(1).alias("listed"),
    )

    def to_fg(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("location", "site").withColumn("book", F.lit("FG"))

    def to_rm(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("campus", "site").withColumn("book", F.lit("RM"))

    return union_inputs([
        stock,
        to_fg(fg.order_rows(x.open_order_lines)),
        to_fg(fg.forecast_rows(x.demand_forecast)),
        to_rm(rm.label_rows(x.label_onhand, lookup)),
        to_rm(rm.demand_rows(x.component_demand)),
        listed,
    ])


def book_measures(x: Extracts) -> DataFrame:
    """Both books' rule flags from one grouped aggregation on (book, snapshot_date, site, item).

    Columns: the key, each rule's flag (FG: on_hand, open_orders, forecast,
    active; RM: stock, dependent_demand, active), `reason` (the first rule
    of the book's order that yields the pair) and `rules` (all of them,
    joined with '+'); only pairs some rule yields are kept.
    """
    rows = _book_inputs(x)
    stock_lines = F.sum("stock_line")
    m = rows.groupBy("book", "snapshot_date", "site", "item").agg(
        F.when(stock_lines == F.count("stock_qty"), F.sum("stock_qty")).alias("_net"),
        F.sum(F.col("customer_qty") + F.col("transfer_qty")).alias("_orders"),
        F.sum("forecast_qty").alias("_forecast"),
        F.sum("label_line").alias("_labels"),
        F.sum("demand_hit").alias("_demand_hits"),
        F.sum("listed").alias("_listed"),
    )
    on_hand = positive(F.col("_net"))
    active = F.coalesce(F.col("_listed") > 0, F.lit(False))
    fg_flags = [("on_hand", on_hand), ("open_orders", positive(F.col("_orders"))),
                ("forecast", positive(F.col("_forecast"))), ("active", active)]
    rm_flags = [("stock", on_hand | F.coalesce(F.col("_labels") > 0, F.lit(False))),
                ("dependent_demand", F.coalesce(F.col("_demand_hits") > 0, F.lit(False))), ("active", active)]
    is_fg = F.col("book") == "FG"
    reason = F.when(is_fg, first_reason(fg_flags)).otherwise(first_reason(rm_flags))
    rules = F.when(is_fg, rule_set(fg_flags)).otherwise(rule_set(rm_flags))
    return m.select("book", "snapshot_date", "site", "item", reason.alias("reason"), rules.alias("rules")).where(
        F.col("reason").isNotNull()
    )


def book_scopes(x: Extracts) -> DataFrame:
    """Both weekly review lists as (book, snapshot_date, site, item, ref, reason)."""
    return book_measures(x).select(
        "book", "snapshot_date", "site", "item", make_ref("site", "item").alias("ref"), "reason"
    )


def book_calendar(x: Extracts) -> DataFrame:
    """(book, weeks): each book's sorted snapshot dates, over the dates of its sources."""
    fg_sources = [x.inventory_lines, x.open_order_lines, x.demand_forecast, x.exception_report]
    rm_sources = [x.inventory_lines, x.label_onhand, x.component_demand, x.exception_report]
    dated = [s.select(F.lit("FG").alias("book"), "snapshot_date") for s in fg_sources]
    dated += [s.select(F.lit("RM").alias("book"), "snapshot_date") for s in rm_sources]
    return book_calendar_rows(dated)


def scope_reason_summary(scopes: DataFrame) -> DataFrame:
    """Pairs per book, week, site and reason."""
    return scopes.groupBy("book", "snapshot_date", "site", "reason").agg(
        F.count(F.lit(1)).alias("pairs")
    )


def scope_rule_overlap(x: Extracts) -> DataFrame:
    """Pairs per book, week and combination of rules that yield them."""
    return book_measures(x).groupBy("book", "snapshot_date", "rules").agg(F.count(F.lit(1)).alias("pairs"))


def _indexed(scopes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Scope rows with their week's position in the book calendar (a broadcast of one row per book)."""
    joined = scopes.join(calendar, "book")
    index = week_index(F.col("snapshot_date"))
    return joined.select(
        "book", "site", "item", "reason", index.alias("week_index"), "snapshot_date",
        week_at(index + 1).alias("next_week"),
    ).where(F.col("week_index") >= 0)


def scope_week_changes(scopes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Pairs that entered ('added') or left ('removed') a list between consecutive weeks.

    Each in-scope row is emitted twice from one pass (an explode): as present
    in its own week and as 'previous' in the following week.  One grouped
    aggregation then sees both weeks of a pair side by side, with no
    self-join and no second evaluation of the lists.
    """
    rows = _indexed(scopes, calendar)
    roles = F.explode(F.array(
        F.struct(F.col("snapshot_date").alias("day"), F.col("reason").alias("cur_reason"),
                 F.lit(None).cast("string").alias("prev_reason"), F.lit(1).alias("cur"), F.lit(0).alias("prev")),
        F.struct(F.col("next_week").alias("day"), F.lit(None).cast("string").alias("cur_reason"),
                 F.col("reason").alias("prev_reason"), F.lit(0).alias("cur"), F.lit(1).alias("prev")),
    )).alias("r")
    both = rows.select(*BOOK_KEY, F.col("week_index").alias("_first"), roles).where(F.col("r.day").isNotNull())
    both = both.groupBy(*BOOK_KEY, F.col("r.day").alias("snapshot_date")).agg(
        F.max("r.cur").alias("cur"), F.max("r.prev").alias("prev"),
        F.max("r.cur_reason").alias("cur_reason"), F.max("r.prev_reason").alias("prev_reason"),
        F.min("_first").alias("_first"),
    )
    change = (
        F.when((F.col("cur") == 1) & (F.col("prev") == 0), F.lit("added"))
        .when((F.col("prev") == 1) & (F.col("cur") == 0), F.lit("removed"))
    )
    return both.select(
        "book", "snapshot_date", "site", "item", change.alias("change"),
        F.when(F.col("cur") == 1, F.col("cur_reason")).otherwise(F.col("prev_reason")).alias("reason"),
        "_first",
    ).where(F.col("change").isNotNull() & ~((F.col("_first") == 0) & (F.col("prev") == 0))).drop("_first")


def scope_streaks(scopes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Maximal runs of consecutive weeks a pair stays on its list.

    Gaps and islands: within a pair, week_index minus the pair's running row
    number is constant along a run.  The window is partitioned by pair, so a
    partition holds at most one row per week.
    """
    rows = _indexed(scopes, calendar)
    order = Window.partitionBy(*BOOK_KEY).orderBy("week_index")
    runs = rows.withColumn("_run", F.col("week_index") - F.row_number().over(order))
    return runs.groupBy(*BOOK_KEY, "_run").agg(
        F.min("snapshot_date").alias("streak_start"),
        F.max("snapshot_date").alias("streak_end"),
        F.count(F.lit(1)).cast("int").alias("weeks"),
    ).drop("_run")


def merge_history(history: DataFrame | None, week_rows: DataFrame, weeks: DataFrame | None = None) -> DataFrame:
    """Merge weekly list rows into the membership history (pure function).

    History rows: (book, site, item, weeks array<struct<week, reason>>), one entry
    per week a pair was in scope.  The merged weeks, (book, week) in `weeks` or by
    default those of `week_rows`, replace what the history held of them, so a
    corrected week leaves no old pairs or reasons, the order of merging does not
    matter, and merging a week again changes nothing.
    """
    entry = F.struct(F.col("snapshot_date").alias("week"), F.col("reason").alias("reason"))
    rows = week_rows.select(*BOOK_KEY, F.array(entry).alias("weeks"))
    if history is not None:
        if weeks is None:
            weeks = week_rows.select("book", F.col("snapshot_date").alias("week"))
        replaced = weeks.groupBy("book").agg(F.collect_set("week").alias("_replaced"))
        kept = F.filter("weeks", lambda w: ~F.coalesce(F.array_contains("_replaced", w["week"]), F.lit(False)))
        rows = history.join(F.broadcast(replaced), "book", "left").select(*BOOK_KEY, kept.alias("weeks")).where(
            F.size("weeks") > 0).unionByName(rows)
    return rows.groupBy(*BOOK_KEY).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("weeks")))).alias("weeks"))


def merge_calendar(calendar: DataFrame | None, weeks: DataFrame) -> DataFrame:
    """Merge (book, week) rows into the calendar of merged weeks (one row per book and week)."""
    rows = weeks.select("book", "week") if calendar is None else calendar.select("book", "week").unionByName(
        weeks.select("book", "week"))
    return rows.where(F.col("week").isNotNull()).distinct()


def history_view(history: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Published form of the history: first/last week, weeks in scope, latest flag, last reason.

    `in_latest` compares with the book's latest merged week from `calendar`
    (weeks in which the book had no pairs included); without a calendar, the
    latest week any pair was in scope stands in.
    """
    if calendar is None:
        latest = history.groupBy("book").agg(F.max(F.array_max("weeks")["week"]).alias("_latest"))
    else:
        latest = calendar.groupBy("book").agg(F.max("week").alias("_latest"))
    joined = history.join(F.broadcast(latest), "book", "left")
    return joined.select(
        "book", "site", "item", make_ref("site", "item").alias("ref"),
        F.array_min("weeks")["week"].alias("first_in_scope"),
        F.array_max("weeks")["week"].alias("last_in_scope"),
        F.size("weeks").cast("int").alias("weeks_in_scope"),
        F.coalesce(F.array_max("weeks")["week"] == F.col("_latest"), F.lit(False)).alias("in_latest"),
        F.array_max("weeks")["reason"].alias("last_reason"),
    )
