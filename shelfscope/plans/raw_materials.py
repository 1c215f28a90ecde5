"""Raw-material review rules, keyed by snapshot, campus and item.

Raw materials are reviewed per campus (a group of sites).  Three rules put a
campus and item on the weekly list:

* stock            - net on-hand balance of the RM inventory lines is positive
                     (one unreadable balance voids the total), or any single
                     label-stock line of class LBL shows positive on-hand,
* dependent_demand - any component-demand row whose six monthly demands are
                     all present and add up to more than 0,
* active           - the exception report lists an all-digit item of class
                     LBL, PKG or ING.

Label stock and the exception report name sites; they are rolled up to every
campus of the site through the site lookup (a broadcast join after a size
check), an unmapped site keeping a null campus.  Campus and item follow the
id rule (trim, all-digit values without leading zeros) before any grouping.
As for finished goods, all rule inputs are unioned and reduced by one grouped
aggregation on (snapshot_date, campus, item).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.quantity import QUANTITY_TYPE, as_double, quantity
from shelfscope.functions.text import (
    RM_ITEM_SHAPE,
    canonical_id,
    has_shape,
    make_ref,
    piece_count,
    split_piece,
    trimmed,
)
from shelfscope.operators.lookup import mapped_sites, campus_lookup, roll_up_to_campus
from shelfscope.operators.rules import first_reason, positive, union_inputs

KEY = ["snapshot_date", "campus", "item"]
RULES = ("stock", "dependent_demand", "active")
RM_CLASSES = ("LBL", "PKG", "ING")
LABEL_CLASS = "LBL"
DEMAND_MONTHS = [f"mon_{m}_dep_demand" for m in "abcdef"]


# ---------------------------------------------------------------- projections

def stock_rows(inventory_lines: DataFrame) -> DataFrame:
    return inventory_lines.where(F.col("sheet") == "RM").select(
        "snapshot_date",
        canonical_id("campus_no").alias("campus"),
        canonical_id("item").alias("item"),
        F.lit(1).alias("stock_line"),
        quantity("current_inventory_balance").alias("stock_qty"),
    )


def label_rows(label_onhand: DataFrame, lookup: DataFrame) -> DataFrame:
    """LBL label-stock lines with positive on-hand, one row per campus of the site."""
    hits = label_onhand.where((F.col("mpf") == LABEL_CLASS) & (quantity("on_hand") > 0)).select(
        "snapshot_date", canonical_id("bp").alias("_site"), canonical_id("item_number").alias("item"),
    )
    return roll_up_to_campus(hits, "_site", lookup).select(
        "snapshot_date", "campus", "item", F.lit(1).alias("label_line")
    )


def component_keys(comp_ref: Column) -> tuple[Column, Column]:
    """Campus and item of a '<campus>-<item>' reference, as the demand rule reads them."""
    return canonical_id(split_piece(comp_ref, 0)), canonical_id(split_piece(comp_ref, 1))


def demand_total(months: list[str] = DEMAND_MONTHS) -> Column:
    """Exact six-month total of one row, null when any month is missing."""
    total = None
    for m in months:
        v = quantity(m)
        total = v if total is None else total + v
    return total


def demand_rows(component_demand: DataFrame) -> DataFrame:
    campus, item = component_keys(F.col("comp_ref"))
    total = demand_total()
    return component_demand.select(
        "snapshot_date",
        campus.alias("campus"),
        item.alias("item"),
        F.lit(1).alias("demand_row"),
        total.alias("demand_qty"),
        F.when(total > 0, 1).alias("demand_hit"),
    )


def listed_rows(exception_report: DataFrame, lookup: DataFrame) -> DataFrame:
    listed = exception_report.where(
        F.col("mpf_or_line").isin(*RM_CLASSES) & has_shape("item_number", RM_ITEM_SHAPE)
    ).select("snapshot_date", canonical_id("b_p").alias("_site"), canonical_id("item_number").alias("item"))
    return roll_up_to_campus(listed, "_site", lookup).select(
        "snapshot_date", "campus", "item", F.lit(1).alias("listed")
    )


# ------------------------------------------------------------------ measures

_INPUT_TYPES = (
    ("stock_line", "int"), ("stock_qty", QUANTITY_TYPE), ("label_line", "int"),
    ("demand_row", "int"), ("demand_qty", QUANTITY_TYPE), ("demand_hit", "int"), ("listed", "int"),
)


def rule_measures(
    inventory_lines: DataFrame | None = None,
    label_onhand: DataFrame | None = None,
    component_demand: DataFrame | None = None,
    exception_report: DataFrame | None = None,
    site_campus: DataFrame | None = None,
) -> DataFrame:
    """Per (snapshot_date, campus, item): every rule's measures and flags.

    Flags: on_hand, label_on_hand, stock (either), dependent_demand, active.
    """
    inputs = []
    lookup = None
    if label_onhand is not None or exception_report is not None:
        lookup = campus_lookup(site_campus)
    if inventory_lines is not None:
        inputs.append(stock_rows(inventory_lines))
    if label_onhand is not None:
        inputs.append(label_rows(label_onhand, lookup))
    if component_demand is not None:
        inputs.append(demand_rows(component_demand))
    if exception_report is not None:
        inputs.append(listed_rows(exception_report, lookup))
    rows = union_inputs(inputs)
    for name, dtype in _INPUT_TYPES:
        if name not in rows.columns:
            rows = rows.withColumn(name, F.lit(None).cast(dtype))

    stock_lines = F.sum("stock_line")
    measures = rows.groupBy(*KEY).agg(
        F.coalesce(stock_lines, F.lit(0)).cast("long").alias("stock_lines"),
        F.coalesce(stock_lines - F.count("stock_qty"), F.lit(0)).cast("long").alias("stock_null_lines"),
        F.when(stock_lines == F.count("stock_qty"), F.sum("stock_qty")).alias("_net"),
        F.coalesce(F.sum("label_line"), F.lit(0)).cast("long").alias("label_lines"),
        F.coalesce(F.sum("demand_row"), F.lit(0)).cast("long").alias("demand_rows"),
        F.coalesce(F.sum("demand_row") - F.count("demand_qty"), F.lit(0)).cast("long").alias("demand_null_rows"),
        F.sum("demand_qty").alias("_demand"),
        F.coalesce(F.sum("demand_hit"), F.lit(0)).cast("long").alias("demand_hits"),
        F.coalesce(F.sum("listed"), F.lit(0)).cast("long").alias("listed_rows"),
    )
    on_hand = positive(F.col("_net")) & (F.col("stock_lines") > 0)
    label = F.col("label_lines") > 0
    return measures.select(
        *KEY,
        "stock_lines",
        "stock_null_lines",
        as_double("_net").alias("net_balance"),
        "label_lines",
        "demand_rows",
        "demand_null_rows",
        as_double("_demand").alias("demand"),
        on_hand.alias("on_hand"),
        label.alias("label_on_hand"),
        (on_hand | label).alias("stock"),
        (F.col("demand_hits") > 0).alias("dependent_demand"),
        (F.col("listed_rows") > 0).alias("active"),
    )


def _flags() -> list[tuple[str, Column]]:
    return [(name, F.col(name)) for name in RULES]


def _pairs(measures: DataFrame, flag: str) -> DataFrame:
    return measures.where(F.col(flag)).select(*KEY, make_ref("campus", "item").alias("ref"))


# --------------------------------------------------------------- single rules

def rm_on_hand(inventory_lines: DataFrame) -> DataFrame:
    return _pairs(rule_measures(inventory_lines=inventory_lines), "on_hand")


def rm_net_stock(inventory_lines: DataFrame) -> DataFrame:
    return rule_measures(inventory_lines=inventory_lines).select(
        *KEY, "net_balance", F.col("stock_lines").alias("lines"), F.col("stock_null_lines").alias("null_lines"),
    )


def rm_label_on_hand(label_onhand: DataFrame, site_campus: DataFrame) -> DataFrame:
    return _pairs(rule_measures(label_onhand=label_onhand, site_campus=site_campus), "label_on_hand")


def rm_stocked(inventory_lines: DataFrame, label_onhand: DataFrame, site_campus: DataFrame) -> DataFrame:
    m = rule_measures(inventory_lines=inventory_lines, label_onhand=label_onhand, site_campus=site_campus)
    return _pairs(m, "stock")


def rm_dependent_demand(component_demand: DataFrame) -> DataFrame:
    return _pairs(rule_measures(component_demand=component_demand), "dependent_demand")


def rm_dependent_demand_6m(component_demand: DataFrame) -> DataFrame:
    return rule_measures(component_demand=component_demand).select(
        *KEY, "demand", F.col("demand_rows").alias("rows"), F.col("demand_null_rows").alias("null_rows"),
    )


def rm_active(exception_report: DataFrame, site_campus: DataFrame) -> DataFrame:
    return _pairs(rule_measures(exception_report=exception_report, site_campus=site_campus), "active")


def all_measures(inventory_lines, label_onhand, component_demand, exception_report, site_campus) -> DataFrame:
    return rule_measures(inventory_lines, label_onhand, component_demand, exception_report, site_campus)


def rm_scope_from_measures(measures: DataFrame) -> DataFrame:
    """Review list; the campus is published in a column named `location`."""
    scoped = measures.where(F.col("stock") | F.col("dependent_demand") | F.col("active"))
    return scoped.select(
        "snapshot_date",
        F.col("campus").alias("location"),
        "item",
        make_ref("campus", "item").alias("ref"),
        first_reason(_flags()).alias("reason"),
    )


def rm_review_scope(inventory_lines, label_onhand, component_demand, exception_report, site_campus) -> DataFrame:
    """The weekly RM review list with the first rule that puts each pair on it."""
    return rm_scope_from_measures(
        all_measures(inventory_lines, label_onhand, component_demand, exception_report, site_campus)
    )


def component_demand_without_stock(inventory_lines, label_onhand, component_demand, site_campus) -> DataFrame:
    """Pairs with positive dependent demand but no stock that week: shortage candidates."""
    m = rule_measures(inventory_lines, label_onhand, component_demand, None, site_campus)
    return m.where(F.col("dependent_demand") & ~F.col("stock")).select(
        *KEY, make_ref("campus", "item").alias("ref"), "demand"
    )


# ------------------------------------------------------------ lookups & keys

def label_stock_campus_rollup(label_onhand: DataFrame, site_campus: DataFrame) -> DataFrame:
    """Label and packaging on-hand per campus, item and class, per snapshot."""
    rows = label_onhand.select(
        "snapshot_date",
        canonical_id("bp").alias("_site"),
        canonical_id("item_number").alias("item"),
        "mpf",
        quantity("on_hand").alias("_qty"),
    )
    rolled = roll_up_to_campus(rows, "_site", campus_lookup(site_campus))
    return rolled.groupBy("snapshot_date", "campus", "item", "mpf").agg(
        as_double(F.sum("_qty")).alias("on_hand"), F.count(F.lit(1)).alias("lines")
    )


def split_composite_refs(component_demand: DataFrame) -> DataFrame:
    """Each distinct component reference with its campus and item parts and piece count."""
    refs = component_demand.select("comp_ref").distinct()
    campus, item = component_keys(F.col("comp_ref"))
    return refs.select(
        "comp_ref", campus.alias("campus"), item.alias("item"), piece_count("comp_ref").cast("int").alias("pieces")
    )


def rm_item_spellings(inventory_lines, label_onhand, exception_report, component_demand) -> DataFrame:
    """RM items written more than one way across the weekly sources."""
    spellings = union_inputs([
        inventory_lines.where(F.col("sheet") == "RM").select(trimmed("item").alias("spelling")),
        label_onhand.select(trimmed("item_number").alias("spelling")),
        exception_report.where(has_shape("item_number", RM_ITEM_SHAPE)).select(
            trimmed("item_number").alias("spelling")
        ),
        component_demand.select(trimmed(split_piece("comp_ref", 1)).alias("spelling")),
    ]).where(F.col("spelling").isNotNull())
    distinct = spellings.distinct().select(canonical_id("spelling").alias("item"), "spelling")
    return (
        distinct.groupBy("item")
        .agg(F.array_sort(F.collect_list("spelling")).alias("spellings"))
        .where(F.size("spellings") > 1)
    )


def unmapped_locations(label_onhand, exception_report, inventory_lines, site_campus) -> DataFrame:
    """Sites of RM sources without a campus in the lookup, with affected row counts."""
    sites = union_inputs([
        label_onhand.select(F.lit("label_onhand").alias("source"), "snapshot_date",
                            canonical_id("bp").alias("location")),
        exception_report.select(F.lit("exception_report").alias("source"), "snapshot_date",
                                canonical_id("b_p").alias("location")),
        inventory_lines.where(F.col("sheet") == "RM").select(
            F.lit("inventory_lines").alias("source"), "snapshot_date", canonical_id("location").alias("location")
        ),
    ])
    known = mapped_sites(site_campus)
    unmapped = sites.join(known, sites["location"] == known["site"], "left_anti")
    return unmapped.groupBy("source", "snapshot_date", "location").agg(F.count(F.lit(1)).alias("rows"))


def campus_map_conflicts(site_campus: DataFrame) -> DataFrame:
    """Sites listed more than once, or with a blank campus, in the site lookup."""
    grouped = site_campus.groupBy("location").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("campus")).alias("campuses"),
        F.max(F.col("campus").isNull().cast("int")).alias("_blank"),
    )
    return grouped.where((F.col("rows") > 1) | (F.col("_blank") == 1)).select(
        "location", "rows", "campuses", (F.size("campuses") > 1).alias("conflicting")
    )

