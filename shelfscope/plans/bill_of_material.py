"""Component demand through all levels of the bill of material.

The bill of material is far smaller than the demand, so it is expanded first:
how much of every component one unit of a finished good takes, summed over all
paths.  Each level extends the last by one join; paths that reach the same component
are added up at once, so their number never multiplies.  The demand is then joined to
that table once.

Lines that lie on a loop (an item that contains itself through its components)
would never end.  They are left out, all lines of the loop alike, so the result does
not depend on where an expansion enters it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.text import FG_ITEM_SHAPE, canonical_id, has_shape, item_code, strip_hyphens
from shelfscope.operators.lookup import campus_lookup, roll_up_to_campus
from shelfscope.plans.finished_goods import forecast_rows
from shelfscope.sources.sinks import ensure_checkpoint_dir


def component_lines(bom_lines: DataFrame) -> DataFrame:
    """(parent, component, quantity) with each pair once; copies of a line count once, lines without a positive quantity not at all."""
    return (
        bom_lines.dropDuplicates(["bom_line_id"])
        .where("quantity_per > 0 AND NOT isnan(quantity_per) AND parent_item IS NOT NULL AND component_item IS NOT NULL")
        .select(canonical_id(strip_hyphens("parent_item")).alias("parent"), canonical_id("component_item").alias("component"), "quantity_per")
        .groupBy("parent", "component").agg(F.sum("quantity_per").alias("quantity"))
    )


def lines_on_loops(lines: DataFrame) -> DataFrame:
    """The (parent, component) pairs whose component contains the parent again.

    Lines from items that nothing contains, and to items without components, are
    peeled off first; what is left are loops and the lines between them.
    """
    core, size = lines.select("parent", "component").checkpoint(), None
    while (left := core.count()) != size:
        size = left
        core = core.join(core.select(F.col("component").alias("parent")).distinct(), "parent", "left_semi")
        core = core.join(core.select(F.col("parent").alias("component")).distinct(), "component", "left_semi")
        core = core.select("parent", "component").checkpoint()
    # everything that each item of the core contains; the distance covered doubles every time
    contains, size = core, None
    while (found := contains.count()) != size:
        size = found
        further = contains.select(F.col("parent").alias("component"), F.col("component").alias("next"))
        longer = contains.join(further, "component").select("parent", F.col("next").alias("component"))
        contains = contains.unionByName(longer).distinct().checkpoint()
    return core.join(contains.select(F.col("parent").alias("component"), F.col("component").alias("parent")), ["parent", "component"], "left_semi")


def component_requirements(bom_lines: DataFrame) -> DataFrame:
    """(item, component, quantity): what one unit of each finished good takes of every component, at any level."""
    ensure_checkpoint_dir(bom_lines.sparkSession)
    lines = component_lines(bom_lines).checkpoint()
    lines = lines.join(lines_on_loops(lines), ["parent", "component"], "left_anti").checkpoint()
    level = lines.where(has_shape("parent", FG_ITEM_SHAPE)).select(F.col("parent").alias("item"), "component", "quantity").checkpoint()
    levels = level
    below = lines.select(F.col("parent").alias("component"), F.col("component").alias("part"), F.col("quantity").alias("each"))
    while not level.isEmpty():
        level = (
            level.join(below, "component").groupBy("item", F.col("part").alias("component"))
            .agg(F.sum(F.col("quantity") * F.col("each")).alias("quantity")).checkpoint()
        )
        levels = levels.unionByName(level)
    return levels.groupBy("item", "component").agg(F.sum("quantity").alias("quantity"))


def multi_level_component_explosion(demand_forecast: DataFrame, bom_lines: DataFrame, site_campus: DataFrame) -> DataFrame:
    """Demand for every component per week, campus and month of the horizon, from the finished goods forecast there.

    Months whose forecast is not positive need nothing; sites without a campus come together under a null one.
    """
    months = forecast_rows(demand_forecast).withColumn("month_no", F.bit_count(F.col("month_bit") - 1).cast("int"))
    needed = (
        roll_up_to_campus(months, "location", campus_lookup(site_campus))
        .groupBy("snapshot_date", "campus", "item", "month_no").agg(F.sum("forecast_qty").cast("double").alias("cases"))
        .where("cases > 0")
    )
    parts = needed.join(component_requirements(bom_lines), "item")
    return parts.groupBy(
        "snapshot_date", "campus", F.col("component").alias("item"),
        F.date_format(F.add_months(F.trunc("snapshot_date", "month"), F.col("month_no")), "yyyyMM").cast("int").alias("month"),
    ).agg(F.sum(F.col("cases") * F.col("quantity")).alias("demand"))


def finished_goods_above(items: DataFrame, bom_lines: DataFrame) -> DataFrame:
    """(item, finished_item, levels): every finished good that contains an item, and the fewest lines between them.

    Goes up the bill of material one level at a time from the given items alone.  A parent
    found before is not followed again, so loops end; an item never contains itself.
    """
    ensure_checkpoint_dir(bom_lines.sparkSession)
    lines = (
        bom_lines.where("quantity_per > 0 AND NOT isnan(quantity_per) AND parent_item IS NOT NULL AND component_item IS NOT NULL")
        .select(item_code("component_item").alias("above"), item_code("parent_item").alias("parent")).distinct().checkpoint()
    )
    level = items.select("item", F.col("item").alias("above")).distinct().checkpoint()
    found, levels = level.withColumn("levels", F.lit(0)), 0
    while not level.isEmpty():
        levels += 1
        parents = level.join(lines, "above").select("item", F.col("parent").alias("above")).distinct()
        level = parents.join(found, ["item", "above"], "left_anti").checkpoint()
        found = found.unionByName(level.withColumn("levels", F.lit(levels)))
    return found.where((F.col("levels") > 0) & F.col("above").rlike(FG_ITEM_SHAPE)).select("item", F.col("above").alias("finished_item"), "levels")


def component_shortage_impact(missing: DataFrame, bom_lines: DataFrame) -> DataFrame:
    """The finished goods that each missing component holds up, per week and campus.

    `missing` has snapshot_date, campus and item.
    """
    known = missing.where("item IS NOT NULL").select("snapshot_date", "campus", "item").distinct()
    return known.join(finished_goods_above(known, bom_lines), "item").select("snapshot_date", "campus", "item", "finished_item", "levels")
