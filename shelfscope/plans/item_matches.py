"""Item numbers that no planning master knows, and the master items they probably misspell."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.text import item_code, split_piece


def used_items(x) -> DataFrame:
    """(item, lines): every item number in the weekly extracts, with the rows that use it."""
    uses = [
        x.inventory_lines.select(item_code("item").alias("item")),
        x.open_order_lines.select(item_code("product_label_sku").alias("item")),
        x.demand_forecast.select(item_code("product_label_sku_code").alias("item")),
        x.exception_report.select(item_code("item_number").alias("item")),
        x.label_onhand.select(item_code("item_number").alias("item")),
        x.component_demand.select(item_code(split_piece("comp_ref", 1)).alias("item")),
    ]
    return reduce(DataFrame.unionByName, uses).where("item <> ''").groupBy("item").agg(F.count(F.lit(1)).alias("lines"))


def master_items(x) -> DataFrame:
    """The different items of both masters: what follows the first '-' of a key."""
    keys = x.fg_item_status.select(F.col("ship_ref").alias("key")).unionByName(x.rm_item_status.select(F.col("loc_sku").alias("key")))
    after = F.substring(F.col("key"), F.instr("key", "-") + 1, F.length("key"))
    return keys.where("instr(key, '-') > 0").select(item_code(after).alias("item")).where("item <> ''").distinct()


def _with_spellings(items: DataFrame, name: str) -> DataFrame:
    """A row for the item in lower case and for each way to leave out one character, as hashes.

    Two texts that are one edit apart always share one of these, so an equality join
    finds them all without comparing every item with every other.
    """
    lower = items.withColumn(f"{name}_lower", F.translate(name, string.ascii_uppercase, string.ascii_lowercase))
    text = f"{name}_lower"
    return lower.withColumn("spelling", F.explode(F.expr(f"""array_distinct(concat(array(xxhash64({text})),
        transform(sequence(1, length({text})), i -> xxhash64(concat(left({text}, i - 1), substring({text}, i + 1))))))""")))


def _one_swap(a: str, b: str) -> Column:
    """True when two neighbouring characters of `a` change places in `b`; texts of one character have none."""
    return F.expr(f"""length({a}) = length({b}) AND length({a}) > 1 AND exists(sequence(1, greatest(length({a}) - 1, 1)),
        i -> concat(left({a}, i - 1), substring({a}, i + 1, 1), substring({a}, i, 1), substring({a}, i + 2)) = {b})""")


def unknown_item_suggestions(x) -> DataFrame:
    """Unknown items with every master item at most one edit away, whatever the case of its letters."""
    masters = master_items(x)
    unknown = used_items(x).join(masters, "item", "left_anti")
    pairs = (
        _with_spellings(unknown, "item").join(_with_spellings(masters.withColumnRenamed("item", "suggested_item"), "suggested_item"), "spelling")
        .drop("spelling").distinct()
    )
    distance = F.levenshtein("item_lower", "suggested_item_lower", 1)  # -1 when above 1
    near = F.when(distance >= 0, distance).when(_one_swap("item_lower", "suggested_item_lower"), 1)
    return pairs.withColumn("edits", near.cast("int")).where("edits IS NOT NULL").select("item", "suggested_item", "edits", "lines")
