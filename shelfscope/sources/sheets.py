"""Ingest of banner-headed workbook sheets from their raw cell grid.

Weekly workbooks arrive as sheets whose first rows are banners (report
title, run date, filters), then a header row whose spellings drift between
files, sometimes a totals row, then data with stray empty rows.  The grid
table holds one row per sheet row: (file_path, sheet_name, row_no, cells).

The layout of a sheet is named by its file-name prefix.  Its header is the
first non-empty row after the layout's banners, counting non-empty rows in
row order.  Header cells are cleaned to snake_case names, so columns are
found by name whatever order or spelling a file uses.  A sheet lacking a
required column is quarantined: it loads no rows and is listed with the
names it misses.

Only the first few non-empty rows of a sheet decide its header, so the
ranking window is filtered to them; Spark then keeps just those rows per
sheet in each task before shuffling (a window group limit), and data rows
never funnel through one task per sheet.  The header map (one row per sheet)
is joined to the data rows without a broadcast hint: adaptive execution
broadcasts it when its measured size is small, and otherwise uses a shuffle
join whose skewed partitions it splits.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.months import month_id
from shelfscope.functions.names import clean_names
from shelfscope.functions.quantity import as_double, quantity
from shelfscope.sources.schemas import REQUIRED_COLUMNS, SCHEMAS
from shelfscope.sources.sinks import ensure_checkpoint_dir, replace_partitions, shared_work_dir
from shelfscope.sources.tables import table_path

# Banner rows above the header, per layout (the file-name prefix).
BANNERS = {
    "open_orders": 2, "forecast": 2, "label_stock": 6, "inventory": 2, "exceptions": 3, "component_demand": 0,
    "site_campus": 0, "fg_health": 3, "rm_health": 3, "fg_master": 7, "rm_master": 6,
}

# The extract table that each layout fills.
TABLES = {
    "open_orders": "open_order_lines", "forecast": "demand_forecast", "label_stock": "label_onhand",
    "inventory": "inventory_lines", "exceptions": "exception_report", "component_demand": "component_demand",
    "site_campus": "site_campus", "fg_health": "fg_health_report", "rm_health": "rm_health_report",
    "fg_master": "fg_item_status", "rm_master": "rm_item_status",
}

# Columns that follow from the workbook's folder and the sheet's name, not from a cell.
FROM_PLACE = ("snapshot_date", "report_date", "sheet")

# Non-empty rows that can matter for locating header and totals rows.
LEADING_ROWS = max(BANNERS.values()) + 2

# Rows of a sheet that are searched for them first.
TOP_ROWS = 64

# Names each layout must carry; inventory sheets also need their site column.
REQUIRED = {
    "open_orders": ["location", "product_label_sku", "oo_cases", "b_t_open_order_cases"],
    "forecast": ["forecast_month_year_id", "location_no", "product_label_sku_code", "adjusted_forecast_cases"],
    "label_stock": ["bp", "item_number", "mpf", "on_hand"],
    "inventory": ["item", "current_inventory_balance"],
}
REQUIRED |= {
    layout: [c for c in REQUIRED_COLUMNS[table] if c not in FROM_PLACE]
    for layout, table in TABLES.items() if layout not in REQUIRED
}
INVENTORY_SITE = {"FG": "location", "RM": "campus_no"}

# Layouts with a totals row directly under the header.
TOTALS_ROW = {"open_orders"}

SHEET = ["file_path", "sheet_name"]


def layout_of(file_path: Column) -> Column:
    """Layout named by the file-name prefix, or null for an unknown file."""
    prefix = F.regexp_extract(F.substring_index(file_path, "/", -1), f"^({'|'.join(BANNERS)})_", 1)
    return F.when(prefix != "", prefix)


def snapshot_of(file_path: Column) -> Column:
    """The yyyy-mm-dd folder in a file path, as a date."""
    text = F.regexp_extract(file_path, r"(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/", 2)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def is_empty_row(cells: Column) -> Column:
    return F.trim(F.array_join(cells, "")) == ""


def _banner_count(layout: Column) -> Column:
    expr = F.lit(None).cast("int")
    for name, n in BANNERS.items():
        expr = F.when(layout == name, F.lit(n)).otherwise(expr)
    return expr


def _required_names(layout: Column, sheet_name: Column) -> Column:
    expr = F.array().cast("array<string>")
    for name, cols in REQUIRED.items():
        names = F.array(*[F.lit(c) for c in cols])
        if name == "inventory":
            site = F.when(sheet_name == "FG", F.array(F.lit("location"))).when(
                sheet_name == "RM", F.array(F.lit("campus_no"))
            ).otherwise(F.array().cast("array<string>"))
            names = F.concat(names, site)
        expr = F.when(layout == name, names).otherwise(expr)
    return expr


def leading_rows(grid: DataFrame) -> DataFrame:
    """The first non-empty rows of each banner-headed sheet, numbered from 1."""
    every = grid.select(*SHEET, "row_no", "cells").where(~is_empty_row(F.col("cells")))
    # nearly all sheets have them at their top, so that only those rows are sorted
    few = every.groupBy(*SHEET).agg(F.count_if(F.col("row_no") <= TOP_ROWS).alias("_top")).where(F.col("_top") < LEADING_ROWS)
    rows = every.where(F.col("row_no") <= TOP_ROWS).unionByName(
        every.where(F.col("row_no") > TOP_ROWS).join(few.select(*SHEET), SHEET, "left_semi"))
    order = Window.partitionBy(*SHEET).orderBy("row_no")
    leading = rows.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= LEADING_ROWS)
    return leading.withColumn("layout", layout_of(F.col("file_path"))).where("layout IS NOT NULL")


def header_cells(grid: DataFrame) -> DataFrame:
    """Per sheet: layout, header row number and raw header cells (null when absent)."""
    lead = leading_rows(grid).withColumn("_banners", _banner_count(F.col("layout")))
    is_header = F.col("_n") == F.col("_banners") + 1
    is_totals = F.col("_n") == F.col("_banners") + 2
    rows = grid.groupBy(*SHEET).agg(F.count_if(~is_empty_row(F.col("cells"))).alias("_nonempty_rows"))
    sheets = rows.select(*SHEET, layout_of(F.col("file_path")).alias("layout"), "_nonempty_rows").where("layout IS NOT NULL")
    found = lead.groupBy(*SHEET).agg(
        F.max(F.when(is_header, F.col("row_no"))).alias("header_row_no"),
        F.first(F.when(is_header, F.col("cells")), ignorenulls=True).alias("raw"),
        F.max(F.when(is_totals, F.col("row_no"))).alias("_totals_row_no"),
    )
    return sheets.join(found, SHEET, "left")


def clean_column_names(grid: DataFrame) -> DataFrame:
    """One row per header cell: position (1-based), raw text and the unique cleaned name."""
    heads = header_cells(grid).where(F.col("raw").isNotNull())
    cells = heads.select(*SHEET, F.posexplode(F.arrays_zip(F.col("raw").alias("raw"), clean_names("raw").alias("name"))))
    return cells.select(*SHEET, (F.col("pos") + 1).cast("int").alias("position"), "col.raw", "col.name")


def sheet_header_map(grid: DataFrame) -> DataFrame:
    """One row per sheet: layout, header row, cleaned names (in column order), missing required names."""
    heads = header_cells(grid)
    names_col = F.coalesce(clean_names("raw"), F.array().cast("array<string>"))
    required = _required_names(F.col("layout"), F.col("sheet_name"))
    named = heads.select(*SHEET, "layout", "header_row_no", names_col.alias("names"), "_totals_row_no",
                         "_nonempty_rows")
    return named.select(
        *SHEET, "layout", "header_row_no", "names",
        F.array_sort(F.array_except(required, F.col("names"))).alias("missing"),
        "_totals_row_no", "_nonempty_rows",
    )


def quarantine_bad_sheets(grid: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Sheets missing a required column, with the names missing and the data rows they hold.

    Data rows are the non-empty rows after the header (the open-order totals
    row excluded), so they follow from the sheet's non-empty row count and
    need no second look at the rows themselves.
    """
    heads = (heads if heads is not None else sheet_header_map(grid)).where(F.size("missing") > 0)
    header_rank = _banner_count(F.col("layout")) + 1
    after_header = F.col("_nonempty_rows") - header_rank
    totals = F.when(F.col("layout").isin(*TOTALS_ROW) & (after_header > 0), 1).otherwise(0)
    data_rows = F.when(F.col("header_row_no").isNull(), F.lit(0)).otherwise(after_header - totals)
    return heads.select(*SHEET, "layout", "missing", data_rows.cast("long").alias("data_rows"))


def _data_rows(grid: DataFrame, heads: DataFrame) -> DataFrame:
    """Non-empty rows below the header (the totals row excluded), joined to their sheet's header."""
    heads = heads.where(F.col("header_row_no").isNotNull())
    body = grid.where(~is_empty_row(F.col("cells")))
    joined = body.join(heads, SHEET, "inner")
    below = (F.col("row_no") > F.col("header_row_no")) & (
        F.col("_totals_row_no").isNull() | (F.col("row_no") != F.col("_totals_row_no"))
        | ~F.col("layout").isin(*TOTALS_ROW)
    )
    return joined.where(below)


def cell(name: str) -> Column:
    """Trimmed text of the named column in a data row; blank or absent cells are null."""
    pos = F.array_position(F.col("names"), name)
    value = F.trim(F.get(F.col("cells"), (pos - 1).cast("int")))
    return F.when((pos > 0) & (value != ""), value)


def load_layout(grid: DataFrame, layout: str, columns: list[tuple[str, str]],
                sheets: tuple[str, ...] | None = None, heads: DataFrame | None = None) -> DataFrame:
    """Typed data rows of complete sheets of one layout.

    `columns` lists (output name, kind) with kind 'text', 'quantity' or
    'month'; sheets missing a required name give no rows.
    """
    heads = heads if heads is not None else sheet_header_map(grid)
    heads = heads.where((F.col("layout") == layout) & (F.size("missing") == 0))
    if sheets is not None:
        heads = heads.where(F.col("sheet_name").isin(*sheets))
    rows = _data_rows(grid, heads)
    out = [F.col("file_path"), F.col("sheet_name"), F.col("row_no"), snapshot_of(F.col("file_path")).alias("snapshot_date")]
    for name, kind in columns:
        if kind == "quantity":
            out.append(as_double(quantity(cell(name))).alias(name))
        elif kind == "month":
            out.append(month_id(cell(name)).alias(name))
        else:
            out.append(cell(name).alias(name))
    return rows.select(*out)


def load_open_order_sheets(grid: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    return load_layout(grid, "open_orders", heads=heads, columns=[
        ("location", "text"), ("product_label_sku", "text"), ("oo_cases", "quantity"),
        ("b_t_open_order_cases", "quantity"),
    ])


def load_forecast_sheets(grid: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    return load_layout(grid, "forecast", heads=heads, columns=[
        ("forecast_month_year_id", "month"), ("location_no", "text"), ("product_label_sku_code", "text"),
        ("adjusted_forecast_cases", "quantity"),
    ])


def load_label_stock_sheets(grid: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    return load_layout(grid, "label_stock", heads=heads, columns=[
        ("bp", "text"), ("item_number", "text"), ("mpf", "text"), ("on_hand", "quantity"),
    ])


def load_inventory_sheets(grid: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    rows = load_layout(grid, "inventory", heads=heads, columns=[
        ("location", "text"), ("campus_no", "text"), ("item", "text"), ("current_inventory_balance", "quantity"),
    ], sheets=tuple(INVENTORY_SITE))
    site = F.when(F.col("sheet_name") == "FG", F.col("location")).otherwise(F.col("campus_no"))
    return rows.select(
        "file_path", "sheet_name", "row_no", "snapshot_date", site.alias("site"), "item", "current_inventory_balance"
    )


def source_file_id(file_path: Column) -> Column:
    """The workbook's file name without extension; one written partition per workbook."""
    return F.regexp_extract(file_path, r"([^/]*?)(\.[^./]*)?$", 1)


def _write_by_workbook(rows: DataFrame, path: str, extra_partitions: tuple[str, ...], grid: DataFrame | None) -> None:
    by_workbook = rows.withColumn("snapshot_date", snapshot_of(F.col("file_path"))).withColumn(
        "source_file", source_file_id(F.col("file_path")))
    parts = ["snapshot_date", *extra_partitions, "source_file"]
    replace_partitions(by_workbook, path, parts, None if grid is None else grid.select("file_path").distinct())


def write_loaded(rows: DataFrame, path: str, extra_partitions: tuple[str, ...] = (), grid: DataFrame | None = None) -> None:
    """Write typed rows partitioned by snapshot_date (and extras) and source workbook.

    Reloading a workbook replaces exactly its own rows.  With `grid`, the cells
    that were read, this includes workbooks that no longer give any rows.
    """
    _write_by_workbook(rows, path, extra_partitions, grid)


def write_quarantine(grid: DataFrame, path: str, heads: DataFrame | None = None) -> None:
    """Write the sheets that miss a column; a workbook that was repaired leaves the quarantine."""
    _write_by_workbook(quarantine_bad_sheets(grid, heads), path, ("layout",), grid)


# Typed loads per layout, with the extra partition columns each is written under.
LOADERS = {
    "open_orders": (load_open_order_sheets, ()),
    "forecast": (load_forecast_sheets, ()),
    "label_stock": (load_label_stock_sheets, ()),
    "inventory": (load_inventory_sheets, ("sheet_name",)),
}


def ingest_all(grid: DataFrame, out_root: str) -> None:
    """Load every layout of a cell grid into typed tables under `out_root`.

    Writes `<out_root>/<layout>` partitioned by snapshot date (and sheet for
    inventory workbooks) and source workbook, and `<out_root>/quarantine`
    for sheets missing a required column.  Reloading a workbook replaces
    exactly its own rows.  The grid and its header map (one row per sheet)
    are checkpointed first, so the five writes neither re-decode the
    workbooks nor search the headers again.
    """
    ensure_checkpoint_dir(grid.sparkSession)
    grid = grid.checkpoint()
    heads = sheet_header_map(grid).checkpoint()
    for layout, (loader, extra) in LOADERS.items():
        write_loaded(loader(grid, heads=heads), f"{out_root}/{layout}", extra, grid)
    write_quarantine(grid, f"{out_root}/quarantine", heads)


def extract_rows(grid: DataFrame, heads: DataFrame, layout: str) -> DataFrame:
    """The rows of one layout's complete sheets, as its extract table declares them; `grid` holds that layout.

    Text is trimmed and blank text null; columns that a sheet lacks are null.
    """
    complete = heads.where((F.col("layout") == layout) & (F.size("missing") == 0)).withColumn("_day", snapshot_of(F.col("file_path")))
    rows = _data_rows(grid, complete)
    place = {"sheet": F.col("sheet_name"), "snapshot_date": F.col("_day"), "report_date": F.col("_day")}

    def value(name: str, kind: str) -> Column:
        if name in place:
            return place[name]
        # a sheet may write a whole number as 10.0
        return cell(name).try_cast("decimal(38,10)").try_cast(kind) if kind == "bigint" else cell(name).try_cast(kind)

    return rows.select(*[value(f.name, f.dataType.simpleString()).alias(f.name) for f in SCHEMAS[TABLES[layout]].fields])


def write_extracts(grid: DataFrame, root: str) -> None:
    """Fill a new folder with the extract tables of a set of workbooks, and with the sheets that could not be loaded.

    The review jobs read the folder as they read any other.  The grid is stored
    once, a folder for each layout, so that each workbook is decoded once and
    each table reads the rows of its own layout only.
    """
    spark = grid.sparkSession
    ensure_checkpoint_dir(spark)
    stored = f"{shared_work_dir(spark)}/grid-{uuid.uuid4().hex}"
    grid.withColumn("of_layout", layout_of(F.col("file_path"))).where("of_layout IS NOT NULL").write.partitionBy("of_layout").parquet(stored)
    grid = spark.read.schema(grid.schema.add("of_layout", "string")).parquet(stored)
    heads = sheet_header_map(grid).checkpoint()
    for layout, table in TABLES.items():
        own = grid.where(F.col("of_layout") == layout).drop("of_layout")
        extract_rows(own, heads, layout).write.parquet(table_path(root, table))
    quarantine_bad_sheets(grid, heads).write.parquet(table_path(root, "quarantine"))
