"""Sheet-grid ingest on a small grid built here (made-up workbook contents)."""

from pyspark.sql import functions as F

from shelfscope.sources import sheets

GRID = [
    # open-order workbook: empty row, two banners, header, totals row, data with an empty row inside
    ("x/2024-09-03/open_orders_1.xlsx", "Sheet1", 1, []),
    ("x/2024-09-03/open_orders_1.xlsx", "Sheet1", 2, ["Open orders"]),
    ("x/2024-09-03/open_orders_1.xlsx", "Sheet1", 3, ["Run 2024-09-03"]),
    ("x/2024-09-03/open_orders_1.xlsx", "Sheet1", 4, ["Location", "Product Label (SKU)", "OO Cases",
                                                      "B/T Open Order Cases", "OO Cases"]),
    ("x/2024-09-03/open_orders_1.xlsx", "Sheet1", 5, ["Total", None, "7", "2"]),
    ("x/2024-09-03/open_orders_1.xlsx", "Sheet1", 6, [" 10 ", "12345-ABC", "7", " "]),
    ("x/2024-09-03/open_orders_1.xlsx", "Sheet1", 7, [" ", None]),
    ("x/2024-09-03/open_orders_1.xlsx", "Sheet1", 8, ["20", "12345-ABC", "1,250", "2"]),
    # same layout, columns in another order
    ("x/2024-09-03/open_orders_2.xlsx", "Sheet1", 1, ["Open orders"]),
    ("x/2024-09-03/open_orders_2.xlsx", "Sheet1", 2, ["Run"]),
    ("x/2024-09-03/open_orders_2.xlsx", "Sheet1", 3, ["oo cases", "b/t open order cases", "location",
                                                      "product_label_sku"]),
    ("x/2024-09-03/open_orders_2.xlsx", "Sheet1", 4, ["9", "1"]),
    ("x/2024-09-03/open_orders_2.xlsx", "Sheet1", 5, ["3", None, "30", "555-X"]),
    # a sheet missing a required column
    ("x/2024-09-03/forecast_3.xlsx", "Sheet1", 1, ["Forecast"]),
    ("x/2024-09-03/forecast_3.xlsx", "Sheet1", 2, ["Run"]),
    ("x/2024-09-03/forecast_3.xlsx", "Sheet1", 3, ["Location No.", "Product Label SKU Code", "AdjustedForecastCases"]),
    ("x/2024-09-03/forecast_3.xlsx", "Sheet1", 4, ["10", "1-AB", "5"]),
]


def grid(spark):
    return spark.createDataFrame(GRID, "file_path string, sheet_name string, row_no bigint, cells array<string>")


def test_header_map_and_names(spark):
    got = {(r.file_path.rsplit("/", 1)[1], r.header_row_no, tuple(r.names), tuple(r.missing))
           for r in sheets.sheet_header_map(grid(spark)).collect()}
    assert got == {
        ("open_orders_1.xlsx", 4, ("location", "product_label_sku", "oo_cases", "b_t_open_order_cases", "oo_cases_2"), ()),
        ("open_orders_2.xlsx", 3, ("oo_cases", "b_t_open_order_cases", "location", "product_label_sku"), ()),
        ("forecast_3.xlsx", 3, ("location_no", "product_label_sku_code", "adjusted_forecast_cases"),
         ("forecast_month_year_id",)),
    }


def test_open_orders_load_drops_totals_and_pairs_by_name(spark):
    rows = {(r.row_no, r.location, r.product_label_sku, r.oo_cases, r.b_t_open_order_cases, str(r.snapshot_date))
            for r in sheets.load_open_order_sheets(grid(spark)).collect()}
    assert rows == {
        (6, "10", "12345-ABC", 7.0, None, "2024-09-03"),
        (8, "20", "12345-ABC", None, 2.0, "2024-09-03"),
        (5, "30", "555-X", 3.0, None, "2024-09-03"),
    }


def test_quarantine_lists_missing_names(spark):
    got = [(r.layout, tuple(r.missing), r.data_rows) for r in sheets.quarantine_bad_sheets(grid(spark)).collect()]
    assert got == [("forecast", ("forecast_month_year_id",), 1)]
    assert sheets.load_forecast_sheets(grid(spark)).count() == 0


def test_reloading_a_workbook_replaces_only_its_rows(spark, scratch):
    out = f"{scratch}/orders"
    sheets.write_loaded(sheets.load_open_order_sheets(grid(spark)), out)
    first = spark.read.parquet(out)
    assert first.count() == 3
    # made-up correction: the first workbook is re-extracted with one data row left
    fixed = [row for row in GRID if not (row[0].endswith("open_orders_1.xlsx") and row[2] == 8)]
    again = spark.createDataFrame(fixed, "file_path string, sheet_name string, row_no bigint, cells array<string>")
    sheets.write_loaded(sheets.load_open_order_sheets(again).where(F.col("file_path").endswith("open_orders_1.xlsx")), out)
    after = {(r.source_file, r.row_no) for r in spark.read.parquet(out).collect()}
    assert after == {("open_orders_1", 6), ("open_orders_2", 5)}


def test_quarantine_is_written_per_layout_and_workbook(spark, scratch):
    out = f"{scratch}/quarantine"
    sheets.write_quarantine(grid(spark), out)
    got = [(r.layout, r.source_file, tuple(r.missing)) for r in spark.read.parquet(out).collect()]
    assert got == [("forecast", "forecast_3", ("forecast_month_year_id",))]


def test_a_workbook_that_breaks_and_is_repaired(spark, scratch):
    schema = "file_path string, sheet_name string, row_no int, cells array<string>"
    head = ["Location", "Product Label SKU", "OO Cases", "B T Open Order Cases"]

    def workbook(names):  # made-up cells of one workbook in a folder whose name needs escaping
        cells = [["Report"], ["Run"], names, ["", "", "9", "9"], ["10", "1-AB", "9", None]]
        path = "/in/2025-01-07/open_orders_a=b c.xlsx"
        return spark.createDataFrame([(path, "Sheet1", i, c) for i, c in enumerate(cells, 1)], schema)

    def ingested(names):
        sheets.ingest_all(workbook(names), scratch)
        return [spark.read.schema("file_path string").parquet(f"{scratch}/{t}").count() for t in ("open_orders", "quarantine")]

    assert ingested(head) == [1, 0]
    assert ingested(["Site", *head[1:]]) == [0, 1]
    assert ingested(head) == [1, 0]


def test_header_far_below_the_top(spark):
    # a made-up sheet whose first hundred rows are blank
    path = "2024-09-03/open_orders_000009.xlsx"
    cells = [["Title"], ["Run"], ["Location", "Product Label SKU", "OO Cases", "B/T Open Order Cases"], ["Total"], ["10", "1-A", "2", "3"]]
    rows = [(path, "Sheet1", i, [None, " "]) for i in range(1, 101)] + [(path, "Sheet1", 101 + i, c) for i, c in enumerate(cells)]
    far = spark.createDataFrame(rows, "file_path string, sheet_name string, row_no long, cells array<string>")
    assert sheets.sheet_header_map(far).first().header_row_no == 103
    assert [r.oo_cases for r in sheets.load_open_order_sheets(far).collect()] == [2.0]
