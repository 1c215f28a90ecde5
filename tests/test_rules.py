"""Hand-built cases for the cell rules and the review rules, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

import pytest

from shelfscope.functions.months import horizon_last, in_horizon, month_id
from shelfscope.functions.names import clean_name
from shelfscope.functions.quantity import quantity
from shelfscope.functions.names import clean_names
from shelfscope.functions.text import canonical_id, make_ref, piece_count, split_piece
from shelfscope.plans import finished_goods as fg
from shelfscope.plans import health
from shelfscope.plans import raw_materials as rm
from shelfscope.sources.schemas import SCHEMAS

D1 = dt.date(2025, 1, 7)


def frame(spark, table, rows):
    """Rows given as dicts; absent columns are null."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_quantity_rule(spark):
    cells = ["12", "12.5", "-3", " 30  ", "0.0", "", "NaN", "n/a", "#N/A", "1,250", "2 0", "-", None, "1e5"]
    got = [r[0] for r in spark.createDataFrame([(c,) for c in cells], "c string").select(
        quantity("c").cast("double")).collect()]
    assert got == [12.0, 12.5, -3.0, 30.0, 0.0, None, None, None, None, None, None, None, None, None]


def test_numbers_keep_their_size_and_decimals(spark):
    typed = spark.createDataFrame([(12345678.0,), (0.0005,), (float("nan"),), (None,)], "c double")
    assert [r[0] for r in typed.select(quantity("c").cast("string")).collect()] == [
        "12345678.0000000000", "0.0005000000", None, None]
    padded = spark.createDataFrame([("5\t",), ("\n 7",)], "c string")
    assert [r[0] for r in padded.select(quantity("c").cast("int")).collect()] == [5, 7]
    months = spark.createDataFrame([(0.0000004, 0.0, 0.0, 0.0, 0.0, 0.0)], [f"mon_{m}_dep_demand" for m in "abcdef"])
    assert months.select(rm.demand_total() > 0).first()[0]


def test_a_number_out_of_range_keeps_its_sign(spark):
    cells = [("9" * 30,), ("-" + "1" * 23,), ("7",)]
    got = [r[0] for r in spark.createDataFrame(cells, "c string").select(quantity("c").cast("double")).collect()]
    assert got == [1e22, -1e22, 7.0]


def test_the_smallest_order_counts(spark):
    rows = [{"snapshot_date": D1, "location": "10", "product_label_sku": "1A", "oo_cases": "0.0000000001"}]
    assert fg.fg_open_orders(frame(spark, "open_order_lines", rows)).count() == 1


def test_header_names_stay_unique(spark):
    got = spark.createDataFrame([(["OO Cases", "OO Cases", "OO Cases 2", None],)], "c array<string>").select(clean_names("c")).first()[0]
    assert got == ["oo_cases", "oo_cases_2", "oo_cases_2_2", "x4"]


def test_id_rule_and_refs(spark):
    df = spark.createDataFrame([(" 010 ",), ("000",), ("AB01",), (None,), ("6012345-X",)], "c string")
    got = [r[0] for r in df.select(canonical_id("c")).collect()]
    assert got == ["10", "0", "AB01", None, "6012345-X"]
    refs = [r[0] for r in spark.createDataFrame([("10", None), (None, "5")], "a string, b string").select(
        make_ref("a", "b")).collect()]
    assert refs == ["10_NA", "NA_5"]


def test_split_pieces(spark):
    df = spark.createDataFrame([("04-006012345",), ("TOTAL",), ("",), (None,), ("1-2-3",)], "c string")
    got = [tuple(r) for r in df.select(split_piece("c", 0), split_piece("c", 1), piece_count("c")).collect()]
    assert got == [("04", "006012345", 2), ("TOTAL", None, 1), ("", None, 1), (None, None, 0), ("1", "2", 3)]


def test_month_horizon_never_empty_at_month_end(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 31), "202403"), (dt.date(2024, 3, 31), "202502"),
                                (dt.date(2024, 3, 31), "202503"), (dt.date(2024, 3, 31), "202402"),
                                (dt.date(2024, 3, 31), "2025-13"), (dt.date(2024, 3, 31), "TOTAL")],
                               "d date, m string")
    got = [r[0] for r in df.select(in_horizon(month_id("m"), F.col("d"))).collect()]
    assert got == [True, True, False, False, False, False]
    assert df.select(horizon_last(F.col("d"))).first()[0] == 202502


def test_clean_names(spark):
    raw = ["OO  Cases", "AdjustedForecastCases", "Item #", "Location No.", "B/T Open Order Cases", "% Fill", None]
    got = [r[0] for r in spark.createDataFrame([(c,) for c in raw], "c string").select(clean_name("c")).collect()]
    assert got == ["oo_cases", "adjusted_forecast_cases", "item_number", "location_no", "b_t_open_order_cases",
                   "percent_fill", ""]


def test_fg_rules_on_odd_rows(spark):
    inv = frame(spark, "inventory_lines", [
        dict(snapshot_date=D1, sheet="FG", location="010", item="1AB", current_inventory_balance="5"),
        dict(snapshot_date=D1, sheet="FG", location="10", item="1AB", current_inventory_balance="5"),
        dict(snapshot_date=D1, sheet="FG", location="10", item="2AB", current_inventory_balance="5"),
        dict(snapshot_date=D1, sheet="FG", location="10", item="2AB", current_inventory_balance=None),
        dict(snapshot_date=D1, sheet="FG", location="10", item="3AB", current_inventory_balance="abc"),
        dict(snapshot_date=D1, sheet="FG", location="10", item="4AB", current_inventory_balance="5"),
        dict(snapshot_date=D1, sheet="FG", location="10", item="4AB", current_inventory_balance="-5"),
        dict(snapshot_date=D1, sheet="RM", location="10", item="1AB", current_inventory_balance="9"),
    ])
    on_hand = {r.ref for r in fg.fg_on_hand(inv).collect()}
    assert on_hand == {"10_1AB"}
    skip = {r.ref for r in fg.fg_on_hand_skip_nulls(inv).collect()}
    assert skip == {"10_1AB", "10_2AB"}
    net = {r.item: (r.net_balance, r.lines, r.null_lines) for r in fg.fg_net_stock(inv).collect()}
    assert net == {"1AB": (10.0, 2, 0), "2AB": (None, 2, 1), "3AB": (None, 1, 1), "4AB": (0.0, 2, 0)}


def test_fg_scope_reason_and_hyphens(spark):
    inv = frame(spark, "inventory_lines", [
        dict(snapshot_date=D1, sheet="FG", location="10", item="123-AB", current_inventory_balance="1"),
        dict(snapshot_date=D1, sheet="FG", location="10", item="123-CD", current_inventory_balance="1"),
    ])
    orders = frame(spark, "open_order_lines", [
        dict(order_number=1, line_number=1, snapshot_date=D1, location="10", product_label_sku="123-AB",
             oo_cases=None, b_t_open_order_cases="2"),
        dict(order_number=1, line_number=2, snapshot_date=D1, location="10", product_label_sku="9-ab ",
             oo_cases="3", b_t_open_order_cases=None),
    ])
    fc = frame(spark, "demand_forecast", [dict(snapshot_date=D1, forecast_month_year_id="202501",
                                               location_no="0010", product_label_sku_code="9-ab",
                                               adjusted_forecast_cases="4")])
    ex = frame(spark, "exception_report", [dict(snapshot_date=D1, b_p="10", item_number=i)
                                           for i in ["12AB", "12", "AB12", "12-AB", None]])
    got = {(r.ref, r.reason) for r in fg.fg_review_scope(inv, orders, fc, ex).collect()}
    assert got == {("10_123-AB", "on_hand"), ("10_123-CD", "on_hand"), ("10_123AB", "open_orders"),
                   ("10_9ab", "open_orders"), ("10_12AB", "active")}


def test_rm_rules_ids_and_unmapped_sites(spark):
    sites = spark.createDataFrame([(10, 1), (10, 1), (20, None)], "location bigint, campus bigint")
    sites = sites.select("location", "campus", F.lit(None).cast("string").alias("site_name"),
                         F.lit(None).cast("string").alias("country"))
    inv = frame(spark, "inventory_lines", [
        dict(snapshot_date=D1, sheet="RM", campus_no="01", item="00123", current_inventory_balance="5"),
        dict(snapshot_date=D1, sheet="RM", campus_no="1", item="100000", current_inventory_balance="5"),
        dict(snapshot_date=D1, sheet="RM", campus_no="1", item="777", current_inventory_balance="5"),
        dict(snapshot_date=D1, sheet="RM", campus_no="1", item="777", current_inventory_balance="-5"),
    ])
    labels = frame(spark, "label_onhand", [
        dict(snapshot_date=D1, bp="977", item_number="123", mpf="LBL", on_hand="3"),
        dict(snapshot_date=D1, bp="10", item_number="777", mpf="LBL", on_hand="5"),
        dict(snapshot_date=D1, bp="10", item_number="888", mpf="lbl", on_hand="5"),
    ])
    demand = frame(spark, "component_demand", [
        dict(snapshot_date=D1, comp_ref="1-123", mon_a_dep_demand=9.0, mon_b_dep_demand=0.0, mon_c_dep_demand=0.0,
             mon_d_dep_demand=0.0, mon_e_dep_demand=0.0, mon_f_dep_demand=0.0),
        dict(snapshot_date=D1, comp_ref="1-555", mon_a_dep_demand=9.0, mon_b_dep_demand=0.0, mon_c_dep_demand=0.0,
             mon_d_dep_demand=0.0, mon_e_dep_demand=0.0, mon_f_dep_demand=None),
    ])
    ex = frame(spark, "exception_report", [dict(snapshot_date=D1, b_p="10", item_number="0042", mpf_or_line="PKG"),
                                           dict(snapshot_date=D1, b_p="10", item_number="43", mpf_or_line="ING ")])
    got = {(r.ref, r.reason) for r in rm.rm_review_scope(inv, labels, demand, ex, sites).collect()}
    assert got == {("1_123", "stock"), ("1_100000", "stock"), ("1_777", "stock"), ("NA_123", "stock"),
                   ("1_42", "active")}


def test_master_reconciliation_multiplicity(spark):
    report = spark.createDataFrame(
        [(D1, "10-1A"), (D1, "10-1A"), (D1, None), (D1, "10-2A")], "report_date date, ref string")
    master = spark.createDataFrame(
        [("10-1A", "ACTIVE"), (None, "ACTIVE"), ("10-3A", "ACTIVE"), ("10-3A", "ACTIVE"), ("10-2A", "Active")],
        "ship_ref string, from_jde string")
    got = sorted((r.ref or "") for r in health.master_active(report, "ref", master, "ship_ref", "from_jde").collect())
    assert got == ["", "10_1A", "10_1A", "10_3A", "10_3A"]
