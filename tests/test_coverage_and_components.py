"""Stock coverage, safety stock and component demand on small tables made up for the tests."""

import datetime as dt
import random

import pytest

from shelfscope.plans import bill_of_material as bom
from shelfscope.plans import coverage
from shelfscope.sources.schemas import SCHEMAS

DAY = dt.date(2025, 1, 7)


def frame(spark, table, rows):
    """Rows given as dicts; absent columns are null."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def bill(spark, lines):
    return frame(spark, "bom_lines", [
        {"bom_line_id": i, "parent_item": p, "component_item": c, "quantity_per": float(q)} for i, (p, c, q) in enumerate(lines)])


def test_decimals_cause_no_early_stockout(spark):
    stock = frame(spark, "inventory_lines", [
        {"snapshot_date": DAY, "sheet": "FG", "location": "10", "item": i, "current_inventory_balance": "0.3"} for i in ("1A", "2A", "3A")])
    rows = [("1A", m, "0.1") for m in ("202501", "202502", "202503")]
    rows += [("2A", "202501", "0.1"), ("2A", "202502", "-5"), ("2A", "202512", "0.2000000001")]
    forecast = frame(spark, "demand_forecast", [
        {"snapshot_date": DAY, "location_no": "010", "product_label_sku_code": i, "forecast_month_year_id": m, "adjusted_forecast_cases": q}
        for i, m, q in rows])
    got = {r.item: (r.stockout_month, r.excess_cases) for r in coverage.fg_stock_coverage(stock, forecast).collect()}
    assert got == {"1A": (None, 0.0), "2A": (202512, 0.0), "3A": (None, 0.3)}


def test_the_latest_master_row_counts_and_ties_take_the_greatest(spark):
    def at(hour):
        return dt.datetime(2025, 1, 1, hour)

    master = frame(spark, "fg_item_status", [
        {"ship_ref": "010-1A", "from_jde": "ACTIVE", "safety_stock_cases": "5", "updated_at": at(1)},
        {"ship_ref": "10-1A", "from_jde": "ACTIVE", "safety_stock_cases": "7", "updated_at": at(2)},
        {"ship_ref": "10-1A", "from_jde": "ACTIVE", "safety_stock_cases": "9", "updated_at": at(2)},
        {"ship_ref": "10-1A", "from_jde": "ACTIVE", "safety_stock_cases": "n/a", "updated_at": at(3)},
        {"ship_ref": "10-2A", "from_jde": "ACTIVE", "safety_stock_cases": "4", "updated_at": at(1)},
        {"ship_ref": "10-3A", "from_jde": "INACTIVE", "safety_stock_cases": "4", "updated_at": at(1)},
        {"ship_ref": "10-4A", "from_jde": "ACTIVE", "safety_stock_cases": "1", "updated_at": at(1)},
    ])
    lines = frame(spark, "inventory_lines", [
        {"snapshot_date": DAY, "sheet": "FG", "location": "10", "item": i, "current_inventory_balance": q}
        for i, q in (("1A", "3"), ("1A", "3"), ("2A", ""), ("9A", "8"))])
    empty = frame(spark, "rm_item_status", [])
    got = {r.item: (r.safety_stock, r.stock, r.shortfall) for r in coverage.safety_stock_compliance(lines, master, empty).collect()}
    assert got == {"1A": (9.0, 6.0, 3.0), "2A": (4.0, None, None), "4A": (1.0, 0.0, 1.0)}


def requirements(lines):
    """What each finished good takes, by recursion; `lines` has no loop."""
    found = {}

    def walk(root, item, quantity):
        for parent, component, each in lines:
            if parent == item:
                found[root, component] = found.get((root, component), 0) + quantity * each
                walk(root, component, quantity * each)

    for root in {p for p, _, _ in lines if p[-1].isalpha()}:
        walk(root, root, 1)
    return found


def test_coverage_is_split_by_its_rows(spark, monkeypatch):
    monkeypatch.setattr(coverage, "ROWS_TOGETHER", 10)
    stock = frame(spark, "inventory_lines", [
        {"snapshot_date": DAY, "sheet": "FG", "location": "10", "item": f"{i}A", "current_inventory_balance": "5"} for i in range(300)])
    pairs = coverage.fg_stock_coverage(stock, frame(spark, "demand_forecast", []))
    assert pairs.rdd.getNumPartitions() == 8 + 300 // 10
    assert pairs.count() == 300


@pytest.mark.parametrize("seed", [1, 2])
def test_requirements_equal_a_recursive_expansion(spark, seed):
    rng = random.Random(seed)
    items = ["1A", "2B", "3C"] + [str(i) for i in range(100, 112)]
    lines = [(items[i], items[rng.randrange(max(i + 1, 3), len(items))], rng.randint(1, 4)) for i in list(range(11)) * 2]
    got = {(r.item, r.component): r.quantity for r in bom.component_requirements(bill(spark, lines)).collect()}
    assert got == requirements(lines)


def test_lines_on_a_loop_pass_nothing_on(spark):
    loop = [("100", "101", 2), ("101", "102", 2), ("102", "100", 2), ("103", "103", 5)]
    rest = [("1A", "100", 3), ("101", "104", 7), ("1A", "103", 1), ("2B", "101", 1), ("105", "100", 1)]
    lines = bom.component_lines(bill(spark, loop + rest))
    assert {tuple(r) for r in bom.lines_on_loops(lines).collect()} == {(p, c) for p, c, _ in loop}
    got = {(r.item, r.component): r.quantity for r in bom.component_requirements(bill(spark, loop + rest)).collect()}
    assert got == requirements(rest)


def test_demand_reaches_the_components_of_its_campus(spark):
    forecast = frame(spark, "demand_forecast", [
        {"snapshot_date": DAY, "location_no": site, "product_label_sku_code": "1-A", "forecast_month_year_id": month, "adjusted_forecast_cases": "10"}
        for site, month in (("10", "202501"), ("11", "202501"), ("10", "202512"), ("10", "202601"), ("977", "202502"))])
    campuses = frame(spark, "site_campus", [{"location": 10, "campus": 4}, {"location": 11, "campus": 4}])
    lines = bill(spark, [("1-A", "0100", 2), ("100", "200", 0.5)])
    got = {(r.campus, r.item, r.month): r.demand for r in bom.multi_level_component_explosion(forecast, lines, campuses).collect()}
    assert got == {
        ("4", "100", 202501): 40.0, ("4", "200", 202501): 20.0, ("4", "100", 202512): 20.0, ("4", "200", 202512): 10.0,
        (None, "100", 202502): 20.0, (None, "200", 202502): 10.0,
    }
