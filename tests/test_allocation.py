"""Order filling, transfers, purchases and past master status on small tables made up for the tests."""

import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shelfscope.operators.running import with_total_before
from shelfscope.plans import allocation
from shelfscope.plans.master_history import master_status_as_of_report
from shelfscope.sources.schemas import SCHEMAS

DAY = dt.date(2025, 1, 7)


def frame(spark, table, rows):
    """Rows given as dicts; absent columns are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS[table].fields) for r in rows], SCHEMAS[table])


def stock(spark, balances, sheet="FG"):
    return frame(spark, "inventory_lines", [
        {"snapshot_date": DAY, "sheet": sheet, "location": site, "campus_no": site, "item": item, "current_inventory_balance": q}
        for (site, item), q in balances.items()])


def test_running_totals_of_a_key_that_holds_most_rows(spark):
    rng = random.Random(3)
    rows = [(None if i % 3 else i % 7, i, rng.randint(1, 9)) for i in range(3000)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "k int, i int, n int").withColumn("n", F.col("n").cast("decimal(12,2)"))
    got = with_total_before(table, ["k"], [F.col("i").asc()], "n", parts=16).collect()
    before, expected = collections.Counter(), {}
    for k, i, n in sorted(rows, key=lambda r: r[1]):
        expected[i], before[k] = before[k], before[k] + n
    assert {r.i: int(r.before) for r in got} == expected and len(got) == len(rows)


def test_orders_are_filled_by_date_and_share_the_rest(spark):
    def line(number, cases, day, item="1A"):
        return {"snapshot_date": DAY, "order_number": number, "line_number": 1, "location": "010", "product_label_sku": item,
                "oo_cases": cases, "requested_date": day and dt.date(2025, 2, day)}

    orders = frame(spark, "open_order_lines", [
        line(1, "5", None), line(2, "0.2", 3), line(3, "0.4", 2), line(3, "0.4", 2), line(4, "-3", 1), line(5, "2", 1, "2A"), line(6, "1", 1, "3A")])
    held = stock(spark, {("10", "1A"): "0.5", ("10", "2A"): "-4"})
    got = {r.order_number: (r.filled_cases, r.short_cases) for r in allocation.open_order_fill(held, orders).collect()}
    assert got == {3: (0.4, 0.0), 2: (0.1, 0.1), 1: (0.0, 5.0), 5: (0.0, 2.0), 6: (0.0, 1.0)}


@pytest.mark.parametrize("seed", range(3))
def test_transfers_equal_a_greedy_loop(spark, seed):
    rng = random.Random(seed)
    gaps = {(str(site), item): rng.randint(-6, 6) for site in range(10, 22) for item in ("1A", "2A", "3A")}
    held = stock(spark, {k: str(max(g, 0)) for k, g in gaps.items() if g >= 0} | {("99", "1A"): "n/a"})
    forecast = frame(spark, "demand_forecast", [
        {"snapshot_date": DAY, "location_no": site, "product_label_sku_code": item, "forecast_month_year_id": "202503", "adjusted_forecast_cases": str(-g)}
        for (site, item), g in gaps.items() if g < 0])
    expected = {}
    for item in ("1A", "2A", "3A"):
        over = sorted(([g, s] for (s, i), g in gaps.items() if i == item and g > 0), key=lambda x: (-x[0], x[1]))
        under = sorted(([-g, s] for (s, i), g in gaps.items() if i == item and g < 0), key=lambda x: (-x[0], x[1]))
        while over and under:
            moved = min(over[0][0], under[0][0])
            expected[item, over[0][1], under[0][1]] = moved
            for side in (over, under):
                side[0][0] -= moved
                if not side[0][0]:
                    side.pop(0)
    got = allocation.stock_transfer_proposals(held, forecast).collect()
    assert {(r["item"], r.from_location, r.to_location): r.cases for r in got} == expected and len(got) == len(expected)


def test_nothing_is_bought_before_it_is_needed(spark):
    demand = frame(spark, "component_demand", [
        {"snapshot_date": DAY, "comp_ref": ref} | {f"mon_{m}_dep_demand": q for m, q in zip("abcdef", months)}
        for ref, months in {"10-7": (3.0, 3.0, -4.0, 5.0, 0.1, 0.0), "10-8": (1.0, float("nan"), 1.0, 1.0, 1.0, 1.0)}.items()])
    labels = frame(spark, "label_onhand", [{"snapshot_date": DAY, "bp": "4", "item_number": "7", "mpf": "LBL", "on_hand": "1"}])
    sites = spark.createDataFrame([tuple({"location": 4, "campus": 10}.get(f.name) for f in SCHEMAS["site_campus"].fields)], SCHEMAS["site_campus"])
    got = allocation.component_purchase_needs(stock(spark, {("10", "7"): "4"}, "RM"), labels, demand, sites).collect()
    # demand to date less the stock of 5: -2, 1, -3, 2, 2.1, 2.1
    assert {(r["item"], r.month_no): r.purchase for r in got} == {("7", 2): 1.0, ("7", 4): 1.0, ("7", 5): 0.1}


def test_master_changes_after_the_report_day_are_not_known_yet(spark):
    def change(key, status, *at):
        return {"ship_ref": key, "from_jde": status, "updated_at": dt.datetime(2025, 1, *at, tzinfo=dt.timezone.utc)}

    reports = frame(spark, "fg_health_report", [
        {"report_date": dt.date(2025, 1, d), "ref": ref} for d in (7, 7, 14) for ref in ("10-1A", None, "late")])
    master = frame(spark, "fg_item_status", [
        change("10_1A", "OLD", 1), change("10-1A", " ACTIVE", 7, 23, 59), change("10-1A", None, 7, 23, 59), change("10-1A", "GONE", 8),
        change(None, None, 9), change("late", "X", 20)])
    got = master_status_as_of_report(reports, master, frame(spark, "rm_health_report", []), frame(spark, "rm_item_status", [])).collect()
    assert {(r.ref, r.report_date.day): (r.status, r.changed_at is not None) for r in got} == {
        ("10_1A", 7): (" ACTIVE", True), ("10_1A", 14): ("GONE", True), (None, 7): (None, False), (None, 14): (None, True),
        ("late", 7): (None, False), ("late", 14): (None, False)}
    assert len(got) == 6
