"""Approximate results against exact counts, and the fused review list against a brute-force build."""

import datetime as dt
import math
import os
from decimal import Decimal, InvalidOperation

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfscope import jobs
from shelfscope.plans import finished_goods as fg
from shelfscope.sources.schemas import SCHEMAS


@pytest.fixture(scope="module")
def mid(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_distinct_items_within_five_percent(spark, mid):
    approx = {(r.snapshot_date, r.location): r.approx_items for r in jobs.approx_scope_distinct_items(spark, mid).collect()}
    exact = {(r.snapshot_date, r.location): r.n for r in jobs.fg_review_scope(spark, mid).groupBy(
        "snapshot_date", "location").agg(F.countDistinct("item").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact if exact[k])


def test_approx_site_item_pairs_within_five_percent(spark, mid):
    got = jobs.approx_site_item_pairs(spark, mid).collect()
    forecast = spark.read.parquet(f"{mid}/demand_forecast.parquet")
    exact = {(r.snapshot_date, r.location): (r.n, r.rows) for r in forecast.select(
        "snapshot_date", fg.canonical_id("location_no").alias("location"),
        fg.strip_hyphens("product_label_sku_code").alias("item")).groupBy("snapshot_date", "location").agg(
        F.countDistinct("item").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    assert {(r.snapshot_date, r.location) for r in got} == set(exact)
    for r in got:
        n, rows = exact[(r.snapshot_date, r.location)]
        assert r.rows == rows and abs(r.approx_items - n) <= 0.05 * max(n, 1)


def test_approx_quartiles_rank_tolerance(spark, mid):
    net = jobs.fg_net_stock(spark, mid).where(F.col("net_balance").isNotNull())
    groups = {}
    for r in net.collect():
        groups.setdefault((r.snapshot_date, r.location), []).append(r.net_balance)
    for r in jobs.approx_balance_quartiles(spark, mid).collect():
        values = sorted(groups[(r.snapshot_date, r.location)])
        n = len(values)
        assert r.n == n
        slack = math.ceil(0.01 * n)
        for p, got in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
        assert r.interquartile_range == pytest.approx(r.q3 - r.q1)


# ---------------------------------------------------------------- properties

D = dt.date(2025, 1, 7)
SITES = st.sampled_from(["10", "010", " 10", "20", None, "A7"])
ITEMS = st.sampled_from(["1AB", "1-AB", "1ab", "2AB", None])
QTY = st.sampled_from(["5", "-5", "0.0", " 3 ", "", "NaN", "1,250", None, "2.25"])


def _q(text):
    if text is None:
        return None
    t = text.strip(" ")
    try:
        if not t or not all(ch.isdigit() or ch in "+-." for ch in t):
            return None
        return Decimal(t)
    except InvalidOperation:
        return None


def _site(text):
    if text is None:
        return None
    t = text.strip(" ")
    return (t.lstrip("0") or "0") if t.isdigit() else t


def brute_force_scope(inventory, orders):
    stock, cases = {}, {}
    for site, item, bal in inventory:
        key = (_site(site), None if item is None else item.strip(" "))
        stock.setdefault(key, []).append(_q(bal))
    for site, sku, oo, bt in orders:
        key = (_site(site), None if sku is None else sku.strip(" ").replace("-", ""))
        cases[key] = cases.get(key, Decimal(0)) + (_q(oo) or 0) + (_q(bt) or 0)
    out = {}
    for key, values in stock.items():
        if all(v is not None for v in values) and sum(values) > 0:
            out[key] = "on_hand"
    for key, total in cases.items():
        if total > 0 and key not in out:
            out[key] = "open_orders"
    return out


@settings(max_examples=12, deadline=None)
@given(
    inventory=st.lists(st.tuples(SITES, ITEMS, QTY), max_size=12),
    orders=st.lists(st.tuples(SITES, ITEMS, QTY, QTY), max_size=12),
    partitions=st.integers(min_value=1, max_value=5),
)
def test_scope_equals_brute_force_whatever_the_partitioning(spark, inventory, orders, partitions):
    inv = spark.createDataFrame(
        [(D, "FG", s, None, i, None, None, b, None, None) for s, i, b in inventory], SCHEMAS["inventory_lines"]
    ).repartition(partitions)
    ords = spark.createDataFrame(
        [(1, n, D, s, i, "CO", a, b, None, None) for n, (s, i, a, b) in enumerate(orders)], SCHEMAS["open_order_lines"]
    ).repartition(partitions)
    empty_fc = spark.createDataFrame([], SCHEMAS["demand_forecast"])
    empty_ex = spark.createDataFrame([], SCHEMAS["exception_report"])
    got = fg.fg_review_scope(inv, ords, empty_fc, empty_ex).collect()
    keys = [(r.location, r.item) for r in got]
    assert len(keys) == len(set(keys))
    assert {(r.location, r.item): r.reason for r in got} == brute_force_scope(inventory, orders)


def test_master_reconciliation_as_a_set_is_the_active_keys(spark, mid):
    from shelfscope.functions.text import dashes_to_underscores

    recon = jobs.fg_master_active(spark, mid)
    weeks = {r[0] for r in spark.read.parquet(f"{mid}/fg_health_report.parquet").select("report_date").distinct().collect()}
    active = {r[0] for r in spark.read.parquet(f"{mid}/fg_item_status.parquet").where(F.col("from_jde") == "ACTIVE")
              .select(dashes_to_underscores("ship_ref")).distinct().collect()}
    got = {}
    for r in recon.collect():
        got.setdefault(r.report_date, set()).add(r.ref)
    assert set(got) == weeks
    assert all(keys == active for keys in got.values())


RM_IDS = st.sampled_from(["1", "01", " 1", "2", "A", None])
RM_ITEMS = st.sampled_from(["123", "0123", "77", "77-X", None])
SITES_RM = st.sampled_from(["10", "010", "20", "977", None])
LOOKUP = [(10, 1), (10, 1), (20, 2), (30, None)]
MONTH = st.sampled_from([0.0, 1.5, -2.0, None])


def brute_force_rm(inventory, labels, demand, lookup):
    campuses = {}
    for loc, campus in lookup:
        campuses.setdefault(str(loc), set()).add(None if campus is None else str(campus))
    stock, out = {}, {}
    for campus, item, bal in inventory:
        stock.setdefault((_site(campus), _site(item)), []).append(_q(bal))
    for key, values in stock.items():
        if all(v is not None for v in values) and sum(values) > 0:
            out[key] = "stock"
    for site, item, mpf, qty in labels:
        q = _q(qty)
        if mpf == "LBL" and q is not None and q > 0:
            for campus in campuses.get(_site(site), {None}):
                out.setdefault((campus, _site(item)), "stock")
    for ref, months in demand:
        if all(m is not None for m in months) and sum(Decimal(str(m)) for m in months) > 0:
            parts = ref.split("-") if ref is not None else [None]
            campus = _site(parts[0])
            item = _site(parts[1]) if len(parts) > 1 else None
            out.setdefault((campus, item), "dependent_demand")
    return out


@settings(max_examples=10, deadline=None)
@given(
    inventory=st.lists(st.tuples(RM_IDS, RM_ITEMS, QTY), max_size=10),
    labels=st.lists(st.tuples(SITES_RM, RM_ITEMS, st.sampled_from(["LBL", "lbl", "PKG", None]), QTY), max_size=8),
    demand=st.lists(st.tuples(st.sampled_from(["1-123", "01-0123", "2-77-X", "TOTAL", None]),
                              st.tuples(MONTH, MONTH, MONTH, MONTH, MONTH, MONTH)), max_size=8),
)
def test_rm_scope_equals_brute_force(spark, inventory, labels, demand):
    from shelfscope.plans import raw_materials as rm

    inv = spark.createDataFrame([(D, "RM", None, c, i, None, None, b, None, None) for c, i, b in inventory],
                                SCHEMAS["inventory_lines"])
    lab = spark.createDataFrame([(D, s, i, m, q, None, None) for s, i, m, q in labels], SCHEMAS["label_onhand"])
    dem = spark.createDataFrame([(D, r, None, *m) for r, m in demand], SCHEMAS["component_demand"])
    ex = spark.createDataFrame([], SCHEMAS["exception_report"])
    sites = spark.createDataFrame([(loc, c, None, None) for loc, c in LOOKUP], SCHEMAS["site_campus"])
    got = {(r.location, r.item): r.reason for r in rm.rm_review_scope(inv, lab, dem, ex, sites).collect()}
    assert got == brute_force_rm(inventory, labels, demand, LOOKUP)
