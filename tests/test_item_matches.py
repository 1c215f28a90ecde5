"""Misspelled items and held-up finished goods against plain loops, on tables made up for the tests."""

import datetime as dt
import itertools
import random
from types import SimpleNamespace

import pytest

from shelfscope.plans import bill_of_material as bom
from shelfscope.plans.item_matches import unknown_item_suggestions
from shelfscope.sources.schemas import SCHEMAS

TABLES = ("inventory_lines", "open_order_lines", "demand_forecast", "exception_report", "label_onhand", "component_demand", "fg_item_status", "rm_item_status")


def frame(spark, table, rows):
    """Rows given as dicts; absent columns are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS[table].fields) for r in rows], SCHEMAS[table])


def one_edit(a, b):
    """All texts one edit away from `a` over the letters in use, `b` among them or not."""
    letters = set(b)
    edits = {a[:i] + a[i + 1:] for i in range(len(a))} | {a[:i] + x + a[i:] for i in range(len(a) + 1) for x in letters}
    edits |= {a[:i] + x + a[i + 1:] for i in range(len(a)) for x in letters} | {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    return b in edits


def test_all_items_one_edit_away_are_suggested(spark):
    rng = random.Random(1)
    texts = sorted({"".join(rng.choices("abAé7", k=rng.randint(1, 5))) for _ in range(260)})
    used, known = texts[::2], texts[1::2]
    tables = {t: [] for t in TABLES}
    tables["inventory_lines"] = [{"item": x} for x in used + used[:3] + ["", None, " - "]]
    tables["fg_item_status"] = [{"ship_ref": f"10-{x}"} for x in known] + [{"ship_ref": None}, {"ship_ref": "ab"}]
    got = unknown_item_suggestions(SimpleNamespace(**{t: frame(spark, t, rows) for t, rows in tables.items()})).collect()
    expected = {}
    for a, b in itertools.product(used, known):
        x, y = (t.replace("A", "a") for t in (a, b))
        if x == y or one_edit(x, y):
            expected[a, b] = (int(x != y), 2 if a in used[:3] else 1)
    assert {(r["item"], r.suggested_item): (r.edits, r.lines) for r in got} == expected and len(got) == len(expected)


@pytest.mark.parametrize("seed", range(2))
def test_missing_components_reach_all_finished_goods_above_them(spark, seed):
    rng = random.Random(seed)
    names = [str(i) for i in range(1, 13)] + [f"{i}A" for i in range(1, 7)]
    lines = [(rng.choice(names), rng.choice(names)) for _ in range(30)]
    bill = frame(spark, "bom_lines", [
        {"bom_line_id": i, "parent_item": f"0{p}" if p.isdigit() else f"{p[:-1]}-A", "component_item": c, "quantity_per": 1.0}
        for i, (p, c) in enumerate(lines + lines[:4])] + [
        {"bom_line_id": 100, "parent_item": "9Z", "component_item": "1", "quantity_per": q} for q in (0.0, None, float("nan"))])
    day = dt.date(2025, 1, 7)
    missing = spark.createDataFrame([(day, c, i) for c in ("10", None) for i in ("1", "2", "3", "1A", None)], "snapshot_date date, campus string, item string")
    expected = {}
    for item in ("1", "2", "3", "1A"):
        seen, level, depth = {item}, {item}, 0
        while level:
            depth += 1
            level = {p for p, c in lines if c in level} - seen
            seen |= level
            expected |= {(campus, item, p): depth for p in level if not p.isdigit() for campus in ("10", None)}
    got = bom.component_shortage_impact(missing, bill).collect()
    assert {(r.campus, r["item"], r.finished_item): r.levels for r in got} == expected and len(got) == len(expected)
