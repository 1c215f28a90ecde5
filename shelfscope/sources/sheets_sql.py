"""Reference SQL (DuckDB) for sheet-grid ingest, stated from the layout rules."""

from shelfscope.plans.sqlparts import month, qty

_GRID = """
SELECT file_path, sheet_name, row_no, cells,
       nullif(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1),
                             '^(open_orders|forecast|label_stock|inventory)_', 1), '') AS layout
FROM sheet_rows
"""

_NONEMPTY = f"""
SELECT *, CASE layout WHEN 'label_stock' THEN 6 ELSE 2 END AS banners,
       row_number() OVER (PARTITION BY file_path, sheet_name ORDER BY row_no) AS n
FROM ({_GRID})
WHERE layout IS NOT NULL AND len(list_filter(cells, lambda x: x IS NOT NULL AND trim(x) <> '')) > 0
"""

_SHEETS = f"""
SELECT s.file_path, s.sheet_name, s.layout, h.row_no AS header_row_no, h.cells AS raw_cells, t.row_no AS totals_row_no
FROM (SELECT DISTINCT file_path, sheet_name, layout FROM ({_GRID}) WHERE layout IS NOT NULL) s
LEFT JOIN ({_NONEMPTY}) h ON h.file_path = s.file_path AND h.sheet_name = s.sheet_name AND h.n = h.banners + 1
LEFT JOIN ({_NONEMPTY}) t ON t.file_path = s.file_path AND t.sheet_name = s.sheet_name AND t.n = t.banners + 2
"""

_CLEAN = """regexp_replace(regexp_replace(replace(replace(lower(regexp_replace(trim(coalesce(raw, '')),
    '([a-z0-9])([A-Z])', '\\1_\\2', 'g')), '#', 'number'), '%', 'percent'), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')"""

CLEAN_COLUMN_NAMES_SQL = f"""
WITH cells AS (
  SELECT file_path, sheet_name, CAST(generate_subscripts(raw_cells, 1) AS INTEGER) AS position, unnest(raw_cells) AS raw
  FROM ({_SHEETS}) WHERE raw_cells IS NOT NULL),
b AS (SELECT *, CASE WHEN {_CLEAN} = '' THEN 'x' || position ELSE {_CLEAN} END AS base FROM cells)
SELECT file_path, sheet_name, position, raw,
       CASE WHEN row_number() OVER (PARTITION BY file_path, sheet_name, base ORDER BY position) = 1 THEN base
            ELSE base || '_' || row_number() OVER (PARTITION BY file_path, sheet_name, base ORDER BY position) END AS name
FROM b
"""

_REQUIRED = """
CASE layout
  WHEN 'open_orders' THEN ['location', 'product_label_sku', 'oo_cases', 'b_t_open_order_cases']
  WHEN 'forecast' THEN ['forecast_month_year_id', 'location_no', 'product_label_sku_code', 'adjusted_forecast_cases']
  WHEN 'label_stock' THEN ['bp', 'item_number', 'mpf', 'on_hand']
  ELSE ['item', 'current_inventory_balance']
       || CASE sheet_name WHEN 'FG' THEN ['location'] WHEN 'RM' THEN ['campus_no'] ELSE [] END
END
"""

_HEADER_MAP = f"""
SELECT s.file_path, s.sheet_name, s.layout, s.header_row_no, s.totals_row_no,
       coalesce(n.names, []) AS names,
       list_sort(list_filter({_REQUIRED.replace('layout', 's.layout').replace('sheet_name', 's.sheet_name')},
                             lambda x: NOT list_contains(coalesce(n.names, []), x))) AS missing
FROM ({_SHEETS}) s
LEFT JOIN (SELECT file_path, sheet_name, list(name ORDER BY position) AS names
           FROM ({CLEAN_COLUMN_NAMES_SQL}) GROUP BY 1, 2) n
  ON n.file_path = s.file_path AND n.sheet_name = s.sheet_name
"""

SHEET_HEADER_MAP_SQL = f"SELECT file_path, sheet_name, layout, header_row_no, names, missing FROM ({_HEADER_MAP})"

_DATA = f"""
SELECT g.file_path, g.sheet_name, g.row_no, g.cells, h.layout, h.names, h.missing
FROM ({_GRID}) g JOIN ({_HEADER_MAP}) h ON g.file_path = h.file_path AND g.sheet_name = h.sheet_name
WHERE h.header_row_no IS NOT NULL AND g.row_no > h.header_row_no
  AND len(list_filter(g.cells, lambda x: x IS NOT NULL AND trim(x) <> '')) > 0
  AND NOT (h.layout = 'open_orders' AND g.row_no IS NOT DISTINCT FROM h.totals_row_no)
"""

QUARANTINE_BAD_SHEETS_SQL = f"""
SELECT h.file_path, h.sheet_name, h.layout, h.missing,
       (SELECT count(*) FROM ({_DATA}) d WHERE d.file_path = h.file_path AND d.sheet_name = h.sheet_name) AS data_rows
FROM ({_HEADER_MAP}) h WHERE len(h.missing) > 0
"""


def _cell(name: str) -> str:
    v = f"trim(cells[list_position(names, '{name}')])"
    return f"(CASE WHEN list_position(names, '{name}') IS NOT NULL AND {v} <> '' THEN {v} END)"


def _date() -> str:
    return "TRY_CAST(nullif(regexp_extract(file_path, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2), '') AS DATE)"


def _load(layout: str, cols: list[tuple[str, str]], extra: str = "") -> str:
    sel = []
    for name, kind in cols:
        if kind == "quantity":
            sel.append(f"CAST({qty(_cell(name))} AS DOUBLE) AS {name}")
        elif kind == "month":
            sel.append(f"{month(_cell(name))} AS {name}")
        else:
            sel.append(f"{_cell(name)} AS {name}")
    return f"""
SELECT file_path, sheet_name, row_no, {_date()} AS snapshot_date, {', '.join(sel)}
FROM ({_DATA}) WHERE layout = '{layout}' AND len(missing) = 0 {extra}
"""


LOAD_OPEN_ORDER_SHEETS_SQL = _load("open_orders", [
    ("location", "text"), ("product_label_sku", "text"), ("oo_cases", "quantity"), ("b_t_open_order_cases", "quantity")])
LOAD_FORECAST_SHEETS_SQL = _load("forecast", [
    ("forecast_month_year_id", "month"), ("location_no", "text"), ("product_label_sku_code", "text"),
    ("adjusted_forecast_cases", "quantity")])
LOAD_LABEL_STOCK_SHEETS_SQL = _load("label_stock", [
    ("bp", "text"), ("item_number", "text"), ("mpf", "text"), ("on_hand", "quantity")])
LOAD_INVENTORY_SHEETS_SQL = f"""
SELECT file_path, sheet_name, row_no, snapshot_date,
       CASE WHEN sheet_name = 'FG' THEN location ELSE campus_no END AS site, item, current_inventory_balance
FROM ({_load("inventory", [("location", "text"), ("campus_no", "text"), ("item", "text"),
                          ("current_inventory_balance", "quantity")], "AND sheet_name IN ('FG', 'RM')")})
"""

