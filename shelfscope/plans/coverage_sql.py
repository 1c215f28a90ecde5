"""Reference SQL (DuckDB) for stock coverage and safety stock."""

from shelfscope.plans.sqlparts import DECIMAL, cid, in_horizon, month, nohyphen, qty, qty0

FG_STOCK_COVERAGE_SQL = f"""
WITH stock AS (
  SELECT snapshot_date, {cid('location')} AS location, trim(item) AS item, sum({qty('current_inventory_balance')}) AS net
  FROM inventory_lines WHERE sheet = 'FG' GROUP BY ALL
  HAVING count(*) = count({qty('current_inventory_balance')}) AND sum({qty('current_inventory_balance')}) > 0),
months AS (
  SELECT snapshot_date, {cid('location_no')} AS location, {nohyphen('product_label_sku_code')} AS item,
    {month('forecast_month_year_id')} AS m, greatest(sum({qty0('adjusted_forecast_cases')}), 0) AS cases
  FROM demand_forecast WHERE {in_horizon(month('forecast_month_year_id'), 'snapshot_date')} GROUP BY ALL),
running AS (
  SELECT s.*, m.m, sum(m.cases) OVER (PARTITION BY s.snapshot_date, s.location, s.item ORDER BY m.m) AS total
  FROM stock s LEFT JOIN months m ON s.snapshot_date = m.snapshot_date
    AND s.location IS NOT DISTINCT FROM m.location AND s.item IS NOT DISTINCT FROM m.item)
SELECT snapshot_date, location, item, net::DOUBLE AS net_balance, min(m) FILTER (total > net) AS stockout_month,
  greatest(net - coalesce(max(total), 0), 0)::DOUBLE AS excess_cases
FROM running GROUP BY snapshot_date, location, item, net
"""


def _master(table: str, book: str, key: str, status: str, safety: str) -> str:
    return f"""
  SELECT '{book}' AS book, {cid(f"{key}[:instr({key}, '-') - 1]")} AS location, {cid(f"{key}[instr({key}, '-') + 1:]")} AS item,
    updated_at, {qty(safety)} AS safety_stock
  FROM {table} WHERE instr({key}, '-') > 0 AND {status} = 'ACTIVE' AND {qty(safety)} IS NOT NULL"""


SAFETY_STOCK_COMPLIANCE_SQL = f"""
WITH masters AS ({_master('fg_item_status', 'FG', 'ship_ref', 'from_jde', 'safety_stock_cases')}
  UNION ALL {_master('rm_item_status', 'RM', 'loc_sku', 'product_status', 'safety_stock_qty')}),
latest AS (
  SELECT book, location, item, safety_stock FROM masters
  QUALIFY row_number() OVER (PARTITION BY book, location, item ORDER BY updated_at DESC, safety_stock DESC) = 1),
stock AS (
  SELECT sheet AS book, snapshot_date, {cid('location')} AS location, {cid('item')} AS item,
    CASE WHEN count(*) = count({qty('current_inventory_balance')}) THEN sum({qty('current_inventory_balance')}) END AS stock, true AS held
  FROM inventory_lines GROUP BY ALL),
due AS (
  SELECT l.book, w.snapshot_date, l.location, l.item, l.safety_stock, CASE WHEN s.held THEN s.stock ELSE 0::{DECIMAL} END AS stock
  FROM latest l JOIN (SELECT DISTINCT sheet AS book, snapshot_date FROM inventory_lines) w USING (book)
  LEFT JOIN stock s ON s.book = l.book AND s.snapshot_date = w.snapshot_date AND s.location = l.location AND s.item = l.item)
SELECT book, snapshot_date, location, item, safety_stock::DOUBLE AS safety_stock, stock::DOUBLE AS stock,
  CASE WHEN stock IS NOT NULL THEN greatest(safety_stock - stock, 0)::DOUBLE END AS shortfall
FROM due
"""
