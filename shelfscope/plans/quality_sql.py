"""Reference SQL (DuckDB) for the extract-quality checks."""

from shelfscope.plans.sqlparts import FG_SHAPE, RM_SHAPE, cid, qty, readable


def _audit(table: str, column: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, snapshot_date, count(*) AS rows,
       count(*) FILTER (WHERE {column} IS NULL) AS nulls,
       count(*) FILTER (WHERE {column} IS NOT NULL AND NOT {readable(column)}) AS unreadable
FROM {table} GROUP BY snapshot_date
"""


QUANTITY_TEXT_AUDIT_SQL = " UNION ALL ".join([
    _audit("inventory_lines", "current_inventory_balance"),
    _audit("open_order_lines", "oo_cases"),
    _audit("open_order_lines", "b_t_open_order_cases"),
    _audit("demand_forecast", "adjusted_forecast_cases"),
    _audit("label_onhand", "on_hand"),
])


def _dups(table: str, week: str) -> str:
    return f"""
SELECT '{table}' AS table_name, a.snapshot_date, a.rows, d.distinct_rows, a.rows - d.distinct_rows AS extra_copies
FROM (SELECT {week} AS snapshot_date, count(*) AS rows FROM {table} GROUP BY 1) a
JOIN (SELECT {week} AS snapshot_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {table}) GROUP BY 1) d
  USING (snapshot_date)
"""


DUPLICATE_EXTRACT_ROWS_SQL = " UNION ALL ".join([
    _dups(t, w) for t, w in [
        ("inventory_lines", "snapshot_date"), ("open_order_lines", "snapshot_date"),
        ("demand_forecast", "snapshot_date"), ("exception_report", "snapshot_date"),
        ("label_onhand", "snapshot_date"), ("component_demand", "snapshot_date"),
        ("fg_health_report", "report_date"), ("rm_health_report", "report_date"),
    ]
])


def _late(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, snapshot_date, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at >= (CAST(snapshot_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC')) AS late_rows,
       max(loaded_at) AT TIME ZONE 'UTC' AS last_loaded_at
FROM {table} GROUP BY snapshot_date
"""


LATE_ARRIVING_LINES_SQL = " UNION ALL ".join(
    _late(t) for t in ("inventory_lines", "open_order_lines", "demand_forecast", "label_onhand")
)

FG_ITEM_SHAPE_EXCEPTIONS_SQL = f"""
SELECT snapshot_date, {cid('b_p')} AS location, trim(item_number) AS item_number, count(*) AS rows,
       coalesce(list_sort(list(DISTINCT mpf_or_line) FILTER (WHERE mpf_or_line IS NOT NULL)), []) AS classes
FROM exception_report
WHERE NOT coalesce(regexp_matches(trim(item_number), {FG_SHAPE}), false)
  AND NOT coalesce(regexp_matches(trim(item_number), {RM_SHAPE}), false)
GROUP BY ALL
"""


def _net(book: str, sheet: str, site: str, item: str) -> str:
    return f"""
SELECT '{book}' AS book, snapshot_date, site, item, CAST(s AS DOUBLE) AS net_balance, lines FROM (
  SELECT snapshot_date, {site} AS site, {item} AS item, count(*) AS lines,
         count(*) FILTER (WHERE NOT {readable('current_inventory_balance')}) AS bad,
         sum({qty('current_inventory_balance')}) AS s
  FROM inventory_lines WHERE sheet = '{sheet}' GROUP BY ALL)
WHERE bad = 0 AND s < 0
"""


NEGATIVE_NET_STOCK_SQL = (
    _net("FG", "FG", cid("location"), "trim(item)") + " UNION ALL " + _net("RM", "RM", cid("campus_no"), cid("item"))
)

HELD_STOCK_BY_STATUS_SQL = f"""
SELECT sheet, snapshot_date,
       CASE WHEN sheet = 'RM' THEN {cid('campus_no')} ELSE trim(location) END AS site,
       CASE WHEN sheet = 'RM' THEN {cid('item')} ELSE trim(item) END AS item,
       lot_status_code, CAST(sum({qty('current_inventory_balance')}) AS DOUBLE) AS balance, count(*) AS lines
FROM inventory_lines GROUP BY ALL
"""

INVENTORY_ON_TIME_BALANCES_SQL = f"""
SELECT sheet, snapshot_date, site, item,
       CAST(CASE WHEN count(*) FILTER (WHERE on_time) > 0 AND count(*) FILTER (WHERE on_time AND q IS NULL) = 0
                 THEN sum(q) FILTER (WHERE on_time) END AS DOUBLE) AS on_time_balance,
       count(*) FILTER (WHERE NOT on_time) AS late_lines
FROM (SELECT sheet, snapshot_date,
             CASE WHEN sheet = 'RM' THEN {cid('campus_no')} ELSE trim(location) END AS site,
             CASE WHEN sheet = 'RM' THEN {cid('item')} ELSE trim(item) END AS item,
             loaded_at < (CAST(snapshot_date + 2 AS TIMESTAMP) AT TIME ZONE 'UTC') AS on_time,
             {qty('current_inventory_balance')} AS q
      FROM inventory_lines)
GROUP BY ALL
"""
