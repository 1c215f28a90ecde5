"""Reference SQL (DuckDB) for the cross-week and cross-source analyses."""

from shelfscope.plans.finished_goods_sql import (
    FG_FORECAST_SQL,
    FG_ON_HAND_SQL,
    FG_OPEN_ORDER_CASES_SQL,
    FG_OPEN_ORDERS_SQL,
    FG_ACTIVE_SQL,
    FG_REVIEW_SCOPE_SQL,
    _FG_STOCK_GROUPS,
)
from shelfscope.plans.health_sql import FG_HEALTH_SCOPE_SQL
from shelfscope.plans.raw_materials_sql import (
    RM_ACTIVE_SQL,
    RM_DEPENDENT_DEMAND_SQL,
    RM_REVIEW_SCOPE_SQL,
    RM_STOCKED_SQL,
)
from shelfscope.plans.sqlparts import cid, month, nohyphen, qty0, underscored

BOOK_SCOPES = f"""
SELECT 'FG' AS book, snapshot_date, location AS site, item, ref, reason FROM ({FG_REVIEW_SCOPE_SQL})
UNION ALL SELECT 'RM', snapshot_date, location, item, ref, reason FROM ({RM_REVIEW_SCOPE_SQL})
"""

FG_WEEKS = """
SELECT snapshot_date AS week FROM inventory_lines UNION SELECT snapshot_date FROM open_order_lines
UNION SELECT snapshot_date FROM demand_forecast UNION SELECT snapshot_date FROM exception_report
"""

BOOK_WEEKS = f"""
SELECT book, week, CAST(dense_rank() OVER (PARTITION BY book ORDER BY week) - 1 AS INTEGER) AS i FROM (
  SELECT DISTINCT 'FG' AS book, week FROM ({FG_WEEKS})
  UNION SELECT DISTINCT 'RM', snapshot_date FROM (
    SELECT snapshot_date FROM inventory_lines UNION SELECT snapshot_date FROM label_onhand
    UNION SELECT snapshot_date FROM component_demand UNION SELECT snapshot_date FROM exception_report))
"""

SCOPE_REASON_SUMMARY_SQL = f"""
SELECT book, snapshot_date, site, reason, count(*) AS pairs FROM ({BOOK_SCOPES}) GROUP BY ALL
"""

SCOPE_RULE_OVERLAP_SQL = f"""
WITH f AS (
  SELECT snapshot_date, location, item, 1 AS r FROM ({FG_ON_HAND_SQL})
  UNION ALL SELECT snapshot_date, location, item, 2 FROM ({FG_OPEN_ORDERS_SQL})
  UNION ALL SELECT snapshot_date, location, item, 3 FROM ({FG_FORECAST_SQL})
  UNION ALL SELECT snapshot_date, location, item, 4 FROM ({FG_ACTIVE_SQL})),
fr AS (
  SELECT snapshot_date, concat_ws('+',
      CASE WHEN bool_or(r = 1) THEN 'on_hand' END, CASE WHEN bool_or(r = 2) THEN 'open_orders' END,
      CASE WHEN bool_or(r = 3) THEN 'forecast' END, CASE WHEN bool_or(r = 4) THEN 'active' END) AS rules
  FROM f GROUP BY snapshot_date, location, item),
r AS (
  SELECT snapshot_date, campus, item, 1 AS r FROM ({RM_STOCKED_SQL})
  UNION ALL SELECT snapshot_date, campus, item, 2 FROM ({RM_DEPENDENT_DEMAND_SQL})
  UNION ALL SELECT snapshot_date, campus, item, 3 FROM ({RM_ACTIVE_SQL})),
rr AS (
  SELECT snapshot_date, concat_ws('+',
      CASE WHEN bool_or(r = 1) THEN 'stock' END, CASE WHEN bool_or(r = 2) THEN 'dependent_demand' END,
      CASE WHEN bool_or(r = 3) THEN 'active' END) AS rules
  FROM r GROUP BY snapshot_date, campus, item)
SELECT 'FG' AS book, snapshot_date, rules, count(*) AS pairs FROM fr GROUP BY ALL
UNION ALL SELECT 'RM', snapshot_date, rules, count(*) FROM rr GROUP BY ALL
"""

SCOPE_WEEK_CHANGES_SQL = f"""
WITH s AS ({BOOK_SCOPES}), w AS ({BOOK_WEEKS}),
si AS (SELECT s.book, s.site, s.item, s.reason, w.i FROM s JOIN w ON s.book = w.book AND s.snapshot_date = w.week)
SELECT w.book, w.week AS snapshot_date, c.site, c.item, 'added' AS change, c.reason
FROM w JOIN si c ON c.book = w.book AND c.i = w.i
WHERE w.i >= 1 AND NOT EXISTS (SELECT 1 FROM si o WHERE o.book = w.book AND o.i = w.i - 1
  AND o.site IS NOT DISTINCT FROM c.site AND o.item IS NOT DISTINCT FROM c.item)
UNION ALL
SELECT w.book, w.week, o.site, o.item, 'removed', o.reason
FROM w JOIN si o ON o.book = w.book AND o.i = w.i - 1
WHERE NOT EXISTS (SELECT 1 FROM si c WHERE c.book = w.book AND c.i = w.i
  AND c.site IS NOT DISTINCT FROM o.site AND c.item IS NOT DISTINCT FROM o.item)
"""

SCOPE_STREAKS_SQL = f"""
WITH s AS ({BOOK_SCOPES}), w AS ({BOOK_WEEKS}),
si AS (SELECT s.book, s.site, s.item, s.snapshot_date, w.i,
              w.i - row_number() OVER (PARTITION BY s.book, s.site, s.item ORDER BY w.i) AS g
       FROM s JOIN w ON s.book = w.book AND s.snapshot_date = w.week)
SELECT book, site, item, min(snapshot_date) AS streak_start, max(snapshot_date) AS streak_end,
       CAST(count(*) AS INTEGER) AS weeks
FROM si GROUP BY book, site, item, g
"""

REVIEW_SCOPE_UPSERT_SQL = f"""
WITH s AS ({BOOK_SCOPES}),
latest AS (SELECT book, max(week) AS d FROM ({BOOK_WEEKS}) GROUP BY book)
SELECT s.book, s.site, s.item, coalesce(s.site, 'NA') || '_' || coalesce(s.item, 'NA') AS ref,
       min(s.snapshot_date) AS first_in_scope, max(s.snapshot_date) AS last_in_scope,
       CAST(count(DISTINCT s.snapshot_date) AS INTEGER) AS weeks_in_scope,
       max(s.snapshot_date) = any_value(latest.d) AS in_latest,
       arg_max(s.reason, s.snapshot_date) AS last_reason
FROM s JOIN latest ON s.book = latest.book
GROUP BY s.book, s.site, s.item
"""

ACTIVE_MASTER_WITHOUT_ACTIVITY_SQL = f"""
WITH k AS (SELECT DISTINCT {underscored('ship_ref')} AS ref FROM fg_item_status
           WHERE from_jde = 'ACTIVE' AND ship_ref IS NOT NULL),
w AS ({FG_WEEKS}),
busy AS (SELECT snapshot_date, ref FROM ({FG_ON_HAND_SQL}) UNION SELECT snapshot_date, ref FROM ({FG_OPEN_ORDERS_SQL})
         UNION SELECT snapshot_date, ref FROM ({FG_FORECAST_SQL}))
SELECT w.week AS snapshot_date, k.ref FROM w CROSS JOIN k
WHERE w.week IS NOT NULL AND NOT EXISTS (SELECT 1 FROM busy b WHERE b.snapshot_date = w.week AND b.ref = k.ref)
"""

INACTIVE_MASTER_WITH_STOCK_SQL = f"""
WITH m AS (SELECT {underscored('ship_ref')} AS k,
                  coalesce(list_sort(list(DISTINCT from_jde) FILTER (WHERE from_jde IS NOT NULL)), []) AS statuses
           FROM fg_item_status WHERE ship_ref IS NOT NULL GROUP BY 1
           HAVING NOT coalesce(bool_or(from_jde = 'ACTIVE'), false)),
s AS (SELECT snapshot_date, coalesce(location, 'NA') || '_' || coalesce(item, 'NA') AS ref,
             CAST(readable_sum AS DOUBLE) AS net_balance
      FROM ({_FG_STOCK_GROUPS}) WHERE null_lines = 0 AND readable_sum > 0)
SELECT s.snapshot_date, s.ref, m.statuses, s.net_balance FROM s JOIN m ON s.ref = m.k
"""

OPEN_ORDERS_WITHOUT_FORECAST_SQL = f"""
SELECT o.snapshot_date, o.location, o.item, o.ref, c.customer_cases + c.transfer_cases AS cases
FROM ({FG_OPEN_ORDERS_SQL}) o
JOIN ({FG_OPEN_ORDER_CASES_SQL}) c ON o.snapshot_date = c.snapshot_date
  AND o.location IS NOT DISTINCT FROM c.location AND o.item IS NOT DISTINCT FROM c.item
WHERE NOT EXISTS (SELECT 1 FROM ({FG_FORECAST_SQL}) f WHERE f.snapshot_date = o.snapshot_date
  AND f.location IS NOT DISTINCT FROM o.location AND f.item IS NOT DISTINCT FROM o.item)
"""

FORECAST_REVISION_CHANGES_SQL = f"""
WITH c AS (
  SELECT snapshot_date, {cid('location_no')} AS location, {nohyphen('product_label_sku_code')} AS item,
         {month('forecast_month_year_id')} AS forecast_month, sum({qty0('adjusted_forecast_cases')}) AS cases
  FROM demand_forecast WHERE {month('forecast_month_year_id')} IS NOT NULL GROUP BY ALL),
w AS (SELECT week, CAST(dense_rank() OVER (ORDER BY week) AS INTEGER) AS i
      FROM (SELECT DISTINCT snapshot_date AS week FROM demand_forecast WHERE snapshot_date IS NOT NULL)),
ci AS (SELECT c.*, w.i FROM c JOIN w ON c.snapshot_date = w.week)
SELECT cur.snapshot_date, cur.location, cur.item, cur.forecast_month,
       CAST(prev.cases AS DOUBLE) AS previous_cases, CAST(cur.cases AS DOUBLE) AS cases,
       CAST(cur.cases - prev.cases AS DOUBLE) AS change
FROM ci cur JOIN ci prev ON prev.i = cur.i - 1 AND prev.location IS NOT DISTINCT FROM cur.location
  AND prev.item IS NOT DISTINCT FROM cur.item AND prev.forecast_month = cur.forecast_month
WHERE cur.cases <> prev.cases
"""

TOP_ORDER_ITEMS_SQL = f"""
SELECT snapshot_date, CAST(rank AS INTEGER) AS rank, item, lines, sites FROM (
  SELECT snapshot_date, item, lines, sites,
         row_number() OVER (PARTITION BY snapshot_date ORDER BY lines DESC, item ASC NULLS LAST) AS rank
  FROM (SELECT snapshot_date, {nohyphen('product_label_sku')} AS item, count(*) AS lines,
               count(DISTINCT {cid('location')}) AS sites
        FROM open_order_lines GROUP BY 1, 2))
WHERE rank <= 20
"""

V1_V2_SCOPE_RECONCILIATION_SQL = f"""
WITH h AS (SELECT report_date AS d, ref FROM ({FG_HEALTH_SCOPE_SQL}) WHERE ref IS NOT NULL),
s AS (SELECT snapshot_date AS d, ref FROM ({FG_REVIEW_SCOPE_SQL}) WHERE ref IS NOT NULL),
common AS (SELECT week AS d FROM ({FG_WEEKS}) INTERSECT SELECT report_date FROM fg_health_report)
SELECT d AS snapshot_date, ref, 'health_only' AS side FROM h WHERE d IN (SELECT d FROM common)
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.d = h.d AND s.ref = h.ref)
UNION ALL
SELECT d, ref, 'source_only' FROM s WHERE d IN (SELECT d FROM common)
  AND NOT EXISTS (SELECT 1 FROM h WHERE h.d = s.d AND h.ref = s.ref)
"""
