"""Reference SQL (DuckDB) for order filling, transfers, purchases and the master status of a day."""

from shelfscope.plans.sqlparts import DECIMAL, cid, in_horizon, month, nohyphen, piece, qty, qty0, underscored

_FG_NET = f"""
  SELECT snapshot_date, {cid('location')} AS location, trim(item) AS item,
    CASE WHEN count(*) = count({qty('current_inventory_balance')}) THEN sum({qty('current_inventory_balance')}) END AS net
  FROM inventory_lines WHERE sheet = 'FG' GROUP BY ALL"""

OPEN_ORDER_FILL_SQL = f"""
WITH stock AS ({_FG_NET}),
lines AS (
  SELECT DISTINCT ON (snapshot_date, order_number, line_number) snapshot_date, order_number, line_number, {cid('location')} AS location,
    {nohyphen('product_label_sku')} AS item, requested_date, {qty0('oo_cases')} + {qty0('b_t_open_order_cases')} AS cases
  FROM open_order_lines),
queued AS (
  SELECT *, sum(cases) OVER (PARTITION BY snapshot_date, location, item ORDER BY requested_date NULLS LAST, order_number, line_number) AS upto
  FROM lines WHERE cases > 0),
filled AS (
  SELECT q.*, least(q.cases, greatest(greatest(coalesce(s.net, 0), 0) - (q.upto - q.cases), 0)) AS filled
  FROM queued q LEFT JOIN stock s ON q.snapshot_date = s.snapshot_date
    AND q.location IS NOT DISTINCT FROM s.location AND q.item IS NOT DISTINCT FROM s.item)
SELECT snapshot_date, order_number, line_number, location, item, requested_date,
  cases::DOUBLE AS cases, filled::DOUBLE AS filled_cases, (cases - filled)::DOUBLE AS short_cases
FROM filled
"""

STOCK_TRANSFER_PROPOSALS_SQL = f"""
WITH stock AS ({_FG_NET}),
months AS (
  SELECT snapshot_date, {cid('location_no')} AS location, {nohyphen('product_label_sku_code')} AS item,
    {month('forecast_month_year_id')} AS m, greatest(sum({qty0('adjusted_forecast_cases')}), 0) AS cases
  FROM demand_forecast WHERE {in_horizon(month('forecast_month_year_id'), 'snapshot_date')}
  GROUP BY ALL),
forecast AS (SELECT snapshot_date, location, item, sum(cases) AS cases FROM months GROUP BY ALL),
gaps AS (
  SELECT snapshot_date, location, item, CASE WHEN s.item IS NULL THEN 0 ELSE s.net END - coalesce(f.cases, 0) AS gap
  FROM (SELECT * FROM stock WHERE location IS NOT NULL AND item IS NOT NULL) s
  FULL JOIN (SELECT * FROM forecast WHERE location IS NOT NULL AND item IS NOT NULL) f USING (snapshot_date, location, item)),
spans AS (
  SELECT *, sum(abs(gap)) OVER (PARTITION BY snapshot_date, item, gap > 0 ORDER BY abs(gap) DESC, location) AS upto
  FROM gaps WHERE gap <> 0)
SELECT a.snapshot_date, a.item, a.location AS from_location, b.location AS to_location,
  (least(a.upto, b.upto) - greatest(a.upto - a.gap, b.upto + b.gap))::DOUBLE AS cases
FROM spans a JOIN spans b ON a.snapshot_date = b.snapshot_date AND a.item = b.item AND a.gap > 0 AND b.gap < 0
  AND least(a.upto, b.upto) > greatest(a.upto - a.gap, b.upto + b.gap)
"""

_MONTHS = [f"TRY_CAST(mon_{m}_dep_demand AS {DECIMAL})" for m in "abcdef"]

COMPONENT_PURCHASE_NEEDS_SQL = f"""
WITH demand AS (
  SELECT snapshot_date, {cid(piece('comp_ref', 1))} AS campus, {cid(piece('comp_ref', 2))} AS item,
    unnest([1, 2, 3, 4, 5, 6]) AS month_no, unnest([{', '.join(_MONTHS)}]) AS cases
  FROM component_demand WHERE {' AND '.join(f'{m} IS NOT NULL' for m in _MONTHS)}),
monthly AS (SELECT snapshot_date, campus, item, month_no, sum(cases) AS cases FROM demand GROUP BY ALL),
net AS (
  SELECT snapshot_date, {cid('campus_no')} AS campus, {cid('item')} AS item,
    CASE WHEN count(*) = count({qty('current_inventory_balance')}) THEN sum({qty('current_inventory_balance')}) END AS q
  FROM inventory_lines WHERE sheet = 'RM' GROUP BY ALL),
labels AS (
  SELECT l.snapshot_date, m.campus, {cid('l.item_number')} AS item, sum({qty('l.on_hand')}) AS q
  FROM label_onhand l LEFT JOIN (SELECT DISTINCT CAST(location AS VARCHAR) AS site, CAST(campus AS VARCHAR) AS campus FROM site_campus) m
    ON {cid('l.bp')} = m.site
  WHERE l.mpf = 'LBL' GROUP BY ALL),
stock AS (SELECT snapshot_date, campus, item, sum(q) AS q FROM (SELECT * FROM net UNION ALL SELECT * FROM labels) GROUP BY ALL),
missing AS (
  SELECT d.snapshot_date, d.campus, d.item, d.month_no,
    sum(d.cases) OVER (PARTITION BY d.snapshot_date, d.campus, d.item ORDER BY d.month_no) - coalesce(s.q, 0) AS cases
  FROM monthly d LEFT JOIN stock s ON d.snapshot_date = s.snapshot_date
    AND d.campus IS NOT DISTINCT FROM s.campus AND d.item IS NOT DISTINCT FROM s.item),
bought AS (
  SELECT *, greatest(max(cases) OVER (PARTITION BY snapshot_date, campus, item ORDER BY month_no), 0) AS upto FROM missing),
steps AS (SELECT *, upto - lag(upto, 1, 0) OVER (PARTITION BY snapshot_date, campus, item ORDER BY month_no) AS purchase FROM bought)
SELECT snapshot_date, campus, item, month_no, purchase::DOUBLE AS purchase FROM steps WHERE purchase > 0
"""

MASTER_STATUS_AS_OF_REPORT_SQL = f"""
WITH reports AS (
  SELECT DISTINCT 'FG' AS book, report_date, {underscored('ref')} AS ref FROM fg_health_report
  UNION ALL SELECT DISTINCT 'RM', report_date, {underscored('loc_sku')} FROM rm_health_report),
masters AS (
  SELECT 'FG' AS book, {underscored('ship_ref')} AS ref, from_jde AS status, updated_at FROM fg_item_status
  UNION ALL SELECT 'RM', {underscored('loc_sku')}, product_status, updated_at FROM rm_item_status)
SELECT r.book, r.report_date, r.ref, m.status, m.updated_at AS changed_at
FROM reports r LEFT JOIN masters m ON r.book = m.book AND r.ref IS NOT DISTINCT FROM m.ref AND m.updated_at < r.report_date + INTERVAL 1 DAY
QUALIFY row_number() OVER (PARTITION BY r.book, r.report_date, r.ref ORDER BY m.updated_at DESC NULLS LAST, m.status DESC NULLS LAST) = 1
"""
