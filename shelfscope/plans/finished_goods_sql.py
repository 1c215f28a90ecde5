"""Reference SQL (DuckDB) for the finished-goods rules, stated from the rules themselves."""

from shelfscope.plans.sqlparts import FG_SHAPE, cid, in_horizon, month, nohyphen, qty, qty0, ref, readable

_FG_STOCK_GROUPS = f"""
SELECT snapshot_date, {cid('location')} AS location, trim(item) AS item,
       count(*) AS lines,
       count(*) FILTER (WHERE NOT {readable('current_inventory_balance')}) AS null_lines,
       sum({qty('current_inventory_balance')}) AS readable_sum
FROM inventory_lines WHERE sheet = 'FG'
GROUP BY ALL
"""

FG_NET_STOCK_SQL = f"""
SELECT snapshot_date, location, item,
       CAST(CASE WHEN null_lines = 0 THEN readable_sum END AS DOUBLE) AS net_balance,
       lines, null_lines
FROM ({_FG_STOCK_GROUPS})
"""

FG_ON_HAND_SQL = f"""
SELECT snapshot_date, location, item, {ref('location', 'item')} AS ref
FROM ({_FG_STOCK_GROUPS}) WHERE null_lines = 0 AND readable_sum > 0
"""

FG_ON_HAND_SKIP_NULLS_SQL = f"""
SELECT snapshot_date, location, item, {ref('location', 'item')} AS ref
FROM ({_FG_STOCK_GROUPS}) WHERE readable_sum > 0
"""

_FG_ORDER_GROUPS = f"""
SELECT snapshot_date, {cid('location')} AS location, {nohyphen('product_label_sku')} AS item,
       sum({qty0('oo_cases')}) AS customer, sum({qty0('b_t_open_order_cases')}) AS transfer,
       count(*) AS lines
FROM open_order_lines GROUP BY ALL
"""

FG_OPEN_ORDER_CASES_SQL = f"""
SELECT snapshot_date, location, item, CAST(customer AS DOUBLE) AS customer_cases,
       CAST(transfer AS DOUBLE) AS transfer_cases, lines
FROM ({_FG_ORDER_GROUPS})
"""

FG_OPEN_ORDERS_SQL = f"""
SELECT snapshot_date, location, item, {ref('location', 'item')} AS ref
FROM ({_FG_ORDER_GROUPS}) WHERE customer + transfer > 0
"""

_FG_FORECAST_GROUPS = f"""
SELECT snapshot_date, location, item, sum(cases) AS cases, count(DISTINCT m) AS months
FROM (
  SELECT snapshot_date, {cid('location_no')} AS location, {nohyphen('product_label_sku_code')} AS item,
         {month('forecast_month_year_id')} AS m, {qty0('adjusted_forecast_cases')} AS cases
  FROM demand_forecast
) WHERE {in_horizon('m', 'snapshot_date')}
GROUP BY ALL
"""

FG_FORECAST_12M_SQL = f"""
SELECT snapshot_date, location, item, CAST(cases AS DOUBLE) AS forecast_cases,
       CAST(months AS INTEGER) AS months
FROM ({_FG_FORECAST_GROUPS})
"""

FG_FORECAST_SQL = f"""
SELECT snapshot_date, location, item, {ref('location', 'item')} AS ref
FROM ({_FG_FORECAST_GROUPS}) WHERE cases > 0
"""

FG_ACTIVE_SQL = f"""
SELECT DISTINCT snapshot_date, {cid('b_p')} AS location, trim(item_number) AS item,
       {ref(cid('b_p'), 'trim(item_number)')} AS ref
FROM exception_report
WHERE coalesce(regexp_matches(trim(item_number), {FG_SHAPE}), false)
"""

FG_REVIEW_SCOPE_SQL = f"""
WITH rules AS (
  SELECT snapshot_date, location, item, 1 AS r FROM ({FG_ON_HAND_SQL})
  UNION ALL SELECT snapshot_date, location, item, 2 FROM ({FG_OPEN_ORDERS_SQL})
  UNION ALL SELECT snapshot_date, location, item, 3 FROM ({FG_FORECAST_SQL})
  UNION ALL SELECT snapshot_date, location, item, 4 FROM ({FG_ACTIVE_SQL})
)
SELECT snapshot_date, location, item, {ref('location', 'item')} AS ref,
       CASE min(r) WHEN 1 THEN 'on_hand' WHEN 2 THEN 'open_orders' WHEN 3 THEN 'forecast' ELSE 'active' END AS reason
FROM rules GROUP BY snapshot_date, location, item
"""

FORECAST_MONTH_WINDOW_SQL = f"""
SELECT snapshot_date,
       CAST(year(snapshot_date) * 100 + month(snapshot_date) AS INTEGER) AS first_month,
       CAST(year(date_trunc('month', snapshot_date) + INTERVAL 11 MONTH) * 100
            + month(date_trunc('month', snapshot_date) + INTERVAL 11 MONTH) AS INTEGER) AS last_month,
       count(*) FILTER (WHERE {in_horizon(month('forecast_month_year_id'), 'snapshot_date')}) AS rows_in_window
FROM demand_forecast GROUP BY snapshot_date
"""
