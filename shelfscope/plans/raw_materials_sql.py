"""Reference SQL (DuckDB) for the raw-material rules, stated from the rules themselves."""

from shelfscope.plans.sqlparts import DECIMAL, RM_SHAPE, cid, piece, qty, ref, readable

_LOOKUP = "(SELECT DISTINCT CAST(location AS VARCHAR) AS site, CAST(campus AS VARCHAR) AS campus FROM site_campus)"

_RM_STOCK_GROUPS = f"""
SELECT snapshot_date, {cid('campus_no')} AS campus, {cid('item')} AS item,
       count(*) AS lines,
       count(*) FILTER (WHERE NOT {readable('current_inventory_balance')}) AS null_lines,
       sum({qty('current_inventory_balance')}) AS readable_sum
FROM inventory_lines WHERE sheet = 'RM' GROUP BY ALL
"""

RM_NET_STOCK_SQL = f"""
SELECT snapshot_date, campus, item,
       CAST(CASE WHEN null_lines = 0 THEN readable_sum END AS DOUBLE) AS net_balance, lines, null_lines
FROM ({_RM_STOCK_GROUPS})
"""

RM_ON_HAND_SQL = f"""
SELECT snapshot_date, campus, item, {ref('campus', 'item')} AS ref
FROM ({_RM_STOCK_GROUPS}) WHERE null_lines = 0 AND readable_sum > 0
"""

RM_LABEL_ON_HAND_SQL = f"""
SELECT DISTINCT l.snapshot_date, m.campus, l.item, {ref('m.campus', 'l.item')} AS ref
FROM (SELECT snapshot_date, {cid('bp')} AS site, {cid('item_number')} AS item
      FROM label_onhand WHERE mpf = 'LBL' AND {qty('on_hand')} > 0) l
LEFT JOIN {_LOOKUP} m ON l.site = m.site
"""

RM_STOCKED_SQL = f"""
SELECT DISTINCT snapshot_date, campus, item, ref FROM (
  SELECT * FROM ({RM_ON_HAND_SQL}) UNION ALL SELECT * FROM ({RM_LABEL_ON_HAND_SQL}))
"""

_DEMAND_ROWS = f"""
SELECT snapshot_date, {cid(piece('comp_ref', 1))} AS campus, {cid(piece('comp_ref', 2))} AS item,
       TRY_CAST(mon_a_dep_demand AS {DECIMAL}) + TRY_CAST(mon_b_dep_demand AS {DECIMAL}) + TRY_CAST(mon_c_dep_demand AS {DECIMAL})
       + TRY_CAST(mon_d_dep_demand AS {DECIMAL}) + TRY_CAST(mon_e_dep_demand AS {DECIMAL}) + TRY_CAST(mon_f_dep_demand AS {DECIMAL}) AS total
FROM component_demand
"""

RM_DEPENDENT_DEMAND_SQL = f"""
SELECT DISTINCT snapshot_date, campus, item, {ref('campus', 'item')} AS ref
FROM ({_DEMAND_ROWS}) WHERE total > 0
"""

RM_DEPENDENT_DEMAND_6M_SQL = f"""
SELECT snapshot_date, campus, item, CAST(sum(total) AS DOUBLE) AS demand, count(*) AS rows,
       count(*) FILTER (WHERE total IS NULL) AS null_rows
FROM ({_DEMAND_ROWS}) GROUP BY ALL
"""

RM_ACTIVE_SQL = f"""
SELECT DISTINCT e.snapshot_date, m.campus, e.item, {ref('m.campus', 'e.item')} AS ref
FROM (SELECT snapshot_date, {cid('b_p')} AS site, {cid('item_number')} AS item FROM exception_report
      WHERE mpf_or_line IN ('LBL', 'PKG', 'ING') AND coalesce(regexp_matches(trim(item_number), {RM_SHAPE}), false)) e
LEFT JOIN {_LOOKUP} m ON e.site = m.site
"""

RM_REVIEW_SCOPE_SQL = f"""
WITH rules AS (
  SELECT snapshot_date, campus, item, 1 AS r FROM ({RM_STOCKED_SQL})
  UNION ALL SELECT snapshot_date, campus, item, 2 FROM ({RM_DEPENDENT_DEMAND_SQL})
  UNION ALL SELECT snapshot_date, campus, item, 3 FROM ({RM_ACTIVE_SQL})
)
SELECT snapshot_date, campus AS location, item, {ref('campus', 'item')} AS ref,
       CASE min(r) WHEN 1 THEN 'stock' WHEN 2 THEN 'dependent_demand' ELSE 'active' END AS reason
FROM rules GROUP BY snapshot_date, campus, item
"""

COMPONENT_DEMAND_WITHOUT_STOCK_SQL = f"""
SELECT d.snapshot_date, d.campus, d.item, d.ref, CAST(s.demand AS DOUBLE) AS demand
FROM ({RM_DEPENDENT_DEMAND_SQL}) d
JOIN ({RM_DEPENDENT_DEMAND_6M_SQL}) s
  ON d.snapshot_date = s.snapshot_date AND d.campus IS NOT DISTINCT FROM s.campus AND d.item IS NOT DISTINCT FROM s.item
WHERE NOT EXISTS (SELECT 1 FROM ({RM_STOCKED_SQL}) k WHERE k.snapshot_date = d.snapshot_date
                  AND k.campus IS NOT DISTINCT FROM d.campus AND k.item IS NOT DISTINCT FROM d.item)
"""

LABEL_STOCK_CAMPUS_ROLLUP_SQL = f"""
SELECT l.snapshot_date, m.campus, l.item, l.mpf, CAST(sum(l.q) AS DOUBLE) AS on_hand, count(*) AS lines
FROM (SELECT snapshot_date, {cid('bp')} AS site, {cid('item_number')} AS item, mpf, {qty('on_hand')} AS q
      FROM label_onhand) l
LEFT JOIN {_LOOKUP} m ON l.site = m.site
GROUP BY l.snapshot_date, m.campus, l.item, l.mpf
"""

SPLIT_COMPOSITE_REFS_SQL = f"""
SELECT comp_ref, {cid(piece('comp_ref', 1))} AS campus, {cid(piece('comp_ref', 2))} AS item,
       CAST(CASE WHEN comp_ref IS NULL THEN 0 ELSE len(string_split(comp_ref, '-')) END AS INTEGER) AS pieces
FROM (SELECT DISTINCT comp_ref FROM component_demand)
"""

RM_ITEM_SPELLINGS_SQL = f"""
WITH s AS (
  SELECT trim(item) AS sp FROM inventory_lines WHERE sheet = 'RM'
  UNION SELECT trim(item_number) FROM label_onhand
  UNION SELECT trim(item_number) FROM exception_report WHERE coalesce(regexp_matches(trim(item_number), {RM_SHAPE}), false)
  UNION SELECT trim({piece('comp_ref', 2)}) FROM component_demand
)
SELECT {cid('sp')} AS item, list_sort(list(DISTINCT sp)) AS spellings
FROM s WHERE sp IS NOT NULL GROUP BY 1 HAVING count(DISTINCT sp) > 1
"""

UNMAPPED_LOCATIONS_SQL = f"""
WITH sites AS (
  SELECT 'label_onhand' AS source, snapshot_date, {cid('bp')} AS location FROM label_onhand
  UNION ALL SELECT 'exception_report', snapshot_date, {cid('b_p')} FROM exception_report
  UNION ALL SELECT 'inventory_lines', snapshot_date, {cid('location')} FROM inventory_lines WHERE sheet = 'RM'
)
SELECT source, snapshot_date, location, count(*) AS rows FROM sites
WHERE location IS NULL OR location NOT IN (SELECT CAST(location AS VARCHAR) FROM site_campus WHERE campus IS NOT NULL AND location IS NOT NULL)
GROUP BY ALL
"""

CAMPUS_MAP_CONFLICTS_SQL = """
SELECT location, count(*) AS rows,
       coalesce(list_sort(list(DISTINCT campus) FILTER (WHERE campus IS NOT NULL)), []) AS campuses,
       count(DISTINCT campus) > 1 AS conflicting
FROM site_campus GROUP BY location
HAVING count(*) > 1 OR count(*) FILTER (WHERE campus IS NULL) > 0
"""
