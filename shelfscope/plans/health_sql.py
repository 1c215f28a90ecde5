"""Reference SQL (DuckDB) for the health-report rules, stated from the rules themselves."""

from shelfscope.plans.sqlparts import piece, qty, underscored

_STOCK = f"({qty('usable')} + {qty('quality_hold')} + {qty('soft_hold')})"

_FG_ROWS = f"""
SELECT report_date, {underscored('ref')} AS ref, loc, campus, item_2, base, {_STOCK} AS stock,
       {qty('cust_ord_in_next_28_days')} AS c, {qty('mfg_cust_ord_in_next_28_days')} AS mc,
       {qty('total_forecast_next_12_months')} AS f, {qty('total_mfg_forecast_next_12_months')} AS mf
FROM fg_health_report
"""

FG_HEALTH_ON_HAND_SQL = f"SELECT DISTINCT report_date, ref, loc, campus, item_2, base FROM ({_FG_ROWS}) WHERE stock > 0"

FG_HEALTH_OPEN_ORDERS_SQL = f"""
SELECT DISTINCT report_date, ref, loc, campus, item_2, base FROM ({_FG_ROWS})
WHERE stock = 0 AND (coalesce(c > 0, false) OR coalesce(mc > 0, false))
"""

FG_HEALTH_FORECAST_SQL = f"""
SELECT DISTINCT report_date, ref, loc, campus, item_2, base FROM ({_FG_ROWS})
WHERE stock = 0 AND (coalesce(c = 0, false) OR coalesce(mc = 0, false))
  AND (coalesce(f > 0, false) OR coalesce(mf > 0, false))
"""

_RM_ROWS = f"""
SELECT report_date, {underscored('loc_sku')} AS ref, {piece('trim(loc_sku)', 1)} AS loc,
       {piece('trim(loc_sku)', 2)} AS item_2, {_STOCK} AS stock, {qty('total_dep_demand_next_6_months')} AS d
FROM rm_health_report
"""

RM_HEALTH_ON_HAND_SQL = f"SELECT DISTINCT report_date, ref, loc, item_2 FROM ({_RM_ROWS}) WHERE stock > 0"

RM_HEALTH_DEPENDENT_DEMAND_SQL = f"""
SELECT DISTINCT report_date, ref, loc, item_2 FROM ({_RM_ROWS}) WHERE stock = 0 AND d > 0
"""


def _master_active(report: str, rkey: str, master: str, mkey: str, status: str) -> str:
    return f"""
WITH r AS (SELECT report_date, {underscored(rkey)} AS k FROM {report}),
     m AS (SELECT {underscored(mkey)} AS k FROM {master} WHERE {status} = 'ACTIVE'),
     d AS (SELECT DISTINCT report_date FROM {report})
SELECT r.report_date, r.k AS ref FROM r JOIN m ON r.k IS NOT DISTINCT FROM m.k
UNION ALL
SELECT d.report_date, m.k FROM d CROSS JOIN m
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.report_date = d.report_date AND r.k IS NOT DISTINCT FROM m.k)
"""


FG_MASTER_ACTIVE_SQL = _master_active("fg_health_report", "ref", "fg_item_status", "ship_ref", "from_jde")
RM_MASTER_ACTIVE_SQL = _master_active("rm_health_report", "loc_sku", "rm_item_status", "loc_sku", "product_status")

FG_HEALTH_SCOPE_SQL = f"""
SELECT DISTINCT report_date, ref FROM (
  SELECT report_date, ref FROM ({FG_HEALTH_ON_HAND_SQL})
  UNION ALL SELECT report_date, ref FROM ({FG_HEALTH_OPEN_ORDERS_SQL})
  UNION ALL SELECT report_date, ref FROM ({FG_HEALTH_FORECAST_SQL})
  UNION ALL SELECT report_date, ref FROM ({FG_MASTER_ACTIVE_SQL}))
"""

RM_HEALTH_SCOPE_SQL = f"""
SELECT DISTINCT report_date, ref FROM (
  SELECT report_date, ref FROM ({RM_HEALTH_ON_HAND_SQL})
  UNION ALL SELECT report_date, ref FROM ({RM_HEALTH_DEPENDENT_DEMAND_SQL})
  UNION ALL SELECT report_date, ref FROM ({RM_MASTER_ACTIVE_SQL}))
"""


def _missing(book: str, report: str, rkey: str, master: str, mkey: str, status: str) -> str:
    return f"""
SELECT '{book}' AS book, d.report_date, m.k AS ref, m.n AS master_rows
FROM (SELECT DISTINCT report_date FROM {report}) d
CROSS JOIN (SELECT {underscored(mkey)} AS k, count(*) AS n FROM {master} WHERE {status} = 'ACTIVE' GROUP BY 1) m
WHERE NOT EXISTS (SELECT 1 FROM {report} r WHERE r.report_date = d.report_date
                  AND {underscored('r.' + rkey)} IS NOT DISTINCT FROM m.k)
"""


MASTER_ACTIVE_MISSING_FROM_REPORT_SQL = (
    _missing("FG", "fg_health_report", "ref", "fg_item_status", "ship_ref", "from_jde")
    + " UNION ALL "
    + _missing("RM", "rm_health_report", "loc_sku", "rm_item_status", "loc_sku", "product_status")
)

REPORT_MASTER_STATUS_LOOKUP_SQL = f"""
SELECT r.report_date, r.k AS ref, m.from_jde
FROM (SELECT report_date, {underscored('ref')} AS k FROM fg_health_report) r
LEFT JOIN (SELECT {underscored('ship_ref')} AS k, from_jde FROM fg_item_status) m ON r.k IS NOT DISTINCT FROM m.k
"""


def _conflicts(book: str, master: str, key: str, status: str) -> str:
    return f"""
SELECT '{book}' AS book, trim({key}) AS ref, count(*) AS rows,
       coalesce(list_sort(list(DISTINCT {status}) FILTER (WHERE {status} IS NOT NULL)), []) AS statuses,
       coalesce(bool_or({status} = 'ACTIVE'), false) AS active
FROM {master} GROUP BY trim({key}) HAVING count(*) > 1
"""


MASTER_STATUS_CONFLICTS_SQL = (
    _conflicts("FG", "fg_item_status", "ship_ref", "from_jde") + " UNION ALL "
    + _conflicts("RM", "rm_item_status", "loc_sku", "product_status")
)

HEALTH_BUCKET_TOTALS_SQL = f"""
SELECT report_date, trim(campus) AS campus,
       CAST(sum({qty('usable')}) AS DOUBLE) AS usable, CAST(sum({qty('quality_hold')}) AS DOUBLE) AS quality_hold,
       CAST(sum({qty('soft_hold')}) AS DOUBLE) AS soft_hold, count(*) AS rows,
       count(*) FILTER (WHERE {_STOCK} > 0) AS stocked_rows
FROM fg_health_report GROUP BY 1, 2
"""
