"""Reference SQL (DuckDB) for the weekly run at the latest inventory snapshot, and for lists built from workbooks."""

from shelfscope.plans.finished_goods_sql import FG_REVIEW_SCOPE_SQL
from shelfscope.plans.health_sql import FG_HEALTH_SCOPE_SQL, RM_HEALTH_SCOPE_SQL
from shelfscope.plans.raw_materials_sql import RM_REVIEW_SCOPE_SQL
from shelfscope.sources.schemas import SCHEMAS, StringType
from shelfscope.sources.sheets import TABLES

WEEKLY_REVIEW_RUN_SQL = f"""
WITH d AS (SELECT max(snapshot_date) AS day FROM inventory_lines)
SELECT DISTINCT book, (SELECT day FROM d) AS run_date, ref FROM (
  SELECT 'FG' AS book, ref FROM ({FG_REVIEW_SCOPE_SQL}) WHERE snapshot_date = (SELECT day FROM d)
  UNION ALL SELECT 'RM', ref FROM ({RM_REVIEW_SCOPE_SQL}) WHERE snapshot_date = (SELECT day FROM d)
  UNION ALL SELECT 'FG_HEALTH', ref FROM ({FG_HEALTH_SCOPE_SQL}) WHERE report_date = (SELECT day FROM d)
  UNION ALL SELECT 'RM_HEALTH', ref FROM ({RM_HEALTH_SCOPE_SQL}) WHERE report_date = (SELECT day FROM d))
"""


def _as_read_from_sheets(table: str) -> str:
    """A sheet's text cells come trimmed, and blank ones null."""
    text = [f.name for f in SCHEMAS[table].fields if isinstance(f.dataType, StringType)]
    cells = ", ".join(f"nullif(trim({c}), '') AS {c}" for c in text)
    return f"{table} AS (SELECT * {f'REPLACE ({cells})' if text else ''} FROM {table})"


REVIEW_LISTS_FROM_WORKBOOKS_SQL = f"""
WITH {", ".join(_as_read_from_sheets(t) for t in TABLES.values())}
SELECT DISTINCT * FROM (
  SELECT 'FG' AS book, snapshot_date AS run_date, ref FROM ({FG_REVIEW_SCOPE_SQL})
  UNION ALL SELECT 'RM', snapshot_date, ref FROM ({RM_REVIEW_SCOPE_SQL})
  UNION ALL SELECT 'FG_HEALTH', report_date, ref FROM ({FG_HEALTH_SCOPE_SQL})
  UNION ALL SELECT 'RM_HEALTH', report_date, ref FROM ({RM_HEALTH_SCOPE_SQL}))
"""
