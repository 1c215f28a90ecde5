"""Reference SQL (DuckDB) for misspelled item numbers: every unknown item against every master item."""

from shelfscope.plans.sqlparts import nohyphen, piece


def _code(col: str) -> str:
    text = nohyphen(col)
    return f"(CASE WHEN regexp_matches({text}, '^[0-9]+$') THEN coalesce(nullif(ltrim({text}, '0'), ''), '0') ELSE {text} END)"


_USES = " UNION ALL ".join(f"SELECT {_code(col)} AS item FROM {table}" for table, col in [
    ("inventory_lines", "item"), ("open_order_lines", "product_label_sku"), ("demand_forecast", "product_label_sku_code"),
    ("exception_report", "item_number"), ("label_onhand", "item_number"), ("component_demand", piece("comp_ref", 2))])

UNKNOWN_ITEM_SUGGESTIONS_SQL = f"""
WITH keys AS (SELECT ship_ref AS k FROM fg_item_status UNION ALL SELECT loc_sku FROM rm_item_status),
masters AS (SELECT DISTINCT {_code("k[instr(k, '-') + 1:]")} AS suggested_item FROM keys WHERE instr(k, '-') > 0),
used AS (SELECT item, count(*) AS lines FROM ({_USES}) WHERE item <> '' GROUP BY item),
pairs AS (
  SELECT u.item, m.suggested_item, damerau_levenshtein(lower(u.item), lower(m.suggested_item))::INTEGER AS edits, u.lines
  FROM used u JOIN masters m ON abs(length(u.item) - length(m.suggested_item)) <= 1
  WHERE m.suggested_item <> '' AND u.item NOT IN (SELECT suggested_item FROM masters WHERE suggested_item IS NOT NULL))
SELECT * FROM pairs WHERE edits <= 1
"""
