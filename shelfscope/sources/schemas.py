"""Declared schemas of the weekly extracts.

Every source is read with its declared schema: no inference, so a drifting
file fails at the scan rather than producing silently retyped columns.
Quantities stay text here; the quantity rule types them where they are used.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, T, L, F64 = StringType(), DateType(), TimestampType(), LongType(), DoubleType()

SCHEMAS: dict[str, StructType] = {
    "site_campus": _schema(
        ("location", L), ("campus", L), ("site_name", S), ("country", S)
    ),
    "inventory_lines": _schema(
        ("snapshot_date", D), ("sheet", S), ("location", S), ("campus_no", S), ("item", S),
        ("lot_number", S), ("lot_status_code", S), ("current_inventory_balance", S),
        ("uom", S), ("loaded_at", T),
    ),
    "open_order_lines": _schema(
        ("order_number", L), ("line_number", L), ("snapshot_date", D), ("location", S),
        ("product_label_sku", S), ("order_type", S), ("oo_cases", S),
        ("b_t_open_order_cases", S), ("requested_date", D), ("loaded_at", T),
    ),
    "demand_forecast": _schema(
        ("snapshot_date", D), ("forecast_month_year_id", S), ("location_no", S),
        ("product_label_sku_code", S), ("adjusted_forecast_cases", S),
        ("statistical_forecast_cases", S), ("planner_comment", S), ("loaded_at", T),
    ),
    "exception_report": _schema(
        ("snapshot_date", D), ("b_p", S), ("item_number", S), ("mpf_or_line", S),
        ("item_description", S), ("exception_code", S), ("exception_message", S),
        ("planner", S),
    ),
    "label_onhand": _schema(
        ("snapshot_date", D), ("bp", S), ("item_number", S), ("mpf", S), ("on_hand", S),
        ("lot_number", S), ("loaded_at", T),
    ),
    "component_demand": _schema(
        ("snapshot_date", D), ("comp_ref", S), ("parent_item", S),
        ("mon_a_dep_demand", F64), ("mon_b_dep_demand", F64), ("mon_c_dep_demand", F64),
        ("mon_d_dep_demand", F64), ("mon_e_dep_demand", F64), ("mon_f_dep_demand", F64),
    ),
    "fg_health_report": _schema(
        ("report_date", D), ("ref", S), ("loc", S), ("campus", S), ("item_2", S), ("base", S),
        ("usable", S), ("quality_hold", S), ("soft_hold", S),
        ("cust_ord_in_next_28_days", S), ("mfg_cust_ord_in_next_28_days", S),
        ("total_forecast_next_12_months", S), ("total_mfg_forecast_next_12_months", S),
    ),
    "fg_item_status": _schema(
        ("ship_ref", S), ("from_jde", S), ("safety_stock_cases", S), ("planner", S),
        ("updated_at", T),
    ),
    "rm_health_report": _schema(
        ("report_date", D), ("loc_sku", S), ("item_description", S), ("usable", S),
        ("quality_hold", S), ("soft_hold", S), ("total_dep_demand_next_6_months", S),
    ),
    "rm_item_status": _schema(
        ("loc_sku", S), ("product_status", S), ("safety_stock_qty", S), ("updated_at", T),
    ),
    "bom_lines": _schema(
        ("bom_line_id", L), ("parent_item", S), ("component_item", S), ("quantity_per", F64), ("uom", S),
    ),
    "sheet_rows": _schema(
        ("file_path", S), ("sheet_name", S), ("row_no", L), ("cells", ArrayType(S, True)),
    ),
}

# Columns each rule needs from its source; checked before a weekly run.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "inventory_lines": ("snapshot_date", "sheet", "location", "campus_no", "item",
                        "current_inventory_balance"),
    "open_order_lines": ("snapshot_date", "location", "product_label_sku", "oo_cases",
                         "b_t_open_order_cases"),
    "demand_forecast": ("snapshot_date", "forecast_month_year_id", "location_no",
                        "product_label_sku_code", "adjusted_forecast_cases"),
    "exception_report": ("snapshot_date", "b_p", "item_number", "mpf_or_line"),
    "label_onhand": ("snapshot_date", "bp", "item_number", "mpf", "on_hand"),
    "component_demand": ("snapshot_date", "comp_ref", "mon_a_dep_demand", "mon_b_dep_demand",
                         "mon_c_dep_demand", "mon_d_dep_demand", "mon_e_dep_demand",
                         "mon_f_dep_demand"),
    "site_campus": ("location", "campus"),
    "fg_health_report": ("report_date", "ref", "loc", "campus", "item_2", "base", "usable",
                         "quality_hold", "soft_hold", "cust_ord_in_next_28_days",
                         "mfg_cust_ord_in_next_28_days", "total_forecast_next_12_months",
                         "total_mfg_forecast_next_12_months"),
    "fg_item_status": ("ship_ref", "from_jde"),
    "rm_health_report": ("report_date", "loc_sku", "usable", "quality_hold", "soft_hold",
                         "total_dep_demand_next_6_months"),
    "rm_item_status": ("loc_sku", "product_status"),
}
