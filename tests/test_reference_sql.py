"""Every batch job against its reference SQL, on a scale-factor folder and on the odd tables."""

import os

import pytest

from shelfscope import jobs
from shelfscope.plans import allocation_sql, coverage_sql
from shelfscope.plans import finished_goods_sql as fg_sql
from shelfscope.plans import health_sql, history_sql, item_matches_sql, quality_sql
from shelfscope.plans import raw_materials_sql as rm_sql
from shelfscope.sources import sheets_sql

from compare import assert_same, duck

CASES = {
    "unknown_item_suggestions": item_matches_sql.UNKNOWN_ITEM_SUGGESTIONS_SQL,
    "open_order_fill": allocation_sql.OPEN_ORDER_FILL_SQL,
    "stock_transfer_proposals": allocation_sql.STOCK_TRANSFER_PROPOSALS_SQL,
    "component_purchase_needs": allocation_sql.COMPONENT_PURCHASE_NEEDS_SQL,
    "master_status_as_of_report": allocation_sql.MASTER_STATUS_AS_OF_REPORT_SQL,
    "fg_stock_coverage": coverage_sql.FG_STOCK_COVERAGE_SQL,
    "safety_stock_compliance": coverage_sql.SAFETY_STOCK_COMPLIANCE_SQL,
    "fg_on_hand": fg_sql.FG_ON_HAND_SQL,
    "fg_on_hand_skip_nulls": fg_sql.FG_ON_HAND_SKIP_NULLS_SQL,
    "fg_net_stock": fg_sql.FG_NET_STOCK_SQL,
    "fg_open_orders": fg_sql.FG_OPEN_ORDERS_SQL,
    "fg_open_order_cases": fg_sql.FG_OPEN_ORDER_CASES_SQL,
    "fg_forecast": fg_sql.FG_FORECAST_SQL,
    "fg_forecast_12m": fg_sql.FG_FORECAST_12M_SQL,
    "forecast_month_window": fg_sql.FORECAST_MONTH_WINDOW_SQL,
    "fg_active": fg_sql.FG_ACTIVE_SQL,
    "fg_review_scope": fg_sql.FG_REVIEW_SCOPE_SQL,
    "rm_on_hand": rm_sql.RM_ON_HAND_SQL,
    "rm_net_stock": rm_sql.RM_NET_STOCK_SQL,
    "rm_label_on_hand": rm_sql.RM_LABEL_ON_HAND_SQL,
    "rm_stocked": rm_sql.RM_STOCKED_SQL,
    "rm_dependent_demand": rm_sql.RM_DEPENDENT_DEMAND_SQL,
    "rm_dependent_demand_6m": rm_sql.RM_DEPENDENT_DEMAND_6M_SQL,
    "rm_active": rm_sql.RM_ACTIVE_SQL,
    "rm_review_scope": rm_sql.RM_REVIEW_SCOPE_SQL,
    "component_demand_without_stock": rm_sql.COMPONENT_DEMAND_WITHOUT_STOCK_SQL,
    "label_stock_campus_rollup": rm_sql.LABEL_STOCK_CAMPUS_ROLLUP_SQL,
    "split_composite_refs": rm_sql.SPLIT_COMPOSITE_REFS_SQL,
    "rm_item_spellings": rm_sql.RM_ITEM_SPELLINGS_SQL,
    "unmapped_locations": rm_sql.UNMAPPED_LOCATIONS_SQL,
    "campus_map_conflicts": rm_sql.CAMPUS_MAP_CONFLICTS_SQL,
    "fg_health_on_hand": health_sql.FG_HEALTH_ON_HAND_SQL,
    "fg_health_open_orders": health_sql.FG_HEALTH_OPEN_ORDERS_SQL,
    "fg_health_forecast": health_sql.FG_HEALTH_FORECAST_SQL,
    "fg_master_active": health_sql.FG_MASTER_ACTIVE_SQL,
    "fg_health_scope": health_sql.FG_HEALTH_SCOPE_SQL,
    "rm_health_on_hand": health_sql.RM_HEALTH_ON_HAND_SQL,
    "rm_health_dependent_demand": health_sql.RM_HEALTH_DEPENDENT_DEMAND_SQL,
    "rm_master_active": health_sql.RM_MASTER_ACTIVE_SQL,
    "rm_health_scope": health_sql.RM_HEALTH_SCOPE_SQL,
    "master_active_missing_from_report": health_sql.MASTER_ACTIVE_MISSING_FROM_REPORT_SQL,
    "report_master_status_lookup": health_sql.REPORT_MASTER_STATUS_LOOKUP_SQL,
    "master_status_conflicts": health_sql.MASTER_STATUS_CONFLICTS_SQL,
    "health_bucket_totals": health_sql.HEALTH_BUCKET_TOTALS_SQL,
    "quantity_text_audit": quality_sql.QUANTITY_TEXT_AUDIT_SQL,
    "duplicate_extract_rows": quality_sql.DUPLICATE_EXTRACT_ROWS_SQL,
    "late_arriving_lines": quality_sql.LATE_ARRIVING_LINES_SQL,
    "fg_item_shape_exceptions": quality_sql.FG_ITEM_SHAPE_EXCEPTIONS_SQL,
    "negative_net_stock": quality_sql.NEGATIVE_NET_STOCK_SQL,
    "held_stock_by_status": quality_sql.HELD_STOCK_BY_STATUS_SQL,
    "scope_reason_summary": history_sql.SCOPE_REASON_SUMMARY_SQL,
    "scope_rule_overlap": history_sql.SCOPE_RULE_OVERLAP_SQL,
    "scope_week_changes": history_sql.SCOPE_WEEK_CHANGES_SQL,
    "scope_streaks": history_sql.SCOPE_STREAKS_SQL,
    "active_master_without_activity": history_sql.ACTIVE_MASTER_WITHOUT_ACTIVITY_SQL,
    "inactive_master_with_stock": history_sql.INACTIVE_MASTER_WITH_STOCK_SQL,
    "open_orders_without_forecast": history_sql.OPEN_ORDERS_WITHOUT_FORECAST_SQL,
    "forecast_revision_changes": history_sql.FORECAST_REVISION_CHANGES_SQL,
    "top_order_items": history_sql.TOP_ORDER_ITEMS_SQL,
    "v1_v2_scope_reconciliation": history_sql.V1_V2_SCOPE_RECONCILIATION_SQL,
    "sheet_header_map": sheets_sql.SHEET_HEADER_MAP_SQL,
    "clean_column_names": sheets_sql.CLEAN_COLUMN_NAMES_SQL,
    "quarantine_bad_sheets": sheets_sql.QUARANTINE_BAD_SHEETS_SQL,
    "load_open_order_sheets": sheets_sql.LOAD_OPEN_ORDER_SHEETS_SQL,
    "load_forecast_sheets": sheets_sql.LOAD_FORECAST_SHEETS_SQL,
    "load_label_stock_sheets": sheets_sql.LOAD_LABEL_STOCK_SHEETS_SQL,
    "load_inventory_sheets": sheets_sql.LOAD_INVENTORY_SHEETS_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not found")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, con, name):
    assert_same(getattr(jobs, name)(spark, folder), con, CASES[name])
