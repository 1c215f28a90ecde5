"""Runnable jobs: one function per result, each taking (spark, root).

`root` is a folder holding the extract tables as `<table>.parquet`, or
`catalog:<database>` for tables registered in the session's catalog.  Every job
reads its sources with declared schemas and returns a lazy DataFrame; nothing
is computed until the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.plans import finished_goods as fg
from shelfscope.plans import allocation, analysis, bill_of_material, coverage, health, history, item_matches, master_history, publish, quality
from shelfscope.plans import raw_materials as rm
from shelfscope.sources import sheets
from shelfscope.sources.sinks import ensure_checkpoint_dir, safe_name, shared_work_dir
from shelfscope.sources.tables import open_extracts


def fg_on_hand(spark: SparkSession, root: str) -> DataFrame:
    return fg.fg_on_hand(open_extracts(spark, root).inventory_lines)


def fg_on_hand_skip_nulls(spark: SparkSession, root: str) -> DataFrame:
    return fg.fg_on_hand_skip_nulls(open_extracts(spark, root).inventory_lines)


def fg_net_stock(spark: SparkSession, root: str) -> DataFrame:
    return fg.fg_net_stock(open_extracts(spark, root).inventory_lines)


def fg_open_orders(spark: SparkSession, root: str) -> DataFrame:
    return fg.fg_open_orders(open_extracts(spark, root).open_order_lines)


def fg_open_order_cases(spark: SparkSession, root: str) -> DataFrame:
    return fg.fg_open_order_cases(open_extracts(spark, root).open_order_lines)


def fg_forecast(spark: SparkSession, root: str) -> DataFrame:
    return fg.fg_forecast(open_extracts(spark, root).demand_forecast)


def fg_forecast_12m(spark: SparkSession, root: str) -> DataFrame:
    return fg.fg_forecast_12m(open_extracts(spark, root).demand_forecast)


def forecast_month_window(spark: SparkSession, root: str) -> DataFrame:
    return fg.forecast_month_window(open_extracts(spark, root).demand_forecast)


def fg_active(spark: SparkSession, root: str) -> DataFrame:
    return fg.fg_active(open_extracts(spark, root).exception_report)


def fg_review_scope(spark: SparkSession, root: str) -> DataFrame:
    x = open_extracts(spark, root)
    return fg.fg_review_scope(x.inventory_lines, x.open_order_lines, x.demand_forecast, x.exception_report)


def fg_stock_coverage(spark: SparkSession, root: str) -> DataFrame:
    x = open_extracts(spark, root)
    return coverage.fg_stock_coverage(x.inventory_lines, x.demand_forecast)


def safety_stock_compliance(spark: SparkSession, root: str) -> DataFrame:
    x = open_extracts(spark, root)
    return coverage.safety_stock_compliance(x.inventory_lines, x.fg_item_status, x.rm_item_status)


def multi_level_component_explosion(spark: SparkSession, root: str) -> DataFrame:
    x = open_extracts(spark, root)
    return bill_of_material.multi_level_component_explosion(x.demand_forecast, x.bom_lines, x.site_campus)


# ------------------------------------------------------------- raw materials

def rm_on_hand(spark: SparkSession, root: str) -> DataFrame:
    return rm.rm_on_hand(open_extracts(spark, root).inventory_lines)


def rm_net_stock(spark: SparkSession, root: str) -> DataFrame:
    return rm.rm_net_stock(open_extracts(spark, root).inventory_lines)


def rm_label_on_hand(spark: SparkSession, root: str) -> DataFrame:
    x = open_extracts(spark, root)
    return rm.rm_label_on_hand(x.label_onhand, x.site_campus)


def rm_stocked(spark: SparkSession, root: str) -> DataFrame:
    x = open_extracts(spark, root)
    return rm.rm_stocked(x.inventory_lines, x.label_onhand, x.site_campus)


def rm_dependent_demand(spark: SparkSession, root: str) -> DataFrame:
    return rm.rm_dependent_demand(open_extracts(spark, root).component_demand)


def rm_dependent_demand_6m(spark: SparkSession, root: str) -> DataFrame:
    return rm.rm_dependent_demand_6m(open_extracts(spark, root).component_demand)


def rm_active(spark: SparkSession, root: str) -> DataFrame:
    x = open_extracts(spark, root)
    return rm.rm_active(x.exception_report, x.site_campus)


def rm_review_scope(spark: SparkSession, root: str) -> DataFrame:
    x = open_extracts(spark, root)
    return rm.rm_review_scope(x.inventory_lines, x.label_onhand, x.component_demand, x.exception_report,
                              x.site_campus)


def component_demand_without_stock(spark: SparkSession, root: str) -> DataFrame:
    x = open_extracts(spark, root)
    return rm.component_demand_without_stock(x.inventory_lines, x.label_onhand, x.component_demand,
                                             x.site_campus)


def label_stock_campus_rollup(spark: SparkSession, root: str) -> DataFrame:
    x = open_extracts(spark, root)
    return rm.label_stock_campus_rollup(x.label_onhand, x.site_campus)


def split_composite_refs(spark: SparkSession, root: str) -> DataFrame:
    return rm.split_composite_refs(open_extracts(spark, root).component_demand)


def rm_item_spellings(spark: SparkSession, root: str) -> DataFrame:
    x = open_extracts(spark, root)
    return rm.rm_item_spellings(x.inventory_lines, x.label_onhand, x.exception_report, x.component_demand)


def unmapped_locations(spark: SparkSession, root: str) -> DataFrame:
    x = open_extracts(spark, root)
    return rm.unmapped_locations(x.label_onhand, x.exception_report, x.inventory_lines, x.site_campus)


def campus_map_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return rm.campus_map_conflicts(open_extracts(spark, root).site_campus)


# ------------------------------------------------------------ health reports

def fg_health_on_hand(spark: SparkSession, root: str) -> DataFrame:
    return health.fg_health_on_hand(open_extracts(spark, root).fg_health_report)


def fg_health_open_orders(spark: SparkSession, root: str) -> DataFrame:
    return health.fg_health_open_orders(open_extracts(spark, root).fg_health_report)


def fg_health_forecast(spark: SparkSession, root: str) -> DataFrame:
    return health.fg_health_forecast(open_extracts(spark, root).fg_health_report)


def fg_master_active(spark: SparkSession, root: str) -> DataFrame:
    x = open_extracts(spark, root)
    return health.fg_master_active(x.fg_health_report, x.fg_item_status)


def fg_health_scope(spark: SparkSession, root: str) -> DataFrame:
    x = open_extracts(spark, root)
    return health.fg_health_scope(x.fg_health_report, x.fg_item_status)


def rm_health_on_hand(spark: SparkSession, root: str) -> DataFrame:
    return health.rm_health_on_hand(open_extracts(spark, root).rm_health_report)


def rm_health_dependent_demand(spark: SparkSession, root: str) -> DataFrame:
    return health.rm_health_dependent_demand(open_extracts(spark, root).rm_health_report)


def rm_master_active(spark: SparkSession, root: str) -> DataFrame:
    x = open_extracts(spark, root)
    return health.rm_master_active(x.rm_health_report, x.rm_item_status)


def rm_health_scope(spark: SparkSession, root: str) -> DataFrame:
    x = open_extracts(spark, root)
    return health.rm_health_scope(x.rm_health_report, x.rm_item_status)


def master_active_missing_from_report(spark: SparkSession, root: str) -> DataFrame:
    x = open_extracts(spark, root)
    return health.master_active_missing_from_report(x.fg_health_report, x.fg_item_status,
                                                    x.rm_health_report, x.rm_item_status)


def report_master_status_lookup(spark: SparkSession, root: str) -> DataFrame:
    x = open_extracts(spark, root)
    return health.report_master_status_lookup(x.fg_health_report, x.fg_item_status)


def master_status_conflicts(spark: SparkSession, root: str) -> DataFrame:
    x = open_extracts(spark, root)
    return health.master_status_conflicts(x.fg_item_status, x.rm_item_status)


def health_bucket_totals(spark: SparkSession, root: str) -> DataFrame:
    return health.health_bucket_totals(open_extracts(spark, root).fg_health_report)


# ------------------------------------------------------------ extract quality

def _tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    x = open_extracts(spark, root)
    return {n: x.table(n) for n in names}


def quantity_text_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.quantity_text_audit(_tables(spark, root, quality.AUDITED_COLUMNS))


def duplicate_extract_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_extract_rows(_tables(spark, root, quality.WEEK_COLUMNS))


def late_arriving_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arriving_lines(
        _tables(spark, root, ["inventory_lines", "open_order_lines", "demand_forecast", "label_onhand"])
    )


def fg_item_shape_exceptions(spark: SparkSession, root: str) -> DataFrame:
    return quality.fg_item_shape_exceptions(open_extracts(spark, root).exception_report)


def negative_net_stock(spark: SparkSession, root: str) -> DataFrame:
    return quality.negative_net_stock(open_extracts(spark, root).inventory_lines)


def held_stock_by_status(spark: SparkSession, root: str) -> DataFrame:
    return quality.held_stock_by_status(open_extracts(spark, root).inventory_lines)


# ------------------------------------------------------ history and analysis

def scope_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    return history.scope_reason_summary(history.book_scopes(open_extracts(spark, root)))


def scope_rule_overlap(spark: SparkSession, root: str) -> DataFrame:
    return history.scope_rule_overlap(open_extracts(spark, root))


def scope_week_changes(spark: SparkSession, root: str) -> DataFrame:
    x = open_extracts(spark, root)
    return history.scope_week_changes(history.book_scopes(x), history.book_calendar(x))


def scope_streaks(spark: SparkSession, root: str) -> DataFrame:
    x = open_extracts(spark, root)
    return history.scope_streaks(history.book_scopes(x), history.book_calendar(x))


def active_master_without_activity(spark: SparkSession, root: str) -> DataFrame:
    return analysis.active_master_without_activity(open_extracts(spark, root))


def inactive_master_with_stock(spark: SparkSession, root: str) -> DataFrame:
    return analysis.inactive_master_with_stock(open_extracts(spark, root))


def open_orders_without_forecast(spark: SparkSession, root: str) -> DataFrame:
    x = open_extracts(spark, root)
    return analysis.open_orders_without_forecast(x.open_order_lines, x.demand_forecast)


def forecast_revision_changes(spark: SparkSession, root: str) -> DataFrame:
    return analysis.forecast_revision_changes(open_extracts(spark, root).demand_forecast)


def top_order_items(spark: SparkSession, root: str) -> DataFrame:
    return analysis.top_order_items(open_extracts(spark, root).open_order_lines)


def v1_v2_scope_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return analysis.v1_v2_scope_reconciliation(open_extracts(spark, root))


def approx_scope_distinct_items(spark: SparkSession, root: str) -> DataFrame:
    return analysis.approx_scope_distinct_items(fg_review_scope(spark, root))


def approx_balance_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return analysis.approx_balance_quartiles(fg_net_stock(spark, root))


def approx_site_item_pairs(spark: SparkSession, root: str) -> DataFrame:
    return analysis.approx_site_item_pairs(open_extracts(spark, root).demand_forecast)


# --------------------------------------------------- allocation and purchases

def open_order_fill(spark: SparkSession, root: str) -> DataFrame:
    x = open_extracts(spark, root)
    return allocation.open_order_fill(x.inventory_lines, x.open_order_lines)


def stock_transfer_proposals(spark: SparkSession, root: str) -> DataFrame:
    x = open_extracts(spark, root)
    return allocation.stock_transfer_proposals(x.inventory_lines, x.demand_forecast)


def component_purchase_needs(spark: SparkSession, root: str) -> DataFrame:
    x = open_extracts(spark, root)
    return allocation.component_purchase_needs(x.inventory_lines, x.label_onhand, x.component_demand, x.site_campus)


def component_shortage_impact(spark: SparkSession, root: str) -> DataFrame:
    return bill_of_material.component_shortage_impact(component_demand_without_stock(spark, root), open_extracts(spark, root).bom_lines)


def unknown_item_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return item_matches.unknown_item_suggestions(open_extracts(spark, root))


def master_status_as_of_report(spark: SparkSession, root: str) -> DataFrame:
    x = open_extracts(spark, root)
    return master_history.master_status_as_of_report(x.fg_health_report, x.fg_item_status, x.rm_health_report, x.rm_item_status)


# ------------------------------------------------------------ workbook grids

def sheet_header_map(spark: SparkSession, root: str) -> DataFrame:
    return sheets.sheet_header_map(open_extracts(spark, root).sheet_rows).drop("_totals_row_no", "_nonempty_rows")


def clean_column_names(spark: SparkSession, root: str) -> DataFrame:
    return sheets.clean_column_names(open_extracts(spark, root).sheet_rows)


def quarantine_bad_sheets(spark: SparkSession, root: str) -> DataFrame:
    return sheets.quarantine_bad_sheets(open_extracts(spark, root).sheet_rows)


def load_open_order_sheets(spark: SparkSession, root: str) -> DataFrame:
    return sheets.load_open_order_sheets(open_extracts(spark, root).sheet_rows)


def load_forecast_sheets(spark: SparkSession, root: str) -> DataFrame:
    return sheets.load_forecast_sheets(open_extracts(spark, root).sheet_rows)


def load_label_stock_sheets(spark: SparkSession, root: str) -> DataFrame:
    return sheets.load_label_stock_sheets(open_extracts(spark, root).sheet_rows)


def load_inventory_sheets(spark: SparkSession, root: str) -> DataFrame:
    return sheets.load_inventory_sheets(open_extracts(spark, root).sheet_rows)


# ------------------------------------------------------------ published runs

def _output(spark: SparkSession, root: str, name: str) -> str:
    return f"{shared_work_dir(spark)}/shelfscope/{name}/{safe_name(root)}"


def weekly_review_run(spark: SparkSession, root: str) -> DataFrame:
    """Latest week's four review lists, written under the shared work folder."""
    return publish.weekly_review_run(spark, root, _output(spark, root, "weekly_review"))


def review_scope_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge every week's FG and RM lists into the persistent membership history."""
    x = open_extracts(spark, root)
    weeks = history.book_calendar(x).select("book", F.explode("weeks").alias("week"))
    return publish.merge_weeks_into_history(spark, history.book_scopes(x), _output(spark, root, "review_history"), weeks)


def publish_review_scopes(spark: SparkSession, root: str, output: str) -> None:
    """Write all four review lists for every week, partitioned by week.

    Both source-built lists come from one aggregation over the shared
    sources, checkpointed to the shared folder and split by book.
    """
    x = open_extracts(spark, root)
    ensure_checkpoint_dir(spark)
    both = history.book_scopes(x).checkpoint()
    calendar = history.book_calendar(x).select("book", F.explode("weeks").alias("snapshot_date")).checkpoint()
    for book, name in (("FG", "fg_review_scope"), ("RM", "rm_review_scope")):
        scope = both.where(F.col("book") == book).select(
            "snapshot_date", F.col("site").alias("location"), "item", "ref", "reason"
        )
        publish.publish_scope(scope, f"{output}/{name}", weeks=calendar.where(F.col("book") == book))
    publish.publish_scope(health.fg_health_scope(x.fg_health_report, x.fg_item_status).checkpoint(),
                          f"{output}/fg_health_scope", "report_date", x.fg_health_report)
    publish.publish_scope(health.rm_health_scope(x.rm_health_report, x.rm_item_status).checkpoint(),
                          f"{output}/rm_health_scope", "report_date", x.rm_health_report)
