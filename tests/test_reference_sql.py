"""Spark jobs against independent DuckDB statements of the same rules."""

import os

import duckdb
import pytest

from stockpareto import jobs
from stockpareto.plans.sql import available

GROUP = ["enterprise", "catalog", "family_id", "subfamily_id"]
KEYS = {
    "product_abc": ["enterprise", "product_id", "year"],
    "product_abc_sales_only": ["enterprise", "product_id", "year"],
    "product_abc_rank_each_measure": ["enterprise", "product_id", "year"],
    "product_abc_pooled": ["scope", "enterprise", "product_id", "year"],
    "product_year_sales": ["enterprise", "product_id", "year"],
    "analysis_abc": [*GROUP, "year"],
    "analysis_abc_sales_only": [*GROUP, "year"],
    "analysis_abc_elapsed_closings": [*GROUP, "year"],
    "analysis_abc_pooled": ["scope", *GROUP, "year"],
    "group_year_sales": [*GROUP, "year"],
    "group_inventory_kpis": [*GROUP, "year"],
    "group_profit_margin": [*GROUP, "year"],
    "group_monthly_flow": [*GROUP, "year", "month"],
    "group_stock_ledger": [*GROUP, "year", "month"],
    "group_range_totals": GROUP,
    "complete_groups": GROUP,
    "activity_years": ["scope", "basis", "year"],
    "yearly_totals": ["scope", "year"],
    "dimension_snapshot": ["kind", "enterprise", "id_admin"],
    "product_snapshot": ["enterprise", "id_admin"],
    "product_catalog_assignment": ["enterprise", "id_admin"],
    "movement_snapshot": ["enterprise", "id_admin"],
    "movement_detail_snapshot": ["enterprise", "id_admin"],
    "payment_method_labels": ["enterprise", "id_admin"],
    "changed_products": ["enterprise", "id"],
    "lookback_headers": ["enterprise", "id_admin"],
    "lookback_lines": ["enterprise", "id"],
    "last_load_time": ["enterprise", "table_name"],
    "catalog_names": ["name"],
    "catalog_code_lists": ["catalog"],
    "facet_tenants": ["schema_name"],
    "facet_brands": ["name"],
    "facet_families": ["name"],
    "facet_catalogs": ["name"],
    "min_movement_date": [],
    "product_abc_report_product_grain": ["scope", "enterprise", "product_id", "year"],
    "product_abc_history": ["scope", "enterprise", "product_id"],
    "product_abc_history_wide": ["scope", "enterprise", "product_id"],
    "facet_top_flags": ["top_products"],
    "product_abc_report": ["scope", "enterprise", "product_id", "year"],
    "product_catalog_report": ["enterprise", "product_id"],
    "group_drilldown_products": ["enterprise", "product_id"],
    "analysis_abc_report": ["scope", *GROUP, "year"],
    "constraint_violations": ["rule", "enterprise", "id"],
    "load_log_after_sync": None,
    "facet_subfamilies": ["name"],
    "abc_class_migration": ["enterprise", "product_id", "year"],
    "group_performance_bands": ["scope", *GROUP, "year"],
    "catalog_year_rollup": ["scope", "catalog", "year"],
    "product_abc_incremental": ["enterprise", "product_id", "year"],
    "analysis_abc_incremental": [*GROUP, "year"],
    "validate_report_range": [],
    "open_orders": ["enterprise", "order_id", "product_id"],
    "profit_bridge": ["enterprise", "product_id", "year"],
    "restated_sales": ["enterprise", "month"],
    "reorder_plan": ["enterprise", "product_id"],
    "stock_layers": ["enterprise", "line_id"],
}


def test_every_statement_has_a_key():
    assert set(available()) <= set(KEYS)
