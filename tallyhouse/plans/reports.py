"""Report jobs: each reads the warehouse loaded from ``data_dir`` and returns a report.

The warehouse is loaded once per input folder and application (see
``warehouse.loaded_warehouse``); reports then read its committed tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans import finance, inventory, sales
from tallyhouse.plans.warehouse import warehouse_tables
from tallyhouse.sources.feeds import read_table


def _t(spark: SparkSession, data_dir: str):
    return warehouse_tables(spark, data_dir)


# ------------------------------------------------------------------ loads, dims


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir)["dim_date"]


def build_dim_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir)["dim_account"].select("account_id", "account_name")


def build_dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir)["dim_vendor"]


def build_dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir)["dim_category"]


def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir)["dim_customer"].select("customer_id", "customer_name", "region")


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir)["dim_product"]


def load_transactions_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.transactions_loaded(_t(spark, data_dir))


def load_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.leads_loaded(_t(spark, data_dir))


def load_inventory_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.moves_loaded(_t(spark, data_dir))


# ------------------------------------------------------------------- finance


def monthly_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.monthly_cashflow(_t(spark, data_dir))


def expense_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.expense_by_category(_t(spark, data_dir))


def income_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.income_by_category(_t(spark, data_dir))


def profit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.profit_margin(_t(spark, data_dir))


def top_expense_categories(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return finance.top_expense_categories(_t(spark, data_dir), n)


def cumulative_net_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.cumulative_net_cashflow(_t(spark, data_dir))


def expense_category_mom_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.expense_category_mom_change(_t(spark, data_dir))


def cashflow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.cashflow_rollup(_t(spark, data_dir))


def account_monthly_net(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.account_monthly_net(_t(spark, data_dir))


def recurring_spend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.recurring_spend_monthly(_t(spark, data_dir))


def vendor_spend_ranking(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return finance.vendor_spend_ranking(_t(spark, data_dir), n)


def transactions_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.transactions_enriched(_t(spark, data_dir))


def duplicate_payment_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.duplicate_payment_candidates(_t(spark, data_dir))


def vendor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.vendor_name_variants(_t(spark, data_dir))


def expense_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.expense_amount_outliers(_t(spark, data_dir))


def vendor_amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.vendor_amount_profile(_t(spark, data_dir))


def cash_runway_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.cash_runway_forecast(_t(spark, data_dir), read_table(spark, data_dir, "raw_account_balances"))


# --------------------------------------------------------------------- sales


def sales_funnel_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_funnel_stage_counts(_t(spark, data_dir))


def sales_conversion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_conversion_summary(_t(spark, data_dir))


def revenue_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_by_source(_t(spark, data_dir))


def sales_rep_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_rep_performance(_t(spark, data_dir))


def win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.win_rate(_t(spark, data_dir))


def funnel_stage_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.funnel_stage_conversion(_t(spark, data_dir))


def rep_monthly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.rep_monthly_rank(_t(spark, data_dir))


def customer_revenue_ranking(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return sales.customer_revenue_ranking(_t(spark, data_dir), n)


def region_source_revenue_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.region_source_revenue_pivot(_t(spark, data_dir))


# ----------------------------------------------------------------- inventory


def current_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.current_stock(_t(spark, data_dir))


def inventory_movement_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.inventory_movement_monthly(_t(spark, data_dir))


def dead_stock(spark: SparkSession, data_dir: str, as_of=None, idle_days: int = 30) -> DataFrame:
    return inventory.dead_stock(_t(spark, data_dir), as_of, idle_days)


def stock_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.stock_by_warehouse(_t(spark, data_dir))


def daily_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.daily_stock_levels(_t(spark, data_dir))


def negative_stock_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.negative_stock_events(_t(spark, data_dir))


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.stock_valuation(_t(spark, data_dir))


def fifo_cost_of_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.fifo_cost_of_goods(_t(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.product_abc_classes(_t(spark, data_dir))


def _last_delivery(spark: SparkSession, data_dir: str) -> dt.date | None:
    """The date of the latest file of stock moves."""
    return read_table(spark, data_dir, "raw_stock_moves").agg(F.max("file_time").cast("date")).first()[0]


def weekly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.weekly_demand_forecast(_t(spark, data_dir), until=_last_delivery(spark, data_dir))


def reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.reorder_alerts(_t(spark, data_dir), until=_last_delivery(spark, data_dir))
