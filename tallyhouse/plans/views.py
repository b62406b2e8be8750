"""The ten reports as named SQL views for BI tools.

Each view is the report function itself over the warehouse's committed tables,
so a report and its view cannot drift apart. Publishing again replaces the
views and takes in what was loaded since; jobs publish after each load.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans import finance, inventory, sales
from tallyhouse.plans.warehouse import loaded_warehouse

VIEWS: dict[str, Callable[[Mapping[str, DataFrame]], DataFrame]] = {
    "vw_monthly_cashflow": finance.monthly_cashflow,
    "vw_expense_by_category": finance.expense_by_category,
    "vw_income_by_category": finance.income_by_category,
    "vw_sales_funnel_stage_counts": sales.sales_funnel_stage_counts,
    "vw_sales_conversion_summary": sales.sales_conversion_summary,
    "vw_revenue_by_source": sales.revenue_by_source,
    "vw_sales_rep_performance": sales.sales_rep_performance,
    "vw_current_stock": inventory.current_stock,
    "vw_inventory_movement_monthly": inventory.inventory_movement_monthly,
    "vw_dead_stock": inventory.dead_stock,
}


def publish(tables: Mapping[str, DataFrame]) -> list[str]:
    """(Re)create the ten views over the warehouse tables; returns their names."""
    for name, report in VIEWS.items():
        report(tables).createOrReplaceTempView(name)
    return list(VIEWS)


def publish_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views over the loaded warehouse; one row per view with its row count."""
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
        for name in publish(loaded_warehouse(spark, data_dir).tables())
    ]
    return reduce(DataFrame.unionByName, counts)
