"""Which warehouse covers the oversold stock of which other one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.plans.inventory import stock_by_warehouse
from tallyhouse.plans.warehouse import warehouse_tables


def transfer_plan(stock: DataFrame) -> DataFrame:
    """Units to send between warehouses, or to buy (``from_warehouse`` null), per product.

    ``stock`` has one row per ``product_name`` and ``warehouse``. Laid end to
    end, largest first, the lacks of a product form one line and the stocks to
    give another. Every stretch between two neighbouring ends on either line
    has one receiver and one giver: that is a transfer. Ties go by name.
    """
    units = F.abs("stock")
    line = Window.partitionBy("product_name", F.col("stock") < 0).orderBy(units.desc(), "warehouse")
    lacks = F.col("stock") < 0
    ends = stock.filter("warehouse is not null and stock != 0").select(
        "product_name", F.sum(units).over(line.rowsBetween(Window.unboundedPreceding, 0)).alias("end"),
        F.when(lacks, F.col("warehouse")).alias("to_warehouse"),
        F.when(~lacks, F.col("warehouse")).alias("from_warehouse"),
    ).groupBy("product_name", "end").agg(
        F.max("to_warehouse").alias("to_warehouse"), F.max("from_warehouse").alias("from_warehouse")
    )
    upward = Window.partitionBy("product_name").orderBy("end")
    onward = upward.rowsBetween(0, Window.unboundedFollowing)
    return ends.select(
        "product_name",
        F.first("from_warehouse", ignorenulls=True).over(onward).alias("from_warehouse"),
        F.first("to_warehouse", ignorenulls=True).over(onward).alias("to_warehouse"),
        (F.col("end") - F.coalesce(F.lag("end").over(upward), F.lit(0))).cast("bigint").alias("quantity"),
    ).filter("to_warehouse is not null")


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cover oversold stock from other warehouses before anything is bought."""
    return transfer_plan(stock_by_warehouse(warehouse_tables(spark, data_dir)))
