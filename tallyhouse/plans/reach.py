"""Distinct customers over any span of months, from one stored summary per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from tallyhouse.plans.warehouse import Feeds
from tallyhouse.session import stored_path
from tallyhouse.sources.warehouse_store import Warehouse

#: Sketches have 2**14 registers, up to 16 KB a month, for a standard error of 0.8 %.
SKETCH_SIZE = 14
MONTHS = StructType().add("yearmonth", StringType()).add("customers", BinaryType()).add("leads", LongType())


def month_summaries(leads: DataFrame) -> DataFrame:
    """A mergeable sketch of the customers of each month, and its exact number of leads."""
    return leads.filter("customer_name is not null").groupBy(F.date_format("stage_date", "yyyy-MM").alias("yearmonth")).agg(
        F.hll_sketch_agg("customer_name", F.lit(SKETCH_SIZE)).alias("customers"), F.count(F.lit(1)).alias("leads")
    )


def reach(summaries: DataFrame) -> DataFrame:
    """Estimated distinct customers and exact leads for every span of months in ``summaries``.

    The list of months, one entry per calendar month, comes to the driver. From
    each first month on, sketches are merged month by month.
    """
    months = sorted(r[0] for r in summaries.select("yearmonth").collect())
    firsts = F.filter(F.array(*[F.lit(m) for m in months]).cast("array<string>"), lambda m: m <= F.col("yearmonth"))
    span = Window.partitionBy("from_month").orderBy("yearmonth")
    merged = summaries.withColumn("from_month", F.explode(firsts)).select(
        "from_month", F.col("yearmonth").alias("to_month"),
        F.hll_sketch_estimate(F.hll_union_agg("customers").over(span)).alias("estimate"),
        F.sum("leads").over(span).alias("leads"),
    )
    return merged.select("from_month", "to_month", F.least("estimate", "leads").alias("approx_customers"), "leads")


def customer_reach_by_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly summaries of ``data_dir`` and answer every span from them alone."""
    wh = Warehouse(spark, stored_path(spark, data_dir, "customer-reach"))
    wh.replace("customer_months", month_summaries(Feeds(spark, data_dir).sales))
    return reach(wh.current("customer_months", MONTHS))
