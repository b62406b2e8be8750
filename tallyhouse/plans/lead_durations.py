"""How long leads take to close, with open leads counted for as long as they are known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.plans.leads import valid_observations
from tallyhouse.sources.feeds import ORDER_COLS, SALES, read_feed

CLOSED = ("Closed Won", "Closed Lost")


def open_share_by_days(raw: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per source: the share of leads still open after each number of days with a close.

    A lead closes when its latest stage was first reached, if that stage is a
    closed one. Any other lead was open up to the day of the last file. Leads are
    counted per source and day first, so windows run over as many rows as there
    are days.
    """
    last_file = raw.agg(F.max("file_time").cast("date")).first()[0]
    leads = valid_observations(raw).groupBy("lead_id").agg(
        F.max(F.struct("stage_date", *ORDER_COLS, "stage", "source")).alias("now"),
        F.min("stage_date").alias("first_seen"),
        *[F.min(F.when(F.col("stage") == s, F.col("stage_date"))).alias(s) for s in CLOSED],
    )
    closed_on = F.coalesce(*[F.when(F.col("now.stage") == s, F.col(s)) for s in CLOSED])
    counts = leads.select(
        F.col("now.source").alias("source"), closed_on.isNotNull().cast("int").alias("is_closed"),
        F.datediff(F.coalesce(closed_on, F.lit(last_file).cast("date")), "first_seen").alias("days"),
    ).filter("days >= 0").groupBy("source", "days").agg(
        F.count(F.lit(1)).alias("leads"), F.sum("is_closed").alias("closed")
    )
    longer = Window.partitionBy("source").orderBy(F.desc("days"))
    at_risk = counts.withColumn("at_risk", F.sum("leads").over(longer)).filter("closed > 0")
    so_far = Window.partitionBy("source").orderBy("days")
    return at_risk.select(
        "source", "days", "at_risk", "closed", F.product(1 - F.col("closed") / F.col("at_risk")).over(so_far).alias("open_share")
    )


def time_to_close_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The estimated share of leads still open over time, for each lead source."""
    return open_share_by_days(read_feed(spark, data_dir, SALES))
