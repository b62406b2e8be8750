"""Sales-funnel reports over the sales fact (one stored row per lead).

*Won revenue* is the sum of ``actual_value`` on Closed Won rows with 0 for
every other row, so it is 0 for a group without wins and null only when all
rows of the group are wins without a value.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.vocab import STAGE_ORDER

Tables = Mapping[str, DataFrame]

# Lead sources shown as their own columns in the region-by-source grid.
PIVOT_SOURCES = [
    "Web Form",
    "Customer Referral",
    "Search Ads",
    "Social Media",
    "Trade Show",
    "Outbound Call",
    "Email Campaign",
    "Partner",
]


def _won(value: Column | None = None) -> Column:
    value = F.col("actual_value") if value is None else value
    return F.when(F.col("stage") == "Closed Won", value).otherwise(F.lit(0))


def _ym() -> Column:
    return F.date_format("stage_date", "yyyy-MM")


def leads_loaded(t: Tables) -> DataFrame:
    """The loaded leads with customer name and region in place of the id."""
    return (
        t["fact_sales_funnel"]
        .join(t["dim_customer"].select("customer_id", "customer_name", "region"), "customer_id", "left")
        .select(
            "lead_id",
            "customer_name",
            "region",
            "source",
            "stage",
            "stage_date",
            "expected_value",
            "actual_value",
            "sales_rep",
        )
    )


def sales_funnel_stage_counts(t: Tables) -> DataFrame:
    return (
        t["fact_sales_funnel"]
        .groupBy(_ym().alias("yearmonth"), "stage")
        .agg(
            F.count(F.lit(1)).alias("lead_count"),
            F.sum("expected_value").alias("total_expected_value"),
            F.sum(_won()).alias("total_actual_value"),
        )
    )


def sales_conversion_summary(t: Tables) -> DataFrame:
    def n(stage: str) -> Column:
        return F.count_if(F.col("stage") == stage)

    return (
        t["fact_sales_funnel"]
        .groupBy(_ym().alias("yearmonth"))
        .agg(
            F.count(F.lit(1)).alias("total_leads"),
            n("Qualified").alias("qualified"),
            n("Proposal").alias("proposal"),
            n("Closed Won").alias("closed_won"),
            n("Closed Lost").alias("closed_lost"),
        )
    )


def revenue_by_source(t: Tables) -> DataFrame:
    return (
        t["fact_sales_funnel"]
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("total_leads"), F.sum(_won()).alias("revenue"))
    )


def sales_rep_performance(t: Tables) -> DataFrame:
    return (
        t["fact_sales_funnel"]
        .groupBy("sales_rep")
        .agg(
            F.count(F.lit(1)).alias("total_leads"),
            F.count_if(F.col("stage") == "Closed Won").alias("won_deals"),
            F.sum(_won()).alias("revenue"),
        )
    )


def win_rate(t: Tables) -> DataFrame:
    s = sales_conversion_summary(t)

    def ratio(num: Column, den: Column) -> Column:
        return F.when(den != 0, num.cast("double") / den.cast("double"))

    return s.select(
        "yearmonth",
        "total_leads",
        "closed_won",
        "closed_lost",
        ratio(F.col("closed_won"), F.col("total_leads")).alias("win_rate_all"),
        ratio(F.col("closed_won"), F.col("closed_won") + F.col("closed_lost")).alias(
            "win_rate_closed"
        ),
    )


def funnel_stage_conversion(t: Tables) -> DataFrame:
    """Leads at or beyond each forward stage over those at or beyond the one before."""
    spark = t["fact_sales_funnel"].sparkSession
    order = F.create_map(*[x for i, s in enumerate(STAGE_ORDER, 1) for x in (F.lit(s), F.lit(i))])
    per_stage = (
        t["fact_sales_funnel"]
        .select(F.coalesce(F.try_element_at(order, F.col("stage")), F.lit(1)).alias("stage_order"))
        .groupBy("stage_order")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    stages = spark.createDataFrame(
        [(s, i) for i, s in enumerate(STAGE_ORDER, 1)], "stage string, stage_order int"
    )
    j = stages.join(per_stage, "stage_order", "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    # Four rows: these windows run over a fixed, tiny frame.
    at_or_beyond = Window.orderBy(F.desc("stage_order")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reached = j.withColumn("reached", F.sum("_n").over(at_or_beyond).cast("bigint"))
    prev = F.lag("reached").over(Window.orderBy("stage_order"))
    return reached.select(
        "stage",
        "stage_order",
        "reached",
        F.when(prev != 0, F.col("reached").cast("double") / prev.cast("double")).alias("conversion"),
    )


def rep_monthly_rank(t: Tables) -> DataFrame:
    m = (
        t["fact_sales_funnel"]
        .filter(F.col("sales_rep").isNotNull())
        .groupBy(_ym().alias("yearmonth"), "sales_rep")
        .agg(
            F.count(F.lit(1)).alias("total_leads"),
            F.count_if(F.col("stage") == "Closed Won").alias("won_deals"),
            F.sum(_won()).alias("revenue"),
        )
    )
    m = m.withColumn("revenue", F.coalesce("revenue", F.lit(0).cast(m.schema["revenue"].dataType)))
    w = Window.partitionBy("yearmonth").orderBy(
        F.desc("revenue"), F.desc("won_deals"), F.asc("sales_rep")
    )
    return m.withColumn("rank", F.row_number().over(w)).select(
        "yearmonth", "rank", "sales_rep", "total_leads", "won_deals", "revenue"
    )


def customer_revenue_ranking(t: Tables, n: int = 10) -> DataFrame:
    """Top n customers by won revenue per region (limit applied before the shuffle)."""
    c = (
        leads_loaded(t)
        .filter(F.col("customer_name").isNotNull())
        .groupBy("region", "customer_name")
        .agg(
            F.sum(_won(F.coalesce("actual_value", F.lit(0)))).alias("revenue"),
            F.count_if(F.col("stage") == "Closed Won").alias("won_deals"),
            F.count(F.lit(1)).alias("total_leads"),
        )
    )
    w = Window.partitionBy("region").orderBy(F.desc("revenue"), F.asc("customer_name"))
    return (
        c.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("region", "rank", "customer_name", "revenue", "won_deals", "total_leads")
    )


def region_source_revenue_pivot(t: Tables) -> DataFrame:
    """Won revenue by customer region (rows) and lead source (columns)."""
    leads = leads_loaded(t)
    won = _won(F.coalesce("actual_value", F.lit(0)))
    cols = []
    for s in PIVOT_SOURCES:
        cols.append(F.sum(F.when(F.col("source") == s, won).otherwise(F.lit(0))).alias(s.lower().replace(" ", "_")))
    other = F.when(~F.coalesce(F.col("source").isin(*PIVOT_SOURCES), F.lit(False)), won).otherwise(
        F.lit(0)
    )
    cols.append(F.sum(other).alias("other"))
    cols.append(F.sum(won).alias("total"))
    g = leads.groupBy("region").agg(*cols)
    return g.select("region", *[F.col(c).cast("decimal(22,2)") for c in g.columns[1:]])
