"""Approximate and sampled views for very large feeds.

Sketch-based aggregates (HyperLogLog++ distinct counts, Greenwald-Khanna
quantiles) merge partial results across tasks, so no group's values are
ever gathered in one place. Sampling is deterministic: a row's draw is a
hash of its id and the seed, so reruns and different partitionings select
the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans import finance
from tallyhouse.plans.warehouse import Feeds, warehouse_tables


#: Sketch sizes: more items reported than can hold the share asked for, and an error of a few in ten thousand rows.
TOP_ITEMS, TRACKED_ITEMS = 1000, 16384


def approx_distinct_customers_monthly(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per month (HyperLogLog++), never above the lead count."""
    leads = Feeds(spark, data_dir).sales.filter(F.col("customer_name").isNotNull())
    g = leads.groupBy(F.date_format("stage_date", "yyyy-MM").alias("yearmonth")).agg(
        F.approx_count_distinct("customer_name", rsd).alias("_est"), F.count(F.lit(1)).alias("leads")
    )
    return g.select("yearmonth", F.least("_est", "leads").cast("bigint").alias("approx_customers"), "leads")


def approx_expense_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and tail of absolute expense amounts per category (rank error about 1/accuracy)."""
    t = warehouse_tables(spark, data_dir)
    e = finance.transactions_loaded(t).filter(
        (F.col("txn_type") == "Expense") & F.col("category_name").isNotNull()
    )
    x = F.abs("amount").cast("double")
    g = e.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(x, [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "category_name",
        "rows",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_top_vendors(spark: SparkSession, data_dir: str, share: float = 0.0075) -> DataFrame:
    """Vendors holding at least ``share`` of expense rows, with their estimated row counts.

    One frequent-items sketch of fixed size runs over the fact's vendor ids,
    whatever the number of vendors. It tracks so many ids that its error stays
    far below the gap between ``share`` and a vendor that must appear.
    """
    t = warehouse_tables(spark, data_dir)
    named = t["dim_vendor"].filter("vendor_name is not null").select("vendor_id", "vendor_name")
    found = (
        t["fact_transactions"].filter("txn_type = 'Expense' and vendor_id is not null")
        .agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(vendor_id, {TOP_ITEMS}, {TRACKED_ITEMS})").alias("top"))
        .select("n", F.inline("top").alias("vendor_id", "estimated_rows"))
    )
    return (
        found.filter(F.col("estimated_rows") >= F.col("n") * share)
        .join(named, "vendor_id").select("vendor_name", "estimated_rows")
    )


def _draw(key: str, seed: int):
    """A uniform value in [0, 1) from a hash of the key and the seed."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)


def audit_sample_transactions(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Each loaded transaction drawn with probability ``fraction``; every month and type keeps one."""
    t = warehouse_tables(spark, data_dir)
    rows = finance.transactions_enriched(t).select("txn_id", "yearmonth", "txn_type", "amount", "vendor_name")
    drawn = rows.withColumn("_u", _draw("txn_id", seed))
    chosen = drawn.filter(F.col("_u") < fraction)
    per_stratum = drawn.groupBy("yearmonth", "txn_type").agg(
        F.count_if(F.col("_u") < fraction).alias("_picked"),
        F.min_by(F.struct("txn_id", "amount", "vendor_name"), "_u").alias("_fallback"),
    )
    fallback = per_stratum.filter(F.col("_picked") == 0).select(
        F.col("_fallback.txn_id").alias("txn_id"),
        "yearmonth",
        "txn_type",
        F.col("_fallback.amount").alias("amount"),
        F.col("_fallback.vendor_name").alias("vendor_name"),
    )
    return chosen.drop("_u").unionByName(fallback)
