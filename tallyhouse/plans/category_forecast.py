"""Monthly income and spending per category, looked ahead for budgets.

A category is forecast in one of two ways. Its level is the median month of
the last two years, which single large bookings do not move. A seasonal
category repeats the same month of the year before. Which one applies is
decided per category: both forecast its last known year from the years before,
and the one with the smaller error is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.finance import Tables, transactions_loaded
from tallyhouse.plans.warehouse import warehouse_tables

CATEGORY = ["txn_type", "category_name"]
HISTORY_MONTHS = 36
LEVEL_MONTHS = 24


def monthly_values(t: Tables) -> DataFrame:
    """``value`` of every category and month with transactions; expenses count as positive."""
    amount = F.when(F.col("txn_type") == "Income", F.col("amount")).otherwise(F.abs("amount"))
    return transactions_loaded(t).filter("category_name is not null").groupBy(
        *CATEGORY, F.trunc("full_date", "month").alias("month")
    ).agg(F.sum(amount).alias("value"))


def _level(values: Column) -> Column:
    """The median of the last ``LEVEL_MONTHS`` values of an array."""
    n = F.least(F.size(values), F.lit(LEVEL_MONTHS))
    ordered = F.array_sort(F.slice(values, F.size(values) - n + 1, n))
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def _error(actual: Column, forecast: Column) -> Column:
    return F.aggregate(F.zip_with(actual, forecast, lambda a, f: F.abs(a - f)), F.lit(0.0), lambda s, e: s + e)


def forecast_months(monthly: DataFrame, start: str, months: int = 6) -> DataFrame:
    """``forecast`` of each category for ``months`` months from ``start`` (the first of a month).

    Only months before ``start`` are looked at. ``months`` is at most 12. A
    category's months without transactions count as 0 from its first one on.
    """
    first = F.lit(start).cast("date")
    past = monthly.filter(F.col("month") < first).groupBy(*CATEGORY).agg(
        F.min("month").alias("since"),
        F.map_from_entries(F.collect_list(F.struct("month", F.col("value").cast("double")))).alias("by_month"),
    )
    since = F.greatest("since", F.add_months(first, -HISTORY_MONTHS))
    known = F.sequence(since, F.add_months(first, -1), F.expr("interval 1 month"))
    series = past.select(
        *CATEGORY, F.transform(known, lambda m: F.coalesce(F.try_element_at("by_month", m), F.lit(0.0))).alias("v")
    )
    n = F.size("v")
    last_year, year_before = F.slice("v", n - 11, 12), F.slice("v", n - 23, 12)
    earlier_level = _level(F.slice("v", 1, n - 12))
    seasonal = F.when(
        n >= 24, _error(last_year, year_before) < _error(last_year, F.transform(last_year, lambda _: earlier_level))
    ).otherwise(False)
    ahead = series.select("*", seasonal.alias("seasonal"), F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("i"))
    year_ago = F.get("v", F.size("v") - 12 + F.col("i"))
    return ahead.select(
        *CATEGORY, F.add_months(first, F.col("i")).alias("month"),
        F.when(F.col("seasonal"), year_ago).otherwise(_level(F.col("v"))).alias("forecast"),
    )


def budget_forecast(monthly: DataFrame, held_out: str, start: str) -> DataFrame:
    """Forecasts for the half year from ``held_out`` beside its actual values, and for the half year from ``start``.

    The first half year is forecast from the months before it alone, which
    shows how far the second can be trusted. Categories are those known by then.
    """
    proof = forecast_months(monthly, held_out)
    future = forecast_months(monthly, start).join(proof.select(*CATEGORY).distinct(), CATEGORY, "left_semi")
    actual = F.when(F.col("month") < F.lit(start).cast("date"), F.coalesce("value", F.lit(0)))
    return proof.unionByName(future).join(monthly, [*CATEGORY, "month"], "left").select(
        *CATEGORY, F.date_format("month", "yyyy-MM").alias("yearmonth"),
        actual.cast("decimal(22,2)").alias("actual"), "forecast",
    )


def forecast_category_cashflow(
    spark: SparkSession, data_dir: str, held_out: str = "2025-07-01", start: str = "2026-01-01"
) -> DataFrame:
    """Income and spending per category for the coming half year, with a held-out half year as proof."""
    return budget_forecast(monthly_values(warehouse_tables(spark, data_dir)), held_out, start)
