"""The books against the bank: do booked transactions explain how account balances change?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import parse_date, parse_number, title_case
from tallyhouse.plans.finance import Tables, transactions_loaded
from tallyhouse.plans.warehouse import warehouse_tables
from tallyhouse.sources.feeds import ORDER_COLS, read_table


def balance_readings(raw: DataFrame) -> DataFrame:
    """The last delivered balance of every account and date; rows without a valid account, date or balance are skipped."""
    read = raw.select(
        title_case("account").alias("account_name"), parse_date("date").alias("full_date"),
        F.round(parse_number("balance"), 2).cast("decimal(28,2)").alias("balance"), *ORDER_COLS,
    ).dropna(subset=["account_name", "full_date", "balance"])
    return read.groupBy("account_name", "full_date").agg(
        F.max_by("balance", F.struct(*ORDER_COLS)).alias("balance")
    )


def _cash_effect() -> Column:
    return F.when(F.col("txn_type") == "Income", F.col("amount")).otherwise(-F.abs("amount"))


def unexplained_changes(readings: DataFrame, t: Tables) -> DataFrame:
    """Each change between two balances of an account, with what was booked in between.

    Transactions are summed per account and day first. The running sums then
    pass over days, so a busy account is no larger than the calendar.
    """
    booked = transactions_loaded(t).groupBy(title_case("account_name").alias("account_name"), "full_date").agg(
        F.sum(_cash_effect()).alias("net")
    )
    days = readings.withColumn("net", F.lit(None).cast("decimal(22,2)")).unionByName(
        booked.withColumn("balance", F.lit(None).cast("decimal(28,2)"))
    ).groupBy("account_name", "full_date").agg(F.max("balance").alias("balance"), F.sum("net").alias("net"))
    by_day = Window.partitionBy("account_name").orderBy("full_date")
    read = days.withColumn("booked", F.sum(F.coalesce("net", F.lit(0))).over(by_day)).filter("balance is not null")
    before = F.lag(F.struct("full_date", "balance", "booked")).over(by_day)
    return read.withColumn("before", before).filter("before is not null").select(
        "account_name", F.col("before.full_date").alias("from_date"), F.col("full_date").alias("to_date"),
        (F.col("balance") - F.col("before.balance")).cast("decimal(38,2)").alias("balance_change"),
        (F.col("booked") - F.col("before.booked")).cast("decimal(38,2)").alias("booked_net"),
    ).withColumn("unexplained", (F.col("balance_change") - F.col("booked_net")).cast("decimal(38,2)"))


def reconcile_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every change between two bank balances with the loaded transactions."""
    readings = balance_readings(read_table(spark, data_dir, "raw_account_balances"))
    return unexplained_changes(readings, warehouse_tables(spark, data_dir))
