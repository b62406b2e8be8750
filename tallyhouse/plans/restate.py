"""Corrections that arrive in later files.

The load keeps the first row of every transaction id. These jobs find the last
valid version of each id instead, store it as a table of its own, and compare
it with what was loaded. The loaded fact is only read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import fits_decimal
from tallyhouse.plans.cleaning import prepare_transactions, stage_table
from tallyhouse.plans.warehouse import warehouse_tables
from tallyhouse.schemas import MONEY, WIDTHS
from tallyhouse.session import scratch_path
from tallyhouse.sources.feeds import ORDER_COLS, TRANSACTIONS, read_feed


def last_versions(raw: DataFrame) -> DataFrame:
    """Per transaction id the number of its valid raw rows and the values of the last one in file order."""
    valid = prepare_transactions(raw).filter(
        F.col("date").isNotNull() & F.col("amount").isNotNull() & fits_decimal("amount", 12, 2)
        & F.col("type").isin("income", "expense") & (F.length("transaction_id") <= WIDTHS["txn_id"])
    )
    row = F.struct(
        *ORDER_COLS, F.col("date").alias("new_date"), F.round("amount", 2).cast(MONEY).alias("new_amount"),
        F.initcap("type").alias("new_type"),
    )
    return valid.groupBy(F.col("transaction_id").alias("txn_id")).agg(
        F.count(F.lit(1)).alias("versions"), F.max(row).alias("last")
    ).select("txn_id", "versions", "last.new_date", "last.new_amount", "last.new_type")


def _effect(kind: str, amount: str) -> Column:
    """What a transaction adds to net cash flow; nothing when there is none."""
    signed = F.when(F.col(kind) == "Income", F.col(amount)).when(F.col(kind) == "Expense", -F.abs(amount))
    return F.coalesce(signed, F.lit(0))


def changed_transactions(versions: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The versions that differ from the loaded row of their id, or have none."""
    loaded = tables["fact_transactions"].join(
        tables["dim_date"].select("date_id", "full_date"), "date_id", "left"
    ).select(
        "txn_id", F.col("full_date").alias("old_date"), F.col("amount").alias("old_amount"),
        F.col("txn_type").alias("old_type"),
    )
    same = F.lit(True)
    for c in ("date", "amount", "type"):
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = _effect("new_type", "new_amount") - _effect("old_type", "old_amount")
    return versions.join(loaded, "txn_id", "left").filter(~same).select(
        "txn_id", "versions", "old_date", "old_amount", "old_type", "new_date", "new_amount", "new_type",
        change.cast("decimal(14,2)").alias("net_change"),
    )


def restate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the restated transactions and list those that change what was loaded."""
    versions = last_versions(read_feed(spark, data_dir, TRANSACTIONS))
    restated = stage_table(versions, scratch_path(spark, "restated-transactions"))
    return changed_transactions(restated, warehouse_tables(spark, data_dir))
