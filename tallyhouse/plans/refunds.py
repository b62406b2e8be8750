"""Refunds and the payments they reverse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.pairing import falling, pair_with_nearest
from tallyhouse.plans.finance import Tables, transactions_loaded
from tallyhouse.plans.warehouse import warehouse_tables


def matched_refunds(t: Tables, max_days: int = 365) -> DataFrame:
    """Every refund with the payment it reverses, if one is left within ``max_days`` before it.

    A refund is an expense above zero. It reverses a payment of the same vendor
    and opposite amount. The closest pairs are taken first, ties by refund id and
    then by payment id, and neither side is used twice.
    """
    vendors = t["dim_vendor"].select("vendor_id", "vendor_name").filter("vendor_name is not null")
    expenses = transactions_loaded({**t, "dim_vendor": vendors}).filter(
        "txn_type = 'Expense' and vendor_name is not null and amount != 0"
    )
    is_payment = F.col("amount") < 0
    rows = expenses.select(
        F.struct("vendor_name", F.abs("amount").alias("size")).alias("purchase"),
        "full_date", "txn_id", "vendor_name", "amount", (~is_payment).cast("int").alias("side"),
        # On one day the payment with the smallest id comes last, so that it is the nearest one.
        F.when(is_payment, falling("txn_id")).otherwise(F.col("txn_id")).alias("place"),
    )
    found = pair_with_nearest(
        rows, "purchase", ["full_date", "side", "place"], is_payment, ["txn_id", "full_date"], "payment"
    )
    days = F.datediff("full_date", "payment.full_date")
    # Whatever lies below a payment that is too old is older still, so nothing else could match.
    payment = F.when(days <= max_days, F.col("payment"))
    return found.select("txn_id", "vendor_name", "full_date", "amount", payment.alias("payment")).select(
        F.col("txn_id").alias("refund_txn_id"), "vendor_name", F.col("full_date").alias("refund_date"), "amount",
        F.col("payment.txn_id").alias("payment_txn_id"), F.col("payment.full_date").alias("payment_date"),
        F.datediff("full_date", "payment.full_date").alias("days"),
    )


def match_refunds_to_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded refund, matched with its payment or not."""
    return matched_refunds(warehouse_tables(spark, data_dir))
