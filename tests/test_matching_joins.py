"""As-of join, overlap join and one-to-one pairs against brute force, with one key that holds a third of all rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.asof import as_of_join
from tallyhouse.plans.refunds import matched_refunds

DAY = dt.date(2024, 1, 1)


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Keep small tables spread over partitions, as large ones are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _key(rng):
    return "hot" if rng.random() < 0.35 else rng.choice(["a", "b", "c", None])


@pytest.mark.parametrize("allow_equal", [False, True])
def test_as_of_join_takes_the_latest_earlier_row(spark, allow_equal):
    rng = random.Random(5)
    left = [(_key(rng), rng.choice([None, *range(60)]), i) for i in range(300)]
    right = list({(k, at): (k, at, i) for i in range(120) for k, at in [(_key(rng), rng.randrange(60))]}.values())
    found = as_of_join(
        spark.createDataFrame(left, "k string, at int, match int"), spark.createDataFrame(right, "k string, at int, n int"),
        "k", ["at"], ["n", "at"], "found", allow_equal,
    )
    expected = {}
    for key, at, i in left:
        before = [(b, n) for k, b, n in right if k == key is not None and at is not None and b < at + allow_equal]
        expected[i] = max(before, default=(None, None))[::-1]
    rows = found.collect()
    assert len(rows) == len(left) and found.select(F.spark_partition_id()).distinct().count() > 1
    assert {r["match"]: tuple(r["found"] or (None, None)) for r in rows} == expected


def _refund_tables(spark, rows):
    vendors = sorted({r[2] for r in rows} - {None})
    fact = [
        (i, int(d.strftime("%Y%m%d")), 1, 1, vendors.index(v) + 1 if v else None, "x", amount, kind, "Card", False)
        for i, d, v, amount, kind in rows
    ]
    dates = sorted({r[1] for r in rows})
    return {
        "fact_transactions": spark.createDataFrame(
            fact, "txn_id string, date_id long, account_id long, category_id long, vendor_id long, description string, "
            "amount int, txn_type string, payment_method string, is_recurring boolean",
        ).withColumn("amount", F.col("amount").cast("decimal(12,2)")),
        "dim_date": spark.createDataFrame([(int(d.strftime("%Y%m%d")), d) for d in dates], "date_id long, full_date date"),
        "dim_account": spark.createDataFrame([(1, "Wallet")], "account_id long, account_name string"),
        "dim_category": spark.createDataFrame([(1, "Food")], "category_id long, category_name string"),
        "dim_vendor": spark.createDataFrame(list(enumerate(vendors, 1)), "vendor_id long, vendor_name string"),
    }


def test_refunds_take_the_closest_free_payment(spark):
    rng = random.Random(7)
    rows = [
        (f"T{'x' * rng.randrange(3)}{i}", DAY + dt.timedelta(days=rng.randrange(40)), _key(rng),
         rng.choice([-2, -1, -1, 0, 1, 1, 2]), rng.choice(["Expense"] * 5 + ["Income"]))
        for i in range(500)
    ]
    some = [r for r in rows if r[4] == "Expense" and r[2]]
    pairs = sorted(
        ((refund[1] - paid[1]).days, refund[0], paid[0])
        for refund in some if refund[3] > 0
        for paid in some if paid[3] == -refund[3] and paid[2] == refund[2] and 0 <= (refund[1] - paid[1]).days <= 10
    )
    expected, used = {r[0]: (None, None) for r in some if r[3] > 0}, set()
    for days, refund, paid in pairs:
        if not {refund, paid} & used:
            used |= {refund, paid}
            expected[refund] = paid, days
    found = matched_refunds(_refund_tables(spark, rows), max_days=10).collect()
    assert len(found) == len(expected)
    assert {r["refund_txn_id"]: (r["payment_txn_id"], r["days"]) for r in found} == expected
