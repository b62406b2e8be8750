"""Stock transfers against a plain greedy plan, and bank balances against booked transactions."""

from __future__ import annotations

import random

from tallyhouse.plans.reconcile import balance_readings, unexplained_changes
from tallyhouse.plans.transfers import transfer_plan


def greedy(stock):
    """Serve one lack after the other from the fullest warehouse left."""
    plan = {}
    for product in {p for p, _, _ in stock}:
        sites = [(w, s) for p, w, s in stock if p == product and w is not None]
        givers = [[w, s] for w, s in sorted(sites, key=lambda x: (-x[1], x[0])) if s > 0]
        for to, lack in sorted(((w, -s) for w, s in sites if s < 0), key=lambda x: (-x[1], x[0])):
            for giver in givers:
                sent = min(lack, giver[1])
                if sent:
                    plan[product, giver[0], to] = sent
                    lack, giver[1] = lack - sent, giver[1] - sent
            if lack:
                plan[product, None, to] = lack
    return plan


def test_transfers_equal_the_greedy_plan(spark):
    rng = random.Random(5)
    stock = [(f"p{p}", f"w{w}", rng.randint(-9, 9)) for p in range(120) for w in range(rng.randint(1, 7))]
    stock += [("p0", None, -50), (None, "w1", -3), (None, "w2", 2), ("even", "a", 4), ("even", "b", -4)]
    rows = transfer_plan(spark.createDataFrame(stock, "product_name string, warehouse string, stock long")).collect()
    found = {(r["product_name"], r["from_warehouse"], r["to_warehouse"]): r["quantity"] for r in rows}
    assert len(found) == len(rows) and found == greedy(stock)


def test_balances_and_bookings(spark):
    raw = spark.createDataFrame(
        [
            (" cash box", "2024-01-01", "100", 1), ("Cash Box", "2024-01-05", "1", 2), ("CASH BOX", "05/01/2024", "130.005", 3),
            ("Cash Box", "2024-01-09", "90", 4), ("Cash Box", "soon", "90", 5), (None, "2024-01-09", "90", 6),
            ("Lone", "2024-01-09", "7", 7),
        ],
        "account string, date string, balance string, row_num long",
    ).selectExpr("*", "'f' as file_name", "timestamp_ntz'2024-02-01 00:00:00' as file_time")
    dates = spark.sql("select id as date_id, date_add(date'2024-01-01', cast(id as int)) as full_date from range(10)")
    facts = spark.createDataFrame(
        [(0, 1, "5", "Income"), (1, 1, "40", "Income"), (4, 1, "-10", "Expense"), (9, 1, "3", "Expense")],
        "date_id long, account_id long, amount string, txn_type string",
    ).selectExpr(
        "date_id", "account_id", "cast(amount as decimal(12,2)) as amount", "txn_type", "1L as category_id",
        "1L as vendor_id", "'x' as txn_id", "'' as description", "'' as payment_method", "false as is_recurring",
    )
    tables = {
        "fact_transactions": facts, "dim_date": dates,
        "dim_account": spark.createDataFrame([(1, "Cash Box")], "account_id long, account_name string"),
        "dim_category": spark.createDataFrame([], "category_id long, category_name string"),
        "dim_vendor": spark.createDataFrame([], "vendor_id long, vendor_name string"),
    }
    rows = unexplained_changes(balance_readings(raw), tables).orderBy("to_date").collect()
    assert [(r["to_date"].day, *map(float, r[3:])) for r in rows] == [(5, 30.01, 30.0, 0.01), (9, -40.01, 0.0, -40.01)]
