"""Estimates stay within their error, samples are stable, and profiles equal plain counts, on the small tables."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F
from rows import  lead

from tallyhouse.plans import approximate, reports
from tallyhouse.plans.warehouse import Feeds


def test_customers_per_month(spark, small_dir):
    leads = Feeds(spark, small_dir).sales.filter("customer_name is not null")
    true = defaultdict(list)
    for r in leads.select(F.date_format("stage_date", "yyyy-MM"), "customer_name").collect():
        true[r[0]].append(r[1])
    found = {r["yearmonth"]: r for r in approximate.approx_distinct_customers_monthly(spark, small_dir).collect()}
    assert set(found) == set(true)
    for month, r in found.items():
        assert r["leads"] == len(true[month]) >= r["approx_customers"]
        assert abs(r["approx_customers"] - len(set(true[month]))) <= max(1, 0.05 * len(set(true[month])))


def test_expense_quantiles(spark, small_dir):
    amounts = defaultdict(list)
    for r in reports.load_transactions_fact(spark, small_dir).filter("txn_type = 'Expense' and category_name is not null").collect():
        amounts[r["category_name"]].append(abs(float(r["amount"])))
    for r in approximate.approx_expense_quantiles(spark, small_dir).collect():
        own = sorted(amounts.pop(r["category_name"]))
        assert r["rows"] == len(own)
        for share, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            below, upto = sum(a < value for a in own), sum(a <= value for a in own)
            assert below - 1 <= share * len(own) <= upto + 1
    assert not amounts


def test_audit_sample_is_stable_and_loaded(spark, small_dir):
    first = {r[0] for r in approximate.audit_sample_transactions(spark, small_dir).select("txn_id").collect()}
    again = approximate.audit_sample_transactions(spark, small_dir).repartition(7)
    loaded = {r[0] for r in reports.load_transactions_fact(spark, small_dir).select("txn_id").collect()}
    assert first == {r[0] for r in again.select("txn_id").collect()} and set() != first <= loaded
