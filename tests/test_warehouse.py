"""Loading rules, repeat loads and the reports on hand-written feeds (values made up)."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from rows import LEADS, MOVES, TXN, lead, move, raw, txn

from tallyhouse.plans import finance, inventory, sales
from tallyhouse.plans.cleaning import clean_inventory, clean_sales, clean_transactions
from tallyhouse.plans.warehouse import run_loads
from tallyhouse.sources.warehouse_store import Warehouse


def _clean(spark, txns=(), leads=(), moves=()):
    def feed(spec, rows, fn, default):
        return fn(raw(spark, spec, list(rows) if rows else [default]))

    return {
        "transactions": feed(TXN, txns, clean_transactions, txn()),
        "sales_funnel": feed(LEADS, leads, clean_sales, lead()),
        "inventory": feed(MOVES, moves, clean_inventory, move()),
    }


def _load(spark, clean, root=None):
    wh = Warehouse(spark, root or tempfile.mkdtemp(prefix="tallyhouse-wh-"))
    rejects = run_loads(wh, clean)
    return wh, rejects


@pytest.fixture(scope="module")
def loaded(spark):
    txns = [
        txn(transaction_id="E1", amount="-100", date="2024-01-03", vendor="Cafe"),
        txn(transaction_id="E2", amount="20", date="2024-01-04", vendor="Café"),
        txn(transaction_id="I1", amount="50", type="INCOME", category="Salary", date="2024-01-05"),
        txn(transaction_id="I2", amount="-10", type="income", category="Salary", date="2024-01-06"),
        txn(transaction_id="X1", type="transfer"),
        txn(transaction_id=None, amount="-1"),
        txn(transaction_id="B1", amount="123456789012.5"),
    ]
    leads = [
        lead(lead_id="L1", customer_name="Acme", region="North", source="Web Form", stage="Closed Won",
             actual_value=None),
        lead(lead_id="L2", customer_name="Acme", region="South", source="Partner", stage="Lead"),
        lead(lead_id="L3", customer_name="Acme", region=None, source="Partner", stage="Closed Lost"),
    ]
    moves = [
        move(move_id="A1", product_name="Idle Thirty", date="2024-01-01", quantity="5"),
        move(move_id="B1", product_name="Idle Thirtyone", date="2023-12-31", quantity="5"),
        move(move_id="C1", product_name="Empty", date="2023-10-01", quantity="5"),
        move(move_id="C2", product_name="Empty", date="2023-10-02", quantity="5", move_type="OUT"),
        move(move_id="D1", product_name="Half", date="2023-10-02", quantity="2.5", unit_price=None),
        move(move_id="E1", product_name=None),
    ]
    clean = _clean(spark, txns, leads, moves)
    wh, rejects = _load(spark, clean)
    return wh, rejects.collect(), clean


def test_signs_and_enum_spelling(loaded):
    wh, _, _ = loaded
    m = finance.monthly_cashflow(wh.tables()).collect()
    assert len(m) == 1
    assert (m[0].total_income, m[0].total_expense, m[0].net_cashflow) == (
        Decimal("40.00"), Decimal("120.00"), Decimal("-80.00"))


def test_rejects_carry_reasons(loaded):
    _, rejects, _ = loaded
    got = {(r.fact, r.record_id, r.reason) for r in rejects}
    assert ("fact_transactions", "X1", "bad_type") in got
    assert ("fact_transactions", None, "null_id") in got
    assert ("fact_transactions", "B1", "value_overflow") in got
    assert ("fact_inventory_moves", "E1", "no_product") in got


def test_accents_are_distinct_vendors(loaded):
    wh, _, _ = loaded
    names = {r.vendor_name for r in wh.table("dim_vendor").collect()}
    assert {"Cafe", "Café"} <= names


def test_customer_needs_name_and_region(loaded):
    wh, _, _ = loaded
    members = {(r.customer_name, r.region) for r in wh.table("dim_customer").collect()}
    assert members == {("Acme", "North"), ("Acme", "South")}
    leads = {r.lead_id: r.customer_name for r in sales.leads_loaded(wh.tables()).collect()}
    assert leads["L3"] is None and leads["L1"] == "Acme"


def test_won_revenue_null_only_for_valueless_wins(loaded):
    wh, _, _ = loaded
    got = {r.source: r.revenue for r in sales.revenue_by_source(wh.tables()).collect()}
    assert got["Web Form"] is None
    assert got["Partner"] == Decimal("0")


def test_dead_stock_is_strict(loaded):
    wh, _, _ = loaded
    got = inventory.dead_stock(wh.tables(), dt.date(2024, 1, 31), 30).collect()
    assert {r.product_name for r in got} == {"Idle Thirtyone", "Half"}


def test_quantity_rounds_half_away(loaded):
    wh, _, _ = loaded
    q = {r.move_id: r.quantity for r in inventory.moves_loaded(wh.tables()).collect()}
    assert q["D1"] == 3


def test_foreign_keys_resolve(loaded):
    wh, _, _ = loaded
    t = wh.tables()
    f = t["fact_inventory_moves"].join(t["dim_product"], "product_id", "left_anti")
    assert f.count() == 0
    assert t["fact_transactions"].filter("date_id is null").count() == 0


def test_repeat_load_adds_nothing(spark, loaded):
    wh, _, clean = loaded
    before = {n: sorted(map(tuple, df.drop("created_at").collect()) if "created_at" in df.columns
                        else map(tuple, df.collect()), key=str) for n, df in wh.tables().items()}
    run_loads(wh, clean)
    after = {n: sorted(map(tuple, df.drop("created_at").collect()) if "created_at" in df.columns
                       else map(tuple, df.collect()), key=str) for n, df in wh.tables().items()}
    assert before == after


def test_new_members_follow_stored_max(spark):
    first = _clean(spark, moves=[move(move_id="1", product_name="Alpha", unit_price="1"),
                                 move(move_id="2", product_name="Beta", file=2)])
    wh, _ = _load(spark, first)
    second = _clean(spark, moves=[move(move_id="3", product_name="Beta", unit_price="99", file=3),
                                  move(move_id="4", product_name="Gamma", file=4),
                                  move(move_id="5", product_name="Delta", file=3)])
    run_loads(wh, second)
    got = {r.product_name: (r.product_id, r.unit_price) for r in wh.table("dim_product").collect()}
    assert got["Alpha"] == (1, Decimal("1.00"))
    assert got["Beta"][0] == 2 and got["Beta"][1] == Decimal("2.50")
    assert got["Delta"][0] == 3 and got["Gamma"][0] == 4
