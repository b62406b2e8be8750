"""Cash runway, corrections and catalog tables on hand-written rows; model quality on held-out rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from rows import TXN, lead, raw, txn

from tallyhouse.plans import catalog, finance, restate, warehouse
from tallyhouse.plans.cleaning import clean_transactions
from tallyhouse.session import scratch_path
from tallyhouse.sources.warehouse_store import Warehouse

BALANCES = "account string, date string, balance string, file_name string, file_time timestamp_ntz, row_num bigint"


@pytest.fixture(scope="module")
def store(spark):
    feed = raw(spark, TXN, [
        txn(transaction_id="A", date="2024-01-05", amount="-90"),
        txn(transaction_id="B", date="2024-03-05", amount="-30"),
        txn(transaction_id="C", date="2024-03-06", amount="500", type="income", account="Savings"),
        txn(transaction_id="A", date="2024-01-05", amount="-90.00", file=2),
        txn(transaction_id="B", date="2024-03-05", amount="-45", file=2),
        txn(transaction_id="D", date="someday", amount="7", type="income"),
        txn(transaction_id="D", date="2024-03-07", amount="7", type="income", file=2),
        txn(transaction_id="C", date="2024-03-06", amount="x", type="income", file=3),
    ])
    wh = Warehouse(spark, scratch_path(spark, "forecast-test"))
    warehouse.run_loads(wh, {"transactions": clean_transactions(feed)})
    return wh, feed


def test_cash_runway(spark, store):
    wh, _ = store
    at = dt.datetime(2024, 4, 1)
    readings = spark.createDataFrame([
        (" WALLET ", "2024-01-31", "300", "f", at, 1), ("Wallet", "2024-01-31", "120.005", "f", at, 2),
        ("wallet", "2024-02-30", "9", "f", at, 3), ("Savings", "2024-04-01", "5", "f", at, 4), (None, None, None, "f", at, 5),
    ], BALANCES)
    found = {(r[0], r[1]): tuple(r)[2:] for r in finance.cash_runway_forecast(wh.tables(), readings).collect()}
    assert set(found) == {(a, m) for a in ("Wallet", "Savings") for m in ("2024-01", "2024-03")}
    assert found["Wallet", "2024-01"] == (Decimal("120.01"), 30.0, pytest.approx(120.01 / 30))
    assert found["Wallet", "2024-03"] == (Decimal("120.01"), 40.0, pytest.approx(120.01 / 40))
    assert found["Savings", "2024-01"] == (None, 0.0, None)
    assert found["Savings", "2024-03"][0] is None


def test_restated_transactions(store):
    wh, feed = store
    found = {r["txn_id"]: r for r in restate.changed_transactions(restate.last_versions(feed), wh.tables()).collect()}
    assert set(found) == {"B", "D"}
    assert (found["B"]["versions"], found["B"]["net_change"]) == (2, Decimal("-15.00"))
    assert (found["D"]["old_date"], found["D"]["net_change"]) == (None, Decimal("7.00"))


def test_catalog_tables_show_later_loads(spark, store):
    wh, _ = store
    name = "catalog_" + wh.root.rsplit("-", 1)[-1]
    catalog.publish_tables(wh, name)
    before = spark.table(f"{name}.fact_transactions").count()
    later = raw(spark, TXN, [txn(transaction_id="LATER", date="2024-03-09", account="Savings")])
    warehouse.run_loads(wh, {"transactions": clean_transactions(later)})
    catalog.publish_tables(wh, name)
    assert spark.table(f"{name}.fact_transactions").count() == before + 1
    report = {(r["table_name"], r["column_name"]): r for r in catalog.column_report(spark, name).collect()}
    assert report["dim_account", "account_type"]["null_rows"] == report["dim_account", "account_name"]["row_count"] == 2
