"""Stored tables take in new files only, and end as if all files had come at once."""

from __future__ import annotations

import pytest
from rows import MOVES, TXN, lead, move, raw, txn
from tallyhouse.plans.warehouse import run_loads
from tallyhouse.plans.cleaning import clean_transactions
from tallyhouse.session import scratch_path
from tallyhouse.sources.warehouse_store import Warehouse


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, scratch_path(spark, "updates-test"))


def test_stopped_load_keeps_finished_dimensions(spark, wh, monkeypatch):
    clean = {TXN.name: clean_transactions(raw(spark, TXN, [txn(), txn(transaction_id="TXN2", account="Savings")]))}
    append = Warehouse.append

    def fail_at_vendors(self, name, *args):
        if name == "dim_vendor":
            raise OSError("disk full, made up for the test")
        return append(self, name, *args)

    with monkeypatch.context() as broken, pytest.raises(OSError, match="disk full"):
        broken.setattr(Warehouse, "append", fail_at_vendors)
        run_loads(wh, clean)
    reopened = Warehouse(spark, wh.root)
    before = sorted(map(tuple, reopened.table("dim_account").collect()))
    assert len(before) == 2 and reopened.table("fact_transactions").count() == 0
    run_loads(reopened, clean)
    assert sorted(map(tuple, reopened.table("dim_account").collect())) == before
    assert reopened.table("fact_transactions").count() == 2


def test_a_first_load_joins_with_nothing_stored(spark, wh):
    rows = wh.unread(raw(spark, MOVES, [move()]), MOVES.name)
    assert "Join" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert rows.count() == 1
    assert wh.table("dim_product").schema == wh.schemas["dim_product"]
