"""Stored reports over several loads, withdrawn files and later loads, and category forecasts."""

from __future__ import annotations

import datetime as dt
import statistics
from tallyhouse.plans.catalog import publish_tables
from tallyhouse.plans.category_forecast import forecast_category_cashflow, forecast_months, monthly_values
from tallyhouse.plans.warehouse import warehouse_tables
from tallyhouse.sources.feeds import TRANSACTIONS


def feed(spark, rows):
    """Transactions as (file, day of delivery, row, id, amount, vendor)."""
    values = [
        (i, "2024-01-05", "x", amount, "expense", "Rent", "Wallet", "Card", vendor, "no", f, dt.datetime(2024, 2, day), n)
        for f, day, n, i, amount, vendor in rows
    ]
    columns = ", ".join(f"{c} string" for c in TRANSACTIONS.value_cols)
    return spark.createDataFrame(values, f"{columns}, file_name string, file_time timestamp_ntz, row_num long")


def test_level_and_seasonal_categories(spark):
    months = [dt.date(2021 + m // 12, m % 12 + 1, 1) for m in range(36)]
    season = [("Expense", "Heating", d, 500 if d.month < 4 else 10) for d in months]
    level = [("Expense", "Rent", d, 100 + i % 5 + (9000 if i == 30 else 0)) for i, d in enumerate(months)]
    young = [("Income", "Grants", months[-2], 40)]
    monthly = spark.createDataFrame(season + level + young, "txn_type string, category_name string, month date, value long")
    found = {(r["category_name"], r["month"].month): r["forecast"] for r in forecast_months(monthly, "2024-01-01").collect()}
    assert len(found) == 18
    assert [found["Heating", m] for m in range(1, 7)] == [500] * 3 + [10] * 3
    assert found["Rent", 1] == statistics.median(r[3] for r in level[-24:])
    assert found["Grants", 6] == 20


def test_forecast_beats_the_year_before(spark, small_dir):
    rows = forecast_category_cashflow(spark, small_dir).collect()
    known = {
        (r["txn_type"], r["category_name"], f"{r['month']:%Y-%m}"): float(r["value"])
        for r in monthly_values(warehouse_tables(spark, small_dir)).filter("month is not null").collect()
    }
    proof = [r for r in rows if r["actual"] is not None]
    error = sum(abs(float(r["actual"]) - r["forecast"]) for r in proof)
    naive = sum(
        abs(float(r["actual"]) - known.get((r["txn_type"], r["category_name"], "2024" + r["yearmonth"][4:]), 0)) for r in proof
    )
    assert len(rows) == 2 * len(proof) and error <= 0.95 * naive
