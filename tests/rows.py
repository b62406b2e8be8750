"""Builders for small raw feed tables written by the tests (all values made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.feeds import INVENTORY, SALES, TRANSACTIONS, FeedSpec

_T0 = dt.datetime(2024, 1, 10, 8, 0, 0)


def raw(spark: SparkSession, spec: FeedSpec, rows: list[dict]) -> DataFrame:
    """Rows given as dicts; missing value columns are null.

    ``file`` (default 1) names the file and sets its arrival a day per file
    later; ``row`` is the row number (default: position in the list).
    """
    cols = list(spec.value_cols) + ["file_name", "file_time", "row_num"]
    data = []
    for i, r in enumerate(rows, 1):
        f = r.get("file", 1)
        vals = [r.get(c) for c in spec.value_cols]
        vals += [f"inbox/{spec.name}/file_{f:03d}.xlsx", _T0 + dt.timedelta(days=f), r.get("row", i)]
        data.append(tuple(vals))
    schema = ", ".join(f"{c} string" for c in spec.value_cols)
    schema += ", file_name string, file_time timestamp_ntz, row_num bigint"
    return spark.createDataFrame(data, schema).select(*cols)


def txn(**kw) -> dict:
    base = {
        "transaction_id": "TXN1",
        "date": "2024-01-05",
        "description": "Made-up purchase",
        "amount": "-10.00",
        "type": "expense",
        "category": "Food",
        "account": "Wallet",
        "payment_method": "Card",
        "vendor": "Test Vendor",
        "is_recurring": "No",
    }
    base.update(kw)
    return base


def lead(**kw) -> dict:
    base = {
        "lead_id": "LEAD1",
        "customer_name": "Test Customer",
        "region": "North",
        "source": "Partner",
        "stage": "Lead",
        "stage_date": "2024-01-05",
        "expected_value": "1000",
        "actual_value": None,
        "sales_rep": "Test Rep",
        "remarks": None,
    }
    base.update(kw)
    return base


def move(**kw) -> dict:
    base = {
        "move_id": "MOV1",
        "date": "2024-01-05",
        "product_name": "Test Widget",
        "product_category": "Gadgets",
        "move_type": "IN",
        "quantity": "5",
        "unit_price": "2.50",
        "warehouse": "North Hub",
    }
    base.update(kw)
    return base


TXN, LEADS, MOVES = TRANSACTIONS, SALES, INVENTORY
