"""Uploaded workbooks go all the way to a report; unusable ones add nothing."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from decimal import Decimal
from xml.sax.saxutils import escape

import pytest

from tallyhouse.plans import finance, ingest
from tallyhouse.session import scratch_path
from tallyhouse.sources.feeds import TRANSACTIONS
from tallyhouse.sources.warehouse_store import Warehouse

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOC = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def workbook(rows: list[list[str | None]]) -> bytes:
    """A minimal .xlsx file with one sheet of text cells."""
    lines = []
    for i, row in enumerate(rows, 1):
        cells = "".join(f'<c t="inlineStr"><is><t>{escape(v)}</t></is></c>' if v is not None else "<c/>" for v in row)
        lines.append(f'<row r="{i}">{cells}</row>')
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{_MAIN}" xmlns:r="{_DOC}"><sheets><sheet name="a" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{_PKG}"><Relationship Id="r1" Target="worksheets/a.xml"/></Relationships>')
        z.writestr("xl/worksheets/a.xml", f'<worksheet xmlns="{_MAIN}"><sheetData>{"".join(lines)}</sheetData></worksheet>')
    return out.getvalue()


def row(txn_id: str, date: str, amount: str, kind: str) -> list[str | None]:
    """A made-up transaction in sheet order."""
    return [txn_id, date, "made-up", amount, kind, "Food", "Wallet", "Card", "Test Vendor", "no"]


@pytest.fixture(scope="module")
def loaded(spark):
    header = list(TRANSACTIONS.value_cols)
    first = workbook([[f" {h.upper()} " for h in header], row("T1", "2024-01-05", "-10", "expense"), row("T2", "bad", "5", "income")])
    swapped = workbook([header[::-1], row("T3", "2024-01-09", "40", "income")[::-1], row("T1", "2024-02-01", "-99", "expense")[::-1]])
    files = [
        ("a.xlsx", first), ("b.xlsx", swapped), ("cut.xlsx", first[: len(first) // 2]),
        ("lacking.xlsx", workbook([header[1:], row("T4", "2024-01-05", "1", "income")[1:]])),
        ("twice.xlsx", workbook([[*header, "amount"], [*row("T5", "2024-01-05", "1", "income"), "2"]])),
        ("empty.xlsx", workbook([])),
    ]
    uploads = spark.createDataFrame(
        [(p, "transactions", dt.datetime(2024, 3, i), bytearray(c)) for i, (p, c) in enumerate(files, 1)],
        "path string, feed string, received_at timestamp_ntz, content binary",
    )
    root = scratch_path(spark, "workbook-test")
    wh = Warehouse(spark, root)
    clean = ingest.load_uploads(wh, uploads, f"{root}/first")
    return wh, clean, uploads, root


def test_rows_carry_their_source(loaded):
    wh, clean, _, _ = loaded
    found = {tuple(r) for r in ingest.loaded_from(wh, clean).collect()}
    common = ("Test Vendor",)
    assert found == {
        ("fact_transactions", "T1", dt.date(2024, 1, 5), "Expense", *common, Decimal("-10.00"), "a.xlsx", 1),
        ("fact_transactions", "T3", dt.date(2024, 1, 9), "Income", *common, Decimal("40.00"), "b.xlsx", 1),
    }


def test_report_and_quarantine(spark, loaded):
    wh, _, _, root = loaded
    month = finance.monthly_cashflow(wh.tables()).collect()
    assert [(r["yearmonth"], r["net_cashflow"]) for r in month] == [("2024-01", Decimal("30.00"))]
    bad = {r["path"] for r in spark.read.parquet(f"{root}/first/quarantine").collect()}
    assert bad == {"cut.xlsx", "lacking.xlsx", "twice.xlsx", "empty.xlsx"}


def test_second_load_adds_nothing(loaded):
    wh, _, uploads, root = loaded
    before = {n: t.count() for n, t in wh.tables().items()}
    ingest.load_uploads(wh, uploads, f"{root}/second")
    assert {n: t.count() for n, t in wh.tables().items()} == before
