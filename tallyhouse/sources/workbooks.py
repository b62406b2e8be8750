"""Spreadsheet (.xlsx) ingest: the first sheet of every uploaded workbook, as long-form cells.

There is no Excel data source in Spark, so each file is decoded inside a
task with the standard library (an .xlsx file is a zip of XML parts). A
workbook cannot be split, so parallelism comes from the number of files:
the upload table is spread over tasks by path and each task decodes its
files one at a time, streaming rows out in Arrow batches.

Cell values come out as text: strings as stored (untrimmed), whole numbers
without a decimal point, other numbers in shortest decimal form, and cells
with a date format as yyyy-MM-dd (serial 1 is 1900-01-01 with the usual
spreadsheet leap-year offset, so 45292 is 2024-01-01; 1904-based workbooks
are honoured). Files that cannot be opened yield an error row instead.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}Relationship"

# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}

DECODED_SCHEMA = (
    "path string, feed string, kind string, row_num bigint, position int, "
    "raw_header string, column_name string, value string, error string"
)


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _is_date_code(code: str) -> bool:
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(re.search(r"[dmyhs]", stripped, re.IGNORECASE))


def _number_text(raw: str) -> str:
    x = float(raw)
    if x.is_integer() and abs(x) < 1e21:
        return str(int(x))
    return format(Decimal(repr(x)).normalize(), "f")


def _serial_date(raw: str, base1904: bool) -> str:
    serial = int(float(raw))
    if base1904:
        return (dt.date(1904, 1, 1) + dt.timedelta(days=serial)).isoformat()
    if serial < 60:
        return (dt.date(1899, 12, 31) + dt.timedelta(days=serial)).isoformat()
    return (dt.date(1899, 12, 30) + dt.timedelta(days=serial)).isoformat()


def _row_cells(
    row: ET.Element, shared: list[str], date_styles: set[int], base1904: bool
) -> dict[int, str | None]:
    """The text of each cell of a sheet row, by column index."""
    cells: dict[int, str | None] = {}
    for c_i, c in enumerate(row.findall("m:c", _NS), 1):
        pos = _col_index(c.get("r")) if c.get("r") else c_i
        t = c.get("t", "n")
        v = c.find("m:v", _NS)
        if t == "inlineStr":
            is_ = c.find("m:is", _NS)
            cells[pos] = _text(is_) if is_ is not None else None
        elif v is None or v.text is None:
            cells[pos] = None
        elif t == "s":
            cells[pos] = shared[int(v.text)]
        elif t in ("str", "e", "d"):
            cells[pos] = v.text
        elif t == "b":
            cells[pos] = "TRUE" if v.text == "1" else "FALSE"
        elif int(c.get("s", "0")) in date_styles:
            cells[pos] = _serial_date(v.text, base1904)
        else:
            cells[pos] = _number_text(v.text)
    return cells


def decode_first_sheet(content: bytes) -> Iterator[tuple[int, dict[int, str | None]]]:
    """Rows of the first worksheet as (sheet row number, {column index: text}), one after another."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        pr = wb.find("m:workbookPr", _NS)
        base1904 = pr is not None and pr.get("date1904") in ("1", "true")
        first = wb.find("m:sheets/m:sheet", _NS)
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(_PKG_REL) if r.get("Id") == first.get(_REL))
        target = target.lstrip("/")
        sheet_path = target if target.startswith("xl/") else f"xl/{target}"
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        date_styles: set[int] = set()
        if "xl/styles.xml" in z.namelist():
            st = ET.fromstring(z.read("xl/styles.xml"))
            custom = {int(n.get("numFmtId")): n.get("formatCode", "") for n in st.iter(f"{{{_NS['m']}}}numFmt")}
            xfs = st.find("m:cellXfs", _NS)
            for i, xf in enumerate(xfs.findall("m:xf", _NS) if xfs is not None else []):
                fid = int(xf.get("numFmtId", "0"))
                if fid in _DATE_FORMAT_IDS or (fid in custom and _is_date_code(custom[fid])):
                    date_styles.add(i)
        with z.open(sheet_path) as sheet:
            count = 0
            for _, row in ET.iterparse(sheet):
                if row.tag == f"{{{_NS['m']}}}row":
                    count += 1
                    yield int(row.get("r", count)), _row_cells(row, shared, date_styles, base1904)
                    row.clear()


def standard_header(text: str | None) -> str | None:
    return None if text is None else text.strip().lower()


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["path", "feed", "kind", "row_num", "position", "raw_header", "column_name", "value", "error"]
    for batch in batches:
        for path, feed, content in zip(batch["path"], batch["feed"], batch["content"]):
            out = []
            try:
                rows = list(decode_first_sheet(bytes(content)))
            except Exception as exc:  # unreadable upload: quarantine it
                out.append((path, feed, "error", None, None, None, None, None, f"{type(exc).__name__}: {exc}"))
                yield pd.DataFrame(out, columns=cols)
                continue
            if not rows:
                continue
            header_row, header = rows[0]
            names = {p: standard_header(h) for p, h in header.items() if h is not None}
            for p, h in sorted(header.items()):
                if h is not None:
                    out.append((path, feed, "header", None, p, h, names[p], None, None))
            for rnum, cells in rows[1:]:
                for p, name in names.items():
                    out.append((path, feed, "cell", rnum - header_row, p, None, name, cells.get(p), None))
            yield pd.DataFrame(out, columns=cols)


def decode_workbooks(uploads: DataFrame) -> DataFrame:
    """Decode every upload into header, cell and error rows (see DECODED_SCHEMA)."""
    n = max(uploads.sparkSession.sparkContext.defaultParallelism, 1)
    spread = uploads.select("path", "feed", "content").repartition(n, "path")
    return spread.mapInPandas(_decode_batches, DECODED_SCHEMA)


SHEET_ROWS_SCHEMA = (
    "path string, feed string, received_at timestamp_ntz, row_num bigint, cells map<string,string>, error string"
)
CHUNK_ROWS = 5000


def _feed_rows(content: bytes, wanted: tuple[str, ...]) -> Iterator[tuple[int, dict[str, str | None]]]:
    """Data rows of a workbook as {standardized header: text}; raises unless each wanted column is there once."""
    rows = decode_first_sheet(content)
    header_row, header = next(rows, (0, {}))
    names = {p: standard_header(h) for p, h in header.items() if h is not None}
    wrong = [c for c in wanted if list(names.values()).count(c) != 1]
    if wrong:
        raise ValueError(f"columns missing or repeated: {', '.join(wrong)}")
    for number, cells in rows:
        yield number - header_row, {name: cells.get(p) for p, name in names.items()}


def read_sheet_rows(uploads: DataFrame, required: dict[str, tuple[str, ...]]) -> DataFrame:
    """One row per data row of every usable workbook, and one with ``error`` per unusable file.

    ``uploads`` has ``path``, ``feed``, ``received_at`` and ``content``;
    ``required`` names the columns a workbook of each feed must have. A file is
    read once to see that all of it is sound and once to emit its rows in
    chunks, so an unusable file adds no rows and a long sheet never lies in
    memory whole.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["path", "feed", "received_at", "row_num", "cells", "error"]
        for batch in batches:
            for path, feed, received_at, content in batch.itertuples(index=False, name=None):
                file = (path, feed, received_at)
                try:
                    if feed not in required:
                        raise ValueError(f"unknown feed: {feed}")
                    for _ in _feed_rows(content, required[feed]):
                        pass
                except Exception as exc:  # unusable upload: reported, never loaded
                    yield pd.DataFrame([(*file, None, None, f"{type(exc).__name__}: {exc}")], columns=columns)
                    continue
                rows = _feed_rows(content, required[feed])
                while chunk := [(*file, *row, None) for row in islice(rows, CHUNK_ROWS)]:
                    yield pd.DataFrame(chunk, columns=columns)

    n = max(uploads.sparkSession.sparkContext.defaultParallelism, 1)
    spread = uploads.select("path", "feed", "received_at", "content").repartition(n, "path")
    return spread.mapInPandas(decode, SHEET_ROWS_SCHEMA)


def workbook_cells(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("kind") == "cell").select("path", "feed", "row_num", "column_name", "value")


def workbook_errors(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("kind") == "error").select("path", "feed", "error")


def workbook_headers(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("kind") == "header").select(
        "path", "feed", "position", "raw_header", "column_name"
    )
