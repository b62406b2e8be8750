"""Column helpers on hand-written values (the values are made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.functions import (
    date_layout,
    map_stage,
    missing_to_null,
    parse_date,
    parse_number,
    strip_ws,
    strip_ws_each,
    title_case,
    yes_flag,
)


def _one(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_title_case_follows_letter_runs(spark):
    got = _one(spark, ["o'neil", "3m tape", "a_b", "\tmetro fresh  MART ", None, "café", ""], title_case)
    assert got == ["O'Neil", "3M Tape", "A_B", "Metro Fresh  Mart", None, "Café", ""]


def test_title_case_is_idempotent(spark):
    once = _one(spark, ["o'neil's 2nd-hand", "ABC def"], title_case)
    assert _one(spark, once, title_case) == once


def test_trimming_together_equals_trimming_alone(spark):
    texts = ["plain", "~", "\u00a0x", "x\u3000", "é", " a b ", "\t", "", "x\x7f", "\x1cx\x85", None]
    together = _one(spark, [texts], strip_ws_each, "v array<string>")
    assert together == [_one(spark, texts, strip_ws)]
    assert together == [[t and t.strip() for t in texts]]


def test_missing_tokens_become_null(spark):
    got = _one(spark, ["NA", " n/a ", "None", "#N/A", "  ", "NaN", "Nan", "ok"], missing_to_null)
    assert got == [None, None, None, None, None, None, "Nan", "ok"]


def test_dates_try_layouts_in_order(spark):
    vals = ["4/3/2024", "2024-03-04", "03/25/2024", "31/02/2024", "2024-03-04 00:00:00",
            "1.2.2023", "45292", "TBD", " 2024-3-4 ", None]
    got = _one(spark, vals, parse_date)
    d = dt.date
    assert got == [d(2024, 3, 4), d(2024, 3, 4), d(2024, 3, 25), None, d(2024, 3, 4),
                   d(2023, 2, 1), None, None, d(2024, 3, 4), None]
    layouts = _one(spark, vals[:7], date_layout)
    assert layouts == ["day_first", "iso", "month_first", "none", "iso", "dotted", "none"]


def test_numbers_are_exact_or_null(spark):
    got = _one(spark, ["1e3", "1,200", "12d", " 250 ", "-938.44", "1.2.3", "NaN", "+.5", "Infinity"], parse_number)
    assert got == [Decimal("1000"), None, None, Decimal("250"), Decimal("-938.44"), None, None,
                   Decimal("0.5"), None]


def test_only_yes_is_true(spark):
    got = _one(spark, ["YES", "yes", " Yes", "no", "Y", "True", "1", None], yes_flag)
    assert got == [True, True, True, False, False, False, False, False]


def test_stage_vocabulary(spark):
    got = _one(spark, [" closed WON ", "Closed-Won", "won", "closed  won", "LEAD", "On Hold"], map_stage)
    assert got == ["Closed Won", None, None, None, "Lead", None]
