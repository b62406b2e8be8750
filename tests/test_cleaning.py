"""Keep-first order, validation order and the clean + rejects law."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType
from rows import LEADS, MOVES, TXN, lead, move, raw, txn

from tallyhouse.plans.cleaning import (
    clean_inventory,
    clean_sales,
    clean_transactions,
    compared_rows,
    feed_rejects,
)
from tallyhouse.sources.feeds import distinct_rows
from tallyhouse.sources.staged_csv import read_staged_csv, write_staged_csv


def test_first_row_in_file_order_wins_across_partitions(spark):
    rows = [txn(file=3, amount="-3"), txn(file=1, amount="-1"), txn(file=2, amount="-2")]
    df = raw(spark, TXN, rows).repartition(3)
    got = clean_transactions(df).collect()
    assert [r.amount for r in got] == [Decimal("-1")]


def test_transactions_dedupe_before_validation(spark):
    # The first copy has a bad date, so the id disappears altogether.
    rows = [txn(date="31/02/2024"), txn(file=2)]
    assert clean_transactions(raw(spark, TXN, rows)).count() == 0


def test_sales_and_inventory_validate_before_dedupe(spark):
    leads = [lead(stage_date="junk"), lead(file=2, stage="qualified")]
    got = clean_sales(raw(spark, LEADS, leads)).collect()
    assert [r.stage for r in got] == ["Qualified"]
    moves = [move(date="TBD"), move(file=2, quantity="7")]
    got = clean_inventory(raw(spark, MOVES, moves)).collect()
    assert [r.quantity for r in got] == [Decimal("7")]


def test_null_ids_are_one_group(spark):
    rows = [txn(transaction_id=None, amount="-1"), txn(transaction_id="NA", amount="-2", file=2)]
    got = clean_transactions(raw(spark, TXN, rows)).collect()
    assert len(got) == 1 and got[0].amount == Decimal("-1")


def test_exact_repeats_count_once(spark):
    rows = [txn(row=1), txn(row=1), txn(row=1, transaction_id="TXN2"), txn(row=2, transaction_id="TXN3")]
    df = raw(spark, TXN, rows[:1] + rows[1:2] + rows[3:])
    assert distinct_rows(df).count() == 2
    assert clean_transactions(df).count() == 2


def test_cleaning_normalises_columns(spark):
    rows = [txn(type=" INCOME ", category="grocery", vendor=" metro fresh  mart", is_recurring=" YES ")]
    r = clean_transactions(raw(spark, TXN, rows)).first()
    assert (r.type, r.category, r.vendor, r.is_recurring) == ("income", "Groceries", "Metro Fresh  Mart", True)


def test_fraction_quantities_stay_and_non_positive_drop(spark):
    moves = [move(move_id="A", quantity="2.5"), move(move_id="B", quantity="0.4"),
             move(move_id="C", quantity="0"), move(move_id="D", quantity="-1"),
             move(move_id="E", move_type="transfer"), move(move_id="F", move_type=" out ")]
    got = {r.move_id: r.quantity for r in clean_inventory(raw(spark, MOVES, moves)).collect()}
    assert got == {"A": Decimal("2.5"), "B": Decimal("0.4"), "F": Decimal("5")}


def test_clean_plus_rejects_equals_distinct_rows(spark, small_dir):
    from tallyhouse.plans.cleaning import CLEANERS
    from tallyhouse.sources.feeds import FEEDS, read_feed

    for spec in FEEDS:
        df = read_feed(spark, small_dir, spec)
        clean = CLEANERS[spec.name](df).count()
        rejects = feed_rejects(df, spec)
        assert clean + rejects.count() == distinct_rows(df).count()
        assert rejects.filter("reason is null").count() == 0


def test_reject_reasons_follow_feed_order(spark):
    rows = [txn(transaction_id="T1", date="bad"), txn(transaction_id="T1", file=2),
            txn(transaction_id="T2", amount="12d")]
    got = {(r.record_id, r.reason) for r in feed_rejects(raw(spark, TXN, rows), TXN).collect()}
    assert got == {("T1", "bad_date"), ("T1", "duplicate_id"), ("T2", "bad_amount")}
    moves = [move(move_id="M1", date="bad"), move(move_id="M2", move_type="RET"),
             move(move_id="M3", quantity="0"), move(move_id="M4"), move(move_id="M4", file=2)]
    got = {(r.record_id, r.reason) for r in feed_rejects(raw(spark, MOVES, moves), MOVES).collect()}
    assert got == {("M1", "bad_date"), ("M2", "bad_move_type"), ("M3", "bad_quantity"), ("M4", "duplicate_id")}


def test_staged_csv_is_replaced_by_the_next_write(spark, tmp_path):
    texts = ['a, "quoted"\nline', " padded ", "Zürich"]
    for rows in (["old"], texts):
        write_staged_csv(spark.createDataFrame([(t,) for t in rows], "note string"), f"{tmp_path}/notes")
    back = read_staged_csv(spark, f"{tmp_path}/notes", StructType().add("note", "string"))
    assert sorted(r["note"] for r in back.collect()) == sorted(texts)


@pytest.mark.parametrize(
    "clean, schema, row", [(clean_transactions, TXN, txn), (clean_sales, LEADS, lead), (clean_inventory, MOVES, move)]
)
def test_generated_code_is_short_enough_for_the_jvm_to_compile(spark, capsys, clean, schema, row):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # An adaptive plan shows its code only after it ran.
    try:
        clean(raw(spark, schema, [row()])).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_compared_rows_count_copies_and_moved_values(spark):
    schema = "a string, b string, n int"
    written = spark.createDataFrame([("x", None, 1), ("x", None, 1), ("y", "", 2), (None, "z", 3)], schema)
    read = spark.createDataFrame([("x", "", 1), ("y", None, 2), ("z", None, 3)], schema)
    assert compared_rows(written, read).first() == (4, 3, 2)
    assert compared_rows(written.limit(0), read.limit(0)).first() == (0, 0, 0)
