"""FIFO costing and price periods against brute-force replays (moves made up by the test)."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque
from decimal import Decimal

import pytest

from tallyhouse.plans import inventory

MOVE_SCHEMA = "move_id string, full_date date, product_name string, quantity int, move_type string, unit_price decimal(12,2), warehouse string"


def _tables(spark, moves):
    """Warehouse-shaped tables around a list of natural-key moves."""
    products = sorted({m[2] for m in moves})
    dates = sorted({m[1] for m in moves})
    dim_product = spark.createDataFrame(
        [(i + 1, p, "Cat", None) for i, p in enumerate(products)],
        "product_id bigint, product_name string, product_category string, unit_price decimal(12,2)",
    )
    dim_date = spark.createDataFrame(
        [(int(d.strftime("%Y%m%d")), d, d.year, d.month, d.day, d.strftime("%B"), d.strftime("%Y-%m")) for d in dates],
        "date_id bigint, full_date date, year_num int, month_num int, day_num int, month_name string, yearmonth string",
    )
    pid = {p: i + 1 for i, p in enumerate(products)}
    fact = spark.createDataFrame(
        [(m[0], pid[m[2]], int(m[1].strftime("%Y%m%d")), m[3], m[4], m[5], m[6], None) for m in moves],
        "move_id string, product_id bigint, date_id bigint, quantity int, move_type string, unit_price decimal(12,2), warehouse string, created_at timestamp",
    )
    return {"dim_product": dim_product, "dim_date": dim_date, "fact_inventory_moves": fact}


def _fifo_replay(moves):
    out = {}
    by_product = defaultdict(list)
    for m in moves:
        by_product[m[2]].append(m)
    for p, ms in by_product.items():
        lots: deque = deque()
        cost, unpriced, unmatched, out_qty = Decimal(0), 0, 0, 0
        for mid, d, _, q, kind, price, _w in sorted(ms, key=lambda m: (m[1], m[0])):
            if kind == "IN":
                lots.append([q, price])
                continue
            out_qty += q
            need = q
            while need and lots:
                take = min(need, lots[0][0])
                if lots[0][1] is None:
                    unpriced += take
                else:
                    cost += take * lots[0][1]
                lots[0][0] -= take
                need -= take
                if lots[0][0] == 0:
                    lots.popleft()
            unmatched += need
        rem_q = sum(lot[0] for lot in lots)
        rem_v = sum((lot[0] * lot[1] for lot in lots if lot[1] is not None), Decimal(0))
        out[p] = (out_qty, cost, unpriced, unmatched, rem_q, rem_v)
    return out


def _random_moves(seed, n=400):
    rnd = random.Random(seed)
    moves = []
    for i in range(n):
        p = rnd.choice(["Hot", "Hot", "Hot", "Mid", "Rare"])
        d = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 20))
        kind = rnd.choice(["IN", "OUT", "OUT"])
        price = None if rnd.random() < 0.1 else Decimal(rnd.randint(100, 999)) / 100
        moves.append((f"M{i:04d}", d, p, rnd.randint(0, 9), kind, price, "W"))
    return moves


@pytest.mark.parametrize("seed", [1, 2])
def test_fifo_matches_replay(spark, seed):
    moves = _random_moves(seed)
    got = {r.product_name: (r.out_qty, r.cost_of_goods, r.unpriced_qty, r.unmatched_qty,
                            r.remaining_qty, r.remaining_value)
           for r in inventory.fifo_cost_of_goods(_tables(spark, moves)).collect()}
    assert got == _fifo_replay(moves)


def test_price_periods_match_replay(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(300):
        p = rnd.choice(["A", "A", "B"])
        d = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 10))
        price = Decimal(rnd.choice([100, 100, 100, 250])) / 100
        rows.append((p, d, price, dt.datetime(2024, 2, 1) + dt.timedelta(hours=i % 7), f"f{i % 5}", i))
    df = spark.createDataFrame(
        rows, "product_name string, date date, unit_price decimal(38,10), file_time timestamp_ntz, file_name string, row_num bigint"
    )
    got = sorted(tuple(r) for r in inventory.price_periods(df).collect())
    expect = []
    for p in ("A", "B"):
        seq = sorted((r for r in rows if r[0] == p), key=lambda r: (r[1], r[3], r[4], r[5]))
        periods = []
        for r in seq:
            if not periods or periods[-1][2] != r[2]:
                periods.append([r[1], None, r[2], 0])
            periods[-1][3] += 1
        for i in range(len(periods) - 1):
            periods[i][1] = periods[i + 1][0]
        expect += [(p, i + 1, a, b, c, n) for i, (a, b, c, n) in enumerate(periods)]
    assert got == sorted(expect)
