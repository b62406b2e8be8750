"""Previous-row lookups across range partitions equal a brute-force walk per key."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tallyhouse.operators.sequences import range_ranked, with_previous, with_running_total


def _brute_previous(rows):
    """(key, t) -> (has a previous row, previous v), walking each key in t order."""
    by_key: dict = {}
    for k, t, v in sorted(rows, key=lambda r: r[1]):
        by_key.setdefault(k, []).append((t, v))
    out = {}
    for k, seq in by_key.items():
        for i, (t, _) in enumerate(seq):
            out[(k, t)] = (i > 0, seq[i - 1][1] if i > 0 else None)
    return out


def test_previous_row_matches_brute_force(spark):
    rnd = random.Random(3)
    # one hot key with most rows, spread over every partition; small keys; a null key
    rows = [("hot", t, rnd.choice(["a", "b", None])) for t in range(2000)]
    rows += [("solo", 1, "x"), ("pair", 5, "p"), ("pair", 2, "q"), (None, 1, "n1"), (None, 2, "n2")]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, t int, v string").repartition(5)
    ranked = range_ranked(df, "k", ["t"])
    got = {
        (r["k"], r["t"]): (r["_prev"] is not None, r["_prev"]["v"] if r["_prev"] is not None else None)
        for r in with_previous(ranked, "k", ["t"], ["v"]).collect()
    }
    assert got == _brute_previous(rows)


def test_previous_after_filter_skips_removed_rows(spark):
    rows = [("k", t, t % 3) for t in range(600)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    kept = range_ranked(df, "k", ["t"]).filter(F.col("v") != 1)
    got = sorted(
        (r["t"], r["_prev"]["t"] if r["_prev"] else None)
        for r in with_previous(kept, "k", ["t"], ["t"]).collect()
    )
    ts = [t for t in range(600) if t % 3 != 1]
    assert got == list(zip(ts, [None] + ts[:-1]))


def test_running_total_matches_brute_force(spark):
    rnd = random.Random(5)
    # a hot key over every partition, a one-row key and a null key
    rows = [("hot", t, rnd.randint(0, 3)) for t in range(1500)]
    rows += [("solo", 1, 7), (None, 1, 2), (None, 4, 5)]
    df = spark.createDataFrame(rows, "k string, t int, v int").repartition(4)
    got = {
        (r["k"], r["t"]): r["total"]
        for r in with_running_total(range_ranked(df, "k", ["t"]), "k", ["t"], "v", "total").collect()
    }
    want = {}
    for k in {r[0] for r in rows}:
        acc = 0
        for _, t, v in sorted(r for r in rows if r[0] == k):
            acc += v
            want[(k, t)] = acc
    assert got == want


def test_previous_rows_move_the_rows_once(spark):
    df = spark.createDataFrame([("a", t, t) for t in range(9)], "k string, t int, v int")
    found = with_previous(range_ranked(df, "k", ["t"]), "k", ["t"], ["v"])
    # One for the rows; three for the last rows of the runs: by run, by key, and by run again.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 4
